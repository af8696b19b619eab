from pyspark.sql import functions as F

from shopflow.functions.decode import decode_messages, decoded_records, drop_empty_messages
from shopflow.schemas import ORDER_MESSAGE, USER_MESSAGE

# (value, outcome, userID); the messages are made up for the test.
USER_CASES = [
    (None, "skipped", None),
    ("", "skipped", None),
    (" ", "rejected", None),
    ("{bad", "rejected", None),
    ("null", "rejected", None),
    ('[{"userID":1}]', "rejected", None),
    ('{"userID":"x"}', "rejected", None),
    ('{"userID":1.5}', "rejected", None),
    ('{"userID":3000000000}', "rejected", None),
    ("{}", "kept", None),
    ('{"userid":7}', "kept", None),
    ('{"userID":"7"}', "kept", 7),
    ('{"userID":7,"extra":1}', "kept", 7),
    ("﻿{}", "rejected", None),
    ('{"userID":7} trailing text', "kept", 7),
    ('{"userID":true}', "rejected", None),
    ('{"userID":"-7"}', "kept", -7),
    ('{"userID":7.0}', "rejected", None),
    ('{"userID":"2147483648"}', "rejected", None),
    ('{"userID":null,"userName":5}', "rejected", None),
    ('{"userName":{"a":1}}', "rejected", None),
    ("<html>502 Bad Gateway</html>", "rejected", None),
]


def test_user_decoding_rules(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in USER_CASES], "value string")
    got = decode_messages(df, USER_MESSAGE).select("value", "outcome", "userID").collect()
    assert [(r.outcome, r.userID) for r in got] == [(o, u) for _, o, u in USER_CASES]


def test_text_fields_are_kept_exactly(spark):
    body = '{"userID":1,"userName":" Ann  ","address":"Cafe\\u0301 路"}'
    row = decoded_records(spark.createDataFrame([(body,)], "value string"), USER_MESSAGE).first()
    assert row.userName == " Ann  "
    assert row.address == "Café 路"


def test_order_numbers(spark):
    # (value, outcome, productCount, money); made up for the test.
    cases = [
        ('{"money":"12.50","productCount":"2"}', "kept", 2, 12.5),
        ('{"money":15.7949999}', "kept", None, 15.7949999),
        ('{"money":1e2}', "kept", None, 100.0),
        ('{"money":" 1"}', "rejected", None, None),
        ('{"money":"NaN"}', "rejected", None, None),
        ('{"money":true}', "rejected", None, None),
        ('{"productCount":1.5}', "rejected", None, None),
        ('{"productCount":"1.5"}', "rejected", None, None),
        ('{"productCount":-2,"buyDate":""}', "kept", -2, None),
        ('{"buyDate":20260505}', "rejected", None, None),
    ]
    df = spark.createDataFrame([(v,) for v, *_ in cases], "value string")
    got = decode_messages(df, ORDER_MESSAGE).select("outcome", "productCount", "money").collect()
    assert [tuple(r) for r in got] == [tuple(c[1:]) for c in cases]


def test_drop_empty_keeps_blanks(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "value string")
    assert sorted(r.value for r in drop_empty_messages(df).collect()) == [" ", "x"]


def test_filter_on_outcome_parses_once(spark):
    df = spark.createDataFrame([('{"userID":1}',)], "value string")
    plan = decoded_records(df, USER_MESSAGE).where(F.col("userID") > 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
