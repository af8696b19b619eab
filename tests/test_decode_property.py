"""Decoding of random messages against a plain-Python statement of the rules.

The messages are generated for the test: JSON objects whose declared fields
hold values of every JSON kind, plus broken, wrapped and padded variants.
"""

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.functions.decode import decode_messages
from shopflow.schemas import ORDER_MESSAGE

FIELDS = [(f.name, f.dataType.simpleString()) for f in ORDER_MESSAGE.fields]
INT_TEXT = re.compile(r"[+-]?[0-9]+")
NUMBER_TEXT = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(name)


def decode_by_rules(value):
    """(outcome, decoded fields, reject reason) by the decoding rules, without Spark."""
    if value is None or value == "":
        return "skipped", None, None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(value.lstrip(WS))
    except ValueError:
        return "rejected", None, "malformed"
    if not isinstance(obj, dict):
        return "rejected", None, "malformed"
    out = []
    for name, kind in FIELDS:
        v = obj.get(name)
        if v is None:
            out.append(None)
            continue
        if kind == "int":
            if isinstance(v, bool):
                return "rejected", None, f"field:{name}"
            if isinstance(v, int):
                n = v
            elif isinstance(v, str) and INT_TEXT.fullmatch(v):
                n = int(v)
            else:
                return "rejected", None, f"field:{name}"
            if not -(2**31) <= n < 2**31:
                return "rejected", None, f"field:{name}"
            out.append(n)
        elif kind == "double":
            if isinstance(v, bool):
                return "rejected", None, f"field:{name}"
            if isinstance(v, (int, float)):
                out.append(float(v))
            elif isinstance(v, str) and NUMBER_TEXT.fullmatch(v):
                out.append(float(v))
            else:
                return "rejected", None, f"field:{name}"
        else:
            if not isinstance(v, str):
                return "rejected", None, f"field:{name}"
            out.append(v)
    return "kept", tuple(out), None


scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.sampled_from([2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 0]),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from(["7", "+7", "-7", "007", " 7", "7.0", "1.5", "12.50", "1e2", "-0", "NaN", "x", "", "茶", "a:b"]),
    st.text(max_size=8),
)
value_of_field = st.one_of(scalar, st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=1))
names = st.sampled_from([n for n, _ in FIELDS] + ["userid", "extra", "ORDERID"])
objects = st.dictionaries(names, value_of_field, max_size=6).map(lambda d: json.dumps(d, ensure_ascii=False))


def _variants(body):
    return st.sampled_from(
        [body, " " + body + "\n", body + " trailing", body[: max(1, len(body) // 2)], "﻿" + body, "[" + body + "]"]
    )


messages = st.one_of(
    objects.flatmap(_variants),
    st.sampled_from([None, "", " ", "null", "[]", "{bad", "<html>502</html>", "{'orderID':1}", '{"money":NaN}']),
)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return all(
        (x is None and y is None)
        or (isinstance(x, float) and isinstance(y, float) and (x == y or (math.isnan(x) and math.isnan(y))))
        or x == y
        for x, y in zip(a, b)
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages, min_size=40, max_size=40))
def test_decoding_matches_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = decode_messages(df, ORDER_MESSAGE, with_reason=True).collect()
    for value, row in zip(values, rows):
        outcome, fields, reason = decode_by_rules(value)
        got = tuple(row[n] for n, _ in FIELDS) if row.outcome == "kept" else None
        assert row.outcome == outcome, value
        assert _same(got, fields), (value, got, fields)
        assert row.reason == reason, (value, row.reason, reason)
