from pyspark.sql import functions as F

from shop_rows import EXPECTED_TOTALS, frame, order_messages, product_messages, user_messages
from shopflow.functions.decode import decoded_records
from shopflow.operators import changelog as cl
from shopflow.operators.dimensions import (
    accepted_products,
    accepted_users,
    attribute_changes,
    product_table,
    user_table,
)
from shopflow.operators.totals import conflicting_keys, label_collisions, sales_totals
from shopflow.schemas import ORDER_MESSAGE, PRODUCT_MESSAGE, TOTALS_KEYS, USER_MESSAGE
from shopflow.sinks.result_store import result_store
from shopflow.sources.topics import distinct_messages, read_topic_stream
from shopflow.streaming.jobs import start_totals_stream
from shopflow.plans import messages, sales


def _inputs(spark, copies=1):
    users = distinct_messages(decoded_records(frame(spark, user_messages() * copies), USER_MESSAGE))
    products = distinct_messages(decoded_records(frame(spark, product_messages()), PRODUCT_MESSAGE))
    orders = distinct_messages(decoded_records(frame(spark, order_messages() * copies), ORDER_MESSAGE))
    return orders, user_table(accepted_users(users)), product_table(accepted_products(products))


def _as_dict(df):
    return {tuple(r[k] for k in TOTALS_KEYS): (r.productCount, r.totalMoney) for r in df.collect()}


def test_user_table_last_record_wins(spark):
    _, users, _ = _inputs(spark)
    got = {r.rowKey: tuple(r.f) for r in users.collect()}
    assert got == {
        1: (1, "Ann", "F", "Hefei"),
        2: (2, "Bob", "M", ""),
        3: (3, "Ann", "F", "Xian"),
        4: (4, "", "", ""),
    }


def test_totals_match_expected(spark):
    orders, users, products = _inputs(spark)
    assert _as_dict(sales_totals(orders, users, products)) == EXPECTED_TOTALS


def test_replayed_copies_count_once(spark):
    orders, users, products = _inputs(spark, copies=3)
    assert _as_dict(sales_totals(orders, users, products)) == EXPECTED_TOTALS


def test_stream_of_a_source_without_copies_keeps_only_the_totals(spark, tmp_path):
    _, users, products = _inputs(spark)
    frame(spark, order_messages()).write.parquet(f"{tmp_path}/orders")
    for may_repeat in (True, False):
        out = tmp_path / str(may_repeat)
        stream = read_topic_stream(spark, f"{tmp_path}/orders")
        q = start_totals_stream(stream, users, products, f"{out}/store", f"{out}/checkpoint", may_repeat=may_repeat)
        q.awaitTermination()
        assert _as_dict(result_store(spark, f"{out}/store").read()) == EXPECTED_TOTALS
        assert (out / "checkpoint-offsets").exists() == may_repeat


def test_exact_cents(spark):
    orders, users, products = _inputs(spark)
    exact = _as_dict(sales_totals(orders, users, products, exact_cents=True))
    assert exact == EXPECTED_TOTALS


def test_label_collisions(spark):
    orders, users, products = _inputs(spark)
    got = {r.label: r.groups for r in label_collisions(sales_totals(orders, users, products)).collect()}
    assert got == {"Ann:a:b:c:2020-05-01": 2}


def _matched(spark):
    orders, users, products = _inputs(spark)
    j = orders.join(products, orders.productID == products.rowKey).select(
        "partition", "offset", "timestamp", "userID", "buyDate", "productCount", "money",
        F.col("f.pt").alias("productType"), F.col("f.pname").alias("productName"),
    )
    j = j.join(users, j.userID == users.rowKey).select("*", F.col("f.uname").alias("userName"))
    return j


def test_changelog_rows(spark):
    log = cl.retract_changelog(_matched(spark), bucket_seconds=1)
    rows = sorted((r.offset, r.is_add) for r in log.collect())
    adds = [o for o, a in rows if a]
    retracts = [o for o, a in rows if not a]
    assert adds == [0, 1, 2, 5, 6, 7, 9, 10, 11]
    assert retracts == [1, 5, 6, 11]


def test_fold_and_upserts_give_totals(spark):
    log = cl.retract_changelog(_matched(spark), bucket_seconds=1)
    assert _as_dict(cl.fold_changelog(log)) == EXPECTED_TOTALS
    last = cl.changelog_upserts(log).groupBy(*TOTALS_KEYS).agg(
        F.max_by(F.struct("productCount", "totalMoney"), F.struct("timestamp", "partition", "offset")).alias("t")
    ).select(*TOTALS_KEYS, "t.*")
    assert _as_dict(last) == EXPECTED_TOTALS


def test_window_compaction(spark):
    upserts = cl.changelog_upserts(cl.retract_changelog(_matched(spark), bucket_seconds=1))
    rows = cl.window_compaction(upserts, 10).collect()
    got = sorted((r.window_start.second, r.userName, r.productName, r.productCount, r.totalMoney) for r in rows)
    assert got == sorted([
        (0, "Ann", "pen", 3, 5.0),
        (0, "Bob", "茶", 4, 12.75),
        (10, "Ann", "pen", 5, 8.0),
        (10, "", "pen", None, None),
        (30, "Ann", "c", 1, 1.0),
        (30, "Ann", "b:c", 1, 2.0),
        (30, "Ann", "pen", 4, 6.5),
    ])


def test_conflicting_keys_against_brute_force(spark):
    # Made-up order rows: a hot id with many identical copies and one differing
    # copy, nulls in the key and in the content, and 0.0 against -0.0.
    rows = [(1, 10, 2.5)] * 50 + [(1, 10, 3.0), (2, 20, None), (2, 20, None), (2, None, None)]
    rows += [(3, 30, 0.0), (3, 30, -0.0), (None, 1, 1.0), (None, 2, 1.0), (4, 40, 1.0)]
    df = spark.createDataFrame(rows, "orderID int, userID int, money double")
    got = {r.orderID: (r.messages, r.versions) for r in conflicting_keys(df, "orderID", ["userID", "money"]).collect()}
    expected = {}
    for key in {r[0] for r in rows if r[0] is not None}:
        mine = [r[1:] for r in rows if r[0] == key]
        if len(set(mine)) >= 2:
            expected[key] = (len(mine), len(set(mine)))
    assert got == expected == {1: (51, 2), 2: (3, 2)}


def test_attribute_changes_against_brute_force(spark):
    # Made-up user records: one busy user whose history spans many time
    # buckets (some records repeat the one before), a user with one record,
    # null attributes, and a null-to-null repeat that is not a change.
    from datetime import datetime, timedelta, timezone

    t0 = datetime(2026, 5, 4, tzinfo=timezone.utc)
    rows = []
    for i in range(60):
        name = ["Ann", "Ann", "Anna", None][i % 4] if i % 7 else "Ann"
        rows.append((1, 0, i, t0 + timedelta(seconds=3 * i), name, "F", "Hefei" if i < 30 else "Xian"))
    rows += [(2, 1, 0, t0, "Bob", "M", None)]
    rows += [(3, 1, 1, t0, None, None, None), (3, 1, 2, t0 + timedelta(seconds=1), None, None, None)]
    schema = "uid int, partition int, offset long, timestamp timestamp, uname string, sex string, address string"
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.uid, r.offset) for r in attribute_changes(df, "uid", ["uname", "sex", "address"], 5).collect())
    expected = []
    for uid in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == uid), key=lambda r: (r[3], r[1], r[2]))
        expected += [(uid, b[2]) for a, b in zip(mine, mine[1:]) if a[4:] != b[4:]]
    assert got == sorted(expected) and len(expected) > 20


def test_event_types_differ_by_more_than_case(spark, small_dir):
    rows = messages.event_type_normalization(spark, small_dir).collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) > 0
    assert all(r.normalizedType == (r.eventType and r.eventType.lower()) for r in rows)


def test_reconciliation_decodes_and_shuffles_each_topic_once(spark, small_dir):
    found = sales.totals_reconciliation(spark, small_dir)
    assert found.collect()
    final_plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert final_plan.count("FileScan parquet") == 3


def test_orders_take_product_texts_after_the_user_join(spark):
    plan = sales_totals(*_inputs(spark))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert ["__pkey" in joins[0], "__ukey" in joins[1]] == [True, True]  # the outer join comes first
