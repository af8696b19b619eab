"""Tables written by batches and the live stream over batches that repeat or lag each other."""

import json
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopflow.functions.decode import decode_messages
from shopflow.functions.times import time_format
from shopflow.operators.ordering import running_sums
from shopflow.operators.totals import order_measures
from shopflow.schemas import MESSAGE_SCHEMAS, TOTALS
from shopflow.sinks.batches import held, read_batches, write_batch
from shopflow.sinks.keyed import KeyedDimensionTable
from shopflow.sinks.result_store import merge_totals, result_store
from shopflow.sources.topics import SeenOffsets, merged_ranges, read_topic_stream
from shopflow.streaming import jobs

START = datetime(2026, 5, 3, tzinfo=timezone.utc)


def totals(spark, *rows):
    return spark.createDataFrame([(*row, 1.0) for row in rows], TOTALS)


def stored(store):
    return {(r.userName, r.buyDate): r.productCount for r in store.read().collect()}


def test_sums_grow_by_batches_and_replays_change_nothing(spark):
    store = result_store(spark, tempfile.mkdtemp(prefix="store-test-") + "/new")
    assert stored(store) == {}
    first = totals(spark, ("u", "t", "p", "d1", 5), ("u", "t", "p", None, 7), (None, "t", "p", "d1", None))
    second = totals(spark, ("u", "t", "p", "d1", -2), ("v", "t", "p", "d2", 1), ("u", "t", "p", None, None))
    for batch_id, rows in [(0, first), (0, first), (1, second), (1, second), (0, first)]:
        store.write(batch_id, store.changes(batch_id, rows))
    assert stored(store) == {("u", "d1"): 3, ("u", None): 7, (None, "d1"): None, ("v", "d2"): 1}
    changes = {r.userName: r.before for r in store.changes(1, second).where("buyDate is not null").collect()}
    assert changes["u"].productCount == 5 and changes["v"] is None
    assert store.written().where("batch = 1").count() == 3  # only the groups that the batch touched


def test_an_incomplete_batch_is_written_again(spark, tmp_path):
    (tmp_path / "batch=0").mkdir()
    for rows in (totals(spark, ("u", "t", "p", "d", 1)), totals(spark, ("u", "t", "p", "d", 2))):
        write_batch(rows, str(tmp_path), 0)
    assert [r.productCount for r in read_batches(spark, str(tmp_path), TOTALS).collect()] == [1]


def test_merged_totals_replace_whole_groups(spark):
    old = totals(spark, ("a", None, "p", "d", 1), ("a", None, "p", "d", 2), ("b", "t", None, "d", 3), ("b", "t", None, "d", 3), ("B", "t", None, "d", 4))
    merged = merge_totals(old, totals(spark, ("a", None, "p", "d", 9), ("c", "t", "p", "d", 8)))
    assert sorted((r.userName, r.productCount) for r in merged.collect()) == [("B", 4), ("a", 9), ("b", 3), ("b", 3), ("c", 8)]


def test_read_errors_do_not_pass_for_an_empty_store(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="store-test-")

    def broken(*args, **kwargs):
        raise OSError("storage is away")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameReader.load", broken)
    with pytest.raises(OSError):
        result_store(spark, path).read()


@pytest.mark.parametrize("seed", [1, 2])
def test_messages_are_new_once(spark, monkeypatch, seed):
    monkeypatch.setattr("shopflow.sources.topics.OFFSET_BLOCK", 16)
    rng, seen = random.Random(seed), SeenOffsets(spark, tempfile.mkdtemp(prefix="offsets-test-"))
    read, start = set(), 0
    for batch_id in range(5):
        rows = [("t", rng.randrange(2), start + rng.randrange(40)) for _ in range(60)] + rng.sample(sorted(read), min(len(read), 20))
        batch = spark.createDataFrame([(*row, "x") for row in rows], "topic string, partition int, offset long, value string")
        for _ in range(2):  # the second time as a replay
            new = seen.unseen(batch_id, batch)
            assert sorted(tuple(r)[:3] for r in new.collect()) == sorted(set(rows) - read)
            seen.add(batch_id, new)
        read, start = read | set(rows), start + 25
    ranges = seen._before(5).collect()
    assert sorted((r.topic, r.partition, o) for r in ranges for o in range(r.first, r.last + 1)) == sorted(read)
    ends = sum((t, p, o + 1) not in read or (o + 1) % 16 == 0 for t, p, o in read)
    assert len(ranges) == ends  # one per gap or block, whatever the number of messages


def test_offsets_of_a_held_batch_become_ranges_without_a_shuffle(spark):
    seen = SeenOffsets(spark, tempfile.mkdtemp(prefix="offsets-test-") + "/new")
    batch = spark.range(1000).selectExpr("'t' topic", "cast(id % 3 as int) partition", "id offset").where("id <> 500").repartition(5)
    with held(seen.unseen(0, batch)) as new:
        ranges = merged_ranges(new.select("topic", "partition", "__block", F.expr("offset div 3 first"), F.expr("offset div 3 last")))
        assert sorted((r.partition, r.first, r.last) for r in ranges.collect()) == [(0, 0, 333), (1, 0, 332), (2, 0, 165), (2, 167, 332)]
        final_plan = ranges._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
        assert "Exchange" not in final_plan.partition("InMemoryRelation")[0]


def test_nothing_is_read_to_find_earlier_rows_of_a_first_batch(spark):
    path = tempfile.mkdtemp(prefix="store-test-") + "/new"
    ids = spark.range(5).select(F.raise_error(F.lit("ids were read")).cast("int").alias("userID"))
    assert KeyedDimensionTable(spark, path, "user").records_before(0, ids).collect() == []


def test_live_sales_with_repeated_and_lagging_orders(spark):
    work = tempfile.mkdtemp(prefix="live-test-")
    user = lambda name: {"userID": 1, "userName": name, "sex": "m", "address": "a"}
    order = lambda n: {"orderID": n, "userID": 1, "productID": 2, "productCount": 2, "money": 3.0, "buyDate": "d"}
    product = {"productID": 2, "productName": "p", "productType": "t"}
    # (topic, batch, offset, hour, body): order 1 comes in both batches, order 2 after a later rename.
    sent = [("user", 0, 0, 0, user("old")), ("user", 0, 1, 9, user("new")), ("user", 1, 2, 10, user("new"))]
    sent += [("product", 0, 0, 0, product), ("product", 1, 1, 10, product)]
    sent += [("order", 0, 0, 1, order(1)), ("order", 1, 0, 1, order(1)), ("order", 1, 1, 2, order(2))]
    schema = "value string, topic string, partition int, offset long, timestamp timestamp"
    for batch in (0, 1):
        for topic in ("user", "product", "order"):
            rows = [
                (json.dumps(body), topic, 0, offset, START + timedelta(hours=hour))
                for t, b, offset, hour, body in sent
                if (t, b) == (topic, batch)
            ]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{topic}")
    topics = {t: read_topic_stream(spark, f"{work}/{t}", max_files_per_trigger=1) for t in ("user", "product", "order")}
    paths = [os.path.join(work, name) for name in ("users", "products", "store", "checkpoint")]
    jobs.start_live_sales(topics, *paths).awaitTermination()
    found = result_store(spark, paths[2]).read().collect()
    assert [(r.userName, r.productCount, r.totalMoney) for r in found] == [("old", 4, 12.0)]


def test_a_stored_batch_is_not_computed_again_after_a_stop(spark):
    work = tempfile.mkdtemp(prefix="resume-test-")
    schema = "value string, topic string, partition int, offset long, timestamp timestamp"
    order = json.dumps({"orderID": 1, "userID": 1, "productID": 2, "productCount": 2, "money": 3.0, "buyDate": "d"})
    users = spark.sql("select 1 rowKey, named_struct('uname', 'u') f")
    products = spark.sql("select 2 rowKey, named_struct('pname', 'p', 'pt', 't') f")
    computed = []

    def run(**kwargs):
        query = jobs.start_totals_stream(
            read_topic_stream(spark, f"{work}/orders", max_files_per_trigger=1), users, products, f"{work}/store", f"{work}/checkpoint",
            on_changes=lambda changes, batch_id: computed.append(batch_id), **kwargs,
        )
        query.awaitTermination()

    def stop(batch_id):
        raise RuntimeError("stopped by the test")

    spark.createDataFrame([(order, "order", 0, 0, START)], schema).coalesce(1).write.parquet(f"{work}/orders")
    with pytest.raises(Exception, match="stopped by the test"):
        run(after_store_write=stop)
    spark.createDataFrame([(order, "order", 0, 1, START)], schema).coalesce(1).write.mode("append").parquet(f"{work}/orders")
    run()
    assert computed == [0, 1]
    assert [(r.userName, r.productCount) for r in result_store(spark, f"{work}/store").read().collect()] == [("u", 4)]


def test_running_sums_carry_over_exactly(spark):
    rows = [(i % 3, START + timedelta(seconds=i), i, 0.1 * (i % 7)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, timestamp timestamp, offset long, x double").repartition(5)
    found = running_sums(df, ["k"], ["timestamp", "offset"], {"s": F.col("x")}, bucket_seconds=60).collect()
    last = {}
    for row in sorted(found, key=lambda r: r.offset):
        assert row.s_before == last.get(row.k)
        last[row.k] = row.s


def test_large_prices_keep_their_revenue(spark):
    orders = spark.createDataFrame([(1e18, 2), (0.125, 1)], "money double, productCount int")
    assert [str(r["__rev"]) for r in order_measures(orders, exact_cents=True).collect()] == ["2000000000000000000.00", "0.13"]


def test_quoted_numbers_end_with_a_digit(spark):
    bodies = [json.dumps({"userID": text}) for text in ("12", "12\n")]
    rows = spark.createDataFrame([(b, "t", 0, i, START) for i, b in enumerate(bodies)], "value string, topic string, partition int, offset long, timestamp timestamp")
    outcomes = {r.offset: r.outcome for r in decode_messages(rows, MESSAGE_SCHEMAS["user"]).collect()}
    assert outcomes == {0: "kept", 1: "rejected"}


def test_time_format_reports_times_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc),)], "ts timestamp")
    shown = df.select(time_format("ts", "HH:mm"))
    assert shown.first()[0] == "02:30"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        with pytest.raises(Exception, match="skips this wall-clock time"):
            df.select(time_format("ts", "HH:mm")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
