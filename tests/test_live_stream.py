"""Users, products and orders as one stream, cut into several micro-batches, against the replay."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from compare import diff, diff_rows
from shopflow.plans import sales
from shopflow.plans.reference_sql import DAILY_TYPE_SALES_SQL
from shopflow.plans.shop import ShopData
from shopflow.sinks.daily_sales import DailySales
from shopflow.sinks.result_store import result_store
from shopflow.sources.topics import read_topic_stream
from shopflow.streaming import jobs

CUTS = [datetime(2026, 5, 5, tzinfo=timezone.utc), datetime(2026, 5, 8, tzinfo=timezone.utc)]


def _land(spark, small_dir, work, table):
    rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = rows
        if lo is not None:
            part = part.where(F.col("timestamp") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("timestamp") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(os.path.join(work, table))


def test_live_sales_over_three_batches_equals_replay(spark, small_dir):
    work = tempfile.mkdtemp(prefix="live-test-")
    topics = {"user": "user_topic", "product": "product_topic", "order": "order_topic"}
    for table in topics.values():
        _land(spark, small_dir, work, table)
    q = jobs.start_live_sales(
        {t: read_topic_stream(spark, os.path.join(work, table), max_files_per_trigger=1) for t, table in topics.items()},
        os.path.join(work, "users"),
        os.path.join(work, "products"),
        os.path.join(work, "store"),
        os.path.join(work, "checkpoint"),
    )
    q.awaitTermination()
    assert len(q.recentProgress) == 3
    got = result_store(spark, os.path.join(work, "store")).read().collect()
    expected = sales.live_sales(spark, small_dir).collect()
    only_got, only_expected = diff_rows(got, expected)
    assert not only_got and not only_expected, (only_got[:3], only_expected[:3])


def test_dimension_stream_over_three_batches_equals_batch(spark, small_dir):
    from compare import multiset
    from shopflow.sinks.keyed import KeyedDimensionTable

    work = tempfile.mkdtemp(prefix="dimension-test-")
    _land(spark, small_dir, work, "user_topic")
    q = jobs.start_dimension_stream(
        read_topic_stream(spark, os.path.join(work, "user_topic"), max_files_per_trigger=1),
        "user",
        os.path.join(work, "table"),
        os.path.join(work, "checkpoint"),
        rejects_path=os.path.join(work, "rejects"),
    )
    q.awaitTermination()
    assert len(q.recentProgress) == 3
    got = KeyedDimensionTable(spark, os.path.join(work, "table"), "user").keyed_rows().collect()
    assert multiset(got) == multiset(sales.user_dimension(spark, small_dir).collect())


def test_daily_sales_over_three_batches_equal_summed_totals(spark, small_dir):
    work = tempfile.mkdtemp(prefix="daily-test-")
    _land(spark, small_dir, work, "order_topic")
    shop = ShopData(spark, small_dir)
    q = jobs.start_daily_sales_stream(
        read_topic_stream(spark, os.path.join(work, "order_topic"), max_files_per_trigger=1),
        shop.user_table(),
        shop.product_table(),
        *[os.path.join(work, name) for name in ("store", "summary", "checkpoint")],
    )
    q.awaitTermination()
    assert len(q.recentProgress) == 3
    got = DailySales(spark, os.path.join(work, "summary")).read()
    only_spark, only_sql = diff(got, small_dir, DAILY_TYPE_SALES_SQL)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
