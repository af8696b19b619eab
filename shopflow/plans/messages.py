"""Message-level jobs: decoding, rejects, outcomes, replays, ordering and time fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.decode import KEPT, REJECTED, SKIPPED, decode_messages
from shopflow.functions.decode import drop_empty_messages as _drop_empty
from shopflow.functions.times import event_time_millis as _event_time_millis
from shopflow.functions.times import time_format as _time_format
from shopflow.plans.sales import TOPIC_RANK
from shopflow.plans.shop import ShopData
from shopflow.schemas import MESSAGE_SCHEMAS
from shopflow.session import shared_dir

TOPICS = ["user", "product", "order", "browse"]

# Width of the arrival windows orders are cut into.
WINDOW_SECONDS = 10


def _all_topics(shop: ShopData, make) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [make(t) for t in TOPICS])


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages whose value is neither null nor empty; blank values stay."""
    shop = ShopData(spark, data_dir)
    kept = _all_topics(shop, lambda t: _drop_empty(shop.distinct(t)))
    return kept.select("topic", "partition", "offset", "timestamp", "value")


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept user messages decoded into typed user records."""
    return ShopData(spark, data_dir).records("user").drop("topic")


def decode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept product messages decoded into typed product records."""
    return ShopData(spark, data_dir).records("product").drop("topic")


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept order messages decoded into typed order records."""
    return ShopData(spark, data_dir).records("order").drop("topic")


def decode_browse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept browse messages decoded into typed browse records."""
    return ShopData(spark, data_dir).records("browse").drop("topic")


def event_type_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every browse event with its type in lower case, so that click and CLICK count as one type."""
    events = ShopData(spark, data_dir).records("browse")
    return events.select("partition", "offset", "eventType", F.lower("eventType").alias("normalizedType"))


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: distinct messages and how many were skipped, rejected and kept."""
    shop = ShopData(spark, data_dir)
    counted = _all_topics(shop, lambda t: shop.outcomes(t).select("topic", "outcome"))
    return counted.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("outcome") == SKIPPED, 1)).alias("skipped"),
        F.count(F.when(F.col("outcome") == REJECTED, 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == KEPT, 1)).alias("kept"),
    )


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic, UTC day of arrival and cause, for data-quality reporting.

    The cause is ``malformed`` (not one standard JSON object) or
    ``field:<name>``, the first declared field whose value does not fit its
    type. Copies of a message count once. Only rejects reach the de-duplicating
    shuffle, and the count is a partial (map-side) aggregate, so a day or topic
    holding most of the rejects still spreads over all tasks.
    """
    shop = ShopData(spark, data_dir)

    def rejected(topic: str) -> DataFrame:
        decoded = decode_messages(shop.messages(topic), MESSAGE_SCHEMAS[topic], with_reason=True)
        return decoded.where(F.col("outcome") == REJECTED).select(
            "topic", "partition", "offset", "timestamp", "value", "reason"
        )

    distinct = _all_topics(shop, rejected).distinct()
    # Whole days since the epoch, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return distinct.groupBy("topic", day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejected"))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that stand more than once in their topic export, with the number of copies."""
    shop = ShopData(spark, data_dir)
    ids = _all_topics(shop, lambda t: shop.messages(t).select("topic", "partition", "offset"))
    return (
        ids.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def merged_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, product and order messages as one sequence in processing order, numbered from 1.

    A global numbering is a total sort: Spark range-partitions the sort, then
    each partition adds the row counts of the partitions before it, so no task
    holds more than its range.
    """
    shop = ShopData(spark, data_dir)
    parts = [
        shop.distinct(t, "timestamp").withColumn("__rank", F.lit(TOPIC_RANK[t]))
        for t in ("user", "product", "order")
    ]
    merged = reduce(lambda a, b: a.unionByName(b), parts)
    order = ["timestamp", "__rank", "partition", "offset"]
    return _number_in_order(merged, order, "seq").drop("__rank")


def _number_in_order(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add a 1-based position in ``order`` without a single-partition window.

    Rows are range-partitioned on ``order`` (a burst of equal times still
    spreads over tasks) and checkpointed, so the per-partition counts and the
    numbering read the very same partitions. Each partition starts after the
    rows of the partitions before it (a sum over one small row per partition),
    and rows are numbered within their partition.
    """
    shared_dir(df.sparkSession)  # checkpoints go to the cluster's shared folder
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order).checkpoint(eager=True)
    with_pid = ranged.withColumn("__pid", F.spark_partition_id())
    counts = with_pid.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__start"),
    )
    w = Window.partitionBy("__pid").orderBy(*order)
    numbered = with_pid.withColumn("__local", F.row_number().over(w))
    joined = numbered.join(F.broadcast(starts), "__pid")
    return joined.withColumn(out, (F.coalesce(F.col("__start"), F.lit(0)) + F.col("__local")).cast("bigint")).drop(
        "__pid", "__local", "__start"
    )


def tumbling_window(spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct order messages counted per fixed window of arrival time; empty windows absent."""
    orders = ShopData(spark, data_dir).distinct("order", "timestamp")
    w = F.window("timestamp", f"{seconds} seconds")
    return orders.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def event_time_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded browse event's wall-clock time at +08:00 as epoch milliseconds."""
    events = ShopData(spark, data_dir).records("browse")
    return events.select(
        "partition", "offset", "eventTime", _event_time_millis("eventTime").alias("eventTimeTimestamp")
    )


def browse_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each validly timed browse event reached the broker, in milliseconds."""
    events = ShopData(spark, data_dir).records("browse")
    millis = _event_time_millis("eventTime")
    return events.where(millis.isNotNull()).select(
        "partition", "offset", (F.unix_millis("timestamp") - millis).alias("lag_ms")
    )


def time_format(
    spark: SparkSession, data_dir: str, pattern: str = "yyyy-MM-dd HH:mm:ss", zone: str = "UTC"
) -> DataFrame:
    """Each distinct order message's timestamp written with ``pattern`` in ``zone``."""
    orders = ShopData(spark, data_dir).distinct("order", "timestamp")
    return orders.select(
        "partition", "offset", "timestamp", _time_format("timestamp", pattern, zone).alias("formatted")
    )
