"""Streaming and store-writing jobs, run over a shop folder's topic exports.

Each function runs its job as a real stream over the export files (the file
source records read positions in the checkpoint) until everything available
has been processed, then returns what the job wrote, read back from its output.
Outputs and checkpoints go to a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.sql import BROWSE_VIEW_QUERY, register_browse_view, register_lookup_function
from shopflow.functions.decode import decode_messages
from shopflow.functions.sql import register_time_format
from shopflow.functions.times import event_time_millis
from shopflow.operators.ordering import latest_per_key
from shopflow.operators.totals import sales_totals
from shopflow.plans.shop import ShopData, stage_decoded
from shopflow.schemas import ENVELOPE, MESSAGE_SCHEMAS, TOTALS
from shopflow.session import run_dir
from shopflow.sinks.batches import read_batches, write_batch
from shopflow.sinks.daily_sales import DailySales
from shopflow.sinks.keyed import KeyedDimensionTable
from shopflow.sinks.result_store import merge_totals, result_store
from shopflow.sources.topics import read_topic_stream, topic_path
from shopflow.streaming import jobs
from shopflow.streaming.cache import CachedDimension, start_cached_lookup_stream

TOPICS = ["user", "product", "order", "browse"]

# Split between the two batches of the keyed upsert.
UPSERT_CUT = datetime(2026, 5, 7, 0, 0, 0, tzinfo=timezone.utc)
# Longest a cached dimension may be used before it is reloaded.
CACHE_TTL_SECONDS = 10


def _stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_topic_stream(spark, topic_path(data_dir, topic))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic read as a stream from its first message to its end; copies dropped."""
    out = run_dir(spark, "topic_source")

    def land(topic: str):
        def apply(batch: DataFrame, batch_id: int) -> None:
            with jobs.new_messages(batch, batch_id, f"{out}/checkpoint/{topic}", may_repeat=True) as new:
                write_batch(new, f"{out}/messages/{topic}", batch_id)

        return jobs.start_batches(_stream(spark, data_dir, topic), apply, f"{out}/checkpoint/{topic}")

    for q in [land(topic) for topic in TOPICS]:  # the four topics are read concurrently
        _await(q)
    parts = [read_batches(spark, f"{out}/messages/{t}", ENVELOPE).drop("batch") for t in TOPICS]
    return reduce(lambda a, b: a.unionByName(b), parts)


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages of every topic, quarantined by a stream with their raw value."""
    out = run_dir(spark, "rejects")
    queries = [
        jobs.start_rejects_stream(
            _stream(spark, data_dir, topic), topic, f"{out}/rejects/{topic}", f"{out}/checkpoint/{topic}"
        )
        for topic in TOPICS
    ]
    for q in queries:  # the four topics are quarantined concurrently
        _await(q)
    parts = [spark.read.parquet(f"{out}/rejects/{t}") for t in TOPICS]
    return reduce(lambda a, b: a.unionByName(b), parts).select("topic", "partition", "offset", "value")


def _dimension(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    out = run_dir(spark, f"{topic}_dimension")
    q = jobs.start_dimension_stream(
        _stream(spark, data_dir, topic),
        topic,
        f"{out}/table",
        f"{out}/checkpoint",
        rejects_path=f"{out}/rejects",
    )
    _await(q)
    return KeyedDimensionTable(spark, f"{out}/table", topic).keyed_rows()


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed user table kept current by a stream over the user topic."""
    return _dimension(spark, data_dir, "user")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed product table kept current by a stream over the product topic."""
    return _dimension(spark, data_dir, "product")


def fixed_dimensions(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The final user and product tables, written once under ``out`` and read back.

    A stream-static join evaluates its static side in every micro-batch;
    writing the tables first means each batch reads two small tables instead
    of re-decoding both topics.
    """
    shop = ShopData(spark, data_dir)
    shop.user_table().write.mode("overwrite").parquet(f"{out}/dims/users")
    shop.product_table().write.mode("overwrite").parquet(f"{out}/dims/products")
    return spark.read.parquet(f"{out}/dims/users"), spark.read.parquet(f"{out}/dims/products")


def _start_totals(spark: SparkSession, data_dir: str, out: str, **kwargs) -> StreamingQuery:
    """Start the order totals stream, with its quarantine, against the final dimensions under ``out``."""
    users, products = (spark.read.parquet(f"{out}/dims/{name}") for name in ("users", "products"))
    return jobs.start_totals_stream(
        _stream(spark, data_dir, "order"), users, products, f"{out}/store", f"{out}/checkpoint", f"{out}/rejects", **kwargs
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship stream: running sales totals upserted into the result store."""
    out = run_dir(spark, "order_totals")
    fixed_dimensions(spark, data_dir, out)
    _await(_start_totals(spark, data_dir, out))
    return result_store(spark, f"{out}/store").read()


class _Stop(Exception):
    """Ends a stream on purpose."""


def _stop_after_write(batch_id: int) -> None:
    raise _Stop(f"stopped after the write of batch {batch_id}")


def _run_into_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if _Stop.__name__ not in str(error):
            raise


def resume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals of a stream that stops once its first batch is in the store but not on record, and is started again."""
    out = run_dir(spark, "resume_totals")
    fixed_dimensions(spark, data_dir, out)
    _run_into_stop(_start_totals(spark, data_dir, out, after_store_write=_stop_after_write))
    _await(_start_totals(spark, data_dir, out))
    return result_store(spark, f"{out}/store").read()


def daily_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product type and purchase day, kept current while the order topic streams in."""
    out = run_dir(spark, "daily_type_sales")
    users, products = fixed_dimensions(spark, data_dir, out)
    orders = _stream(spark, data_dir, "order")
    _await(
        jobs.start_daily_sales_stream(orders, users, products, f"{out}/store", f"{out}/summary", f"{out}/checkpoint")
    )
    return DailySales(spark, f"{out}/summary").read()


def update_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's changed group totals as the stream wrote them."""
    out = run_dir(spark, "update_mode_totals")
    fixed_dimensions(spark, data_dir, out)
    _await(_start_totals(spark, data_dir, out))
    return result_store(spark, f"{out}/store").written().select(F.col("batch").alias("batch_id"), *TOTALS.fieldNames())


def live_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals flushed to the store on a 10-second processing-time trigger while the stream runs."""
    out = run_dir(spark, "live_flush")
    fixed_dimensions(spark, data_dir, out)
    query = _start_totals(spark, data_dir, out, trigger={"processingTime": jobs.FLUSH_INTERVAL})
    query.processAllAvailable()
    query.stop()
    return result_store(spark, f"{out}/store").read()


def totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals recomputed in batch from the whole history, as a new result store in place of the old one.

    The new store has a folder of its own, which readers open once it is complete.
    """
    out = run_dir(spark, "totals_backfill")
    shop = stage_decoded(ShopData(spark, data_dir), ["user", "product", "order"], f"{out}/decoded")
    rejects = reduce(
        lambda a, b: a.unionByName(b),
        [
            shop.outcomes(t, "value").where(F.col("outcome") == "rejected").select("topic", "partition", "offset", "value")
            for t in ("user", "product", "order")
        ],
    )
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    store = result_store(spark, f"{out}/store")
    store.write(0, sales_totals(shop.orders(), shop.user_table(), shop.product_table()))
    return store.read()


def jdbc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """New totals merged into the saved result store: matches replaced, others kept, new inserted."""
    out = run_dir(spark, "jdbc_upsert")
    shop = ShopData(spark, data_dir)
    sales_totals(shop.orders(), shop.user_table(), shop.product_table()).write.parquet(f"{out}/staged")
    merge_totals(shop.saved_totals(), spark.read.parquet(f"{out}/staged")).write.parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")


def keyed_upsert(spark: SparkSession, data_dir: str, cut: datetime = UPSERT_CUT) -> DataFrame:
    """User records applied to the keyed table in two batches, split at ``cut``."""
    out = run_dir(spark, "keyed_upsert")
    table = KeyedDimensionTable(spark, f"{out}/table", "user")
    accepted = ShopData(spark, data_dir).accepted_users().withColumn(
        "__arrival", F.struct("timestamp", "partition", "offset")
    )
    batches = [accepted.where(F.col("timestamp") < F.lit(cut)), accepted.where(F.col("timestamp") >= F.lit(cut))]
    for batch_id, batch in enumerate(batches):
        latest = latest_per_key(batch, ["uid"], ["__arrival"], ["uname", "sex", "address", "__arrival"])
        table.upsert(batch_id, latest)
    return table.keyed_rows()


def _start_browse(spark: SparkSession, data_dir: str, out: str, **kwargs) -> StreamingQuery:
    shop = ShopData(spark, data_dir)
    return jobs.start_browse_stream(
        _stream(spark, data_dir, "browse"), shop.browse_users(), shop.browse_products(), f"{out}/events", f"{out}/checkpoint", **kwargs
    )


def browse_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched browse events appended to an output folder by a stream."""
    out = run_dir(spark, "browse_enrichment")
    _await(_start_browse(spark, data_dir, out))
    return spark.read.parquet(f"{out}/events").drop("batch")


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched browse events of a stream that stops once its first batch is written but not on record, and is started again."""
    out = run_dir(spark, "append_sink")
    _run_into_stop(_start_browse(spark, data_dir, out, after_write=_stop_after_write))
    _await(_start_browse(spark, data_dir, out))
    return spark.read.parquet(f"{out}/events").drop("batch")


def live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, products and orders as one stream; each order meets the dimensions of its arrival."""
    out = run_dir(spark, "live_sales")
    topics = {topic: _stream(spark, data_dir, topic) for topic in ("user", "product", "order")}
    _await(jobs.start_live_sales(topics, *[f"{out}/{name}" for name in ("users", "products", "store", "checkpoint", "rejects")]))
    return result_store(spark, f"{out}/store").read()


def stream_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validly timed browse stream named as a view and queried with SQL text."""
    out = run_dir(spark, "stream_sql_view")
    decoded = decode_messages(_stream(spark, data_dir, "browse"), MESSAGE_SCHEMAS["browse"])
    # One row of state per message: the view must be a stream, so its copies cannot be dropped batch by batch.
    kept = decoded.where(F.col("outcome") == "kept").dropDuplicates(["topic", "partition", "offset"])
    timed = kept.withColumn("eventTimeTimestamp", event_time_millis("eventTime")).where(
        F.col("eventTimeTimestamp").isNotNull()
    )
    register_browse_view(timed, "browse_events")
    result = spark.sql(BROWSE_VIEW_QUERY.format(view="browse_events"))
    q = (
        result.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/rows")
    )
    _await(q)
    return spark.read.parquet(f"{out}/rows")


def sql_lookup_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined laterally, in SQL, to the user table called as function ``t_user``."""
    shop = ShopData(spark, data_dir)
    register_lookup_function(
        spark, shop.user_table(), "t_user", "INT", {"f.uname": "STRING", "f.sex": "STRING", "f.address": "STRING"}
    )
    shop.orders().createOrReplaceTempView("orders")
    return spark.sql(
        "SELECT o.partition, o.offset, o.orderID, o.userID, t.uname, t.sex, t.address "
        "FROM orders o, LATERAL t_user(o.userID) t"
    )


def sql_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """``time_format`` called from SQL with a per-row pattern: date on even partitions, time on odd."""
    register_time_format(spark, zone="UTC")
    ShopData(spark, data_dir).distinct("order", "timestamp").createOrReplaceTempView("order_messages")
    return spark.sql(
        "SELECT partition, offset, time_format(timestamp, "
        "CASE WHEN partition % 2 = 0 THEN 'yyyy-MM-dd' ELSE 'HH:mm' END) AS formatted "
        "FROM order_messages"
    )


def lookup_join_cached(spark: SparkSession, data_dir: str, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Orders streamed against user records that are cached and reloaded once they are ``ttl_seconds`` old."""
    out = run_dir(spark, "lookup_join_cached")
    users = CachedDimension(ShopData(spark, data_dir).accepted_users, ttl_seconds)
    try:
        _await(start_cached_lookup_stream(_stream(spark, data_dir, "order"), users, f"{out}/rows", f"{out}/checkpoint"))
    finally:
        users.release()
    return spark.read.parquet(f"{out}/rows").drop("batch")
