"""Structured Streaming jobs of the shop.

* :func:`start_dimension_stream` keeps a keyed user or product table current.
* :func:`start_totals_stream` keeps the sales totals in a result store.
* :func:`start_daily_sales_stream` also keeps sales per product type and day.
* :func:`start_rejects_stream` quarantines undecodable messages of a topic.
* :func:`start_browse_stream` appends enriched browse events to a folder.
* :func:`start_live_sales` runs users, products and orders as one stream, so
  each order meets the dimensions as they stood when it arrived.

Every job takes its source stream, its output locations and a checkpoint
folder; a restart with the same checkpoint continues where the last run
stopped. The checkpoint holds the read positions. All else that a job must
remember (totals, dimensions, offsets seen) it writes per micro-batch, and a
batch reads only what earlier batches wrote. So one that is replayed after a
failure changes nothing.

Sources without copies of messages, such as Kafka topics, pass ``may_repeat=False``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.decode import KEPT, REJECTED, decode_messages
from shopflow.functions.times import event_time_millis
from shopflow.operators.changelog import changed_totals
from shopflow.operators.dimensions import accepted_products, accepted_users
from shopflow.operators.lookup import lookup_as_of
from shopflow.operators.totals import group_totals, order_measures, sales_totals
from shopflow.plans.browse import enrich_browse_events
from shopflow.schemas import MESSAGE_SCHEMAS
from shopflow.sinks.batches import held, write_batch
from shopflow.sinks.daily_sales import DailySales
from shopflow.sinks.keyed import KeyedDimensionTable
from shopflow.sinks.result_store import result_store
from shopflow.sources.topics import BLOCK, SeenOffsets

# Processing-time interval at which live totals are flushed to the result store.
FLUSH_INTERVAL = "10 seconds"

# Topic rank in a merged stream: on equal timestamps users, then products, then orders.
TOPIC_RANK = {"user": 0, "product": 1, "order": 2}


def start_batches(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run ``apply`` on every micro-batch; by default until all that is there has been read."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def decoded_once(messages: DataFrame, topic: str) -> DataFrame:
    """A topic stream's messages decoded; only rejected ones keep their raw value."""
    decoded = decode_messages(messages, MESSAGE_SCHEMAS[topic])
    return decoded.withColumn("value", F.when(F.col("outcome") == REJECTED, F.col("value")))


@contextmanager
def new_messages(batch: DataFrame, batch_id: int, checkpoint: str, may_repeat: bool) -> Iterator[DataFrame]:
    """The batch without copies; the offsets seen are kept beside the checkpoint."""
    seen = SeenOffsets(batch.sparkSession, f"{checkpoint}-offsets")
    with held(seen.unseen(batch_id, batch) if may_repeat else batch) as new:
        if may_repeat:
            seen.add(batch_id, new)
        yield new.drop(BLOCK)


def kept_records(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("outcome") == KEPT).drop("outcome", "value")


def _log_partition(rows) -> None:
    """Log each rejected payload from the executor that holds it."""
    logger = logging.getLogger("shopflow.rejects")
    for row in rows:
        logger.warning("rejected message %s/%s/%s: %r", row["topic"], row["partition"], row["offset"], row["value"])


def write_rejects(messages: DataFrame, batch_id: int, rejects_path: str | None) -> None:
    """Keep a batch's rejected messages with their payload, and log each from the executor that holds it."""
    if rejects_path is None:
        return
    rejected = messages.where(F.col("outcome") == REJECTED).select("topic", "partition", "offset", "value")
    write_batch(rejected, rejects_path, batch_id)
    rejected.foreachPartition(_log_partition)


# Quarantine ------------------------------------------------------------------


def start_rejects_stream(
    messages: DataFrame,
    topic: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Quarantine a topic's undecodable messages, payload unchanged, and log each one. Rejects never stop the job."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch, batch_id, checkpoint, may_repeat) as new:
            write_rejects(new, batch_id, rejects_path)

    rejected = decoded_once(messages, topic).where(F.col("outcome") == REJECTED)
    return start_batches(rejected, apply, checkpoint, trigger)


# Dimensions ------------------------------------------------------------------


def _arrived(records: DataFrame) -> DataFrame:
    return records.withColumn("__arrival", F.struct("timestamp", "partition", "offset"))


def start_dimension_stream(
    messages: DataFrame,
    topic: str,
    table_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the keyed ``user`` or ``product`` table current from its topic stream.

    The table shows whichever record of an id arrived last, so it does not depend on how the
    stream was cut into batches, and copies of a message change nothing.
    """
    table = KeyedDimensionTable(messages.sparkSession, table_path, topic)
    accept = accepted_users if topic == "user" else accepted_products

    def apply(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch.distinct(), batch_id, checkpoint, may_repeat=False) as new:
            write_rejects(new, batch_id, rejects_path)
            table.upsert(batch_id, _arrived(accept(kept_records(new))))

    return start_batches(decoded_once(messages, topic), apply, checkpoint, trigger)


# Totals ----------------------------------------------------------------------


def start_totals_stream(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    store_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
    on_changes: Callable[[DataFrame, int], None] | None = None,
    after_store_write: Callable[[int], None] | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Upsert the changed groups' absolute totals into the result store each micro-batch, against fixed dimensions.

    A batch's orders are summed per user, product and day before they meet the dimensions.
    Live runs use ``trigger={"processingTime": FLUSH_INTERVAL}`` so the store is
    written at most every 10 seconds. ``on_changes`` sees each batch's new totals and the ones they replace;
    ``after_store_write`` runs once the store holds a batch, before Spark records the batch as done.

    The store is written last, so a batch that it holds is not computed again when Spark replays it after a stop.
    """
    store = result_store(orders.sparkSession, store_path)

    def total(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch, batch_id, checkpoint, may_repeat) as new:
            write_rejects(new, batch_id, rejects_path)
            with held(sales_totals(kept_records(new), users, products)) as sums, held(store.changes(batch_id, sums)) as changes:
                if on_changes is not None:
                    on_changes(changes, batch_id)
                store.write(batch_id, changes)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not store.holds(batch_id):
            total(batch, batch_id)
        if after_store_write is not None:
            after_store_write(batch_id)

    return start_batches(decoded_once(orders, "order"), apply, checkpoint, trigger)


def start_daily_sales_stream(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    store_path: str,
    summary_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the totals and, from their adds and retractions, the sales per product type and day."""
    summary = DailySales(orders.sparkSession, summary_path)

    def summarize(changes: DataFrame, batch_id: int) -> None:
        summary.apply(batch_id, changed_totals(changes))

    return start_totals_stream(orders, users, products, store_path, checkpoint, trigger=trigger, on_changes=summarize)


# Browse ----------------------------------------------------------------------


def start_browse_stream(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    after_write: Callable[[int], None] | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Append enriched browse events to ``out_path`` (Parquet), insert-only: complete batches are never written again."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch, batch_id, checkpoint, may_repeat) as new:
            write_batch(enrich_browse_events(new, users, products), out_path, batch_id)
        if after_write is not None:
            after_write(batch_id)

    kept = kept_records(decode_messages(events, MESSAGE_SCHEMAS["browse"]))
    return start_batches(kept.where(event_time_millis("eventTime").isNotNull()), apply, checkpoint, trigger)


# Users, products and orders as one stream --------------------------------------


def start_live_sales(
    topics: dict[str, DataFrame],
    user_table_path: str,
    product_table_path: str,
    store_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """One job over the ``user``, ``product`` and ``order`` topic streams.

    Each micro-batch, decoded once:

    1. quarantines rejects;
    2. gives each order the user and product records current when it arrived: those of earlier batches
       for its ids, and the batch's own earlier ones (users and products before orders on equal timestamps);
    3. upserts the batch's records into both keyed tables;
    4. writes the new absolute totals of the groups it touches to the result store.

    Orders whose user or product had no record before them are dropped for good.
    """
    spark = topics["order"].sparkSession
    users_table = KeyedDimensionTable(spark, user_table_path, "user")
    products_table = KeyedDimensionTable(spark, product_table_path, "product")
    store = result_store(spark, store_path)

    def known(table: KeyedDimensionTable, records: DataFrame, ids: DataFrame, batch_id: int) -> DataFrame:
        """The batch's own records and those that earlier batches brought for these ids."""
        return table.records_before(batch_id, ids.dropna().distinct()).unionByName(records.select(*table.schema.fieldNames()))

    def as_of(orders: DataFrame, table: KeyedDimensionTable, known: DataFrame, topic: str, names: list[str]) -> DataFrame:
        """Orders with a record of their id before them, in struct ``__<topic>``."""
        orders = orders.where(F.col(f"{topic}ID").isNotNull())
        found = lookup_as_of(
            orders, known.select(table.key, *names, "__arrival.*"), f"{topic}ID", table.key, names, f"__{topic}",
            fact_rank=TOPIC_RANK["order"], version_rank=TOPIC_RANK[topic],
        )
        return found.where(F.col(f"__{topic}").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch, batch_id, checkpoint, may_repeat) as new:
            write_rejects(new, batch_id, rejects_path)
            of = lambda topic: kept_records(new.where(F.col("__source") == topic))
            users, products = _arrived(accepted_users(of("user"))), _arrived(accepted_products(of("product")))
            orders = of("order").select("userID", "productID", "productCount", "money", "buyDate", "timestamp", "partition", "offset")
            with (
                held(known(users_table, users, orders.select("userID"), batch_id)) as known_users,
                held(known(products_table, products, orders.select("productID"), batch_id)) as known_products,
            ):
                matched = as_of(orders, users_table, known_users, "user", ["uname"])
                matched = as_of(matched, products_table, known_products, "product", ["pname", "pt"])
                sums = group_totals(order_measures(matched).select("__user.uname", "__product.*", "buyDate", "__qty", "__rev"))
                users_table.upsert(batch_id, users)
                products_table.upsert(batch_id, products)
                with held(sums):
                    store.write(batch_id, store.changes(batch_id, sums))

    decoded = [decoded_once(messages, topic).withColumn("__source", F.lit(topic)) for topic, messages in topics.items()]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), decoded)
    return start_batches(merged, apply, checkpoint, trigger)
