"""Topic sources: the broker's messages as batch or streaming DataFrames.

Three ways in, one envelope out (``value, topic, partition, offset, timestamp``):

* :func:`read_topic_export` reads a folder or file of exported messages in batch.
* :func:`read_topic_stream` reads the same exports as a file stream; new files
  are picked up as they land and the read positions live in the checkpoint.
* :func:`read_kafka_topic` reads a live Kafka topic (needs Spark's Kafka connector).

Exports may hold a message more than once (a replayed read).
:func:`distinct_messages` and, for streams, :class:`SeenOffsets` keep one copy per
``(topic, partition, offset)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from shopflow.schemas import ENVELOPE
from shopflow.sinks.batches import read_batches, write_batch

# Table name of each topic's export, by short topic name.
TOPIC_TABLES = {
    "user": "user_topic",
    "product": "product_topic",
    "order": "order_topic",
    "browse": "browse_topic",
}


def topic_path(data_dir: str, topic: str) -> str:
    """Path of a topic export inside a folder of shop tables."""
    return f"{data_dir.rstrip('/')}/{TOPIC_TABLES[topic]}.parquet"


def read_topic_export(spark: SparkSession, path: str) -> DataFrame:
    """Exported messages of one topic, in batch, with the declared envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exported messages of one topic as a stream; each new file is read once.

    ``path`` is a folder that export files land in, or a single export file
    (then its folder is watched for files of exactly that name).
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """A live Kafka topic as a stream of raw messages; message keys are dropped."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


# Offsets that are compared within one task; ranges end where a block of them does.
OFFSET_BLOCK = 1 << 20
# Column with the number of a message's block of offsets.
BLOCK = "__block"

_RANGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)


class SeenOffsets:
    """The offsets that a stream has read, as ranges, to drop copies that arrive later.

    Every batch writes the ranges known after it. Their number grows with the gaps in the offsets (and by one in a million
    offsets), not with the messages. A live Kafka topic holds each offset once and Spark never reads one twice, so
    streams over it need none of this.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _before(self, batch_id: int) -> DataFrame:
        ranges = read_batches(self.spark, self.path, _RANGES, batch_id)
        return ranges.where(F.col("batch") == batch_id - 1).drop("batch")

    def unseen(self, batch_id: int, messages: DataFrame) -> DataFrame:
        """One copy of each message that no earlier batch held, with the number of its block of offsets in ``__block``."""
        known = self._before(batch_id).select("topic", "partition", F.col("first").alias("offset"), F.col("last").alias("__last"))
        both = messages.withColumn("__last", F.col("offset")).withColumn("__sent", F.lit(True))
        both = _with_block(both.unionByName(known.withColumn("__sent", F.lit(False)), allowMissingColumns=True))
        # A known range comes before the message at its first offset.
        reached = both.withColumn("__reach", F.max("__last").over(_in_block("__sent").rowsBetween(Window.unboundedPreceding, -1)))
        new = F.col("__reach").isNull() | (F.col("__reach") < F.col("offset"))
        return reached.where(F.col("__sent") & new).select(*messages.columns, BLOCK)

    def add(self, batch_id: int, messages: DataFrame) -> None:
        """Note the offsets of a batch, as :meth:`unseen` gave it; only then does the next batch know them.

        The batch's offsets become ranges where its blocks lie; only these ranges are shuffled to meet the known ones.
        """
        sent = merged_ranges(messages.select("topic", "partition", BLOCK, F.col("offset").alias("first"), F.col("offset").alias("last")))
        known = _with_block(self._before(batch_id), "first")
        write_batch(merged_ranges(known.unionByName(sent)).select(*_RANGES.fieldNames()), self.path, batch_id)


def _with_block(rows: DataFrame, offset: str = "offset") -> DataFrame:
    return rows.withColumn(BLOCK, F.floor(F.col(offset) / OFFSET_BLOCK))


def _in_block(*ties: str, offset: str = "offset") -> WindowSpec:
    return Window.partitionBy("topic", "partition", BLOCK).orderBy(offset, *ties)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets, joined within their block where one follows or overlaps another."""
    order = _in_block(offset="first")
    ranges = ranges.withColumn("__reach", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    apart = F.col("__reach").isNull() | (F.col("__reach") < F.col("first") - 1)
    run = F.sum(F.when(apart, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = ranges.withColumn("__run", run).groupBy("topic", "partition", BLOCK, "__run")
    return runs.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__run")


def distinct_messages(messages: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per message; copies of a message are identical in every column.

    Without ``id_cols`` the whole row is the grouping key, which keeps a hash
    aggregate (no sort) and drops copies inside each task before the shuffle, so
    a message replayed many times costs at most one row per task on the wire.
    With ``id_cols`` one arbitrary row per id is kept (as streaming de-duplication
    does), for inputs whose copies may differ outside the id.
    """
    if id_cols is None:
        return messages.distinct()
    return messages.dropDuplicates(id_cols)
