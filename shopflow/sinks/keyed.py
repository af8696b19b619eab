"""Keyed dimension tables (users, products) kept current by upserts.

Stored rows carry, besides the attributes, the arrival position of the record
they came from (``__arrival``: timestamp, partition, offset). Per key, the table
shows whichever stored row arrived last, so the last
write in arrival order wins however the records were cut into batches, and
nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.ordering import latest_per_key
from shopflow.sinks.batches import parts_to_read, read_batches, write_batch

_ARRIVAL = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

STORED_USERS = T.StructType(
    [
        T.StructField("uid", T.IntegerType()),
        T.StructField("uname", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("__arrival", _ARRIVAL),
    ]
)

STORED_PRODUCTS = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("pname", T.StringType()),
        T.StructField("pt", T.StringType()),
        T.StructField("__arrival", _ARRIVAL),
    ]
)

_LAYOUT = {"user": ("uid", STORED_USERS), "product": ("pid", STORED_PRODUCTS)}


class KeyedDimensionTable:
    """A user or product table: one row per id, last arrival wins.

    A batch writes only its own rows, dealt into parts by id. All records of an id stay on disk, so facts that
    arrive late still find the record before them.
    """

    def __init__(self, spark: SparkSession, path: str, topic: str):
        self.spark = spark
        self.path = path
        self.key, self.schema = _LAYOUT[topic]
        self.attributes = [f.name for f in self.schema.fields if f.name not in (self.key, "__arrival")]

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Apply rows (key, attributes, ``__arrival``) as batch ``batch_id``; idempotent."""
        write_batch(rows.select(*self.schema.fieldNames()), self.path, batch_id, [self.key])

    def records_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Records of the ids in ``keys`` (one column) from the batches before ``batch_id``; opens only their parts."""
        keys = keys.toDF(self.key)
        parts = parts_to_read(self.spark, self.path, keys, self.key)
        records = read_batches(self.spark, self.path, self.schema, batch_id, parts).select(*self.schema.fieldNames())
        return records.join(keys, self.key, "left_semi")

    def keyed_rows(self) -> DataFrame:
        """The table as readers see it: ``rowKey`` and the column family ``f``."""
        rows = read_batches(self.spark, self.path, self.schema)
        latest = latest_per_key(rows, [self.key], ["__arrival"], self.attributes)
        return latest.select(
            F.col(self.key).alias("rowKey"),
            F.struct(F.col(self.key), *[F.col(a) for a in self.attributes]).alias("f"),
        )
