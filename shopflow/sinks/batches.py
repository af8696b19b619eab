"""Parquet folders that streams write batch by batch, and totals kept in them.

A stream writes what a micro-batch brings under ``<path>/batch=<id>``. A batch that is replayed after a
failure writes its folder anew unless it was complete; complete folders never change, so readers may use
them at any time. Tables are plain aggregations over the folders: the last row or the last total of each key.

One stream writes to a path. Where a table format such as Delta Lake or Iceberg is available, ``MERGE INTO``
does the same job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
PART = "part"

# Folders into which a batch's rows are dealt by a hash, so that a reader of few keys opens few files.
PARTS = 32


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows kept in memory or on disk while several writes use them."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """False only for a missing path; every other read error is raised."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def part_of(*columns: str) -> Column:
    """Number of the part that holds the rows with these values."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


def parts_to_read(spark: SparkSession, path: str, rows: DataFrame, column: str) -> list[int]:
    """Parts of a table that can hold the rows' values of a column; before its first batch, ``rows`` are not read for that."""
    if not path_exists(spark, path):
        return []
    return [row[0] for row in rows.select(part_of(column)).distinct().collect()]


def batch_complete(spark: SparkSession, path: str, batch_id: int) -> bool:
    return path_exists(spark, f"{path}/{BATCH}={batch_id}/_SUCCESS")


def write_batch(rows: DataFrame, path: str, batch_id: int, part_by: Sequence[str] = ()) -> None:
    """Write a batch's rows, unless that batch is already complete; ``part_by`` deals them into parts."""
    if batch_complete(rows.sparkSession, path, batch_id):
        return
    folder = f"{path}/{BATCH}={batch_id}"
    if part_by:
        rows.withColumn(PART, part_of(*part_by)).write.mode("overwrite").partitionBy(PART).parquet(folder)
    else:
        rows.write.mode("overwrite").parquet(folder)


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None, parts: Sequence[int] | None = None
) -> DataFrame:
    """Rows of all batches, or of those before one, with their ``batch``; empty if there are none.

    ``parts`` names the parts to open, for tables written with them.
    """
    columns = [*schema.fields, T.StructField(BATCH, T.LongType())]
    if not path_exists(spark, path):
        # Spark sees from the limit that there are no rows, and leaves out the joins and scans that they would need.
        return spark.createDataFrame([], T.StructType(columns)).limit(0)
    if parts is not None:
        columns.append(T.StructField(PART, T.IntegerType()))
    rows = spark.read.schema(T.StructType(columns)).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    if parts is not None:
        rows = rows.where(F.col(PART).isin(list(parts)))
    return rows.select(*schema.fieldNames(), BATCH)


class RunningSums:
    """Sums per key that batches add to.

    Every batch writes the new absolute sums of the keys it touches. They are dealt into parts by ``part_by``;
    choose a column of which a batch holds few values, such as a day, and a batch reads only those parts of
    the earlier sums.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], part_by: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.measures = [n for n in schema.fieldNames() if n not in self.keys]
        self.part_by = part_by

    def changes(self, batch_id: int, added: DataFrame) -> DataFrame:
        """The keys in ``added`` with their new sums and, in struct ``before``, those of the batches before this one.

        A sum without any value is null; ``before`` is null for a new key. One aggregation, no join.
        """
        parts = parts_to_read(self.spark, self.path, added, self.part_by)
        earlier = self._latest(read_batches(self.spark, self.path, self.schema, batch_id, parts))
        both = earlier.withColumn("__new", F.lit(False)).unionByName(added.withColumn("__new", F.lit(True)))
        old = F.struct(*self.measures)
        sums = both.groupBy(*self.keys).agg(
            *[F.sum(m).alias(m) for m in self.measures],
            F.max(F.when(~F.col("__new"), old)).alias("before"),
            F.max("__new").alias("__new"),
        )
        return sums.where("__new").drop("__new")

    def holds(self, batch_id: int) -> bool:
        """Whether a batch's sums are all stored."""
        return batch_complete(self.spark, self.path, batch_id)

    def write(self, batch_id: int, sums: DataFrame) -> None:
        """Store the new sums of a batch's keys."""
        write_batch(sums.select(*self.schema.fieldNames()), self.path, batch_id, [self.part_by])

    def read(self) -> DataFrame:
        """The sums of every key."""
        return self._latest(read_batches(self.spark, self.path, self.schema))

    def written(self) -> DataFrame:
        """What each batch wrote, with its ``batch``."""
        return read_batches(self.spark, self.path, self.schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*self.measures), BATCH).alias("__last")
        return rows.groupBy(*self.keys).agg(last).select(*self.keys, "__last.*")
