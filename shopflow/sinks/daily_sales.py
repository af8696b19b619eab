"""Sales per product type and purchase day, kept current from changes of the order totals.

The table keeps one row per product type, day and buyer name, to which every
batch adds what its changelog brings: adds count up, retractions count down. A day's sales are the
sums of its few rows per buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sinks.batches import RunningSums, held

_KEYS = ["productType", "buyDate", "userName"]
_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in _KEYS]
    + [T.StructField(n, T.LongType()) for n in ("groups", "counted", "priced", "productCount")]
    + [T.StructField("totalMoney", T.DoubleType())]
)


class DailySales:
    """The summary table; ``apply`` takes a batch's changelog, ``read`` gives the sales."""

    def __init__(self, spark: SparkSession, path: str):
        self.sums = RunningSums(spark, path, _SCHEMA, _KEYS, part_by="buyDate")

    def apply(self, batch_id: int, changelog: DataFrame) -> None:
        """Take retracted totals out of the summary and new ones in; idempotent per batch."""
        sign = F.when(F.col("is_add"), 1).otherwise(-1)
        known = lambda measure: F.sum(F.when(F.col(measure).isNotNull(), sign))
        added = changelog.groupBy(*_KEYS).agg(
            F.sum(sign).alias("groups"),
            known("productCount").alias("counted"),
            known("totalMoney").alias("priced"),
            F.sum(sign * F.col("productCount")).alias("productCount"),
            F.sum(sign * F.col("totalMoney")).alias("totalMoney"),
        )
        with held(added):
            self.sums.write(batch_id, self.sums.changes(batch_id, added))

    def read(self) -> DataFrame:
        """``productType, buyDate, productCount, totalMoney, buyers``; a measure no group knows is null."""
        measure = lambda name, known: F.when(F.sum(known) > 0, F.sum(name)).alias(name)
        return (
            self.sums.read()
            .where("groups > 0")
            .groupBy("productType", "buyDate")
            .agg(measure("productCount", "counted"), measure("totalMoney", "priced"), F.count("userName").alias("buyers"))
        )
