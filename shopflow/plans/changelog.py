"""Changelog jobs: the totals as adds and retractions, upserts, compaction and folding.

Orders and dimensions are those of the batch totals: accepted orders against
the final user and product tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changelog as cl
from shopflow.operators.lookup import lookup_join
from shopflow.plans.shop import ShopData
from shopflow.schemas import TOTALS_KEYS

# Width of the windows changed totals are compacted into.
COMPACTION_SECONDS = 10


def matched_orders(shop: ShopData) -> DataFrame:
    """Accepted orders matching both final dimensions, with their group columns."""
    orders = shop.orders().where(F.col("userID").isNotNull() & F.col("productID").isNotNull())
    products = shop.product_table().select(F.col("rowKey").alias("__pkey"), "f.pname", "f.pt")
    users = shop.user_table().select(F.col("rowKey").alias("__ukey"), "f.uname")
    # Users first: their join is the one that shuffles orders, which then have no product texts to carry yet.
    joined = lookup_join(lookup_join(orders, users, "userID", "__ukey", broadcast=False), products, "productID", "__pkey")
    return joined.select(
        "partition",
        "offset",
        "timestamp",
        F.col("uname").alias("userName"),
        F.col("pt").alias("productType"),
        F.col("pname").alias("productName"),
        "buyDate",
        "productCount",
        "money",
    )


def _changelog(shop: ShopData) -> DataFrame:
    return cl.retract_changelog(matched_orders(shop))


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals as a changelog: adds for new groups, retraction plus add for changed ones."""
    return _changelog(ShopData(spark, data_dir)).drop("timestamp")


def changelog_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add rows of the changelog: one upsert per order that changed its group."""
    return cl.changelog_upserts(_changelog(ShopData(spark, data_dir))).drop("timestamp")


def window_compaction(spark: SparkSession, data_dir: str, seconds: int = COMPACTION_SECONDS) -> DataFrame:
    """Per window of arrival time, the latest totals of each group that changed in it."""
    upserts = cl.changelog_upserts(_changelog(ShopData(spark, data_dir)))
    return cl.window_compaction(upserts, seconds)


def changelog_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals table rebuilt from the changelog by applying adds and retractions."""
    folded = cl.fold_changelog(_changelog(ShopData(spark, data_dir)))
    return folded.select(*TOTALS_KEYS, "productCount", "totalMoney")
