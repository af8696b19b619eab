"""Browse-flow jobs: store scans, lookups and the enrichment of page events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.times import event_time_millis
from shopflow.operators.lookup import lookup_join
from shopflow.plans.shop import ShopData

ENRICHED_COLUMNS = [
    "userID",
    "eventTime",
    "eventType",
    "productID",
    "productPrice",
    "userName",
    "userAge",
    "productName",
    "productCategory",
]


def keyed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed browse user store: text row key and the ``f1`` family, as stored."""
    return ShopData(spark, data_dir).browse_users()


def jdbc_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational product table with its declared all-text schema, every row kept."""
    return ShopData(spark, data_dir).browse_products()


def project_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the user family renamed: ``f1.name`` as userName, ``f1.age`` as userAge."""
    users = ShopData(spark, data_dir).browse_users()
    return users.select("uid", F.col("f1.name").alias("userName"), F.col("f1.age").alias("userAge"))


def valid_browse_events(shop: ShopData) -> DataFrame:
    """Decoded browse events whose event time is valid, with ``eventTimeTimestamp``."""
    events = shop.records("browse").withColumn("eventTimeTimestamp", event_time_millis("eventTime"))
    return events.where(F.col("eventTimeTimestamp").isNotNull())


def enrich_browse_events(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Join events to the user store (one row per key) and every matching product row.

    Repeated product keys fan an event out; misses drop it; null keys never match.
    """
    user_side = users.select(
        F.col("uid").alias("__uid"), F.col("f1.name").alias("userName"), F.col("f1.age").alias("userAge")
    )
    product_side = products.select(
        F.col("pid").alias("__pid"), "productName", "productCategory"
    )
    with_product = lookup_join(events, product_side, "productID", "__pid")
    with_user = lookup_join(with_product, user_side, "userID", "__uid")
    return with_user.select(*ENRICHED_COLUMNS)


def browse_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validly timed browse event with user name and age and product name and category."""
    shop = ShopData(spark, data_dir)
    return enrich_browse_events(valid_browse_events(shop), shop.browse_users(), shop.browse_products())


def lookup_join_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded browse event with every product row of its key (no time check)."""
    shop = ShopData(spark, data_dir)
    products = shop.browse_products().select(
        F.col("pid").alias("__pid"), "productName", "productCategory", "updatedAt"
    )
    joined = lookup_join(shop.records("browse"), products, "productID", "__pid")
    return joined.select("partition", "offset", "productID", "productName", "productCategory", "updatedAt")


def product_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys with several rows: all rows, and distinct full rows (null equals null)."""
    products = ShopData(spark, data_dir).browse_products().where(F.col("pid").isNotNull())
    per_row = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy("pid")
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def unmatched_browse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded browse events that enrichment drops, with the first reason that applies."""
    shop = ShopData(spark, data_dir)
    events = shop.records("browse").withColumn("__millis", event_time_millis("eventTime"))
    users = shop.browse_users().select(F.col("uid").alias("__uid")).distinct()
    products = shop.browse_products().where(F.col("pid").isNotNull()).select(F.col("pid").alias("__pid")).distinct()
    checked = events.join(users, events["userID"] == users["__uid"], "left")
    checked = checked.join(products, checked["productID"] == products["__pid"], "left")
    reason = (
        F.when(F.col("__millis").isNull(), F.lit("bad_time"))
        .when(F.col("__uid").isNull(), F.lit("user_missing"))
        .when(F.col("__pid").isNull(), F.lit("product_missing"))
    )
    return checked.select("partition", "offset", "userID", "productID", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def browse_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per browsed product and event type (as sent): distinct events and distinct users.

    Copies of a message count once; a null product, type or user stays its own
    value (a null user is not counted as a user). Both steps are partial
    (map-side) aggregates, first per (product, type, user), then per
    (product, type), so a product most users look at never lands in one task.
    """
    events = ShopData(spark, data_dir).records("browse")
    per_user = events.groupBy("productID", "eventType", "userID").agg(F.count(F.lit(1)).alias("__n"))
    return per_user.groupBy("productID", "eventType").agg(
        F.sum("__n").alias("events"), F.count("userID").alias("users")
    )


# Longest pause between two events of one visit.
SESSION_GAP_MINUTES = 30


def browse_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's visits: runs of events with no pause longer than the gap.

    Events of one user within one clock interval as wide as the gap always
    belong together. They are reduced to one row per interval first, so
    visits are found in a few rows per user and day however busy the user is.
    """
    gap = gap_minutes * 60_000
    slot = ["userID", "slot"]
    per_product = (
        valid_browse_events(ShopData(spark, data_dir))
        .where(F.col("userID").isNotNull())
        .withColumn("slot", F.floor(F.col("eventTimeTimestamp") / gap))
        .groupBy(*slot, "productID")
        .agg(
            F.min("eventTimeTimestamp").alias("first"),
            F.max("eventTimeTimestamp").alias("last"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.lower("eventType") == "purchase", 1)).alias("purchases"),
        )
    )
    by_time = Window.partitionBy("userID").orderBy("slot")
    starts_visit = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    visits = (
        per_product.groupBy(*slot)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", F.when(starts_visit, F.col("first")))
        .select(*slot, F.last("start", ignorenulls=True).over(by_time).alias("start"))
    )
    return (
        per_product.join(visits, slot)
        .groupBy("userID", "start", "productID")
        .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
        .groupBy("userID", "start")
        .agg(
            F.timestamp_millis(F.max("last")).alias("session_end"),
            F.sum("events").alias("events"),
            F.count("productID").alias("products"),
            F.sum("purchases").alias("purchases"),
        )
        .select("userID", F.timestamp_millis("start").alias("session_start"), "session_end", "events", "products", "purchases")
    )
