"""Jobs that bring a customer's orders and browsing together.

The order flow numbers users and products; the browse flow names them
``user_<number>`` and ``product_<number>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.decode import KEPT
from shopflow.functions.times import event_time_millis
from shopflow.operators.totals import order_measures, sum_measures
from shopflow.plans.browse import valid_browse_events
from shopflow.plans.shop import ShopData


def browse_name(prefix: str, number: str) -> Column:
    """The browse flow's name of a numbered user or product."""
    return F.concat(F.lit(f"{prefix}_"), F.col(number).cast("string"))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spending and browsing of every registered user, by user id.

    Orders count when the totals count them. Orders and events are summed up before the joins, so a
    busy user reaches them as a few rows.
    """
    shop = ShopData(spark, data_dir)
    bought = (
        order_measures(shop.orders().where("userID is not null and productID is not null"))
        .groupBy("userID", "productID")
        .agg(*sum_measures(), F.count(F.lit(1)).alias("orders"), F.max("timestamp").alias("last_order"))
        .join(shop.product_table().select(F.col("rowKey").alias("productID")), "productID", "left_semi")
        .groupBy("userID")
        .agg(*sum_measures(), F.sum("orders").alias("orders"), F.max("last_order").alias("last_order"))
    )
    browsed = (
        valid_browse_events(shop)
        .groupBy(F.col("userID").alias("browser"))
        .agg(F.count(F.lit(1)).alias("browse_events"), F.timestamp_millis(F.max("eventTimeTimestamp")).alias("last_browse"))
    )
    users = shop.user_table().select(F.col("rowKey").alias("userID"), "f.uname", "f.sex", "f.address")
    return (
        users.join(bought, "userID", "left")
        .withColumn("browser", browse_name("user", "userID"))
        .join(browsed, "browser", "left")
        .select(
            "userID",
            "uname",
            "sex",
            "address",
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.col("__qty").alias("productCount"),
            F.col("__rev").alias("totalMoney"),
            "last_order",
            F.coalesce("browse_events", F.lit(0)).alias("browse_events"),
            "last_browse",
        )
    )


def browse_number(prefix: str, name: str) -> Column:
    """The number in the browse flow's name of a user or product; null if it names none."""
    number = F.substring(F.col(name), len(prefix) + 2, 11).try_cast("int")
    return F.when(F.col(name) == F.concat(F.lit(f"{prefix}_"), number.cast("string")), number)


# Width of the time buckets that split a busy user and product's orders and events.
LINK_BUCKET_SECONDS = 3600


def browse_order_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the browse events of the same user and product, and the latest one before it.

    Events and orders are put into one sequence per user and product, events
    first on equal times, and counted along it. No order is paired with each
    of its events, and a busy sequence is split by time. Messages are dealt out
    once, by their place in that sequence: copies are dropped there, too.
    """
    shop = ShopData(spark, data_dir)
    kept = lambda topic: shop.decoded(topic).where(F.col("outcome") == KEPT)
    message = ["timestamp", "topic", "partition", "offset"]
    sent = F.struct(
        browse_number("user", "userID").alias("userID"),
        browse_number("product", "productID").alias("productID"),
        F.timestamp_millis(event_time_millis("eventTime")).alias("timestamp"),
    )
    events = (
        kept("browse")
        .select(F.explode(F.array(sent)).alias("sent"), *message[1:], "eventType")  # read once, not in every filter below
        .select("sent.*", *message[1:], "eventType", F.lit(False).alias("is_order"))
        .where("timestamp is not null")
    )
    orders = kept("order").select("userID", "productID", *message, F.lit(None).cast("string").alias("eventType"), F.lit(True).alias("is_order"))
    place = ["userID", "productID", "bucket"]
    rows = (
        orders.unionByName(events)
        .where("userID is not null and productID is not null")
        .withColumn("bucket", F.coalesce(F.floor(F.unix_seconds("timestamp") / LINK_BUCKET_SECONDS), F.lit(0)))
        .repartition(*place)
        .distinct()
    )
    event = F.when(~F.col("is_order"), F.struct("timestamp", "partition", "offset", "eventType"))
    pair = Window.partitionBy("userID", "productID")
    earlier = pair.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy(*place)
        .agg(F.count(event).alias("n"), F.max(event).alias("last"))
        .select(
            *place,
            F.sum("n").over(pair).alias("events"),
            F.sum("n").over(earlier).alias("carried"),
            F.last("last", ignorenulls=True).over(earlier).alias("carried_last"),
        )
        .where("events > 0")
    )
    so_far = Window.partitionBy(*place).orderBy("timestamp", "is_order", "partition", "offset").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("seen", F.count(event).over(so_far)).withColumn("last", F.last(event, ignorenulls=True).over(so_far))
    latest = F.coalesce("last", "carried_last")
    return (
        counted.where("is_order")
        .join(buckets, place)
        .select(
            "partition",
            "offset",
            "userID",
            "productID",
            "events",
            (F.col("seen") + F.coalesce("carried", F.lit(0))).alias("events_before"),
            latest["partition"].alias("last_partition"),
            latest["offset"].alias("last_offset"),
            latest["eventType"].alias("last_type"),
        )
    )
