"""Sales jobs over a shop folder: dimensions, lookups and order totals.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; none
collects data to the driver. Dimensions here are the *final* tables built from
the whole user and product topics, unless a function says otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.dimensions import USER_ATTRIBUTES, attribute_changes
from shopflow.operators.dimensions import user_versions as _user_versions
from shopflow.operators.lookup import lookup_as_of, lookup_join
from shopflow.operators.ordering import latest_per_key
from shopflow.operators.totals import bind_result_schema as bind_to_record
from shopflow.operators.totals import label_collisions as _label_collisions
from shopflow.operators.totals import (
    conflicting_keys,
    group_totals,
    matched_order_sums,
    order_measures,
    sales_totals,
    with_label,
)
from shopflow.plans.shop import ShopData
from shopflow.schemas import ARRIVAL_ORDER, TOTALS_KEYS

# Instant at which the dimension is shown "as of" (user_dimension_as_of).
DIMENSION_CUT = datetime(2026, 5, 7, 0, 0, 0, tzinfo=timezone.utc)
# Instant up to which orders and dimension records count (totals_as_of).
TOTALS_CUT = datetime(2026, 5, 7, 12, 0, 0, tzinfo=timezone.utc)

# Topic rank in the merged sequence: on equal timestamps users, then products, then orders.
TOPIC_RANK = {"user": 0, "product": 1, "order": 2}


# Dimensions ----------------------------------------------------------------


def normalize_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted user records with attributes as stored text (null written as "")."""
    users = ShopData(spark, data_dir).accepted_users()
    return users.select("partition", "offset", "uid", "uname", "sex", "address")


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final keyed user table: the last accepted record per user id, in arrival order."""
    return ShopData(spark, data_dir).user_table()


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final keyed product table: the last accepted record per product id."""
    return ShopData(spark, data_dir).product_table()


def user_dimension_as_of(spark: SparkSession, data_dir: str, cut: datetime = DIMENSION_CUT) -> DataFrame:
    """The keyed user table as it stood at ``cut``: messages up to that instant only."""
    return ShopData(spark, data_dir).user_table(cut)


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted user record with the span it was current: [valid_from, valid_to)."""
    return _user_versions(ShopData(spark, data_dir).accepted_users())


def dimension_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: user ids whose stored name, sex or address changed, and the number of changes.

    A change is an accepted user record that differs from the same id's
    previous record in arrival order; it is counted on the day it arrived. Each
    rename splits that user's later sales into new totals groups, so this sizes
    how often groups split.
    """
    changes = attribute_changes(ShopData(spark, data_dir).accepted_users(), "uid", list(USER_ATTRIBUTES.values()))
    # Whole days since the epoch, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    per_user = changes.groupBy(day.alias("day"), "uid").agg(F.count(F.lit(1)).alias("__n"))
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("changed_users"), F.sum("__n").alias("changes")
    )


# Order lookups -------------------------------------------------------------


def latest_order_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last message per order id in arrival order, with its fields and position."""
    orders = ShopData(spark, data_dir).orders().where(F.col("orderID").isNotNull())
    values = ["partition", "offset", "userID", "productID", "productCount", "money", "buyDate"]
    return latest_per_key(orders, ["orderID"], ARRIVAL_ORDER, values)


def resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids accepted in two or more distinct messages; totals count each of them."""
    orders = ShopData(spark, data_dir).orders().where(F.col("orderID").isNotNull())
    return (
        orders.groupBy("orderID")
        .agg(F.count(F.lit(1)).alias("messages"))
        .where(F.col("messages") >= 2)
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids accepted with two or more different contents (user, product, quantity, price or date).

    Totals count every accepted message, so such an id adds to the totals once
    per message; this lists each with its number of distinct accepted messages
    and of distinct contents.
    """
    content = ["userID", "productID", "productCount", "money", "buyDate"]
    return conflicting_keys(ShopData(spark, data_dir).orders(), "orderID", content)


def lookup_join_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted order with its user's stored attributes; a miss drops the order."""
    shop = ShopData(spark, data_dir)
    users = shop.user_table().select("rowKey", "f.uname", "f.sex", "f.address")
    joined = lookup_join(shop.orders(), users, "userID", broadcast=False)
    return joined.select("partition", "offset", "orderID", "userID", "uname", "sex", "address")


def lookup_join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted order with its user's name and its product's name and type."""
    shop = ShopData(spark, data_dir)
    users = shop.user_table().select(F.col("rowKey").alias("__ukey"), "f.uname")
    products = shop.product_table().select(F.col("rowKey").alias("__pkey"), "f.pname", "f.pt")
    with_product = lookup_join(shop.orders(), products, "productID", "__pkey")
    with_user = lookup_join(with_product, users, "userID", "__ukey", broadcast=False)
    return with_user.select(
        "partition", "offset", "orderID", "buyDate", "productCount", "money", "uname", "pname", "pt"
    )


def filter_matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose ids equal the ids stored inside the looked-up user and product rows."""
    shop = ShopData(spark, data_dir)
    users = shop.user_table().select(F.col("rowKey").alias("__ukey"), "f.uid")
    products = shop.product_table().select(F.col("rowKey").alias("__pkey"), "f.pid")
    joined = lookup_join(
        lookup_join(shop.orders(), products, "productID", "__pkey"), users, "userID", "__ukey", broadcast=False
    )
    matched = joined.where((F.col("userID") == F.col("uid")) & (F.col("productID") == F.col("pid")))
    return matched.select("partition", "offset", "orderID", "userID", "productID", "uid", "pid")


def lookup_join_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted order with its user's attributes as they stood when it arrived."""
    shop = ShopData(spark, data_dir)
    attrs = ["uname", "sex", "address"]
    orders = shop.orders().where(F.col("userID").isNotNull())
    enriched = lookup_as_of(
        orders.select("partition", "offset", "timestamp", "userID"),
        shop.accepted_users(),
        "userID",
        "uid",
        attrs,
        "__user",
        fact_rank=TOPIC_RANK["order"],
        version_rank=TOPIC_RANK["user"],
    )
    return enriched.where(F.col("__user").isNotNull()).select(
        "partition", "offset", "userID", *[F.col(f"__user.{a}").alias(a) for a in attrs]
    )


# Totals ---------------------------------------------------------------------


def order_totals_batch(spark: SparkSession, data_dir: str, exact_cents: bool = False) -> DataFrame:
    """Sales totals of the whole order topic against the final dimensions, in batch."""
    shop = ShopData(spark, data_dir)
    return sales_totals(shop.orders(), shop.user_table(), shop.product_table(), exact_cents=exact_cents)


def running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity total per group (64-bit; null when every quantity is null)."""
    return order_totals_batch(spark, data_dir).select(*TOTALS_KEYS, "productCount")


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue total per group: sum of price times quantity where both are known."""
    return order_totals_batch(spark, data_dir).select(*TOTALS_KEYS, "totalMoney")


def order_totals_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals with prices rounded to cents and revenue summed exactly in decimals."""
    return order_totals_batch(spark, data_dir, exact_cents=True)


def bind_result_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals fitted to the typed result record, columns bound by name.

    The query below emits its columns in an order of its own; binding by name
    puts each one in its place of the record whatever that order is.
    """
    totals = order_totals_batch(spark, data_dir)
    emitted = totals.select("totalMoney", "productName", "buyDate", "productCount", "userName", "productType")
    return bind_to_record(emitted)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every totals group with its display label."""
    return with_label(order_totals_batch(spark, data_dir))


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels shared by two or more distinct totals groups."""
    return _label_collisions(order_totals_batch(spark, data_dir))


def totals_as_of(spark: SparkSession, data_dir: str, cut: datetime = TOTALS_CUT) -> DataFrame:
    """Totals as they stood at ``cut``: orders and dimension records up to that instant."""
    shop = ShopData(spark, data_dir)
    orders = shop.orders().where(F.col("timestamp") <= F.lit(cut))
    return sales_totals(orders, shop.user_table(cut), shop.product_table(cut))


# Orders meeting changing dimensions -------------------------------------------


def orders_as_they_arrived(shop: ShopData) -> DataFrame:
    """Accepted orders with the user and product records current when each arrived.

    Adds struct columns ``__user`` (uname) and ``__product`` (pname, pt); a
    struct is null when no record of the id came before the order.
    """
    with_user = lookup_as_of(
        shop.orders(), shop.accepted_users(), "userID", "uid", ["uname"], "__user",
        fact_rank=TOPIC_RANK["order"], version_rank=TOPIC_RANK["user"],
    )
    return lookup_as_of(
        with_user, shop.accepted_products(), "productID", "pid", ["pname", "pt"], "__product",
        fact_rank=TOPIC_RANK["order"], version_rank=TOPIC_RANK["product"],
    )


def live_order_sums(shop: ShopData, exact_cents: bool = False) -> DataFrame:
    """Measures of the orders that met a user and a product on arrival, with their group columns."""
    arrived = orders_as_they_arrived(shop)
    matched = arrived.where(F.col("__user").isNotNull() & F.col("__product").isNotNull())
    return order_measures(matched, exact_cents).select(
        "__user.uname", "__product.pt", "__product.pname", "buyDate", "__qty", "__rev"
    )


def live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals where each order meets the dimensions as they stood when it arrived."""
    return group_totals(live_order_sums(ShopData(spark, data_dir)))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose live totals differ from a full recomputation, to decide when a backfill is due.

    Revenue is compared in exact cents. Both sides are summed in one aggregation,
    where null group values meet like any other.
    """
    shop = ShopData(spark, data_dir)
    live = live_order_sums(shop, exact_cents=True).withColumn("live", F.lit(True))
    recomputed = matched_order_sums(shop.orders(), shop.user_table(), shop.product_table(), exact_cents=True)
    keys = {"uname": "userName", "pt": "productType", "pname": "productName", "buyDate": "buyDate"}
    sides = {"live": F.col("live"), "recomputed": ~F.col("live")}
    sums = []
    for side, mine in sides.items():
        sums += [
            F.count(F.when(mine, 1)).alias(f"{side}_rows"),
            F.sum(F.when(mine, F.col("__qty"))).alias(f"{side}_count"),
            F.sum(F.when(mine, F.col("__rev"))).alias(f"{side}_money"),
        ]
    both = live.unionByName(recomputed.withColumn("live", F.lit(False))).groupBy(*keys).agg(*sums)
    same = F.col("live_count").eqNullSafe(F.col("recomputed_count")) & F.col("live_money").eqNullSafe(F.col("recomputed_money"))
    status = (
        F.when(F.col("recomputed_rows") == 0, "live_only")
        .when(F.col("live_rows") == 0, "recomputed_only")
        .when(~same, "changed")
    )
    return both.withColumn("status", status).where("status is not null").select(
        *[F.col(c).alias(name) for c, name in keys.items()],
        "status",
        *[F.col(f"{side}_{m}").cast(t).alias(f"{side}_{m}") for side in sides for m, t in (("count", "long"), ("money", "double"))],
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders the live totals drop, with the first reason that applies."""
    shop = ShopData(spark, data_dir)
    arrived = orders_as_they_arrived(shop)
    known_users = shop.accepted_users().select(F.col("uid").alias("__uid")).distinct()
    known_products = shop.accepted_products().select(F.col("pid").alias("__pid")).distinct()
    dropped = arrived.where(F.col("__user").isNull() | F.col("__product").isNull())
    dropped = dropped.join(known_users, dropped["userID"] == known_users["__uid"], "left")
    dropped = dropped.join(known_products, dropped["productID"] == known_products["__pid"], "left")
    reason = (
        F.when(F.col("__uid").isNull(), F.lit("user_missing"))
        .when(F.col("__user").isNull(), F.lit("user_late"))
        .when(F.col("__pid").isNull(), F.lit("product_missing"))
        .otherwise(F.lit("product_late"))
    )
    return dropped.select(
        "partition", "offset", "orderID", "userID", "productID", reason.alias("reason")
    )

