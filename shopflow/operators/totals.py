"""Sales totals: quantity and revenue per user name, product type, product name and day.

Rules shared by every form (batch, streaming, as-of, changelog):

* Groups use the stored names (``uname``, ``pt``, ``pname``) and the order's
  ``buyDate`` text; users sharing a name merge, nulls form their own group.
* ``productCount`` sums non-null quantities as BIGINT, null if there are none.
* ``totalMoney`` sums ``money * productCount`` over orders where both are
  non-null, null if there are none. Zero and negative quantities count.

Orders are first reduced per ``(userID, productID, buyDate)`` and only then
joined to the dimensions, so a user with a large share of all orders reaches
the joins as a handful of rows per product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.attributes import composite_key
from shopflow.operators.lookup import lookup_join
from shopflow.schemas import TOTALS, TOTALS_KEYS

# Decimal type money is rounded into for exact revenue: 2 places, wide integer part.
CENTS = "decimal(38,2)"


def order_measures(orders: DataFrame, exact_cents: bool = False) -> DataFrame:
    """Add the per-order measures ``__qty`` (BIGINT) and ``__rev`` (revenue)."""
    qty = F.col("productCount").cast("bigint")
    if exact_cents:
        cents = F.col("money").cast(CENTS)  # raises where a price has no room, never drops it
        rev = (cents * F.col("productCount").cast("decimal(10,0)")).cast(CENTS)
    else:
        rev = F.col("money") * F.col("productCount")
    return orders.withColumn("__qty", qty).withColumn("__rev", rev)


def sum_measures() -> list[Column]:
    return [F.sum("__qty").alias("__qty"), F.sum("__rev").alias("__rev")]


def matched_order_sums(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    exact_cents: bool = False,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Orders reduced per (userID, productID, buyDate) and joined to both dimensions.

    Columns: ``uname, pt, pname, buyDate, __qty, __rev``. ``users`` and
    ``products`` are keyed tables (``rowKey``, ``f``).
    """
    keyed = orders.where(F.col("userID").isNotNull() & F.col("productID").isNotNull())
    partial = (
        order_measures(keyed, exact_cents)
        .groupBy("userID", "productID", "buyDate")
        .agg(*sum_measures())
    )
    prod = products.select(F.col("rowKey").alias("__pkey"), "f.pname", "f.pt")
    user = users.select(F.col("rowKey").alias("__ukey"), "f.uname")
    # Users first: usually the larger table, whose join shuffles the sums; they then have no product texts to carry yet.
    with_user = lookup_join(partial, user, "userID", "__ukey", broadcast=False)
    with_product = lookup_join(with_user, prod, "productID", "__pkey", broadcast_products)
    return with_product.select("uname", "pt", "pname", "buyDate", "__qty", "__rev")


def group_totals(sums: DataFrame, exact_cents: bool = False) -> DataFrame:
    """Final totals per group from rows of ``uname, pt, pname, buyDate, __qty, __rev``."""
    grouped = sums.groupBy(
        F.col("uname").alias("userName"),
        F.col("pt").alias("productType"),
        F.col("pname").alias("productName"),
        "buyDate",
    ).agg(*sum_measures())
    return bind_result_schema(
        grouped.withColumnRenamed("__qty", "productCount").withColumnRenamed("__rev", "totalMoney")
    )


def sales_totals(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    exact_cents: bool = False,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Totals of the accepted orders that match both dimensions.

    ``exact_cents`` rounds each price to cents (half away from zero, from the
    price's decimal form) and sums in exact decimal arithmetic, so the result
    does not depend on row order or partitioning.
    """
    sums = matched_order_sums(orders, users, products, exact_cents, broadcast_products)
    return group_totals(sums, exact_cents)


def bind_result_schema(df: DataFrame) -> DataFrame:
    """Fit a totals query's output to the typed result record, binding columns by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOTALS.fields])


def with_label(totals: DataFrame) -> DataFrame:
    """Totals groups with their display label (``:``-joined, null written as ``null``)."""
    return totals.select(*TOTALS_KEYS, composite_key(*TOTALS_KEYS).alias("label"))


def label_collisions(totals: DataFrame) -> DataFrame:
    """Labels carried by two or more distinct groups, with the number of groups.

    Groups are already distinct (null-safe) in a totals table.
    """
    labelled = with_label(totals)
    return (
        labelled.groupBy("label")
        .agg(F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") >= 2)
    )


def conflicting_keys(records: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Keys whose records carry two or more different ``content`` tuples.

    Returns the key, its number of records (``messages``) and of distinct
    contents (``versions``); null keys are left out, null content values
    compare equal. Both steps are partial (map-side) aggregates, first per
    (key, content), then per key, so a much-repeated key is never one task's work.
    """
    keyed = records.where(F.col(key).isNotNull())
    variants = keyed.groupBy(key, *content).agg(F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy(key)
        .agg(F.sum("__n").alias("messages"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


__all__ = [
    "bind_result_schema",
    "conflicting_keys",
    "group_totals",
    "label_collisions",
    "matched_order_sums",
    "order_measures",
    "sales_totals",
    "with_label",
]
