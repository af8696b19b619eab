"""Totals as a changelog: adds, retractions, upserts, window compaction and folding.

Orders are applied one at a time in arrival order. A group's first order
emits an *add* with its totals; an order that changes the totals emits a
*retraction* of the previous totals and an *add* of the new ones; an order that
leaves them unchanged (a zero or null quantity) emits nothing.

Running totals come from :func:`running_sums`, which splits a hot group's
sequence into time buckets instead of sorting it in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ordering import DEFAULT_BUCKET_SECONDS, running_sums
from shopflow.schemas import ARRIVAL_ORDER, TOTALS_KEYS

MEASURES = ["productCount", "totalMoney"]


def retract_changelog(
    orders: DataFrame,
    keys: Sequence[str] = tuple(TOTALS_KEYS),
    order_cols: Sequence[str] = tuple(ARRIVAL_ORDER),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Changelog rows ``partition, offset, timestamp, is_add, *keys, productCount, totalMoney``.

    ``orders`` holds one row per matched order with the group ``keys``, the
    arrival columns and ``productCount`` (int) and ``money`` (double).
    """
    measures = {
        "__n": F.lit(1),
        "productCount": F.col("productCount").cast("bigint"),
        "totalMoney": F.col("money") * F.col("productCount"),
    }
    base = orders.select(*keys, *order_cols, "productCount", "money")
    sums = running_sums(base, list(keys), list(order_cols), measures, bucket_seconds=bucket_seconds)
    first = F.col("__n_before").isNull()
    same = F.col("productCount").eqNullSafe(F.col("productCount_before")) & F.col("totalMoney").eqNullSafe(
        F.col("totalMoney_before")
    )
    changed = first | ~same
    add = F.struct(F.lit(True).alias("is_add"), F.col("productCount").alias("q"), F.col("totalMoney").alias("m"))
    retract = F.struct(
        F.lit(False).alias("is_add"),
        F.col("productCount_before").alias("q"),
        F.col("totalMoney_before").alias("m"),
    )
    rows = F.when(first, F.array(add)).when(changed, F.array(retract, add))
    exploded = sums.where(changed).select(*order_cols, *keys, F.explode(rows).alias("__c"))
    return exploded.select(
        "partition",
        "offset",
        "timestamp",
        F.col("__c.is_add").alias("is_add"),
        *keys,
        F.col("__c.q").alias("productCount"),
        F.col("__c.m").alias("totalMoney"),
    )


def changed_totals(changes: DataFrame, keys: Sequence[str] = tuple(TOTALS_KEYS)) -> DataFrame:
    """Changelog of one batch: retractions of the totals it replaces, and adds of the new ones.

    ``changes`` holds the new totals of the groups that changed and, in ``before``, the stored ones (null for a new group).
    """
    add = F.struct(F.lit(True).alias("is_add"), *MEASURES)
    retract = F.struct(F.lit(False).alias("is_add"), *[f"before.{m}" for m in MEASURES])
    rows = F.when(F.col("before").isNull(), F.array(add)).otherwise(F.array(retract, add))
    return changes.select(*keys, F.explode(rows).alias("__c")).select(*keys, "__c.*")


def changelog_upserts(changelog: DataFrame) -> DataFrame:
    """The add rows only: an upsert stream of each group's new totals."""
    return changelog.where(F.col("is_add")).drop("is_add")


def window_compaction(
    upserts: DataFrame,
    window_seconds: int,
    keys: Sequence[str] = tuple(TOTALS_KEYS),
    order_cols: Sequence[str] = tuple(ARRIVAL_ORDER),
) -> DataFrame:
    """Per tumbling window of arrival time, each changed group's latest totals in it."""
    w = F.window("timestamp", f"{window_seconds} seconds")
    latest = F.max_by(F.struct(*MEASURES), F.struct(*order_cols)).alias("__t")
    return (
        upserts.groupBy(w.start.alias("window_start"), *keys)
        .agg(latest)
        .select("window_start", *keys, *[F.col(f"__t.{m}").alias(m) for m in MEASURES])
    )


def fold_changelog(changelog: DataFrame, keys: Sequence[str] = tuple(TOTALS_KEYS)) -> DataFrame:
    """Apply adds and retractions: what survives per group is its final totals.

    Each retraction cancels one earlier add of identical totals, so counting
    adds minus retractions per ``(group, totals)`` leaves exactly one surviving
    row per group. The fold is an ordinary aggregation with exact matching of
    the totals, so it does not drift the way re-adding doubles would.
    """
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    net = changelog.groupBy(*keys, *MEASURES).agg(F.sum(sign).alias("__net"))
    return net.where(F.col("__net") > 0).select(*keys, *MEASURES)
