"""Lookup joins: enrich a stream of facts with dimension rows.

A lookup is an inner equi-join of facts to a dimension. Spark broadcasts the
dimension when file sizes, or sizes measured at run time, prove it small;
otherwise the join shuffles both sides on the key, and adaptive execution
splits a hot key's partition (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ordering import DEFAULT_BUCKET_SECONDS, carry_latest

# Versions up to which a key's facts are compared with each of its versions.
FEW_VERSIONS = 1000


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str = "rowKey",
    broadcast: bool | None = None,
) -> DataFrame:
    """Inner join of each fact to the dimension rows whose key equals its key.

    A miss drops the fact; a repeated dimension key fans the fact out; null keys
    never match. ``broadcast=True`` forces a broadcast; otherwise Spark decides.
    """
    side = F.broadcast(dim) if broadcast else dim
    return facts.join(side, facts[fact_key] == side[dim_key], "inner")


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    value_cols: Sequence[str],
    out: str,
    fact_rank: int = 1,
    version_rank: int = 0,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Give each fact the values of the latest version of its key that arrived before it.

    Both stand in one sequence ordered by ``(timestamp, rank, partition, offset)``; on
    equal timestamps the lower rank comes first (versions before the facts they feed).
    ``out`` is a struct of ``value_cols``, null when no version came before or the fact
    has no key. Later versions never revise a fact.

    A version holds until the next one of its key, so facts are joined to these spans: one
    shuffle, in which Spark splits a hot key. Keys with more than ``FEW_VERSIONS`` versions
    are scanned in order instead, by time bucket, so no fact meets a long list of versions.
    Whether there are such keys is counted at once, when the lookup is planned.
    """
    named = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).alias("__key"), "timestamp", "partition", "offset", *value_cols
    )
    busy = named.groupBy("__key").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > FEW_VERSIONS).select("__key")
    keyed = facts.withColumn("__key", F.col(fact_key))
    versions_first = fact_rank > version_rank
    if busy.isEmpty():
        return _lookup_by_span(keyed, named, value_cols, out, versions_first).select(*facts.columns, out)
    few = _lookup_by_span(
        keyed.join(busy, "__key", "left_anti"), named.join(busy, "__key", "left_anti"), value_cols, out, versions_first
    )
    many = _lookup_by_scan(
        keyed.join(busy, "__key", "left_semi"), named.join(busy, "__key", "left_semi"), value_cols, out, fact_rank, version_rank, bucket_seconds
    )
    return few.select(*facts.columns, out).unionByName(many.select(*facts.columns, out))


def _lookup_by_span(facts: DataFrame, versions: DataFrame, value_cols: Sequence[str], out: str, versions_first: bool) -> DataFrame:
    """Facts joined to the version whose span holds their timestamp; of versions with equal timestamps only the last has one."""
    in_order = Window.partitionBy("__key").orderBy("timestamp", "partition", "offset")
    spans = versions.select(
        F.col("__key").alias("__version_key"),
        F.col("timestamp").alias("__from"),
        F.lead("timestamp").over(in_order).alias("__until"),
        F.struct(*value_cols).alias(out),
    )
    at, start, end = F.col("timestamp"), F.col("__from"), F.col("__until")
    within = (start <= at) & (end.isNull() | (at < end)) if versions_first else (start < at) & (end.isNull() | (at <= end))
    # Without a bare comparison Spark does not filter the facts for a time first. So a job that also uses them elsewhere reads and
    # shuffles them once.
    return facts.join(spans, (F.col("__key") == F.col("__version_key")) & F.coalesce(within, F.lit(False)), "left")


def _lookup_by_scan(
    facts: DataFrame, versions: DataFrame, value_cols: Sequence[str], out: str, fact_rank: int, version_rank: int, bucket_seconds: int
) -> DataFrame:
    """Facts and versions merged into one sequence, along which the latest version is carried."""
    ranked = facts.withColumn("__rank", F.lit(fact_rank)).unionByName(
        versions.withColumn("__rank", F.lit(version_rank)), allowMissingColumns=True
    )
    is_fact = F.col("__rank") == F.lit(fact_rank)
    order = ["timestamp", "__rank", "partition", "offset"]
    merged = ranked.withColumnRenamed("__key", "__id")
    filled = carry_latest(merged, ["__id"], order, ~is_fact, list(value_cols), out, bucket_seconds=bucket_seconds)
    return filled.where(is_fact)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching ``keys`` with null equal to null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
