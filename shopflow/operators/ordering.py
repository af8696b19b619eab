"""Order-dependent operators that stay parallel when one key holds much of the data.

Arrival order is a sort within each key: "the latest record per user",
"the running total of a group", "the next version of a user". A plain window
``partitionBy(key).orderBy(arrival)`` sends every row of a key to one task,
so a hot key (one busy user, one big group) becomes one huge task.

The scans here cut each key's sequence into *time buckets* of the arrival
timestamp. Buckets of one key are independent tasks. A small per-(key, bucket)
summary table, one row per non-empty bucket, carries state from earlier buckets
(the latest value, the running sum, the next row) and is joined back on
``(key, bucket)``. Orders are total: ``order_cols`` must start with the timestamp
the bucket is cut from, so every row of an earlier bucket precedes every row of
a later one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of the time buckets that split a hot key's sequence.
DEFAULT_BUCKET_SECONDS = 60

_BUCKET = "__bucket"
_KEY = "__key"


def _with_bucket(df: DataFrame, keys: Sequence[str], ts_col: str, bucket_seconds: int) -> DataFrame:
    """Add the time bucket and the key packed into one struct column.

    A struct compares equal when its fields do, null fields included, so plain
    equality on the struct matches null keys to null keys. Windows, summaries
    and the join back all use ``(struct, bucket)``: the join back then finds
    the rows already partitioned by its keys and shuffles only the summaries.
    """
    width = int(bucket_seconds) * 1_000_000
    return df.withColumn(_BUCKET, F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width))).withColumn(
        _KEY, F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    )


def _join_back(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Left-join per-(key, bucket) summaries back to their rows."""
    return rows.join(chunks, on=[_KEY, _BUCKET], how="left").drop(_KEY, _BUCKET)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """One row per key: the values of its last row in ``order_cols`` order.

    ``max_by`` is an ordinary aggregate, so each task reduces its rows before
    the shuffle and a hot key costs one row per task.
    """
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("__latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "__latest.*")


def carry_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    is_source: Column,
    value_cols: Sequence[str],
    out: str,
    ts_col: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add struct column ``out``: the values of the latest *source* row of the same key
    at or before each row in ``order_cols`` order (null if there is none).

    Rows where ``is_source`` holds supply values; every row receives one. Put a
    side column in ``order_cols`` so that sources sort before the rows they feed
    when their times tie.
    """
    src = F.when(is_source, F.struct(*value_cols))
    b = _with_bucket(df, keys, ts_col, bucket_seconds).withColumn("__src", src)
    w_in = (
        Window.partitionBy(_KEY, _BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    b = b.withColumn("__in_bucket", F.last("__src", ignorenulls=True).over(w_in))
    # Latest source of each non-empty (key, bucket), then carried across buckets.
    chunks = b.groupBy(_KEY, _BUCKET).agg(
        F.max_by("__src", F.when(F.col("__src").isNotNull(), F.struct(*order_cols))).alias("__last")
    )
    w_chunks = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(_KEY, _BUCKET, F.last("__last", ignorenulls=True).over(w_chunks).alias("__carry"))
    joined = _join_back(b, chunks)
    return joined.withColumn(out, F.coalesce("__in_bucket", "__carry")).drop("__src", "__in_bucket", "__carry")


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where null means "nothing yet": null only if both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: dict[str, Column],
    ts_col: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add, for each measure ``m``, ``m`` (sum through this row) and ``m_before``
    (sum of the earlier rows of the key), both null while no non-null value has been seen.

    The sum through row *i* and the sum before row *i+1* add the same values in
    the same order, so they are bit-identical even for doubles.
    """
    b = _with_bucket(df, keys, ts_col, bucket_seconds)
    for name, expr in measures.items():
        b = b.withColumn(f"__x_{name}", expr)
    w_base = Window.partitionBy(_KEY, _BUCKET).orderBy(*order_cols)
    w_through = w_base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = w_base.rowsBetween(Window.unboundedPreceding, -1)
    for name in measures:
        b = b.withColumn(f"__t_{name}", F.sum(f"__x_{name}").over(w_through))
        b = b.withColumn(f"__b_{name}", F.sum(f"__x_{name}").over(w_before))
    # A bucket's total is its last running value: summing again could differ in the last bits.
    chunk_sums = [F.max_by(f"__t_{name}", F.struct(*order_cols)).alias(f"__s_{name}") for name in measures]
    chunks = b.groupBy(_KEY, _BUCKET).agg(*chunk_sums)
    w_chunks = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        _KEY, _BUCKET, *[F.sum(f"__s_{name}").over(w_chunks).alias(f"__c_{name}") for name in measures]
    )
    # Only buckets with a sum before them are sent back: none for a key whose rows lie in one bucket.
    carried = reduce(or_, [F.col(f"__c_{name}").isNotNull() for name in measures])
    # Keys are read back from their struct, so rows carry them once and both uses of the rows share one shuffle.
    out = b.withColumns({k: F.col(f"{_KEY}.{k}") for k in keys})
    out = _join_back(out, chunks.where(carried))
    for name in measures:
        carry = F.col(f"__c_{name}")
        out = out.withColumn(name, _add_nullable(carry, F.col(f"__t_{name}")))
        out = out.withColumn(f"{name}_before", _add_nullable(carry, F.col(f"__b_{name}")))
    drop = [f"__{p}_{name}" for name in measures for p in ("x", "t", "b", "c")]
    return out.drop(*drop)


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out: str,
    ts_col: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add column ``out``: ``value_col`` of the next row of the same key in order, or null."""
    b = _with_bucket(df, keys, ts_col, bucket_seconds)
    w_in = Window.partitionBy(_KEY, _BUCKET).orderBy(*order_cols)
    b = b.withColumn("__next_in", F.lead(value_col).over(w_in))
    b = b.withColumn("__last_in", F.lead(F.lit(1)).over(w_in).isNull())
    chunks = b.groupBy(_KEY, _BUCKET).agg(F.min_by(value_col, F.struct(*order_cols)).alias("__first"))
    w_chunks = Window.partitionBy(_KEY).orderBy(_BUCKET)
    chunks = chunks.select(_KEY, _BUCKET, F.lead("__first").over(w_chunks).alias("__next_chunk"))
    out_df = _join_back(b, chunks)
    return out_df.withColumn(
        out, F.when(F.col("__last_in"), F.col("__next_chunk")).otherwise(F.col("__next_in"))
    ).drop("__next_in", "__last_in", "__next_chunk")
