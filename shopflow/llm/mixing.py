"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_ROWS = 20_000  # documents whose order is resolved together


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_step(quality: Column) -> Column:
    """A quality from 0 to 1 as a sampling weight from 1/16 to 1, in steps of 1/16; unknown quality counts as 0."""
    known = F.when(F.isnan(quality), 0.0).otherwise(F.coalesce(quality, F.lit(0.0)))
    return F.least(F.greatest(F.ceil(known * 16), F.lit(1)), F.lit(16)) / 16


def source_targets(
    sizes: DataFrame, weights: list[float], budget_share: float, max_epochs: float
) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``; its columns are kept.
    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget_share`` of all words by weight. No target exceeds ``max_epochs``
    times its source; what is over is shared again among the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1
    )
    every = Window.partitionBy()
    # Sources reach their limit in the order of limit / weight. With the first ones at
    # their limits, the rest share what is left; the first that stays below fixes the share.
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, onwards = (
        filling.rowsBetween(Window.unboundedPreceding, -1),
        filling.rowsBetween(0, Window.unboundedFollowing),
    )
    share = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(budget_share)))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onwards),
        )
        .withColumn("open", F.col("level") < F.col("fills_at"))
        .withColumn("common", F.min(F.when(F.col("open"), F.struct("fills_at", "level"))).over(every)["level"])
    )
    target = F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return share.select(*sizes.columns, target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    order_col: str | None = None,
    quality_col: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    A source is taken in complete epochs first. For the rest, its documents are
    ordered by exponential keys divided by their quality weight (a weighted
    sample without replacement; without ``quality_col``, from 0 to 1, all weigh the same) and taken while the middle of a document lies
    within the remaining words, so a source misses its target by at most half a
    document. Keys come from a hash of ``order_col``, or else of the id, so reruns agree;
    equal keys are ordered by id. Ids must differ. A null text has no words; a null source is a source of its own.

    Returns ``id_col``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies).
    """
    text = F.col(text_col)
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(order_col or id_col).alias("drawn_by"),
            F.col(source_col).alias("source"),
            word_count(text).alias("size"),
            quality_step(F.col(quality_col) if quality_col else F.lit(1.0)).alias("quality"),
        )
    )
    totals = (
        sized.groupBy("source", "quality")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.sum("n").alias("n_docs"),
            F.collect_list(F.struct("quality", "n")).alias("qualities"),  # at most 16
        )
    )
    targets = source_targets(totals, weights, budget_share, max_epochs).withColumnRenamed("source", "of_source")
    uniform = (F.pmod(F.xxhash64("drawn_by", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    # Keys are cut where the source is expected to have equally many documents, whatever
    # their quality. Words are summed per range first, so no task ever orders a whole source.
    rank = F.aggregate(
        "qualities", F.lit(0.0), lambda total, q: total + q["n"] * (1 - F.exp(-F.col("key") * q["quality"]))
    )
    keyed = (
        sized.withColumn("key", -F.log(uniform) / F.col("quality"))
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("n_ranges", F.ceil(F.col("n_docs") / _BUCKET_ROWS) * 4)
        .withColumn("range", F.floor(rank / F.col("n_docs") * F.col("n_ranges")))
        .drop("of_source", "qualities")
    )
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("of_source"),
        F.col("range").alias("of_range"),
        F.coalesce(F.sum("words").over(up_to), F.lit(0)).alias("start"),
    )
    within = Window.partitionBy("source", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    middle = F.col("start") + F.sum("size").over(within) - F.col("size") / 2
    copies = epochs + F.when(middle <= F.col("target") - epochs * F.col("source_size"), 1).otherwise(0)
    return (
        keyed.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
        .withColumn("copies", F.least(copies, F.lit(int(max_epochs))).cast("int"))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )
