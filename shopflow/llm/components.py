"""Distributed connected components, with reliable checkpoints between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a smaller one.

    ``edges`` has two columns of one orderable type; direction, loops, repeated
    rows and rows with a null end do not matter. Returns ``(node, component)``
    without the nodes that are their own component, so callers join it from the
    left and keep the node's own id where nothing matches.

    Each step hangs the larger neighbours of a node on its smallest neighbour
    (large star), then the smaller ones too (small star), until every
    component is one star. A hub with millions of edges only ever meets a
    pre-aggregated minimum and a join that Spark can split.
    """
    a, b = edges.columns
    star = cut_lineage(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    state = _state(star)
    while state[0]:
        star = cut_lineage(_small_star(_large_star(star)))
        before, state = state, _state(star)
        if state == before:
            break
    return star


def _state(star: DataFrame) -> tuple:
    """Row count and an order-free digest: equal when a step changed nothing."""
    return tuple(
        star.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("node", "component").cast("decimal(20,0)")),
        ).first()
    )


def _large_star(star: DataFrame) -> DataFrame:
    both = star.union(star.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _small_star(star: DataFrame) -> DataFrame:
    least = star.groupBy("node").agg(F.min("component").alias("least"))
    moved = (
        star.join(least, "node")
        .where(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return moved.union(least).distinct()
