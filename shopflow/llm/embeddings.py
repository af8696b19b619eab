"""Near-duplicate embeddings by tiled comparison in PCA order.

Vectors are rotated so that the leading dimensions carry most of the variance.
Products are accumulated from the front; what the remaining dimensions can
still add is bounded by the norms of the two suffixes, and a pair is given up as soon
as it cannot reach the threshold any more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components, cut_lineage

TILE_ROWS = 2_048
_STRIP_ROWS = 256
_STEPS = (8, 16, 32)  # leading dimensions after which pairs are given up
_SLACK = 1e-9  # more than rounding can shift a product


def principal_axes(vectors: DataFrame, fit_rows: int = 10_000) -> dict[int, np.ndarray]:
    """Per dimension count, the principal axes of a sample of unit vectors, largest variance first.

    ``vectors`` has ``vec_id``, ``dims`` and ``embedding``. The sample is the first
    ``fit_rows`` ids by hash; it only sets the order of the work, never the result.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("dims", "embedding").limit(fit_rows).toPandas()
    return {
        int(dims): np.linalg.eigh(_unit(rows).T @ _unit(rows))[1][:, ::-1]
        for dims, group in sample.groupby("dims")
        for rows in [np.stack(group["embedding"]).astype(np.float64)]
    }


def _axes_for(axes: dict[int, np.ndarray], dims: int) -> np.ndarray:
    """The fitted axes, or the given ones for a dimension count that the sample missed."""
    return axes[dims] if dims in axes else np.eye(dims)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def links_in_tile(left: np.ndarray, right: np.ndarray | None, axes: np.ndarray, threshold: float):
    """Yield index pairs of unit rows with a cosine of at least ``threshold``.

    With ``right`` None, pairs are taken within ``left``, each once.
    """
    a = left @ axes
    b = a if right is None else right @ axes
    other = left if right is None else right
    steps = [s for s in _STEPS if s < a.shape[1]] + [a.shape[1]]
    tails = [[np.sqrt(np.maximum((m[:, s:] ** 2).sum(axis=1), 0)) for s in steps] for m in (a, b)]
    for at in range(0, len(a), _STRIP_ROWS):
        rows = slice(at, at + _STRIP_ROWS)
        partial = a[rows, : steps[0]] @ b[:, : steps[0]].T
        i, j = np.nonzero(partial + np.outer(tails[0][0][rows], tails[1][0]) >= threshold - _SLACK)
        product, i = partial[i, j], i + at
        if right is None:
            i, j, product = i[i < j], j[i < j], product[i < j]
        for k, (begin, end) in enumerate(zip(steps, steps[1:]), start=1):
            product = product + np.einsum("ij,ij->i", a[i, begin:end], b[j, begin:end])
            alive = product + tails[0][k][i] * tails[1][k][j] >= threshold - _SLACK
            i, j, product = i[alive], j[alive], product[alive]
        linked = np.einsum("ij,ij->i", left[i], other[j]) >= threshold
        yield i[linked], j[linked]


def merge_components(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest reachable index per row after adding the links ``(i, j)``."""
    while len(i):
        a, b = labels[i], labels[j]
        i, j, a, b = i[a != b], j[a != b], a[a != b], b[a != b]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _finite(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return vector.isNotNull() & whole & F.exists(vector, lambda x: x != 0)


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = TILE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Links and near-duplicate group of every vector.

    Vectors are compared when their labels are equal and not null, and their
    dimension counts agree. Null and zero vectors and those with null or non-finite
    components link with nothing. Equal vectors are compared once, as a class
    with a count. Vectors within the threshold differ by a bounded amount in
    their first principal coordinate, so only tiles of neighbouring ranges meet.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (the first of its group).
    """
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"), F.col(label_col).alias("label")
    )
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(_finite(F.col("embedding")), F.lit(False)))
    classes = cut_lineage(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dims", F.size("embedding"))
    )
    links = cut_lineage(_tile_links(classes, principal_axes(classes), threshold, tile_rows))
    groups = connected_components(links.where("vec_id != linked_id").select("vec_id", "linked_id"))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = (
        classes.join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["label", "embedding"], "left").select(
        F.col("vec_id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _tile_links(classes: DataFrame, axes: dict[int, np.ndarray], threshold: float, tile_rows: int) -> DataFrame:
    """Per tile and vector: the copies it links with and the first vector of its group there."""
    reach = math.sqrt(max(2 - 2 * threshold, 1e-6))  # distance of unit vectors at the threshold

    @F.pandas_udf("int")
    def first_range(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(lambda e: math.floor(float(_unit(np.array([e], np.float64))[0] @ _axes_for(axes, len(e))[:, 0]) / reach * (1 - 1e-9)))

    ranged = classes.withColumn("range", first_range("embedding"))
    place = ["label", "dims", "range"]
    blocks = ranged.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("blocks"))
    above = blocks.select("label", "dims", (F.col("range") - 1).alias("range"), F.col("blocks").alias("above"))
    below = blocks.select("label", "dims", (F.col("range") + 1).alias("range"), F.col("blocks").alias("below"))
    near = blocks.join(above, place, "left").join(below, place, "left").fillna(0, ["above", "below"])
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")

    def tiles(count: str, tile) -> Column:
        steps = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(steps, lambda other: F.struct(*[c.cast("int").alias(n) for n, c in zip(("low", "next", "a", "b", "side"), tile(other))]))

    placed = ranged.join(near, place).withColumn("own", own)
    mine = F.col("own")
    same = tiles("blocks", lambda o: (F.col("range"), F.lit(0), F.least(mine, o), F.greatest(mine, o), (mine > o).cast("int")))
    upward = tiles("above", lambda o: (F.col("range"), F.lit(1), mine, o, F.lit(0)))
    downward = tiles("below", lambda o: (F.col("range") - 1, F.lit(1), o, mine, F.lit(1)))
    dealt = placed.select("vec_id", "copies", "embedding", "label", "dims", F.explode(F.concat(same, upward, downward)).alias("tile"))
    dealt = dealt.select("vec_id", "copies", "embedding", "label", "dims", "tile.*")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("vec_id", ignore_index=True)
        unit = _unit(np.stack(tile["embedding"]).astype(np.float64))
        copies, second = tile["copies"].to_numpy(), tile["side"].to_numpy() == 1
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        within = tile["next"].iat[0] == 0 and tile["a"].iat[0] == tile["b"].iat[0]
        labels, counts = np.arange(len(tile)), np.zeros(len(tile), np.int64)
        if within or (len(left) and len(right)):
            rotation = _axes_for(axes, unit.shape[1])
            for i, j in links_in_tile(unit[left], None if within else unit[right], rotation, threshold):
                i, j = left[i], (left if within else right)[j]
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                labels = merge_components(labels, i, j)
        ids, linked = tile["vec_id"].to_numpy(), counts > 0
        return pd.DataFrame({"vec_id": ids[linked], "linked_id": ids[labels[linked]], "n_links": counts[linked]})

    return dealt.groupBy("label", "dims", "low", "next", "a", "b").applyInPandas(
        compare, "vec_id long, linked_id long, n_links long"
    )
