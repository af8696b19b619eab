"""SimHash fingerprints of word shingles and the groups of near duplicates they form.

Two fingerprints that differ in at most ``max_bits`` bits agree, up to one
bit, in at least one of ``max_bits // 2 + 1`` segments. Every fingerprint is
indexed under each segment with each single bit deleted, so an equality join
finds all candidates and the full distance check keeps the true links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components, cut_lineage

HASH_SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; a text without words gives zero.

    Letters A-Z are lower-cased and words end at ASCII white space. A bit is
    set when it is set in more than half of the shingle hashes, repeated
    shingles included; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])
        hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64)
        octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column, computed in Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    max_bits: int = 4,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id reachable over links of at most ``max_bits`` differing bits.
    Null and wordless texts share fingerprint zero and link like any other.
    Repeated ids give repeated rows. An empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    prints = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    first = _with_groups(classes, _hub_links(classes, max_bits))
    first = cut_lineage(first)
    groups = _with_groups(
        first.select("fingerprint", F.col("component_id").alias("first_id")),
        _cross_links(first, max_bits),
    )
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def _with_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).withColumnRenamed("node", "first_id")
    return classes.join(found, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment; together they cover 64 bits."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _hub_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links to the first and last fingerprint among those that share a segment.

    They join most of a dense group at a cost linear in its size, so that the
    search over all candidates afterwards only reports links between groups.
    """
    masks = [_signed(((1 << width) - 1) << at) for at, width in _segments(max_bits)]
    keyed = classes.select(
        "fingerprint",
        "first_id",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("segment", "part"),
    )
    node = F.struct("fingerprint", "first_id")
    hubs = keyed.groupBy("segment", "part").agg(F.min(node).alias("low"), F.max(node).alias("high"))
    hubs = hubs.where("low.fingerprint < high.fingerprint").select(
        "segment", "part", F.explode(F.array("low", "high")).alias("hub")
    )
    return (
        keyed.join(hubs, ["segment", "part"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))) <= max_bits)
        .select("first_id", F.col("hub.first_id").alias("hub_id"))
    )


def _cross_links(grouped: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of groups with a link between them, found over deletion variants.

    The variant of bit ``i`` is its segment without that bit. Equal segments
    count once, under their first bit, and segments one bit apart under that bit.
    """
    firsts = [at for at, _ in _segments(max_bits)]
    layout = F.array(
        *[
            F.struct(
                F.lit(bit).alias("bit"),
                F.lit(_signed(((1 << width) - 1) << at)).alias("segment"),
                F.lit(_signed((((1 << width) - 1) << at) & ~(1 << bit))).alias("rest"),
                F.lit(_signed(1 << bit)).alias("one"),
            )
            for at, width in _segments(max_bits)
            for bit in range(at, at + width)
        ]
    )
    variants = grouped.select("fingerprint", "component_id", F.explode(layout).alias("v")).select(
        F.col("v.bit").alias("bit"),
        F.col("fingerprint").bitwiseAND(F.col("v.rest")).alias("part"),
        "fingerprint",
        "component_id",
    )
    a, b = variants.alias("a"), variants.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    in_segment = F.element_at(layout, F.col("a.bit") + 1)
    apart = differing.bitwiseAND(in_segment["segment"])
    counted_here = (apart == in_segment["one"]) | ((apart == 0) & F.col("a.bit").isin(firsts))
    return a.join(
        b,
        (F.col("a.bit") == F.col("b.bit"))
        & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.component_id") < F.col("b.component_id"))
        & (F.bit_count(differing) <= max_bits)
        & counted_here,
    ).select(F.col("a.component_id").alias("left_id"), F.col("b.component_id").alias("right_id"))
