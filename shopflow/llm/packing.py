"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.mixing import word_count

SHARD_TOKENS = 50_000_000  # tokens that one task packs on its own
SHARD_DOCUMENTS = 1_000_000  # and documents, where they are short
ATTENTION_TOKENS = 25_000  # length at which attention costs a model as much as all its other work


def sequence_cost(capacity: int, attention_tokens: int = ATTENTION_TOKENS) -> float:
    """What training on a sequence costs, in tokens: its length, and attention, which grows with the square."""
    return capacity * (1 + capacity / attention_tokens)


def pack(lengths: np.ndarray, capacities: list[int], attention_tokens: int = ATTENTION_TOKENS) -> tuple[np.ndarray, ...]:
    """Pack pieces, longest first, each into the open bin that it fills best.

    When no open bin has room, a new one is opened. Long bins cost more
    attention, short ones leave more room unused, so each permitted capacity is
    tried on the lengths still to be packed: the piece, then always the longest
    that fits. The capacity with the least cost per token held is opened. Each
    bin is finally reduced to the smallest capacity that holds its contents.

    Returns for each piece its bin, its offset there and the bin's capacity.
    ``lengths`` must lie between 1 and the largest capacity.
    """
    sizes = sorted(set(capacities))
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    rooms = 0  # bit r is set while a bin with exactly r free tokens is open
    left = np.bincount(lengths, minlength=sizes[-1] + 1).tolist()
    waiting = sum(1 << length for length, n in enumerate(left) if n)  # bit l is set while a piece of l tokens is left

    def cost_per_token(capacity: int) -> float:
        room, longest = capacity - length, length
        while fitting := waiting & ((2 << min(room, longest)) - 1):
            longest = fitting.bit_length() - 1
            room -= longest * min(left[longest], room // longest)
            longest -= 1
        held = capacity - room
        return sequence_cost(next(c for c in sizes if c >= held), attention_tokens) / held

    for i, length in zip(order.tolist(), lengths[order].tolist()):
        left[length] -= 1
        if not left[length]:
            waiting ^= 1 << length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in sizes if c >= length), key=cost_per_token)
            chosen = len(filled)
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += length
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    reduced = np.array(sizes)[np.searchsorted(sizes, np.array(filled, np.int64))]
    return bins, offsets, reduced[bins] if len(bins) else bins


def pack_documents(
    docs: DataFrame,
    capacities: list[int],
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Assign every token of every document to one training sequence.

    Words count as tokens. A document longer than the largest capacity is cut
    into pieces of that capacity and a rest. Pieces are dealt at random (by a
    hash of id and piece, of the text where the id is null) into shards of at most
    about ``shard_tokens``; each shard is packed on its own, so only its last bins
    can be poorly filled. Documents without words, null texts
    included, give one row with null bin columns; repeated documents are packed
    as often as they occur.

    Returns ``id_col``, ``piece`` (0-based), ``piece_start`` and ``piece_length`` in tokens,
    ``shard``, ``bin``, ``bin_offset`` and ``bin_capacity``.
    """
    largest = max(capacities)
    # Documents without an id are dealt by their text.
    dealt_by = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("dealt_by")
    sized = docs.select(F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"), dealt_by)
    tokens, documents = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shards = max(tokens // shard_tokens, documents // SHARD_DOCUMENTS) + 1
    pieces = sized.select(
        "id", "size", "dealt_by", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / largest) - 1, F.lit(0)))).alias("piece")
    ).select(
        "id",
        F.col("piece").cast("int").alias("piece"),
        (F.col("piece") * largest).cast("long").alias("piece_start"),
        F.least(F.lit(largest), F.col("size") - F.col("piece") * largest).cast("int").alias("piece_length"),
        F.pmod(F.xxhash64("id", "piece", "dealt_by"), F.lit(shards)).cast("int").alias("shard"),
    )

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["piece_length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        columns = pack(shard["piece_length"].to_numpy(np.int64), capacities)
        return shard.assign(**dict(zip(("bin", "bin_offset", "bin_capacity"), columns)))

    schema = f"id {dict(sized.dtypes)['id']}, piece int, piece_start long, piece_length int, shard int"
    schema += ", bin long, bin_offset int, bin_capacity int"
    packed = pieces.where("piece_length > 0").groupBy("shard").applyInPandas(pack_shard, schema)
    wordless = pieces.where("piece_length = 0").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (("bin", "long"), ("bin_offset", "int"), ("bin_capacity", "int"))]
    )
    return packed.unionByName(wordless).withColumnRenamed("id", id_col)
