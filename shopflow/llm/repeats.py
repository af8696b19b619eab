"""Remove passages that repeat across documents, exactly and at byte level.

Every window of ``length`` bytes is filed under its anchor: the short byte
string in it with the smallest hash, the more frequent ones last. Equal windows have
equal anchors, so they meet in one shard, wherever they stand. Neighbouring
windows with the same anchor travel as one passage. Each shard finds its
repeated windows with a suffix array.

A passage that a large part of the corpus shares does not fill one shard:
windows that reach beyond it are anchored in what surrounds it, and of those
within it each chunk of text sends one copy. Nor does a text that repeats itself, such as one long line of
dashes: a document sends equal passages once, with the places where they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.suffix_array import shares_prefix, suffix_array, words_at

ANCHOR_BYTES = 8
SHARD_BYTES = 8 << 20  # text per shard; its passages take about four times as much
_CHUNK_BYTES = 2 << 20  # text whose windows are filed together
_FIELDS = (("doc", np.int64), ("start", np.int32), ("size", np.uint16), ("anchor", np.uint16))
_KNOWN_COPY = np.iinfo(np.uint16).max  # in place of an anchor: a repeated passage that travels without its bytes
_MORE_PLACES = _KNOWN_COPY - 1  # in place of an anchor: places at equal distances where the passage before stands again
_GRAM_BITS = 22  # frequent strings are known by so many bits of their hash


def _all_words(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position that has as many."""
    wide = data.astype(np.uint64)
    for shift in (1, 2, 4):
        wide = wide[:-shift] << np.uint64(8 * shift) | wide[shift:]
    return wide


def _hash(words: np.ndarray) -> np.ndarray:
    words = (words ^ words >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return words ^ words >> np.uint64(32)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def frequent_strings(docs: DataFrame, n_docs: int, fit_docs: int = 1_000, share: float = 0.01) -> pd.DataFrame:
    """Short strings that stand in at least a ``share`` of about ``fit_docs`` documents.

    Returns their hash ``bucket`` and a ``level`` from 1 to 7 that rises by one as the share doubles.
    ``docs`` has ``doc`` and ``text``. The sample, taken by a hash of the id, only
    decides which strings serve as anchors, never what counts as repeated.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8) for text in batch["text"]]
            found = [np.unique(_bucket(_hash(_all_words(data)))) for data in texts if len(data) >= ANCHOR_BYTES]
            if found:
                bucket, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"bucket": bucket, "n": n})

    sample = docs.where(F.pmod(F.xxhash64("doc"), F.lit(max(n_docs // fit_docs, 1))) == 0)
    counts = sample.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    least = max(share * min(n_docs, fit_docs), 2)
    level = F.least(F.floor(F.log2(F.col("n") / least)) + 1, F.lit(7)).cast("int")
    return counts.where(F.col("n") >= least).select("bucket", level.alias("level")).toPandas()


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _GRAM_BITS)).astype(np.int32)


def passages(data: np.ndarray, doc_ends: np.ndarray, length: int, levels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: start, number of bytes, anchor offset and anchor hash.

    ``data`` holds whole documents one after the other; no window crosses ``doc_ends``.
    ``levels`` has a number from 0 to 7 per hash bucket; strings of the lowest level in a window come first.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = _hash(_all_words(data))
    # The position in the low bits makes the least value name the leftmost anchor.
    ranked = grams >> np.uint64(3) | levels[_bucket(grams)].astype(np.uint64) << np.uint64(61)
    ranked = (ranked >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least(ranked, length - ANCHOR_BYTES + 1)
    inside = np.ones(len(least), bool)
    for end in doc_ends.tolist():
        inside[max(end - length + 1, 0) : end] = False
    windows = np.flatnonzero(inside)
    if not len(windows):
        return passages(data[:0], doc_ends, length, levels)
    least = least[windows]
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (np.diff(windows) > 1))))
    last = np.append(first[1:], len(windows)) - 1
    start, anchor = windows[first], (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return start, windows[last] - start + length, anchor - start, grams[anchor]


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    offset = np.cumsum(size) - size
    return data[np.repeat(start - offset, size) + np.arange(int(size.sum()))]


def _file_passages(
    batches: Iterator[pd.DataFrame], length: int, shards: int, frequent: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    """Rows ``(shard, n, passages)``: compressed columns and bytes of a chunk's passages for one shard.

    A passage that stands as a whole in a smaller document of the chunk is known to
    be a copy. It needs no comparison, so it goes to any shard, without its bytes.
    """
    pack = zstandard.ZstdCompressor(level=5).compress
    levels = np.zeros(1 << _GRAM_BITS, np.uint8)
    levels[frequent["bucket"].to_numpy(np.int64)] = frequent["level"]

    def file(docs: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        data = np.frombuffer(b"".join(text for *_, text in docs), np.uint8)
        sizes = np.array([len(text) for *_, text in docs], np.int64)
        ends = np.cumsum(sizes)
        start, size, anchor, gram = passages(data, ends, length, levels)
        owner = np.searchsorted(ends, start, side="right")
        ids = np.array([doc for doc, *_ in docs], np.int64)[owner]
        place = start + (np.array([base for _, base, _ in docs], np.int64) - ends + sizes)[owner]
        # Equal passages of a document are compared once; the others only say where they stand.
        first = _first_equal(ids, start, size, data, within=True)
        own = np.flatnonzero(first == np.arange(len(first)))
        runs_of, runs_at, runs = _place_runs(first, place)
        copies = own[_whole_copies(ids[own], start[own], size[own], data)]
        anchor[copies] = _KNOWN_COPY
        shard = (gram % np.uint64(shards)).astype(np.int64)
        shard[copies] = ids[copies] % shards
        # Every passage is followed by its further places.
        rows = [np.concatenate(c) for c in (
            (own, runs_of), (ids[own], runs), (place[own], runs_at), (size[own], 0 * runs), (anchor[own], 0 * runs + _MORE_PLACES), (start[own], 0 * runs),
        )]
        order = np.lexsort((rows[4] == _MORE_PLACES, rows[0], shard[rows[0]]))
        of, *columns, start = (c[order] for c in rows)
        shard = shard[of]
        sent = np.where(columns[3] == _KNOWN_COPY, 0, columns[2])
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=shards)).tolist()
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            head = b"".join(c[a:b].astype(t).tobytes() for c, (_, t) in zip(columns, _FIELDS))
            rows.append((shard[a], b - a, pack(head + _gather(data, start[a:b], sent[a:b]).tobytes())))
        return pd.DataFrame(rows, columns=["shard", "n", "passages"])

    held, held_bytes = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"].tolist(), batch["text"]):
            text = text.encode("utf-8", "replace") if text else b""
            # Long texts are filed in pieces; every window lies in one of them.
            for at in range(0, len(text) - length + 1, _CHUNK_BYTES):
                held.append((doc, at, text[at : at + _CHUNK_BYTES + length - 1]))
                held_bytes += len(held[-1][2])
                if held_bytes >= _CHUNK_BYTES:
                    yield file(held)
                    held, held_bytes = [], 0
    if held:
        yield file(held)


def _place_runs(first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places of the passages that equal an earlier one, joined where their distance stays the same.

    Returns the passage they equal, the first place, and distance and number in one integer.
    """
    again = np.flatnonzero(first != np.arange(len(first)))
    again = again[np.argsort(first[again], kind="stable")]
    of, at = first[again], place[again]
    new = np.concatenate(([True], of[1:] != of[:-1]))[: len(of)]
    step = np.where(new, 0, np.diff(at, prepend=0))
    # A run goes on while the distance to the place before is that of the run's first two.
    ahead = np.append(step[1:], 0)
    starts = new | (~np.append(True, new[:-1])[: len(new)] & (step != np.append(0, step[:-1])[: len(step)]))
    begin = np.flatnonzero(starts)
    count = np.diff(np.append(begin, len(of)))
    return of[begin], at[begin], np.where(count > 1, ahead[begin], 0) << 32 | count


def _unpack(rows: pd.DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    columns, texts = {name: [] for name, _ in _FIELDS}, []
    for n, packed in zip(rows["n"], rows["passages"]):
        raw, at = unpack(packed), 0
        for name, kind in _FIELDS:
            columns[name].append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
        texts.append(np.frombuffer(raw, np.uint8, offset=at))
    return {name: np.concatenate(parts).astype(np.int64) for name, parts in columns.items()}, np.concatenate([*texts, np.zeros(1, np.uint8)])


def _may_repeat(found: dict[str, np.ndarray], data: np.ndarray, length: int) -> np.ndarray:
    """Passages whose anchor, with half of what a window adds to it on one side, stands in two documents.

    Two passages that share a window share at least that much before or after the anchor.
    """
    first = np.cumsum(found["size"]) - found["size"]
    anchor, end = first + found["anchor"], first + found["size"]
    reach = ANCHOR_BYTES + (length - ANCHOR_BYTES) // 2
    candidates = np.zeros(len(first), bool)
    for side, start in enumerate((anchor, anchor + ANCHOR_BYTES - reach)):
        usable = np.flatnonzero((start >= first) & (start + reach <= end))
        key = np.full(len(usable), side, np.uint64)
        for at in [*range(0, reach - 8, 8), reach - 8]:
            key = _hash(key ^ words_at(data, start[usable] + at))
        order = np.argsort(key, kind="stable")
        key, doc = key[order], found["doc"][usable][order]
        if len(key):
            group = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            mixed = np.minimum.reduceat(doc, group) != np.maximum.reduceat(doc, group)
            candidates[usable[order[np.repeat(mixed, np.diff(np.append(group, len(key))))]]] = True
    return candidates


def _first_equal(doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray, within: bool = False) -> np.ndarray:
    """For each passage, given by its place in ``data``, an equal one in the smallest document that has it, or itself.

    ``within`` looks for equal ones in the same document only.
    """
    if not len(doc):
        return np.zeros(0, np.int64)
    steps = range(0, int(size.max()), 8)
    word = lambda at: words_at(data, start + np.minimum(at, size - 8))  # the last words of a passage overlap
    key = _hash(size.astype(np.uint64) ^ (doc.astype(np.uint64) << np.uint64(16) if within else np.uint64(0)))
    for at in steps:
        key = _hash(key ^ word(at))
    order = np.lexsort((doc, key))
    group = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    first = np.zeros(len(doc), np.int64)
    first[order] = order[np.flatnonzero(group)][np.cumsum(group) - 1]
    equal = size == size[first]
    if within:
        equal &= doc == doc[first]
    for at in steps:
        words = word(at)
        equal &= words == words[first]
    return np.where(equal, first, np.arange(len(first)))


def _whole_copies(doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray) -> np.ndarray:
    """True for the passages, given by their place in ``data``, that stand as a whole in a smaller document."""
    return doc > doc[_first_equal(doc, start, size, data)]


def repeated_windows(doc: np.ndarray, size: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Text positions (passages ended by a zero each) whose window starts in a smaller document, too."""
    order = suffix_array(data, length)
    shared = shares_prefix(data, order, length)[order]
    grouped = shared | np.append(shared[1:], False)
    order, groups = order[grouped], np.flatnonzero(~shared[grouped])
    repeated = np.zeros(len(data), bool)
    if not len(order):
        return repeated
    ends = np.cumsum(size)
    passage = np.searchsorted(ends, order, side="right")
    owner = doc[passage]
    smallest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(order))))
    repeated[order[(smallest < owner) & (order + length < ends[passage])]] = True
    return repeated


def _shard_repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges ``(doc, first, last)`` of one shard that stand in a smaller document."""
    found, data = _unpack(rows)
    more = found["anchor"] == _MORE_PLACES
    places = {"of": np.cumsum(~more)[more] - 1, "at": found["start"][more], "step": found["doc"][more] >> 32, "n": found["doc"][more] & 0xFFFFFFFF}
    found = {name: column[~more] for name, column in found.items()}
    doc, start, size = (found[name] for name in ("doc", "start", "size"))
    known = found["anchor"] == _KNOWN_COPY
    compared = np.flatnonzero(~known)
    found = {name: column[compared] for name, column in found.items()}
    kept = np.flatnonzero(_may_repeat(found, data, length))
    first = (np.cumsum(found["size"]) - found["size"])[kept]
    copies = _whole_copies(found["doc"][kept], first, found["size"][kept], data)
    whole = np.concatenate((np.flatnonzero(known), compared[kept[copies]]))
    first, kept = first[~copies], compared[kept[~copies]]
    passage, begin, end = whole, 0 * whole, size[whole]
    if len(kept):
        # UTF-8 never holds byte 255, so adding one leaves zero free to end each passage.
        passage_at = np.cumsum(size[kept] + 1) - size[kept] - 1
        ended = _gather(data, first, size[kept] + 1) + np.uint8(1)
        ended[passage_at + size[kept]] = 0
        hit = repeated_windows(doc[kept], size[kept] + 1, ended, length)
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
        owner = np.searchsorted(passage_at, edges[::2], side="right") - 1
        passage = np.concatenate((passage, kept[owner]))
        begin = np.concatenate((begin, edges[::2] - passage_at[owner]))
        end = np.concatenate((end, edges[1::2] - passage_at[owner] + length - 1))
    return _at_all_places(doc, start, passage, begin, end, places)


def _at_all_places(
    doc: np.ndarray, start: np.ndarray, passage: np.ndarray, begin: np.ndarray, end: np.ndarray, places: dict[str, np.ndarray]
) -> pd.DataFrame:
    """Ranges within passages as ranges of their documents, at every place where the passage stands."""
    low, high = (np.searchsorted(places["of"], passage, side) for side in ("left", "right"))
    found = np.repeat(np.arange(len(passage)), high - low)
    run = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
    at, step, n = (places[name][run] for name in ("at", "step", "n"))
    joined = step <= (end - begin)[found]  # ranges that touch are one
    times = np.where(joined, 1, n)
    nth = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    found, at, step, reach = (np.repeat(c, times) for c in (found, at, step, np.where(joined, step * (n - 1), 0)))
    at = at + nth * step
    return pd.DataFrame(
        {
            "doc": np.concatenate((doc[passage], doc[passage[found]])),
            "begin": np.concatenate((start[passage] + begin, at + begin[found])),
            "end": np.concatenate((start[passage] + end, at + reach + end[found])),
        }
    )


def keep_first_passages(data: bytes, begins, ends) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and what is left of a text without the given byte ranges."""
    if begins is None or not len(begins):
        return len(data), 0, 0, data
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, np.asarray(begins, np.int64), 1)
    np.add.at(edges, np.asarray(ends, np.int64), -1)
    removed = np.cumsum(edges[:-1]) > 0
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(data), int(removed.sum()), runs, np.frombuffer(data, np.uint8)[~removed].tobytes()


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the input, not on what is left of it, and never cross
    documents. Ids must be whole numbers; rows that repeat an id count as one
    document. Null texts are empty. Other columns are ignored.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept`` (the bytes left, which may no longer be valid UTF-8) and ``kept_sha256``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    total, n_docs = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    shards = int(total // shard_bytes) + 1
    frequent = frequent_strings(rows, n_docs)
    ranges = (
        rows.mapInPandas(lambda batches: _file_passages(batches, length, shards, frequent), "shard int, n int, passages binary")
        .groupBy("shard")
        .applyInPandas(lambda shard: _shard_repeats(shard, length), "doc long, begin long, end long")
        .groupBy("doc")
        .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    )

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=3).compress
        return texts.map(lambda text: compress((text or "").encode("utf-8", "replace")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def remove(packed: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        out = [keep_first_passages(unpack(text), *found) for text, *found in zip(packed, begins, ends)]
        frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        return frame.assign(kept_sha256=[hashlib.sha256(kept).hexdigest() for kept in frame["kept"]])

    # Texts travel compressed: they are the larger part of what this join shuffles.
    return (
        rows.select("doc", pack("text").alias("packed"))
        .join(ranges, "doc", "left")
        .select(F.col("doc").alias(id_col), remove("packed", "begins", "ends").alias("found"))
        .select(id_col, "found.*")
    )
