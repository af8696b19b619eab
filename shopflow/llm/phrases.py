"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted in suffix trees over words, cut off at the longest phrase and built in parts. Suffixes are
parted by their first word; where one word starts more suffixes than a task may hold, they are parted by
their first two words, and so on. Every group of prefixes becomes a tree of its own in one task, and the number
of a phrase is the total of the leaves below its node.

Suffixes travel packed: a task sorts and counts those of a stretch of text and sends each group one
compressed row with the words and numbers that the group needs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import cut_lineage

GROUP_SUFFIXES = 4_000_000  # suffixes that one task's tree may hold, about
STRETCH = 1_000_000  # words that are sorted at once
_SLICE = 8_000_000  # bytes of a text that are split into words at once
_BREAK = b"\xff"  # between pieces; no byte of a UTF-8 text

_TRANSLATED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)
_WORD_END = re.compile(rb"[.,;:!?\x09-\x0D\x20]")


Prefix = tuple[str, bytes]  # language and words


def _slices(text: str) -> Iterator[bytes]:
    """A text in UTF-8, long ones in several slices that end between words."""
    data, start = text.encode("utf-8", "surrogatepass"), 0
    while len(data) - start > _SLICE:
        end = _WORD_END.search(data, start + _SLICE)
        if end is None:
            break
        yield data[start : end.start()]
        start = end.start()
    yield data[start:]


class _Numbers(dict):
    """Numbers words as they come, from 1 on; the word ``end`` is 0."""

    def __init__(self, end: bytes, words: list[bytes]):
        super().__init__({end: 0})
        self.words = words

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes[0]
    for row in hashes[1:]:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + row
    return mixed


class _Stretch:
    """Words of a stretch of text as numbers; a language has numbers of its own, 0 ends a piece."""

    def __init__(self, parts: list[tuple[str, list[bytes]]]):
        self.words: list[bytes] = [b""]
        self.langs: list[str] = [""]
        numbers: dict[str, _Numbers] = {}
        found = []
        for lang, tokens in parts:
            found.append(numbers.setdefault(lang, _Numbers(_BREAK, self.words)).of(tokens))
            self.langs += [lang] * (len(self.words) - len(self.langs))
        self.numbers = np.concatenate(found)
        self._hashes = np.fromiter(map(zlib.crc32, self.words), np.uint64, len(self.words))

    def hashes(self, prefixes: np.ndarray) -> np.ndarray:
        """A hash of each column's words."""
        return _mixed(self._hashes[prefixes])

    def prefix(self, numbers: list[int]) -> Prefix:
        """Language and words with these numbers."""
        return self.langs[numbers[0]], b" ".join([self.words[n] for n in numbers])

    def suffixes(self, depth: int, starts: int) -> np.ndarray:
        """The first ``depth`` words of the suffixes at the first ``starts`` places, ended by 0; one per column."""
        padded = np.append(self.numbers, np.zeros(depth, np.int32))
        rows = [padded[:starts].astype(np.int32)]
        for i in range(1, depth):
            rows.append(np.where(rows[-1] == 0, 0, padded[i : i + starts]))
        return np.array(rows)[:, rows[0] != 0]


def _stretches(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[_Stretch, int]]:
    """Stretches of text with the number of places at which a suffix starts in each.

    Its last words come again at the start of the next stretch, so no suffix is cut at the border.
    """
    parts, size = [], 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            for piece in _slices(text):
                tokens = piece.translate(_TRANSLATED).replace(_BREAK, b" \xff ").split()
                for at in range(0, len(tokens), STRETCH):
                    parts.append((lang, tokens[at : at + STRETCH]))
                    size += len(parts[-1][1])
                    if size >= STRETCH and len(parts[-1][1]) >= depth - 1:
                        kept = parts[-1][1][len(parts[-1][1]) - depth + 1 :]
                        yield _Stretch(parts), size - len(kept)
                        parts, size = [(lang, kept)], len(kept)
            parts.append((lang, [_BREAK]))
            size += 1
    if parts:
        yield _Stretch(parts), size


def _runs(columns: np.ndarray) -> np.ndarray:
    """First places of the runs of equal columns."""
    return np.flatnonzero(np.append(True, (np.diff(columns) != 0).any(axis=0))[: columns.shape[1]])


def _counted(columns: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different columns in order, and how often each occurs."""
    bits = int(columns.max(initial=0)).bit_length()
    if bits * len(columns) < 64:  # one number per column sorts faster
        order = np.argsort(sum(row.astype(np.int64) << bits * i for i, row in enumerate(columns[::-1])))
    else:
        order = np.lexsort(columns[::-1])
    columns = columns[:, order]
    first = _runs(columns)
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    return columns[:, first], np.add.reduceat(counts, first) if len(first) else counts


Prefixes = dict[Prefix, int]  # how many suffixes start with each


def _below(wide: Prefixes, stretch: _Stretch, columns: np.ndarray, length: int) -> np.ndarray:
    """Which of the sorted suffixes start with a wide prefix of ``length`` words."""
    if not length or not wide:
        return np.full(columns.shape[1], not length)
    first = _runs(columns[:length])
    words = [prefix[1].split(b" ") for prefix in wide]
    hashes = [[zlib.crc32(word) for word in prefix] for prefix in words if len(prefix) == length]
    found = np.isin(stretch.hashes(columns[:length, first]), _mixed(np.array(hashes, np.uint64).reshape(-1, length).T))
    for at in np.flatnonzero(found).tolist():  # other prefixes may have the same hash
        found[at] = stretch.prefix(columns[:length, first[at]].tolist()) in wide
    return np.repeat(found, np.diff(np.append(first, columns.shape[1])))


def _prefix_counts(texts: DataFrame, length: int, wide: Prefixes) -> DataFrame:
    """How many suffixes start with each phrase of ``length`` words that continues a wide prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch, starts in _stretches(batches, length):
            columns, counts = _counted(stretch.suffixes(length, starts))
            chosen = np.flatnonzero((columns[-1] != 0) & _below(wide, stretch, columns, length - 1))
            numbers = columns[:, chosen].tolist()
            langs = [stretch.langs[n] for n in numbers[0]]
            words = [[stretch.words[n] for n in row] for row in numbers]
            phrases = words[0] if length == 1 else [b" ".join(phrase) for phrase in zip(*words)]
            arrays = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()), pa.array(counts[chosen])]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "f"])

    return texts.mapInArrow(count, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers by bytes, all their lowest ones first, since most of the others are alike."""
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


_PACKED = pa.schema([("part", pa.int32()), ("lang", pa.string()), *[(c, pa.binary()) for c in ("words", "suffixes", "counts")]])


def _packed_suffixes(texts: DataFrame, depth: int, wide: Prefixes, parts: int) -> DataFrame:
    """Counted suffixes of every stretch of text, one compressed row per part and language."""

    def parted(stretch: _Stretch, columns: np.ndarray) -> np.ndarray:
        """Part of each suffix: a hash of its shortest prefix that is not wide."""
        part, open_ = np.zeros(columns.shape[1], np.int64), np.arange(columns.shape[1])
        for length in range(1, depth + 1):
            part[open_] = stretch.hashes(columns[:length, open_]) % np.uint64(parts)
            open_ = open_[_below(wide, stretch, columns[:, open_], length)]
        return part

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch, starts in _stretches(batches, depth):
            columns, counts = _counted(stretch.suffixes(depth, starts))
            langs, lang_of = np.unique(stretch.langs, return_inverse=True)
            bins = parted(stretch, columns) * len(langs) + lang_of[columns[0]]
            order = np.argsort(bins, kind="stable")
            columns, counts, bins = columns[:, order], counts[order], bins[order]
            edges = np.flatnonzero(np.diff(bins, prepend=-1))
            rows = []
            for begin, end in zip(edges, np.append(edges[1:], len(bins))):
                used, numbers = np.unique(np.append(0, columns[:, begin:end]), return_inverse=True)
                words = zstandard.compress(b"\n".join([stretch.words[n] for n in used.tolist()]), 3)
                part, lang = divmod(int(bins[begin]), len(langs))
                rows.append((part, str(langs[lang]), words, _pack(numbers[1:]), _pack(counts[begin:end])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED.types)], schema=_PACKED)

    return texts.mapInArrow(pack, "part int, lang string, words binary, suffixes binary, counts binary")


def _tree_counts(packed: DataFrame, depth: int, least: int, wide: Prefixes) -> DataFrame:
    """Build the suffix tree of every part and report its phrases found ``least`` times or more.

    A row with an empty phrase gives the number of suffixes, which is that of all words.
    """

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for lang, rows in part.groupby("lang"):
            numbers = _Numbers(b"", [b""])
            columns, counts = [], []
            for words, suffixes, n in zip(rows["words"], rows["suffixes"], rows["counts"]):
                columns.append(numbers.of(zstandard.decompress(words).split(b"\n"))[_unpack(suffixes)].reshape(depth, -1))
                counts.append(_unpack(n))
            leaves, totals = _counted(np.concatenate(columns, axis=1), np.concatenate(counts).astype(np.int64))
            found.append((lang, "", 0, int(totals.sum())))
            for length in range(1, depth + 1):
                first = _runs(leaves[:length])
                sums = np.add.reduceat(totals, first)
                often = (sums >= least) & (leaves[length - 1, first] != 0)
                for column, n in zip(leaves[:length, first[often]].T.tolist(), sums[often].tolist()):
                    phrase = b" ".join([numbers.words[number] for number in column])
                    if (lang, phrase) not in wide:  # parts share those; their totals are known
                        found.append((lang, phrase.decode("utf-8", "surrogatepass"), length, n))
        return pd.DataFrame(found, columns=["lang", "phrase", "length", "f"])

    return packed.groupBy("part").applyInPandas(grow, "lang string, phrase string, length int, f long")


def phrase_counts(docs: DataFrame, depth: int, least: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Occurrences of all phrases of up to ``depth`` words found ``least`` times or more, per language.

    Returns ``lang``, ``phrase``, ``length`` and ``f``; the rows with an empty phrase give the number of all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    wide: Prefixes = {}
    total = 0
    for length in range(1, depth):
        counts = _prefix_counts(texts, length, wide)
        # At most total / limit prefixes of a length are that wide.
        is_wide = F.col("f") > group_suffixes // 4
        found = counts.agg(F.sum("f").alias("n"), F.collect_list(F.when(is_wide, F.struct("lang", "phrase", "f"))).alias("wide")).first()
        total = total or found["n"] or 0
        if not found["wide"]:
            break
        wide |= {(row["lang"], bytes(row["phrase"])): row["f"] for row in found["wide"]}
    parts = 2 * total // group_suffixes + 1
    counts = _tree_counts(_packed_suffixes(texts, depth, wide, parts), depth, least, wide)
    trunk = [(lang, words.decode("utf-8", "surrogatepass"), words.count(b" ") + 1, f) for (lang, words), f in wide.items() if f >= least]
    trunk = docs.sparkSession.createDataFrame(trunk, counts.schema)
    counts = cut_lineage(counts)
    totals = counts.where("length = 0").groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))
    return counts.where("length > 0").unionByName(trunk).unionByName(totals)


def _halves(phrases: DataFrame) -> DataFrame:
    """Each phrase with every way to cut it in two: ``k`` words, and the rest."""
    words = F.split("phrase", " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    return cut.withColumn("first", F.array_join(F.slice(words, 1, F.col("k")), " ")).withColumn(
        "rest", F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ")
    )


def _covered(candidates: DataFrame) -> DataFrame:
    """Most frequent longer candidate around each phrase: ``lang``, ``phrase``, ``around``."""
    words = F.split("phrase", " ")
    part = F.explode(F.sequence(F.lit(2), F.col("length") - 1))
    inner = candidates.where("length > 2").withColumn("size", part)
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    return inner.groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase")).agg(
        F.max("a").alias("around")
    )


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    top: int = 2000,
    covered_percent: int = 50,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language by how much their words belong together.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and
    tabs. A phrase with a occurrences, cut into parts with l and r, scores ``1000000 * a * a / (l * r)``, rounded
    down; its lowest-scoring cut counts, of equal ones the shortest first part. Phrases found fewer than
    ``least`` times are no candidates, nor are those that lie within a longer candidate with at least ``covered_percent``
    of their occurrences. Equal scores rank by occurrences, then by phrase in byte order. Null languages count
    as ``und``, null texts as empty. Only the columns ``lang`` and ``text`` are read.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    counts = phrase_counts(docs, longest, least, group_suffixes)
    candidates = counts.where("length > 1").withColumnRenamed("f", "a")
    known = counts.where(F.col("length").between(1, longest - 1))
    firsts = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.expr("(cast(1000000 as decimal(7,0)) * (a16 * a16)) div (l16 * r16)")
    cuts = _halves(candidates).join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", *[exact(c).alias(f"{c}16") for c in "alr"]).withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = _covered(candidates)
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_percent)
    )
    free = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language's best phrases are among the best of each of its shares, so no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where("length = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
