"""Quality classifier on random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = 1 << 15  # hashed keys of words and character n-grams
DIMENSIONS = 32
NONZEROS = 4  # entries of +1 or -1 in a word key's index vector
NGRAM = 3  # characters
LONGEST_WORD = 20  # longer runs without spaces are read n-gram by n-gram
_CHUNK = 1 << 17  # characters that are handled at once
_UP_TO_BLANK = re.compile("(?s:.*)[\\x00-\\x20\\x85\\xa0\\u3000]")
_BOUNDARY = " \ue000 "  # the neighbour of a text's first and last word
_FACTOR = 0x9E3779B97F4A7C15


def _index_vectors() -> np.ndarray:
    """A fixed sparse ternary vector for every word key."""
    rng = np.random.default_rng(1)
    vectors = np.zeros((VOCABULARY, DIMENSIONS), np.float32)
    at = rng.permuted(np.tile(np.arange(DIMENSIONS), (VOCABULARY, 1)), axis=1)[:, :NONZEROS]
    np.put_along_axis(vectors, at, rng.choice([-1.0, 1.0], (VOCABULARY, NONZEROS)).astype(np.float32), axis=1)
    return vectors


def _powers(factor: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(_CHUNK, factor, np.uint64)))


_UP, _DOWN = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def _runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner of every item, and its place there, when each owner has ``counts`` items."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


class Words:
    """Words of a piece of text, in order, with hashed keys of the whole words and of their character n-grams.

    Every n-gram of a long run without spaces, as in Chinese or Thai, is a word of its own.
    """

    def __init__(self, text: str) -> None:
        codes = np.frombuffer((text + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        blank = (codes <= 32) | (codes == 0x85) | (codes == 0xA0) | (codes == 0x3000)
        codes[blank] = 32
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        begin, end = edges[::2], edges[1::2]
        long = end - begin > LONGEST_WORD
        owner, place = _runs(np.where(long, end - begin - NGRAM + 1, 1))
        self._hashes = np.append(np.uint64(0), np.cumsum(codes * _UP[: len(codes)]))
        self._begin = begin[owner] + place
        # A whole word includes the blank after it, which tells it from an n-gram.
        self._end = np.where(long[owner], self._begin + NGRAM, end[owner] + 1)
        self._n_grams = np.where(long[owner], 0, np.maximum(end[owner] - self._begin - NGRAM + 1, 0))
        self.keys = self._keys(self._begin, self._end)

    def _keys(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self._hashes[end] - self._hashes[begin]) * _DOWN[begin]
        return (((mixed ^ (mixed >> np.uint64(32))) * np.uint64(_FACTOR)) >> np.uint64(40)).astype(np.int64) % VOCABULARY

    def n_grams(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word number, among the chosen words, and key of each of their n-grams."""
        owner, place = _runs(self._n_grams[chosen])
        begin = self._begin[chosen][owner] + place
        return owner, self._keys(begin, begin + NGRAM)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """First places of the distinct words, and the number of each word among them."""
        full = (self._hashes[self._end] - self._hashes[self._begin]) * _DOWN[self._begin]
        return np.unique(full, return_index=True, return_inverse=True)[1:]

    def starting_before(self, places: np.ndarray) -> np.ndarray:
        """How many words begin before each of the given characters."""
        return np.searchsorted(self._begin, places)

    def vectors(self, table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """For every chosen word, the mean of its own vector and that of its n-grams."""
        counts, begin = self._n_grams[chosen], self._begin[chosen]
        order = np.argsort(-counts, kind="stable")
        counts, begin = counts[order], begin[order]
        parts = np.zeros((len(order), table.shape[1]), table.dtype)
        for place in range(counts.max(initial=0)):  # words with most n-grams come first
            at = begin[: np.count_nonzero(counts > place)] + place
            parts[: len(at)] += table[self._keys(at, at + NGRAM)]
        whole, holding = table[self.keys[chosen]], np.count_nonzero(counts)
        inside = order[:holding]
        whole[inside] = (whole[inside] + parts[:holding] / counts[:holding, None].astype(table.dtype)) / 2
        return whole


def text_chunks(text: str | None) -> Iterator[str]:
    """A text in chunks that end between words; only a longer run without spaces is cut inside."""
    text, at = text or "", 0
    while len(text) - at >= _CHUNK:
        blank = _UP_TO_BLANK.match(text, at, at + _CHUNK - 1)
        end = blank.end() if blank else at + _CHUNK - 1
        yield text[at:end]
        at = end
    yield text[at:]


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[str]:
    """Texts put together, so that short ones are handled at once."""
    held, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            if text:
                held.append(text)
                size += len(text) + len(_BOUNDARY)
            if size >= _CHUNK // 2:
                yield _BOUNDARY.join(held)
                held, size = [], 0
    yield _BOUNDARY.join(held)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Random-indexing vectors: the sum of the index vectors of all neighbouring words.

    A character n-gram has the sum over all words that contain it, so words never seen in training have
    a vector, too. Every text of the corpus counts. A task adds up its own texts, Spark adds up the tasks,
    and the table has a fixed size. Vectors are centred and scaled to length one.
    """
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _index_vectors()
        total = np.zeros((VOCABULARY, DIMENSIONS), np.float64)
        for text in _joined(batches):
            for words in map(Words, text_chunks(text)):
                first, number = words.distinct()
                around = np.zeros((len(first), DIMENSIONS), np.float64)
                near = index[words.keys]
                _add_rows(around, number[1:], near[:-1])
                _add_rows(around, number[:-1], near[1:])
                _add_rows(total, words.keys[first], around)
                owner, keys = words.n_grams(first)
                _add_rows(total, keys, around[owner])
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        out = pd.DataFrame(np.rint(total[used]).astype(np.int64), columns=columns)
        out.insert(0, "word", used.astype(np.int32))
        yield out

    summed = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(gather, "word int, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("word")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()
    )
    vectors = np.zeros((VOCABULARY, DIMENSIONS))
    vectors[summed["word"].to_numpy()] = summed[columns].to_numpy(np.float64)
    vectors = _unit(vectors)
    known = np.abs(vectors).sum(axis=1) > 0
    if known.any():
        vectors[known] -= vectors[known].mean(axis=0)
    return _unit(vectors).astype(np.float32)


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``total[rows] += values`` with repeated rows added up."""
    if len(rows):
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        total[rows[starts]] += np.add.reduceat(values[order], starts, axis=0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def _together(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[int], str]]:
    """Chunks of texts put together: the text each comes from, where it begins, and all of them as one string."""
    owners, begins, held, size = [], [], [], 0
    for owner, text in enumerate(texts):
        for chunk in text_chunks(text):
            if size + len(chunk) >= _CHUNK:
                yield owners, begins, " ".join(held)
                owners, begins, held, size = [], [], [], 0
            owners.append(owner)
            begins.append(size)
            held.append(chunk)
            size += len(chunk) + 1
    yield owners, begins, " ".join(held)


def pooled_vectors(texts: Sequence[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and how alike neighbours are; zeros without words.

    Many texts are read at once, so that a word they share is looked up once.
    """
    total, squares = np.zeros((len(texts), DIMENSIONS)), np.zeros((len(texts), DIMENSIONS))
    n, alike, same = np.zeros((len(texts), 1)), np.zeros((len(texts), 1)), np.zeros((len(texts), 1))
    for owners, begins, joined in _together(texts):
        words = Words(joined)
        if not len(words.keys):
            continue
        first, number = words.distinct()
        every = words.vectors(vectors, first)[number]
        bounds = words.starting_before(np.array([*begins, len(joined) + 1])).tolist()
        for owner, start, end in zip(owners, bounds, bounds[1:]):
            found, keys = every[start:end], words.keys[start:end]
            total[owner] += found.sum(axis=0, dtype=np.float64)
            squares[owner] += np.einsum("ij,ij->j", found, found)
            alike[owner] += np.einsum("ij,ij->", found[1:], found[:-1])
            same[owner] += np.count_nonzero(keys[1:] == keys[:-1])
            n[owner] += end - start
    n = np.maximum(n, 1)
    mean = total / n
    return np.hstack((mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), alike / n, same / n))


@dataclass
class QualityModel:
    """Word vectors, input scaling, two layers of weights and a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(pooled) / self.temperature, -40, 40)))

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.maximum((pooled - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.output + self.output_bias


def train_network(pooled: np.ndarray, labels: np.ndarray, vectors: np.ndarray, units: int = 32, epochs: int = 40) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(7)
    labels = labels.astype(np.float64)
    calibration = np.arange(len(labels)) % 5 == 4
    x, y = pooled[~calibration], labels[~calibration]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    weights = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], units)),
        np.zeros(units),
        rng.normal(0, np.sqrt(1 / units), units),
        np.zeros(1),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x, step = (x - centre) / scale, 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 128):
            rows = order[at : at + 128]
            inner = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (inner > 0)
            gradients = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    held = model._logits(pooled[calibration])
    if len(held):
        loss = lambda t: np.logaddexp(0, np.where(labels[calibration] == 1, -held, held) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def _pool_column(vectors: np.ndarray):
    @F.pandas_udf("array<double>")
    def pool(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled_vectors(texts, vectors)))

    return pool


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    fit_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn word vectors from all texts and the network from a sample of labelled ones.

    The sample is the first ``fit_rows`` labelled ids by hash, a bound that
    keeps training on one machine; unlabelled, null and unknown ids are left
    out. Without any usable label every text scores one half.
    """
    vectors = word_vectors(docs, text_col)
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(fit_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id")
        .select("id", "label", _pool_column(vectors)("text").alias("pooled"))
        .toPandas()
        .sort_values(["id", "label"], ignore_index=True)
    )
    width = 2 * DIMENSIONS + 2
    if rows.empty:
        return QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0)
    return train_network(np.stack(rows["pooled"]), rows["label"].to_numpy(), vectors)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of good quality to every row; null and empty texts get one, too.

    A column already named ``score_col`` is replaced; all others are kept.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(pooled_vectors(texts, model.vectors)), dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def rate_quality(
    docs: DataFrame,
    labels: DataFrame,
    score_col: str,
    fit_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the probability of good quality, from a model that has read ``fit_rows`` labelled documents only.

    Word vectors come from the same sample as the network, so the corpus is read once
    for its scores. Sampling weights need no finer model. Rows and columns are kept.
    """
    sample = (
        labels.select(F.col(id_col).alias("id"), "quality")
        .where("id is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "quality")
        .limit(fit_rows)
    )
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = read.join(F.broadcast(sample.select("id")), "id", "left_semi")
    model = fit_quality_model(read, sample, fit_rows, id_col="id")
    return score_quality(docs, model, text_col, score_col)
