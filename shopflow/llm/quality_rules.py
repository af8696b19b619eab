"""Quality rules: repetition counts per text and a likelihood ratio of hashed n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
NGRAM_BYTES = 4
BUCKET_BITS = 16
REPEAT_WORDS = 5
_CHUNK = 1 << 20  # bytes of a text that are hashed at once


def ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of all byte 4-grams of a text, in chunks."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - NGRAM_BYTES + 1, 0), _CHUNK):
        part = data[at : at + _CHUNK + NGRAM_BYTES - 1].astype(np.uint32)
        code = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        yield (code * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


def _as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def repetition_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    data = _as_bytes(text)
    words = data.split()
    blanks = len(data) - len(data.translate(None, WHITE_SPACE.encode()))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[k:] for k in range(REPEAT_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0  # covered: end of the last word counted
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + REPEAT_WORDS - max(at, covered)
                covered = at + REPEAT_WORDS
    return len(words), len(text or "") - blanks, symbols, len(lines) - len(set(lines)), repeated


def ngram_log_ratios(raw: DataFrame, trusted: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio per n-gram bucket between trusted texts and the raw corpus.

    Both multinomials count every n-gram of every text, smoothed by half a
    count. The result has 2**16 entries whatever the size of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for buckets in ngram_buckets(_as_bytes(text)):
                    total += np.bincount(buckets, minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "n": total[used]})

    counts = []
    for texts in (raw, trusted):
        rows = (
            texts.select(F.col(text_col).alias("text"))
            .mapInPandas(count, "bucket int, n long")
            .groupBy("bucket")
            .agg(F.sum("n").alias("n"))
            .toPandas()
        )
        total = np.full(1 << BUCKET_BITS, 0.5)
        total[rows["bucket"].to_numpy()] += rows["n"].to_numpy()
        counts.append(np.log(total / total.sum()))
    return counts[1] - counts[0]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Counts and verdict of every text.

    A text fails the base rules with fewer than 10 words, or with over a fifth
    of its words in repeated windows of five words. Others are kept when their
    mean log ratio per n-gram is at least ``threshold``. A null text counts as
    empty and fails; repeated rows are judged alike; other columns are ignored.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``log_ratio``.
    """
    ratios = log_ratios.astype(np.float64)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{name} long" for name in fields) + ", log_ratio double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, n = 0.0, 0
            for buckets in ngram_buckets(_as_bytes(text)):
                found, n = found + ratios[buckets].sum(), n + len(buckets)
            rows.append((*repetition_counts(text), found / max(n, 1)))
        return pd.DataFrame(rows, columns=[*fields, "log_ratio"])

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        docs.select(F.col(id_col), judge(F.col(text_col)).alias("found"))
        .select(id_col, "found.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
        .select(id_col, *fields, "base_failed", "kept", "log_ratio")
    )
