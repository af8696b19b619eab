"""Find secrets in texts: known patterns, and strings that look random to a character model.

Two Markov models over character pairs, one of random strings and one of
ordinary identifiers, are compared by their log-likelihood ratio. Everything
runs as built-in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import free_name

# Kinds in the order in which spans with the same start are listed: pattern, group that
# holds the secret, least length of that group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
WORD = r"[A-Za-z0-9+/_=-]{4,64}"  # longer identifiers are counted in pieces
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_STATES = len(ALPHABET) + 1  # all other characters are one state
_FULL_PAIRS = 19  # shorter strings need as much evidence as one with so many pairs
_BACK_OFF = 20  # weight of a character's overall share, in pairs
_SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def _spans(
    text: Column,
    pattern: str,
    group: int,
    least: int,
    kind_no: int,
    kind: str,
    accepts: Callable[[Column], Column] = lambda value: F.lit(True),
) -> Column:
    """Leftmost non-overlapping matches whose ``group`` has ``least`` characters and is accepted, in code points.

    The texts between matches give the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(kind_no).alias("kind_no"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            item["value"].alias("value"),
        )
        found = F.when((F.length(item["value"]) >= least) & accepts(item["value"]), F.array(span)).otherwise(F.array().cast(_SPAN))
        return F.struct(end.alias("at"), F.concat(state["found"], found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    located = F.aggregate(zipped, start, step, lambda state: state["found"])
    return F.when(F.regexp(text, F.lit(pattern)), located).otherwise(F.array().cast(_SPAN))


def _pattern_spans(text: Column) -> Column:
    kinds = [_spans(text, *spec, no, kind) for no, (kind, spec) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*kinds))


def identifier_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled strings ``(value, is_random)``: the identifiers of all texts, and made-up random strings.

    Secrets found by pattern are left out. The random strings use letters of either or both cases and digits.
    """
    known = "|".join(f"(?:{pattern})" for pattern, _, _ in PATTERNS.values())
    words = F.regexp_extract_all(F.regexp_replace(F.col(text_col), known, " "), F.lit(WORD), F.lit(0))
    ordinary = docs.select(F.explode(words).alias("value"), F.lit(False).alias("is_random"))
    made = docs.sparkSession.range(0, 4_000, 1, 1).select(F.randstr(F.lit(32), F.lit(1)).alias("value"))
    cases = F.explode(F.array("value", F.lower("value"), F.upper("value")))
    return ordinary.unionByName(made.select(cases.alias("value"), F.lit(True).alias("is_random")))


def _state(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


def random_string_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of every pair of neighbouring characters.

    ``samples`` has ``value`` and ``is_random``. Probabilities are smoothed, so unseen
    pairs, and a table without samples, give defined ratios. The list has one
    entry per pair of states, however many samples there are.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    counts = (
        samples.where("length(value) > 1 and is_random is not null")
        .groupBy("value", "is_random")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("is_random", "n", F.explode(pairs).alias("pair"))
        .groupBy("is_random", _state(F.substring("pair", 1, 1)).alias("a"), _state(F.substring("pair", 2, 1)).alias("b"))
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    pairs_seen = {label: [[0.0] * _STATES for _ in range(_STATES)] for label in (True, False)}
    for row in counts:
        pairs_seen[row["is_random"]][row["a"]][row["b"]] += row["n"]
    likely, ordinary = (_log_transitions(pairs_seen[label]) for label in (True, False))
    return [r - o for rows in zip(likely, ordinary) for r, o in zip(*rows)]


def _log_transitions(pairs: list[list[float]]) -> list[list[float]]:
    """Log probability of each next character; characters rarely seen before it back off to their overall share."""
    overall = [sum(column) + 0.5 for column in zip(*pairs)]
    share = [n / sum(overall) for n in overall]
    return [[math.log((n + _BACK_OFF * s) / (sum(row) + _BACK_OFF)) for n, s in zip(row, share)] for row in pairs]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above zero it looks random.

    Pairs that a short string lacks count as zero, since few pairs prove little.
    """
    table = F.lit(ratios)

    def step(state: Column, character: Column) -> Column:
        ratio = F.element_at(table, state["before"] * _STATES + _state(character) + 1)
        return F.struct(
            _state(character).alias("before"),
            (state["total"] + F.when(state["before"] >= 0, ratio).otherwise(0.0)).alias("total"),
        )

    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("total"))
    total = F.aggregate(F.split(value, ""), start, step, lambda state: state["total"])
    return total / F.greatest(F.length(value) - 1, F.lit(_FULL_PAIRS))


def find_secrets(
    docs: DataFrame,
    ratios: list[float],
    threshold: float = 0.5,
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add the secrets of every text as ``spans_col``, ordered by start.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and ``value``. Pattern matches always count. Strings of eight or more
    characters are added as ``random`` when their ``randomness`` exceeds ``threshold`` and they overlap no pattern match. Null and empty texts have no spans. All
    columns are kept, but one already named ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known, others = free_name(docs, "known_spans"), free_name(docs, "other_spans")
    found = docs.withColumn(known, _pattern_spans(text)).withColumn(
        others, _spans(text, CANDIDATE, 0, 0, len(PATTERNS), "random", lambda value: randomness(value, ratios) > threshold)
    )
    added = F.filter(
        others,
        lambda c: ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])),
    )
    return found.withColumn(spans_col, F.array_sort(F.concat(F.col(known), added))).drop(known, others)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mask))).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], piece).alias("out")
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
