"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, none of
them blank or repeated. Turns are kept, given another role or deleted, and empty turns may be inserted.

The edits are found by iterative-deepening A*: a depth-first search, in the alphabetical order of the edits,
that gives up paths whose cost passes a bound; the bound rises until a path fits. What a failed state proved
about the cost beyond it is kept in a table, so no later search enters it in vain.

Texts never enter the search. Spark finds the faults of the turns, the search reads two characters per turn,
and the edits then meet the sorted turns again in a stream. So a very long conversation needs memory only for
its edits, however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5  # of a truncated turn that stays

# Initials of the roles that may follow a role ("" at the start), and where a conversation may end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_BLOCK = 8  # turns searched at once; the work for a turn grows with it
_BATCH = 5_000  # rows that a task hands over at once


class _Search:
    """Cheapest edits from any place on, given the initial of the role before it."""

    def __init__(self, initials: str, faults: str):
        self.initials, self.faults = initials, faults
        # Least cost of the turns from each place on if their order did not matter.
        self.least = [0] * (len(initials) + 1)
        for place in range(len(initials) - 1, -1, -1):
            self.least[place] = self.least[place + 1] + (0 if faults[place] == "-" else COSTS[DELETE])
        self.later = 0  # what the solved blocks cost more than that, at least
        self.proven: dict[tuple[int, str], int] = {}  # least cost beyond states that failed or are solved
        self.solved: dict[tuple[int, str], tuple[str, tuple[int, str] | None]] = {}

    def _steps(self, place: int, before: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        """The possible edits in alphabetical order, each with its cost and the state after it."""
        fitting = "a" if before == "u" else "u"
        here = place < len(self.initials)
        if here:
            yield DELETE, COSTS[DELETE], (place + 1, before)
        yield INSERT, COSTS[INSERT], (place, fitting)
        if here and self.faults[place] in "-t":
            extra = TRUNCATED_COST if self.faults[place] == "t" else 0
            if self.initials[place] in NEXT[before]:
                yield KEEP, COSTS[KEEP] + extra, (place + 1, self.initials[place])
            yield REROLE, COSTS[REROLE] + extra, (place + 1, fitting)

    def _beyond(self, state: tuple[int, str]) -> int:
        return self.proven.get(state, self.least[state[0]] + self.later)

    def _descend(self, state: tuple[int, str], budget: int) -> tuple[str, tuple[int, str] | None] | None:
        """First path within the budget: its edits, and the solved state where it ends (None: the end)."""
        if state in self.solved:
            return ("", state) if self.proven[state] <= budget else None
        if state[0] == len(self.initials) and state[1] in ENDS:
            return "", None
        for edit, cost, after in self._steps(*state):
            if cost + self._beyond(after) <= budget:
                found = self._descend(after, budget - cost)
                if found:
                    return edit + found[0], found[1]
        self.proven[state] = min(cost + self._beyond(after) for _, cost, after in self._steps(*state))
        return None

    def _solve(self, state: tuple[int, str]) -> None:
        bound = self._beyond(state)
        while (found := self._descend(state, bound)) is None:
            bound = self.proven[state]
        self.proven[state], self.solved[state] = bound, found

    def run(self) -> tuple[int, str]:
        """Cost and edits of the whole conversation.

        Long ones are searched from their last block of turns to the first. Each search ends at the
        states that the one before it solved, so the work grows in proportion to the turns.
        """
        for place in range((len(self.initials) - 1) // _BLOCK * _BLOCK, 0, -_BLOCK):
            for before in NEXT:
                self._solve((place, before))
            self.proven = {(place, before): self.proven[place, before] for before in NEXT}
            self.later = min(self.proven.values()) - self.least[place]
        self._solve((0, ""))
        parts, state = [], (0, "")
        while state:
            part, state = self.solved[state]
            parts.append(part)
        return self.proven[0, ""], "".join(parts)


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits that repair a conversation; of equally cheap ones the alphabetically least.

    ``initials`` holds the initial of each turn's role (``-``: neither s, u nor a), ``faults`` its fault:
    ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none. Blank and duplicate turns must go.
    """
    return _Search(initials, faults).run()


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns, as role and text."""
    turns, before = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit != DELETE:
            role = role if edit == KEEP else ROLES["a" if before == "u" else "u"]
            before = role[:1]
            yield role, text


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of sorted batches by their first column."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, _BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLAN = ", ".join(["id string", *[f"{c} long" for c in _COUNTS], "edits string"])
_PLAN_FIELDS = pa.schema([("id", pa.string()), *[(c, pa.int64()) for c in _COUNTS], ("edits", pa.string())])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plan(conversation: object, turns: Iterator[tuple]) -> tuple:
        initials, faults, numbers, first, last = [], [], 0, None, None
        for _, turn, initial, fault in turns:
            initials.append(initial)
            faults.append(fault)
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        initials, faults = "".join(initials), "".join(faults)
        illegal = sum(b not in NEXT.get(a, "") for a, b in zip(initials, initials[1:]))
        gaps = last - first + 1 - numbers if numbers else 0
        cost, edits = cheapest_edits(initials, faults)
        return conversation, gaps, *[faults.count(f) for f in "bdt"], illegal, cost, edits

    return _batched((plan(*group) for group in _grouped(batches)), _PLAN_FIELDS)


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("id").sortWithinPartitions("id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _turns(rows: DataFrame, id_col: str) -> DataFrame:
    text = lambda column: F.coalesce(F.col(column), F.lit(" ")).alias(column)
    turns = rows.select(F.col(id_col).cast("string").alias("id"), F.col("turn").cast("long"), text("role"), text("text"))
    return turns.withColumn("digest", F.unhex(F.sha2("text", 256)))


def plan_repairs(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``rows`` holds ``turn``, ``role`` and ``text`` of every turn. Turns are taken by ``turn``, nulls first,
    then by role and text digest. Null roles and texts count as one space, null ids as one conversation of
    their own. Each turn counts for its first fault: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (its last character ends no sentence). ``gaps`` are missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other. ``edits`` holds one initial per edit. Other columns are ignored.

    Returns ``id`` (as text), those counts, ``cost`` and ``edits``.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    facts = _turns(rows, id_col).select(
        "id",
        "turn",
        "role",
        "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(trimmed == "", "b").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    )
    # Dealt by text as well, so a long conversation is not the work of one task.
    earlier = Window.partitionBy("id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    repeated = (F.col("fault") != "b") & (F.row_number().over(earlier) > 1)
    facts = facts.withColumn("fault", F.when(repeated, "d").otherwise(F.col("fault")))
    return _ordered(facts).select("id", "turn", "initial", "fault").mapInArrow(_plans, _PLAN)


def _with_repaired(rows: DataFrame, id_col: str, write: Callable[[tuple, Iterator], Iterator[tuple]], schema: str, fields: pa.Schema) -> DataFrame:
    """Bring each plan before the turns of its conversation and hand both to ``write``."""
    plans = plan_repairs(rows, id_col).select("id", F.struct(*_COUNTS, "edits").alias("plan"))
    both = _turns(rows, id_col).unionByName(plans, allowMissingColumns=True)
    both = _ordered(both.withColumn("planned", F.col("plan").isNull()), "planned")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conversation, group in _grouped(batches):
                plan = next(group)[3]
                turns = apply_edits(plan["edits"], (row[1:3] for row in group))
                yield from write((conversation, *plan.values()), turns)

        return _batched(repaired(), fields)

    return both.select("id", "role", "text", "plan").mapInArrow(repair, schema)


def repaired_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: ``id_col``, ``turn`` (from 0), ``role`` and ``text``.

    Conversations of which nothing is left have no rows. See :func:`plan_repairs` for nulls and order.
    """

    def write(plan: tuple, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        return ((plan[0], number, *turn) for number, turn in enumerate(turns))

    fields = pa.schema([("id", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    found = _with_repaired(rows, id_col, write, "id string, turn long, role string, text string", fields)
    return found.select(F.col("id").cast(rows.schema[id_col].dataType).alias(id_col), "turn", "role", "text")


def repair_digests(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The plan of every conversation with the SHA-256 of its repaired turns (``role:text``, one per line)."""

    def write(plan: tuple, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for number, (role, text) in enumerate(turns):
            digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        yield *plan, digest.hexdigest()

    fields = _PLAN_FIELDS.append(pa.field("repaired_sha256", pa.string()))
    found = _with_repaired(rows, id_col, write, f"{_PLAN}, repaired_sha256 string", fields)
    return found.withColumn("id", F.col("id").cast(rows.schema[id_col].dataType)).withColumnRenamed("id", id_col)
