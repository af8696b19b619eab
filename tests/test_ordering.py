"""The bucketed order-dependent scans against brute force on random rows, hot key included."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopflow.operators.lookup import lookup_as_of
from shopflow.operators.ordering import carry_latest, latest_per_key, next_in_order, running_sums

T0 = datetime(2026, 5, 3, tzinfo=timezone.utc)


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        ts = T0 + timedelta(seconds=rnd.randint(0, 50))  # many ties, several buckets
        val = rnd.choice([None, rnd.randint(-3, 5)])
        rows.append((key, ts, rnd.randint(0, 2), i, val, rnd.random() < 0.3))
    return rows


SCHEMA = "k string, timestamp timestamp, partition int, offset long, v int, src boolean"
ORDER = ["timestamp", "partition", "offset"]


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[1], r[2], r[3]))


def test_running_sums_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_sums(df, ["k"], ORDER, {"s": F.col("v").cast("long")}, bucket_seconds=7)
    got = {r.offset: (r.s, r.s_before) for r in got.collect()}
    expected, acc = {}, {}
    for r in _sorted(rows):
        before = acc.get(r[0])
        after = before if r[4] is None else (r[4] if before is None else before + r[4])
        expected[r[3]] = (after, before)
        acc[r[0]] = after
    assert got == expected


def test_running_sums_keep_null_keys_times_and_repeated_rows(spark):
    rows = [("a", None, 0, 1, 4, True), ("a", T0, 0, 2, 1, True), ("a", T0 + timedelta(seconds=90), 0, 3, None, True)]
    rows += [(None, *r[1:]) for r in rows] + [("b", None, 0, 1, None, False)] * 2
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_sums(df, ["k"], ORDER, {"s": F.col("v")}, bucket_seconds=60)
    assert got.columns == [*df.columns, "s", "s_before"]
    sums = [(4, None), (5, 4), (5, 5)]
    expected = [(*r, *s) for r, s in zip(rows, [*sums, *sums, (None, None), (None, None)])]
    found = [(r.k, r.offset, r.s, r.s_before) for r in got.collect()]
    assert sorted(found, key=str) == sorted([(r[0], r[3], *r[6:]) for r in expected], key=str)


def test_running_sums_read_and_shuffle_their_rows_once(spark):
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) k", "timestamp_seconds(id) timestamp", "id offset", "id v")
    sums = running_sums(rows, ["k"], ["timestamp", "offset"], {"s": F.col("v")}).select("k", "offset", "s", "s_before")
    assert sums.count() == len(sums.collect()) == 1000
    final_plan = sums._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert final_plan.count("Range (") == 1


def test_carry_latest_matches_brute_force(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = carry_latest(df, ["k"], ORDER, F.col("src"), ["v", "offset"], "last", bucket_seconds=5)
    got = {r.offset: (None if r["last"] is None else r["last"]["offset"]) for r in got.collect()}
    expected, last = {}, {}
    for r in _sorted(rows):
        if r[5]:
            last[r[0]] = r[3]
        expected[r[3]] = last.get(r[0])
    assert got == expected


def test_next_in_order_matches_brute_force(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.offset: r.nxt for r in next_in_order(df, ["k"], ORDER, "offset", "nxt", bucket_seconds=4).collect()}
    expected, prev = {}, {}
    for r in _sorted(rows):
        if r[0] in prev:
            expected[prev[r[0]]] = r[3]
        prev[r[0]] = r[3]
        expected.setdefault(r[3], None)
    assert got == expected


def test_latest_per_key(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: r.offset for r in latest_per_key(df, ["k"], ORDER, ["offset"]).collect()}
    expected = {}
    for r in _sorted(rows):
        expected[r[0]] = r[3]
    assert got == expected


@pytest.mark.parametrize("few", [0, 20, 1000])
@pytest.mark.parametrize("fact_rank", [0, 2])
def test_lookup_as_of_matches_brute_force(spark, monkeypatch, few, fact_rank):
    monkeypatch.setattr("shopflow.operators.lookup.FEW_VERSIONS", few)
    facts, versions = _rows(150, seed=13), _rows(90, seed=17)
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (facts, versions)]
    got = lookup_as_of(*frames, "k", "k", ["v", "src"], "found", fact_rank=fact_rank, version_rank=1, bucket_seconds=7)
    assert got.columns == [*frames[0].columns, "found"]
    expected = {}
    for key, at, _, offset, *_ in facts:
        before = [v for v in _sorted(versions) if key is not None and v[0] == key and (v[1], 1) < (at, fact_rank)]
        expected[offset] = before[-1][4:] if before else None
    rows = got.collect()
    assert len(rows) == len(facts)
    assert {r.offset: None if r.found is None else tuple(r.found) for r in rows} == expected


def test_lookup_as_of_reads_its_facts_once(spark):
    facts = spark.range(1000).selectExpr("id % 7 k", "timestamp_seconds(id) timestamp", "0 partition", "id offset")
    versions = spark.createDataFrame([r for r in _rows(50)], SCHEMA).withColumn("k", F.col("v").cast("long"))
    found = lookup_as_of(facts, versions, "k", "k", ["src"], "found")
    assert found._jdf.queryExecution().executedPlan().toString().count("Range (") == 1


def test_facts_without_a_time_find_no_version(spark):
    versions = spark.createDataFrame([("a", T0, 0, 1, 5, True)], SCHEMA)
    facts = spark.createDataFrame([("a", None, 0, 1, 0, True), ("a", T0, 0, 2, 0, True), (None, T0, 0, 3, 0, True)], SCHEMA)
    found = {r.offset: r.found for r in lookup_as_of(facts, versions, "k", "k", ["v"], "found").collect()}
    assert {offset: values and values.v for offset, values in found.items()} == {1: None, 2: 5, 3: None}
