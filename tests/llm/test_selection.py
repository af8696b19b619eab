"""URL verdicts, source mixing, packing and the pipeline."""

import math
import random

import numpy as np
import xxhash

import corpus_pipeline
from shopflow.llm.mixing import mix_sources
from shopflow.llm.packing import pack, pack_documents, sequence_cost
from shopflow.llm.quality_model import rate_quality
from shopflow.llm.urls import UrlRule, filter_urls, page_aliases

RULES = [UrlRule("block", "bad.org", "/"), UrlRule("allow", "bad.org", "/fine/"), UrlRule("allow", "good.org", "/")]


def test_url_verdicts(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://WWW.Bad.org/x?q", ""),
        (2, "http://bad.org/fine/1", link.format("http://bad.org/x")),
        (3, "http://mirror.net/a", link.format("http://bad.org/a")),
        (4, "http://other.net/b", '<meta http-equiv="refresh" content="0; url=http://mirror.net/a">'),
        (5, "http://both.net/c", link.format("http://bad.org/c")),
        (6, "http://good.org/c", link.format("http://both.net/c")),
        (7, "notbad.org/x", None),
        (8, None, None),
        (9, "http://notbad.org", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in filter_urls(table, RULES, page_aliases(table)).collect()}
    verdicts = {i: r.verdict for i, r in found.items()}
    assert verdicts == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    assert (found[1].host, found[1].path, found[1].rule) == ("www.bad.org", "/x", "bad.org/")
    assert (found[7].host, found[8].path, found[9].path, found[3].rule) == ("", "", "", None)


def test_aliases_from_relative_links(spark):
    refresh, link = '<meta http-equiv="refresh" content="0; url={}">', '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://example.com/x", refresh.format("/de/x")),
        (2, "https://a.org/b/c?d", link.format("//example.com/e?f=1&amp;g=2")),
        (3, "http://a.org/b/c", link.format("d?u=http://x.y/")),
        (4, "http://a.org/b/c", '<base href="/de/">' + link.format("e")),
        (5, "http://a.org/b/c", link.format("http://[x")),
        (6, "http://a.org/b/c", link.format("//[x")),
        (7, "http://a.org/", "<p>no link"),
        (8, None, link.format("/x")),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert sorted(r.alias for r in page_aliases(table).collect()) == sorted([
        "http://example.com/de/x", "https://example.com/e?f=1&g=2", "http://a.org/b/d?u=http://x.y/", "http://a.org/de/e", "http://[x",
    ])
    verdicts = filter_urls(table, [UrlRule("block", "example.com", "/de/")], page_aliases(table))
    assert [r.page_id for r in verdicts.where("verdict = 'block'").collect()] == [1]


def test_source_mixing(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "b", "b", "c", None])) for i in range(3000)]
    rows[::3] = [(i, text + "{} # <>" * rng.randrange(4), source) for i, text, source in rows[::3]]
    rows += [(5000, None, "d"), (5001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, [5.0, 2.0, 1.0]).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(5), [5.0, 2.0, 1.0]).collect()))
    source = {i: s for i, _, s in rows}
    size, target, taken = {}, {}, {}
    for r in found:
        s = source[r.doc_id]
        size[s], target[s], taken[s] = r.source_size, r.target, taken.get(s, 0) + r.taken
        assert r.taken <= 2 * r.size
    total = sum(size.values())
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 20 for s in size)
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    level = max(target[s] / weights[s] for s in size)
    assert all(abs(target[s] - min(2 * size[s], level * weights[s])) < 1e-6 * total for s in size)
    assert mix_sources(docs.limit(0), [1.0]).count() == 0


def test_source_mixing_equals_a_plain_walk_through_the_keys(spark):
    rng = random.Random(6)
    quality = [None, float("nan"), -1.0, 0.0, 0.03, 0.5, 0.51, 1.0, 7.0]
    rows = [(i, "w " * rng.randrange(50), rng.choice("aaab"), rng.choice(quality)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    found = {r.doc_id: r for r in mix_sources(docs, [1.0, 3.0], budget_share=0.8, quality_col="quality").collect()}
    step = {None: 1, -1.0: 1, 0.0: 1, 0.03: 1, 0.5: 8, 0.51: 9, 1.0: 16, 7.0: 16}

    def key(i, q):
        seed = xxhash.xxh64(i.to_bytes(8, "little"), 42).intdigest()
        drawn = xxhash.xxh64(bytes(4), seed).intdigest() % (1 << 40)
        return -math.log((drawn + 0.5) / (1 << 40)) / (step.get(q, 1) / 16)

    for source in "ab":
        own = sorted((key(i, q), i, len(text) // 2) for i, text, s, q in rows if s == source)
        size, target = sum(n for _, _, n in own), found[own[0][1]].target
        epochs, before = int(target // size), 0
        for _, i, n in own:
            more = before + n / 2 <= target - epochs * size
            assert (found[i].copies, found[i].size) == (epochs + more, n)
            before += n
    share = lambda q: np.mean([found[i].copies for i, _, s, own in rows if s == "a" and own == q])
    assert share(1.0) > share(0.5) > share(0.0)


def test_quality_rating_prefers_what_is_labelled_good(spark):
    rng = random.Random(8)
    good, bad = ["river", "stone", "walked", "evening"], ["buy", "now", "cheap", "click"]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30)), "mine") for i in range(400)] + [(None, None, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 400, 3)] + [(None, 1), (7, None)], "doc_id long, quality int")
    rated = rate_quality(docs, labels, "score", fit_rows=100).collect()
    assert len(rated) == 401 and all(r.id == "mine" and 0 <= r.score <= 1 for r in rated)
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in rated if r.doc_id is not None)
    assert {r.score for r in rate_quality(docs, labels.limit(0), "score").collect()} == {0.5}
    assert rate_quality(docs.limit(0), labels, "score").count() == 0


def test_pack_fills_bins():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = rng.integers(1, 101, rng.integers(1, 400))
        bins, offsets, capacity = pack(lengths, [25, 50, 100])
        for b in np.unique(bins):
            inside = np.flatnonzero(bins == b)
            order = inside[np.argsort(offsets[inside])]
            assert (np.cumsum(lengths[order]) - lengths[order] == offsets[order]).all()
            assert capacity[order[0]] == min(c for c in (25, 50, 100) if c >= lengths[order].sum())
    assert lengths.sum() / capacity[np.unique(bins, return_index=True)[1]].sum() > 0.9


def packed_cost(lengths, capacities, attention_tokens):
    bins, _, capacity = pack(lengths, capacities, attention_tokens)
    return sum(sequence_cost(c, attention_tokens) for c in capacity[np.unique(bins, return_index=True)[1]])


def cheapest_cost(lengths, capacities, attention_tokens):
    """Least cost over all ways to share the pieces out among sequences."""
    best = float("inf")

    def place(i, sums):
        nonlocal best
        if i == len(lengths):
            best = min(best, sum(sequence_cost(min(c for c in capacities if c >= s), attention_tokens) for s in sums))
            return
        for at in range(len(sums)):
            if sums[at] + lengths[i] <= max(capacities):
                place(i + 1, sums[:at] + [sums[at] + lengths[i]] + sums[at + 1 :])
        place(i + 1, sums + [lengths[i]])

    place(0, [])
    return best


def test_pack_costs_little_more_than_the_best_packing():
    rng = np.random.default_rng(4)
    ratios = []
    for _ in range(60):
        lengths = rng.integers(1, 101, rng.integers(1, 8))
        ratios.append(packed_cost(lengths, [25, 50, 100], 300) / cheapest_cost(lengths.tolist(), [25, 50, 100], 300))
    assert min(ratios) > 1 - 1e-9 and max(ratios) < 1.4 and np.mean(ratios) < 1.05


def test_pack_with_several_lengths_costs_less_than_with_one():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 1000, 2000), rng.integers(300, 700, 2000), np.clip(rng.lognormal(5, 1, 2000).astype(int), 1, 1024)):
        assert packed_cost(lengths, [128, 256, 512, 1024], 3000) < packed_cost(lengths, [1024], 3000)
    # Where attention is cheap, only unused room counts: pairs of 400 and 100 tokens fill 500 exactly.
    pairs = np.array([400, 100] * 50)
    bins, _, capacity = pack(pairs, [500, 900], 10**9)
    assert len(np.unique(bins)) == 50 and set(capacity) == {500}


def test_pack_documents(spark):
    rows = [(1, "w " * 250), (2, None), (3, ""), (4, "w " * 30), (4, "w " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pack_documents(docs, [50, 100], shard_tokens=100).collect()
    assert sorted((r.doc_id, r.piece_start, r.piece_length) for r in found) == [
        (1, 0, 100), (1, 100, 100), (1, 200, 50), (2, 0, 0), (3, 0, 0), (4, 0, 30), (4, 0, 30),
    ]
    assert all((r.bin is None) == (r.piece_length == 0) for r in found)
    assert pack_documents(docs.limit(0), [50]).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_with_null_and_repeated_ids(spark, tmp_path):
    words = lambda seed: " ".join(random.Random(seed).choices(["%x" % n for n in range(999)], k=60))
    ids = [None, None, 7, 7, 7, 8, 9, 9]
    texts = [words(0), words(1), words(2), words(2), words(2), words(2), words(3), words(4)]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_first_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(map(words, range(5)), [0, 0, 7, 9, 9]))
    spark.createDataFrame([(7, 1), (9, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} == {None, 7, 8, 9}
    assert len(mixed) == 12 and all(sum(r.text == t for r in mixed) <= 2 * texts.count(t) for t in texts)


def test_pipeline_stages_keep_columns_of_any_name(spark, data_root):
    from pyspark.sql import functions as F

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    own = ["row_key", "copy", "copies", "Score", "spans", "known_spans", "key", "id", "component_id", "size"]
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in own])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(row[column] == f"{column} {row.doc_id}" for row in rows for column in own), name


def test_documents_without_ids_spread_over_shards(spark):
    docs = spark.createDataFrame([(None, f"text number {i}") for i in range(400)], "doc_id long, text string")
    assert pack_documents(docs, [8, 16], shard_tokens=30).select("shard").distinct().count() > 20
