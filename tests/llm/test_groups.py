"""Near-duplicate groups and connected components against brute force."""

import random

import numpy as np
import pytest

from shopflow.llm.components import connected_components
from shopflow.llm.embeddings import embedding_groups
from shopflow.llm.simhash import simhash, simhash_groups


def smallest_reachable(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100 + i, 101 + i) for i in range(30)]
    both = set(edges) | {(b, a) for a, b in edges}
    nodes = sorted({n for e in edges for n in e})
    want = smallest_reachable(nodes, lambda a, b: (a, b) in both)
    rows = edges + edges[:5] + [(None, 3), (4, None), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(rows, "a long, b long")).collect()))
    assert {n: found.get(n, n) for n in nodes} == want


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_simhash_groups(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "é ü"]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(300)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=50)) for _ in range(20)]
    rows = list(enumerate(texts)) + [(10, texts[10])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    prints = {i: simhash(t, 4) & (2**64 - 1) for i, t in rows}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash_groups(docs, shingle_words=4, max_bits=4).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == want
    assert prints[0] == prints[1] == 0 and prints[3] == prints[4]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_embedding_groups(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(scale=0.12, size=12)).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, vectors[0], vectors[0], [x * 3 for x in vectors[0]]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, vectors[0], None), (301, vectors[0][:5], 0)]
    usable = {i: (np.float32(v).astype(float), lab) for i, v, lab in rows if i < 200 or i in (204, 205, 206)}

    def linked(a, b):
        (x, p), (y, q) = usable[a], usable[b]
        return a != b and p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    want = smallest_reachable(list(usable), linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_groups(table, tile_rows=16).collect()}
    assert len(found) == len(rows)
    for i, row in found.items():
        assert row.component_id == want.get(i, i)
        assert row.n_links == (sum(linked(i, j) for j in usable) if i in usable else 0)
        assert row.kept == (row.vec_id == row.component_id)
    assert embedding_groups(table.limit(0)).count() == 0


def test_embeddings_of_a_rare_length(spark):
    vectors = np.random.default_rng(5).normal(size=(12_000, 12)).tolist()
    rare = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [3.0, -2.0, 1.0]] * 2
    rows = [(i, v, i % 8) for i, v in enumerate(vectors)] + [(20_000 + i, v + [1.0] * (i // 3), 0) for i, v in enumerate(rare)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    groups = {r.vec_id: r.component_id for r in found.where("vec_id >= 20000").collect()}
    assert groups == {20_000: 20_000, 20_001: 20_000, 20_002: 20_002, 20_003: 20_003, 20_004: 20_003, 20_005: 20_005}
