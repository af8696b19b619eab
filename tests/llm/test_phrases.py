"""Collocations against plain counting. Texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shopflow.llm import phrases
from shopflow.llm.phrases import collocations


def brute_force(rows, longest, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 50 * a and inside(q) for q, b in found.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "é", "Éa", "x\x1cy", " ", "new", "york", "city", "\U0001f600"] + [f"w{i}" for i in range(30)]
    ends = [" ", " ", " ", " ", "\t ", ", ", "\n", ".", " ; ", "!?"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text(rng.randrange(120))) for _ in range(200)]
    rows += [("en", "New York City hall " * 40), ("en", None), ("fr", ""), ("de", "..."), ("fr", "of the " * 3000)]
    return rows + rows[:20]


@pytest.mark.parametrize("longest,group_suffixes", [(3, 4_000_000), (3, 2_000), (4, 600)])  # in small groups, frequent pairs are wide
def test_collocations(spark, rows, longest, group_suffixes):
    table = spark.createDataFrame([(l, t, 1, "x") for l, t in rows], "lang string, text string, f int, phrase string")
    found = collocations(table, longest=longest, top=50, group_suffixes=group_suffixes)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, longest, 10, 50)


def test_stretches_lose_no_phrase(rows, monkeypatch):
    def counted(stretch, size):
        monkeypatch.setattr(phrases, "STRETCH", stretch)
        monkeypatch.setattr(phrases, "_SLICE", size)
        batch = pa.RecordBatch.from_pydict({"lang": [l or "und" for l, t in rows if t], "text": [t for _, t in rows if t]})
        found = Counter()
        for part, starts in phrases._stretches(iter([batch]), 3):
            columns, counts = phrases._counted(part.suffixes(3, starts))
            for column, n in zip(columns.T.tolist(), counts.tolist()):
                found[part.prefix(column)] += n
        return found

    assert counted(1_000_000, 8_000_000) == counted(7, 20) == counted(3, 1)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0
