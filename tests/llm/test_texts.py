"""Repeated passages, secrets, quality and page texts on small made-up rows."""

import random
import re
from string import ascii_letters, digits

import numpy as np
import pytest

from shopflow.llm import queries
from shopflow.llm.html_text import extract_main_text, main_text, nested_texts
from shopflow.llm.quality_model import DIMENSIONS, VOCABULARY, Words, fit_quality_model, pooled_vectors, score_quality, text_chunks
from shopflow.llm.quality_rules import apply_quality_rules, ngram_log_ratios, repetition_counts
from shopflow.llm.repeats import remove_repeated_passages
from shopflow.llm.secrets import find_secrets, identifier_samples, mask_spans, random_string_ratios, span_list
from shopflow.llm.suffix_array import suffix_array


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(60):
        data = np.append(rng.integers(1, rng.integers(2, 5), rng.integers(1, 60)), 0).astype(np.uint8)
        text = data.tobytes()
        assert suffix_array(data, 80).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages(spark):
    rng = random.Random(4)
    parts = ["".join(rng.choices("abcdé ", k=rng.choice([20, 49, 50, 51, 130]))) for _ in range(12)]
    texts = ["".join(rng.choices(parts, k=5)) + str(rng.random()) for _ in range(40)]
    texts += [None, "", "a" * 300, "a" * 60, texts[3], "b" * 49, "b" * 49]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        removed = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        want[i] = bytes(b for p, b in enumerate(data) if p not in removed)
        seen |= set(windows)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = remove_repeated_passages(docs, shard_bytes=2_000).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_texts_that_repeat_themselves(spark):
    line = "".join(random.Random(1).choices("abcdef ", k=79)) + "\n"
    texts = ["-" * 60, "-" * 5_000_000 + "end", line * 60_000, "x" + line * 60_000 + "y", "ab" * 30 + line[:49], "ab" * 3_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_passages(docs, shard_bytes=1_000_000).collect()}
    assert found == {0: texts[0], 1: "end", 2: texts[2], 3: "xy", 4: texts[4], 5: ""}


def test_secrets(spark):
    # The credentials are made up for this test.
    random_key = "q7Zx0PbT4vLm9KdR2sWy8HcN"
    texts = [
        'é🙂 password = "hunter2hunter2" and AKIA' + "Z" * 16,
        "secret=token: abcdefgh",
        "0123456789abcdef01234567 token=short",
        f"the deploy step used {random_key} last night",
        "call get_account_balance_2_of_customer now",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    random_strings = ["".join(random.Random(i).choices(ascii_letters + digits, k=30)) for i in range(300)]
    names = ["get_account_name", "customer_balance", "deploy_step_of_now", "last_night_call"] * 100
    samples = [(s, True) for s in random_strings] + [(s, False) for s in names] + [(None, True), ("", False)]
    ratios = random_string_ratios(spark.createDataFrame(samples, "value string, is_random boolean"))
    found = find_secrets(docs, ratios)
    assert found.columns == ["doc_id", "text", "kind", "spans"]
    listed = found.select("doc_id", span_list(found.spans).alias("s"), mask_spans(found.text, found.spans).alias("m"))
    rows = {r.doc_id: r for r in listed.collect()}
    assert rows[0].s == "assign:3:29,access:35:55"
    assert rows[0].m == 'é🙂 [SECRET]" and [SECRET]'
    assert rows[1].s == "" and rows[2].s == "hex:0:24"
    assert rows[3].s == f"random:21:{21 + len(random_key)}"
    assert rows[4].s == rows[5].s == rows[6].s == ""
    assert rows[5].m is None and rows[6].m == ""
    assert len(random_string_ratios(identifier_samples(docs.limit(0)))) == 63 * 63


def test_repetition_counts():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randrange(30))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert repetition_counts(" ".join(words))[4] == len(covered)
    assert repetition_counts("é a\n\n \né a\nb #|") == (6, 7, 2, 1, 0)
    assert repetition_counts(None) == (0, 0, 0, 0, 0)


def test_quality_rules(spark):
    good = "a plain sentence with some quite ordinary words in it and more"
    bad = "B!!Y N0W$$$ CH#AP P|LLS &&& *** FR## %%% $$$ !!! ### @@@"
    docs = spark.createDataFrame([(1, good), (2, bad), (3, None), (4, "few words"), (5, good)], "doc_id long, text string")
    ratios = ngram_log_ratios(docs, docs.where("doc_id in (1, 5)"))
    kept = {r.doc_id: r.kept for r in apply_quality_rules(docs, ratios, -0.5).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert not ngram_log_ratios(docs.limit(0), docs.limit(0)).any()


def test_quality_classifier_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 40
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_quality_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 9.0), (2, "some words", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()] == [0.5, 0.5]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div>{}<footer>&copy; x</footer></body></html>"
    )
    article = "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</p><div class='comments'><p>nice!</div></article>"
    content = "<div id=content><p>Text {}</p></div><div class=x><p>Same everywhere</p></div>"
    pages = [(1, "http://a.b/1", page.format(article)), (2, "http://a.b/2", None), (3, None, ""), (4, "x", "a < b &lt; c")]
    pages += [(10 + i, f"http://c.d/{i}", page.format(content.format(i))) for i in range(4)]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B\n\none two three\n\nfour"
    assert found[2].text == found[3].text == "" and found[3].n_chars == 0
    assert found[4].text == "a < b < c"
    assert [found[10 + i].text for i in range(4)] == [f"Text {i}" for i in range(4)]
    assert re.fullmatch(r"http://c\.d/0", found[10].url)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<body class='has-sidebar'><article><p>Text</article>", "Text"),
        ("<body class=no-sidebar id=comments><div><p>Text</div>", "Text"),
        ("<main class='overflow-hidden'><p>Text</main>", "Text"),
        ("<article class='comments-open'><p>Text</article>", "Text"),
        ("<div class='page with-sidebar'><article><p>Text</article></div>", "Text"),
        ("<div class='sidebar-left'><main><p>Text</main><p>Links</div>", "Text"),
        ("<article><div class='overflow-hidden' title='a hidden gem'><p>Text</div></article>", "Text"),
        ("<article><p>Text</p><div class='x hidden'>No</div><div hidden>No</div><div title='a' hidden=''>No</div></article>", "Text"),
        ("<article><p>Text</p><div class='sidebar'>No</div></article><article hidden>No</article>", "Text"),
    ],
)
def test_names_of_containers_around_an_article(page, text):
    assert main_text(page, frozenset()) == text


def test_texts_repeated_on_a_host(spark):
    # Articles keep text that other pages have, too; elsewhere the template of the host decides.
    report = "<body><article><h1>Report</h1><div>All quiet.</div><p>Printed on day {0}</p><div class=notice>Read our app</div></article>"
    section = "<body><section><h2>Summary</h2><p>Text {0}</p></section><div><p>Made with care</p></div>"
    pages = [(i, f"http://a.b/{i}", report.format(i)) for i in range(4)]
    pages += [(10 + i, f"http://c.d/{i}", f"<main><section><h2>Summary</h2></section>{'<p>More' * i}</main>") for i in range(4)]
    pages += [(20 + i, f"http://e.f/{i}", section.format(i)) for i in range(4)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"Report\n\nAll quiet.\n\nPrinted on day {i}" for i in range(4)]
    assert [found[10 + i] for i in range(4)] == ["\n\n".join(["Summary"] + ["More"] * i) for i in range(4)]
    assert [found[20 + i] for i in range(4)] == [f"Summary\n\nText {i}" for i in range(4)]
    assert main_text(section.format(0), frozenset()) == "Summary\n\nText 0\n\nMade with care"


def test_classes_are_nested():
    page = ["", "body", "body/article", "body/div.links"]
    cards = ["body/div.links/div.card", "body/div.links/div.card\tmore", "body/article\tmet by chance"]
    assert nested_texts([[*page, "body/article\tfixed"], cards]) == ["body/article\tfixed", "body/div.links/div.card\tmore"]


def test_random_keys_without_known_secrets(spark, data_root):
    # The keys are made up for this test.
    keys = ["qXzKvTjWpLmBgRtHyUcN", "x7Qp2LmZ9vTk4RbW", "zqxjvkwpbgfhmtdcyrlw"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").where("text not rlike '[0-9a-f]{24}|AKIA|[:=]'")
    added = spark.createDataFrame([(-1 - i, f"it ends with {key} here") for i, key in enumerate(keys)], "doc_id long, text string")
    found = find_secrets(docs.union(added), random_string_ratios(identifier_samples(docs.union(added))))
    spans = {r.doc_id: r.s for r in found.select("doc_id", span_list(found.spans).alias("s")).collect()}
    assert [spans.pop(-1 - i) for i in range(3)] == [f"random:13:{13 + len(key)}" for key in keys]
    assert sum(s != "" for s in spans.values()) <= 0.01 * len(spans)


def test_quality_words_count_as_a_whole(spark):
    keys = lambda text: [key for words in map(Words, text_chunks(text)) for key in words.keys.tolist()]
    nation, station, again = keys("nation station\n nation")
    assert nation == again != station
    assert len(set(keys("\u4eca\u65e5\u306f" * 10))) == 3 and keys(None) == keys(" ") == []
    # Sentences without spaces, made up of two sets of words over the same characters, that all end alike.
    rng = random.Random(6)
    characters = [chr(0x4E00 + k) for k in range(60)]
    vocabulary = [["".join(rng.choices(characters, k=3)) for _ in range(40)] for _ in range(2)]
    rows = [(i, "".join(rng.choices(vocabulary[i % 2], k=30)) + "\u3002") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    held_out = score_quality(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.score > 0.5) == (r.doc_id % 2 == 1) for r in held_out) >= 95
    unseen = pooled_vectors(["stationary"], model.vectors)[0]
    assert unseen.shape == (66,) and np.isfinite(unseen).all()


def test_texts_are_pooled_alike_alone_and_together():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(VOCABULARY, DIMENSIONS)).astype(np.float32)
    words = ["river", "a", "unbelievable", "\u6c34", "x" * 25, "of", "of"]
    texts = [" ".join(rng.choice(words, n)) for n in (1, 5, 300, 40_000)] + [None, "", " \n", "one"]
    together = pooled_vectors(texts, vectors)
    assert np.allclose(together, [pooled_vectors([t], vectors)[0] for t in texts], atol=1e-6)
    assert not together[4:7].any()

    def word_vector(word):  # the mean of the whole word and of its n-grams
        keys = lambda text: Words(text)._keys(np.array([0]), np.array([len(text)]))[0]
        parts = [vectors[keys(word[i : i + 3])] for i in range(len(word) - 2)]
        whole = vectors[keys(word + " ")]
        return (whole + np.mean(parts, axis=0)) / 2 if parts else whole

    found = np.array([word_vector(w) for w in ("river", "a", "river", "river")], np.float64)
    pooled = pooled_vectors(["river a\nriver river"], vectors)[0]
    assert np.allclose(pooled[:DIMENSIONS], found.mean(axis=0), atol=1e-5)
    assert np.allclose(pooled[DIMENSIONS:-2], found.std(axis=0), atol=1e-4)
    assert np.allclose(pooled[-2:], [(found[1:] * found[:-1]).sum() / 4, 1 / 4], atol=1e-4)


def test_long_texts_are_cut_between_words():
    text = "".join(f"word{i} " + "\n" * (i % 3) for i in range(60_000))
    chunks = list(text_chunks(text))
    assert len(chunks) > 3 and "".join(chunks) == text
    assert [w for c in chunks for w in c.split()] == text.split()
    assert "".join(text_chunks("y" * 300_000)) == "y" * 300_000
