"""The corpus jobs with their production parameters, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.embeddings import embedding_groups
from shopflow.llm.html_text import extract_main_text
from shopflow.llm.mixing import mix_sources
from shopflow.llm.packing import pack_documents
from shopflow.llm.phrases import collocations
from shopflow.llm.quality_model import fit_quality_model, rate_quality, score_quality
from shopflow.llm.quality_rules import apply_quality_rules, ngram_log_ratios
from shopflow.llm.repeats import remove_repeated_passages
from shopflow.llm.secrets import find_secrets, identifier_samples, random_string_ratios, span_list
from shopflow.llm.simhash import simhash_groups
from shopflow.llm.urls import UrlRule, filter_urls, page_aliases
from shopflow.llm.warc import describe_records, read_archive, write_archive
from shopflow.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of four-word shingles, at most 4 bits apart."""
    groups = simhash_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by host and path rules and by its redirect and canonical aliases."""
    pages = _table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, page_aliases(pages))


SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take 150% of all words, shared 5:2:1 in turn over the sources, none more than twice, good documents first."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    rated = rate_quality(docs, _table(spark, data_dir, "labels"), score_col="quality")
    mix = mix_sources(rated, SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2.0, quality_col="quality")
    return mix.select("doc_id", "size", "source_size", "target", "taken")


SEQUENCE_LENGTHS = [512, 1024, 2048, 4096, 8192]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), SEQUENCE_LENGTHS)


KEPT_SCORE = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned without a held-out fifth of the ids."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"),
    )


TRUSTED_RATIO = -0.5


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it reads like the documents labelled good."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    # Labels grow with the corpus, so they are never broadcast.
    good = labels.where("quality = 1").select("doc_id").hint("merge")
    good = docs.select("doc_id", "text").join(good, "doc_id", "left_semi")
    return apply_quality_rules(docs, ngram_log_ratios(docs, good), TRUSTED_RATIO).drop("log_ratio")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in every document, by pattern and by how random a string looks."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, random_string_ratios(identifier_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of equal label with a cosine of at least 0.98."""
    return embedding_groups(_table(spark, data_dir, "embeddings"), threshold=0.98)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without what surrounds the article."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the 50-byte strings that stand in an earlier one."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), length=50).drop("kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a WARC archive that stores equal payloads once, and say what reading it back gives."""
    archive = run_dir(spark, "warc")
    write_archive(_table(spark, data_dir, "pages"), archive)
    return describe_records(read_archive(spark, archive))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that belong together most, in each language."""
    return collocations(_table(spark, data_dir, "documents"), longest=3, least=10, top=2000)
