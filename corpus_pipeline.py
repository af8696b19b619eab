"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the
stage before it kept. All but the last return the columns of ``documents``, and others of
any name unchanged. Ids may be null or repeated: every row is a document of its own.
``run`` writes every stage as Parquet under the cluster's shared folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import queries
from shopflow.llm.columns import free_name
from shopflow.llm.mixing import mix_sources
from shopflow.llm.packing import pack_documents
from shopflow.llm.quality_model import fit_quality_model, rate_quality, score_quality
from shopflow.llm.secrets import find_secrets, identifier_samples, mask_spans, random_string_ratios
from shopflow.llm.simhash import simhash_groups
from shopflow.session import run_dir


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own, and its column; ids may be null or repeated.

    The keys are written down, since computing them again could number the rows differently.
    """
    path, key = f"{run_dir(spark, 'corpus')}/rows", free_name(docs, "row_key")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null texts are judged as empty ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = free_name(docs, "score")
    scored = score_quality(docs, fit_quality_model(docs, labels), score_col=score)
    return scored.where(F.col(score) >= queries.KEPT_SCORE).select(*docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; null ids come last.

    Null and empty texts are alike, so one of them stays.
    """
    keyed, key = with_row_keys(spark, docs)
    groups = simhash_groups(keyed, shingle_words=4, max_bits=4, id_col=key).select(F.col(key).alias("key"), "component_id")
    ids = keyed.select(F.col(key).alias("key"), F.col("doc_id").alias("id"))
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    first = ids.join(groups, "key").groupBy("component_id").agg(F.min(rank).alias("first")).select(F.col("first.key").alias(key))
    return keyed.join(first, key, "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a placeholder; all documents stay."""
    spans = free_name(docs, "spans")
    found = find_secrets(docs, random_string_ratios(identifier_samples(docs)), spans_col=spans)
    masked = found.withColumn("text", mask_spans(F.col("text"), F.col(spans)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights; a null source is one of its own.

    Where a source is taken in part, documents that the quality classifier finds better are likelier to be in.
    """
    keyed, key = with_row_keys(spark, docs)
    drawn_by = F.coalesce("doc_id", F.xxhash64("text")).alias("drawn_by")
    drawn = keyed.select(F.col(key).alias("key"), "doc_id", "text", "source", drawn_by)
    rated = rate_quality(drawn, spark.read.parquet(f"{data_dir}/labels.parquet"), score_col="quality")
    mix = mix_sources(rated, queries.SOURCE_WEIGHTS, id_col="key", order_col="drawn_by", quality_col="quality")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.join(mix.where("copies > 0").select(F.col("key").alias(key), copies.alias(free_name(keyed, "copy"))), key).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token of the mix in one training sequence."""
    return pack_documents(docs, queries.SEQUENCE_LENGTHS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_first_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixing", mix_to_target_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
    return docs
