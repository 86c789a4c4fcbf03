"""From raw documents to token ids for language-model training, in five stages.

Documents without a recognisable language go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, personal identifiers are masked, and what is left
is encoded. Each stage works on all that the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import bpe, contamination, identifiers, language, simhash
from tickvault.session import fresh_dir, read_table

#: A language less probable than this is taken for none.
LEAST_LANGUAGE_SCORE = 0.3
#: Columns that the stages use; no operator's results are named like them.
USED = {"doc_id", "text", "lang", "n_chars"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Keep documents' further columns as they are, even if named like an operator's results."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c.lower() in USED else f"document_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return run_stage


@keeping_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of no language that the labelled documents teach."""
    found = language.identify_language(docs, language.fit(docs), docs.columns)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


@keeping_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A document without an id stays only where no other of its group has one. Different texts under one id
    are different documents, while repeated rows are one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("key", key)
    groups = simhash.near_duplicates(keyed, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE, ["key"])
    firsts = groups.groupBy("component").agg(F.min("key").alias("key")).select("key")
    return keyed.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    marked = contamination.mark_contamination(docs, items, carry=docs.columns)
    return marked.where(F.size("hit_spans") == 0).select(docs.columns)


@keeping_columns
def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers by the names of their kinds."""
    found = identifiers.find_identifiers(docs, docs.columns)
    masked = found.withColumn("text", identifiers.mask(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("identifiers", mask_identifiers),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
