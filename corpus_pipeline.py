"""From raw documents to token ids: the stages that prepare a text corpus for training.

``documents`` holds one row per document with ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``. Each stage works on what the one before it kept; its result is written as a table
under the shared checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_pair, contamination, language, learning, lines, similar
from basketry.sources.storage import Stager

LEAST_CERTAINTY = 0.35  # a text less certain than this to be in any known language is in none


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; texts without letters go."""
    model = language.train(docs.where(~learning.held_out()))
    judged = language.identify(docs, model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)
    return judged.where(known).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the line passages that others hold; one left with no line goes."""
    cleaned = lines.dedup_lines(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    length = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.withColumn("n_chars", F.coalesce(length, "n_chars")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates (80% of their five-word shingles)."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = similar.similar_groups(keyed.select(F.col("__row").alias("doc_id"), "text"), size=5, percent=80)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("__row")).distinct()
    # Repeated rows share their key: one of them stays.
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.find_contamination(docs, benchmark).select(F.col("key").alias("__text")).distinct()
    return docs.withColumn("__text", F.xxhash64("text")).join(found, "__text", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids (little-endian unsigned 32-bit), and whether decoding them gives its text."""
    coded = byte_pair.encode_texts(docs, byte_pair.read_vocabulary())
    return coded.select(
        "doc_id",
        "lang",
        "source",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's table."""
    stage = Stager(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
