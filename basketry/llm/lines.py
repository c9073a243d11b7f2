"""Removal of passages that an earlier text, or an earlier part of the same text, holds.

A passage is a run of lines with at least ``LEAST_WORDS`` words (separated by white space) in
all; shorter repeats, such as closing braces or answers of one word, are ordinary text and stay.
Every pair of neighbouring lines and every single line that is long enough is looked up in all
texts by its MD5 digest, and counts as repeated but at its first occurrence (by smallest document
id, then position). The pairs of a longer run overlap, so it goes from its first line to its last.
Of each different line at least the first occurrence stays.

Blank lines belong to the line before them; they and white space at the end of a line do not
make passages differ. Null and empty texts stay as they are. Rows equal in id and text count
as one document and are treated alike. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.membership import let
from basketry.sources.storage import Stager

LEAST_WORDS = 40
BLANKS = " \t\r\n"


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines behind it; joined by newlines they give the text."""
    return F.split(text, r"\n(?![ \t\r]*(?:\n|\z))")


def line_passages(text: Column, least_words: int) -> Column:
    """``(hash, lines)`` of every pair of neighbouring lines and of every long line.

    ``lines`` holds the place and the number of words of each line.
    """

    def described(line: Column, place: Column) -> Column:
        words = F.regexp_count(line, F.lit(r"\S+"))
        return F.struct(F.when(line != "", F.md5(line)).alias("hash"), F.struct(place.alias("place"), words.alias("words")).alias("line"))

    def passages(lines: Column) -> Column:
        def passage(digest: Column, *parts: Column) -> Column:
            return F.struct(F.unhex(digest).alias("hash"), F.array(*[part["line"] for part in parts]).alias("lines"))

        def pair(line: Column, n: Column) -> Column:
            after = F.get(lines, n + 1)
            return passage(F.md5(F.concat(line["hash"], after["hash"])), line, after)

        long = F.filter(lines, lambda line: line["line"]["words"] >= least_words)
        found = F.concat(F.transform(lines, pair), F.transform(long, lambda line: passage(line["hash"], line)))
        return F.filter(found, lambda p: p["hash"].isNotNull())

    trimmed = F.transform(text_lines(text), lambda line: F.rtrim(line, F.lit(BLANKS)))
    return let(F.transform(trimmed, described), passages)


def count_lines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without repeated passages, plus ``n_lines`` and ``n_removed``."""
    stage = Stager(docs.sparkSession, "lines")
    key = F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(text, doc_id).alias("b"))
    found = F.explode(line_passages(F.col(text), least_words)).alias("passage")
    places = stage(docs.select(F.col(doc_id).alias("id"), key.alias("key"), found).select("id", "key", "passage.*"), "places")
    start = F.col("lines")[0]["place"]
    spot = F.struct("id", "key", start.alias("place"))
    repeated = places.groupBy("hash").agg(F.count(F.lit(1)).alias("times"), F.min(spot).alias("first")).where(F.col("times") > 1)

    # A pair that overlaps its own first occurrence ("a, a, a") leaves that one whole.
    overlaps = (F.size("lines") == 2) & (F.col("key") == F.col("first.key")) & (start == F.col("first.place") + 1)
    # Stored first, so that the join reads plain shuffles on both sides and a passage behind many rows can be split.
    gone = (
        places.join(stage(repeated.drop("times"), "repeated"), "hash")
        .where(spot != F.col("first"))
        .select("key", F.inline(F.when(overlaps, F.slice("lines", 2, 1)).otherwise(F.col("lines"))))
        .distinct()
    )
    # In a run of neighbouring lines, place and rank grow alike.
    run = F.col("place") - F.row_number().over(Window.partitionBy("key").orderBy("place"))
    removed = (
        gone.withColumn("run", run)
        .groupBy("key", "run")
        .agg(F.sum("words").alias("words"), F.collect_list("place").alias("places"))
        .where(F.col("words") >= least_words)
        .groupBy(F.col("key").alias("__key"))
        .agg(F.flatten(F.collect_list("places")).alias("__gone"))
    )
    # The list grows with the texts, so it is never sent whole to every executor.
    joined = docs.withColumn("__key", key).join(stage(removed, "removed").hint("merge"), "__key", "left")
    changed = F.col("__gone").isNotNull()
    kept = F.filter(text_lines(F.col(text)), lambda line, n: ~F.array_contains("__gone", n))
    # Blank lines at the start of a text do not outlive all others.
    is_left = F.exists("__kept", lambda line: F.rtrim(line, F.lit(BLANKS)) != "")
    return (
        joined.withColumn("__kept", F.when(changed, kept))
        .withColumn("__left", F.when(is_left, F.array_join("__kept", "\n")))
        .withColumn("n_lines", F.coalesce(count_lines(F.col(text)), F.lit(0)))
        .withColumn("n_removed", F.when(changed, F.col("n_lines") - F.coalesce(count_lines(F.col("__left")), F.lit(0))).otherwise(0))
        .withColumn(text, F.when(changed, F.coalesce("__left", F.lit(""))).otherwise(F.col(text)))
        .drop("__key", "__kept", "__left", "__gone")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without line passages that an earlier document or line holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
