"""Helpers for loading feeds batch by batch: file bookkeeping, id continuation
and batch summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import batch_date
from basketry.sources.storage import Stager

# Range partitions used when numbering values in sorted order.
RANK_PARTITIONS = 64


def feed_files(feed: DataFrame, feed_name: str) -> DataFrame:
    """Distinct files of a feed with their batch date and row count."""
    return feed.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows")).select(
        "file_path", F.lit(feed_name).alias("feed"), batch_date("file_path").alias("batch_date"), "rows"
    )


def pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Files whose path no earlier load recorded."""
    loaded = load_log.select("file_path").distinct()
    return files.join(loaded, "file_path", "left_anti")


def rank_sorted(values: DataFrame, column: str, partitions: int = RANK_PARTITIONS) -> DataFrame:
    """Number the distinct values of ``column`` 1, 2, ... in ascending order.

    A global ``row_number`` would sort everything in one task. Instead values
    are range-partitioned (balanced by sampling), each range is numbered
    locally, and a running total of the per-range counts -- one row per
    range -- offsets the local numbers. The range tag is staged as a table so
    every use sees the same assignment.
    """
    stage = Stager(values.sparkSession, "ranks")
    ranged = stage(
        values.select(column)
        .distinct()
        .repartitionByRange(partitions, column)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(column)))
    return local.join(F.broadcast(offsets), "_range").select(
        column, (F.col("_offset") + F.col("_local")).cast("bigint").alias("rank")
    )


def highest_number(ids: DataFrame, column: str, prefix: str) -> Column:
    """Scalar: the largest integer after ``prefix`` among ids made of the prefix
    and digits only, or 0."""
    rest = F.col(column).substr(F.lit(len(prefix) + 1), F.length(column))
    digits = rest.cast("decimal(38,0)")
    top = ids.where(F.startswith(column, F.lit(prefix)) & rest.rlike(r"\A[0-9]+\z")).select(F.coalesce(F.max(digits), F.lit(0).cast("decimal(38,0)")))
    return top.scalar()


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` followed by ``number`` zero-padded to ``width`` digits (never cut)."""
    text = number.cast("decimal(38,0)").cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0")))


def continue_ids(new_ids: DataFrame, existing_ids: DataFrame, column: str, prefix: str, width: int) -> DataFrame:
    """New ids for ``new_ids`` continuing after the highest one in ``existing_ids``."""
    top = highest_number(existing_ids, column, prefix)
    ranked = rank_sorted(new_ids, column)
    return ranked.select(column, padded_id(prefix, F.col("rank") + top, width).alias(f"new_{column}"))


def batch_summary(product_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Catalog products (existing, new, total) and sales lines per batch date."""
    products = product_feed.select("product_id", batch_date("source_file").alias("batch_date"))
    first_seen = products.groupBy("product_id").agg(F.min("batch_date").alias("first_batch"))
    per_batch = products.distinct().join(first_seen, "product_id")
    product_counts = per_batch.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("first_batch") == F.col("batch_date")).alias("new_products"),
    )
    line_counts = sales_feed.groupBy(batch_date("source_file").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("sales_lines")
    )
    both = product_counts.join(line_counts, "batch_date", "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "batch_date",
        F.coalesce("products", zero).alias("products"),
        F.coalesce("new_products", zero).alias("new_products"),
        (F.coalesce("products", zero) - F.coalesce("new_products", zero)).alias("existing_products"),
        F.coalesce("sales_lines", zero).alias("sales_lines"),
    )
