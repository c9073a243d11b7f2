"""A copy of the clean sales table in which one product's or one customer's lines lie in few files.

Product ids and customer ids are each cut into ranges of equally many distinct ids, and every
pair of ranges is stored in files of its own. A lookup of a product reads one row of that grid
and a lookup of a customer one column, whatever share of the lines a single id has: averaged
over all ids, each reads one part in as many as there are ranges. Lines without a product or
customer have a row or column of their own, which no lookup of an id reads.

The grid grows with the table, so files keep their size and a lookup reads a smaller share of
a larger table. Parquet keeps each file's smallest and largest id, so a plain filter on the
copy's ``product_id`` or ``customer_id`` skips the other files; nothing else needs to be known.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.incremental import rank_sorted
from basketry.plans import lake
from basketry.plans.common import clean_lines
from basketry.sources.storage import Stager, workspace_for, write_table

LEAST_RANGES = 8
LINES_PER_FILE = 4_000_000
GRID = ["product_range", "customer_range"]


def range_starts(values: DataFrame, column: str, ranges: int) -> list[str]:
    """The smallest id of every range but the first, ascending; ranges hold equally many distinct ids."""
    known = values.where(F.col(column).isNotNull())
    ranked = Stager(values.sparkSession, "range-starts")(rank_sorted(known, column), column)
    size = max(math.ceil(ranked.count() / ranges), 1)
    starts = ranked.where((F.col("rank") > 1) & ((F.col("rank") - 1) % size == 0))
    return [row[column] for row in starts.orderBy("rank").collect()]


def range_number(column: str, starts: list[str]) -> Column:
    """The number of the range an id lies in, by binary search; null for null."""
    if not starts:
        return F.when(F.col(column).isNotNull(), F.lit(0))
    known = F.lit(starts)
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length()))])

    def search(place: Column, step: Column) -> Column:
        return F.when(F.get(known, place + step - 1) <= F.col(column), place + step).otherwise(place)

    return F.when(F.col(column).isNotNull(), F.aggregate(steps, F.lit(0), search))


def write_lookup_copy(clean: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write ``clean`` to ``path``, laid out for lookups by product and by customer."""
    ranges = max(LEAST_RANGES, math.ceil(math.sqrt(clean.count() / lines_per_file)))
    numbers = [range_number(column, range_starts(clean, column, ranges)) for column in ("product_id", "customer_id")]
    placed = clean.withColumns(dict(zip(GRID, numbers)))
    # Adaptive execution splits a part that a frequent product makes much larger than others.
    write_table(placed.hint("rebalance", *GRID), path, GRID)


def file_ranges(stored: DataFrame) -> DataFrame:
    """Lines and id ranges of every file of a lookup copy; ``file`` is the path below the copy's folder."""
    place = F.regexp_extract("path", rf"({GRID[0]}=[^/]*/{GRID[1]}=[^/]*/[^/]*)$", 1)
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("product_id").alias("first_product"),
        F.max("product_id").alias("last_product"),
        F.min("customer_id").alias("first_customer"),
        F.max("customer_id").alias("last_customer"),
    )
    return ranges.select(place.alias("file"), *ranges.columns[1:])


def sales_lookup_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean sales table laid out for lookups; return the id ranges of its files."""
    path = workspace_for(spark, "sales-lookup").table("clean_sales")
    clean = Stager(spark, "sales-lookup")(clean_lines(spark, tables_dir), "lines")
    write_lookup_copy(clean, path)
    return file_ranges(spark.read.schema(lake.CLEAN_SALES_SCHEMA).parquet(path))
