"""The table-building jobs: raw, clean and analytic tables of the lake.

Each job reads DataFrames (feeds or the tables earlier jobs wrote) and writes
one table, replacing it. ``refresh_all`` chains them in order, every job
reading what the previous ones wrote, and returns the promotion candidates.

Layouts: the raw tables are partitioned by batch date, the clean sales table
by order year, month and day, the others are unpartitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import is_iso_batch_date
from basketry.operators import campaigns, mining
from basketry.operators import catalog as cat
from basketry.operators import sales
from basketry.sources.feeds import RAW_PRODUCTS_SCHEMA, RAW_SALES_SCHEMA
from basketry.sources.storage import Stager, read_stored, write_table

CLEAN_SALES_SCHEMA = T.StructType(
    [f if f.name != "order_date" else T.StructField("order_date", T.DateType()) for f in RAW_SALES_SCHEMA.fields]
    + [T.StructField(n, T.IntegerType()) for n in ("year", "month", "day")]
)
CROSS_SELL_SCHEMA = T.StructType(
    [
        T.StructField("campaign_day", T.IntegerType()),
        T.StructField("product_x_id", T.StringType()),
        T.StructField("product_y_id", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
    ]
)
LOW_SALES_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType()), T.StructField("quantity", T.LongType())]
)
PROMOTION_SCHEMA = T.StructType(
    CROSS_SELL_SCHEMA.fields[:3]
    + [T.StructField("target_category", T.StringType())]
    + CROSS_SELL_SCHEMA.fields[3:]
)
CALENDAR = ["year", "month", "day"]


@dataclass(frozen=True)
class LakePaths:
    """Locations of the seven tables under one root folder."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_products(self) -> str:
        return self._at("raw/products")

    @property
    def raw_sales(self) -> str:
        return self._at("raw/sales")

    @property
    def clean_products(self) -> str:
        return self._at("clean/products")

    @property
    def clean_sales(self) -> str:
        return self._at("clean/sales")

    @property
    def cross_sell_rules(self) -> str:
        return self._at("analytic/cross_sell_rules")

    @property
    def low_sales_products(self) -> str:
        return self._at("analytic/low_sales_products")

    @property
    def promotion_candidates(self) -> str:
        return self._at("analytic/promotion_candidates")


# Readers. Batch dates are partition values; an empty one is stored as the
# default partition and read back as NULL, so it is turned back into ''.


def read_raw_products(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    df = read_stored(spark, path, RAW_PRODUCTS_SCHEMA, file_format)
    return df.withColumn("ingestion_date", F.coalesce("ingestion_date", F.lit("")))


def read_raw_sales(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    df = read_stored(spark, path, RAW_SALES_SCHEMA, file_format)
    return df.withColumn("ingestion_date", F.coalesce("ingestion_date", F.lit("")))


def read_clean_products(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_stored(spark, path, RAW_PRODUCTS_SCHEMA, file_format)


def read_clean_sales(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_stored(spark, path, CLEAN_SALES_SCHEMA, file_format)


def read_cross_sell(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_stored(spark, path, CROSS_SELL_SCHEMA, file_format)


def read_low_sales(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_stored(spark, path, LOW_SALES_SCHEMA, file_format)


def read_promotions(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_stored(spark, path, PROMOTION_SCHEMA, file_format)


# Every table of the lake by its LakePaths name: how it is read, and its partition columns.
TABLES = {
    "raw_products": (read_raw_products, ["ingestion_date"]),
    "raw_sales": (read_raw_sales, ["ingestion_date"]),
    "clean_products": (read_clean_products, []),
    "clean_sales": (read_clean_sales, CALENDAR),
    "cross_sell_rules": (read_cross_sell, []),
    "low_sales_products": (read_low_sales, []),
    "promotion_candidates": (read_promotions, []),
}

# The names that reports on the whole lake give its tables.
REPORT_NAMES = {
    "raw_products": "bronze/products",
    "raw_sales": "bronze/sales",
    "clean_products": "silver/products",
    "clean_sales": "silver/sales",
    "cross_sell_rules": "gold/cross_sell_rules",
    "low_sales_products": "gold/low_sales_products",
    "promotion_candidates": "gold/promotion_candidates",
}


# Writers.


def write_raw_products(product_feed: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Raw product table: every feed row with its batch date, one folder per batch."""
    write_table(cat.raw_products(product_feed), path, ["ingestion_date"], file_format=file_format)


def write_raw_sales(sales_feed: DataFrame, path: str, file_format: str = "parquet", default_batch: str | None = None) -> None:
    """Raw sales table: every feed line with its batch date, one folder per batch.

    With ``default_batch``, lines from files whose path holds no real batch
    date (hand-keyed files outside the batch folders) get that date instead.
    """
    raw = sales.raw_sales(sales_feed)
    if default_batch is not None:
        raw = raw.withColumn(
            "ingestion_date",
            F.when(is_iso_batch_date("ingestion_date"), F.col("ingestion_date")).otherwise(F.lit(default_batch)),
        )
    write_table(raw, path, ["ingestion_date"], file_format=file_format)


def write_clean_products(raw_products: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Clean product table: the newest row of each product, replacing rows and schema."""
    write_table(cat.current_catalog(raw_products), path, file_format=file_format)


def calendar_layout(clean: DataFrame) -> DataFrame:
    """Arrange clean lines for a write partitioned by year, month and day.

    The rebalance hint shuffles on the order date, so each day lands in
    few tasks and few files; adaptive execution then splits a day much larger
    than the advisory partition size across tasks and merges small ones. Unlike
    range partitioning it needs no sampling pass over the input. The date stands for its three
    parts, which are added again after the shuffle.
    """
    lines = clean.drop(*CALENDAR).hint("rebalance", "order_date")
    parts = {"year": F.year("order_date"), "month": F.month("order_date"), "day": F.dayofmonth("order_date")}
    return lines.withColumns(parts).select(*clean.columns)


def write_clean_sales(raw_sales: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Clean sales table partitioned by order year, month and day, replaced whole."""
    clean = sales.clean_sales(raw_sales)
    write_table(calendar_layout(clean), path, CALENDAR, file_format=file_format)


def write_cross_sell_rules(
    clean_sales: DataFrame,
    path: str,
    file_format: str = "parquet",
    min_support: float = mining.MIN_SUPPORT,
    min_confidence: float = mining.MIN_CONFIDENCE,
    min_lift: float = 1.2,
    publish_confidence: float = 0.4,
    method: str = "levelwise",
) -> None:
    """Cross-sell table: strong weekday rules of the clean sales, as actions.

    ``method`` picks the miner: ``"levelwise"`` (default) or ``"fpgrowth"``.
    """
    miner = mining.METHODS[method]
    _, itemsets, rules = miner(mining.weekday_baskets(clean_sales), ["campaign_day"], min_support, min_confidence)
    strong = mining.strong_rules(rules, min_lift, publish_confidence)
    write_table(campaigns.publish_cross_sell(strong, itemsets), path, file_format=file_format)


def write_low_sales(
    clean_sales: DataFrame, path: str, file_format: str = "parquet", threshold: int = sales.LOW_SALES_THRESHOLD
) -> None:
    """Low-sales table: products with fewer than ``threshold`` units over all history."""
    write_table(sales.low_sales_products(clean_sales, threshold), path, file_format=file_format)


def write_promotion_candidates(
    cross_sell: DataFrame, low_sales: DataFrame, catalog: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Promotion table: cross-sell rows whose consequent is a catalogued slow seller."""
    write_table(campaigns.promotion_candidates(cross_sell, low_sales, catalog), path, file_format=file_format)


def refresh_all(
    spark: SparkSession,
    product_feed: DataFrame,
    sales_feed: DataFrame,
    paths: LakePaths,
    file_format: str = "parquet",
) -> DataFrame:
    """Rebuild all seven tables in order and return the promotion candidates.

    Every job reads the tables earlier jobs wrote, and every table is fully
    replaced, so running it twice leaves the same tables.
    """
    write_raw_products(product_feed, paths.raw_products, file_format)
    write_raw_sales(sales_feed, paths.raw_sales, file_format)
    write_clean_products(read_raw_products(spark, paths.raw_products, file_format), paths.clean_products, file_format)
    write_clean_sales(read_raw_sales(spark, paths.raw_sales, file_format), paths.clean_sales, file_format)
    clean = read_clean_sales(spark, paths.clean_sales, file_format)
    return refresh_analytic(spark, clean, paths, file_format)


def refresh_analytic(spark: SparkSession, clean: DataFrame, paths: LakePaths, file_format: str = "parquet") -> DataFrame:
    """Rebuild the three analytic tables from the clean ones and return the promotion candidates."""
    write_cross_sell_rules(clean, paths.cross_sell_rules, file_format)
    write_low_sales(clean, paths.low_sales_products, file_format)
    write_promotion_candidates(
        read_cross_sell(spark, paths.cross_sell_rules, file_format),
        read_low_sales(spark, paths.low_sales_products, file_format),
        read_clean_products(spark, paths.clean_products, file_format),
        paths.promotion_candidates,
        file_format,
    )
    return read_promotions(spark, paths.promotion_candidates, file_format)


def same_days(lines: DataFrame) -> Column:
    """Partition filter for all clean sales lines dated on a day that ``lines`` have, unknown days included.

    There is at most one condition for each calendar day, so the list stays short.
    """
    same = F.lit(False)
    months: dict[tuple, list[int]] = {}
    for row in lines.select(*CALENDAR).distinct().collect():
        months.setdefault((row.year, row.month), []).append(row.day)
    for (year, month), days in months.items():
        if year is None:
            same = same | F.col("year").isNull()
        else:
            same = same | ((F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(days))
    return same


def refresh_partitions(
    spark: SparkSession, raw_sales: DataFrame, batch: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Rebuild the clean sales partitions whose order dates batch ``batch`` touches.

    Only the batch's own raw lines and the stored partitions of its dates are
    read: the dates, at most one per calendar day and NULL included, become
    partition filters. The stored lines of other batches and the batch's clean
    lines are staged together and then replace exactly those partitions.
    Returns the rebuilt lines.
    """
    arrived = sales.clean_sales(raw_sales.where(F.col("ingestion_date") == F.lit(batch)))
    touched = same_days(arrived)
    stored = read_clean_sales(spark, path, file_format).where(touched)
    others = stored.where(~F.col("ingestion_date").eqNullSafe(F.lit(batch)))
    rebuilt = Stager(spark, "refresh")(others.unionByName(arrived.select(*others.columns)), "lines")
    write_table(calendar_layout(rebuilt), path, CALENDAR, file_format=file_format, dynamic_partitions=True)
    return read_clean_sales(spark, path, file_format).where(touched)


def merge_catalog(
    spark: SparkSession, target_path: str, batch_rows: DataFrame, out_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Merge one catalog batch into the clean product table stored at ``target_path``.

    The batch's newest row per product replaces the stored row or is added.
    The merged table is written to ``out_path`` -- never over the table the
    merge reads -- and returned; merging the same batch again changes nothing.
    """
    target = read_clean_products(spark, target_path, file_format)
    source = cat.latest_per_product(batch_rows)
    write_table(cat.upsert(target, source, ["product_id"]), out_path, file_format=file_format)
    return read_clean_products(spark, out_path, file_format)

