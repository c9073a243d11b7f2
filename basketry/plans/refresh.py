"""Table-writing jobs over a feed folder, and the full refresh command.

Each job here writes its table into a fresh workspace under the session's
shared checkpoint folder and returns the table as stored, so what a caller
sees is exactly what the job wrote.

Command line::

    python -m basketry.plans.refresh --feeds FOLDER --lake FOLDER [--format parquet]
    python -m basketry.plans.refresh --products CSV_FOLDER --sales CSV_FOLDER --lake FOLDER
    python -m basketry.plans.refresh --feeds FOLDER --lake FOLDER --new-files

The first form reads the feed tables of a folder; the second reads landing
folders of CSV files. With ``--new-files`` the lake takes in only files it has not
loaded yet (see :mod:`basketry.plans.incremental`); such a lake is built and kept that way.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import quality
from basketry.operators.sales import clean_sales, raw_sales
from basketry.plans import incremental, lake
from basketry.plans.common import SQL_BATCH_DATE, SQL_CLEAN, feeds, raw_products
from basketry.sources.feeds import PRODUCT_FEED_SCHEMA, RAW_SALES_SCHEMA, SALES_FEED_SCHEMA, read_csv_feed
from basketry.sources.storage import read_stored, workspace_for, write_table


def ingest_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw product table from the product feed and return it."""
    path = workspace_for(spark, "raw-products").table("raw_products")
    lake.write_raw_products(feeds(tables_dir).products(spark), path)
    return lake.read_raw_products(spark, path)


def ingest_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw sales table from the sales feed and return it."""
    path = workspace_for(spark, "raw-sales").table("raw_sales")
    lake.write_raw_sales(feeds(tables_dir).sales(spark), path)
    return lake.read_raw_sales(spark, path)


def default_batch_date(spark: SparkSession, tables_dir: str, default: str = "2026-06-15") -> DataFrame:
    """Write the raw sales table, dating lines of files outside batch folders ``default``."""
    path = workspace_for(spark, "raw-sales").table("raw_sales")
    lake.write_raw_sales(feeds(tables_dir).sales(spark), path, default_batch=default)
    return lake.read_raw_sales(spark, path)


def current_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean product table (newest row per product) and return it."""
    path = workspace_for(spark, "clean-products").table("clean_products")
    lake.write_clean_products(raw_products(spark, tables_dir), path)
    return lake.read_clean_products(spark, path)


def clean_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean sales table, partitioned by order date, and return it."""
    path = workspace_for(spark, "clean-sales").table("clean_sales")
    lake.write_clean_sales(lake_raw_sales(spark, tables_dir), path)
    return lake.read_clean_sales(spark, path)


def lake_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales rows of the feed folder, as the raw table holds them."""
    return raw_sales(feeds(tables_dir).sales(spark))


def cross_sell_rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cross-sell table from the clean sales and return it."""
    path = workspace_for(spark, "cross-sell").table("cross_sell_rules")
    lake.write_cross_sell_rules(clean_sales(lake_raw_sales(spark, tables_dir)), path)
    return lake.read_cross_sell(spark, path)


def low_sales_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the low-sales table and return it."""
    path = workspace_for(spark, "low-sales").table("low_sales_products")
    lake.write_low_sales(clean_sales(lake_raw_sales(spark, tables_dir)), path)
    return lake.read_low_sales(spark, path)


def promotion_candidates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean product, cross-sell and low-sales tables, then the
    promotion table from them; return the promotion table."""
    paths = lake.LakePaths(workspace_for(spark, "promotions").root)
    clean = clean_sales(lake_raw_sales(spark, tables_dir))
    lake.write_clean_products(raw_products(spark, tables_dir), paths.clean_products)
    lake.write_cross_sell_rules(clean, paths.cross_sell_rules)
    lake.write_low_sales(clean, paths.low_sales_products)
    lake.write_promotion_candidates(
        lake.read_cross_sell(spark, paths.cross_sell_rules),
        lake.read_low_sales(spark, paths.low_sales_products),
        lake.read_clean_products(spark, paths.clean_products),
        paths.promotion_candidates,
    )
    return lake.read_promotions(spark, paths.promotion_candidates)


def full_refresh(spark: SparkSession, tables_dir: str, file_format: str = "parquet") -> DataFrame:
    """Rebuild all seven tables from the folder's feeds; return the promotion candidates."""
    f = feeds(tables_dir)
    paths = lake.LakePaths(workspace_for(spark, "lake").root)
    return lake.refresh_all(spark, f.products(spark), f.sales(spark), paths, file_format)


def refresh_sales_partitions(spark: SparkSession, tables_dir: str, batch: str = "2026-06-01") -> DataFrame:
    """Build the clean sales table without ``batch``, then rebuild the order-date
    partitions that ``batch`` touches; return the rebuilt lines."""
    path = workspace_for(spark, "clean-sales").table("clean_sales")
    raw = raw_sales(feeds(tables_dir).sales(spark))
    lake.write_clean_sales(raw.where(F.col("ingestion_date") != F.lit(batch)), path)
    return lake.refresh_partitions(spark, raw, batch, path)


def catalog_upsert_table(spark: SparkSession, tables_dir: str, batch: str = "2026-06-01") -> DataFrame:
    """Write the clean product table of batches before ``batch``, then merge ``batch`` into it."""
    ws = workspace_for(spark, "catalog-merge")
    raw = raw_products(spark, tables_dir)
    before = ws.table("clean_products_before")
    lake.write_clean_products(raw.where(F.col("ingestion_date") < F.lit(batch)), before)
    return lake.merge_catalog(spark, before, raw.where(F.col("ingestion_date") == F.lit(batch)), ws.table("clean_products"))


def quarantine_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid lines to the valid table and failing ones, with reasons, to the
    quarantine table; return the quarantine table."""
    f = feeds(tables_dir)
    ws = workspace_for(spark, "validated")
    # Two passes over the feed: cheaper at scale than holding a copy of it.
    checked = quality.validate_sales(f.sales(spark), f.products(spark))
    write_table(checked.where(F.size("reasons") == 0).drop("reasons"), ws.table("valid"), ["ingestion_date"])
    write_table(checked.where(F.size("reasons") > 0), ws.table("quarantine"), ["ingestion_date"])
    reasons = T.StructField("reasons", T.ArrayType(T.StringType()))
    stored = read_stored(spark, ws.table("quarantine"), T.StructType([*RAW_SALES_SCHEMA.fields, reasons]))
    return stored.withColumn("ingestion_date", F.coalesce("ingestion_date", F.lit("")))


# DuckDB statements of what the table-writing jobs store.

INGEST_PRODUCT_FEED_SQL = f"""
SELECT product_id, product_name, category, usage_type, {SQL_BATCH_DATE} AS ingestion_date FROM product_snapshots
"""

INGEST_SALES_FEED_SQL = f"""
SELECT order_id, product_id, category, quantity, price, order_date, customer_id,
       {SQL_BATCH_DATE} AS ingestion_date
FROM order_lines
"""

DEFAULT_BATCH_DATE_SQL = f"""
SELECT order_id, product_id, category, quantity, price, order_date, customer_id,
       CASE WHEN regexp_full_match({SQL_BATCH_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND try_strptime({SQL_BATCH_DATE}, '%Y-%m-%d') IS NOT NULL
            THEN {SQL_BATCH_DATE} ELSE '2026-06-15' END AS ingestion_date
FROM order_lines
"""

_SQL_CLEAN_SALES_SELECT = """SELECT order_id, product_id, category, quantity, price, order_date, customer_id,
       ingestion_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day"""

CLEAN_SALES_SQL = f"""
WITH {SQL_CLEAN}
{_SQL_CLEAN_SALES_SELECT} FROM clean
"""

REFRESH_SALES_PARTITIONS_SQL = f"""
WITH {SQL_CLEAN},
touched AS (SELECT DISTINCT order_date FROM clean WHERE ingestion_date = '2026-06-01')
{_SQL_CLEAN_SALES_SELECT} FROM clean
WHERE EXISTS (SELECT 1 FROM touched t WHERE t.order_date IS NOT DISTINCT FROM clean.order_date)
"""


def _feeds_from_args(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    if args.feeds:
        f = feeds(args.feeds)
        return f.products(spark), f.sales(spark)
    return (
        read_csv_feed(spark, args.products, PRODUCT_FEED_SCHEMA),
        read_csv_feed(spark, args.sales, SALES_FEED_SCHEMA),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rebuild the raw, clean and analytic tables from both feeds.")
    parser.add_argument("--feeds", help="folder with the product_snapshots and order_lines tables")
    parser.add_argument("--products", help="landing folder of catalog CSV files")
    parser.add_argument("--sales", help="landing folder of sales CSV files")
    parser.add_argument("--lake", required=True, help="root folder of the seven tables")
    parser.add_argument("--format", default="parquet", help="storage format of the tables")
    parser.add_argument("--new-files", action="store_true", help="take in only files not loaded before (Parquet only)")
    args = parser.parse_args(argv)
    if args.new_files and args.format != "parquet":
        parser.error("--new-files keeps Parquet tables")
    if not args.feeds and not (args.products and args.sales):
        parser.error("give --feeds, or both --products and --sales")
    spark = SparkSession.builder.appName("basketry-full-refresh").getOrCreate()
    products, sales_lines = _feeds_from_args(spark, args)
    if args.new_files:
        runs = incremental.refresh_new_files(spark, products, sales_lines, lake.LakePaths(args.lake))
        print(f"runs: {', '.join(runs) or 'nothing new'}")
        return
    promotions = lake.refresh_all(spark, products, sales_lines, lake.LakePaths(args.lake), args.format)
    print(f"promotion candidates: {promotions.count()}")


if __name__ == "__main__":
    main()
