"""Loading the feed tables and the derived inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import catalog as cat
from basketry.operators import sales
from basketry.sources.feeds import FeedTables

# Common table expressions of the DuckDB statements that state what each job
# returns, over views named after the feed tables.
SQL_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
SQL_BATCH_DATE = "regexp_extract(source_file, 'ingestion_date=([^/]*)', 1)"
SQL_ORDER_DAY = (
    f"CASE WHEN regexp_full_match(trim(order_date, {SQL_WHITE_SPACE}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN CAST(try_strptime(trim(order_date, {SQL_WHITE_SPACE}), '%Y-%m-%d') AS DATE) END"
)
SQL_CLEAN = f"""clean AS (
    SELECT order_id, product_id, category, quantity, price,
           {SQL_ORDER_DAY} AS order_date,
           customer_id, {SQL_BATCH_DATE} AS ingestion_date
    FROM order_lines
    WHERE quantity > 0
)"""
SQL_RAW_PRODUCTS = f"""raw_products AS (
    SELECT product_id, product_name, category, usage_type, {SQL_BATCH_DATE} AS ingestion_date
    FROM product_snapshots
)"""
SQL_CURRENT_CATALOG = f"""{SQL_RAW_PRODUCTS},
current_catalog AS (
    SELECT product_id, product_name, category, usage_type, ingestion_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY ingestion_date DESC, product_name ASC NULLS LAST,
                     category ASC NULLS LAST, usage_type ASC NULLS LAST) AS rn
        FROM raw_products
    ) WHERE rn = 1
)"""
SQL_REVENUE = "coalesce(sum(CAST(quantity AS DOUBLE) * price), 0.0)"


def feeds(tables_dir: str) -> FeedTables:
    return FeedTables(tables_dir)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales lines of the folder's sales feed."""
    return sales.clean_lines(feeds(tables_dir).sales(spark))


def raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of the folder's product feed, with their batch dates."""
    return cat.raw_products(feeds(tables_dir).products(spark))


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog of the folder's product feed."""
    return cat.current_catalog(raw_products(spark, tables_dir))
