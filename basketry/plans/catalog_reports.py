"""Catalog jobs over the product feed of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import catalog as cat
from basketry.plans.common import SQL_CLEAN, SQL_CURRENT_CATALOG, SQL_RAW_PRODUCTS, clean_lines, raw_products


def product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row numbered by recency within its product, newest first."""
    return cat.product_versions(raw_products(spark, tables_dir))


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row of every product (computed, not written)."""
    return cat.current_catalog(raw_products(spark, tables_dir))


def catalog_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-01") -> DataFrame:
    """The catalog as it stood at batch date ``as_of``."""
    return cat.catalog_as_of(raw_products(spark, tables_dir), as_of)


def catalog_upsert(spark: SparkSession, tables_dir: str, batch: str = "2026-06-01") -> DataFrame:
    """The clean product table of earlier batches merged with batch ``batch``."""
    return cat.catalog_upsert(raw_products(spark, tables_dir), batch)


def next_catalog_snapshot(
    spark: SparkSession, tables_dir: str, previous: str = "2026-05-01", batch: str = "2026-06-01"
) -> DataFrame:
    """The full snapshot for ``batch``: ``previous`` plus products new in ``batch``."""
    return cat.next_snapshot(raw_products(spark, tables_dir), previous, batch)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's catalog states as validity intervals between batch dates."""
    return cat.product_history(raw_products(spark, tables_dir))


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products added, dropped or changed between consecutive snapshots."""
    return cat.snapshot_diff(raw_products(spark, tables_dir))


def sales_with_catalog_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean line with its product's name, category and usage as they were on the day of sale."""
    return cat.with_catalog_at_sale(clean_lines(spark, tables_dir), product_history(spark, tables_dir))


PRODUCT_VERSIONS_SQL = f"""
WITH {SQL_RAW_PRODUCTS}
SELECT *, CAST(row_number() OVER (
    PARTITION BY product_id ORDER BY ingestion_date DESC, product_name ASC NULLS LAST,
    category ASC NULLS LAST, usage_type ASC NULLS LAST) AS INTEGER) AS version_rank
FROM raw_products
"""

CURRENT_CATALOG_SQL = f"""
WITH {SQL_CURRENT_CATALOG}
SELECT * FROM current_catalog
"""


def _latest_sql(where: str) -> str:
    return f"""
SELECT product_id, product_name, category, usage_type, ingestion_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY ingestion_date DESC, product_name ASC NULLS LAST,
        category ASC NULLS LAST, usage_type ASC NULLS LAST) AS rn
    FROM raw_products WHERE {where}
) WHERE rn = 1"""


CATALOG_AS_OF_SQL = f"""
WITH {SQL_RAW_PRODUCTS}
{_latest_sql("ingestion_date <= '2026-03-01'")}
"""

CATALOG_UPSERT_SQL = f"""
WITH {SQL_RAW_PRODUCTS},
target AS ({_latest_sql("ingestion_date < '2026-06-01'")}),
source AS ({_latest_sql("ingestion_date = '2026-06-01'")})
SELECT * FROM source
UNION ALL
SELECT * FROM target WHERE product_id NOT IN (SELECT product_id FROM source)
"""

NEXT_CATALOG_SNAPSHOT_SQL = f"""
WITH {SQL_RAW_PRODUCTS},
prev AS (SELECT * FROM raw_products WHERE ingestion_date = '2026-05-01'),
new AS (SELECT * FROM raw_products WHERE ingestion_date = '2026-06-01')
SELECT product_id, product_name, category, usage_type, '2026-06-01' AS ingestion_date FROM prev
UNION ALL
SELECT product_id, product_name, category, usage_type, '2026-06-01' FROM new
WHERE product_id NOT IN (SELECT product_id FROM prev)
"""

PRODUCT_HISTORY_SQL = f"""
WITH {SQL_RAW_PRODUCTS},
states AS (
    SELECT product_id, ingestion_date,
           first(struct_pack(n := product_name, c := category, u := usage_type)
                 ORDER BY product_name ASC NULLS FIRST, category ASC NULLS FIRST,
                          usage_type ASC NULLS FIRST) AS s
    FROM raw_products WHERE ingestion_date <> '' GROUP BY ALL
),
marked AS (
    SELECT *, lag(s) OVER (PARTITION BY product_id ORDER BY ingestion_date) AS prev,
           row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date) AS k
    FROM states
),
starts AS (SELECT * FROM marked WHERE k = 1 OR s IS DISTINCT FROM prev)
SELECT product_id, ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY product_id ORDER BY ingestion_date) AS valid_to,
       s.n AS product_name, s.c AS category, s.u AS usage_type,
       lead(ingestion_date) OVER (PARTITION BY product_id ORDER BY ingestion_date) IS NULL AS is_current
FROM starts
"""

SALES_WITH_CATALOG_AT_SALE_SQL = f"""
WITH {SQL_CLEAN},
history AS ({PRODUCT_HISTORY_SQL}),
numbered AS (SELECT *, row_number() OVER (ORDER BY order_id) AS line FROM clean),
chosen AS (
    SELECT n.line, arg_min(h, CASE WHEN h.valid_from <= CAST(n.order_date AS VARCHAR)
                                   THEN {{'later': 0, 'days': -epoch(CAST(h.valid_from AS DATE))}}
                                   ELSE {{'later': 1, 'days': epoch(CAST(h.valid_from AS DATE))}} END) AS h
    FROM numbered n JOIN history h ON h.product_id = n.product_id
    WHERE n.order_date IS NOT NULL GROUP BY n.line
)
SELECT order_id, n.product_id, n.category, quantity, price, order_date, customer_id, ingestion_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day,
       c.h.product_name AS catalog_name, c.h.category AS catalog_category, c.h.usage_type AS catalog_usage,
       c.h.valid_from AS valid_from
FROM numbered n LEFT JOIN chosen c ON c.line = n.line
"""

CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH {SQL_RAW_PRODUCTS},
dated AS (SELECT * FROM raw_products WHERE ingestion_date <> ''),
content AS (
    SELECT product_id, ingestion_date,
           list_sort(list_distinct(list(struct_pack(n := product_name, c := category, u := usage_type)))) AS content
    FROM dated GROUP BY ALL
),
steps AS (
    SELECT ingestion_date AS batch_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS prev_date
    FROM (SELECT DISTINCT ingestion_date FROM dated)
),
now AS (SELECT s.batch_date, c.product_id, c.content FROM steps s JOIN content c ON c.ingestion_date = s.batch_date),
before AS (SELECT s.batch_date, c.product_id, c.content FROM steps s JOIN content c ON c.ingestion_date = s.prev_date)
SELECT coalesce(n.batch_date, b.batch_date) AS batch_date, coalesce(n.product_id, b.product_id) AS product_id,
       CASE WHEN b.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM now n FULL OUTER JOIN before b ON n.batch_date = b.batch_date AND n.product_id = b.product_id
WHERE b.product_id IS NULL OR n.product_id IS NULL OR n.content IS DISTINCT FROM b.content
"""
