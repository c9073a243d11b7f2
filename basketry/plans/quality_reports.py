"""Data-quality and bookkeeping jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import incremental as inc
from basketry.operators import quality
from basketry.plans.common import (
    SQL_BATCH_DATE,
    SQL_CLEAN,
    SQL_CURRENT_CATALOG,
    SQL_ORDER_DAY,
    clean_lines,
    current_catalog,
    feeds,
)


def sales_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality profile of every sales batch."""
    f = feeds(tables_dir)
    return quality.sales_quality_by_batch(f.sales(spark), f.products(spark))


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines failing validation, with their reasons (computed, not written)."""
    f = feeds(tables_dir)
    checked = quality.validate_sales(f.sales(spark), f.products(spark))
    return checked.where(F.size("reasons") > 0)


def duplicate_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders carrying one product on several lines."""
    return quality.duplicate_sales_lines(feeds(tables_dir).sales(spark))


def redelivered_sales_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales files that repeat the content of a file with a smaller path."""
    return quality.redelivered_files(feeds(tables_dir).sales(spark))


def orphan_sales_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids sold but found in no catalog snapshot."""
    f = feeds(tables_dir)
    return quality.orphan_products(f.sales(spark), f.products(spark))


def unsold_catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog products with no clean sales line."""
    return quality.unsold_products(current_catalog(spark, tables_dir), clean_lines(spark, tables_dir))


def sales_category_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold under a category other than their current catalog category."""
    return quality.category_mismatch(clean_lines(spark, tables_dir), current_catalog(spark, tables_dir))


def late_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived a batch late or are dated on or after their batch date."""
    return quality.late_lines(feeds(tables_dir).sales(spark))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received, kept and dropped per sales file."""
    return quality.reconcile_files(feeds(tables_dir).sales(spark))


def pending_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files that no earlier load has taken in."""
    f = feeds(tables_dir)
    files = inc.feed_files(f.products(spark), "products").unionByName(inc.feed_files(f.sales(spark), "sales"))
    return inc.pending_files(files, f.load_log(spark))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog and sales counts per batch date."""
    f = feeds(tables_dir)
    return inc.batch_summary(f.products(spark), f.sales(spark))


def continue_order_ids(
    spark: SparkSession, tables_dir: str, batch: str = "2026-06-01", prefix: str = "O", width: int = 12
) -> DataFrame:
    """New ids for the orders of ``batch``, continuing after the highest id of other batches."""
    lines = feeds(tables_dir).sales(spark).withColumn("_batch", F.regexp_extract("source_file", r"ingestion_date=([^/]*)", 1))
    new = lines.where(F.col("_batch") == F.lit(batch)).select("order_id")
    existing = lines.where(F.col("_batch") != F.lit(batch)).select("order_id")
    return inc.continue_ids(new, existing, "order_id", prefix, width)


def continue_product_ids(
    spark: SparkSession, tables_dir: str, batch: str = "2026-06-01", prefix: str = "P", width: int = 10
) -> DataFrame:
    """New ids for products first seen in ``batch``, after the highest earlier id."""
    rows = feeds(tables_dir).products(spark).withColumn(
        "_batch", F.regexp_extract("source_file", r"ingestion_date=([^/]*)", 1)
    )
    earlier = rows.where(F.col("_batch") < F.lit(batch)).select("product_id")
    new = rows.where(F.col("_batch") == F.lit(batch)).select("product_id").join(earlier, "product_id", "left_anti")
    return inc.continue_ids(new, earlier, "product_id", prefix, width)


_SQL_LINES = f"""lines AS (
    SELECT *, {SQL_BATCH_DATE} AS batch_date, {SQL_ORDER_DAY} AS day FROM order_lines
)"""
_SQL_IDS = "ids AS (SELECT DISTINCT product_id FROM product_snapshots)"

SALES_QUALITY_BY_BATCH_SQL = f"""
WITH {_SQL_LINES}, {_SQL_IDS},
d AS (SELECT batch_date, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) x
      JOIN (SELECT DISTINCT source_file, {SQL_BATCH_DATE} AS batch_date FROM order_lines) y USING (source_file)
      GROUP BY batch_date)
SELECT l.batch_date, count(*) AS lines,
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS bad_quantity,
       count(*) FILTER (WHERE day IS NULL) AS bad_date,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product,
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ids)) AS unknown_product,
       count(*) - any_value(d.n) AS repeated_lines
FROM lines l JOIN d ON d.batch_date = l.batch_date GROUP BY l.batch_date
"""

QUARANTINE_SALES_LINES_SQL = f"""
WITH {_SQL_LINES}, {_SQL_IDS},
r AS (
    SELECT order_id, product_id, category, quantity, price, order_date, customer_id,
           batch_date AS ingestion_date,
           list_filter([
               CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
               CASE WHEN day IS NULL THEN 'date' END,
               CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM ids) THEN 'product' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM lines
)
SELECT * FROM r WHERE len(reasons) > 0
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT order_id, product_id, count(*) AS lines,
       count(DISTINCT struct_pack(c := category, q := quantity, p := price, d := order_date, u := customer_id)) AS variants,
       count(DISTINCT source_file) AS files
FROM order_lines WHERE product_id IS NOT NULL
GROUP BY order_id, product_id HAVING count(*) > 1
"""

REDELIVERED_SALES_FILES_SQL = """
WITH f AS (SELECT source_file, count(*) AS n FROM order_lines GROUP BY source_file),
c AS (
    SELECT source_file, order_id, product_id, category, quantity, price, order_date, customer_id, count(*) AS cnt
    FROM order_lines GROUP BY ALL
),
pairs AS (
    SELECT a.source_file AS a, b.source_file AS b, a.n FROM f a JOIN f b
    ON a.n = b.n AND b.source_file < a.source_file
),
bad AS (
    SELECT DISTINCT p.a, p.b FROM pairs p JOIN c ca ON ca.source_file = p.a
    WHERE NOT EXISTS (
        SELECT 1 FROM c cb WHERE cb.source_file = p.b AND cb.cnt = ca.cnt
          AND cb.order_id IS NOT DISTINCT FROM ca.order_id AND cb.product_id IS NOT DISTINCT FROM ca.product_id
          AND cb.category IS NOT DISTINCT FROM ca.category AND cb.quantity IS NOT DISTINCT FROM ca.quantity
          AND cb.price IS NOT DISTINCT FROM ca.price AND cb.order_date IS NOT DISTINCT FROM ca.order_date
          AND cb.customer_id IS NOT DISTINCT FROM ca.customer_id)
)
SELECT a AS file_path, min(b) AS same_as, any_value(n) AS rows
FROM pairs WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.a = pairs.a AND bad.b = pairs.b)
GROUP BY a
"""

ORPHAN_SALES_PRODUCTS_SQL = f"""
WITH {_SQL_LINES}, {_SQL_IDS}
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders, min(day) AS first_date, max(day) AS last_date
FROM lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ids)
GROUP BY product_id
"""

UNSOLD_CATALOG_PRODUCTS_SQL = f"""
WITH {SQL_CLEAN}, {SQL_CURRENT_CATALOG}
SELECT product_id, product_name, category FROM current_catalog
WHERE product_id NOT IN (SELECT product_id FROM clean WHERE product_id IS NOT NULL)
"""

_SQL_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
SALES_CATEGORY_MISMATCH_SQL = f"""
WITH {SQL_CLEAN}, {SQL_CURRENT_CATALOG}
SELECT c.product_id, c.category AS line_category, p.category AS current_category, count(*) AS lines
FROM clean c JOIN current_catalog p ON c.product_id = p.product_id
WHERE c.category IS NOT NULL AND p.category IS NOT NULL
  AND lower(trim(c.category, {_SQL_WS})) <> lower(trim(p.category, {_SQL_WS}))
GROUP BY 1, 2, 3
"""

LATE_SALES_LINES_SQL = f"""
WITH {_SQL_LINES},
dated AS (
    SELECT * FROM lines
    WHERE regexp_full_match(batch_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(batch_date, '%Y-%m-%d') IS NOT NULL
),
steps AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS prev_date
    FROM (SELECT DISTINCT batch_date FROM dated)
),
k AS (
    SELECT d.order_id, d.product_id, d.day AS order_date, d.batch_date AS ingestion_date,
           CASE WHEN d.day < CAST(s.prev_date AS DATE) THEN 'late'
                WHEN d.day >= CAST(d.batch_date AS DATE) THEN 'future' END AS kind,
           CAST(d.day - CAST(d.batch_date AS DATE) AS INTEGER) AS days
    FROM dated d JOIN steps s USING (batch_date) WHERE d.day IS NOT NULL
)
SELECT * FROM k WHERE kind IS NOT NULL
"""

INGEST_RECONCILIATION_SQL = f"""
WITH {_SQL_LINES}
SELECT source_file, any_value(batch_date) AS batch_date, count(*) AS received,
       count(*) FILTER (WHERE quantity > 0) AS clean,
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS dropped,
       count(*) FILTER (WHERE quantity > 0 AND day IS NULL) AS undated
FROM lines GROUP BY source_file
"""

PENDING_FEED_FILES_SQL = f"""
WITH files AS (
    SELECT source_file AS file_path, 'products' AS feed, {SQL_BATCH_DATE} AS batch_date, count(*) AS rows
    FROM product_snapshots GROUP BY ALL
    UNION ALL
    SELECT source_file, 'sales', {SQL_BATCH_DATE}, count(*) FROM order_lines GROUP BY ALL
)
SELECT * FROM files WHERE file_path NOT IN (SELECT file_path FROM load_log)
"""

BATCH_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, {SQL_BATCH_DATE} AS batch_date FROM product_snapshots),
first AS (SELECT product_id, min(batch_date) AS fb FROM p GROUP BY product_id),
pc AS (
    SELECT p.batch_date, count(*) AS products, count(*) FILTER (WHERE f.fb = p.batch_date) AS new_products
    FROM p JOIN first f USING (product_id) GROUP BY p.batch_date
),
sc AS (SELECT {SQL_BATCH_DATE} AS batch_date, count(*) AS sales_lines FROM order_lines GROUP BY 1)
SELECT coalesce(pc.batch_date, sc.batch_date) AS batch_date,
       coalesce(pc.products, 0) AS products, coalesce(pc.new_products, 0) AS new_products,
       coalesce(pc.products, 0) - coalesce(pc.new_products, 0) AS existing_products,
       coalesce(sc.sales_lines, 0) AS sales_lines
FROM pc FULL OUTER JOIN sc ON pc.batch_date = sc.batch_date
"""

CONTINUE_ORDER_IDS_SQL = f"""
WITH l AS (SELECT order_id, {SQL_BATCH_DATE} AS b FROM order_lines),
m AS (
    SELECT coalesce(max(CAST(substr(order_id, 2) AS DECIMAL(38,0))), 0) AS top FROM l
    WHERE b <> '2026-06-01' AND regexp_full_match(order_id, 'O[0-9]+')
),
n AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS k FROM (SELECT DISTINCT order_id FROM l WHERE b = '2026-06-01'))
SELECT order_id, 'O' || lpad(CAST(CAST(m.top + k AS DECIMAL(38,0)) AS VARCHAR), 12, '0') AS new_order_id FROM n, m
"""

CONTINUE_PRODUCT_IDS_SQL = f"""
WITH l AS (SELECT product_id, {SQL_BATCH_DATE} AS b FROM product_snapshots),
e AS (SELECT DISTINCT product_id FROM l WHERE b < '2026-06-01'),
m AS (
    SELECT coalesce(max(CAST(substr(product_id, 2) AS DECIMAL(38,0))), 0) AS top FROM e
    WHERE regexp_full_match(product_id, 'P[0-9]+')
),
n AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM (
        SELECT DISTINCT product_id FROM l WHERE b = '2026-06-01' AND product_id NOT IN (SELECT product_id FROM e))
)
SELECT product_id, 'P' || lpad(CAST(CAST(m.top + k AS DECIMAL(38,0)) AS VARCHAR), 10, '0') AS new_product_id FROM n, m
"""
