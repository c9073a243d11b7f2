"""Sales reports over the clean lines of a feed folder.

Each job reads only the columns it needs from the sales feed; the quantity
filter and the date parsing run in the scan's code-generated stage, and every
total aggregates map-side before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import sales
from basketry.plans.common import (
    SQL_CLEAN,
    SQL_CURRENT_CATALOG,
    SQL_REVENUE,
    clean_lines,
    current_catalog,
)


def units_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total clean units per product over all history (NULL ids are one group)."""
    return sales.units_per_product(clean_lines(spark, tables_dir))


UNITS_PER_PRODUCT_SQL = f"""
WITH {SQL_CLEAN}
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM clean GROUP BY product_id
"""


def low_sales_report(spark: SparkSession, tables_dir: str, threshold: int = sales.LOW_SALES_THRESHOLD) -> DataFrame:
    """Products whose clean units over all history are below ``threshold``."""
    return sales.low_sales_products(clean_lines(spark, tables_dir), threshold)


LOW_SALES_PRODUCTS_SQL = f"""
WITH {SQL_CLEAN}
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM clean
GROUP BY product_id HAVING sum(quantity) < 200
"""


def low_sales_in_window(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-01-01",
    end: str = "2026-05-31",
    threshold: int = sales.LOW_SALES_THRESHOLD,
) -> DataFrame:
    """Slow sellers counting only clean lines dated within ``[start, end]``."""
    return sales.low_sales_in_window(clean_lines(spark, tables_dir), start, end, threshold)


LOW_SALES_IN_WINDOW_SQL = f"""
WITH {SQL_CLEAN}
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM clean
WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-05-31'
GROUP BY product_id HAVING sum(quantity) < 200
"""


def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders, units and revenue per order date."""
    return sales.daily_sales_totals(clean_lines(spark, tables_dir))


DAILY_SALES_TOTALS_SQL = f"""
WITH {SQL_CLEAN}
SELECT order_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, {SQL_REVENUE} AS revenue
FROM clean GROUP BY order_date
"""


def weekday_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets, lines, units and revenue per weekday of dated clean lines."""
    return sales.weekday_sales_profile(clean_lines(spark, tables_dir))


WEEKDAY_SALES_PROFILE_SQL = f"""
WITH {SQL_CLEAN}
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS campaign_day,
       count(DISTINCT order_id) AS baskets, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, {SQL_REVENUE} AS revenue
FROM clean WHERE order_date IS NOT NULL GROUP BY 1
"""


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per order of its clean lines."""
    return sales.order_totals(clean_lines(spark, tables_dir))


ORDER_TOTALS_SQL = f"""
WITH {SQL_CLEAN}
SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS units, {SQL_REVENUE} AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date, min(customer_id) AS customer_id
FROM clean GROUP BY order_id
"""


def split_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose clean lines fall on two or more dates (several baskets)."""
    return sales.split_orders(clean_lines(spark, tables_dir))


SPLIT_ORDERS_SQL = f"""
WITH {SQL_CLEAN}
SELECT order_id, count(DISTINCT order_date) AS dates,
       count(DISTINCT dayofweek(order_date)) AS weekdays,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM clean WHERE order_date IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT order_date) >= 2
"""


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of catalogued products with current catalog attributes."""
    return sales.enrich_sales(clean_lines(spark, tables_dir), current_catalog(spark, tables_dir))


_SQL_CLEAN_SALES_COLUMNS = """c.order_id, c.product_id, c.category, c.quantity, c.price, c.order_date,
       c.customer_id, c.ingestion_date,
       CAST(year(c.order_date) AS INTEGER) AS year, CAST(month(c.order_date) AS INTEGER) AS month,
       CAST(day(c.order_date) AS INTEGER) AS day"""

ENRICH_SALES_SQL = f"""
WITH {SQL_CLEAN}, {SQL_CURRENT_CATALOG}
SELECT {_SQL_CLEAN_SALES_COLUMNS},
       p.product_name, p.usage_type, p.category AS current_category
FROM clean c JOIN current_catalog p ON c.product_id = p.product_id
"""


def category_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, units and revenue per current catalog category."""
    return sales.category_totals(clean_lines(spark, tables_dir), current_catalog(spark, tables_dir))


CATEGORY_SALES_TOTALS_SQL = f"""
WITH {SQL_CLEAN}, {SQL_CURRENT_CATALOG}
SELECT p.category AS current_category, count(DISTINCT c.product_id) AS products,
       CAST(sum(c.quantity) AS BIGINT) AS units,
       coalesce(sum(CAST(c.quantity AS DOUBLE) * c.price), 0.0) AS revenue
FROM clean c JOIN current_catalog p ON c.product_id = p.product_id
GROUP BY p.category
"""


def low_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow sellers and their units per current category, next to the category's size."""
    catalog = current_catalog(spark, tables_dir)
    low = sales.low_sales_products(clean_lines(spark, tables_dir))
    joined = catalog.join(low.select("product_id", F.col("quantity").alias("slow_units")), "product_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("catalog_products"),
        F.count("slow_units").alias("slow_products"),
        F.coalesce(F.sum("slow_units"), F.lit(0)).cast("bigint").alias("slow_units"),
    )


LOW_SALES_BY_CATEGORY_SQL = f"""
WITH {SQL_CLEAN}, {SQL_CURRENT_CATALOG},
low AS (SELECT product_id, sum(quantity) AS q FROM clean GROUP BY product_id HAVING sum(quantity) < 200)
SELECT p.category, count(*) AS catalog_products, count(l.q) AS slow_products,
       CAST(coalesce(sum(l.q), 0) AS BIGINT) AS slow_units
FROM current_catalog p LEFT JOIN low l ON p.product_id = l.product_id
GROUP BY p.category
"""


def high_volume_low_revenue(
    spark: SparkSession, tables_dir: str, volume_q: float = 0.5, revenue_q: float = 0.5
) -> DataFrame:
    """Products at or above the median of units and at or below the median revenue per unit."""
    return sales.high_volume_low_revenue(clean_lines(spark, tables_dir), volume_q, revenue_q)


HIGH_VOLUME_LOW_REVENUE_SQL = f"""
WITH {SQL_CLEAN},
value AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, {SQL_REVENUE} AS revenue
    FROM clean WHERE product_id IS NOT NULL GROUP BY product_id
),
rated AS (SELECT *, revenue / CAST(units AS DOUBLE) AS revenue_per_unit FROM value),
cut AS (
    SELECT quantile_cont(CAST(units AS DOUBLE), 0.5) AS u,
           quantile_cont(revenue_per_unit, 0.5) AS r FROM rated
)
SELECT product_id, units, revenue, revenue_per_unit FROM rated, cut
WHERE units >= cut.u AND revenue_per_unit <= cut.r
"""


def high_volume_low_revenue_approx(
    spark: SparkSession,
    tables_dir: str,
    volume_q: float = 0.5,
    revenue_q: float = 0.5,
    accuracy: int = 1000,
) -> DataFrame:
    """As :func:`high_volume_low_revenue` with sketch-based cut-offs.

    ``accuracy`` 1000 keeps the rank error of each cut-off within 0.1% of the
    product count, with one fixed-size sketch per task.
    """
    return sales.high_volume_low_revenue(clean_lines(spark, tables_dir), volume_q, revenue_q, accuracy)


def approx_distinct_customers_per_product(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per product, HyperLogLog++ at relative error ``rsd``.

    Guest lines carry no customer and are not counted; a product bought only
    by guests estimates 0.
    """
    clean = clean_lines(spark, tables_dir)
    return clean.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers")
    )
