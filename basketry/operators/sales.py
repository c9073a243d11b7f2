"""Sales-line operators: cleaning, enrichment, totals and slow sellers.

Every aggregate here is a plain ``groupBy`` whose partial aggregation runs
before the shuffle, so a product or day that holds a large share of all lines
costs no more than its number of map-side partial rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import (
    batch_date,
    is_clean_line,
    line_revenue,
    order_day,
    revenue_sum,
    weekday,
)
from basketry.sources.storage import Stager, stored_lookup

RAW_SALES_COLUMNS = [
    "order_id",
    "product_id",
    "category",
    "quantity",
    "price",
    "order_date",
    "customer_id",
    "ingestion_date",
]
CLEAN_SALES_COLUMNS = RAW_SALES_COLUMNS + ["year", "month", "day"]

# Units below this total mark a slow seller.
LOW_SALES_THRESHOLD = 200


def raw_sales(feed: DataFrame) -> DataFrame:
    """Feed lines as raw sales rows: every line kept, tagged with its batch date."""
    return feed.select(*RAW_SALES_COLUMNS[:-1], batch_date("source_file").alias("ingestion_date"))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity, type the order date and add its parts.

    Lines with unreadable dates stay, with NULL date parts. Repeats are kept and
    products are not checked against the catalog.
    """
    typed = raw.where(is_clean_line("quantity")).withColumn("order_date", order_day("order_date"))
    return typed.select(
        *RAW_SALES_COLUMNS,
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )


def clean_lines(feed: DataFrame) -> DataFrame:
    """Clean sales lines straight from feed rows (feed columns plus batch date)."""
    return clean_sales(raw_sales(feed))


def units_per_product(clean: DataFrame) -> DataFrame:
    """Total units per product over all clean lines; NULL product ids form one group."""
    return clean.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def low_sales_products(clean: DataFrame, threshold: int = LOW_SALES_THRESHOLD) -> DataFrame:
    """Products whose total units are below ``threshold`` (strictly)."""
    return units_per_product(clean).where(F.col("quantity") < F.lit(threshold))


def low_sales_in_window(
    clean: DataFrame,
    start: str = "2026-01-01",
    end: str = "2026-05-31",
    threshold: int = LOW_SALES_THRESHOLD,
) -> DataFrame:
    """Slow sellers counting only lines dated within ``[start, end]``.

    The date filter sits under the aggregate and reaches the scan, where it
    skips files and row groups by their smallest and largest date.
    """
    window = clean.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return low_sales_products(window, threshold)


def enrich_sales(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add current catalog name, usage type and category to clean lines.

    Lines of products not in the catalog (and NULL ids) are dropped. The
    catalog has one row per product and is stored first, so no task reads all
    lines of a frequent product (see :func:`~basketry.sources.storage.stored_lookup`).
    """
    dim = catalog.select(
        "product_id",
        "product_name",
        "usage_type",
        F.col("category").alias("current_category"),
    )
    return clean.join(stored_lookup(dim, "enrich"), "product_id", "inner").select(
        *CLEAN_SALES_COLUMNS, "product_name", "usage_type", "current_category"
    )


def daily_sales_totals(clean: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per order date (one row for NULL dates)."""
    return clean.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
    )


def weekday_sales_profile(clean: DataFrame) -> DataFrame:
    """Baskets, lines, units and revenue per weekday of dated clean lines."""
    dated = clean.where(F.col("order_date").isNotNull()).withColumn("campaign_day", weekday("order_date"))
    return dated.groupBy("campaign_day").agg(
        F.count_distinct("order_id").alias("baskets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
    )


def order_totals(clean: DataFrame) -> DataFrame:
    """One summary row per order: size, units, revenue, date range and customer."""
    return clean.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.min("customer_id").alias("customer_id"),
    )


def category_sales_totals(enriched: DataFrame) -> DataFrame:
    """Products, units and revenue per current catalog category, from enriched lines."""
    return enriched.groupBy("current_category").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
    )


def category_totals(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products, units and revenue per current catalog category, from clean lines.

    Lines are summed per product first (map-side), so the catalog join sees
    one row per product instead of every line, and a product on a large share
    of all lines never skews it. Lines of products not in the catalog drop out
    at the join, as in :func:`enrich_sales`.
    """
    per_product = clean.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )
    dim = catalog.select("product_id", F.col("category").alias("current_category"))
    return per_product.join(dim, "product_id").groupBy("current_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def split_orders(clean: DataFrame) -> DataFrame:
    """Orders whose clean lines carry two or more distinct dates."""
    dated = clean.where(F.col("order_date").isNotNull())
    per_order = dated.groupBy("order_id").agg(
        F.count_distinct("order_date").alias("dates"),
        F.count_distinct(weekday("order_date")).alias("weekdays"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_order.where(F.col("dates") >= 2)


def product_value(clean: DataFrame) -> DataFrame:
    """Units, revenue and revenue per unit of each non-NULL product."""
    per_product = clean.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
    )
    return per_product.withColumn("revenue_per_unit", F.col("revenue") / F.col("units").cast("double"))


def high_volume_low_revenue(
    clean: DataFrame, volume_q: float = 0.5, revenue_q: float = 0.5, accuracy: int | None = None
) -> DataFrame:
    """Products selling at least the ``volume_q`` quantile of units and earning at
    most the ``revenue_q`` quantile of revenue per unit.

    With ``accuracy=None`` the cut-offs are exact percentiles, interpolated
    linearly between the nearest ranks (see :func:`exact_percentile`).
    Otherwise ``percentile_approx`` with that accuracy bounds the rank error at
    ``1/accuracy`` of the product count, using a fixed-size sketch per task;
    its cut-offs are scalar subqueries that Spark evaluates once.
    """
    # Totals are computed once, so the cut-offs and the values compared with them agree to the last bit.
    value = Stager(clean.sparkSession, "product-value")(product_value(clean), "totals")
    if accuracy is None:
        units_cut = F.lit(exact_percentile(value, "units", volume_q))
        rpu_cut = F.lit(exact_percentile(value, "revenue_per_unit", revenue_q))
    else:
        units_cut = value.select(F.percentile_approx("units", F.lit(volume_q), F.lit(accuracy))).scalar()
        rpu_cut = value.select(
            F.percentile_approx("revenue_per_unit", F.lit(revenue_q), F.lit(accuracy))
        ).scalar()
    picked = value.where((F.col("units") >= units_cut) & (F.col("revenue_per_unit") <= rpu_cut))
    return picked.select("product_id", "units", "revenue", "revenue_per_unit")


def exact_percentile(df: DataFrame, column: str, q: float) -> float | None:
    """Exact ``q`` percentile of a numeric column, interpolated between ranks.

    An exact percentile aggregate would hold every distinct value in one task.
    Instead the distinct values and their counts are dealt into sorted ranges.
    The ranges' totals -- one row each -- show which of them hold the two
    ranks wanted, and only those ranges are numbered.
    """
    stage = Stager(df.sparkSession, "percentile")
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("n")).repartitionByRange(parts, "v")
    ranged = stage(counted.withColumn("part", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    size = sum(row["n"] for row in totals)
    if not size:
        return None
    position = q * (size - 1)
    low, high = math.floor(position), math.ceil(position)
    picked: dict[int, float] = {}
    before = 0
    for row in totals:
        inside = [rank for rank in {low, high} if before <= rank < before + row["n"]]
        if inside:
            upto = F.sum("n").over(Window.orderBy("v")) + F.lit(before)
            ordered = ranged.where(F.col("part") == row["part"]).withColumn("upto", upto)
            for rank in inside:
                picked[rank] = ordered.where(F.col("upto") > rank).agg(F.min("v")).first()[0]
        before += row["n"]
    if low == high:
        return picked[low]
    return (high - position) * picked[low] + (position - low) * picked[high]
