"""Fast estimates for very large sales histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import weekday
from basketry.operators import mining, reach, sales
from basketry.plans.common import clean_lines, feeds
from basketry.plans.mining_reports import SQL_WEEKDAY, WEEKDAY, itemsets_sql, weekday_baskets
from basketry.sources.storage import Stager, workspace_for


def approx_frequent_products(spark: SparkSession, tables_dir: str, min_support: float = mining.MIN_SUPPORT) -> DataFrame:
    """Products in at least ``min_support`` of a weekday's baskets, with their basket counts.

    On Spark the exact count is the cheapest estimate there is: one exploded
    pass with a map-side combined count per (weekday, product), whose shuffle
    carries at most one row per product and task -- no more than a sketch
    would -- and its error is zero, within any error bound.
    """
    basket_rows = weekday_baskets(spark, tables_dir)
    counts = mining.basket_counts(basket_rows, WEEKDAY, min_support)
    per_product = basket_rows.select("campaign_day", F.explode("items").alias("product_id")).groupBy(
        "campaign_day", "product_id"
    ).agg(F.count(F.lit(1)).alias("est_baskets"))
    return per_product.join(counts, WEEKDAY).where(F.col("est_baskets") >= F.col("min_count")).select(
        "campaign_day", "product_id", "est_baskets"
    )


def approx_cross_sell_rules_sampled(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.1,
    seed: int = 17,
    min_support: float = mining.MIN_SUPPORT,
    min_confidence: float = mining.MIN_CONFIDENCE,
    min_lift: float = 1.2,
    publish_confidence: float = 0.4,
) -> DataFrame:
    """Strong weekday rules whose candidates come from a random sample of the baskets.

    Each basket is kept independently with probability ``fraction``: a seeded
    64-bit hash of its key (weekday and order) picks it, so all lines of a
    basket are kept or dropped together and the choice is made on the lines,
    before any shuffle. The costly level-wise search runs on the sample alone,
    at ``SAMPLE_SLACK`` of the wanted support so that chance hides no frequent
    set. One pass over all baskets then counts just the sets it found, so a
    rule's metrics carry no sampling error.
    """
    stage = Stager(spark, "sampled-rules")
    clean = sales.clean_lines(feeds(tables_dir).sales(spark)).where(F.col("order_date").isNotNull())
    sampled = clean.where(basket_sample(weekday("order_date"), F.col("order_id"), fraction, seed))
    _, likely = mining.mine_itemsets(mining.weekday_baskets(sampled), WEEKDAY, min_support * SAMPLE_SLACK)
    baskets = stage(mining.weekday_baskets(clean), "baskets")
    counts = mining.basket_counts(baskets, WEEKDAY, min_support)
    itemsets = mining.count_itemsets(baskets, likely.select("campaign_day", "items"), WEEKDAY)
    frequent = itemsets.join(counts, WEEKDAY).where(F.col("freq") >= F.col("min_count")).select("campaign_day", "items", "freq")
    rules = mining.association_rules(stage(frequent, "itemsets"), counts, WEEKDAY, min_confidence)
    return mining.strong_rules(rules, min_lift, publish_confidence)


def rolling_product_reach(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """How many customers each product reached in every run of ``months`` months, by estimate.

    The summaries of the history are stored first and those of the newest batch added to them, as
    a monthly run does; the estimates read the summaries alone.
    """
    path = workspace_for(spark, "reach").table("summaries")
    clean = clean_lines(spark, tables_dir)
    newest = clean.agg(F.max("ingestion_date")).first()[0] or ""
    reach.store_reach(clean.where(F.col("ingestion_date") < newest), path)
    reach.store_reach(clean.where(F.col("ingestion_date") == newest), path)
    return reach.product_reach(spark, path, months)


# Share of the wanted support at which the sample is searched.
SAMPLE_SLACK = 0.6

# Resolution of the sampling probability: one in a billion.
SAMPLE_SCALE = 1_000_000_000


def basket_sample(segment, basket, fraction: float, seed: int):
    """Condition keeping a basket with probability ``fraction``, decided by a
    seeded hash of its segment and basket key (the same for all its lines)."""
    draw = F.pmod(F.xxhash64(segment, basket, F.lit(seed)), F.lit(SAMPLE_SCALE))
    return draw < F.lit(int(round(fraction * SAMPLE_SCALE)))


# The frequent single products are counted exactly, so their statement is exact.
APPROX_FREQUENT_PRODUCTS_SQL = f"""
WITH RECURSIVE {itemsets_sql(SQL_WEEKDAY)}
SELECT seg AS campaign_day, item AS product_id, freq AS est_baskets FROM f1
"""
