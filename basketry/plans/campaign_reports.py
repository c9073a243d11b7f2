"""Cross-sell and promotion jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import weekday
from basketry.operators import campaigns, graph, mining
from basketry.operators import sales as sales_ops
from basketry.plans.common import SQL_CLEAN, SQL_CURRENT_CATALOG, clean_lines, current_catalog
from basketry.sources.storage import Stager
from basketry.plans.mining_reports import (
    SQL_WEEKDAY,
    as_of_filter_sql,
    published_sql,
    rules_sql,
    weekday_baskets,
    weekday_rules,
)


def cross_sell_rules(spark: SparkSession, tables_dir: str, up_to_batch: str | None = None) -> DataFrame:
    """Strong weekday rules published as cross-sell actions."""
    _, itemsets, rules = weekday_rules(spark, tables_dir, up_to_batch=up_to_batch)
    return campaigns.publish_cross_sell(mining.strong_rules(rules), itemsets)


def cross_sell_rules_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-01") -> DataFrame:
    """The cross-sell rules as published when only batches up to ``as_of`` had arrived."""
    return cross_sell_rules(spark, tables_dir, up_to_batch=as_of)


def rules_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sell rows of catalogued consequents with their current category."""
    return campaigns.rules_with_category(cross_sell_rules(spark, tables_dir), current_catalog(spark, tables_dir))


def promotion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion candidates computed straight from the feeds, without writing tables."""
    low = sales_ops.low_sales_products(clean_lines(spark, tables_dir))
    return campaigns.promotion_candidates(cross_sell_rules(spark, tables_dir), low, current_catalog(spark, tables_dir))


def recent_promotion_candidates(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-01-01",
    end: str = "2026-05-31",
    threshold: int = sales_ops.LOW_SALES_THRESHOLD,
) -> DataFrame:
    """Promotion candidates whose consequent sold slowly within ``[start, end]``."""
    low = sales_ops.low_sales_in_window(clean_lines(spark, tables_dir), start, end, threshold)
    return campaigns.promotion_candidates(cross_sell_rules(spark, tables_dir), low, current_catalog(spark, tables_dir))


def promotion_candidates_full_antecedent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion candidates as whole rules, keeping every antecedent item."""
    _, _, rules = weekday_rules(spark, tables_dir)
    low = sales_ops.low_sales_products(clean_lines(spark, tables_dir))
    return campaigns.promotion_rules(mining.strong_rules(rules), low, current_catalog(spark, tables_dir))


def cross_sell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rules summarised per weekday and product pair."""
    _, _, rules = weekday_rules(spark, tables_dir)
    return campaigns.cross_sell_pairs(mining.strong_rules(rules))


def cross_sell_rule_changes(
    spark: SparkSession, tables_dir: str, before: str = "2026-03-01", after: str = "2026-06-01"
) -> DataFrame:
    """Strong weekday rules that appear or disappear between two batch dates.

    Both dates' baskets are gathered and mined together.
    """
    dates = {"before": before, "after": after}
    basket_rows = mining.baskets_as_of(clean_lines(spark, tables_dir), {"campaign_day": weekday("order_date")}, dates)
    rules = mining.mine_rules(basket_rows, ["as_of", "campaign_day"])[2]
    strong = Stager(spark, "rule-changes")(mining.strong_rules(rules), "strong")
    old, new = (strong.where(F.col("as_of") == name).drop("as_of") for name in dates)
    key = ["campaign_day", "antecedent", "consequent"]
    metrics = ["confidence", "lift", "support"]
    added = new.join(old.select(*key), key, "left_anti").select(*key, F.lit("added").alias("change"), *metrics)
    removed = old.join(new.select(*key), key, "left_anti").select(*key, F.lit("removed").alias("change"), *metrics)
    return added.unionByName(removed)


def category_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published weekday rules summarised by antecedent and consequent category,
    for planning which categories to display together on each weekday."""
    _, _, rules = weekday_rules(spark, tables_dir)
    return campaigns.category_pairs(mining.strong_rules(rules), current_catalog(spark, tables_dir))


def basket_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each weekday basket is likely to gain, from that weekday's mined rules.

    The baskets are staged once and serve both the miner and the lookup.
    """
    basket_rows = Stager(spark, "recommendations")(weekday_baskets(spark, tables_dir), "baskets")
    _, itemsets, rules = mining.mine_rules(basket_rows, ["campaign_day"], stage_baskets=False)
    return campaigns.recommend(basket_rows, rules, itemsets, ["campaign_day"]).select(
        "campaign_day", "order_id", "items", "prediction"
    )


def cross_sell_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product bundles per weekday: connected components of the published rules."""
    _, _, rules = weekday_rules(spark, tables_dir)
    strong = mining.strong_rules(rules)
    edges = strong.select("campaign_day", F.explode("antecedent").alias("src"), F.col("consequent").alias("dst"))
    labelled = graph.connected_components(edges, ["campaign_day"])
    return labelled.select("campaign_day", F.col("vertex").alias("product_id"), "component", "size")


SQL_LOW = """low AS (SELECT product_id FROM clean GROUP BY product_id HAVING sum(quantity) < 200)"""

CROSS_SELL_RULES_SQL = f"""
WITH RECURSIVE {published_sql()}
SELECT * FROM published
"""

CROSS_SELL_RULES_AS_OF_SQL = f"""
WITH RECURSIVE {published_sql(as_of_filter_sql("2026-03-01"))}
SELECT * FROM published
"""

RULES_WITH_CATEGORY_SQL = f"""
WITH RECURSIVE {published_sql()}, {SQL_CURRENT_CATALOG}
SELECT p.*, c.category FROM published p JOIN current_catalog c ON c.product_id = p.product_y_id
"""

PROMOTION_CANDIDATES_SQL = f"""
WITH RECURSIVE {published_sql()}, {SQL_CURRENT_CATALOG}, {SQL_LOW}
SELECT p.campaign_day, p.product_x_id, p.product_y_id, c.category AS target_category,
       p.action_type, p.confidence, p.lift, p.support
FROM published p JOIN current_catalog c ON c.product_id = p.product_y_id
WHERE p.product_y_id IN (SELECT product_id FROM low)
"""

RECENT_PROMOTION_CANDIDATES_SQL = f"""
WITH RECURSIVE {published_sql()}, {SQL_CURRENT_CATALOG},
recent AS (
    SELECT product_id FROM clean WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-05-31'
    GROUP BY product_id HAVING sum(quantity) < 200
)
SELECT p.campaign_day, p.product_x_id, p.product_y_id, c.category AS target_category,
       p.action_type, p.confidence, p.lift, p.support
FROM published p JOIN current_catalog c ON c.product_id = p.product_y_id
WHERE p.product_y_id IN (SELECT product_id FROM recent)
"""

PROMOTION_CANDIDATES_FULL_ANTECEDENT_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY)}, {SQL_CURRENT_CATALOG}, {SQL_LOW}
SELECT r.seg AS campaign_day, r.antecedent, r.consequent, c.category AS target_category,
       r.confidence, r.lift, r.support
FROM rules r JOIN current_catalog c ON c.product_id = r.consequent
WHERE r.lift > CAST(1.2 AS DOUBLE) AND r.confidence > CAST(0.4 AS DOUBLE)
  AND r.consequent IN (SELECT product_id FROM low)
"""

CROSS_SELL_PAIRS_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY)}
SELECT r.seg AS campaign_day, a.x AS product_x_id, r.consequent AS product_y_id, count(*) AS rules,
       max(r.confidence) AS max_confidence, max(r.lift) AS max_lift, max(r.support) AS max_support
FROM rules r, unnest(r.antecedent) AS a(x)
WHERE r.lift > CAST(1.2 AS DOUBLE) AND r.confidence > CAST(0.4 AS DOUBLE)
GROUP BY 1, 2, 3
"""

BASKET_RECOMMENDATIONS_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY)},
hits AS (
    SELECT b.seg, b.order_id, r.consequent
    FROM b JOIN rules r ON r.seg = b.seg
    WHERE list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
)
SELECT b.seg AS campaign_day, b.order_id, b.items,
       coalesce(list_sort(list_distinct(list(h.consequent))), []) AS prediction
FROM b LEFT JOIN hits h ON h.seg = b.seg AND h.order_id = b.order_id
GROUP BY b.seg, b.order_id, b.items
"""

_SQL_STRONG = "lift > CAST(1.2 AS DOUBLE) AND confidence > CAST(0.4 AS DOUBLE)"

CROSS_SELL_RULE_CHANGES_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY, as_of_filter_sql("2026-03-01"), tag="_old")},
{rules_sql(SQL_WEEKDAY, as_of_filter_sql("2026-06-01"), tag="_new", with_clean=False)},
o AS (SELECT * FROM rules_old WHERE {_SQL_STRONG}),
w AS (SELECT * FROM rules_new WHERE {_SQL_STRONG})
SELECT seg AS campaign_day, antecedent, consequent, 'added' AS change, confidence, lift, support FROM w
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.seg = w.seg AND o.antecedent = w.antecedent AND o.consequent = w.consequent)
UNION ALL
SELECT seg, antecedent, consequent, 'removed', confidence, lift, support FROM o
WHERE NOT EXISTS (SELECT 1 FROM w WHERE o.seg = w.seg AND o.antecedent = w.antecedent AND o.consequent = w.consequent)
"""

CATEGORY_CROSS_SELL_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY)}, {SQL_CURRENT_CATALOG},
pairs AS (
    SELECT r.seg AS campaign_day, a.x AS product_x_id, r.consequent AS product_y_id,
           max(r.confidence) AS confidence, max(r.lift) AS lift
    FROM rules r, unnest(r.antecedent) AS a(x)
    WHERE r.lift > CAST(1.2 AS DOUBLE) AND r.confidence > CAST(0.4 AS DOUBLE)
    GROUP BY 1, 2, 3
)
SELECT p.campaign_day, cx.category AS antecedent_category, cy.category AS consequent_category,
       count(*) AS product_pairs, count(DISTINCT p.product_y_id) AS consequents,
       max(p.confidence) AS max_confidence, max(p.lift) AS max_lift
FROM pairs p
LEFT JOIN current_catalog cx ON cx.product_id = p.product_x_id
LEFT JOIN current_catalog cy ON cy.product_id = p.product_y_id
GROUP BY 1, 2, 3
"""


def follow_up_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers buy on a later day than another one, to time follow-up promotions."""
    return campaigns.follow_up_purchases(clean_lines(spark, tables_dir))


FOLLOW_UP_PURCHASES_SQL = f"""
WITH {SQL_CLEAN},
bought AS (
    SELECT customer_id, product_id, min(order_date) AS first_day, max(order_date) AS last_day
    FROM clean
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id, product_id
),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT product_id, count(*) AS c FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS x, b.product_id AS y, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id
    WHERE a.product_id <> b.product_id AND a.first_day < b.last_day
    GROUP BY a.product_id, b.product_id
)
SELECT x AS first_product, y AS next_product, customers, customers / n AS support,
       customers / bx.c AS confidence, (customers / bx.c) / (bought_next.c / n) AS lift
FROM pairs CROSS JOIN everyone
JOIN buyers bx ON bx.product_id = x
JOIN buyers bought_next ON bought_next.product_id = y
WHERE 100 * customers >= n
"""


def basket_recommendation_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a weekday's rules predict what a later order of the same customer holds."""
    clean = clean_lines(spark, tables_dir)
    return campaigns.recommendation_hits(basket_recommendations(spark, tables_dir), clean, sales_ops.order_totals(clean))


BASKET_RECOMMENDATION_HITS_SQL = f"""
WITH {SQL_CLEAN},
orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS first_date, max(order_date) AS last_date
    FROM clean GROUP BY order_id
),
baskets AS (
    SELECT r.campaign_day, r.order_id, r.prediction, o.customer_id, o.last_date
    FROM ({BASKET_RECOMMENDATIONS_SQL}) r JOIN orders o ON o.order_id = r.order_id
    WHERE len(r.prediction) > 0
      AND EXISTS (SELECT 1 FROM orders n WHERE n.customer_id = o.customer_id AND n.first_date > o.last_date)
),
predicted AS (SELECT campaign_day, order_id, customer_id, last_date, unnest(prediction) AS product_id FROM baskets),
judged AS (
    SELECT p.*, EXISTS (
        SELECT 1 FROM orders n JOIN clean c ON c.order_id = n.order_id
        WHERE n.customer_id = p.customer_id AND n.first_date > p.last_date AND c.product_id = p.product_id) AS hit
    FROM predicted p
)
SELECT campaign_day, count(DISTINCT order_id) AS baskets, count(*) AS predictions,
       count(*) FILTER (hit) AS hits, count(*) FILTER (hit) / count(*) AS hit_rate
FROM judged GROUP BY campaign_day
"""


def discontinuation_impact(spark: SparkSession, tables_dir: str, threshold: int = sales_ops.LOW_SALES_THRESHOLD) -> DataFrame:
    """What each slow-selling catalog product brings along, to judge before it is discontinued."""
    clean = clean_lines(spark, tables_dir)
    low = sales_ops.low_sales_products(clean, threshold)
    return campaigns.discontinuation_impact(clean, low, current_catalog(spark, tables_dir))


DISCONTINUATION_IMPACT_SQL = f"""
WITH {SQL_CLEAN}, {SQL_CURRENT_CATALOG},
listed AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM clean
    WHERE product_id IN (SELECT product_id FROM current_catalog)
    GROUP BY product_id HAVING sum(quantity) < 200
),
held AS (SELECT DISTINCT product_id, order_id FROM clean WHERE product_id IN (SELECT product_id FROM listed)),
others AS (
    SELECT h.product_id, count(DISTINCT h.order_id) AS orders,
           coalesce(sum(c.quantity * c.price) FILTER (c.product_id IS DISTINCT FROM h.product_id), 0.0) AS other_revenue
    FROM held h JOIN clean c ON c.order_id = h.order_id GROUP BY h.product_id
),
buyers AS (
    SELECT product_id, customer_id, count(DISTINCT order_date) AS days FROM clean
    WHERE customer_id IS NOT NULL GROUP BY product_id, customer_id
)
SELECT l.product_id, l.quantity, o.orders, o.other_revenue,
       (SELECT count(*) FROM buyers b WHERE b.product_id = l.product_id) AS customers,
       (SELECT count(*) FROM buyers b WHERE b.product_id = l.product_id AND b.days > 1) AS repeat_customers
FROM listed l JOIN others o ON o.product_id = l.product_id
"""
