"""Cross-sell campaigns: publishing weekday rules and picking promotion candidates.

Rules are small next to sales: their count is bounded by the frequent
itemsets. Joins against the catalog and the slow-seller list therefore carry
no hints; adaptive execution broadcasts whichever side turns out small at run
time and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_revenue
from basketry.sources.storage import Stager, stored_lookup

ACTION_CROSS_SELL = "CROSS_SELL"

CROSS_SELL_COLUMNS = [
    "campaign_day",
    "product_x_id",
    "product_y_id",
    "action_type",
    "confidence",
    "lift",
    "support",
]
CANDIDATE_COLUMNS = [
    "campaign_day",
    "product_x_id",
    "product_y_id",
    "target_category",
    "action_type",
    "confidence",
    "lift",
    "support",
]

# Rule sets with at most this many rows are broadcast when applied to baskets.
BROADCAST_RULES = 200_000


def key_items(rules: DataFrame, itemsets: DataFrame, segment: list[str]) -> DataFrame:
    """Add ``key_item``: the antecedent item found in the fewest baskets of the
    segment, the smallest id among equals.

    It is the item a published rule is named after, and the most selective
    item to look a rule up by.
    """
    singles = itemsets.where(F.size("items") == 1).select(
        *segment, F.col("items")[0].alias("key_item"), F.col("freq").alias("key_freq")
    )
    rule_key = [*segment, "antecedent", "consequent"]
    items = rules.select(*rule_key, F.explode("antecedent").alias("key_item"))
    ranked = items.join(singles, [*segment, "key_item"]).groupBy(*rule_key).agg(
        F.min(F.struct("key_freq", "key_item"))["key_item"].alias("key_item")
    )
    return rules.join(ranked, rule_key)


def publish_cross_sell(strong: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Flatten strong weekday rules into cross-sell actions.

    Each rule becomes one row naming one antecedent item (see
    :func:`key_items`) and the consequent; the metrics stay those of the whole
    rule. Rules that flatten to the same row are all kept.
    """
    keyed = key_items(strong, itemsets, ["campaign_day"])
    return keyed.select(
        F.col("campaign_day").cast("int").alias("campaign_day"),
        F.col("key_item").alias("product_x_id"),
        F.col("consequent").alias("product_y_id"),
        F.lit(ACTION_CROSS_SELL).alias("action_type"),
        "confidence",
        "lift",
        "support",
    )


def rules_with_category(cross_sell: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross-sell rows whose consequent is in the catalog, with its current category."""
    dim = catalog.select(F.col("product_id").alias("product_y_id"), "category")
    return cross_sell.join(dim, "product_y_id").select(*CROSS_SELL_COLUMNS, "category")


def promotion_candidates(cross_sell: DataFrame, low_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross-sell rows whose consequent is a slow seller in the catalog.

    Only the consequent is checked. The slow-seller restriction is a semi-join
    written first, so the catalog lookup sees only the remaining rows;
    ``target_category`` is the consequent's current catalog category.
    """
    slow = low_sales.select(F.col("product_id").alias("product_y_id"))
    dim = catalog.select(F.col("product_id").alias("product_y_id"), F.col("category").alias("target_category"))
    return cross_sell.join(slow, "product_y_id", "left_semi").join(dim, "product_y_id").select(*CANDIDATE_COLUMNS)


def promotion_rules(strong: DataFrame, low_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Strong rules, with whole antecedents, whose consequent is a catalogued slow seller."""
    slow = low_sales.select(F.col("product_id").alias("consequent"))
    dim = catalog.select(F.col("product_id").alias("consequent"), F.col("category").alias("target_category"))
    picked = strong.join(slow, "consequent", "left_semi").join(dim, "consequent")
    return picked.select(
        "campaign_day", "antecedent", "consequent", "target_category", "confidence", "lift", "support"
    )


def cross_sell_pairs(strong: DataFrame) -> DataFrame:
    """Distinct (weekday, antecedent item, consequent) pairs with rule count and best metrics."""
    pairs = strong.select(
        "campaign_day",
        F.explode("antecedent").alias("product_x_id"),
        F.col("consequent").alias("product_y_id"),
        "confidence",
        "lift",
        "support",
    )
    return pairs.groupBy("campaign_day", "product_x_id", "product_y_id").agg(
        F.count(F.lit(1)).alias("rules"),
        F.max("confidence").alias("max_confidence"),
        F.max("lift").alias("max_lift"),
        F.max("support").alias("max_support"),
    )


def recommend(basket_rows: DataFrame, rules: DataFrame, itemsets: DataFrame, segment: list[str]) -> DataFrame:
    """Predict, for each basket, the consequents of its segment's rules that apply.

    A rule applies when its antecedent is a subset of the basket; consequents
    already in the basket are left out. Rules are looked up by their rarest
    antecedent item, so a basket meets only rules it might satisfy.

    If the rules are few enough, each segment's are one broadcast map from that
    item to its rules, and every basket is judged where it lies. More rules are
    joined by key item and the results regrouped by basket.
    """
    keyed = key_items(rules, itemsets, segment).select(*segment, "key_item", "antecedent", "consequent")
    keyed = Stager(rules.sparkSession, "recommend")(keyed, "rules")

    def applies(antecedent, consequent, items):
        return (F.size(F.array_except(antecedent, items)) == 0) & ~F.array_contains(items, consequent)

    if keyed.count() <= BROADCAST_RULES:
        by_item = keyed.groupBy(*segment, "key_item").agg(F.collect_list(F.struct("antecedent", "consequent")).alias("found"))
        lookup = by_item.groupBy(*segment).agg(F.map_from_entries(F.collect_list(F.struct("key_item", "found"))).alias("lookup"))
        near = F.flatten(F.filter(F.transform("items", lambda i: F.try_element_at("lookup", i)), lambda r: r.isNotNull()))
        fitting = F.filter(near, lambda r: applies(r["antecedent"], r["consequent"], F.col("items")))
        prediction = F.sort_array(F.array_distinct(F.transform(fitting, lambda r: r["consequent"])))
        return basket_rows.join(F.broadcast(lookup), segment, "left").select(
            *segment, "order_id", "items", F.coalesce(prediction, F.array().cast("array<string>")).alias("prediction")
        )
    probes = basket_rows.select(*segment, "order_id", "items", F.explode_outer("items").alias("key_item"))
    hits = probes.join(keyed, [*segment, "key_item"], "left")
    fits = F.col("consequent").isNotNull() & applies("antecedent", F.col("consequent"), F.col("items"))
    return hits.groupBy(*segment, "order_id").agg(
        F.first("items").alias("items"),
        F.sort_array(F.collect_set(F.when(fits, F.col("consequent")))).alias("prediction"),
    )


def category_pairs(strong: DataFrame, catalog: DataFrame) -> DataFrame:
    """Published weekday rules rolled up to pairs of current catalog categories.

    Every (antecedent item, consequent) pair of a strong rule counts once per
    weekday; both products take their current category, NULL when a product
    is not in the catalog. The catalog is joined twice on product id; it is
    one row per product, and adaptive execution broadcasts it when small.
    """
    pairs = (
        strong.select(
            "campaign_day",
            F.explode("antecedent").alias("product_x_id"),
            F.col("consequent").alias("product_y_id"),
            "confidence",
            "lift",
        )
        .groupBy("campaign_day", "product_x_id", "product_y_id")
        .agg(F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))
    )
    x_dim = catalog.select(F.col("product_id").alias("product_x_id"), F.col("category").alias("antecedent_category"))
    y_dim = catalog.select(F.col("product_id").alias("product_y_id"), F.col("category").alias("consequent_category"))
    labelled = pairs.join(x_dim, "product_x_id", "left").join(y_dim, "product_y_id", "left")
    return labelled.groupBy("campaign_day", "antecedent_category", "consequent_category").agg(
        F.count(F.lit(1)).alias("product_pairs"),
        F.count_distinct("product_y_id").alias("consequents"),
        F.max("confidence").alias("max_confidence"),
        F.max("lift").alias("max_lift"),
    )


def follow_up_purchases(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Ordered pairs of products that customers buy on different days, one after the other.

    ``lines`` are clean sales lines; those without a date, product or customer are left out. A
    customer counts once for a pair, if any purchase of ``next_product`` is dated after any of
    ``first_product``. Pairs of fewer than ``least_percent`` of all customers are dropped, so
    only products with that many buyers are paired, of which a customer has few.
    """
    stage = Stager(lines.sparkSession, "follow-up")
    known = lines.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    bought = stage(
        known.groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")),
        "bought",
    )
    everyone = F.lit(bought.select("customer_id").distinct().count())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(100 * F.col("buyers") >= least_percent * everyone)
    often = stage(bought.join(buyers, "product_id"), "often")
    earlier = often.select("customer_id", F.col("product_id").alias("first_product"), "first_day", F.col("buyers").alias("first_buyers"))
    later = often.select("customer_id", F.col("product_id").alias("next_product"), "last_day", F.col("buyers").alias("next_buyers"))
    return (
        earlier.join(later, "customer_id")
        .where((F.col("first_product") != F.col("next_product")) & (F.col("first_day") < F.col("last_day")))
        .groupBy("first_product", "next_product", "first_buyers", "next_buyers")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(100 * F.col("customers") >= least_percent * everyone)
        .withColumn("support", F.col("customers") / everyone)
        .withColumn("confidence", F.col("customers") / F.col("first_buyers"))
        .withColumn("lift", F.col("confidence") / (F.col("next_buyers") / everyone))
        .select("first_product", "next_product", "customers", "support", "confidence", "lift")
    )


def recommendation_hits(recommended: DataFrame, clean: DataFrame, orders: DataFrame) -> DataFrame:
    """How often the products predicted for a basket are bought in a later order of its customer.

    ``recommended`` are baskets with their ``prediction``, ``orders`` the totals of all orders.
    An order is later if its first date is after the last date of the basket's order. Baskets
    without a customer, a prediction or a later order are left out.

    Whether any later order holds a product shows in the newest order of that customer that
    does, so baskets meet one row per customer and product, never all orders of a customer.
    Only lines of products that are predicted at all are looked at. Predictions are stored
    before they are filtered, or each would be worked out several times.
    """
    stage = Stager(clean.sparkSession, "hits")
    recommended = stage(recommended.select("campaign_day", "order_id", "prediction"), "recommended").where(F.size("prediction") > 0)
    products = stored_lookup(recommended.select(F.explode("prediction").alias("product_id")).distinct(), "predicted")
    known = stage(orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "first_date", "last_date"), "orders")
    held = clean.select("order_id", "product_id").join(products, "product_id", "left_semi")
    newest = held.join(known, "order_id").groupBy("customer_id", "product_id").agg(F.max("first_date").alias("newest"))
    last_order = known.groupBy("customer_id").agg(F.max("first_date").alias("last_order"))
    followed = (
        recommended.join(known, "order_id")
        .join(last_order, "customer_id")
        .where(F.col("last_order") > F.col("last_date"))
    )
    predicted = followed.select("campaign_day", "customer_id", "last_date", F.posexplode("prediction").alias("place", "product_id"))
    return (
        predicted.join(newest, ["customer_id", "product_id"], "left")
        .groupBy("campaign_day")
        .agg(
            F.count_if(F.col("place") == 0).alias("baskets"),
            F.count(F.lit(1)).alias("predictions"),
            F.count_if(F.col("newest") > F.col("last_date")).alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("predictions"))
    )


def discontinuation_impact(clean: DataFrame, low: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each slow seller of the catalog brings along: its orders, their other revenue, its regular buyers.

    ``other_revenue`` is what the orders with the product earn with everything else. It is the
    orders' revenue less the product's own, added up as exact decimals so that nothing remains
    where there is nothing else. Lines without a price earn nothing. ``repeat_customers`` bought
    the product on two days or more.
    """
    stage = Stager(clean.sparkSession, "discontinuation")
    listed = stage(low.join(catalog.select("product_id"), "product_id", "left_semi"), "listed")
    revenue = line_revenue().try_cast("decimal(28,8)")
    nothing = F.lit(0).cast("decimal(38,8)")
    # A slow seller has few lines, so all that follows is small next to the table.
    own = stage(
        clean.join(listed, "product_id", "left_semi").select("product_id", "order_id", "customer_id", "order_date", revenue.alias("revenue")),
        "own",
    )
    per_order = own.groupBy("product_id", "order_id").agg(F.coalesce(F.sum("revenue"), nothing).alias("own"))
    totals = (
        clean.join(own.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.coalesce(F.sum(revenue), nothing).alias("total"))
    )
    orders = per_order.join(totals, "order_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("total") - F.col("own")).cast("double").alias("other_revenue")
    )
    buyers = (
        own.where(F.col("customer_id").isNotNull())
        .groupBy("product_id", "customer_id")
        .agg((F.min("order_date") < F.max("order_date")).alias("again"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("repeat_customers"))
    )
    none = F.lit(0).cast("bigint")
    return (
        listed.join(orders, "product_id")
        .join(buyers, "product_id", "left")
        .select(
            "product_id",
            "quantity",
            "orders",
            "other_revenue",
            F.coalesce("customers", none).alias("customers"),
            F.coalesce("repeat_customers", none).alias("repeat_customers"),
        )
    )
