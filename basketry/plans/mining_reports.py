"""Basket, itemset and rule jobs over the clean lines of a feed folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import batch_date, weekday
from basketry.operators import mining, sales, sequences, significance
from basketry.operators.itemset_upkeep import ItemsetState
from basketry.plans.common import SQL_BATCH_DATE, SQL_CLEAN, feeds
from basketry.sources.storage import workspace_for

WEEKDAY = ["campaign_day"]
MONTH = ["month"]


def _clean(spark: SparkSession, tables_dir: str, up_to_batch: str | None = None) -> DataFrame:
    feed = feeds(tables_dir).sales(spark)
    if up_to_batch is not None:
        feed = feed.where(batch_date("source_file") <= F.lit(up_to_batch))
    return sales.clean_lines(feed)


def weekday_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of distinct products per weekday and order."""
    return mining.weekday_baskets(_clean(spark, tables_dir))


def baskets_per_weekday(spark: SparkSession, tables_dir: str, min_support: float = mining.MIN_SUPPORT) -> DataFrame:
    """Baskets per weekday, the basket count an itemset needs, and non-empty baskets."""
    return mining.basket_counts(weekday_baskets(spark, tables_dir), WEEKDAY, min_support)


def basket_size_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many baskets of each size every weekday has."""
    return mining.basket_size_distribution(weekday_baskets(spark, tables_dir), WEEKDAY)


def weekday_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = mining.MIN_SUPPORT,
    min_confidence: float = mining.MIN_CONFIDENCE,
    up_to_batch: str | None = None,
    method: str = "levelwise",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Basket counts, frequent itemsets and mined rules of every weekday.

    ``method`` is ``"levelwise"`` or ``"fpgrowth"`` (see ``mining.METHODS``).
    """
    basket_rows = mining.weekday_baskets(_clean(spark, tables_dir, up_to_batch))
    return mining.METHODS[method](basket_rows, WEEKDAY, min_support, min_confidence)


def frequent_itemsets_by_weekday(
    spark: SparkSession, tables_dir: str, min_support: float = mining.MIN_SUPPORT
) -> DataFrame:
    """Every itemset in at least ``min_support`` of its weekday's baskets, with its count."""
    basket_rows = weekday_baskets(spark, tables_dir)
    return mining.frequent_itemsets(basket_rows, WEEKDAY, min_support)


def association_rules_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All single-consequent rules mined per weekday, with whole antecedents."""
    return weekday_rules(spark, tables_dir)[2]


def strong_rules(
    spark: SparkSession, tables_dir: str, min_lift: float = 1.2, min_confidence: float = 0.4
) -> DataFrame:
    """Mined weekday rules above the lift and confidence limits, strictly."""
    return mining.strong_rules(weekday_rules(spark, tables_dir)[2], min_lift, min_confidence)


def frequent_itemsets_overall(
    spark: SparkSession, tables_dir: str, min_support: float = mining.MIN_SUPPORT
) -> DataFrame:
    """Itemsets frequent over all orders, whatever the date."""
    basket_rows = mining.order_baskets(_clean(spark, tables_dir))
    return mining.frequent_itemsets(basket_rows, [], min_support)


def association_rules_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules mined separately for each calendar month of order dates."""
    basket_rows = mining.month_baskets(_clean(spark, tables_dir))
    return mining.mine_rules(basket_rows, MONTH)[2]


def maintain_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = mining.MIN_SUPPORT) -> DataFrame:
    """Each weekday's frequent itemsets after every sales batch, kept up from batch to batch.

    Lines outside any batch folder come with the first batch.
    """
    work = workspace_for(spark, "itemset-upkeep")
    feed = feeds(tables_dir).sales(spark)
    found = feed.select(batch_date("source_file").alias("batch")).distinct().where("batch != ''")
    batches = sorted(row.batch for row in found.collect())
    if not batches:
        return spark.createDataFrame([], "batch_date string, campaign_day int, items array<string>, freq bigint")
    arrived = F.when(F.col("ingestion_date") == "", batches[0]).otherwise(F.col("ingestion_date"))
    lines = sales.clean_lines(feed).select(weekday("order_date").alias("segment"), "order_id", "product_id", arrived.alias("batch"))
    # One shuffle brings the lines of a basket together, whichever batches they came with.
    met = lines.where("segment is not null").repartition("segment", "order_id").groupBy("segment", "order_id", "batch")

    state = ItemsetState(spark, work.table("state"), min_support=min_support)
    state.take_in_several(batches, met.agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    after = [
        state.itemsets(batch).select(F.lit(batch).alias("batch_date"), F.col("segment").alias("campaign_day"), "items", "freq")
        for batch in batches
    ]
    return reduce(DataFrame.unionByName, after)


def purchase_sequences(spark: SparkSession, tables_dir: str, min_support: float = sequences.MIN_SUPPORT) -> DataFrame:
    """The sequences of purchases that at least ``min_support`` of all customers make."""
    return sequences.purchase_sequences(_clean(spark, tables_dir), min_support)


def significant_cross_sell_rules(
    spark: SparkSession, tables_dir: str, max_false_share: float = significance.MAX_FALSE_SHARE
) -> DataFrame:
    """The weekday rules that chance does not explain, with at most ``max_false_share`` false ones among them."""
    counts, itemsets, rules = weekday_rules(spark, tables_dir)
    return significance.significant_rules(rules, itemsets, counts, WEEKDAY, max_false_share)


# DuckDB statements stating the same results. Itemsets are listed by growing
# each basket's subsets of frequent single items, then counted.


def itemsets_sql(
    segment_expr: str | None, where: str = "", min_support: float = 0.01, tag: str = "", with_clean: bool = True
) -> str:
    """Common table expressions ``b``, ``n``, ``f1`` and ``fi`` for one segmentation.

    ``tag`` is appended to every name so two segmentations can share a statement.
    """
    seg = f"{segment_expr} AS seg" if segment_expr else "0 AS seg"
    dated = "order_date IS NOT NULL" if segment_expr else "TRUE"
    t = tag
    head = f"{SQL_CLEAN}," if with_clean else ""
    return f"""
{head}
b{t} AS (
    SELECT {seg}, order_id, list_sort(list_distinct(list(product_id))) AS items
    FROM clean WHERE {dated} {where} GROUP BY ALL
),
n{t} AS (
    SELECT seg, count(*) AS baskets,
           CAST(ceil(CAST({min_support} AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT) AS min_count,
           count(*) FILTER (WHERE len(items) > 0) AS nonempty
    FROM b{t} GROUP BY seg
),
bi{t} AS (SELECT seg, order_id, unnest(items) AS item FROM b{t}),
f1{t} AS (
    SELECT x.seg, x.item, count(*) AS freq FROM bi{t} x JOIN n{t} ON x.seg = n{t}.seg
    GROUP BY x.seg, x.item, n{t}.min_count HAVING count(*) >= n{t}.min_count
),
r{t} AS (SELECT x.seg, x.order_id, x.item FROM bi{t} x JOIN f1{t} ON x.seg = f1{t}.seg AND x.item = f1{t}.item),
sub{t}(seg, order_id, items, last) AS (
    SELECT seg, order_id, [item], item FROM r{t}
    UNION ALL
    SELECT s.seg, s.order_id, list_append(s.items, r{t}.item), r{t}.item
    FROM sub{t} s JOIN r{t} ON r{t}.seg = s.seg AND r{t}.order_id = s.order_id AND r{t}.item > s.last
),
fi{t} AS (
    SELECT x.seg, x.items, count(*) AS freq FROM sub{t} x JOIN n{t} ON x.seg = n{t}.seg
    GROUP BY x.seg, x.items, n{t}.min_count HAVING count(*) >= n{t}.min_count
)"""


def rules_sql(
    segment_expr: str | None, where: str = "", min_confidence: float = 0.3, tag: str = "", with_clean: bool = True
) -> str:
    """Adds ``rules(seg, antecedent, consequent, confidence, lift, support)``."""
    t = tag
    return f"""{itemsets_sql(segment_expr, where, tag=t, with_clean=with_clean)},
whole{t} AS (
    SELECT seg, items, freq, unnest(items) AS consequent FROM fi{t} WHERE len(items) >= 2
),
metrics{t} AS (
    SELECT w.seg, list_filter(w.items, lambda x: x <> w.consequent) AS antecedent, w.consequent,
           CAST(w.freq AS DOUBLE) / CAST(x.freq AS DOUBLE) AS confidence,
           CAST(y.freq AS DOUBLE) AS yfreq, CAST(nn.baskets AS DOUBLE) AS nb, CAST(w.freq AS DOUBLE) AS sfreq
    FROM whole{t} w
    JOIN fi{t} x ON x.seg = w.seg AND x.items = list_filter(w.items, lambda v: v <> w.consequent)
    JOIN f1{t} y ON y.seg = w.seg AND y.item = w.consequent
    JOIN n{t} nn ON nn.seg = w.seg
),
rules{t} AS (
    SELECT seg, antecedent, consequent, confidence,
           confidence / (yfreq / nb) AS lift, sfreq / nb AS support
    FROM metrics{t} WHERE confidence >= CAST({min_confidence} AS DOUBLE)
)"""


def published_sql(where: str = "") -> str:
    """Adds ``published``: cross-sell rows of weekday rules, named after the rarest item."""
    return f"""{rules_sql(SQL_WEEKDAY, where)},
strong AS (SELECT * FROM rules WHERE lift > CAST(1.2 AS DOUBLE) AND confidence > CAST(0.4 AS DOUBLE)),
named AS (
    SELECT s.seg, s.antecedent, s.consequent,
           arg_min(f1.item, struct_pack(f := f1.freq, i := f1.item)) AS product_x_id
    FROM strong s, unnest(s.antecedent) AS a(item)
    JOIN f1 ON f1.seg = s.seg AND f1.item = a.item
    GROUP BY s.seg, s.antecedent, s.consequent
),
published AS (
    SELECT s.seg AS campaign_day, nm.product_x_id, s.consequent AS product_y_id,
           'CROSS_SELL' AS action_type, s.confidence, s.lift, s.support
    FROM strong s JOIN named nm
      ON nm.seg = s.seg AND nm.antecedent = s.antecedent AND nm.consequent = s.consequent
)"""


SQL_WEEKDAY = "CAST(dayofweek(order_date) + 1 AS INTEGER)"

WEEKDAY_BASKETS_SQL = f"""
WITH {SQL_CLEAN}
SELECT {SQL_WEEKDAY} AS campaign_day, order_id, list_sort(list_distinct(list(product_id))) AS items
FROM clean WHERE order_date IS NOT NULL GROUP BY ALL
"""

BASKETS_PER_WEEKDAY_SQL = f"""
WITH {itemsets_sql(SQL_WEEKDAY)}
SELECT seg AS campaign_day, baskets, min_count, nonempty FROM n
"""

BASKET_SIZE_BY_WEEKDAY_SQL = f"""
WITH {itemsets_sql(SQL_WEEKDAY)}
SELECT seg AS campaign_day, CAST(len(items) AS INTEGER) AS items, count(*) AS baskets FROM b GROUP BY 1, 2
"""

FREQUENT_ITEMSETS_BY_WEEKDAY_SQL = f"""
WITH RECURSIVE {itemsets_sql(SQL_WEEKDAY)}
SELECT seg AS campaign_day, items, freq FROM fi
"""

# Every batch date is a segment of its own that holds all lines up to it.
MAINTAIN_FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {SQL_CLEAN.replace("clean AS", "lines AS", 1)},
batches AS (SELECT DISTINCT {SQL_BATCH_DATE} AS batch_date FROM order_lines WHERE {SQL_BATCH_DATE} <> ''),
clean AS (SELECT * FROM lines JOIN batches ON ingestion_date <= batch_date),
{itemsets_sql(f"struct_pack(batch_date := batch_date, day := {SQL_WEEKDAY})", with_clean=False)}
SELECT seg.batch_date AS batch_date, seg.day AS campaign_day, items, freq FROM fi
"""

ASSOCIATION_RULES_BY_WEEKDAY_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY)}
SELECT seg AS campaign_day, antecedent, consequent, confidence, lift, support FROM rules
"""

STRONG_RULES_SQL = f"""
WITH RECURSIVE {rules_sql(SQL_WEEKDAY)}
SELECT seg AS campaign_day, antecedent, consequent, confidence, lift, support FROM rules
WHERE lift > CAST(1.2 AS DOUBLE) AND confidence > CAST(0.4 AS DOUBLE)
"""

FREQUENT_ITEMSETS_OVERALL_SQL = f"""
WITH RECURSIVE {itemsets_sql(None)}
SELECT items, freq FROM fi
"""

ASSOCIATION_RULES_BY_MONTH_SQL = f"""
WITH RECURSIVE {rules_sql("strftime(order_date, '%Y-%m')")}
SELECT seg AS month, antecedent, consequent, confidence, lift, support FROM rules
"""


def as_of_filter_sql(batch: str) -> str:
    """Extra basket condition keeping lines of batches up to ``batch``."""
    return f"AND ingestion_date <= '{batch}'"

