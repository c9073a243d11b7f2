"""Frequent itemsets and association rules, mined for every segment at once.

A segment is any set of columns (the weekday, a month, or none). Baskets of
all segments are mined together, one itemset length per step, after the
pruning principle of Agrawal and Srikant (VLDB 1994): an itemset can only be
frequent if its prefix is.

How a step works, and why it scales:

1. Items below the support of their segment are removed from every basket
   (an array intersection with the segment's frequent items, which are
   counted first and broadcast only when few); identical reduced baskets are
   then counted once with a weight. A hot item that sits in a third of all
   baskets adds one array element per basket, and the grouping that
   collapses duplicates aggregates map-side first.
2. Each row holds ``(segment, prefix, rest, weight)``: a frequent itemset found
   in a group of equal baskets and the larger items of those baskets that
   could extend it. A step extends each prefix by one item of ``rest``
   (``posexplode`` + ``slice``), sums weights by segment and itemset (partial
   aggregation before the shuffle), and keeps the frequent ones.
3. Rows whose new prefix is frequent go on to the next step. The frequent
   set is joined by a broadcast only when a count shows it is small; beyond
   that Spark shuffles both sides, with adaptive skew handling.
4. Baskets and every step's rows are written as Parquet under the shared
   checkpoint folder and read back: each is computed by one job, the plan
   stays short, and a lost executor only repeats the current step.

Rules ``X -> y`` come from joining the frequent itemsets with themselves on
``S - {y}`` and on ``{y}``; their metrics are computed in doubles in the same
order as the definitions below, so that boundary values compare as expected.

    frequent      f(S) >= ceil(min_support * N)
    confidence    f(S) / f(X)
    lift          confidence / (f({y}) / N)
    support       f(S) / N
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import weekday
from basketry.sources.storage import Stager

# Mining defaults: itemsets in at least 1% of a segment's baskets, rules with
# a confidence of at least 0.3.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3

# Segment column standing for "all baskets" when no segment is given.
ALL_BASKETS = "_all_baskets"

# Frequent sets with at most this many rows are broadcast to the joins that
# filter baskets by them; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def baskets(
    lines: DataFrame,
    segments: dict[str, Column],
    basket_col: str = "order_id",
    item_col: str = "product_id",
) -> DataFrame:
    """One row per segment and basket with the ascending distinct non-NULL items.

    ``segments`` maps output column names to expressions over ``lines``; rows
    where any of them is NULL are left out. A basket whose items are all NULL
    gives an empty list and still counts as a basket.

    Lines are shuffled as they are and gathered afterwards: gathering them before the shuffle as
    well would sort all lines of a task, which spills on large tables and saves little.
    """
    keyed = lines.select(*[e.alias(n) for n, e in segments.items()], F.col(basket_col), F.col(item_col).alias("_item"))
    for name in segments:
        keyed = keyed.where(F.col(name).isNotNull())
    return keyed.repartition(*segments, basket_col).groupBy(*segments, basket_col).agg(F.sort_array(F.collect_set("_item")).alias("items"))


def baskets_as_of(lines: DataFrame, segments: dict[str, Column], dates: dict[str, str]) -> DataFrame:
    """The baskets of :func:`baskets` as they stood at several batch dates, gathered in one pass.

    ``dates`` maps names to batch dates. Each name's baskets hold the lines that had arrived by its
    date (``ingestion_date``, compared as text) and carry the name in the column ``as_of``.
    """
    keyed = lines.select(*[e.alias(n) for n, e in segments.items()], "order_id", "product_id", "ingestion_date")
    keyed = keyed.where(F.col("ingestion_date") <= max(dates.values()))
    for name in segments:
        keyed = keyed.where(F.col(name).isNotNull())
    stood = []
    for name, date in dates.items():
        arrived = F.col("ingestion_date") <= date
        items = F.sort_array(F.collect_set(F.when(arrived, F.col("product_id"))))
        stood.append(F.struct(F.lit(name).alias("as_of"), F.max(arrived).alias("found"), items.alias("items")))
    gathered = keyed.repartition(*segments, "order_id").groupBy(*segments, "order_id").agg(F.array(*stood).alias("stood"))
    return gathered.select(*segments, "order_id", F.inline("stood")).where("found").drop("found")


def weekday_baskets(clean: DataFrame) -> DataFrame:
    """Baskets per weekday (1 Sunday to 7 Saturday) and order over dated clean lines."""
    return baskets(clean, {"campaign_day": weekday("order_date")})


def month_baskets(clean: DataFrame) -> DataFrame:
    """Baskets per calendar month (``yyyy-MM``) and order over dated clean lines."""
    return baskets(clean, {"month": F.date_format("order_date", "yyyy-MM")}).where(F.col("month").isNotNull())


def order_baskets(clean: DataFrame) -> DataFrame:
    """Baskets per order over all clean lines, whatever their date."""
    lines = clean.select("order_id", "product_id").repartition("order_id")
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))


def basket_counts(basket_rows: DataFrame, segment: list[str], min_support: float = MIN_SUPPORT) -> DataFrame:
    """Baskets ``N`` per segment, the count an itemset needs, and non-empty baskets."""
    counted = basket_rows.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.count_if(F.size("items") > 0).alias("nonempty"),
    )
    need = F.ceil(F.lit(float(min_support)) * F.col("baskets").cast("double")).cast("bigint")
    return counted.select(*segment, "baskets", need.alias("min_count"), "nonempty")


def basket_size_distribution(basket_rows: DataFrame, segment: list[str]) -> DataFrame:
    """Number of baskets of each size (distinct items, 0 for empty) per segment."""
    return basket_rows.groupBy(*segment, F.size("items").alias("items")).agg(F.count(F.lit(1)).alias("baskets"))


def _join_small(big: DataFrame, small: DataFrame, on: list[str], how: str, small_rows: int) -> DataFrame:
    """Join, broadcasting ``small`` only when its counted size allows it."""
    side = F.broadcast(small) if small_rows <= BROADCAST_ROWS else small
    return big.join(side, on, how)


def frequent_itemsets(
    basket_rows: DataFrame,
    segment: list[str],
    min_support: float = MIN_SUPPORT,
    max_len: int | None = None,
    basket_key: str = "order_id",
) -> DataFrame:
    """All itemsets in at least ``ceil(min_support * N)`` of their segment's baskets.

    ``basket_rows`` holds ``(*segment, basket_key, items)``, one row per basket.
    Returns ``(*segment, items, freq)`` with ``items`` ascending.
    """
    return mine_itemsets(basket_rows, segment, min_support, max_len, basket_key)[1]


def mine_itemsets(
    basket_rows: DataFrame,
    segment: list[str],
    min_support: float = MIN_SUPPORT,
    max_len: int | None = None,
    basket_key: str = "order_id",
    stage_baskets: bool = True,
    min_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Basket counts per segment and all frequent itemsets, as staged tables.

    Returns ``(counts, itemsets)``: ``counts`` holds ``(*segment, baskets,
    min_count)`` and ``itemsets`` holds ``(*segment, items, freq)``. Every
    level is staged, as rule queries read the itemsets several times.
    ``stage_baskets=False`` skips staging the baskets when the caller already
    reads them from a stored table. ``min_counts(*segment, min_count)`` states
    the counts themselves instead of a support; segments that it lacks are left out.
    """
    if not segment:
        whole = basket_rows.withColumn(ALL_BASKETS, F.lit(0))
        counts, found = mine_itemsets(whole, [ALL_BASKETS], min_support, max_len, basket_key, stage_baskets)
        return counts.drop(ALL_BASKETS), found.drop(ALL_BASKETS)
    stage = Stager(basket_rows.sparkSession, "itemsets")
    basket_rows = basket_rows.select(*segment, basket_key, "items")
    if stage_baskets:
        basket_rows = stage(basket_rows, "baskets")
    # One pass over the baskets counts both the baskets of each segment and
    # the baskets holding each item: every basket has exactly one "start"
    # row -- its first item, or the NULL row of an empty basket.
    exploded = basket_rows.select(*segment, F.posexplode_outer("items").alias("pos", "item"))
    per_item = stage(
        exploded.groupBy(*segment, "item").agg(
            F.count(F.lit(1)).alias("freq"),
            F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("starts"),
        ),
        "item-counts",
    )
    need = F.ceil(F.lit(float(min_support)) * F.col("baskets").cast("double")).cast("bigint")
    counts = stage(
        per_item.groupBy(*segment)
        .agg(F.sum("starts").cast("bigint").alias("baskets"))
        .select(*segment, "baskets", need.alias("min_count")),
        "counts",
    )
    if min_counts is not None:
        counts = counts.drop("min_count").join(F.broadcast(min_counts), segment)
    n_segments = counts.count()
    singles = _join_small(per_item.where(F.col("item").isNotNull()), counts, segment, "inner", n_segments)
    singles = stage(singles.where(F.col("freq") >= F.col("min_count")).select(*segment, "item", "freq"), "level-1")
    n_singles = singles.count()
    levels = [singles.select(*segment, F.array("item").alias("items"), "freq")]
    if max_len == 1 or n_singles == 0:
        return counts, levels[0]

    # Reduce baskets to their frequent items and weigh equal baskets once.
    if n_singles <= BROADCAST_ROWS:
        # Few frequent items: hand each segment's list to every basket through
        # a broadcast join on the segment and intersect in place -- no explode,
        # no regrouping by basket.
        frequent = singles.groupBy(*segment).agg(F.collect_list("item").alias("frequent"))
        reduced = basket_rows.where(F.size("items") >= 2).join(F.broadcast(frequent), segment).select(
            *segment, F.sort_array(F.array_intersect("items", "frequent")).alias("items")
        )
    else:
        kept = basket_rows.select(*segment, basket_key, F.explode("items").alias("item")).join(
            singles.select(*segment, "item"), [*segment, "item"], "left_semi"
        )
        reduced = kept.groupBy(*segment, basket_key).agg(F.sort_array(F.collect_list("item")).alias("items"))
    # Short baskets are dropped once stored: a filter before that would reduce every basket twice.
    weighted = reduced.groupBy(*segment, "items").agg(F.count(F.lit(1)).alias("w"))
    weighted = stage(weighted, "weighted-baskets").where(F.size("items") >= 2)

    # Level-1 rows: each item of a reduced basket with the larger items after it.
    first = weighted.select(*segment, F.posexplode("items").alias("pos", "item"), "items", "w")
    rows = first.select(
        *segment,
        F.array("item").alias("prefix"),
        F.slice("items", F.col("pos") + 2, F.size("items")).alias("rest"),
        "w",
    ).where(F.size("rest") > 0)

    length = 1
    while max_len is None or length < max_len:
        length += 1
        step = rows.select(*segment, "prefix", F.posexplode("rest").alias("pos", "item"), "rest", "w")
        extended = step.select(
            *segment,
            F.concat("prefix", F.array("item")).alias("prefix"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
            "w",
        )
        found = extended.groupBy(*segment, F.col("prefix").alias("items")).agg(
            F.sum("w").cast("bigint").alias("freq")
        )
        found = _join_small(found, counts, segment, "inner", n_segments)
        found = stage(found.where(F.col("freq") >= F.col("min_count")).select(*segment, "items", "freq"), f"level-{length}")
        n_found = found.count()
        if n_found == 0:
            break
        levels.append(found)
        rows = stage(
            _join_small(
                extended.where(F.size("rest") > 0),
                found.select(*segment, F.col("items").alias("prefix")),
                [*segment, "prefix"],
                "left_semi",
                n_found,
            ),
            f"rows-{length}",
        )

    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return counts, result


def count_itemsets(basket_rows: DataFrame, itemsets: DataFrame, segment: list[str]) -> DataFrame:
    """In how many of their segment's baskets the given itemsets lie: ``(*segment, items, freq)``.

    Baskets are cut down to the items of any given set and equal ones counted
    once. A set is looked up by its last item, so a basket meets each set once.
    """
    singles = itemsets.select(*segment, F.explode("items").alias("item")).distinct()
    wanted = singles.groupBy(*segment).agg(F.collect_list("item").alias("wanted"))
    filled = basket_rows.where(F.size("items") > 0)
    # Spark cannot foresee how short the lists are, and would shuffle all baskets by segment to meet them.
    listed = _join_small(filled, wanted, segment, "inner", singles.count())
    reduced = listed.select(*segment, F.array_intersect("items", "wanted").alias("basket"))
    weighted = reduced.groupBy(*segment, "basket").agg(F.count(F.lit(1)).alias("w"))
    sets = itemsets.select(*segment, "items", F.element_at("items", -1).alias("item"))
    met = weighted.select(*segment, "basket", "w", F.explode("basket").alias("item")).join(sets, [*segment, "item"])
    inside = met.where(F.size(F.array_except("items", "basket")) == 0)
    return inside.groupBy(*segment, "items").agg(F.sum("w").cast("bigint").alias("freq"))


def association_rules(
    itemsets: DataFrame,
    counts: DataFrame,
    segment: list[str],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Single-consequent rules of frequent itemsets with whole antecedents.

    Returns ``(*segment, antecedent, consequent, confidence, lift, support)``
    for every frequent ``S`` of two or more items and ``y`` in ``S`` whose
    confidence is at least ``min_confidence``.
    """
    if not segment:
        whole_rules = association_rules(
            itemsets.withColumn(ALL_BASKETS, F.lit(0)), counts.withColumn(ALL_BASKETS, F.lit(0)), [ALL_BASKETS], min_confidence
        )
        return whole_rules.drop(ALL_BASKETS)
    sets = itemsets.select(*segment, "items", "freq")
    whole = sets.where(F.size("items") >= 2).select(
        *segment, "items", "freq", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = sets.select(*segment, F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    cons = sets.where(F.size("items") == 1).select(
        *segment, F.col("items")[0].alias("consequent"), F.col("freq").alias("cons_freq")
    )
    n = counts.select(*segment, F.col("baskets").cast("double").alias("n"))
    joined = whole.join(ante, [*segment, "antecedent"]).join(cons, [*segment, "consequent"]).join(n, segment)
    confidence = F.col("freq").cast("double") / F.col("ante_freq").cast("double")
    lift = F.col("confidence") / (F.col("cons_freq").cast("double") / F.col("n"))
    support = F.col("freq").cast("double") / F.col("n")
    rules = joined.withColumn("confidence", confidence).where(F.col("confidence") >= F.lit(float(min_confidence)))
    return rules.select(
        *segment,
        "antecedent",
        "consequent",
        "confidence",
        lift.alias("lift"),
        support.alias("support"),
    )


def strong_rules(rules: DataFrame, min_lift: float = 1.2, min_confidence: float = 0.4) -> DataFrame:
    """Rules above both limits, strictly."""
    return rules.where((F.col("lift") > F.lit(float(min_lift))) & (F.col("confidence") > F.lit(float(min_confidence))))


def mine_rules(
    basket_rows: DataFrame,
    segment: list[str],
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    stage_baskets: bool = True,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts, frequent itemsets and rules of baskets, for every segment at once."""
    counts, itemsets = mine_itemsets(basket_rows, segment, min_support, stage_baskets=stage_baskets)
    rules = association_rules(itemsets, counts, segment, min_confidence)
    return counts, itemsets, rules


def mine_rules_fpgrowth(
    basket_rows: DataFrame,
    segment: list[str],
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same counts, itemsets and rules, mined with MLlib's FP-growth.

    Meant for long, dense baskets, where the level-wise miner's prefix rows
    multiply. MLlib fits one model per DataFrame, so this fits one per
    segment value (the segment values are few: weekdays or months) and unions
    the results; each fit is itself distributed. Itemsets and rules are
    restated with ascending items and the same metric formulas.
    """
    from pyspark.ml.fpm import FPGrowth

    stage = Stager(basket_rows.sparkSession, "fpgrowth")
    basket_rows = stage(basket_rows.select(*segment, "items"), "baskets")
    counts = stage(basket_counts(basket_rows, segment, min_support).select(*segment, "baskets", "min_count"), "counts")
    itemsets = None
    for key in counts.select(*segment).collect():
        cond = F.lit(True)
        for name in segment:
            cond = cond & (F.col(name) == F.lit(key[name]))
        model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
            basket_rows.where(cond).select("items")
        )
        found = model.freqItemsets.select(
            *[F.lit(key[name]).cast(basket_rows.schema[name].dataType).alias(name) for name in segment],
            F.sort_array("items").alias("items"),
            F.col("freq").cast("bigint").alias("freq"),
        )
        itemsets = found if itemsets is None else itemsets.unionByName(found)
    if itemsets is None:
        empty = basket_rows.select(*segment, F.col("items"), F.lit(0).cast("bigint").alias("freq")).limit(0)
        itemsets = empty
    # MLlib's threshold is ceil(min_support * N) as well; keep exactly the defined one.
    itemsets = stage(
        itemsets.join(counts, segment).where(F.col("freq") >= F.col("min_count")).select(*segment, "items", "freq"),
        "itemsets",
    )
    return counts, itemsets, association_rules(itemsets, counts, segment, min_confidence)


# Mining methods by name: level-wise by default, FP-growth for long, dense baskets.
METHODS = {"levelwise": mine_rules, "fpgrowth": mine_rules_fpgrowth}
