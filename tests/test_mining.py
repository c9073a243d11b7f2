"""The level-wise miner against brute-force enumeration and MLlib's FP-growth."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import campaigns, mining, sales
from basketry.plans.common import feeds

BASKETS = T.StructType(
    [
        T.StructField("seg", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def brute_force(baskets, min_support, min_confidence):
    """All frequent itemsets and rules by enumerating every subset of every basket."""
    by_seg = {}
    for seg, _, items in baskets:
        by_seg.setdefault(seg, []).append(sorted(set(items)))
    itemsets, rules = {}, {}
    for seg, rows in by_seg.items():
        n = len(rows)
        need = math.ceil(min_support * n)
        counts = Counter()
        for items in rows:
            for k in range(1, len(items) + 1):
                for sub in itertools.combinations(items, k):
                    counts[sub] += 1
        freq = {s: c for s, c in counts.items() if c >= need}
        for s, c in freq.items():
            itemsets[(seg, s)] = c
            if len(s) < 2:
                continue
            for y in s:
                x = tuple(i for i in s if i != y)
                conf = c / freq[x]
                if conf >= min_confidence:
                    rules[(seg, x, y)] = (conf, conf / (freq[(y,)] / n), c / n)
    return itemsets, rules


def random_baskets(rng, n_baskets, n_items, segments):
    rows = []
    for b in range(n_baskets):
        size = rng.choice([0, 1, 1, 2, 3, 3, 4, 5, 6])
        # a hot item on many baskets, like a carrier bag
        items = {f"P{rng.randint(1, n_items):02d}" for _ in range(size)}
        if rng.random() < 0.4:
            items.add("P00")
        rows.append((rng.choice(segments), f"O{b:05d}", sorted(items)))
    return rows


@pytest.mark.parametrize("seed,min_support", [(1, 0.05), (2, 0.02), (3, 0.1)])
def test_matches_brute_force(spark, seed, min_support):
    rng = random.Random(seed)
    rows = random_baskets(rng, 400, 12, [1, 2, 3])
    df = spark.createDataFrame(rows, BASKETS)
    counts, itemsets, rules = mining.mine_rules(df, ["seg"], min_support, 0.3)
    want_sets, want_rules = brute_force(rows, min_support, 0.3)
    got_sets = {(r.seg, tuple(r["items"])): r.freq for r in itemsets.collect()}
    assert got_sets == want_sets
    got_rules = {(r.seg, tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support) for r in rules.collect()}
    assert got_rules.keys() == want_rules.keys()
    for key, metrics in want_rules.items():
        assert got_rules[key] == metrics, "metrics are computed in the same order in doubles"
    n = {r.seg: r.baskets for r in counts.collect()}
    assert n == dict(Counter(r[0] for r in rows))


def test_subsets_of_frequent_itemsets_are_frequent(spark):
    rows = random_baskets(random.Random(7), 300, 8, [1])
    itemsets = mining.frequent_itemsets(spark.createDataFrame(rows, BASKETS), ["seg"], 0.03)
    freq = {tuple(r["items"]): r.freq for r in itemsets.collect()}
    for s, c in freq.items():
        for k in range(1, len(s)):
            for sub in itertools.combinations(s, k):
                assert freq[sub] >= c


def test_threshold_and_boundaries(spark):
    # Four baskets {X, Y}, one {X}, one {Z}: ceil(0.5 * 6) = 3 baskets are needed.
    rows = [(1, f"O{i}", ["X", "Y"]) for i in range(4)] + [(1, "O4", ["X"]), (1, "O5", ["Z"]), (1, "O6", [])]
    df = spark.createDataFrame(rows, BASKETS)
    counts, itemsets, rules = mining.mine_rules(df, ["seg"], 3 / 7 + 1e-9, 0.3)
    sets = {tuple(r["items"]): r.freq for r in itemsets.collect()}
    assert sets == {("X",): 5, ("Y",): 4, ("X", "Y"): 4}, "an itemset in exactly the needed count is frequent"
    assert counts.first().baskets == 7, "the empty basket counts"
    lifts = {(tuple(r.antecedent), r.consequent): r.lift for r in rules.collect()}
    # confidence 4/5 over f(Y)/N = 4/7 gives 1.4 in doubles; the 1.2 boundary is in the golden test
    assert lifts[(("X",), "Y")] == (4 / 5) / (4 / 7)


def test_ties_pick_smallest_rarest_item(spark):
    rows = [(1, f"O{i}", ["A", "B", "C"]) for i in range(5)] + [(1, "O9", ["A"])]
    df = spark.createDataFrame(rows, BASKETS).withColumnRenamed("seg", "campaign_day")
    _, itemsets, rules = mining.mine_rules(df, ["campaign_day"], 0.5, 0.3)
    strong = mining.strong_rules(rules, 0.0, 0.0)
    for partitions in (1, 3, 8):
        keyed = campaigns.key_items(strong.repartition(partitions), itemsets, ["campaign_day"])
        named = {(tuple(r.antecedent), r.consequent): r.key_item for r in keyed.collect()}
        assert named[(("B", "C"), "A")] == "B", "B and C are equally rare; B is the smaller id"
        assert named[(("A", "C"), "B")] == "C", "C is rarer than A"


def test_unsegmented_overall_itemsets(spark):
    rows = random_baskets(random.Random(11), 200, 6, [0])
    df = spark.createDataFrame(rows, BASKETS).drop("seg")
    got = {tuple(r["items"]): r.freq for r in mining.frequent_itemsets(df, [], 0.05).collect()}
    want, _ = brute_force([(0, o, i) for _, o, i in rows], 0.05, 0.3)
    assert got == {s: c for (_, s), c in want.items()}


def test_matches_mllib_fpgrowth(spark, data_root):
    from pyspark.ml.fpm import FPGrowth

    clean = sales.clean_lines(feeds(f"{data_root}/sf0.001").sales(spark))
    baskets = mining.weekday_baskets(clean)
    _, _, rules = mining.mine_rules(baskets, ["campaign_day"])
    ours = {(r.campaign_day, tuple(r.antecedent), r.consequent): r for r in rules.collect()}
    theirs = {}
    for day in range(1, 8):
        daily = baskets.where(F.col("campaign_day") == day)
        model = FPGrowth(itemsCol="items", minSupport=0.01, minConfidence=0.3).fit(daily)
        for r in model.associationRules.collect():
            theirs[(day, tuple(sorted(r.antecedent)), r.consequent[0])] = r
    assert ours.keys() == theirs.keys()
    for key, r in theirs.items():
        assert math.isclose(ours[key].confidence, r.confidence, rel_tol=1e-12)
        assert math.isclose(ours[key].lift, r.lift, rel_tol=1e-12)
        assert math.isclose(ours[key].support, r.support, rel_tol=1e-12)


def test_fpgrowth_method_gives_the_same_rules(spark):
    rows = random_baskets(random.Random(21), 500, 10, [1, 2])
    df = spark.createDataFrame(rows, BASKETS)
    _, sets_a, rules_a = mining.mine_rules(df, ["seg"], 0.04, 0.3)
    _, sets_b, rules_b = mining.mine_rules_fpgrowth(df, ["seg"], 0.04, 0.3)
    assert sorted(map(tuple, sets_a.collect())) == sorted(map(tuple, sets_b.collect()))
    assert sorted(map(tuple, rules_a.collect())) == sorted(map(tuple, rules_b.collect()))


def test_lift_just_above_the_limit_is_published(spark):
    # {X, Y} four times, {X}, {Z}: confidence 0.8 over f(Y)/N = 4/6 is 1.2000000000000002 in doubles.
    rows = [(1, f"O{i}", ["X", "Y"]) for i in range(4)] + [(1, "O4", ["X"]), (1, "O5", ["Z"])]
    df = spark.createDataFrame(rows, BASKETS)
    _, _, rules = mining.mine_rules(df, ["seg"], 0.5, 0.3)
    lift = {(tuple(r.antecedent), r.consequent): r.lift for r in rules.collect()}[(("X",), "Y")]
    assert lift == 0.8 / (4 / 6) and lift > 1.2
    assert mining.strong_rules(rules).where("consequent = 'Y'").count() == 1


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_results_ignore_partition_count(spark, data_root, partitions):
    from basketry.operators import catalog as cat

    tables = feeds(f"{data_root}/odd")
    lines = tables.sales(spark).repartition(partitions)
    products = tables.products(spark).repartition(partitions)
    clean = sales.clean_lines(lines)
    _, itemsets, rules = mining.mine_rules(mining.weekday_baskets(clean), ["campaign_day"])
    published = campaigns.publish_cross_sell(mining.strong_rules(rules), itemsets)
    current = cat.current_catalog(cat.raw_products(products))
    got = (
        sorted(map(tuple, published.collect())),
        sorted(map(tuple, current.collect()), key=repr),
    )
    if not hasattr(test_results_ignore_partition_count, "first"):
        test_results_ignore_partition_count.first = got
    assert got == test_results_ignore_partition_count.first
