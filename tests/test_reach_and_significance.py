"""Estimated customer reach within its error, and rule significance against plain counting."""

import datetime
import math
import random

import pytest

from basketry.operators import mining, reach, significance


def tail(baskets, one, other, both):
    ways = sum(math.comb(other, k) * math.comb(baskets - other, one - k) for k in range(both, min(one, other) + 1))
    return ways / math.comb(baskets, one)


def test_chances_match_exact_counting():
    draw = random.Random(1)
    for _ in range(400):
        baskets = draw.randrange(1, 300)
        one, other = draw.randrange(1, baskets + 1), draw.randrange(1, baskets + 1)
        both = draw.randrange(min(one, other) + 1)
        assert significance.chance_of_overlap(baskets, one, other, both) == pytest.approx(tail(baskets, one, other, both), rel=1e-9, abs=1e-12)
    assert significance.chance_of_overlap(10**8, 10**6, 10**6, 10**6) == 0.0
    assert 0.4 < significance.chance_of_overlap(10**8, 10**7, 10**7, 10**6) < 0.6


def test_false_shares_match_their_definition(spark):
    draw = random.Random(2)
    chances = [draw.choice([0.0, 0.01, draw.random() ** 4, draw.random()]) for _ in range(500)]
    found = significance.false_shares(spark.createDataFrame([(p,) for p in chances], "p_value double"), 900).collect()
    share = {p: 900 * p / sum(q <= p for q in chances) for p in chances}
    assert len(found) == len(share)
    for row in found:
        assert row.q_value == pytest.approx(min(1.0, *(s for p, s in share.items() if p >= row.p_value)))


@pytest.mark.parametrize("linked", [False, True])
def test_only_linked_products_give_rules(spark, linked):
    draw = random.Random(3)
    rows = []
    for n in range(800):
        items = {p for p in "ABCDEFGH" if draw.random() < 0.4}
        if linked and "A" in items:
            items.add("B")
        rows.append((1, f"O{n}", sorted(items)))
    baskets = spark.createDataFrame(rows, "campaign_day int, order_id string, items array<string>")
    counts, itemsets, rules = mining.mine_rules(baskets, ["campaign_day"], min_support=0.1)
    found = significance.significant_rules(rules, itemsets, counts, ["campaign_day"]).collect()
    assert rules.count() > 50
    if linked:
        assert ("A", "B") in {(*r.antecedent, r.consequent) for r in found}
    assert all(linked and "B" in (*r.antecedent, r.consequent) for r in found)


def test_reach_counts_returning_customers_once(spark, scratch):
    draw = random.Random(4)
    lines = []
    for batch in ("2025-04-01", "2025-06-01", ""):
        for _ in range(3000):
            day = datetime.date(2024 + draw.randrange(2), draw.randrange(1, 13), draw.randrange(1, 28))
            customer = draw.choice([None, f"C{draw.randrange(900)}"])
            lines.append((draw.choice("AAAAB"), customer, day, batch))
    lines += [("Z", None, datetime.date(2025, 1, 1), ""), (None, "C1", datetime.date(2025, 1, 1), ""), ("A", "C1", None, "")]
    columns = "product_id string, customer_id string, order_date date, ingestion_date string"
    for batch in ("2025-06-01", "", "2025-04-01", ""):
        reach.store_reach(spark.createDataFrame([r for r in lines if r[3] == batch], columns), scratch)
    got = {(r.month, r.product_id): r.est_customers for r in reach.product_reach(spark, scratch, 3).collect()}

    def month(day):
        return 12 * day.year + day.month - 1

    sold = {(month(day), product) for product, _, day, _ in lines if product and day}
    assert len(got) == len(sold)
    close = 0
    for until, product in sold:
        exact = len({c for p, c, d, _ in lines if p == product and c and d and until - 2 <= month(d) <= until})
        estimate = got[f"{until // 12:04d}-{until % 12 + 1:02d}", product]
        close += abs(estimate - exact) <= max(1, 0.1 * exact)
        assert estimate == 0 or exact
    assert close >= 0.95 * len(sold)
