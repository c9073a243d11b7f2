"""The hand-sized shop, from feeds to every table, against results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import campaigns, catalog, mining, sales
from basketry.plans import lake
from basketry.sources.feeds import PRODUCT_FEED_SCHEMA, SALES_FEED_SCHEMA, read_csv_feed
from tests import shop


def close(a, b):
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-12)


@pytest.fixture(scope="module")
def feeds(spark):
    return shop.product_feed(spark), shop.sales_feed(spark)


def test_current_catalog(feeds):
    products, _ = feeds
    rows = {r.product_id: r for r in catalog.current_catalog(catalog.raw_products(products)).collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "F", "G"]
    assert rows["B"].ingestion_date == "2026-01-01"
    assert rows["C"].category == "Preserves"


def test_clean_sales_keeps_repeats_and_undated(feeds):
    _, lines = feeds
    clean = sales.clean_lines(lines)
    assert clean.count() == 30
    assert clean.where(F.col("order_id") == "O04").count() == 2
    undated = clean.where(F.col("order_id") == "O19").collect()
    assert len(undated) == 1 and undated[0].order_date is None and undated[0].year is None


def test_low_sales(feeds):
    _, lines = feeds
    low = {r.product_id: r.quantity for r in sales.low_sales_products(sales.clean_lines(lines)).collect()}
    assert low == {"B": 8, "C": 2, "D": 199, "E": 2}


def published(lines):
    clean = sales.clean_lines(lines)
    _, itemsets, rules = mining.mine_rules(mining.weekday_baskets(clean), ["campaign_day"])
    return campaigns.publish_cross_sell(mining.strong_rules(rules), itemsets), rules


def test_cross_sell_rules(feeds):
    _, lines = feeds
    cross_sell, rules = published(lines)
    got = sorted(
        (r.campaign_day, r.product_x_id, r.product_y_id, r.action_type, r.confidence, r.lift, r.support)
        for r in cross_sell.collect()
    )
    assert all(r[0] == 2 for r in got), "no Sunday rule passes the strict lift limit"
    want = sorted((2, x, y, "CROSS_SELL", c, li, s) for _, x, y, c, li, s, _ in shop.MONDAY_RULES)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert all(close(a, b) for a, b in zip(g[4:], w[4:]))
    sunday = {(tuple(r.antecedent), r.consequent): r.lift for r in rules.where("campaign_day = 1").collect()}
    assert close(sunday[(("A",), "B")], 1.2)
    monday = {(tuple(r.antecedent), r.consequent): r.confidence for r in rules.where("campaign_day = 2").collect()}
    assert close(monday[(("A",), "C")], 0.4), "A -> C is mined at exactly 0.4 and not published"


def test_promotion_candidates(feeds):
    products, lines = feeds
    clean = sales.clean_lines(lines)
    cross_sell, _ = published(lines)
    current = catalog.current_catalog(catalog.raw_products(products))
    got = sorted(
        (r.product_x_id, r.product_y_id, r.target_category)
        for r in campaigns.promotion_candidates(cross_sell, sales.low_sales_products(clean), current).collect()
    )
    want = sorted((x, y, t) for _, x, y, _, _, _, t in shop.MONDAY_RULES if t is not None)
    assert got == want


def test_full_refresh_from_csv_twice(spark, scratch):
    products_dir, sales_dir = shop.write_csv_landing(scratch)
    products = read_csv_feed(spark, products_dir, PRODUCT_FEED_SCHEMA)
    lines = read_csv_feed(spark, sales_dir, SALES_FEED_SCHEMA)
    paths = lake.LakePaths(f"{scratch}/lake")
    first = sorted(map(tuple, lake.refresh_all(spark, products, lines, paths).collect()))
    tables = {
        "raw_sales": lake.read_raw_sales(spark, paths.raw_sales).count(),
        "clean_sales": lake.read_clean_sales(spark, paths.clean_sales).count(),
        "clean_products": lake.read_clean_products(spark, paths.clean_products).count(),
    }
    second = sorted(map(tuple, lake.refresh_all(spark, products, lines, paths).collect()))
    assert first == second and len(first) == 6
    assert tables == {"raw_sales": 33, "clean_sales": 30, "clean_products": 6}
    assert lake.read_raw_sales(spark, paths.raw_sales).count() == 33


def test_csv_with_reordered_columns_fails(spark, scratch):
    import os

    folder = os.path.join(scratch, "landing/products/ingestion_date=2026-01-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "products.csv"), "w") as fh:
        fh.write("product_name,product_id,category,usage_type\nCoffee,A,Food,breakfast\n")
    df = read_csv_feed(spark, os.path.join(scratch, "landing/products"), PRODUCT_FEED_SCHEMA)
    with pytest.raises(Exception):
        df.collect()


def test_csv_outside_batch_folders_is_read(spark, scratch):
    import os

    products_dir, _ = shop.write_csv_landing(scratch)
    os.makedirs(os.path.join(products_dir, "manual"))
    with open(os.path.join(products_dir, "manual", "products-fix.csv"), "w") as fh:
        fh.write("product_id,product_name,category,usage_type\nH,Honey,Food,breakfast\n")
    raw = catalog.raw_products(read_csv_feed(spark, products_dir, PRODUCT_FEED_SCHEMA))
    assert raw.where("product_id = 'H'").select("ingestion_date").first()[0] == ""
    assert raw.count() == 11


def test_command_line_full_refresh(spark, scratch, capsys):
    from basketry.plans import refresh

    products_dir, sales_dir = shop.write_csv_landing(scratch)
    refresh.main(["--products", products_dir, "--sales", sales_dir, "--lake", f"{scratch}/lake"])
    assert "promotion candidates: 6" in capsys.readouterr().out
    assert lake.read_promotions(spark, lake.LakePaths(f"{scratch}/lake").promotion_candidates).count() == 6
