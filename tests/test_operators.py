"""Operators checked against brute force, exact round trips and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F


from basketry.operators import catalog, graph, incremental, mining, sales
from basketry.plans import approx_reports, campaign_reports, lake, mining_reports, sales_reports
from basketry.sources.feeds import PRODUCT_FEED_SCHEMA, SALES_FEED_SCHEMA, with_source
from tests import shop


def test_rank_sorted_numbers_values_in_order(spark):
    values = [f"O{v:06d}" for v in random.Random(3).sample(range(10**6), 3000)]
    df = spark.createDataFrame([(v,) for v in values + values[:50]], "order_id string")
    got = {r.order_id: r["rank"] for r in incremental.rank_sorted(df, "order_id", partitions=7).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_padded_id_never_cuts_digits(spark):
    df = spark.createDataFrame([(7,), (123456,)], "n long")
    got = [r[0] for r in df.select(incremental.padded_id("O", F.col("n"), 4)).collect()]
    assert got == ["O0007", "O123456"]


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_exact_percentile_matches_numpy(spark, q):
    rng = random.Random(5)
    values = [float(rng.choice([1, 2, 2, 3, 5, 8, 13])) + rng.random() * (i % 3 == 0) for i in range(5001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = float(np.percentile(values, q * 100, method="linear"))
    assert sales.exact_percentile(df, "v", q) == pytest.approx(want, rel=1e-12)


def test_connected_components_match_union_find(spark):
    rng = random.Random(9)
    edges = [(d, f"P{rng.randint(0, 30):02d}", f"P{rng.randint(0, 30):02d}") for d in (1, 2) for _ in range(25)]
    df = spark.createDataFrame(edges, "campaign_day int, src string, dst string")
    got = {(r.campaign_day, r.vertex): (r.component, r.size) for r in graph.connected_components(df, ["campaign_day"]).collect()}
    want = {}
    for day in (1, 2):
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for d, a, b in edges:
            if d == day:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
        members = {}
        for v in list(parent):
            members.setdefault(find(v), []).append(v)
        for root, vs in members.items():
            for v in vs:
                want[(day, v)] = (min(vs), len(vs))
    assert got == want


def test_cross_sell_components_partition_products(spark, data_root):
    comps = campaign_reports.cross_sell_components(spark, f"{data_root}/sf0.01")
    strong = mining_reports.strong_rules(spark, f"{data_root}/sf0.01")
    products = strong.select("campaign_day", F.explode(F.array_union("antecedent", F.array("consequent"))).alias("p"))
    assert comps.count() == products.distinct().count()
    sizes = comps.groupBy("campaign_day", "component").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    assert sizes.where("n != size").count() == 0


def test_sampled_rules_with_every_basket_equal_exact_rules(spark, data_root):
    tables = f"{data_root}/sf0.001"
    sampled = approx_reports.approx_cross_sell_rules_sampled(spark, tables, fraction=1.0)
    exact = mining_reports.strong_rules(spark, tables)
    assert sorted(map(tuple, sampled.collect())) == sorted(map(tuple, exact.collect()))


def test_approx_distinct_customers_within_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = sales_reports.approx_distinct_customers_per_product(spark, tables)
    clean = sales.clean_lines(shop_or_feed(spark, tables))
    exact = clean.groupBy("product_id").agg(F.count_distinct("customer_id").alias("exact"))
    joined = est.join(exact, est["product_id"].eqNullSafe(exact["product_id"]), "full_outer").collect()
    assert all(r.est_customers is not None and r.exact is not None for r in joined), "NULL ids are one group"
    within = [abs(r.est_customers - r.exact) <= 0.1 * r.exact for r in joined]
    assert sum(within) >= 0.95 * len(joined)
    assert all(r.est_customers == 0 for r in joined if r.exact == 0)


def shop_or_feed(spark, tables):
    from basketry.plans.common import feeds

    return feeds(tables).sales(spark)


def test_approx_high_volume_low_revenue_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    value = sales.product_value(sales.clean_lines(shop_or_feed(spark, tables))).toPandas()
    n = len(value)
    band = 0.01 * n
    units = np.sort(value["units"].to_numpy())
    rpu = np.sort(value["revenue_per_unit"].to_numpy())
    lo, hi = int(np.ceil((n - 1) / 2 - band)), int(np.floor((n - 1) / 2 + band))
    widest = set(value[(value.units >= units[lo]) & (value.revenue_per_unit <= rpu[hi])].product_id)
    narrowest = set(value[(value.units >= units[hi]) & (value.revenue_per_unit <= rpu[lo])].product_id)
    got = {r.product_id for r in sales_reports.high_volume_low_revenue_approx(spark, tables).collect()}
    assert narrowest <= got <= widest


def test_empty_feeds_give_empty_typed_tables(spark, scratch):
    products = spark.createDataFrame([], with_source(PRODUCT_FEED_SCHEMA))
    lines = spark.createDataFrame([], with_source(SALES_FEED_SCHEMA))
    paths = lake.LakePaths(f"{scratch}/lake")
    out = lake.refresh_all(spark, products, lines, paths)
    assert out.count() == 0
    assert out.schema == lake.PROMOTION_SCHEMA
    assert lake.read_cross_sell(spark, paths.cross_sell_rules).count() == 0
    assert lake.read_low_sales(spark, paths.low_sales_products).count() == 0


def test_order_on_two_weekdays_makes_two_baskets_and_null_items_an_empty_one(spark):
    rows = [
        ("O1", "A", "Food", 1, 1.0, "2025-01-05", "C1", "x/ingestion_date=2026-01-01/a.csv"),
        ("O1", "B", "Food", 1, 1.0, "2025-01-06", "C1", "x/ingestion_date=2026-01-01/a.csv"),
        ("O2", None, "Food", 1, 1.0, " 2025-01-06 ", "C1", "x/ingestion_date=2026-01-01/a.csv"),
        ("O3", "A", "Food", 1, 1.0, "2025-02-30", "C1", "x/ingestion_date=2026-01-01/a.csv"),
        ("O4", "A", "Food", 1, 1.0, "06/01/2025", "C1", "x/ingestion_date=2026-01-01/a.csv"),
    ]
    clean = sales.clean_lines(spark.createDataFrame(rows, with_source(SALES_FEED_SCHEMA)))
    got = sorted((r.campaign_day, r.order_id, list(r["items"])) for r in mining.weekday_baskets(clean).collect())
    assert got == [(1, "O1", ["A"]), (2, "O1", ["B"]), (2, "O2", [])]
    counts = mining.basket_counts(mining.weekday_baskets(clean), ["campaign_day"]).where("campaign_day = 2").first()
    assert (counts.baskets, counts.nonempty) == (2, 1)
    assert clean.where(F.col("order_date").isNull()).count() == 2, "impossible and foreign dates are unknown"


def test_redelivered_batch_doubles_units_but_not_rules(spark):
    lines = shop.sales_feed(spark)
    again = lines.where(F.col("source_file").contains("2026-01-01")).withColumn(
        "source_file", F.lit("landing/sales/ingestion_date=2026-03-01/sales-resent.csv")
    )
    doubled = lines.unionByName(again)
    units = {r.product_id: r.quantity for r in sales.units_per_product(sales.clean_lines(doubled)).collect()}
    assert units["B"] == 8 + 3 and units["D"] == 2 * 199
    _, _, once = mining.mine_rules(mining.weekday_baskets(sales.clean_lines(lines)), ["campaign_day"])
    _, _, twice = mining.mine_rules(mining.weekday_baskets(sales.clean_lines(doubled)), ["campaign_day"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_duplicate_product_in_one_snapshot_keeps_the_same_row(spark):
    rows = [("P1", f"name {i}", "Food", "u", "landing/products/ingestion_date=2026-01-01/p.csv") for i in range(20)]
    raw = catalog.raw_products(spark.createDataFrame(rows, with_source(PRODUCT_FEED_SCHEMA)))
    kept = {tuple(catalog.current_catalog(raw.repartition(n)).first()) for n in (1, 3, 8)}
    assert kept == {("P1", "name 0", "Food", "u", "2026-01-01")}


def test_refresh_partitions_law(spark, scratch):
    raw = sales.raw_sales(shop.sales_feed(spark))
    path = f"{scratch}/clean_sales"
    lake.write_clean_sales(raw.where(F.col("ingestion_date") != "2026-02-01"), path)
    rebuilt = lake.refresh_partitions(spark, raw, "2026-02-01", path)
    assert rebuilt.count() == 11 + 1, "the Sunday lines and the undated line"
    full = sales.clean_sales(raw)
    stored = lake.read_clean_sales(spark, path)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_merging_the_same_batch_twice_changes_nothing(spark, scratch):
    raw = catalog.raw_products(shop.product_feed(spark))
    before = f"{scratch}/before"
    lake.write_clean_products(raw.where("ingestion_date < '2026-02-01'"), before)
    batch = raw.where("ingestion_date = '2026-02-01'")
    once = lake.merge_catalog(spark, before, batch, f"{scratch}/once")
    twice = lake.merge_catalog(spark, f"{scratch}/once", batch, f"{scratch}/twice")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 6


def test_default_batch_date_only_for_undated_files(spark, scratch):
    rows = [
        ("O1", "A", "Food", 1, 1.0, "2025-01-05", "C1", "landing/sales/ingestion_date=2026-01-01/a.csv"),
        ("O2", "A", "Food", 1, 1.0, "2025-01-05", "C1", "landing/sales/manual/adhoc.csv"),
    ]
    feed = spark.createDataFrame(rows, with_source(SALES_FEED_SCHEMA))
    lake.write_raw_sales(feed, f"{scratch}/raw", default_batch="2026-06-15")
    got = {r.order_id: r.ingestion_date for r in lake.read_raw_sales(spark, f"{scratch}/raw").collect()}
    assert got == {"O1": "2026-01-01", "O2": "2026-06-15"}


def test_plans_keep_python_out_of_the_hot_path(spark, data_root):
    df = campaign_reports.cross_sell_rules(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = sales_reports.units_per_product(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,quantity:int>" in plan
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)]" in plan


def test_basket_sample_keeps_whole_baskets_at_the_given_rate(spark):
    from basketry.plans.approx_reports import basket_sample

    df = spark.range(200_000).select((F.col("id") % 7 + 1).alias("day"), F.format_string("O%08d", "id").alias("order_id"))
    kept = df.where(basket_sample(F.col("day"), F.col("order_id"), 0.1, 17)).count()
    assert abs(kept - 20_000) < 4 * (200_000 * 0.1 * 0.9) ** 0.5
    lines = df.unionByName(df)
    per_basket = lines.where(basket_sample(F.col("day"), F.col("order_id"), 0.1, 17)).groupBy("day", "order_id").count()
    assert per_basket.where("count != 2").count() == 0, "every line of a kept basket is kept"


def test_overwrite_replaces_the_whole_table_even_under_dynamic_default(spark, scratch):
    from basketry.sources.storage import write_table

    path = f"{scratch}/t"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_table(first, path, ["k"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.createDataFrame([("a", 3)], "k string, v int"), path, ["k"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v").collect())) == [("a", 3)]


def test_clean_product_table_replaces_rows_and_schema(spark, scratch):
    path = f"{scratch}/clean_products"
    spark.createDataFrame([("old", 1)], "product_id string, extra int").write.parquet(path)
    lake.write_clean_products(catalog.raw_products(shop.product_feed(spark)), path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["product_id", "product_name", "category", "usage_type", "ingestion_date"]
    assert stored.count() == 6


def test_raw_tables_round_trip_batch_dates(spark, scratch):
    feed = shop.sales_feed(spark).unionByName(
        spark.createDataFrame(
            [("O99", "A", "Food", 1, 1.0, "2025-01-06", "C9", "landing/sales/manual/adhoc.csv")],
            with_source(SALES_FEED_SCHEMA),
        )
    )
    lake.write_raw_sales(feed, f"{scratch}/raw")
    stored = lake.read_raw_sales(spark, f"{scratch}/raw")
    assert rows_of(stored) == rows_of(sales.raw_sales(feed)), "'' batch dates and text dates survive the partition round trip"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_current_catalog_limits_rows_before_the_shuffle(spark, data_root):
    from basketry.plans import catalog_reports

    plan = catalog_reports.current_catalog(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_basket_reduction_broadcasts_the_frequent_lists(spark, monkeypatch):
    from basketry.sources import storage

    rows = [(1, f"O{i}", ["A", "B"] if i % 2 else ["A", "C"]) for i in range(40)]
    df = spark.createDataFrame(rows, "seg int, order_id string, items array<string>")
    plans = {}
    original = storage.Stager.__call__

    def spy(self, frame, name="step"):
        plans[name] = frame._jdf.queryExecution().executedPlan().toString()
        return original(self, frame, name)

    monkeypatch.setattr(storage.Stager, "__call__", spy)
    mining.frequent_itemsets(df, ["seg"], 0.1)
    assert "BroadcastHashJoin" in plans["weighted-baskets"]
    assert "SortMergeJoin" not in plans["weighted-baskets"]
    assert "array_intersect" in plans["weighted-baskets"]
