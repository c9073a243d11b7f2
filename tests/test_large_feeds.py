"""How jobs treat very many sales lines: what they shuffle, sort and write, seen in their plans."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketry.functions.columns import weekday
from basketry.operators import campaigns, catalog, mining, sales
from basketry.plans import conversion, incremental, lake
from basketry.sources import storage
from basketry.streaming import closed_baskets
from tests import shop


@pytest.fixture()
def plan(spark, capsys):
    """The plan text of a query, with tables of every size treated as too large to broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield text
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("most", [storage.LOOKUP_ROWS, 1])
def test_enriched_lines_are_never_sorted(spark, plan, monkeypatch, most):
    monkeypatch.setattr(storage, "LOOKUP_ROWS", most)
    products = spark.createDataFrame(
        [("A", "Coffee", "Food", "daily"), ("B", "Bread", None, None)], "product_id string, product_name string, category string, usage_type string"
    )
    enriched = sales.enrich_sales(sales.clean_lines(shop.sales_feed(spark)), products)
    found = plan(enriched)
    assert ("BroadcastHashJoin" if most > 1 else "ShuffledHashJoin") in found and "SortMergeJoin" not in found
    clean = sales.clean_lines(shop.sales_feed(spark))
    assert enriched.count() == clean.where("product_id in ('A', 'B')").count() > 0


def test_catalog_at_sale_comes_to_the_lines(spark, plan):
    history = catalog.product_history(catalog.raw_products(shop.product_feed(spark)))
    found = plan(catalog.with_catalog_at_sale(sales.clean_lines(shop.sales_feed(spark)), history))
    assert "BroadcastHashJoin" in found and "Exchange hashpartitioning" not in found


def test_partitioned_writes_do_not_sort_rows(spark, scratch, monkeypatch):
    conf, seen = storage.OPEN_PARTITIONS_CONF, []
    before, save = spark.conf.get(conf), DataFrameWriter.save

    def noted(self, *args, **kwargs):
        seen.append(int(spark.conf.get(conf)))
        return save(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    lake.write_raw_sales(shop.sales_feed(spark), f"{scratch}/raw")
    assert seen == [storage.OPEN_PARTITIONS] and spark.conf.get(conf) == before
    assert lake.read_raw_sales(spark, f"{scratch}/raw").count() == shop.sales_feed(spark).count()


def test_copies_keep_the_layout_without_a_shuffle(spark, scratch, monkeypatch, plan):
    source, target = (lake.LakePaths(f"{scratch}/{name}") for name in ("source", "copy"))
    lake.refresh_all(spark, shop.product_feed(spark), shop.sales_feed(spark), source)
    plans, write = [], conversion.write_table
    monkeypatch.setattr(conversion, "write_table", lambda df, *args, **kwargs: (plans.append(plan(df)), write(df, *args, **kwargs)))
    conversion.convert_lake(spark, source, target, "parquet", "orc")
    assert len(plans) == len(lake.TABLES) and not any("Exchange" in found for found in plans)


def test_baskets_are_gathered_after_the_shuffle(spark, plan):
    for gather in (mining.weekday_baskets, mining.order_baskets):
        gathered, lines = plan(gather(sales.clean_lines(shop.sales_feed(spark)))).split("Exchange hashpartitioning", 1)
        assert "collect_set" in gathered and "collect_set" not in lines and "Exchange" not in lines


def test_calendar_parts_are_not_shuffled(spark, plan):
    clean = sales.clean_lines(shop.sales_feed(spark))
    arranged = lake.calendar_layout(clean)
    assert "Exchange hashpartitioning(order_date" in plan(arranged)
    assert arranged.columns == clean.columns and sorted(map(str, arranged.collect())) == sorted(map(str, clean.collect()))


def test_first_run_writes_clean_sales_once(spark, scratch):
    paths = lake.LakePaths(scratch)
    incremental.refresh_new_files(spark, shop.product_feed(spark), shop.sales_feed(spark), paths)
    assert storage.read_if_stored(spark, f"{scratch}/loads/sales", lake.CLEAN_SALES_SCHEMA) is None
    assert lake.read_clean_sales(spark, paths.clean_sales).count() == sales.clean_lines(shop.sales_feed(spark)).count()


def test_open_baskets_are_merged_once(spark, scratch, monkeypatch):
    written, write = [], closed_baskets.write_table
    monkeypatch.setattr(closed_baskets, "write_table", lambda df, path, *args, **kwargs: (written.append((path, df)), write(df, path, *args, **kwargs)))
    closed_baskets._take_in(shop.sales_feed(spark), 0, scratch, closed_baskets.ALLOWANCE)
    gathering = [path for path, df in written if "collect_set" in df._jdf.queryExecution().toString()]
    assert gathering == [f"{scratch}/state/0/merged"]


def test_predictions_are_worked_out_once(spark, plan):
    clean = sales.clean_lines(shop.sales_feed(spark))
    baskets = mining.weekday_baskets(clean).withColumn("prediction", F.array_except(F.array(F.lit("A"), F.lit("F")), "items"))
    judged = campaigns.recommendation_hits(baskets, clean, sales.order_totals(clean))
    assert "array_except" not in plan(judged)
    assert judged.agg(F.sum("predictions")).first()[0] > 0


def test_baskets_of_several_dates_take_one_shuffle(spark, plan):
    clean = sales.clean_lines(shop.sales_feed(spark))
    dates = {"old": "2026-01-01", "new": "2026-02-01"}
    found = mining.baskets_as_of(clean, {"campaign_day": weekday("order_date")}, dates)
    assert plan(found).count("Exchange hashpartitioning") == 1
    for name, date in dates.items():
        alone = mining.weekday_baskets(clean.where(F.col("ingestion_date") <= date)).collect()
        assert sorted(found.where(F.col("as_of") == name).drop("as_of").collect()) == sorted(alone) != []
