"""Keeping a whole lake: incremental refreshes that are stopped anywhere, and changes of format."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.plans import conversion, incremental, lake
from basketry.sources.feeds import PRODUCT_FEED_SCHEMA, SALES_FEED_SCHEMA, with_source
from basketry.sources.storage import read_stored, write_table
from tests import shop

# Made-up files that arrive late: an old catalog batch, a file outside any batch folder, a known day.
LATE_PRODUCTS = [
    ("A", "Old coffee", "Old", "old", "landing/products/ingestion_date=2025-12-01/late.csv"),
    ("H", None, "Toys", None, "landing/products/manual/fix.csv"),
]
LATE_SALES = [
    ("O30", "A", "Food", 2, 8.0, shop.MON, "C9", "landing/sales/ingestion_date=2026-01-01/late.csv"),
    ("O31", "B", "Bakery", 3, None, "n/a", None, "landing/sales/manual/adhoc.csv"),
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def all_feeds(spark):
    products = shop.product_feed(spark).unionByName(spark.createDataFrame(LATE_PRODUCTS, with_source(PRODUCT_FEED_SCHEMA)))
    return products, shop.sales_feed(spark).unionByName(spark.createDataFrame(LATE_SALES, with_source(SALES_FEED_SCHEMA)))


def contents(spark, paths):
    return {name: rows(read(spark, getattr(paths, name))) for name, (read, _) in lake.TABLES.items()}


@pytest.fixture(scope="module")
def want(spark, tmp_path_factory):
    paths = lake.LakePaths(str(tmp_path_factory.mktemp("full")))
    lake.refresh_all(spark, *all_feeds(spark), paths)
    return contents(spark, paths)


def first_load(spark, paths):
    old = [feed.where(F.col("source_file").contains("2026-01-01/") & ~F.col("source_file").contains("late")) for feed in all_feeds(spark)]
    assert incremental.refresh_new_files(spark, *old, paths) == ["run-0001"]


def test_many_new_files_are_joined(spark, scratch, want, monkeypatch):
    monkeypatch.setattr(incremental, "NAMED_FILES", 1)
    paths = lake.LakePaths(scratch)
    first_load(spark, paths)
    incremental.refresh_new_files(spark, *all_feeds(spark), paths)
    assert contents(spark, paths) == want


def test_empty_feeds_load_nothing(spark, scratch):
    assert incremental.refresh_new_files(spark, *(feed.limit(0) for feed in all_feeds(spark)), lake.LakePaths(scratch)) == []


def test_a_lake_moves_to_orc_and_back(spark, scratch, want):
    paths = [lake.LakePaths(f"{scratch}/{n}") for n in range(3)]
    lake.refresh_all(spark, *all_feeds(spark), paths[0])
    for source, target, formats in ((paths[0], paths[1], ("parquet", "orc")), (paths[1], paths[2], ("orc", "parquet"))):
        report = {r.table_name: (r.rows, r.partitions) for r in conversion.convert_lake(spark, source, target, *formats).collect()}
        assert {name: report[title][0] for name, title in lake.REPORT_NAMES.items()} == {name: len(r) for name, r in want.items()}
        assert report["bronze/sales"][1] == 3 and report["silver/sales"][1] == 3 and report["gold/cross_sell_rules"][1] is None
    assert contents(spark, paths[2]) == want


def test_a_damaged_copy_is_refused(spark, scratch, monkeypatch):
    source, target = lake.LakePaths(f"{scratch}/a"), lake.LakePaths(f"{scratch}/b")
    lake.refresh_all(spark, *all_feeds(spark), source)
    monkeypatch.setattr(conversion, "write_table", lambda df, *args, **kwargs: write_table(df.limit(3), *args, **kwargs))
    with pytest.raises(conversion.CopyDiffers):
        conversion.convert_lake(spark, source, target, "parquet", "orc")


def test_an_orc_table_is_replaced_with_another_schema(spark, scratch):
    write_table(spark.createDataFrame([(1, "a"), (2, None)], "n int, name string"), scratch, file_format="orc")
    other = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.StringType())])
    write_table(spark.sql("select date'2026-01-02' as day, 'x' as n"), scratch, file_format="orc")
    assert rows(read_stored(spark, scratch, other, "orc")) == rows(spark.sql("select date'2026-01-02', 'x'"))
    assert spark.read.orc(scratch).columns == ["day", "n"]
