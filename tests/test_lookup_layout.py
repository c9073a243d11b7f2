"""The lookup copy of the clean sales holds every line, and a lookup reads few of them."""

import random

from pyspark.sql import functions as F

from basketry.plans import lake, lookup_layout


def made_up_lines(spark, products, customers, count):
    """Made-up clean lines; a third are of one product, and some lack a product or customer."""
    pick = random.Random(5)
    rows = [
        (
            f"O{n}",
            None if n % 31 == 0 else "P0" if n % 3 == 0 else f"P{pick.randrange(products)}",
            None if n % 23 == 0 else f"C{pick.randrange(customers)}",
        )
        for n in range(count)
    ]
    lines = spark.createDataFrame(rows + rows[:9], "order_id string, product_id string, customer_id string")
    return lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in lake.CLEAN_SALES_SCHEMA])


def share_read(files, ids, first, last):
    total = sum(f.lines for f in files)
    return sum(f.lines for i in ids for f in files if f[first] is not None and f[first] <= i <= f[last]) / total / len(ids)


def test_a_lookup_reads_a_small_share_and_no_line_is_lost(spark, scratch):
    lines = made_up_lines(spark, 40, 300, 4000).cache()
    lookup_layout.write_lookup_copy(lines, scratch)
    copy = lake.read_clean_sales(spark, scratch)
    assert copy.exceptAll(lines).isEmpty() and lines.exceptAll(copy).isEmpty()
    files = lookup_layout.file_ranges(spark.read.schema(lake.CLEAN_SALES_SCHEMA).parquet(scratch)).collect()
    assert sum(f.lines for f in files) == 4009 and len({f.file for f in files}) == len(files)
    for column, name in (("product_id", "product"), ("customer_id", "customer")):
        ids = [r[0] for r in lines.select(column).distinct().collect() if r[0] is not None]
        assert share_read(files, ids, f"first_{name}", f"last_{name}") <= 1 / 8 + 0.01


def test_a_larger_table_has_a_finer_grid(spark, scratch):
    lookup_layout.write_lookup_copy(made_up_lines(spark, 60, 60, 900), scratch, lines_per_file=5)
    stored = spark.read.parquet(scratch)
    assert stored.where("product_range is not null").select("product_range").distinct().count() > lookup_layout.LEAST_RANGES


def test_few_ids_and_no_lines(spark, scratch):
    lookup_layout.write_lookup_copy(made_up_lines(spark, 1, 1, 40), f"{scratch}/few")
    assert lake.read_clean_sales(spark, f"{scratch}/few").count() == 49
    lookup_layout.write_lookup_copy(made_up_lines(spark, 1, 1, 40).limit(0), f"{scratch}/none")
    assert lookup_layout.file_ranges(spark.read.schema(lake.CLEAN_SALES_SCHEMA).parquet(f"{scratch}/none")).isEmpty()


def test_ids_fall_into_the_range_that_starts_at_or_before_them(spark):
    starts = ["b", "d", "f", "h", "j"]
    ids = spark.createDataFrame([(c,) for c in "abcdefghijkl"] + [(None,)], "id string")
    found = {r.id: r.n for r in ids.select("id", lookup_layout.range_number("id", starts).alias("n")).collect()}
    assert found == {None: None} | {c: sum(s <= c for s in starts) for c in "abcdefghijkl"}
