"""Incremental refresh: bring all seven tables up to date with feed files not loaded before.

A lake kept by this job has one record of loaded files for all its tables. A run

1. notes which files it takes in (``loads/planned``),
2. appends their rows to the raw tables, in partitions of its own,
3. merges new catalog rows into the clean product table,
4. rebuilds the clean sales of those days that new lines are dated on,
5. rebuilds the analytic tables, and
6. records the files as loaded (``loads/log``).

Only step 6 ends a run. One that was stopped before is taken up again with the same files, and
every step then leaves what it would have left at first: steps 2 and 6 replace partitions that
belong to the run; steps 3 and 4 first store their result under the run's id, from tables they
have not touched yet, and then copy it into place, as often as it takes; step 5 reads clean
tables alone. Each such partition appears whole or not at all, as Spark renames it into place.

Merging takes the newest row of each product over the stored and the new rows, so a file of an
old batch that arrives late never replaces a newer row. The first run builds the lake; as it has
no stored days to keep, it writes its clean sales straight into place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import catalog as cat
from basketry.operators import sales
from basketry.plans import lake
from basketry.plans.common import feeds
from basketry.sources.feeds import LOAD_LOG_SCHEMA, RAW_PRODUCTS_SCHEMA, RAW_SALES_SCHEMA
from basketry.sources.storage import read_if_stored, workspace_for, write_table
from basketry.streaming.ingest import next_run_id

RUN = T.StructField("run_id", T.StringType())
PLANNED_SCHEMA = T.StructType([*LOAD_LOG_SCHEMA.fields[:2], RUN])

# So many new files are named in the scan's filter, which then skips the others; more are joined.
NAMED_FILES = 1000


def _plan(spark: SparkSession, paths: lake.LakePaths, product_feed: DataFrame, sales_feed: DataFrame) -> str | None:
    """The run to carry out: a stopped one, else one over all new files, else None."""
    planned = read_if_stored(spark, f"{paths.root}/loads/planned", PLANNED_SCHEMA)
    log = read_if_stored(spark, f"{paths.root}/loads/log", LOAD_LOG_SCHEMA)
    if planned is not None:
        stopped = planned.select("run_id").distinct()
        if log is not None:
            stopped = stopped.join(log.select("run_id").distinct(), "run_id", "left_anti")
        for row in stopped.orderBy("run_id").take(1):
            return row.run_id
    found = [
        feed.select(F.coalesce("source_file", F.lit("")).alias("file_path"), F.lit(name).alias("feed")).distinct()
        for name, feed in (("products", product_feed), ("sales", sales_feed))
    ]
    new = found[0].unionByName(found[1])
    if log is not None:
        new = new.join(log.select("file_path", "feed").distinct(), ["file_path", "feed"], "left_anti")
    run_id = next_run_id([] if planned is None else [planned])
    write_table(new.withColumn("run_id", F.lit(run_id)), f"{paths.root}/loads/planned", ["run_id"], dynamic_partitions=True)
    planned = read_if_stored(spark, f"{paths.root}/loads/planned", PLANNED_SCHEMA)
    return None if planned.where(F.col("run_id") == run_id).isEmpty() else run_id


def _rows_of(feed: DataFrame, files: DataFrame) -> DataFrame:
    """The feed rows of the given files."""
    known = feed.withColumn("source_file", F.coalesce("source_file", F.lit("")))
    named = [row.file_path for row in files.select("file_path").limit(NAMED_FILES + 1).collect()]
    if len(named) <= NAMED_FILES:
        return known.where(F.col("source_file").isin(named))
    return known.join(files.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")


def _own(spark: SparkSession, path: str, schema: T.StructType, run_id: str) -> DataFrame:
    """The rows of a table that one run wrote."""
    stored = read_if_stored(spark, path, T.StructType([*schema.fields, RUN]))
    return stored.where(F.col("run_id") == run_id).drop("run_id")


def _stored_once(spark: SparkSession, path: str, schema: T.StructType, run_id: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The run's result at ``path``, computed only if no earlier attempt has stored it."""
    before = read_if_stored(spark, path, T.StructType([*schema.fields, RUN]))
    if before is None or before.where(F.col("run_id") == run_id).isEmpty():
        write_table(compute().withColumn("run_id", F.lit(run_id)), path, ["run_id"], dynamic_partitions=True)
    return _own(spark, path, schema, run_id)


def _merge_products(spark: SparkSession, paths: lake.LakePaths, new: DataFrame, run_id: str) -> None:
    def merged() -> DataFrame:
        stored = read_if_stored(spark, paths.clean_products, RAW_PRODUCTS_SCHEMA)
        return cat.latest_per_product(new if stored is None else stored.unionByName(new))

    found = _stored_once(spark, f"{paths.root}/loads/products", RAW_PRODUCTS_SCHEMA, run_id, merged)
    write_table(found, paths.clean_products)


def _rebuild_days(spark: SparkSession, paths: lake.LakePaths, new: DataFrame, run_id: str) -> None:
    arrived = sales.clean_sales(new)
    if read_if_stored(spark, f"{paths.root}/loads/log", LOAD_LOG_SCHEMA) is None:
        # No run has ended yet, so all clean sales there may be are this run's own.
        write_table(lake.calendar_layout(arrived), paths.clean_sales, lake.CALENDAR, dynamic_partitions=True)
        return

    def rebuilt() -> DataFrame:
        stored = read_if_stored(spark, paths.clean_sales, lake.CLEAN_SALES_SCHEMA)
        return arrived if stored is None else stored.where(lake.same_days(arrived)).unionByName(arrived)

    found = _stored_once(spark, f"{paths.root}/loads/sales", lake.CLEAN_SALES_SCHEMA, run_id, rebuilt)
    write_table(lake.calendar_layout(found), paths.clean_sales, lake.CALENDAR, dynamic_partitions=True)


def refresh_new_files(spark: SparkSession, product_feed: DataFrame, sales_feed: DataFrame, paths: lake.LakePaths) -> list[str]:
    """Take in all feed files that the lake at ``paths`` has not loaded; return the ids of the runs that did.

    There are two if a stopped run had to be finished first, and none if there was nothing new.
    """
    done = []
    while (run_id := _plan(spark, paths, product_feed, sales_feed)) is not None:
        files = _own(spark, f"{paths.root}/loads/planned", T.StructType(PLANNED_SCHEMA.fields[:2]), run_id)
        own = F.lit(run_id).alias("run_id")
        products = cat.raw_products(_rows_of(product_feed, files.where("feed = 'products'")))
        lines = sales.raw_sales(_rows_of(sales_feed, files.where("feed = 'sales'")))
        write_table(products.select("*", own), paths.raw_products, ["run_id", "ingestion_date"], dynamic_partitions=True)
        write_table(lines.select("*", own), paths.raw_sales, ["run_id", "ingestion_date"], dynamic_partitions=True)
        # An empty batch date is stored as the default partition and read back as null.
        batch = F.coalesce("ingestion_date", F.lit(""))
        _merge_products(spark, paths, _own(spark, paths.raw_products, RAW_PRODUCTS_SCHEMA, run_id).withColumn("ingestion_date", batch), run_id)
        _rebuild_days(spark, paths, _own(spark, paths.raw_sales, RAW_SALES_SCHEMA, run_id).withColumn("ingestion_date", batch), run_id)
        lake.refresh_analytic(spark, lake.read_clean_sales(spark, paths.clean_sales), paths)
        entries = files.select("file_path", "feed", F.current_timestamp().alias("loaded_at"), own)
        write_table(entries, f"{paths.root}/loads/log", ["run_id"], dynamic_partitions=True)
        done.append(run_id)
    return done


def table_rows(spark: SparkSession, paths: lake.LakePaths) -> dict[str, int]:
    """How many rows each table of the lake holds."""
    return {name: read(spark, getattr(paths, name)).count() for name, (read, _) in lake.TABLES.items()}


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a lake from the files that the load log lists, then take in all others.

    Returns the rows of each table before and after the second step.
    """
    f = feeds(tables_dir)
    paths = lake.LakePaths(workspace_for(spark, "incremental-lake").root)
    loaded = f.load_log(spark).select(F.col("file_path").alias("source_file")).distinct()
    known = [feed.join(loaded, "source_file", "left_semi") for feed in (f.products(spark), f.sales(spark))]
    refresh_new_files(spark, *known, paths)
    before = table_rows(spark, paths)
    refresh_new_files(spark, f.products(spark), f.sales(spark), paths)
    after = table_rows(spark, paths)
    rows = [(lake.REPORT_NAMES[name], before[name], after[name]) for name in lake.TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
