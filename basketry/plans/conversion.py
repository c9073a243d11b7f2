"""Moving the lake to another storage format, with a check of every copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans import lake
from basketry.plans.common import feeds
from basketry.sources.storage import workspace_for, write_table


class CopyDiffers(RuntimeError):
    """A copied table does not hold what its source holds."""


def content(table: DataFrame) -> tuple:
    """A table's row count and two sums of row hashes: equal for equal rows in any order, repeats counted."""
    sums = [F.sum(F.xxhash64(*seed, *table.columns).cast("decimal(38,0)")) for seed in ((), (F.lit(1),))]
    return tuple(table.agg(F.count(F.lit(1)), *sums).first())


def convert_lake(spark: SparkSession, source: lake.LakePaths, target: lake.LakePaths, from_format: str, to_format: str) -> DataFrame:
    """Copy all seven tables to another format, keeping their partition columns.

    Each copy is read back and compared with its source in schema and rows; the first that
    differs stops the job with :class:`CopyDiffers`. Returns the rows and partitions of each copy.
    """
    found = []
    for name, (read, partition_by) in lake.TABLES.items():
        table = read(spark, getattr(source, name), from_format)
        # Rows are copied as they are laid out: a task reads files of few partitions and writes about as many.
        write_table(table, getattr(target, name), partition_by, file_format=to_format)
        copy = read(spark, getattr(target, name), to_format)
        stored = spark.read.format(to_format).load(getattr(target, name))
        types = {f.name: f.dataType for f in table.schema.fields if f.name not in partition_by}
        # A table without rows may have no file to tell its types.
        if not copy.isEmpty() and types != {f.name: f.dataType for f in stored.schema.fields if f.name not in partition_by}:
            raise CopyDiffers(f"{name}: the copy has other columns or types")
        rows = content(copy)
        if rows != content(table):
            raise CopyDiffers(f"{name}: the copy has other rows")
        partitions = copy.select(*partition_by).distinct().count() if partition_by else None
        found.append((lake.REPORT_NAMES[name], rows[0], partitions))
    return spark.createDataFrame(found, "table_name string, rows bigint, partitions bigint")


def convert_lake_format(spark: SparkSession, tables_dir: str, from_format: str = "parquet", to_format: str = "orc") -> DataFrame:
    """Build the lake in one format, copy it to another, and report the copies."""
    f = feeds(tables_dir)
    ws = workspace_for(spark, "lake-formats")
    source, target = (lake.LakePaths(ws.table(name)) for name in ("source", "copy"))
    lake.refresh_all(spark, f.products(spark), f.sales(spark), source, from_format)
    return convert_lake(spark, source, target, from_format, to_format)
