"""Table storage: where jobs write, and how they write and read back.

Tables are addressed by path and stored as Parquet by default; the format is
a parameter. Scratch and output folders live under the shared folder that the
session names in ``spark.checkpoint.dir`` -- never on a machine-local disk --
so that written tables and checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"

# A task writes up to so many partitions side by side; only rows of further ones are sorted first.
OPEN_PARTITIONS = 32
OPEN_PARTITIONS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Sales lines take about a third less room with this codec than with Spark's default for Parquet.
PARQUET_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names; it has to be set."""
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")

# Tables of at most this many rows are copied to every executor when lines are looked up in them.
LOOKUP_ROWS = 2_000_000


@dataclass(frozen=True)
class Workspace:
    """A fresh folder of tables for one run of a job."""

    root: str

    def table(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def workspace_for(spark: SparkSession, label: str) -> Workspace:
    """A new, unique folder under the shared checkpoint folder."""
    return Workspace(f"{shared_folder(spark)}/basketry/{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes and streams started within do not sort rows that go to few partitions.

    That sort holds all rows of a task in memory and spills most of a large table.
    """
    before = spark.conf.get(OPEN_PARTITIONS_CONF)
    spark.conf.set(OPEN_PARTITIONS_CONF, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(OPEN_PARTITIONS_CONF, before)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "overwrite",
    file_format: str = "parquet",
    dynamic_partitions: bool = False,
) -> None:
    """Write a table; ``dynamic_partitions`` overwrites only the partitions written.

    The overwrite mode is always stated, so a session whose default is
    dynamic partition overwrite still replaces a whole table when asked to.
    """
    writer = df.write.mode(mode).format(file_format)
    if file_format == "parquet":
        writer = writer.option("compression", PARQUET_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if file_format == "delta" and mode == "overwrite" and not dynamic_partitions:
        writer = writer.option("overwriteSchema", True)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic_partitions else "static")
    with partitions_side_by_side(df.sparkSession):
        writer.save(path)


def read_stored(
    spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a stored table with its declared schema.

    Passing the schema keeps string partition values such as batch dates from
    being read back as dates, and lets an empty partitioned table be read.
    """
    df = spark.read.schema(schema).format(file_format).load(path)
    return df.select(*[f.name for f in schema.fields])


def read_if_stored(
    spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet"
) -> DataFrame | None:
    """The stored table, or None if nothing was ever written to its path."""
    try:
        return read_stored(spark, path, schema, file_format)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Stager:
    """Cuts the lineage of intermediate results by writing them as Parquet
    tables under one fresh folder of the shared checkpoint folder.

    A staged table is computed by exactly one job, survives the loss of any
    executor, and reads back with statistics that give row counts without a
    scan. Folders are named in order of staging.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.workspace = workspace_for(spark, label)
        self._n = 0

    def __call__(self, df: DataFrame, name: str = "step") -> DataFrame:
        self._n += 1
        path = self.workspace.table(f"{self._n:03d}-{name}")
        df.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
        return self.spark.read.parquet(path)


def stored_lookup(table: DataFrame, label: str) -> DataFrame:
    """Store a table of one short row per key, ready to be joined to very many lines.

    Up to ``LOOKUP_ROWS`` rows are broadcast, so the lines stay where they are. A larger table is
    hashed part by part: the lines are shuffled but not sorted, and since both sides are plain
    shuffles, adaptive execution can split a key that a large share of the lines has.
    """
    stored = Stager(table.sparkSession, label)(table, "lookup")
    return F.broadcast(stored) if stored.count() <= LOOKUP_ROWS else stored.hint("shuffle_hash")
