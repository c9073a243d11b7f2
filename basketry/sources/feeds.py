"""Declared schemas and readers for the two landing feeds and the load log.

A feed row always carries ``source_file``, the path of the file it came from.
Feeds arrive either as CSV files in ``ingestion_date=YYYY-MM-DD`` folders, or
as a Parquet table that already holds the file path of every row. Both are
read with declared schemas: no inference pass, and a file whose columns do not
match fails instead of being silently misread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import batch_date

PRODUCT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("usage_type", T.StringType()),
    ]
)

SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

SOURCE_FILE = T.StructField("source_file", T.StringType())
INGESTION_DATE = T.StructField("ingestion_date", T.StringType())

RAW_PRODUCTS_SCHEMA = T.StructType(PRODUCT_FEED_SCHEMA.fields + [INGESTION_DATE])
RAW_SALES_SCHEMA = T.StructType(SALES_FEED_SCHEMA.fields + [INGESTION_DATE])

PRODUCT_FEED_TABLE = "product_snapshots"
SALES_FEED_TABLE = "order_lines"
LOAD_LOG_TABLE = "load_log"

# CSV text that keeps every value: quotes are doubled, quoted values may hold line breaks and
# outer spaces, and only an unquoted empty value is null.
EXACT_CSV = {"quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "encoding": "UTF-8"}
EXACT_CSV |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EXACT_CSV_READ = EXACT_CSV | {"nullValue": "\0", "emptyValue": ""}
EXACT_CSV_WRITE = EXACT_CSV | {"nullValue": None, "emptyValue": '""'}


def with_source(schema: T.StructType) -> T.StructType:
    """Feed schema plus the ``source_file`` column."""
    return T.StructType(schema.fields + [SOURCE_FILE])


def read_csv_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    recursive: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Read a landing folder of CSV files with a header into feed rows.

    ``recursive`` also picks up files outside the batch folders (hand
    corrections); partition discovery is then off, which is what we want since
    the batch date is taken from the path text. ``enforceSchema=False`` checks
    each header against the declared columns, so a file with reordered columns
    raises instead of binding by position.
    """
    reader = spark.read.option("header", True).option("recursiveFileLookup", recursive)
    if infer_schema:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    df = reader.csv(path)
    return df.select(*[F.col(f.name) for f in schema.fields], F.col("_metadata.file_path").alias("source_file"))


def tag_batch(feed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Replace the file path of feed rows by their batch date (``ingestion_date``)."""
    return feed.withColumn("ingestion_date", batch_date(path_col)).drop(path_col)


@dataclass(frozen=True)
class FeedTables:
    """Location of the feed tables: one Parquet table per feed in a folder.

    ``product_snapshots`` and ``order_lines`` hold one row per feed row with its
    ``source_file``; ``load_log`` records the files earlier loads took in.
    """

    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.file_format}"

    def products(self, spark: SparkSession) -> DataFrame:
        return read_product_feed(spark, self.path(PRODUCT_FEED_TABLE), self.file_format)

    def sales(self, spark: SparkSession) -> DataFrame:
        return read_sales_feed(spark, self.path(SALES_FEED_TABLE), self.file_format)

    def load_log(self, spark: SparkSession) -> DataFrame:
        return read_load_log(spark, self.path(LOAD_LOG_TABLE), self.file_format)


def _read(spark: SparkSession, path: str, schema: T.StructType, file_format: str) -> DataFrame:
    if file_format == "csv":
        return spark.read.option("header", True).schema(schema).csv(path)
    return spark.read.schema(schema).format(file_format).load(path)


def read_product_feed(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Catalog snapshot rows with ``source_file``, under the declared schema."""
    return _read(spark, path, with_source(PRODUCT_FEED_SCHEMA), file_format)


def read_sales_feed(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Order lines with ``source_file``, under the declared schema."""
    return _read(spark, path, with_source(SALES_FEED_SCHEMA), file_format)


def read_load_log(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Files that earlier incremental loads took in."""
    return _read(spark, path, LOAD_LOG_SCHEMA, file_format)
