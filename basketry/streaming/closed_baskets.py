"""Baskets from the sales stream, published once when their day closes and then forgotten.

A day closes when the newest order date seen lies more than ``allowance`` days after it. Until
then the lines of an order and day gather in one open basket, whatever micro-batch they come
in. When the day closes, its baskets are published and leave the state; lines that come later
go to a table of late lines. So each clean, dated line ends in exactly one of a published
basket, an open basket and the late lines.

A watermark of Spark's own would drop late lines unseen, so the open baskets are a table
instead. Two copies alternate: each micro-batch reads what the one before it left and replaces
the older copy. One that is run again after a stop finds its input unchanged and replaces its
own output. The state holds open baskets only, so its size follows the allowance and not the
length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import weekday
from basketry.operators import sales
from basketry.sources.storage import write_table

ALLOWANCE = 31
BASKETS = "order_date date, order_id string, items array<string>"
PUBLISHED = "order_date date, order_id string, campaign_day int, items array<string>"


def _merge(baskets: DataFrame) -> DataFrame:
    """One basket for each order and day, with the distinct products of all its parts."""
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items"))))
    return baskets.repartition("order_date", "order_id").groupBy("order_date", "order_id").agg(items.alias("items"))


def _take_in(batch: DataFrame, batch_id: int, root: str, allowance: int) -> None:
    spark = batch.sparkSession
    before, after = (f"{root}/state/{n % 2}" for n in (batch_id - 1, batch_id))
    newest, waiting = None, spark.createDataFrame([], BASKETS)
    if batch_id:
        newest = spark.read.parquet(f"{before}/newest").first().newest
        waiting = spark.read.schema(BASKETS).parquet(f"{before}/baskets")

    lines = sales.clean_lines(batch).where(F.col("order_date").isNotNull())
    closed = F.coalesce(F.col("order_date") < F.date_sub(F.lit(newest).cast("date"), allowance), F.lit(False))
    own = F.lit(batch_id).cast("bigint").alias("batch_id")
    write_table(lines.where(closed).select("*", own), f"{root}/late", ["batch_id"], dynamic_partitions=True)

    seen = spark.createDataFrame([(newest,)], "newest date").unionByName(lines.select(F.col("order_date").alias("newest")))
    write_table(seen.agg(F.max("newest").alias("newest")), f"{after}/newest")
    newest = spark.read.parquet(f"{after}/newest").first().newest

    known = F.when(F.col("product_id").isNull(), F.array().cast("array<string>")).otherwise(F.array("product_id"))
    arrived = lines.where(~closed).select("order_date", "order_id", known.alias("items"))
    # Both writes below read the merged baskets, which are therefore stored once.
    write_table(_merge(waiting.unionByName(arrived)), f"{after}/merged")
    merged = spark.read.schema(BASKETS).parquet(f"{after}/merged")
    closes = F.coalesce(F.col("order_date") < F.date_sub(F.lit(newest).cast("date"), allowance), F.lit(False))
    write_table(merged.where(~closes), f"{after}/baskets")
    finished = merged.where(closes).select("order_date", "order_id", weekday().alias("campaign_day"), "items", own)
    write_table(finished, f"{root}/published", ["batch_id"], dynamic_partitions=True)


def start_closed_baskets(lines: DataFrame, root: str, checkpoint: str, allowance: int = ALLOWANCE, available_now: bool = True) -> StreamingQuery:
    """Keep the tables ``published``, ``late`` and ``state`` under ``root`` up to date with arriving lines."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(lambda batch, batch_id: _take_in(batch, batch_id, root, allowance)).start()


def published_baskets(spark: SparkSession, root: str) -> DataFrame:
    """All baskets of closed days."""
    return spark.read.schema(PUBLISHED).parquet(f"{root}/published").select("order_date", "order_id", "campaign_day", "items")
