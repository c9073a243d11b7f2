"""How many different customers products reached, from stored summaries that merge.

Every batch leaves one sketch of customer ids (HyperLogLog) for each product and month on its lines.
Sketches of any months and batches merge into the one that all their lines together would have given, so
any run of months is answered without the lines, and a customer who comes back counts once. Estimates
are nearly exact for few customers and off by about 1.6% (standard error) for many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.sources.storage import read_stored, write_table

SUMMARIES = "product_id string, month int, customers binary, ingestion_date string"
SKETCH_BITS = 12  # 4,096 registers


def store_reach(clean: DataFrame, path: str) -> None:
    """Add the summaries of clean lines; a batch that is stored already is replaced."""
    month = 12 * F.year("order_date") + F.month("order_date") - 1
    dated = clean.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    summaries = dated.groupBy("product_id", month.alias("month"), "ingestion_date").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )
    write_table(summaries, path, partition_by=["ingestion_date"], dynamic_partitions=True)


def product_reach(spark: SparkSession, path: str, months: int = 3) -> DataFrame:
    """``(month, product_id, est_customers)`` over each month with sales and the ``months - 1`` before it."""
    stored = read_stored(spark, path, StructType.fromDDL(SUMMARIES))
    ahead = F.posexplode(F.sequence(F.col("month"), F.col("month") + months - 1)).alias("ahead", "until")
    merged = stored.select("product_id", "customers", ahead).groupBy("product_id", "until").agg(
        F.hll_union_agg("customers").alias("customers"), F.min("ahead").alias("nearest")
    )
    name = F.concat_ws("-", F.lpad(F.floor(F.col("until") / 12).cast("string"), 4, "0"), F.lpad((F.col("until") % 12 + 1).cast("string"), 2, "0"))
    return merged.where("nearest = 0").select(name.alias("month"), "product_id", F.hll_sketch_estimate("customers").alias("est_customers"))
