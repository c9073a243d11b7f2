"""Incremental ingest: append only feed files that no earlier load took in.

The load log (``file_path, feed, loaded_at, run_id``) is the record of earlier
loads, whatever wrote them. A run streams the landing files, drops rows of files
that another load logged, stores the rest in the raw table and only then logs
their files. Rows and log entries of a micro-batch lie in partitions named after
the stream's checkpoint and the batch. A batch that was cut off is repeated from
the checkpoint and replaces exactly what its first attempt wrote, so a run stopped
at any point and restarted leaves the same tables as one that was not.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import batch_date
from basketry.sources.feeds import LOAD_LOG_SCHEMA
from basketry.sources.storage import write_table

OWN_LOG_SCHEMA = T.StructType([*LOAD_LOG_SCHEMA.fields, T.StructField("load", T.StringType())])

RAW_COLUMNS = {
    "sales": ["order_id", "product_id", "category", "quantity", "price", "order_date", "customer_id"],
    "products": ["product_id", "product_name", "category", "usage_type"],
}


def read_own_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The log this job writes, or None before its first run."""
    try:
        log = spark.read.schema(OWN_LOG_SCHEMA).parquet(log_path)
        log.limit(1).collect()
    except AnalysisException:
        return None
    return log


def next_run_id(logs: list[DataFrame]) -> str:
    """``run-NNNN`` after the highest run number in the logs."""
    highest = 0
    for log in logs:
        top = log.select(
            F.max(F.regexp_extract("run_id", r"^run-([0-9]+)$", 1).try_cast("long")).alias("top")
        ).first()["top"]
        if top is not None:
            highest = max(highest, top)
    return f"run-{highest + 1:04d}"


def start_ingest(
    lines: DataFrame,
    feed: str,
    raw_path: str,
    log_path: str,
    checkpoint: str,
    history: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start an incremental load of ``feed`` ('sales' or 'products').

    ``lines`` is the stream of feed rows with ``source_file``; ``history`` is
    the load log of earlier runs. Every micro-batch first stores its new rows
    in the raw table and then logs their files.
    """
    spark = lines.sparkSession
    own = read_own_log(spark, log_path)
    run_id = next_run_id([df for df in (history, own) if df is not None])
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def store(batch: DataFrame, batch_id: int) -> None:
        load = f"{stream_id}-{batch_id}"
        logged = read_own_log(spark, log_path)
        mine = None if logged is None else logged.where(F.startswith("load", F.lit(stream_id)))
        others = None if logged is None else logged.where(~F.startswith("load", F.lit(stream_id)))
        new = batch
        for log in (history, others):
            if log is not None:
                new = new.join(_files(log, feed), "source_file", "left_anti")
        raw = new.select(*RAW_COLUMNS[feed], F.lit(load).alias("load"), batch_date("source_file").alias("ingestion_date"))
        write_table(raw, raw_path, ["load", "ingestion_date"], dynamic_partitions=True)
        files = new.select("source_file").distinct()
        if mine is not None:
            files = files.join(_files(mine.where(F.col("load") != F.lit(load)), feed), "source_file", "left_anti")
        entries = files.select(
            F.col("source_file").alias("file_path"),
            F.lit(feed).alias("feed"),
            F.current_timestamp().alias("loaded_at"),
            F.lit(run_id).alias("run_id"),
            F.lit(load).alias("load"),
        )
        write_table(entries, log_path, ["load"], dynamic_partitions=True)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _files(log: DataFrame, feed: str) -> DataFrame:
    """Distinct file paths of one feed that a log holds."""
    return log.where(F.col("feed") == F.lit(feed)).select(F.col("file_path").alias("source_file")).distinct()
