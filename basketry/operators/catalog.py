"""Catalog operators: versions, current catalog, as-of views, merges and history.

A catalog batch repeats every product known at its date, so a product has one
row per batch it is in, plus repeats and corrections. Batch dates compare as
strings (``''`` for files outside any batch folder sorts oldest). Ties inside
one batch are broken on the remaining columns, ascending with NULLs last, so
the kept row never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import batch_date
from basketry.sources.storage import stored_lookup

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "usage_type"]
CATALOG_COLUMNS = PRODUCT_COLUMNS + ["ingestion_date"]


def raw_products(feed: DataFrame) -> DataFrame:
    """Catalog feed rows tagged with their batch date; every row kept as given."""
    return feed.select(*PRODUCT_COLUMNS, batch_date("source_file").alias("ingestion_date"))


def _recency_order() -> list[Column]:
    return [
        F.col("ingestion_date").desc(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("usage_type").asc_nulls_last(),
    ]


def product_versions(raw: DataFrame) -> DataFrame:
    """Number each product's rows 1, 2, ... from the newest batch down."""
    w = Window.partitionBy("product_id").orderBy(*_recency_order())
    return raw.select(*CATALOG_COLUMNS, F.row_number().over(w).alias("version_rank"))


def latest_per_product(raw: DataFrame) -> DataFrame:
    """Keep the newest row of each product (rank 1 of :func:`product_versions`).

    Spark plans the rank filter as a partial top-1 before the shuffle and a
    final one after it, so a product with many rows ships one row per task.
    """
    return product_versions(raw).where(F.col("version_rank") == 1).select(*CATALOG_COLUMNS)


def current_catalog(raw: DataFrame) -> DataFrame:
    """The clean product table: the newest version of every product ever seen."""
    return latest_per_product(raw)


def catalog_as_of(raw: DataFrame, as_of: str) -> DataFrame:
    """The catalog as it stood at batch date ``as_of`` (batches on or before it)."""
    return latest_per_product(raw.where(F.col("ingestion_date") <= F.lit(as_of)))


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``source`` into ``target``: source rows replace matching keys and add new ones.

    Written as an anti-join plus a union, so it works on any file format; the
    caller writes the result to a new location rather than over a path that
    the same plan still reads.
    """
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source)


def catalog_upsert(raw: DataFrame, batch: str) -> DataFrame:
    """Current catalog of the batches before ``batch``, merged with ``batch``'s rows."""
    target = latest_per_product(raw.where(F.col("ingestion_date") < F.lit(batch)))
    source = latest_per_product(raw.where(F.col("ingestion_date") == F.lit(batch)))
    return upsert(target, source, ["product_id"])


def next_snapshot(raw: DataFrame, previous: str, batch: str) -> DataFrame:
    """Next full catalog: all rows of ``previous`` plus ``batch`` rows of products
    that ``previous`` lacks, all tagged with ``batch``."""
    prev = raw.where(F.col("ingestion_date") == F.lit(previous))
    new = raw.where(F.col("ingestion_date") == F.lit(batch))
    added = new.join(prev.select("product_id").distinct(), "product_id", "left_anti")
    return prev.unionByName(added).select(*PRODUCT_COLUMNS, F.lit(batch).alias("ingestion_date"))


def _batch_states(raw: DataFrame) -> DataFrame:
    """One state per product and dated batch: its smallest row there."""
    dated = raw.where(F.col("ingestion_date") != F.lit(""))
    state = F.min(F.struct("product_name", "category", "usage_type")).alias("s")
    return dated.groupBy("product_id", "ingestion_date").agg(state).select(
        "product_id", "ingestion_date", "s.product_name", "s.category", "s.usage_type"
    )


def product_history(raw: DataFrame) -> DataFrame:
    """Validity intervals of each product's catalog state between batch dates.

    Consecutive batches with equal states (NULLs equal) form one interval; a
    batch where the product is missing does not end one. Runs are found with
    ``lag`` and a running sum over each product's batches.
    """
    states = _batch_states(raw)
    w = Window.partitionBy("product_id").orderBy("ingestion_date")
    prev = [F.lag(c).over(w) for c in ("product_name", "category", "usage_type")]
    same = (
        prev[0].eqNullSafe(F.col("product_name"))
        & prev[1].eqNullSafe(F.col("category"))
        & prev[2].eqNullSafe(F.col("usage_type"))
    )
    starts = states.withColumn(
        "starts", F.when(F.row_number().over(w) == 1, True).otherwise(~same)
    ).where("starts")
    ordered = Window.partitionBy("product_id").orderBy("ingestion_date")
    return starts.select(
        "product_id",
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(ordered).alias("valid_to"),
        "product_name",
        "category",
        "usage_type",
    ).withColumn("is_current", F.col("valid_to").isNull())


def with_catalog_at_sale(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Clean lines with the catalog entry that was valid on their order date.

    ``history`` is :func:`product_history`. A sale before a product's first version gets that one;
    lines without a date or a known product get NULLs. A product's few versions travel as one sorted
    row, so each line meets one row instead of every version. They are stored first, so that lines are
    looked up where they lie, or a product on very many of them can be split.
    """
    version = F.struct("valid_from", "product_name", "category", "usage_type")
    versions = history.groupBy("product_id").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    versions = stored_lookup(versions, "catalog-at-sale")
    known = F.filter("versions", lambda v: v["valid_from"] <= F.col("order_date").cast("string"))
    at_sale = F.when(F.col("order_date").isNotNull(), F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("versions", F.lit(0))))
    return clean.join(versions, "product_id", "left").withColumn("at_sale", at_sale).select(
        *clean.columns,
        F.col("at_sale.product_name").alias("catalog_name"),
        F.col("at_sale.category").alias("catalog_category"),
        F.col("at_sale.usage_type").alias("catalog_usage"),
        "at_sale.valid_from",
    )


def snapshot_diff(raw: DataFrame) -> DataFrame:
    """Products added, dropped or changed between consecutive dated snapshots.

    A product's content in a snapshot is the set of its distinct rows; it is
    summarised by the sorted list of those rows, which compares as a set. The
    list of snapshot dates is tiny (one per batch) and is joined back so that
    every batch knows its predecessor.
    """
    dated = raw.where(F.col("ingestion_date") != F.lit(""))
    content = (
        dated.select("product_id", "ingestion_date", F.struct("product_name", "category", "usage_type").alias("r"))
        .groupBy("product_id", "ingestion_date")
        .agg(F.sort_array(F.collect_set("r")).alias("content"))
    )
    batches = dated.select("ingestion_date").distinct()
    order = Window.orderBy("ingestion_date")
    steps = batches.select(
        F.col("ingestion_date").alias("batch_date"),
        F.lag("ingestion_date").over(order).alias("prev_date"),
    )
    cur = content.alias("cur")
    prev = content.alias("prev")
    now = steps.join(cur, F.col("cur.ingestion_date") == F.col("batch_date")).select(
        "batch_date", "prev_date", F.col("cur.product_id").alias("product_id"), F.col("cur.content").alias("now")
    )
    before = steps.join(prev, F.col("prev.ingestion_date") == F.col("prev_date")).select(
        "batch_date", "prev_date", F.col("prev.product_id").alias("product_id"), F.col("prev.content").alias("before")
    )
    both = now.join(before, ["batch_date", "prev_date", "product_id"], "full_outer")
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("now").isNull(), F.lit("dropped"))
        .when(F.col("now") != F.col("before"), F.lit("changed"))
    )
    return both.select("batch_date", "product_id", change.alias("change")).where(F.col("change").isNotNull())
