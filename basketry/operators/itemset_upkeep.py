"""Frequent itemsets kept up to date batch by batch, without mining all baskets again.

The state holds, for every segment, the counts of all itemsets above a *floor* somewhat below the
number of baskets that makes a set frequent. A set that is not stored lies in fewer baskets than
its floor. Baskets only ever gain items, so counts only grow, and a new batch is handled in three
steps:

1. Baskets that are new or gained items are found by their keys. Stored counts grow by the
   touched baskets that hold a set now and did not before.
2. A set that is not stored can only reach the floor if enough *touched* baskets hold it. Those
   sets are mined from the touched baskets alone; a search with so high a limit is short.
3. Only if that brings up sets that are not stored yet are they counted in the older baskets.

If touched baskets are many but a segment has hardly grown, the limit of step 2 would be so low that
nearly every combination passes; that segment is mined anew from its stored baskets.

Every batch writes the items it added to baskets, the itemsets and last the basket counts to a
folder of its own. A folder without counts belongs to a batch that was stopped: it is not read, and the
batch is taken in again. Segments are few (weekdays or months), so their counts are kept by the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.operators import mining
from basketry.sources.storage import read_if_stored, read_stored, workspace_for, write_table

# Share of the frequent count above which itemsets are stored.
BUFFER = 0.7

# A search for sets in fewer baskets than this would list nearly every combination of a basket's items.
LEAST_LIMIT = 5

COUNTS = "segment {segment}, baskets bigint, min_count bigint, floor bigint"
ITEMSETS = "segment {segment}, items array<string>, freq bigint"
TOUCHED = "segment {segment}, order_id string, added array<string>, before array<string>, is_new boolean"
SEGMENT = ["segment"]


class ItemsetState:
    """The stored itemsets of one basket history under a folder."""

    def __init__(self, spark: SparkSession, root: str, segment_type: str = "int", min_support: float = mining.MIN_SUPPORT):
        self.spark, self.root, self.segment_type, self.min_support = spark, root, segment_type, min_support
        self.batches: list[str] = []

    def _path(self, batch: str, table: str) -> str:
        return f"{self.root}/batch={quote(batch, safe='')}/{table}"

    def _read(self, batch: str, table: str, schema: str) -> DataFrame | None:
        return read_if_stored(self.spark, self._path(batch, table), _schema(schema, self.segment_type))

    def _baskets(self, until: str | None = None) -> DataFrame | None:
        """The pieces of all baskets of the batches taken in so far."""
        pieces = [self._read(b, "touched", TOUCHED) for b in [*self.batches, *([until] if until else [])]]
        return reduce(DataFrame.unionByName, pieces) if pieces else None

    def itemsets(self, batch: str) -> DataFrame:
        """``(segment, items, freq)`` of all sets that were frequent after a batch."""
        counts = self._read(batch, "counts", COUNTS)
        return self._read(batch, "itemsets", ITEMSETS).join(F.broadcast(counts), SEGMENT).where("freq >= min_count").select("segment", "items", "freq")

    def take_in(self, batch: str, baskets: DataFrame) -> None:
        """Add a batch's baskets ``(segment, order_id, items)``; batches come in the same order after a restart."""
        self.take_in_several([batch], baskets.withColumn("batch", F.lit(batch)))

    def take_in_several(self, batches: list[str], baskets: DataFrame) -> None:
        """Add batches one after another; ``baskets(batch, segment, order_id, items)`` holds what each brings.

        What every batch adds to which basket is found for all of them in one pass. Each batch still leaves
        a state of its own, from which the next one goes on.
        """
        waiting = [batch for batch in batches if self._read(batch, "counts", COUNTS) is None]
        self.batches += [batch for batch in batches if batch not in waiting]
        if not waiting:
            return
        pieces = self._pieces(waiting, baskets)
        if len(waiting) > 1:
            path = workspace_for(self.spark, "basket-pieces").table("pieces")
            write_table(pieces, path, partition_by=["turn"])
            pieces = read_stored(self.spark, path, pieces.schema)
        for turn, batch in enumerate(waiting, 1):
            self._update(batch, pieces.where(F.col("turn") == turn).drop("turn"))
            self.batches.append(batch)

    def _pieces(self, batches: list[str], baskets: DataFrame) -> DataFrame:
        """What each batch adds to every basket, and what the basket held before; ``turn`` counts the batches from 1."""
        keys = ["segment", "order_id"]
        none = F.array().cast("array<string>")
        turn = F.array_position(F.array(*map(F.lit, batches)), F.col("batch")).cast("int")
        given = baskets.select(*keys, turn.alias("turn"), "items").where("turn > 0")
        given = given.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("turn", "items"))).alias("given"))
        older = self._baskets()
        if older is None:
            given = given.withColumn("held", F.lit(None).cast("array<string>"))
        else:
            met = older.join(given.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.flatten(F.collect_list("added")).alias("held"))
            given = given.join(met, keys, "left")

        def piece(one, n):
            earlier = F.flatten(F.slice(F.col("given.items"), F.lit(1), n))
            held = F.coalesce("held", none)
            before = F.when(n == 0, held).otherwise(F.array_distinct(F.concat(held, earlier)))
            is_new = F.col("held").isNull() & (n == 0)
            return F.struct(one["turn"].alias("turn"), one["items"].alias("items"), before.alias("before"), is_new.alias("is_new"))

        found = given.select(*keys, F.inline(F.transform("given", piece)))
        added = F.when(F.col("is_new"), F.col("items")).otherwise(F.array_except("items", "before"))
        found = found.select("turn", *keys, added.alias("added"), "before", "is_new")
        return found.where(F.col("is_new") | (F.size("added") > 0))

    def _update(self, batch: str, pieces: DataFrame) -> None:
        write_table(pieces, self._path(batch, "touched"))
        touched = self._read(batch, "touched", TOUCHED)

        last = self.batches[-1] if self.batches else None
        grown = {row.segment: row for row in touched.groupBy("segment").agg(F.count_if("is_new").alias("new"), F.count(F.lit(1)).alias("touched")).collect()}
        known = {row.segment: row for row in self._read(last, "counts", COUNTS).collect()} if last else {}
        counts, limits, again = [], [], []
        for segment in sorted(grown.keys() | known.keys()):
            old, new = known.get(segment), grown.get(segment)
            total = (old.baskets if old else 0) + (new.new if new else 0)
            need = math.ceil(self.min_support * total)
            floor, wanted = old.floor if old else 1, max(1, math.ceil(BUFFER * need))
            if new:
                # Sets in fewer touched baskets than the limit stay below the new floor, wherever else they lie.
                short = max(math.ceil(BUFFER * self.min_support * new.touched), min(wanted, LEAST_LIMIT))
                limit = min(max(wanted - floor + 1, short), need - floor + 1)
                if limit < short:
                    again.append((segment, wanted))
                    floor = wanted
                else:
                    limits.append((segment, limit))
                    floor += limit - 1
            counts.append((segment, total, need, floor))
        stored = self._read(last, "itemsets", ITEMSETS) if last else None
        result = self._recount(touched, stored, self._limits(limits), self._limits(again), batch)
        floors = self.spark.createDataFrame(counts, _schema(COUNTS, self.segment_type))
        kept = result.join(F.broadcast(floors.select("segment", "floor")), SEGMENT).where("freq >= floor").select("segment", "items", "freq")
        write_table(kept, self._path(batch, "itemsets"))
        write_table(floors.coalesce(1), self._path(batch, "counts"))

    def _limits(self, rows: list[tuple]) -> DataFrame | None:
        return self.spark.createDataFrame(rows, f"segment {self.segment_type}, min_count bigint") if rows else None

    def _recount(self, touched: DataFrame, stored: DataFrame | None, limits: DataFrame | None, again: DataFrame | None, batch: str) -> DataFrame:
        """The itemsets with their counts after the batch."""
        now = touched.select("segment", "order_id", F.sort_array(F.concat("before", "added")).alias("items"))
        parts = []
        if stored is not None:
            kept = stored if again is None else stored.join(F.broadcast(again), SEGMENT, "left_anti")
            parts.append(_summed(kept.unionByName(_gains(touched, kept))))
        if limits is not None:
            mined = mining.mine_itemsets(now, SEGMENT, basket_key="order_id", min_counts=limits)[1]
            if stored is not None:
                fresh = mined.join(stored, ["segment", "items"], "left_anti")
                # Nothing older is read unless a set has come up that was never counted.
                mined = fresh if fresh.isEmpty() else _summed(_gains(self._baskets(batch), fresh))
            parts.append(mined)
        if again is not None:
            parts.append(mining.mine_itemsets(self._whole(batch), SEGMENT, basket_key="order_id", min_counts=again)[1])
        if not parts:
            return self.spark.createDataFrame([], _schema(ITEMSETS, self.segment_type))
        return reduce(DataFrame.unionByName, parts)

    def _whole(self, batch: str) -> DataFrame:
        pieces = self._baskets(batch)
        return pieces.groupBy("segment", "order_id").agg(F.sort_array(F.flatten(F.collect_list("added"))).alias("items"))


def _gains(pieces: DataFrame, itemsets: DataFrame) -> DataFrame:
    """How the counts of the given itemsets grew with these pieces, in rows to be summed.

    A basket's pieces tell all steps in which it grew, so over all pieces the sum is the
    whole count, and baskets need not be put together for it.
    """
    now = pieces.select("segment", "order_id", F.sort_array(F.concat("before", "added")).alias("items"))
    had = pieces.select("segment", "order_id", F.col("before").alias("items"))
    lost = mining.count_itemsets(had, itemsets, SEGMENT).withColumn("freq", -F.col("freq"))
    return mining.count_itemsets(now, itemsets, SEGMENT).unionByName(lost)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("segment", "items").agg(F.sum("freq").alias("freq"))


def _schema(columns: str, segment_type: str) -> StructType:
    return StructType.fromDDL(columns.format(segment=segment_type))
