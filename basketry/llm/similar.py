"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two texts are linked if ``100 * shared >= percent * united`` over their sets of distinct
shingles; groups are the connected components of the links.

Shingles have one order for all texts: by an estimate of how many texts hold them, rarest
first. The estimates are a fixed-size table of counts over the whole corpus; its errors cost
time, never a link. Similar texts then share shingles within short prefixes of their ordered
sets. A longer prefix makes more of those matches necessary: with ``k`` extra shingles, a
partner must share at least ``k`` of them. Each text takes the ``k`` whose estimated cost --
entries read plus candidates left to verify -- is least. What a pair must share follows from
both prefixes and sizes, and is never less than the smaller ``k`` of the two.

No group is ever paired up in full. Texts with equal sets are one class. Classes that share
many prefix shingles with the first classes of a bucket are verified against those alone, a
number of pairs in line with the entries, and merged. The join then pairs only classes that
are still in different groups, and everything it finds is verified on the whole sets. Copies that
have drifted too far apart to link would all meet there; a parity sketch of each set, which never
overstates how many shingles two sets differ in, turns them away inside the join.

A text without words has no shingles and stands alone; one with fewer words than a shingle
has its whole sequence as its only one. Rows of one id with different texts are members of
each of their groups, which their shared id does not join; such an id gets the smallest
group. Rows without an id take part, but name a group only if it has no other id.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.membership import bit_array, in_bits
from basketry.llm.words import mix, shingles, slices, string_bytes, word_hashes
from basketry.operators.graph import connected_components
from basketry.sources.storage import Stager

COUNTERS = 1 << 20
MOST_MATCHES = 8
VERIFY_COST = 20  # of verifying a candidate, in prefix entries read
SKETCH_WORDS = 16  # of 64 bits
PIVOT_SEEDS = (0, 0x5DEECE66D1234567, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51)


def _sets(texts: pa.Array, size: int):
    """The sorted distinct shingles of each text, in order."""
    raw, bounds = string_bytes(texts)
    for first, last in slices(bounds):
        words, offsets = word_hashes(raw, bounds[first : last + 1])
        for n in range(last - first):
            yield np.unique(shingles(words[offsets[n] : offsets[n + 1]], size))


def _set_id(found: np.ndarray) -> int:
    """One number for a set of shingles; 0 for the empty set."""
    return int((mix(found + np.uint64(len(found))).sum(dtype=np.uint64)).astype(np.int64)) if len(found) else 0


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether the set has an odd number of shingles there.

    Each shingle that only one of two sets holds flips one bit, so they differ in at least as many
    shingles as their sketches do in bits.
    """
    spots = (found >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(spots.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Roughly how many texts hold a shingle, by its last bits, over all texts."""

    def count(batches):
        totals = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for found in _sets(batch.column(0), size):
                np.add.at(totals, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()])], ["totals"])

    parts = docs.select("text").mapInArrow(count, "totals binary").rdd
    if not parts.getNumPartitions():
        return np.zeros(COUNTERS, dtype=np.int32)
    capped = np.iinfo(np.int32).max // 2  # keeps sums within 32 bits; only the order of counts matters

    def total(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(a, capped) + np.minimum(b, capped)

    return parts.map(lambda row: np.frombuffer(row.totals, dtype=np.int32)).treeReduce(total)


def adaptive_prefix(found: np.ndarray, counts: np.ndarray, typical: float, percent: int) -> np.ndarray:
    """The text's prefix; each shingle beyond the shortest possible one is one more that partners must share."""
    estimate = counts[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
    order = np.argsort(estimate, kind="stable")
    needed = (percent * len(found) + 99) // 100
    free = len(found) - needed
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    read = np.cumsum(np.maximum(estimate[order] - typical, 0) + 1)[free + matches - 1]
    best = int(matches[np.argmin(read + VERIFY_COST * read / matches)])
    return found[order[: free + best]]


def profile(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, set_id, n_shingles, prefix, sketch)`` for each row ``(doc_id, text)``."""
    counts = shingle_counts(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast((counts, float(counts.mean())))

    def describe(batches):
        for batch in batches:
            rows: dict[str, list] = {"set_id": [], "n_shingles": [], "prefix": [], "sketch": []}
            for found in _sets(batch.column(1), size):
                prefix = adaptive_prefix(found, *shared.value, percent) if len(found) else found
                rows["set_id"].append(_set_id(found))
                rows["n_shingles"].append(len(found))
                rows["prefix"].append(prefix.view(np.int64))
                rows["sketch"].append(parity_sketch(found))
            columns = [
                batch.column(0),
                pa.array(rows["set_id"], pa.int64()),
                pa.array(rows["n_shingles"], pa.int64()),
                pa.array(rows["prefix"], pa.list_(pa.int64())),
                pa.array(rows["sketch"], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *rows])

    schema = "doc_id bigint, set_id bigint, n_shingles bigint, prefix array<bigint>, sketch array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, schema)


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int, stage: Stager) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that are similar enough, judged on their whole sets."""
    pairs = stage(pairs, "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = profiles.join(ends, "set_id").groupBy("set_id").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("doc_id"))

    def collect(batches):
        for batch in batches:
            found = list(_sets(batch.column(0), size))
            ids = pa.array([_set_id(f) for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array([f.tobytes() for f in found], pa.binary())], ["set_id", "members"])

    # Texts let through in vain make sets that no pair asks for; the joins below drop them.
    likely = in_bits(bit_array(wanted.select(F.xxhash64("doc_id").alias("hash"))), F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))))
    sets = docs.where(likely).select("text").mapInArrow(collect, "set_id bigint, members binary")
    sets = stage(sets.dropDuplicates(["set_id"]), "sets")

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("set_id").alias("a"), F.col("members").alias("a_set"))
    right = sets.select(F.col("set_id").alias("b"), F.col("members").alias("b_set"))
    return stage(pairs.join(left, "a").join(right, "b").where(similar("a_set", "b_set")).select("a", "b"), "links")


def _shared_entries(profiles: DataFrame) -> DataFrame:
    """Prefix entries ``(shingle, place, set_id, n, length)`` of shingles that two or more classes have there."""
    classes = profiles.where("n_shingles > 0").dropDuplicates(["set_id"])
    entries = classes.select(
        F.posexplode("prefix").alias("place", "shingle"), "set_id", F.col("n_shingles").alias("n"), F.size("prefix").alias("length")
    )
    common = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    return entries.join(common.select("shingle"), "shingle")


def _least_overlap(percent: int) -> Column:
    """Shingles that classes ``a`` and ``b`` of their sizes must share to be similar."""
    return F.ceil(percent * (F.col("a_n") + F.col("b_n")) / (100 + percent) - 1e-6)


def _pivot_pairs(entries: DataFrame) -> DataFrame:
    """Classes with a few first classes of their buckets, if they share a third of the prefix with one."""
    firsts = entries.groupBy("shingle").agg(
        *[F.min(F.col("set_id").bitwiseXOR(F.lit(seed))).alias(f"p{n}") for n, seed in enumerate(PIVOT_SEEDS)]
    )
    pivots = F.array_distinct(F.array(*[F.col(f"p{n}").bitwiseXOR(F.lit(seed)) for n, seed in enumerate(PIVOT_SEEDS)]))
    return (
        entries.join(firsts.select("shingle", pivots.alias("pivots")), "shingle")
        .select("set_id", "length", F.explode("pivots").alias("pivot"))
        .where(F.col("set_id") != F.col("pivot"))
        .groupBy("set_id", "pivot", "length")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(3 * F.col("shared") >= F.col("length"))
        .select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b"))
        .distinct()
    )


def _remaining_pairs(entries: DataFrame, profiles: DataFrame, groups: DataFrame, percent: int, stage: Stager) -> DataFrame:
    """Classes of different groups that share as many prefix shingles as both their prefixes call for."""
    classes = profiles.where("n_shingles > 0").dropDuplicates(["set_id"])
    grouped = entries.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("main"), F.max("group").alias("other")).where("main != other")
    rows = stage(grouped.join(mixed.select("shingle", "main"), "shingle"), "mixed")
    # Fields of a struct are read only where the tests before them hold.
    words = [F.coalesce(F.get("sketch", F.lit(n)), F.lit(0)).alias(f"w{n}") for n in range(SKETCH_WORDS)]
    rows = rows.join(classes.select("set_id", F.struct(*words).alias("sketch")), "set_id")
    columns = ("set_id", "n", "place", "group", "sketch")
    # A bucket's main group is only ever on one side, so its members never meet each other.
    side = rows.where(F.col("group") != F.col("main")).select("shingle", *[F.col(c).alias(f"a_{c}") for c in columns])
    rest = rows.select("shingle", "main", *[F.col(c).alias(f"b_{c}") for c in columns])
    once = (F.col("b_group") == F.col("main")) | (F.col("a_set_id") < F.col("b_set_id"))
    # Nothing before the first shingle that two similar classes share is shared, so enough must follow it in both.
    overlap = _least_overlap(percent)
    first = (F.col("a_n") - F.col("a_place") >= overlap) & (F.col("b_n") - F.col("b_place") >= overlap)
    apart = reduce(add, [F.bit_count(F.col(f"a_sketch.w{n}").bitwiseXOR(F.col(f"b_sketch.w{n}"))) for n in range(SKETCH_WORDS)])
    near = apart <= F.col("a_n") + F.col("b_n") - 2 * overlap
    met = (
        side.join(rest, "shingle")
        .where((F.col("a_group") != F.col("b_group")) & once & first & near)
        .select(F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b"))
        .distinct()
    )
    ends = [
        classes.select(F.col("set_id").alias(end), F.col("n_shingles").alias(f"{end}_n"), F.col("prefix").alias(f"{end}_prefix"))
        for end in ("a", "b")
    ]
    # All that the prefix ending first shares lies in both prefixes; beyond them is at most the rest of its class.
    beyond = F.greatest(F.col("a_n") - F.size("a_prefix"), F.col("b_n") - F.size("b_prefix"))
    shared = F.size(F.array_intersect("a_prefix", "b_prefix"))
    return met.join(ends[0], "a").join(ends[1], "b").where(shared >= overlap - beyond).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")), [])
    return found.select(F.col("vertex").alias("set_id"), F.col("component").alias("group"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id of the row's group.
    """
    stage = Stager(docs.sparkSession, "similar")
    profiles = stage(profile(docs, size, percent), "profiles")
    entries = stage(_shared_entries(profiles), "entries")
    first = _verified(_pivot_pairs(entries), docs, profiles, size, percent, stage)
    merged = stage(_groups(first), "merged")
    more = _verified(_remaining_pairs(entries, profiles, merged, percent, stage), docs, profiles, size, percent, stage)
    groups = _groups(merged.select(F.col("set_id").alias("a"), F.col("group").alias("b")).unionByName(more))
    placed = profiles.select("doc_id", "set_id", "n_shingles").join(groups, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    placed = stage(placed, "placed")
    names = placed.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    # Stored first, so that the join reads plain shuffles on both sides and a large group can be split.
    return placed.join(stage(names, "names"), "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that agree in 85% of their four-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(docs, size=4, percent=85)
