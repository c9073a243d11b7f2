"""Removal of long repeated byte strings, found through a logarithmic family of suffix indexes.

Every byte of a text that lies in a string of ``LENGTH`` bytes which also starts anywhere
else -- in another text or elsewhere in the same one -- is removed. Strings are judged on the
input, and none crosses from one text into the next.

Not every suffix is indexed. Each start of a ``LENGTH``-byte string belongs to an anchor: the
place in its first ``REACH`` bytes whose next eight bytes hash lowest. Equal strings have equal
anchors. Starts of one anchor are taken together in blocks of up to ``BLOCK``, whose strings all
contain the same core, and a block stands for the suffix that begins with its core. A new batch
of texts becomes an array of those suffixes, sorted by (a hash of) the core. It is
merge-scanned against the existing levels, which shows the cores that occur in both, and joins
the family as a level of its own; while the two newest levels are of equal rank they merge
into one. A family over ``n`` batches has at most ``log2(n) + 1`` levels.

Blocks with a repeated core are then settled exactly: equal blocks at once, the few that differ
at their ends string by string. Rows of any group are counted by partial sums, never gathered.

Null is an empty text; a text shorter than ``LENGTH`` bytes stays whole. Repeated rows are
copies of each other. Extra columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.membership import bit_array, in_bits, let
from basketry.llm.words import mix, slices, string_bytes
from basketry.sources.storage import Stager

LENGTH = 400
REACH = 376
BLOCK = 100
BATCHES = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer."""
    return np.ndarray(shape=(max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))


def anchors(words: np.ndarray) -> np.ndarray:
    """For every start, the place in its first ``REACH`` bytes with the lowest hash, the first of equals."""
    width, size = REACH - 7, 1
    hashed = words * _STEP
    hashed = (hashed ^ (hashed >> np.uint64(32))) * _STEP
    least = (hashed & _HIGH) | np.arange(len(words), dtype=np.uint64)
    count = len(least) - width + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return (np.minimum(least[:count], least[width - size : width - size + count]) & ~_HIGH).astype(np.int64)


def hash_ranges(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range, all of at least eight bytes."""
    found = mix(seeds.astype(np.uint64) * _STEP + (ends - starts).astype(np.uint64))
    longest = int((ends - starts).max()) if len(starts) else 0
    for offset in range(0, longest, 8):
        found = (found ^ words[np.minimum(starts + offset, ends - 8)]) * _STEP
        found ^= found >> np.uint64(29)
    return mix(found)


def blocks(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The blocks of starts of all texts in ``data``: their text, first and last start, core and whole hash."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = eights(padded)
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return {"text": empty, "first": empty, "last": empty, "core": empty, "whole": empty}
    anchor = anchors(words)[: len(data) - LENGTH + 1]
    start = np.arange(len(anchor))
    text = np.searchsorted(bounds, start, side="right") - 1
    part = (anchor - start) // BLOCK
    inside = start + LENGTH <= bounds[text + 1]
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(opens & inside)
    closes = np.append(opens[1:], True) | np.append(~inside[1:], True)
    last = np.flatnonzero(closes & inside)
    near = anchor[first] - part[first] * BLOCK
    core = hash_ranges(words, near, near + LENGTH - BLOCK + 1, part[first])
    whole = hash_ranges(words, first, last + LENGTH, anchor[first] - first)
    return {"text": text[first], "first": first, "last": last, "core": core.view(np.int64), "whole": whole.view(np.int64)}


def indexed_suffixes(docs: DataFrame) -> DataFrame:
    """``(key, first, last, core, whole)`` for every block of ``docs(key, text)``."""

    def index(batches):
        for batch in batches:
            raw, bounds = string_bytes(batch.column(1))
            for low, high in slices(bounds):
                found = blocks(raw[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
                offset = bounds[low + found["text"]] - bounds[low]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(low + found["text"])),
                        pa.array(found["first"] - offset),
                        pa.array(found["last"] - offset),
                        pa.array(found["core"]),
                        pa.array(found["whole"]),
                    ],
                    ["key", "first", "last", "core", "whole"],
                )

    return docs.select("key", "text").mapInArrow(index, "key bigint, first bigint, last bigint, core bigint, whole bigint")


class SuffixFamily:
    """Sorted arrays of the cores seen so far, in levels of geometrically growing rank."""

    def __init__(self, spark: SparkSession):
        self.stage = Stager(spark, "suffixes")
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    def add(self, cores: DataFrame) -> None:
        """Index a batch ``(core)`` and note the cores it repeats or shares with earlier batches."""
        array = cores.groupBy("core").agg((F.count(F.lit(1)) > 1).alias("again"))
        array = self.stage(array.sortWithinPartitions("core"), "batch")
        self.repeated.append(array.where("again").select("core"))
        array = array.select("core")
        for _, level in self.levels:
            self.repeated.append(array.join(level, "core", "left_semi"))
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            array = array.unionByName(self.levels.pop()[1]).distinct()
            rank += 1
        if rank:
            array = self.stage(array.sortWithinPartitions("core"), "level")
        self.levels.append((rank, array))

    def repeats(self) -> DataFrame:
        """Every core that occurs more than once."""
        found = self.repeated[0]
        for more in self.repeated[1:]:
            found = found.unionByName(more)
        return found.distinct()


def repeated_spans(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``(key, spans)``: the byte ranges ``(start, end)`` of repeated strings in ``docs(key, text)``.

    Ranges may overlap. Both their starts and their ends ascend, as blocks of starts never overlap.
    """
    stage = Stager(docs.sparkSession, "spans")
    entries = stage(indexed_suffixes(docs).withColumn("batch", F.pmod(F.hash("key"), F.lit(batches))), "entries")
    family = SuffixFamily(docs.sparkSession)
    for batch in range(batches):
        family.add(entries.where(F.col("batch") == batch).select("core"))
    # Stored first, so that the join reads plain shuffles on both sides and a core behind many rows can be split.
    repeats = stage(family.repeats(), "repeats")
    candidates = stage(entries.drop("batch").join(repeats, "core"), "candidates")

    # Equal blocks repeat each other; one of them stands for all when blocks of a core differ.
    wholes = candidates.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "first", "last")).alias("one")
    )
    wholes = stage(wholes, "wholes")
    settled = candidates.join(wholes.where("times > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    mixed = wholes.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    open_blocks = wholes.join(mixed.select("core"), "core").select("one.*", "times").groupBy("key").agg(
        F.collect_list(F.struct("first", "last", "times")).alias("blocks")
    )

    def strings(batches):
        for batch in batches:
            raw, bounds = string_bytes(batch.column(1))
            for n, found in enumerate(batch.column(2)):
                words = eights(np.concatenate([raw[bounds[n] : bounds[n + 1]], np.zeros(8, np.uint8)]))
                first, last, times = (found.values.field(name).to_numpy() for name in ("first", "last", "times"))
                starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
                times = np.repeat(times, last + 1 - first)
                hashes = hash_ranges(words, starts, starts + LENGTH, np.zeros(len(starts)))
                key = pa.array(np.full(len(starts), batch.column(0)[n].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [key, pa.array(starts), pa.array(times), pa.array(hashes.view(np.int64))], ["key", "start", "times", "string"]
                )

    open_blocks = stage(open_blocks, "open")
    likely = in_bits(bit_array(open_blocks.select(F.col("key").alias("hash"))), F.col("key"))
    texts = docs.where(likely).dropDuplicates(["key"]).join(open_blocks, "key").select("key", "text", "blocks")
    single = stage(texts.mapInArrow(strings, "key bigint, start bigint, times bigint, string bigint"), "strings")
    again = single.groupBy("string").agg(F.sum("times").alias("times")).where("times > 1").select("string")
    found = single.where("times = 1").join(stage(again, "again"), "string", "left_semi")
    spans = settled.select("key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")).unionByName(
        found.select("key", "start", (F.col("start") + LENGTH).alias("end"))
    )
    return spans.distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes of each text."""
    key = F.xxhash64(doc_id, text)
    spans = repeated_spans(docs.select(key.alias("key"), F.col(text).alias("text")))

    joined = docs.withColumn("__key", key).join(spans.select(F.col("key").alias("__key"), F.col("spans").alias("__spans")), "__key", "left")
    # Texts stay with Spark: batches of them, handed to Python and back, would take much memory beside the join's.
    data, zero = F.coalesce(text, F.lit("")).cast("binary"), F.lit(0).cast("bigint")
    ends, starts = F.col("__spans.end"), F.col("__spans.start")
    runs = F.arrays_zip(F.concat(F.array(zero - 1), ends).alias("end"), starts.alias("start"))
    left = F.arrays_zip(F.concat(F.array(zero), ends).alias("start"), F.concat(starts, F.array("n_bytes")).alias("end"))
    ranges = F.filter(left, lambda piece: piece["start"] < piece["end"])

    def joined_pieces(whole: Column) -> Column:
        cut = lambda piece: F.substring(whole, (piece["start"] + 1).cast("int"), (piece["end"] - piece["start"]).cast("int"))
        return F.unhex(F.array_join(F.transform(ranges, lambda piece: F.hex(cut(piece))), ""))

    kept = F.when(F.col("__spans").isNull(), data).otherwise(let(data, joined_pieces))
    found = F.coalesce(F.array_size(F.filter(runs, lambda run: run["end"] < run["start"])), F.lit(0)).cast("bigint")
    return (
        joined.withColumn("n_bytes", F.octet_length(data).cast("bigint"))
        .withColumn("__kept", kept)
        .withColumns({"n_removed": F.col("n_bytes") - F.octet_length("__kept"), "n_spans": found, "kept": F.col("__kept")})
        .drop("__key", "__kept", "__spans")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
