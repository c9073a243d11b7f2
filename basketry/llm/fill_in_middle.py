"""Fill-in-middle transformation: texts cut in three and put in an order that asks for the middle.

A text is cut at two places between its units: characters, words or lines. The parts are then
written as ``<P>prefix<S>suffix<M>middle`` or ``<S>suffix<P>prefix<M>middle``; some texts stay
plain, and so do all that are empty or hold a marker themselves. ``restored`` gives the text back.

Both cuts are found in a wavelet matrix over the classes of the text's bytes. A class says what
begins at a byte: nothing (inside a character), a character, a word, a line. How many units begin
before a place is the sum of the ranks of the classes that open one; bisection on that sum gives
the place of any boundary. One matrix serves a run of texts at once, each text being a range of it.

Which text is cut where depends only on its id and ``seed``. Null counts as an empty text. Repeated
rows each get their (equal) result, a null id counts as an empty one, and other columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.words import SPACE, slices, string_bytes

INSIDE, CHARACTER, WORD, LINE, LINE_WORD = range(5)  # what begins at a byte
CLASS_BITS = 3
OPENING = {
    "characters": (CHARACTER, WORD, LINE, LINE_WORD),
    "words": (WORD, LINE_WORD),
    "lines": (LINE, LINE_WORD),
}
MARKERS = ("<P>", "<S>", "<M>")


class BitRanks:
    """A sequence of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of classes that counts each class before any place, in one step for each bit."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for shift in reversed(range(CLASS_BITS)):
            ones = (classes >> shift & 1).astype(bool)
            self.levels.append((shift, BitRanks(ones), len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, wanted: int, places: np.ndarray) -> np.ndarray:
        """How often class ``wanted`` occurs before each place."""
        start = np.zeros(1, dtype=np.int64)
        for shift, ranks, zeros in self.levels:
            if wanted >> shift & 1:
                start, places = zeros + ranks.ones(start), zeros + ranks.ones(places)
            else:
                start, places = start - ranks.ones(start), places - ranks.ones(places)
        return places - start

    def openings(self, unit: str, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place."""
        classes = OPENING[unit]
        if 2 * len(classes) <= LINE_WORD + 1:
            return sum(self.rank(c, places) for c in classes)
        return places - sum(self.rank(c, places) for c in range(LINE_WORD + 1) if c not in classes)


def byte_classes(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """What begins at each byte of some texts; ``cuts`` are the places where texts begin or end."""
    opens_text = np.zeros(len(data) + 1, dtype=bool)
    opens_text[cuts] = True
    opens_text = opens_text[:-1]
    gap = SPACE[data]
    opens_word = ~gap
    opens_word[1:] &= gap[:-1]
    opens_word |= opens_text & ~gap
    opens_line = opens_text.copy()
    opens_line[1:] |= data[:-1] == ord("\n")
    classes = np.where(data & 0xC0 == 0x80, INSIDE, CHARACTER)
    classes = np.where(opens_word, WORD, classes)
    return np.where(opens_line, np.where(opens_word, LINE_WORD, LINE), classes).astype(np.uint8)


def unit_places(matrix: WaveletMatrix, unit: str, starts: np.ndarray, ends: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """Where the unit after the first ``skip`` ones begins in each range; its end if there is none, its start for 0."""
    base = matrix.openings(unit, starts)
    low, high = starts.copy(), ends.copy()
    while (low < high).any():
        middle = (low + high) // 2
        begun = matrix.openings(unit, np.minimum(middle + 1, ends)) - base > skip
        high = np.where(begun, middle, high)
        low = np.where(begun | (low >= high), low, middle + 1)
    return np.where(skip == 0, starts, low)


def cuts(unit: str):
    """A function of columns: ``(units, first, last, first_byte, last_byte)`` of each text.

    It takes the text and two non-negative numbers; each number's remainder by ``units + 1``
    is how many units come before a cut.
    """
    types = {name: pa.int64() for name in ("units", "first", "last", "first_byte", "last_byte")}

    @F.arrow_udf(", ".join(f"{name} bigint" for name in types))
    def place(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        raw, bounds = string_bytes(texts)
        draws = [np.asarray(column.cast(pa.int64())) for column in (one, other)]
        parts = []
        for begin, end in slices(bounds):
            low = bounds[begin]
            places = bounds[begin : end + 1] - low
            matrix = WaveletMatrix(byte_classes(raw[low : bounds[end]], places))
            units = np.diff(matrix.openings(unit, places))
            picked = np.sort([draw[begin:end] % (units + 1) for draw in draws], axis=0)
            found = [unit_places(matrix, unit, places[:-1], places[1:], skip) - places[:-1] for skip in picked]
            parts.append(np.stack([units, *picked, *found]))
        columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(types), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(types))

    return place


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digits, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)]


def fill_in_middle(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    unit: str = "characters",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """The documents with ``form`` (plain, psm or spm), ``output``, and the ``cuts`` in units and bytes."""
    one, other, plain, order = draws(F.col(doc_id), seed)
    known = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | known.contains(marker)
    form = (
        F.when((known == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    raw = known.cast("binary")
    first, last = (F.col(f"cuts.{end}_byte").cast("int") for end in ("first", "last"))
    prefix = F.substring(raw, F.lit(1), first)
    middle = F.substring(raw, first + 1, last - first)
    suffix = F.substring(raw, last + 1, F.octet_length(raw))
    p, s, m = (F.lit(marker.encode()) for marker in MARKERS)
    output = (
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle).cast("string"))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle).cast("string"))
        .otherwise(known)
    )
    return docs.withColumn("cuts", cuts(unit)(F.col(text), one, other)).withColumn("form", form).withColumn("output", output)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. Only plain texts hold markers of their own."""
    head = F.substring_index(output, "<M>", 1)
    middle = F.substring_index(output, "<M>", -1)
    prefix_first = F.concat(F.substring_index(F.substr(head, F.lit(4)), "<S>", 1), middle, F.substring_index(head, "<S>", -1))
    suffix_first = F.concat(F.substring_index(head, "<P>", -1), middle, F.substring_index(F.substr(head, F.lit(4)), "<P>", 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document is cut, with digests of its rearranged and its restored text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = F.col("form") != "plain"
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("cuts.units").alias("n"),
        "form",
        F.when(cut, F.col("cuts.first")).alias("prefix_chars"),
        F.when(cut, F.col("cuts.last") - F.col("cuts.first")).alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
