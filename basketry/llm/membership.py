"""A constant array of bits that keeps most rows out of a join they would not survive.

Its size is fixed when it is built. With more keys than it has room for, it fills up and lets
more rows through, so the join behind it stays right at any size and only meets more rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 13  # of 64 bits
MOST_WORDS = 1 << 18
BITS_PER_KEY = 12


def words_for(keys: int) -> int:
    """The size of an array that ``keys`` values leave at most a tenth full, up to ``MOST_WORDS``."""
    return min(max(WORDS, 1 << (keys * BITS_PER_KEY // 64).bit_length()), MOST_WORDS)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def bit_array(hashes: DataFrame, size: int = WORDS) -> Column:
    """A constant array with one bit set for each value of the column ``hash``."""
    spot = F.pmod("hash", F.lit(64 * size))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (spot % 64).cast("int"))
    words = [0] * size
    for row in hashes.groupBy(F.floor(spot / 64).cast("int").alias("word")).agg(F.bit_or(one).alias("bits")).collect():
        words[row.word] = row.bits
    # Parsing a constant is done once, by the optimizer; a constant per word would bloat the plan.
    return F.from_json(F.lit(json.dumps(words)), "array<bigint>")


def in_bits(bits: Column, value: Column, size: int = WORDS) -> Column:
    """Whether the array of ``size`` words may hold ``value``."""
    return let(
        F.pmod(value, F.lit(64 * size)).cast("int"),
        lambda spot: F.getbit(F.get(bits, F.shiftright(spot, 6)), spot.bitwiseAND(63)) == 1,
    )
