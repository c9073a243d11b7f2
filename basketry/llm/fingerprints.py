"""Fixed-size fingerprints of texts that stay alike when the texts do.

Every run of three bytes is hashed into one of ``BUCKETS`` counters. A fingerprint keeps, for
each counter, only the quartile it lies in among all of them (two bits), and the text's length
on a logarithmic scale (one byte). Both change little when a part of the text does, and do not
depend on where in the text that part is.

``likeness`` compares two fingerprints: 1 minus the sum of all quartile differences and of the
length difference, in relation to the largest possible sum. So it lies between 0 and 1.

Null counts as an empty text. Equal texts have equal fingerprints; texts of fewer than three
bytes have no triplets and differ by length alone. The likeness to a null fingerprint is null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.words import SLICE_BYTES, string_bytes

BUCKETS = 512
LENGTH_STEPS = 8  # of the length code, for each doubling of the length
MOST_LENGTH = 64  # length steps that count as entirely different


def triplet_counts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many byte triplets of each text fall into each bucket."""
    counts = np.zeros((len(bounds) - 1, BUCKETS), dtype=np.int64)
    for low in range(int(bounds[0]), int(bounds[-1]) - 2, SLICE_BYTES):
        high = min(low + SLICE_BYTES, int(bounds[-1]) - 2)
        data = raw[low : high + 2].astype(np.uint32)
        triplets = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        bucket = (triplets * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(BUCKETS)
        # The texts that this run of bytes touches; a triplet belongs to one only if it ends there.
        first = int(np.searchsorted(bounds, low, side="right")) - 1
        last = int(np.searchsorted(bounds, high, side="left"))
        starts, ends = bounds[first:last], bounds[first + 1 : last + 1]
        owner = np.repeat(np.arange(last - first), np.minimum(ends, high) - np.maximum(starts, low))
        inside = np.arange(low, high) + 2 < ends[owner]
        spots = owner[inside] * BUCKETS + bucket[inside]
        counts[first:last] += np.bincount(spots, minlength=(last - first) * BUCKETS).reshape(-1, BUCKETS)
    return counts


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, in hexadecimal digits."""
    raw, bounds = string_bytes(texts)
    counts = triplet_counts(raw, bounds)
    ordered = np.sort(counts, axis=1)
    quartile = sum((counts > ordered[:, [BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    packed = quartile.reshape(len(counts), BUCKETS // 4, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    length = np.minimum(np.rint(LENGTH_STEPS * np.log2(1 + np.diff(bounds))), 255).astype(np.uint8)
    return pa.array([bytes([n]).hex() + row.tobytes().hex() for n, row in zip(length, packed)], pa.string())


def _codes(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length codes and quartiles of some fingerprints."""
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), dtype=np.uint8).reshape(len(fingerprints), -1)
    quartiles = raw[:, 1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3
    return raw[:, 0].astype(np.int64), quartiles.reshape(len(raw), -1).astype(np.int64)


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1."""
    known = np.asarray(one.is_valid()) & np.asarray(other.is_valid())
    found = np.zeros(len(one))
    if known.any():
        (length, quartile), (other_length, other_quartile) = (_codes(side.filter(pa.array(known))) for side in (one, other))
        apart = np.abs(quartile - other_quartile).sum(axis=1) + np.minimum(np.abs(length - other_length), MOST_LENGTH)
        found[known] = 1 - apart / (3 * BUCKETS + MOST_LENGTH)
    return pa.array(found, pa.float64(), mask=~known)
