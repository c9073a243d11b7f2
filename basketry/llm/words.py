"""Vectorised hashing of the words of many texts at once, for use inside Arrow tasks.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D; A-Z count as a-z. UTF-8 never reuses those bytes inside a character,
so texts are hashed as bytes without being decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # texts are hashed in runs of about this many bytes

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``limit`` bytes; a longer text is a run of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def word_hashes(raw: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and the n + 1 offsets of each text's words.

    ``gaps`` marks the byte values that separate words.
    """
    low, high = int(bounds[0]), int(bounds[-1])
    data, cuts = raw[low:high], bounds - low
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    gap = gaps[data]
    opens = ~gap
    opens[1:] &= gap[:-1]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    opens[inner] = ~gap[inner]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    # A word's value is the sum of its bytes' values, each scaled by its place in the word.
    values = _BYTE[data]
    values[gap] = 0
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    place[gap] = 0
    values *= _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, cuts).astype(np.int64)


def _powers(count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count - 1, _BASE, dtype=np.uint64))])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter sequence is one shingle, none gives none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    out = words[:count].copy()
    for k in range(1, size):
        out = mix(out + _BASE) + words[k : k + count]
    return mix(out + np.uint64(size))
