"""Fingerprints of texts: what they count, and how their likeness behaves."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from basketry.llm import fingerprints
from basketry.llm.words import string_bytes


def prose(seed, count):
    # Made-up words: each seed has a vocabulary of its own.
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(80)]
    return " ".join(draw.choice(words) for _ in range(count))


def test_triplets_are_counted_within_texts_only(monkeypatch):
    texts = ["abcabc", "", "ab", None, "漢字", "abc", "x" * 40]
    raw, bounds = string_bytes(pa.array(texts).slice(0))
    whole = fingerprints.triplet_counts(raw, bounds)
    assert whole.sum(axis=1).tolist() == [max(0, len((t or "").encode()) - 2) for t in texts]
    assert (whole[0] >= whole[5]).all() and whole[6].max() == 38
    for size in (1, 2, 3, 5, 8):
        monkeypatch.setattr(fingerprints, "SLICE_BYTES", size)
        assert (fingerprints.triplet_counts(raw, bounds) == whole).all()


def test_likeness_falls_with_the_changed_part(spark):
    rows = []
    for n in range(30):
        words, other = prose(n, 400).split(), prose(n + 1000, 400).split()
        rows.append((" ".join(words), *(" ".join(words[:keep] + other[keep:]) for keep in (400, 380, 300, 200, 0))))
    texts = spark.createDataFrame(rows, "text string, same string, a string, b string, c string, other string")
    printed = texts.select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in texts.columns])
    scores = printed.select(*[fingerprints.likeness("text", c) for c in ("same", "a", "b", "c", "other")]).collect()
    found = np.array([list(row) for row in scores])
    assert (found[:, 0] == 1).all() and (found >= 0).all()
    assert (np.diff(found.mean(axis=0)) < 0).all() and (found[:, 3] > found[:, 4]).mean() >= 0.9


def test_odd_texts(spark):
    rows = [(None,), ("",), ("a",), ("é",), ("x" * 1_000_000,), ("y",), ("y",)]
    docs = spark.createDataFrame(rows, "text string").select("text", fingerprints.fingerprint("text").alias("print"))
    found = docs.collect()
    assert found[0].print == found[1].print and found[5].print == found[6].print
    assert len({len(row.print) for row in found}) == 1
    assert docs.limit(0).select(fingerprints.likeness("print", "print")).collect() == []
    assert docs.select(fingerprints.likeness("print", F.lit(None).cast("string"))).first()[0] is None
