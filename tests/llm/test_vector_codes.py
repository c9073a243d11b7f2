"""Codebooks, codes and errors against a direct calculation on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import vector_codes


def direct(points, parts, entries, rounds):
    cut = np.floor(4096 * points).astype(np.int64).reshape(len(points), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def distances():
        return ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=-1)

    for _ in range(rounds):
        nearest = distances().argmin(axis=-1)
        for part in range(parts):
            for entry in range(books.shape[1]):
                members = cut[nearest[:, part] == entry, part]
                if len(members):
                    books[part, entry] = members.sum(axis=0) // len(members)
    return distances().argmin(axis=-1).tolist(), distances().min(axis=-1).sum(axis=1).tolist(), books


@pytest.mark.parametrize("subtree", [1, 7, 4096])
def test_walking_the_trie_finds_the_nearest_entry(monkeypatch, subtree):
    monkeypatch.setattr(vector_codes, "SUBTREE", subtree)
    draw = np.random.default_rng(2)
    leaves, leaf = vector_codes.distinct_parts(draw.integers(-3, 3, size=(500, 4)))
    entries = draw.integers(-3, 3, size=(6, 4))
    distances = ((leaves[:, None] - entries[None]) ** 2).sum(axis=-1)
    nearest, least = vector_codes.nearest_entries(leaves, entries)
    assert (nearest == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
    assert len(np.unique(leaves, axis=0)) == len(leaves) and leaf.max() == len(leaves) - 1


@pytest.mark.parametrize("count", [5, 400])
def test_codes_match_a_direct_calculation(spark, count):
    points = np.random.default_rng(1).normal(size=(count, 12))
    points[count // 2 :: 3] = points[0]  # a vector that many rows share
    odd = [(9001, None), (9002, [None] * 12), (9003, [float("nan")] * 12), (9004, [float("inf")] * 12), (9005, [1.0] * 8), (9006, [])]
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").repartition(5).withColumn("error", F.lit("x"))
    found, books = vector_codes.code_vectors(vectors, parts=4, entries=8, rounds=3)
    codes, errors, want = direct(points, 4, 8, 3)
    assert (books == want).all()
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {n: (codes[n], errors[n]) for n in range(count)}


def test_no_usable_vectors_give_no_codes(spark):
    vectors = spark.createDataFrame([(1, None), (2, [float("nan")] * 8)], "vec_id bigint, vector array<double>")
    found, books = vector_codes.code_vectors(vectors)
    assert found.collect() == [] and books.size == 0
    assert {"code", "error"} <= set(found.columns)
