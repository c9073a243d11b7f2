"""Shared parts of the text classifiers: held-out split, bounded samples, sparse online learning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fixed quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, target)`` of at most ``rows`` labelled documents outside the held-out quarter.

    The rows are chosen by a hash of their id, so every run takes the same ones. An id
    labelled both ways counts as 1, and one with several texts stands for its smallest.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("target"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "target").agg(F.min("text").alias("text"))


def pack(indices: np.ndarray, counts: np.ndarray) -> bytes:
    return np.concatenate([indices.astype(np.uint32), counts.astype(np.uint32)]).tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(packed, dtype=np.uint32)
    return both[: len(both) // 2], both[len(both) // 2 :].astype(np.float64)


class FollowTheLeader:
    """Softmax regression trained example by example with the follow-the-regularised-leader rule.

    Every coordinate has its own learning rate; ``l1`` keeps coordinates at exactly zero
    until the evidence for them outweighs it, ``l2`` shrinks the others.
    """

    def __init__(self, features: int, classes: int, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.sums[indices], self.squares[indices]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, indices: np.ndarray, values: np.ndarray, target: int) -> None:
        weights = self.weights(indices)
        error = softmax(values @ weights)
        error[target] -= 1
        slope = values[:, None] * error[None, :]
        squares = self.squares[indices]
        step = (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate
        self.sums[indices] += slope - step * weights
        self.squares[indices] = squares + slope**2


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)
