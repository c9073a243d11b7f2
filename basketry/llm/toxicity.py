"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, word pairs, and pairs with one or two words
between them, hashed into a fixed number of places; A-Z count as a-z and ASCII
punctuation separates words. The regression is fitted by follow-the-regularised-leader on
at most ``rows`` labelled documents. Its L1 penalty is higher than what a feature of one
document can gather in all passes, so single documents are not learnt by heart. The few
weights left are broadcast as pairs of place and weight.

An empty or null text gets the score of a text without known features, and so does every
text if there are no labels: then 0.5. Extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.learning import FollowTheLeader, held_out, labelled_sample
from basketry.llm.words import PUNCTUATION, mix, slices, string_bytes, word_hashes

BITS = 20
SAMPLE_ROWS = 8000
CUT_OFF = 0.3
PASSES = 3
PENALTY = 4.0


def gram_places(words: np.ndarray) -> np.ndarray:
    """Places of all words, pairs and skip-grams of one text; place 0 is left for the bias."""
    grams = [words]
    for gap in (1, 2, 3):
        if len(words) > gap:
            grams.append(mix(words[:-gap] + np.uint64(gap)) + words[gap:])
    hashed = mix(np.concatenate(grams)) >> np.uint64(64 - BITS)
    return np.maximum(hashed, np.uint64(1)).astype(np.int64)


def texts_places(texts: pa.Array):
    """The places of each text of a column, in order."""
    raw, bounds = string_bytes(texts)
    for first, last in slices(bounds):
        words, offsets = word_hashes(raw, bounds[first : last + 1], PUNCTUATION)
        for n in range(last - first):
            yield gram_places(words[offsets[n] : offsets[n + 1]])


@dataclass
class Model:
    places: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BITS)
        table[self.places] = self.weights
        return table


def train(sample: DataFrame) -> Model:
    """Learn from ``sample(doc_id, text, target)``, whose size the caller bounds."""

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(p).astype(np.uint32).tobytes() for p in texts_places(texts)], pa.binary())

    rows = sample.select("doc_id", "target", features("text").alias("features")).collect()
    rows.sort(key=lambda row: (row.doc_id * 2654435761 % 2**32, row.features))
    learner = FollowTheLeader(1 << BITS, 2, rate=1.0, l1=PENALTY, l2=0.0)
    for _ in range(PASSES):
        for row in rows:
            places = np.concatenate([[0], np.frombuffer(row.features, dtype=np.uint32)]).astype(np.int64)
            learner.learn(places, np.ones(len(places)), int(row.target))
    weights = learner.weights() @ np.array([-1.0, 1.0])
    places = np.flatnonzero(weights[1:]) + 1
    return Model(places, weights[places], float(weights[0]))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        table = shared.value.table()
        sums = [shared.value.bias + table[np.unique(p[table[p] != 0])].sum() for p in texts_places(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -500, 500))), pa.float64())

    return docs.withColumn(score, judge(text))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT_OFF).cast("int").alias("predicted")
    )
