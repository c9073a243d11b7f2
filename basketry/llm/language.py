"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed runs of one to three lower-cased characters, weighted by term
frequency and inverse document frequency. The document frequencies cover every
training document; the regression itself is fitted on at most ``per_language``
documents of each language (follow-the-regularised-leader, L1 and L2 penalties), and every
fifth of each language only sets the temperature that turns its scores into probabilities.

A text that is null or has no letter is ``und`` with score 0. If there is nothing to
learn from, every text is ``und``. Extra columns pass through.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.learning import FollowTheLeader, held_out, pack, softmax, unpack

BITS = 18
PER_LANGUAGE = 1000
UNDETERMINED = "und"
_MIX = np.uint32(0x9E3779B1)


def character_features(text: str) -> np.ndarray:
    """The hashed feature of every run of one, two and three characters of a text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    one = codes * _MIX
    two = (one[:-1] ^ codes[1:]) * _MIX
    three = (two[:-1] ^ codes[2:]) * _MIX
    return np.concatenate([one, two, three]) >> np.uint32(32 - BITS)


@dataclass
class Model:
    languages: list[str]
    slots: np.ndarray  # feature -> row of weights; row 0 is zero
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found = self.slots[character_features(text)]
        chances = softmax(self.weights[found].sum(axis=0, dtype=np.float64) / len(found) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, over all rows, and the number of texts."""

    def count(batches):
        totals = np.zeros((1 << BITS) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals[np.unique(character_features(text.as_py()))] += 1
                totals[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()])], ["totals"])

    parts = docs.where(F.length("text") > 0).select("text").mapInArrow(count, "totals binary").rdd
    if parts.isEmpty():
        return np.zeros(1 << BITS, dtype=np.int64), 0
    totals = parts.map(lambda row: np.frombuffer(row.totals, dtype=np.int64)).treeReduce(np.add)
    return totals[:-1], int(totals[-1])


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Learn from ``docs(doc_id, text, lang)``; rows without a language or text are left out."""
    docs = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    frequency, texts = document_frequencies(docs)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Only hashes low enough to be chosen are ranked, so a language with very many rows makes no large group.
    rank = (F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5) * F.col("rows")
    rows = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    chosen = (
        docs.select("doc_id", "lang")
        .join(F.broadcast(rows), "lang")  # one row for each language, as the model has
        .where(rank <= 2 * per_language + 100)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang", "place")
        .distinct()
    )

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([pack(*np.unique(character_features(t.as_py()), return_counts=True)) for t in texts], pa.binary())

    # An id with several texts stands for its smallest, so repeated ids cannot swell the sample.
    known = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("place").alias("place"), F.min("text").alias("text"))
    sample = known.select("place", "lang", features("text").alias("features"))
    rows = sorted(sample.collect(), key=lambda row: (row.place, row.lang))
    languages = sorted({row.lang for row in rows})
    if not languages:
        return Model([], np.zeros(1 << BITS, np.int32), np.zeros((1, 1), np.float32), 1.0)
    rarity = np.log((1 + texts) / (1 + frequency)) + 1
    fitted, checked, seen = [], [], Counter()
    for row in rows:
        indices, counts = unpack(row.features)
        seen[row.lang] += 1
        part = fitted if seen[row.lang] % 5 else checked
        part.append((indices, counts / counts.sum() * rarity[indices] * 10, languages.index(row.lang)))
    checked = checked or fitted
    learner = FollowTheLeader(1 << BITS, len(languages), rate=1.0, l1=0.05, l2=0.1)
    for _ in range(2):
        for example in fitted:
            learner.learn(*example)
    weights = learner.weights()
    used = np.flatnonzero(weights.any(axis=1))
    slots = np.zeros(1 << BITS, dtype=np.int32)
    slots[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(used) + 1, len(languages)), dtype=np.float32)
    table[1:] = weights[used] * rarity[used, None] * 10
    scores = np.array([values @ weights[indices] for indices, values, _ in checked])
    targets = np.array([target for _, _, target in checked])
    return Model(languages, slots, table, best_temperature(scores, targets))


def best_temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the scores that makes the known answers likeliest."""

    def loss(temperature: float) -> float:
        chances = softmax(scores / temperature)[np.arange(len(targets)), targets]
        return -float(np.log(np.maximum(chances, 1e-12)).mean())

    return min((math.exp(k / 8) for k in range(-24, 25)), key=loss)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    return docs.withColumn("__language", predict(text)).withColumns(
        {"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")}
    ).drop("__language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
