"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Every passage is encoded from
its form -- kinds of characters, word lengths, repeated words -- by a small learnt layer.
Gated attention weights, learnt from document labels alone, say how much each passage
counts; the weighted mean of the encodings is scored. Memory grows with one slice of
texts, never with a document's number of passages beyond that.

An empty or null text is one passage without words. Without any label every score is 0.5.
Extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.learning import labelled_sample, held_out
from basketry.llm.words import SPACE, slices, string_bytes, word_hashes

PASSAGE_WORDS = 64
SAMPLE_ROWS = 4000
CUT_OFF = 0.7
ENCODED = 12
STEPS = 200

_KINDS = np.zeros((256, 6), dtype=np.float32)  # capitals, small letters, digits, marks, bars, line ends
for _column, _members in enumerate((range(65, 91), range(97, 123), range(48, 58), (), b"|", b"\n")):
    _KINDS[list(_members), _column] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()], 3] = 1
FORMS = _KINDS.shape[1] + 5


def passage_forms(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of measures per passage of the texts, and the n + 1 offsets of each text's passages."""
    words, offsets = word_hashes(raw, bounds)
    counts = np.diff(offsets)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    edges = np.concatenate([[0], np.cumsum(passages)])
    text = np.repeat(np.arange(len(counts)), passages)
    nth = np.arange(edges[-1]) - edges[text]
    first = offsets[text] + nth * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, offsets[text + 1])
    size = np.maximum(last - first, 1).astype(float)
    forms = np.zeros((len(text), FORMS))
    if len(words):
        data = raw[int(bounds[0]) : int(bounds[-1])]
        inside = ~SPACE[data]
        cuts = bounds - bounds[0]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        inner = cuts[(cuts > 0) & (cuts < len(data))]
        opens[inner] = inside[inner]
        starts = np.append(np.flatnonzero(opens), len(data))
        ends = np.where(last < offsets[text + 1], starts[last], cuts[text + 1])
        length = np.maximum(ends - starts[first], 1)
        for k in range(_KINDS.shape[1]):
            total = np.concatenate([[0], np.cumsum(_KINDS[data, k], dtype=np.float64)])
            forms[:, k] = (total[ends] - total[np.minimum(starts[first], ends)]) / length
        forms[:, -5] = length / size / 10
        for k, gap in enumerate((1, 2, 3)):
            again = np.concatenate([np.zeros(gap), words[gap:] == words[:-gap]]) if len(words) > gap else np.zeros(len(words))
            total = np.concatenate([[0], np.cumsum(again)])
            forms[:, k - 4] = (total[last] - total[np.minimum(first + gap, last)]) / size
    forms[:, -1] = np.log1p(last - first) / 5
    forms[last <= first] = 0
    return forms, edges


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Model:
    """Parameters by name: encoder, the two attention gates, attention and output."""

    centre: np.ndarray
    spread: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, forms: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        x = (forms - self.centre) / self.spread
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        t, g = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        pull = np.exp(np.clip((t * g) @ p["attend"], -30, 30))
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        share = pull / np.add.reduceat(pull, edges[:-1])[owner]
        bag = np.add.reduceat(h * share[:, None], edges[:-1])
        return {"x": x, "h": h, "t": t, "g": g, "share": share, "owner": owner, "bag": bag,
                "score": _sigmoid(bag @ p["out"] + p["out_bias"])}

    def slopes(self, forms: np.ndarray, edges: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parts, self.forward(forms, edges)
        error = (f["score"] - targets) / len(targets)
        back = (error[:, None] * p["out"])[f["owner"]]
        h, t, g, share = f["h"], f["t"], f["g"], f["share"]
        pull = (h * back).sum(axis=1)
        pull = share * (pull - np.add.reduceat(share * pull, edges[:-1])[f["owner"]])
        by_t = pull[:, None] * p["attend"] * g * (1 - t**2)
        by_g = pull[:, None] * p["attend"] * t * g * (1 - g)
        by_h = (share[:, None] * back + by_t @ p["value"].T + by_g @ p["gate"].T) * (1 - h**2)
        return {
            "encode": f["x"].T @ by_h,
            "encode_bias": by_h.sum(axis=0),
            "value": h.T @ by_t,
            "gate": h.T @ by_g,
            "attend": (t * g).T @ pull,
            "out": f["bag"].T @ error,
            "out_bias": error.sum(keepdims=True),
        }


def fit(forms: np.ndarray, edges: np.ndarray, targets: np.ndarray, steps: int = STEPS) -> Model:
    """Fit by Adam over all bags at once, with a little weight decay."""
    draw = np.random.default_rng(7)
    size = {"encode": (FORMS, ENCODED), "encode_bias": ENCODED, "value": (ENCODED, ENCODED), "gate": (ENCODED, ENCODED),
            "attend": ENCODED, "out": ENCODED, "out_bias": 1}
    parts = {k: draw.normal(0, 0.3, s) for k, s in size.items()}
    model = Model(forms.mean(axis=0), forms.std(axis=0) + 0.01, parts)
    mean = {k: np.zeros(s) for k, s in size.items()}
    square = {k: np.zeros(s) for k, s in size.items()}
    for step in range(1, steps + 1):
        for k, slope in model.slopes(forms, edges, targets).items():
            slope = slope + 1e-4 * parts[k]
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.001 * (slope**2 - square[k])
            parts[k] -= 0.03 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(sample: DataFrame) -> Model | None:
    """Learn from ``sample(doc_id, text, target)``, whose size the caller bounds."""

    @F.arrow_udf("binary")
    def measure(texts: pa.Array) -> pa.Array:
        raw, bounds = string_bytes(texts)
        out: list[bytes] = []
        for first, last in slices(bounds):
            forms, edges = passage_forms(raw, bounds[first : last + 1])
            out += [forms[edges[n] : edges[n + 1]].astype(np.float32).tobytes() for n in range(last - first)]
        return pa.array(out, pa.binary())

    rows = sample.select("doc_id", "target", measure("text").alias("forms")).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row.doc_id, row.forms))
    bags = [np.frombuffer(row.forms, dtype=np.float32).reshape(-1, FORMS) for row in rows]
    edges = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit(np.concatenate(bags).astype(float), edges, np.array([float(row.target) for row in rows]))


def score_quality(docs: DataFrame, model: Model | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([0.5] * len(texts), pa.float64())
        raw, bounds = string_bytes(texts)
        runs = [passage_forms(raw, bounds[first : last + 1]) for first, last in slices(bounds)]
        return pa.array(np.concatenate([[], *(shared.value.forward(*run)["score"] for run in runs)]), pa.float64())

    return docs.withColumn(score, judge(text))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(labelled_sample(docs, labels, "quality", SAMPLE_ROWS))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT_OFF).cast("int").alias("predicted")
    )
