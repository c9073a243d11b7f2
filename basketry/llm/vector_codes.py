"""Short codes for vectors: each vector is cut into parts, and each part named by its nearest codebook entry.

Components become the integers ``floor(4096 * x)``, so codebooks and errors are exact and do not
depend on the order of rows. Codebooks start from the vectors with the smallest ids and are
moved to the (floored) means of the parts nearest to them, a fixed number of times.

The distinct parts of a block of rows form a trie in lexicographic order. It is walked depth
first with the squared distances to all entries added up along the path, so parts that begin
alike share that work; a leaf takes the nearest entry and adds its components, weighted by how
many rows hold the part. Each task hands on one sum per entry and component, however many rows
it has, so a part that a third of all rows hold costs no more than any other.

Left out are vectors that are null or hold null or non-finite components, and those whose length
differs from that of the kept vector with the smallest id or cannot be cut into equal parts.
Components are held within +-2**27 after scaling, so that no sum overflows. Repeated rows and ids
each get their code; ties go to the entry with the lower index. No rows give no codes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.storage import Stager

SCALE = 4096
MOST = 1 << 27
SUBTREE = 4096  # leaves at most that are walked level by level, all at once


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """The integer components of non-null vectors of one length."""
    values = np.asarray(vectors.flatten().cast(pa.float64())).reshape(len(vectors), width)
    return np.clip(np.floor(SCALE * values), -MOST, MOST).astype(np.int64)


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and for each row its place among them."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    opens = np.ones(len(rows), dtype=bool)
    opens[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    leaf = np.empty(len(rows), dtype=np.int64)
    leaf[order] = np.cumsum(opens) - 1
    return rows[opens], leaf


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each leaf of the trie, and its squared distance."""
    nearest = np.zeros(len(leaves), dtype=np.int64)
    least = np.zeros(len(leaves), dtype=np.int64)
    width = leaves.shape[1]

    def expand(low: int, high: int, depth: int, distance: np.ndarray) -> None:
        rows = leaves[low:high]
        opens = np.arange(high - low) == 0
        node, distances = np.zeros(high - low, dtype=np.int64), distance[None, :]
        for level in range(depth, width):
            opens[1:] |= rows[1:, level] != rows[:-1, level]
            first = np.flatnonzero(opens)
            distances = distances[node[first]] + (rows[first, level][:, None] - entries[None, :, level]) ** 2
            node = np.cumsum(opens) - 1
        nearest[low:high] = distances.argmin(axis=1)[node]
        least[low:high] = distances.min(axis=1)[node]

    def walk(low: int, high: int, depth: int, distance: np.ndarray) -> None:
        # Neighbouring small branches are expanded together, a large one is walked by itself.
        ends = np.append(np.flatnonzero(np.diff(leaves[low:high, depth])) + 1 + low, high) if depth < width else np.array([high])
        while low < high:
            fitting = int(np.searchsorted(ends, low + SUBTREE, side="right"))
            if fitting and ends[fitting - 1] > low:
                expand(low, ends[fitting - 1], depth, distance)
                low = ends[fitting - 1]
            else:
                walk(low, ends[fitting], depth + 1, distance + (leaves[low, depth] - entries[:, depth]) ** 2)
                low = ends[fitting]

    if len(leaves):
        walk(0, len(leaves), 0, np.zeros(len(entries), dtype=np.int64))
    return nearest, least


def usable(vectors: DataFrame, vec_id: str, vector: str, parts: int) -> tuple[DataFrame, np.ndarray | None]:
    """The rows that take part, and the integer components of the first of them (none: no rows)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    first = kept.orderBy(vec_id, vector).select(F.size(vector)).first()
    return (kept, None) if first is None else (kept.where(F.size(vector) == first[0]), first[0])


def train_codebooks(vectors: DataFrame, vec_id: str, vector: str, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of shape (parts, entries, components of a part) for usable vectors."""
    starts = [row[0] for row in vectors.orderBy(vec_id, vector).select(vector).limit(entries).collect()]
    books = scaled(pa.array(starts, pa.list_(pa.float64())), width).reshape(len(starts), parts, -1).transpose(1, 0, 2)
    size = width // parts

    def build(batches):
        for batch in batches:
            rows = scaled(batch.column(0), width).reshape(-1, parts, size)
            for part in range(parts if len(rows) else 0):
                leaves, leaf = distinct_parts(rows[:, part])
                yield pa.RecordBatch.from_pydict(
                    {"part": [part], "leaves": [leaves.astype(np.int32).tobytes()], "weights": [np.bincount(leaf).astype(np.int32).tobytes()]}
                )

    tries = Stager(vectors.sparkSession, "vector-codes")(
        vectors.select(vector).mapInArrow(build, "part bigint, leaves binary, weights binary"), "tries"
    )

    def moved(books: np.ndarray) -> np.ndarray:
        def add_up(batches):
            counts, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
            for batch in batches:
                for part, leaves, weights in zip(*(column.to_pylist() for column in batch.columns)):
                    leaves = np.frombuffer(leaves, dtype=np.int32).reshape(-1, size).astype(np.int64)
                    weights = np.frombuffer(weights, dtype=np.int32).astype(np.int64)
                    nearest, _ = nearest_entries(leaves, books[part])
                    np.add.at(counts[part], nearest, weights)
                    np.add.at(sums[part], nearest, leaves * weights[:, None])
            used = np.flatnonzero(np.repeat(counts.ravel(), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(np.repeat(counts.ravel(), size)[used]), pa.array(sums.ravel()[used])], ["spot", "rows", "total"]
            )

        found = tries.mapInArrow(add_up, "spot bigint, rows bigint, total bigint").groupBy("spot").agg(F.sum("rows"), F.sum("total"))
        out = books.copy()
        for spot, rows, total in found.collect():
            out.reshape(-1)[spot] = total // rows
        return out

    for _ in range(rounds):
        books = moved(np.ascontiguousarray(books))
    return np.ascontiguousarray(books)


def code_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """The usable rows with ``code`` (one entry index for each part) and ``error``, and the codebooks.

    ``error`` is the squared distance between the scaled vector and the one its code stands for.
    """
    kept, width = usable(vectors, vec_id, vector, parts)
    blank = kept.withColumn("code", F.array().cast("array<int>")).withColumn("error", F.lit(0).cast("bigint"))
    if width is None:
        return blank, np.zeros((parts, 0, 0), dtype=np.int64)
    books = train_codebooks(kept, vec_id, vector, width, parts, entries, rounds)

    @F.arrow_udf("code array<int>, error bigint")
    def coded(column: pa.Array) -> pa.Array:
        rows = scaled(column, width).reshape(len(column), parts, -1)
        codes, errors = np.zeros((len(rows), parts), dtype=np.int32), np.zeros(len(rows), dtype=np.int64)
        for part in range(parts):
            leaves, leaf = distinct_parts(rows[:, part])
            nearest, least = nearest_entries(leaves, books[part])
            codes[:, part] = nearest[leaf]
            errors += least[leaf]
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(errors)], ["code", "error"])

    found = kept.withColumn("__coded", coded(vector))
    return found.withColumn("code", F.col("__coded.code")).withColumn("error", F.col("__coded.error")).drop("__coded"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's code of 8 parts, its error, and the error of all rows with its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    found, books = code_vectors(vectors, vector="embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    stage = Stager(spark, "embedding-codes")
    digits = F.transform("code", lambda n: F.lower(F.lpad(F.hex(n), 2, "0")))
    codes = stage(found.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"), "codes")
    # Stored first, so that a label with very many rows can be split in the join.
    totals = stage(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "totals")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
