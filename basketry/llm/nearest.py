"""Approximate nearest neighbours: one navigable small-world graph per shard.

Distinct vectors are dealt into shards of about ``shard_size`` by a hash, so a
vector that many rows share is one node of one graph. Every shard's hierarchical
graph is stored as flat neighbour arrays in a table under the shared checkpoint
folder. Blocks of queries are then searched in every shard, and the shards'
nearest are merged with exact distances.

Vectors that are null, all zero, or hold a null or non-finite component take no
part. Vectors of different lengths are never compared. Rows with the same id and
vector count once. A query's own id is never among its neighbours.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from basketry.sources.storage import Stager

SHARD_SIZE = 4096
BLOCK_SIZE = 1024
LINKS = 16  # links of a node on the upper levels; twice as many on the lowest
BUILD_WIDTH = 64
SEARCH_WIDTH = 96

INDEX = "dims int, shard int, nodes int, top int, entry int, vectors binary, neighbours binary, ids array<array<bigint>>"


class Graph:
    """A hierarchical navigable small-world graph over the rows of ``vectors``.

    ``neighbours[level, node]`` lists a node's links, padded with -1.
    """

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray, top: int, entry: int):
        self.exact = vectors
        self.vectors = vectors.astype(np.float32)
        self.neighbours, self.top, self.entry = neighbours, top, entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int) -> Graph:
        count = len(vectors)
        draws = 1 - np.random.default_rng(seed).random(count)
        levels = (-np.log(draws) / math.log(LINKS)).astype(int)
        graph = cls(vectors, np.full((levels.max() + 1, count, 2 * LINKS), -1, np.int32), int(levels[0]), 0)
        for node in range(1, count):
            graph._insert(node, int(levels[node]))
        return graph

    def _insert(self, node: int, level: int) -> None:
        query = self.vectors[node]
        near = [(self._distances(query, np.array([self.entry]))[0], self.entry)]
        for layer in range(self.top, level, -1):
            near = self._walk(query, near, 1, layer)
        for layer in range(min(level, self.top), -1, -1):
            near = self._walk(query, near, BUILD_WIDTH, layer)
            room = 2 * LINKS if layer == 0 else LINKS
            chosen = self._spread(near, LINKS)
            self.neighbours[layer, node, : len(chosen)] = chosen
            for other in chosen:
                self._link(layer, other, node, room)
        if level > self.top:
            self.top, self.entry = level, node

    def _link(self, layer: int, node: int, new: int, room: int) -> None:
        links = self.neighbours[layer, node]
        free = np.flatnonzero(links[:room] < 0)
        if len(free):
            links[free[0]] = new
            return
        around = np.append(links[:room], new)
        distances = self._distances(self.vectors[node], around)
        kept = self._spread(sorted(zip(distances.tolist(), around.tolist())), room)
        links[:] = -1
        links[: len(kept)] = kept

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` near nodes, first those that are nearer to the new node than to each other."""
        if len(near) <= most:
            return [n for _, n in near]
        nodes = np.array([n for _, n in near])
        own = np.array([d for d, _ in near])
        points = self.vectors[nodes]
        squares = np.einsum("ij,ij->i", points, points)
        between = squares[:, None] + squares[None, :] - 2 * points @ points.T
        hidden = np.zeros(len(nodes), dtype=bool)
        kept: list[int] = []
        for n in range(len(nodes)):
            if not hidden[n]:
                kept.append(n)
                if len(kept) == most:
                    break
                hidden |= between[n] < own
        if len(kept) < most:
            kept += [n for n in range(len(nodes)) if n not in set(kept)][: most - len(kept)]
        return nodes[kept].tolist()

    def _distances(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        gaps = self.vectors[nodes] - query
        return np.einsum("ij,ij->i", gaps, gaps)

    def _walk(self, query: np.ndarray, starts: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes that a best-first walk over one layer finds, nearest first."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[[n for _, n in starts]] = True
        ahead = list(starts)
        heapq.heapify(ahead)
        found = [(-d, n) for d, n in starts]
        heapq.heapify(found)
        links = self.neighbours[layer]
        while ahead:
            distance, node = heapq.heappop(ahead)
            if len(found) >= width and distance > -found[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            for d, n in zip(self._distances(query, around).tolist(), around.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (-d, n))
                    heapq.heappush(ahead, (d, n))
                elif d < -found[0][0]:
                    heapq.heapreplace(found, (-d, n))
                    heapq.heappush(ahead, (d, n))
        return sorted((-d, n) for d, n in found)

    def search(self, query: np.ndarray, count: int, width: int = SEARCH_WIDTH) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found and their exact distances."""
        point = query.astype(np.float32)
        near = [(self._distances(point, np.array([self.entry]))[0], self.entry)]
        for layer in range(self.top, 0, -1):
            near = self._walk(point, near, 1, layer)
        nodes = np.array([n for _, n in self._walk(point, near, max(width, count), 0)])
        distances = np.sqrt(((self.exact[nodes] - query) ** 2).sum(axis=1))
        order = np.argsort(distances, kind="stable")[:count]
        return nodes[order], distances[order]


def usable(vector: str) -> F.Column:
    """Whether a vector can be compared: present, finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row per shard, holding its graph, for rows ``(vec_id, vector array<double>)``.

    A vector that many ids share keeps its ``copies`` smallest ids.
    """
    stage = Stager(vectors.sparkSession, "neighbours")
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        vectors.distinct()
        .withColumn("place", F.row_number().over(same))
        .where(F.col("place") <= copies)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = stage(distinct, "distinct")
    shards = max(1, math.ceil(distinct.count() / shard_size))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.map(lambda i: i[0]))
        points = np.stack(rows["vector"].to_numpy())
        graph = Graph.build(points, seed=int(rows["shard"].iloc[0]))
        return pd.DataFrame(
            {
                "dims": rows["dims"].iloc[:1].to_numpy(),
                "shard": rows["shard"].iloc[:1].to_numpy(),
                "nodes": [len(rows)],
                "top": [graph.top],
                "entry": [graph.entry],
                "vectors": [points.tobytes()],
                "neighbours": [graph.neighbours.tobytes()],
                "ids": [rows["ids"].tolist()],
            }
        )

    dealt = distinct.select(
        F.size("vector").alias("dims"),
        F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
        "vector",
        "ids",
    )
    return stage(dealt.groupBy("dims", "shard").applyInPandas(build, INDEX), "graphs")


def search_index(index: DataFrame, queries: DataFrame, count: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The ``count`` nearest ids of each query ``(query_id, vector)``, merged over all shards."""
    blocks = max(1, math.ceil(queries.count() / block_size))
    dealt = (
        queries.distinct()
        .withColumn("dims", F.size("vector"))
        .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        .groupBy("dims", "block")
        .agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("vector").alias("points"))
    )
    shards = index.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    tasks = dealt.join(shards, "dims").withColumn("shard", F.explode("shards")).drop("shards")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        for row in rows.itertuples():
            points = np.frombuffer(row.vectors, dtype=np.float64).reshape(row.nodes, row.dims)
            links = np.frombuffer(row.neighbours, dtype=np.int32).reshape(-1, row.nodes, 2 * LINKS)
            graph = Graph(points, links, row.top, row.entry)
            for query, point in zip(row.query_ids, row.points):
                for node, distance in zip(*graph.search(np.asarray(point), count + 1)):
                    for other in row.ids[node]:
                        if other != query:
                            out["query_id"].append(query)
                            out["vec_id"].append(other)
                            out["score"].append(distance)
        return pd.DataFrame(out)

    found = (
        tasks.join(index, ["dims", "shard"])
        .groupBy("dims", "shard", "block")
        .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def nearest_vectors(spark: SparkSession, tables_dir: str, count: int = 10, every: int = 100) -> DataFrame:
    """The nearest vectors of every ``every``-th id, searched among all other rows."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable("embedding"))
    vectors = table.select("vec_id", F.col("embedding").cast(T.ArrayType(T.DoubleType())).alias("vector"))
    index = build_index(vectors, copies=count + 1)
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return search_index(index, queries, count).select("query_id", "rank", "vec_id", "score")
