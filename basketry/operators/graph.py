"""Connected components of large graphs, by alternating star contractions.

Each pass points the neighbours of every vertex at the smallest vertex it knows: first its
larger neighbours, then its smaller ones. Chains halve from pass to pass, and the passes end
only when every vertex points straight at the smallest vertex of its component. Minima are
aggregated before each shuffle, so a vertex with very many neighbours needs no large group.
Every pass is staged as a table, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Stager


def connected_components(edges: DataFrame, segment: list[str]) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``edges`` holds ``(*segment, src, dst)``; edges are undirected. Returns
    ``(*segment, vertex, component, size)``.
    """
    stage = Stager(edges.sparkSession, "components")
    given = stage(edges.select(*segment, "src", "dst").distinct(), "edges")
    links = _downward(given.where(F.col("src") != F.col("dst")), segment)
    mark = None
    while True:
        links = stage(_small_stars(_large_stars(links, segment), segment), "stars")
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*segment, "src", "dst").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    ends = given.select(*segment, F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    roots = links.select(*segment, F.col("src").alias("vertex"), F.col("dst").alias("root"))
    labels = ends.join(roots, [*segment, "vertex"], "left").select(
        *segment, "vertex", F.coalesce("root", "vertex").alias("component")
    )
    labels = stage(labels, "labels")
    sizes = labels.groupBy(*segment, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [*segment, "component"]).select(*segment, "vertex", "component", "size")


def _downward(edges: DataFrame, segment: list[str]) -> DataFrame:
    """Every edge once, from its larger to its smaller vertex."""
    return edges.select(
        *segment, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()


def _large_stars(links: DataFrame, segment: list[str]) -> DataFrame:
    """Point every vertex's larger neighbours at the smallest vertex among it and its neighbours."""
    both = links.unionByName(links.select(*segment, F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy(*segment, "src").agg(F.min("dst").alias("least"))
    larger = links.select(*segment, F.col("dst").alias("src"), F.col("src").alias("far"))
    return larger.join(least, [*segment, "src"]).select(
        *segment, F.col("far").alias("src"), F.least("src", "least").alias("dst")
    ).distinct()


def _small_stars(links: DataFrame, segment: list[str]) -> DataFrame:
    """Point every vertex and its smaller neighbours at the smallest of them."""
    least = links.groupBy(*segment, "src").agg(F.min("dst").alias("least"))
    moved = links.join(least, [*segment, "src"]).where(F.col("dst") != F.col("least"))
    return (
        moved.select(*segment, F.col("dst").alias("src"), F.col("least").alias("dst"))
        .unionByName(least.select(*segment, "src", F.col("least").alias("dst")))
        .distinct()
    )
