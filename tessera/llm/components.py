"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    """Each vertex with its neighbours and the least id among them and itself."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every vertex of ``edges`` (a, b); the component is its least id.

    Alternating star contraction: a large-star step hangs each vertex's larger
    neighbours under its least neighbour, a small-star step does the same for
    the smaller ones, until every component is one star.  The number of edges
    never grows, vertices of any degree are aggregated before they are joined, and each round is checkpointed.
    Self-links and repeated edges are allowed; an empty table gives an empty result.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    vertices = materialize(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    edges, before = edges.filter("a <> b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = _nearest(large)
        small = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        edges = materialize(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    return vertices.join(edges.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("component"))
