"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridwalk.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of ``links(a, b)`` with the smallest key of its component.

    Returns (key, root), one row per key that has a link to another key. Every
    round links each key's larger neighbours to its smallest neighbour, then
    each key's smaller neighbours to the smallest of them, until nothing
    changes; the number of rounds grows with the logarithm of the longest chain.
    No task holds all neighbours of a key. Null keys and links from a key to
    itself are left out; an empty table gives an empty one.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = edges.checkpoint()
    before = _signature(edges)
    while True:
        edges = _link_to_smallest(_link_to_smallest(edges, larger=True), larger=False).checkpoint()
        after = _signature(edges)
        if after == before:
            return (edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
                    .union(edges.select("b", "b")).distinct())
        before = after


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges have a > b. Move each key's larger (or smaller) neighbours to the
    smallest key among itself and its neighbours."""
    if larger:
        seen = edges.union(edges.select("b", "a")).toDF("key", "other")
    else:
        seen = edges.toDF("key", "other")
    least = seen.groupBy("key").agg(F.min("other").alias("least")).select(
        F.col("key"), F.least("key", "least").alias("least"))
    moved = seen.join(least, "key")
    if larger:
        moved = moved.where("other > key").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
                 .union(least.select("key", "least")))
    return moved.where("a <> b").distinct()


def _signature(edges: DataFrame):
    """Number of edges and a sum over them that changes with any of them."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
