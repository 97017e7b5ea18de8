"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a vertex and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """``vertex`` and ``component`` (the smallest vertex id of its component).

    Alternates large-star and small-star steps until every component is a star
    around its smallest vertex.  Rounds grow with the logarithm of the component
    size, not with its diameter, and there is no cap on them: each round either
    changes the links or ends the loop with the finished answer.  The links never
    grow beyond one per vertex and input edge, and each round's are checkpointed.
    Edges with a null end are left out; a self-loop is a component of its own.
    """
    a, b = F.col(src), F.col(dst)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    edges = cut_lineage(edges.distinct())
    links, before = edges.where("a > b"), None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    # A vertex with only a self-loop has no link; elsewhere the link decides.
    alone = edges.where("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    found = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(alone).groupBy("vertex").agg(F.min("component").alias("component"))
