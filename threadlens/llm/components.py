"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect neighbours of each node u to the smallest of u and its neighbours: those
    above u if ``larger``, else those below u and u itself."""
    if larger:
        sides = edges.union(edges.select("b", "a")).toDF("u", "v")
        kept = F.col("v") > F.col("u")
    else:
        sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        sides = sides.union(sides.select("u", "u").distinct())
        kept = F.lit(True)
    lowest = sides.groupBy(F.col("u").alias("of")).agg(F.min(F.least("u", "v")).alias("m"))
    return (sides.where(kept).join(lowest, F.col("u") == F.col("of"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node on an edge of ``edges`` (a, b).

    Alternates two steps that turn each component into a star around its smallest node.
    Each round is stored, and the rounds grow with the logarithm of the longest path.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "graph")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = stored(_star(_star(edges, larger=True), larger=False), "graph")
