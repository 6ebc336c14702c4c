"""Connected components of a large undirected graph, by alternating star contraction.

Every round links each node's larger neighbours to its smallest neighbour, then each
node's smaller neighbours to the smallest one, until nothing changes; the graph is then
a set of stars around the smallest node of each component. Rounds are stored in the
shared checkpoint folder, only a count returns to the driver, and a node with very many
neighbours is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.llm.tables import salted_lookup, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node that can be reached. Loops, repeated edges and
    edges with a null end are ignored, so a node without another edge is not returned.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return salted_lookup(both.where("b > a"), least, "a", F.col("b")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = edges.where("a != b")
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = salted_lookup(edges, least, "a", F.col("b")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
