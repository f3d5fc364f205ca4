"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); a component's id is its smallest node.

    Each pass merges every node into the neighbour that comes first in a fresh pseudo-random order, and edges are
    rewritten between the merged nodes, so that even long chains vanish in a logarithmic number of passes.  Edges
    from a node to itself and repeated edges are harmless; without edges between two nodes the result is empty.
    """
    edges = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "edges")
    labels = None
    turn = 0
    while not edges.isEmpty():
        def rank(column: str):
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("order"), F.col(column).alias("node"))
        both = edges.union(edges.select("b", "a"))
        merged = written(both.groupBy("a").agg(F.least(F.min(rank("b")), F.first(rank("a")))["node"].alias("into")),
                         "merged")
        if labels is None:
            labels = merged.select(F.col("a").alias("node"), F.col("into").alias("root"))
        else:
            labels = written(labels.join(merged.withColumnRenamed("a", "root"), "root", "left")
                             .select("node", F.coalesce("into", "root").alias("root")), "labels")
        edges = written(edges.join(merged.withColumnRenamed("into", "x"), "a")
                        .join(merged.select(F.col("a").alias("b"), F.col("into").alias("y")), "b")
                        .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                        .distinct(), "edges")
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
