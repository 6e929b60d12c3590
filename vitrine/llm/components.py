"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph: (node, label), one label per component.

    ``edges`` has the columns a and b (long). In each pass every node takes the
    smallest label next to it and the edges are rewritten between the new
    labels, so the graph shrinks until no edge is left. Each pass is two
    grouped minima and joins; a hub's neighbours are combined before they are
    shuffled. Loops and repeated edges are harmless; nodes without an edge to
    another node are not returned. An empty table gives an empty result.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smaller = staged(both.groupBy(F.col("a").alias("old"))
                         .agg(F.least(F.min("a"), F.min("b")).alias("new")), "labels")
        if labels is None:
            labels = smaller.select(F.col("old").alias("node"), F.col("new").alias("label"))
        else:
            labels = labels.join(smaller, labels.label == smaller.old, "left").select(
                "node", F.coalesce("new", "label").alias("label"))
        labels = staged(labels, "components")
        to = smaller.select(F.col("old").alias("b"), F.col("new").alias("to"))
        edges = staged(
            edges.join(smaller, edges.a == smaller.old).select(F.col("new").alias("a"), "b")
            .join(to, "b").select("a", F.col("to").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
