"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round every node merges with its smallest neighbour, and what that one
    merges with. Only edges between what has not merged yet go on to the next round, so
    the graph shrinks quickly. Neighbours are folded before every shuffle, so a node with very
    many costs each task one row.
    """
    edges, labels = stored(_between(edges.select(F.col("a").alias("x"), F.col("b").alias("y"))), "edges"), None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("next")), "steps")
        further = steps.select(F.col("a").alias("next"), F.col("next").alias("merged"))
        merges = stored(steps.join(further, "next").select("a", "merged"), "merges")
        if labels is None:
            labels = merges.select(F.col("a").alias("node"), F.col("merged").alias("component"))
        else:
            moved = labels.join(merges.withColumnRenamed("a", "component"), "component", "left")
            labels = stored(moved.select("node", F.coalesce("merged", "component").alias("component")), "labels")
        left, right = (merges.select(F.col("a").alias(end), F.col("merged").alias(to)) for end, to in (("a", "x"), ("b", "y")))
        edges = stored(_between(edges.join(left, "a").join(right, "b")), "edges")
    return labels


def _between(pairs: DataFrame) -> DataFrame:
    """Every edge between different ends once, the smaller end first."""
    return pairs.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
