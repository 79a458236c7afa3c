"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns ``a`` and ``b``, any orderable type):
    ``node`` and ``root``, the smallest node that it is connected to.

    Each round a node takes the smallest root among its own and its
    neighbours', and then the root of that root, so chains shorten to a
    fraction of their length in each round.  Labels are written to the
    checkpoint folder after every round.  A node with very many edges is one
    key of a plain join, which adaptive execution may split, and its incoming
    labels are reduced before they are shuffled."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a != b").distinct().checkpoint(eager=True)
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = roots.select("node", F.least("node", "near").alias("root")).checkpoint(eager=True)
    while True:
        offered = both.join(roots, both.a == roots.node).groupBy(F.col("b").alias("node")).agg(F.min("root").alias("offer"))
        nearer = roots.join(offered, "node").select("node", F.least("root", "offer").alias("root"), F.col("root").alias("old"))
        nearer = nearer.checkpoint(eager=True)
        if nearer.where("root != old").isEmpty():
            return roots
        of_root = nearer.select(F.col("node").alias("root"), F.col("root").alias("root_of_root"))
        roots = nearer.join(of_root, "root").select("node", F.col("root_of_root").alias("root")).checkpoint(eager=True)
