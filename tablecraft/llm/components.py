"""Connected components of a graph of fingerprints, with every step a join or an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """(node, root): each node of ``links`` (a, b) with the smallest node that it is linked to.

    Each round replaces every link by links to the smallest neighbour, first from the larger and
    then from the smaller side, until only stars remain; the number of rounds grows with the
    logarithm of the longest path. A node with many links costs one partial row per task. Links
    are written to the shared checkpoint folder after each round.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    while True:
        # Every node's larger neighbours are linked to its smallest neighbour (itself included).
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Every node and its smaller neighbours are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        after = small.select("link.*").where("a <> b").distinct().checkpoint()
        changed = after.exceptAll(edges).unionByName(edges.exceptAll(after))
        edges, done = after, changed.isEmpty()
        if done:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
