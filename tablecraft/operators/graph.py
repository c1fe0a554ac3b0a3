"""Route-network analysis on the airport graph.

The graph is undirected: one edge per distinct pair of different codes that appear as the
two ends of a movement. Edges are deduplicated with a partial aggregation first, so the
iterative steps below run over distinct routes, never over movement rows. Each iteration
is a join plus an aggregation; the frontier and labels are checkpointed to the shared
checkpoint folder every round so the lineage (and the plan) stays short however many
rounds the graph needs, and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root


def undirected_edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct directed pairs (src, dst) in both directions for rows where a and b differ."""
    pairs = df.select(F.col(a).alias("src"), F.col(b).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    # Normalise each pair once so both directions deduplicate together, then mirror it.
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    undirected = pairs.select(lo.alias("u"), hi.alias("v")).distinct()
    return undirected.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        undirected.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _materialise(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and checkpoints it, cutting its lineage; the cache is released."""
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def hop_distance(edges: DataFrame, start: str) -> DataFrame:
    """Breadth-first search: (code, hops) for every code reachable from ``start``.

    ``start`` itself is returned with 0 hops. Each round checkpoints only the new frontier;
    the visited set is the union of the checkpointed frontiers, so no round recomputes an
    earlier one. Rounds equal the largest distance found.
    """
    spark = _spark(edges)
    checkpoint_root(spark)
    edges = _materialise(edges.select("src", "dst"))
    frontier = spark.createDataFrame([(start, 0)], "code string, hops int")
    levels = [frontier]
    visited = frontier.select("code")
    hops = 0
    while True:
        hops += 1
        reached = (
            frontier.join(edges, frontier["code"] == edges["src"])
            .select(F.col("dst").alias("code"))
            .distinct()
            .join(visited, "code", "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        cached = reached.persist()
        if cached.isEmpty():
            cached.unpersist()
            break
        frontier = cached.checkpoint(eager=True)
        cached.unpersist()
        levels.append(frontier)
        visited = visited.unionByName(frontier.select("code"))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def connected_components(edges: DataFrame) -> DataFrame:
    """(code, component, component_size): each code labelled by the smallest code it connects to.

    Min-label propagation with pointer jumping: every round each code takes the smallest of
    its own label, its neighbours' labels and the label of the code its label names. Labels
    only ever name codes of the same network and only decrease, and the round count grows
    with the logarithm of the network diameter rather than the diameter itself. It stops
    when no label changes.
    """
    spark = _spark(edges)
    checkpoint_root(spark)
    edges = _materialise(edges.select("src", "dst"))
    labels = _materialise(
        edges.select(F.col("src").alias("code")).distinct().withColumn("component", F.col("code"))
    )
    while True:
        offered = (
            edges.join(labels, edges["src"] == labels["code"])
            .select(F.col("dst").alias("code"), F.col("component").alias("offer"))
            .groupBy("code")
            .agg(F.min("offer").alias("offer"))
        )
        propagated = labels.join(offered, "code", "left").select(
            "code",
            F.col("component").alias("previous"),
            F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("label"),
        )
        hops = labels.select(F.col("code").alias("label"), F.col("component").alias("jump"))
        updated = _materialise(
            propagated.join(hops, "label", "left").select(
                "code",
                F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("component"),
                "previous",
            )
        )
        labels = updated.select("code", "component")
        if updated.where(F.col("component") < F.col("previous")).isEmpty():
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, "component").select("code", "component", "component_size")


def node_importance(
    edges: DataFrame, source: str, target: str, weight: str, damping: float = 0.85, error: float = 1e-5, rounds_at_once: int = 12
) -> DataFrame:
    """(code, score): the share of visits of each node by one who follows edges in proportion to their weight.

    With probability 1 - ``damping``, and from nodes without edges, the walk goes on at any node with equal
    chances. ``edges`` are distinct and their weights positive. Both cases give every node the same
    amount, so scores are found for an amount of 1 and divided by their sum. Rounds go on until no
    score can change by more than a share of ``error``; several rounds are one plan.
    """
    checkpoint_root(edges.sparkSession)
    out = edges.groupBy(source).agg(F.sum(weight).alias("out"))
    steps = edges.join(out, source).select(
        F.col(source).alias("from"), F.col(target).alias("to"), (damping * F.col(weight) / F.col("out")).alias("share")
    )
    codes = steps.select(F.explode(F.array("from", "to")).alias("code")).distinct()
    # A step of every node to itself that passes nothing on keeps nodes that no edge leads to.
    steps = steps.unionByName(codes.select(F.col("code").alias("from"), F.col("code").alias("to"), F.lit(0.0).alias("share"))).checkpoint()
    scores = codes.withColumn("score", F.lit(1.0)).checkpoint()
    left = damping**rounds_at_once
    while True:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(rounds_at_once):
            passed = steps.join(scores.withColumnRenamed("code", "from"), "from").groupBy(F.col("to").alias("code"))
            scores = passed.agg((1 + F.sum(F.col("score") * F.col("share"))).alias("score"))
        scores = scores.checkpoint()
        # All changes to come add up to less than those of the last rounds times this factor; no score is below 1.
        state = scores.join(before, "code").agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("changed"), F.sum("score").alias("total")).first()
        if (state["changed"] or 0) * left / (1 - left) <= error:
            return scores.select("code", (F.col("score") / F.lit(state["total"] or 1.0)).alias("score"))
