"""Connected components and PageRank over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.salting import HotKeys, hot_keys, lookup_join, salted_join
from kickstand.sources.scratch import materialize

_STEPS_BETWEEN_CHECKS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column undirected edge list with its `component`, the smallest node id in it.

    Nodes whose only edges are self-loops or have a null endpoint are omitted. Uses the alternating large-star,
    small-star algorithm (Kiveris et al., 2014). The edge count never grows, and long chains shrink by a constant
    factor in each iteration. Edges are always oriented from the larger node id to the smaller.
    """
    valid_edges = edges.toDF("node", "other").filter(F.col("node") != F.col("other"))
    oriented_edges = valid_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        oriented_edges = materialize(oriented_edges.distinct())
        symmetric_edges = oriented_edges.union(oriented_edges.select("other", "node"))
        min_node = F.least("node", F.min("other")).alias("lowest")
        nodes = materialize(
            symmetric_edges.groupBy("node").agg(min_node, F.count("*").alias("degree"))
        )
        # Converged once every component is a star: no node with a smaller neighbour has any other neighbour.
        if nodes.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", F.col("lowest").alias("component"))
        hot_nodes = hot_keys(nodes.select("node", "degree"))
        oriented_edges = _small_star(
            _large_star(oriented_edges, nodes, hot_nodes), hot_nodes
        )


def _large_star(edges: DataFrame, nodes: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = salted_join(
        edges, nodes.select(F.col("node").alias("other"), "lowest"), "other", hot_nodes
    )
    return edges_with_min.select("node", F.col("lowest").alias("other"))


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = salted_join(
        edges,
        edges.groupBy("node").agg(F.min("other").alias("lowest")),
        "node",
        hot_nodes,
    )
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges_with_min.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, with a total (L1) error of at most `tolerance`.

    With probability `damping`, the random walk follows an outgoing edge (`source`, `target`, `weight`) chosen by
    weight. Otherwise it teleports to a random node. Dangling nodes always teleport. Both endpoints of every edge must
    be in `nodes`.

    Each iteration is a join and a sum. Every few iterations, the incoming teleport mass is reset to match the outgoing
    mass. This removes the slowest-decaying error term, so a well-connected graph converges in a few dozen iterations.
    """
    weights = materialize(
        edges.groupBy(F.col("source").alias("node"), "target").agg(
            F.sum("weight").alias("weight")
        )
    )
    out_weights = materialize(
        weights.groupBy("node").agg(F.sum("weight").alias("leaving"))
    )
    transition_prob = (damping * F.col("weight") / F.col("leaving")).alias("chance")
    transitions = materialize(
        lookup_join(weights, out_weights, "node").select(
            "node", "target", transition_prob
        )
    )
    hot_nodes = hot_keys(transitions.select("node", F.lit(1)))

    teleport_prob = (
        F.when(F.col("leaving").isNull(), 1.0)
        .otherwise(1 - damping)
        .alias("jump_chance")
    )
    state = nodes.join(out_weights, "node", "left").select(
        "node", teleport_prob, F.lit(1.0).alias("visits")
    )
    state = materialize(state.withColumn("change", F.lit(float("inf"))))
    contraction = damping**_STEPS_BETWEEN_CHECKS
    while True:
        mean_teleport = F.avg(F.col("visits") * F.col("jump_chance"))
        total_mass, teleport_mass, l1_change = state.agg(
            F.sum("visits"), mean_teleport, F.sum("change")
        ).first()
        if (
            total_mass is None
            or 2 * l1_change * contraction / (1 - contraction) <= tolerance * total_mass
        ):
            return state.select(
                "node", (F.col("visits") / F.lit(total_mass)).alias("score")
            )
        teleports = state.select("node", F.lit(teleport_mass).alias("visits"))
        ranks = state.select("node", "visits")
        for _ in range(_STEPS_BETWEEN_CHECKS):
            contributions = salted_join(transitions, ranks, "node", hot_nodes).select(
                "target", F.col("visits") * F.col("chance")
            )
            ranks = (
                teleports.union(contributions)
                .groupBy("node")
                .agg(F.sum("visits").alias("visits"))
            )
        updated = state.withColumnRenamed("visits", "before").join(ranks, "node")
        state = materialize(
            updated.withColumn("change", F.abs(F.col("visits") - F.col("before"))).drop(
                "before"
            )
        )
