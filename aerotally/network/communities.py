"""Detect communities of airports that mostly exchange flights with each other.

A parallel form of the Louvain method (Blondel et al., 2008), which maximises modularity: the
share of flights within communities, minus the share expected by chance. It is deterministic.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.network.links import contract_graph, relabel, build_undirected_edges
from aerotally.workspace import materialize, materialize_with_metrics, release

# Gains below this fraction of a node's weighted degree are treated as rounding errors.
ROUNDING_TOLERANCE = 1e-9


def airport_communities(flights: DataFrame) -> DataFrame:
    """Assign every airport in the graph to a community, which is named after its busiest airport.

    ``flights`` counts the airport's operated departures and arrivals, and ``internal_share`` is
    the fraction of them that stay within the community.
    """
    edges, metrics = materialize_with_metrics(
        build_undirected_edges(flights), weight="sum(weight)"
    )
    total_weight = metrics["weight"] or 1
    initial_labels = materialize(
        _weighted_degrees(edges).join(_merge_communities(edges, total_weight), "node")
    )
    labels = _refine_communities(edges, initial_labels, total_weight)

    communities = labels.groupBy("label").agg(
        F.expr("min_by(node, struct(-strength, node)) AS community"),
        F.expr("count(*) AS community_size"),
    )
    return (
        labels.join(_node_community_weights(edges, labels), ["node", "label"])
        .join(communities, "label")
        .selectExpr(
            "node AS airport_code",
            "community",
            "community_size",
            "strength AS flights",
            "weight / strength AS internal_share",
        )
    )


def _merge_communities(edges: DataFrame, total_weight: int) -> DataFrame:
    """Merge nodes into their highest-gain neighbour and contract the graph until convergence.

    All nodes move in parallel, so two could swap labels. Moving only towards a neighbour of higher
    weighted degree prevents that. Along a path of increasing degree the labels would still shift
    without merging, so a hash decides pseudo-randomly whether a node moves when its target is also
    a move candidate.
    """
    gain = f"weight - strength / {total_weight} * volume AS gain"
    can_move = (
        "best.gain > 0 AND (best.volume, best.target) > (strength, source) AS restless"
    )
    levels = []
    while True:
        degrees = _weighted_degrees(edges)
        proposed_moves, metrics = materialize_with_metrics(
            edges.join(degrees.toDF("source", "strength"), "source")
            .join(degrees.toDF("target", "volume"), "target")
            .groupBy("source", "strength")
            .agg(
                F.expr(f"max(struct(target <> source, {gain}, target, volume)) AS best")
            )
            .selectExpr("source", "best.target", can_move),
            restless="count_if(restless)",
        )
        targets = proposed_moves.selectExpr("source AS target", "NOT restless AS stays")
        should_move = f"restless AND (stays OR hash({len(levels)}, source) < 0)"
        labels = proposed_moves.join(targets, "target").selectExpr(
            "source AS node", f"IF({should_move}, target, source) AS label"
        )
        levels.append(labels)
        if not metrics["restless"]:
            return reduce(relabel, levels)
        prev_edges = edges
        edges = materialize(contract_graph(edges, labels))
        if len(levels) > 1:
            release(prev_edges)


def _refine_communities(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Move airports between the merged communities until no move increases modularity.

    Moves that each increase modularity can decrease it when applied together. If the batch does
    not improve it, only the highest-gain move is applied, so every iteration makes progress.
    """
    moves, metrics = _options(edges, labels, total_weight)
    while metrics["best_mover"] is not None:
        for should_move in (F.col("gains"), F.col("node") == metrics["best_mover"]):
            label = F.when(should_move, F.col("better")).otherwise(F.col("label"))
            new_moves, new_metrics = _options(
                edges, moves.withColumn("label", label), total_weight
            )
            if (
                new_metrics["quality"]
                > metrics["quality"] + ROUNDING_TOLERANCE * total_weight
            ):
                break
        release(moves)
        moves, metrics = new_moves, new_metrics
    return moves.select("node", "strength", "label")


def _options(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> tuple[DataFrame, dict]:
    """Find each node's best label (``better``) and whether it increases modularity (``gains``)."""
    volumes = labels.groupBy("label").agg(F.expr("sum(strength) AS volume"))
    volume_without_node = "volume - IF(label = own, strength, 0)"
    moves = (
        _node_community_weights(edges, labels)
        .join(volumes, "label")
        .join(labels.selectExpr("node", "label AS own", "strength"), "node")
        .withColumn(
            "gain",
            F.expr(f"weight - strength / {total_weight} * ({volume_without_node})"),
        )
        .groupBy("node", "strength", "own")
        .agg(
            F.expr("max_by(label, struct(gain, label)) AS better"),
            F.expr("max(gain) AS best"),
            F.expr("max(gain) FILTER (WHERE label = own) AS staying"),
        )
        .withColumnRenamed("own", "label")
        .withColumn(
            "gains", F.expr("best - staying") > F.col("strength") * ROUNDING_TOLERANCE
        )
    )
    # The gains of the current labels sum to the modularity, up to a constant scale and offset.
    return materialize_with_metrics(
        moves,
        quality="sum(staying)",
        best_mover="max(IF(gains, struct(best - staying, node), NULL)).node",
    )


def _node_community_weights(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum the edge ``weight`` from each node to each adjacent community, always including its own."""
    return (
        edges.join(labels.selectExpr("node AS target", "label"), "target")
        .selectExpr("source AS node", "label", "weight")
        .union(labels.selectExpr("node", "label", "0L"))
        .groupBy("node", "label")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.expr("source AS node")).agg(
        F.expr("sum(weight) AS strength")
    )
