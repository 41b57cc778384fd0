"""Edges of the route graph, built from operated flights between two different airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS, has_route


def filter_edge_flights(flights: DataFrame) -> DataFrame:
    """Keep the flights that form an edge. Their codes need not be in the airports table."""
    return flights.where("cancelled = 0").where(has_route())


def build_directed_edges(flights: DataFrame) -> DataFrame:
    """Return edges from ``source`` to ``target``, with the flight count as ``weight``."""
    counts = filter_edge_flights(flights).groupBy(*DIRECTED_ROUTE_COLUMNS).count()
    return counts.toDF("source", "target", "weight")


def build_undirected_edges(flights: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the combined flight count as ``weight``."""
    return (
        build_directed_edges(flights)
        .selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "weight"
        )
        .groupBy("source", "target")
        .agg(F.expr("sum(weight) AS weight"))
    )


def contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge the nodes that share a ``label`` into one. Edges between them become a self-loop."""
    for endpoint in ("source", "target"):
        mapping = labels.selectExpr(f"node AS {endpoint}", "label")
        edges = (
            edges.join(mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges.groupBy("source", "target").agg(F.expr("sum(weight) AS weight"))


def relabel(labels: DataFrame, coarser: DataFrame) -> DataFrame:
    """Map each node's label to its label in the contracted graph, keeping unmatched labels."""
    mapping = coarser.selectExpr("node AS label", "label AS next_label")
    return labels.join(mapping, "label", "left").selectExpr(
        "node", "coalesce(next_label, label) AS label"
    )
