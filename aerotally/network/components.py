"""Connected components of the route network."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.network.links import contract_graph, relabel, build_undirected_edges
from aerotally.workspace import materialize, materialize_with_count


def route_network_components(flights: DataFrame) -> DataFrame:
    """Label each airport in the graph with the smallest code and size of its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is labelled with the
    minimum-hash node among itself and its neighbours, and nodes with the same label are merged.
    The graph shrinks by a constant factor per iteration, so even a long path takes only O(log n)
    iterations.
    """
    edges = materialize(build_undirected_edges(flights))
    levels: list[DataFrame] = []
    while True:
        levels.append(_min_hash_neighbours(edges, seed=len(levels)))
        edges, edge_count = materialize_with_count(
            contract_graph(edges, levels[-1]).where("source <> target")
        )
        if not edge_count:
            break

    labels = materialize(reduce(relabel, levels))
    components = labels.groupBy("label").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS component_size")
    )
    return labels.join(components, "label").selectExpr(
        "node AS airport_code", "component", "component_size"
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "source AS node", "explode(array(source, target)) AS candidate"
    )
    label = F.expr(
        f"min_by(candidate, struct(xxhash64({seed}, candidate), candidate)) AS label"
    )
    return candidates.groupBy("node").agg(label)
