"""Connected components of a duplicate graph, computed by iterative contraction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.network.links import contract_graph, relabel
from aerotally.workspace import materialize, materialize_with_count, release

# Duplicates mostly form star graphs around a low id, which contract in one step when each node
# merges into its lowest neighbour. Every Nth step uses a random ordering instead, which shortens
# any chain by a constant factor.
RANDOM_STEP_PERIOD = 3


def merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign one ``label`` to all nodes whose labels are connected by (source, target) edges."""
    symmetrise_expr = "stack(2, source, target, target, source) AS (source, target)"
    graph, edge_count = materialize_with_count(
        edges.selectExpr(symmetrise_expr, "1 AS weight")
    )
    mappings = []
    while edge_count:
        neighbours = graph.selectExpr(
            "source AS node", "explode(array(source, target)) AS candidate"
        )
        is_random_step = (len(mappings) + 1) % RANDOM_STEP_PERIOD == 0
        rank = (
            F.xxhash64(F.lit(len(mappings)), "candidate")
            if is_random_step
            else F.col("candidate")
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(F.min_by("candidate", rank).alias("label"))
        )
        mappings.append(mapping)
        contracted, edge_count = materialize_with_count(
            contract_graph(graph, mapping).where("source <> target")
        )
        release(graph)
        graph = contracted
    merged = materialize(reduce(relabel, mappings, labels)) if mappings else labels
    release(graph, *mappings)
    return merged
