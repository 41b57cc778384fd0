"""Cluster similar sets from candidate buckets without enumerating every pair in a bucket.

1. Identical sets are deduplicated into one node.
2. Buckets with the same minimum node are merged into one *star*.
3. Sets are verified in *tiles* of bounded size. A tile skips pairs that are already connected or
   whose parity sketches are too far apart, and emits at most one edge per member.
4. The first round shuffles each set once, to a tile of its lowest star. This resolves most stars,
   whose members have then been compared or share a cluster. The remaining stars are grouped into
   *pools* by their largest cluster.
5. Each pool is randomly repartitioned into tiles for as long as that keeps merging its clusters.
   Finally, only the members outside its largest cluster are compared with all other members.

The cost of a group of near-duplicates is therefore linear in its size, and no link is missed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import Lists, decode_hash_lists
from aerotally.llm.bloom import build_filter
from aerotally.llm.components import merge_labels
from aerotally.llm.frames import join_group_aggregates, compute_task_count
from aerotally.llm.parity import parity_bits
from aerotally.workspace import materialize, materialize_with_metrics, release

# Target total weight per tile. A set's weight is its size plus a fixed overhead, which also bounds
# the number of members per tile.
TILE_WEIGHT = 1_000_000
MEMBER_WEIGHT = 500
SKETCH_BITS_PER_ELEMENT = 4
EDGES_PER_BATCH = 10_000


def fingerprint() -> Column:
    """Return a 128-bit hash that identifies the set in ``shingles``."""
    return F.unhex(F.md5("shingles")).alias("fingerprint")


def find_cluster_representatives(
    occurrences: DataFrame,
    bucket_fn: Callable[[DataFrame, int], DataFrame],
    threshold: Fraction,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Map each distinct set's ``fingerprint`` to ``first_doc``, the lowest doc_id in its cluster.

    ``occurrences`` has a doc_id and ``shingles``, a sorted array of hashes encoded as bytes.
    ``bucket_fn`` takes the distinct sets (node, shingles) and their total size, and returns rows of
    ``key`` and ``node``. Sets that share a key are linked if their Jaccard similarity is at least
    ``threshold``.
    """
    sets, metrics = materialize_with_metrics(
        occurrences.groupBy("shingles")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("*", fingerprint(), F.expr("length(shingles) DIV 8 AS size"))
        .withColumn("node", F.monotonically_increasing_id()),
        elements="coalesce(sum(size), 0)",
    )
    labels = _cluster_sets(
        sets, bucket_fn(sets, metrics["elements"]), threshold, tile_weight
    )
    labelled = sets.select("node", "doc_id", "fingerprint").join(labels, "node")
    representatives = labelled.groupBy("label").agg(F.min("doc_id").alias("first_doc"))
    result = materialize(
        join_group_aggregates(labelled, representatives, "label").select(
            "fingerprint", "first_doc"
        )
    )
    release(sets, labels)
    return result


def _cluster_sets(
    sets: DataFrame, buckets: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    def verify_and_merge(
        labels: DataFrame, tiled: DataFrame, metrics: dict
    ) -> DataFrame:
        candidates = build_filter(tiled, "node", metrics["members"]).possible_hits(
            sets, "node"
        )
        with_shingles = candidates.select("node", "shingles").join(
            tiled.hint("shuffle_hash"), "node"
        )
        num_tasks = compute_task_count(
            sets.sparkSession, metrics["weight"], TILE_WEIGHT
        )
        return merge_labels(
            labels, _find_verified_edges(with_shingles, threshold, num_tasks)
        )

    stars = materialize(_build_stars(buckets))
    release(buckets)
    weights = sets.select("node", (F.col("size") + MEMBER_WEIGHT).alias("weight"))
    labels = sets.selectExpr("node", "node AS label")
    pools, metrics = _add_pool_weights(_build_initial_pools(stars), weights)
    first_tiles = materialize(
        _get_first_tile_ids(_assign_disjoint_tiles(pools, tile_weight, 0))
    )
    for iteration in count():
        labels = verify_and_merge(
            labels, _assign_disjoint_tiles(pools, tile_weight, iteration), metrics
        )
        release(pools)
        prev_outside_weight = metrics["outside"]
        pools, metrics = _add_pool_weights(
            _build_unresolved_pools(stars, labels.join(first_tiles, "node")), weights
        )
        if (
            metrics["most_outside"] <= tile_weight
            or 2 * metrics["outside"] > prev_outside_weight
        ):
            break
    if metrics["outside"]:
        labels = verify_and_merge(
            labels, _assign_grid_tiles(pools, tile_weight), metrics
        )
    release(stars, first_tiles, pools)
    return labels


def _build_stars(buckets: DataFrame) -> DataFrame:
    node_ranges = buckets.groupBy("key").agg(
        F.min("node").alias("star"), F.max("node").alias("last")
    )
    return (
        join_group_aggregates(buckets, node_ranges.where("star < last"), "key")
        .select("star", "node")
        .distinct()
    )


def _build_initial_pools(stars: DataFrame) -> DataFrame:
    node_pools = stars.groupBy("node").agg(F.min("star").alias("pool"))
    with_centres = node_pools.selectExpr("pool", "explode(array(pool, node)) AS node")
    return with_centres.distinct().withColumn("label", F.col("node"))


def _get_first_tile_ids(tiled: DataFrame) -> DataFrame:
    """Return each node's first tile id as ``home``. Nodes that share it were already compared."""
    return tiled.groupBy("node").agg(
        F.expr("min_by(xxhash64(pool, tile), pool) AS home")
    )


def _build_unresolved_pools(stars: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pool members of stars spanning multiple clusters and first tiles, by largest cluster."""
    members = stars.join(nodes, "node")
    clusters = members.groupBy("star", "label").agg(
        F.expr("count(*) AS size"),
        F.expr("min(home) AS low"),
        F.expr("max(home) AS high"),
    )
    star_status = clusters.groupBy("star").agg(
        F.expr("max_by(label, struct(size, label)) AS pool"),
        F.expr("count(*) > 1 AND min(low) < max(high) AS unsettled"),
    )
    pooled = join_group_aggregates(members, star_status.where("unsettled"), "star")
    return pooled.select("pool", "node", "label").distinct()


def _add_pool_weights(pools: DataFrame, weights: DataFrame) -> tuple[DataFrame, dict]:
    """Add each pool's total weight and its weight outside its main cluster, and collect metrics."""
    outside_expr = "sum(IF(label = pool, 0, weight))"
    members = materialize(pools.join(weights, "node"))
    totals = members.groupBy("pool").agg(
        F.expr("sum(weight) AS pool_weight"),
        F.expr(f"{outside_expr} AS outside_weight"),
    )
    result = materialize_with_metrics(
        join_group_aggregates(members, totals, "pool"),
        members="count(*)",
        weight="coalesce(sum(weight), 0)",
        outside=f"coalesce({outside_expr}, 0)",
        most_outside="coalesce(max(outside_weight), 0)",
    )
    release(members)
    return result


def _lot(num_buckets: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("pool", "node", F.lit(salt)), num_buckets)


def _assign_disjoint_tiles(pools: DataFrame, tile_weight: int, salt: int) -> DataFrame:
    """Hash each member to one tile, where it is compared with all other members of that tile."""
    tile = _lot(F.ceil(F.col("pool_weight") / tile_weight), salt)
    return pools.withColumns({"tile": tile, "probes": F.lit(True)})


def _assign_grid_tiles(pools: DataFrame, tile_weight: int) -> DataFrame:
    """Tile the cross join of members outside the main cluster (rows) with all members (columns)."""
    num_rows, num_cols = (
        F.ceil(F.col(name) / tile_weight) for name in ("outside_weight", "pool_weight")
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_cols - 1),
        lambda col: _lot(num_rows, -1) * num_cols + col,
    )
    col_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: row * num_cols + _lot(num_cols, -2),
    )
    outside_members = pools.where("label <> pool")
    probe_side = outside_members.withColumns(
        {"tile": F.explode(row_tiles), "probes": F.lit(True)}
    )
    return probe_side.union(
        pools.withColumns({"tile": F.explode(col_tiles), "probes": F.lit(False)})
    )


def _find_verified_edges(
    tiled: DataFrame, threshold: Fraction, num_tasks: int
) -> DataFrame:
    """Compare the sets within each tile and return edges between the connected labels."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            _, _, probes, labels, shingles = zip(*tile)
            new_labels = link_similar_sets(
                decode_hash_lists(shingles), np.array(labels), sum(probes), threshold
            )
            yield from {
                edge for edge in zip(labels, new_labels.tolist()) if edge[0] != edge[1]
            }

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = generate_edges(batches)
        while chunk := list(islice(edges, EDGES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), ["source", "target"])

    return (
        tiled.select("pool", "tile", "probes", "label", "shingles")
        .repartition(num_tasks, "pool", "tile")
        .sortWithinPartitions("pool", "tile", F.desc("probes"))
        .mapInArrow(verify_partition, "source long, target long")
    )


def link_similar_sets(
    sets: Lists, labels: np.ndarray, num_probes: int, threshold: Fraction
) -> np.ndarray:
    """Link each of the first ``num_probes`` sets to later similar sets and return the labels."""
    sizes, labels = sets.sizes, labels.copy()
    sketches = parity_bits(sets, 1 + int(sizes.mean()) * SKETCH_BITS_PER_ELEMENT // 64)
    # Two sets are similar if their symmetric difference is at most this fraction of their sizes' sum.
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    for probe in range(min(num_probes, len(labels) - 1)):
        candidates = probe + 1 + np.flatnonzero(labels[probe + 1 :] != labels[probe])
        max_diffs = (
            (sizes[probe] + sizes[candidates])
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
        )
        is_close = (
            np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(axis=1)
            <= max_diffs
        )
        for candidate, max_diff in zip(candidates[is_close], max_diffs[is_close]):
            low, high = sorted((labels[probe], labels[candidate]))
            if (
                low != high
                and len(np.setxor1d(sets.at(probe), sets.at(candidate), True))
                <= max_diff
            ):
                labels[labels == high] = low
    return labels
