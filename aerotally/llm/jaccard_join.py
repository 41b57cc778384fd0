"""Exact Jaccard similarity self-join of documents on their word n-grams (shingles).

Two similar sets differ in at most k elements, so their parity sketches differ in at most k blocks,
and any k + 1 blocks of one sketch include a block that matches the other. Sets are sketched per size
band and joined on their k + 1 rarest blocks, which keeps boilerplate out of the join. Candidates are
then verified and clustered (see :mod:`aerotally.llm.clustering`). There are no false negatives.

Only sets that could have a near-duplicate are materialized and sketched. Sets with too many n-grams
that occur in no other document are pruned.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.arrays import Lists, decode_hash_lists
from aerotally.llm.bloom import bloom_left_join
from aerotally.llm.clustering import (
    TILE_WEIGHT,
    fingerprint,
    find_cluster_representatives,
)
from aerotally.llm.collisions import find_colliding_keys
from aerotally.llm.frames import (
    estimate_word_count,
    select_ids_and_bytes,
    join_group_aggregates,
    prompt_shuffle_cleanup,
    unique_column_name,
)
from aerotally.llm.packing import Arrays
from aerotally.llm.parity import parity_block_keys
from aerotally.llm.words import chunk_batches, text_shingles
from aerotally.workspace import materialize, materialize_with_count, release

# Sketches have at least 2 ** 6 blocks, so that even a small set is spread over enough of them.
MIN_BLOCK_BITS = 6


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each row's doc_id, ``n_shingles`` and ``component_id`` (its connected component's lowest ID).

    A document's shingles are its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter
    text forms a single shingle. Documents match if their similarity is at least ``threshold``. Null
    or blank texts have no shingles and never match. Rows with a null ID never match and have a null
    component. Duplicate rows get the same result. ``tile_weight`` bounds memory use per verification.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    with prompt_shuffle_cleanup(docs.sparkSession):
        sets = materialize(
            _find_candidates(select_ids_and_bytes(docs), min_jaccard, width)
        )
        candidates = sets.where(F.col("shingles").isNotNull())
        representatives = find_cluster_representatives(
            candidates,
            partial(_select_rarest_block_keys, min_jaccard),
            min_jaccard,
            tile_weight,
        )
        # Give rows without a stored set distinct join keys, or they would all land in one partition.
        join_key = F.coalesce(
            fingerprint(), F.col("doc_id").cast("string").cast("binary")
        )
        groups = materialize(
            sets.select("doc_id", "n_shingles", join_key.alias("fingerprint"))
            .join(representatives, "fingerprint", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.coalesce("first_doc", "doc_id").alias("component_id"),
            )
        )
    release(sets, representatives)
    return groups


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Rows with the same ID are kept or dropped together. Rows with a null ID or no words are all kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, width)
    duplicates_with_count = materialize_with_count(
        groups.where("doc_id <> component_id").select("doc_id").distinct()
    )
    flag_col = unique_column_name(docs, "surplus")
    return (
        bloom_left_join(docs, *duplicates_with_count, flag_col)
        .where(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def _find_candidates(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return each row's doc_id, n_shingles and ``shingles`` (null if it cannot have a near-duplicate).

    If a set has a near-duplicate, at most a fraction ``1 - threshold`` of its n-grams are unique to
    it. Sampling a somewhat larger fraction of the hash space is enough to rule out a typical document.
    """
    sample_fraction = min(1, (1 - threshold) * 3 / 2 + Fraction(1, 30))
    max_sampled_hash = int(sample_fraction * ((1 << 64) - 1))

    def sample_shingles(chunk: pa.RecordBatch) -> tuple[Lists, Lists, np.ndarray]:
        """Return the shingle sets, their samples, and how many sampled shingles must occur elsewhere."""
        sets = text_shingles(chunk["text"].to_pylist(), width)
        sampled = sets.where(sets.values <= max_sampled_hash)
        max_unique_ratio = 1 - threshold
        return (
            sets,
            sampled,
            sampled.sizes
            - sets.sizes * max_unique_ratio.numerator // max_unique_ratio.denominator,
        )

    def explode_sampled_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for chunk in chunk_batches(batches):
            _, sampled, min_shared = sample_shingles(chunk)
            yield {
                "key": sampled.values,
                "doc_id": chunk["doc_id"].to_numpy().repeat(sampled.sizes),
                "needed": min_shared.astype(np.int32).repeat(sampled.sizes),
            }

    def serialize_candidate_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets, _, min_shared = sample_shingles(chunk)
            is_candidate = (min_shared <= 0) | chunk[
                "shares_enough"
            ].is_valid().to_numpy(False)
            is_candidate &= (sets.sizes > 0) & chunk["doc_id"].is_valid().to_numpy(
                False
            )
            serialized_sets = [
                sets.at(row).tobytes() if keep else None
                for row, keep in enumerate(is_candidate)
            ]
            yield pa.record_batch(
                [chunk["doc_id"], sets.sizes, pa.array(serialized_sets, pa.binary())],
                ["doc_id", "n_shingles", "shingles"],
            )

    payload_dtypes = {"doc_id": np.int64, "needed": np.int32}
    collisions = find_colliding_keys(
        texts.dropna(),
        explode_sampled_shingles,
        payload_dtypes,
        estimate_word_count(texts) * sample_fraction,
    )
    overlap_flags = collisions.groupBy("doc_id").agg(
        F.expr("count(*) >= min(needed) AS enough")
    )
    return bloom_left_join(
        texts, *materialize_with_count(overlap_flags.where("enough")), "shares_enough"
    ).mapInArrow(
        serialize_candidate_sets, "doc_id long, n_shingles long, shingles binary"
    )


def _select_rarest_block_keys(
    threshold: Fraction, sets: DataFrame, elements: int
) -> DataFrame:
    """Return join keys for each set's k + 1 rarest blocks, keeping only those shared with another set."""

    def sketch_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for chunk in chunk_batches(batches, "shingles"):
            yield _compute_block_keys(
                chunk["node"].to_numpy(), chunk["shingles"].to_pylist(), threshold
            )

    payload_dtypes = {"node": np.int64, "band": np.int32, "spare": np.int32}
    blocks = materialize(
        find_colliding_keys(
            sets.select("node", "shingles"), sketch_sets, payload_dtypes, elements
        )
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("count"), "key"
    )
    rarest_keys = materialize(
        join_group_aggregates(blocks, blocks.groupBy("key").count(), "key")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank > spare")
        .select("key", "node")
    )
    release(blocks)
    return rarest_keys


def _max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference between a set of this size and any similar set."""
    return math.floor(size * (1 - threshold) / threshold)


def _size_band(size: int, threshold: Fraction) -> int:
    """Return the band for a set size: log2 of the number of sketch blocks it needs."""
    return max(
        MIN_BLOCK_BITS, _max_symmetric_difference(size, threshold).bit_length() + 1
    )


def _compute_block_keys(
    nodes: np.ndarray, sets: list[bytes], threshold: Fraction
) -> Arrays:
    """Compute each set's block keys in its own size band and the bands of larger potential matches.

    ``spare`` is the number of a sketch's keys beyond the k + 1 that the join needs.
    """
    sketch_specs = [
        (row, band, _max_symmetric_difference(size, threshold))
        for row, size in enumerate(len(elements) // 8 for elements in sets)
        for band in range(
            _size_band(size, threshold), _size_band(size // threshold, threshold) + 1
        )
    ]
    rows, bands, max_differences = np.array(sketch_specs).T
    keys = parity_block_keys(decode_hash_lists([sets[row] for row in rows]), bands)
    spare_counts = keys.sizes - max_differences - 1
    # Two similar sets can lack a common non-empty block only if neither has more than k of them.
    # This is extremely unlikely, but such sets get the band number as an extra fallback join key.
    fallback_indices = np.flatnonzero(spare_counts < 0)
    sketch_indices = np.concatenate((keys.owners, fallback_indices))
    return {
        "key": np.concatenate((keys.values, bands[fallback_indices].astype(np.uint64))),
        "node": nodes[rows][sketch_indices],
        "band": bands[sketch_indices],
        "spare": spare_counts[sketch_indices],
    }
