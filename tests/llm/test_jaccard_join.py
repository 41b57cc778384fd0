"""Tests for the Jaccard join, its sketches and clustering against a brute-force reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from aerotally.llm import queries
from aerotally.llm.arrays import decode_hash_lists, mix64
from aerotally.llm.clustering import fingerprint, find_cluster_representatives
from aerotally.llm.components import merge_labels
from aerotally.llm.jaccard_join import (
    _compute_block_keys,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from aerotally.llm.parity import parity_bits, parity_block_keys
from tests.llm.corpus import (
    assert_matches_sql_file,
    collect_by_id,
    brute_force_components,
    documents,
    apply_random_edits,
    random_text,
    shingles_of,
)
from tests.support import multiset, frame, rows


def as_bytes(numbers) -> bytes:
    return np.sort(mix64(np.array(list(numbers)))).tobytes()


def borderline_texts() -> list[str]:
    """Generate texts of varying length with similarities just above and below the threshold.

    Also includes a chain of successive edits and texts that share boilerplate.
    """
    texts = []
    for length in (8, 9, 12, 24, 60, 104, 105, 130, 160, 210, 260, 420, 520, 900):
        words = random_text(length, 2 * length).split()
        extension = (length - 4) // 4
        texts += [
            " ".join(words[: length + extra]) for extra in (0, extension + length % 2)
        ]
        texts += [
            apply_random_edits(random_text(-length, length), n, n)
            for n in range(length // 60, length // 30 + 2)
        ]
    edited_text = random_text(1, 300)
    for step in range(25):
        texts.append(edited_text := apply_random_edits(edited_text, 5, step))
    texts += [
        random_text(2, 100) + " " + random_text(1000 + n, 3 + n // 2) for n in range(60)
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_near_duplicate_components_matches_reference_sql(spark, corpus_dir):
    result_df = queries.near_duplicate_components(spark, corpus_dir)
    assert_matches_sql_file(result_df, "near_duplicate_components.sql", corpus_dir)


@pytest.mark.parametrize(("threshold", "tile_weight"), [(0.8, 4_000), (0.6, 1_000_000)])
def test_near_duplicate_groups_match_brute_force(spark, threshold, tile_weight):
    texts = borderline_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), threshold, tile_weight=tile_weight
    )
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    assert collect_by_id(groups_df, "component_id") == brute_force_components(
        shingle_sets, Fraction(str(threshold))
    )


def test_skewed_bucket_is_clustered_exactly_with_small_tiles(spark):
    shingle_sets = [{*range(100), -n} for n in range(1, 60)]
    shingle_sets += [
        set(range(n // 2 * 1000, n // 2 * 1000 + 40 + n % 2 * 10)) for n in range(2, 80)
    ]
    shingles_df = frame(
        spark, "doc_id long, shingles binary", enumerate(map(as_bytes, shingle_sets))
    )
    representatives_df = find_cluster_representatives(
        shingles_df,
        lambda nodes_df, _: nodes_df.selectExpr("0 AS key", "node"),
        Fraction(4, 5),
        5_000,
    )
    result_df = shingles_df.select("doc_id", fingerprint()).join(
        representatives_df, "fingerprint"
    )
    assert collect_by_id(result_df, "first_doc") == brute_force_components(
        dict(enumerate(shingle_sets))
    )


def test_deduplication_preserves_columns_and_drops_only_later_duplicates(unruly):
    assert rows(drop_near_duplicates(unruly)) == rows(unruly.where("NOT doc_id <=> 2"))


def test_sketch_distances_never_exceed_symmetric_difference():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (set(rng.sample(range(90), rng.randint(1, 90))) for _ in range(2))
        hash_lists = decode_hash_lists([as_bytes(left), as_bytes(right)])
        bits = parity_bits(hash_lists, 3)
        block_keys = parity_block_keys(hash_lists, np.array([6, 6]))
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(left ^ right)
        assert len(set(block_keys.at(0)) - set(block_keys.at(1))) <= len(left ^ right)


def test_similar_sets_skewed_into_one_block_share_a_key():
    skewed_sets = [np.arange(1, size, dtype=np.uint64).tobytes() for size in (20, 22)]
    result = _compute_block_keys(np.array([0, 1]), skewed_sets, Fraction(4, 5))
    assert set(result["key"][result["node"] == 0]) & set(
        result["key"][result["node"] == 1]
    )


def test_long_chain_of_ascending_ids_merges_into_one_component(spark):
    labels_df = spark.range(302).selectExpr("id AS node", "id AS label")
    edges_df = spark.range(299).selectExpr("id AS source", "id + 1 AS target")
    component_sizes_df = merge_labels(labels_df, edges_df).groupBy("label").count()
    assert rows(component_sizes_df, "count") == multiset((300,), (1,), (1,))


def test_rejects_unsupported_threshold(unruly):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(unruly, threshold=0.5)
