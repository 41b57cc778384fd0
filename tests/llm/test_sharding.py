"""Tests for the Feistel permutation and the shard assignment based on it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from aerotally.llm import queries
from aerotally.llm.sharding import FeistelPermutation, assign_shards, write_shards
from aerotally.llm.tables import read_documents
from tests.llm.corpus import collect_by_id
from tests.support import multiset, rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.inverse(positions)) == list(indices)


def test_large_permutation_round_trips_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(10**15 + 1)
    indices = np.array([0, 10**15])
    assert list(permutation.inverse(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError, match="below"):
        permutation.forward(indices + 1)


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, positions_a, np.roll(positions_a, 1), positions_b]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_document_shards_assigns_positions_by_doc_id_rank(spark, corpus_dir):
    texts = sorted(collect_by_id(read_documents(spark, corpus_dir), "text").items())
    positions = FeistelPermutation(len(texts)).forward(np.arange(len(texts)))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (
            doc_id,
            len(data) + 1,
            zlib.crc32(data),
            "rows",
            position % 16,
            position // 16,
            None,
        )
        for (doc_id, data), position in zip(encoded, positions)
    ]
    assert rows(queries.document_shards(spark, corpus_dir)) == multiset(*expected)


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(unruly):
    sharded_df = assign_shards(unruly, shards=3)
    assert rows(sharded_df.drop("shard", "slot")) == rows(unruly)
    assert rows(sharded_df, "slot", "shard") == Counter(divmod(n, 3) for n in range(7))
    assert rows(assign_shards(unruly.repartition(5), shards=3)) == rows(sharded_df)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs_df = spark.range(100).selectExpr(
        "id % 3 AS doc_id", "map(id, id) AS unhashable", "0 AS slot"
    )
    write_shards(assign_shards(docs_df, shards=4), str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(25)]
