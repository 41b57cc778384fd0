"""Deterministic shuffling of a corpus into shards with balanced row counts.

Rows are numbered in id order, and a keyed permutation maps each row number to its shuffled
position. Position ``p`` is slot ``p // shards`` of shard ``p % shards``. The permutation can be
applied or inverted for a single value, so a data loader can look up a row's slot, or a slot's row,
without an index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import sizes_to_offsets, mix64, hash_with_salt
from aerotally.llm.frames import unique_column_name
from aerotally.operators.slicing import repartition_by_range
from aerotally.workspace import materialize, shuffle_partitions

FEISTEL_ROUNDS = 6
# Number of low bits that monotonically_increasing_id() uses for the row offset within a partition.
ROW_BITS = 33


class FeistelPermutation(NamedTuple):
    """A pseudo-random permutation of 0 to ``size - 1`` (Black and Rogaway, 2002).

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are
    permuted again until in range (cycle walking), which takes fewer than four steps on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return hash_with_salt(
            mix64(np.array([self.seed])), np.arange(1, FEISTEL_ROUNDS + 1)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        permuted = np.asarray(values).astype(np.uint64)
        if np.any(permuted >= self.size):
            raise ValueError(
                f"The permutation covers only the numbers below {self.size}"
            )
        pending = np.arange(len(permuted))
        while len(pending):
            left = permuted[pending] >> half_bits
            right = permuted[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            permuted[pending] = right << half_bits | left
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard. Both are zero-based and contiguous.

    Shard row counts differ by at most one. The result depends only on the rows and the seed, not on
    input order or partitioning. Null ids sort first, ties on id are broken by a hash of the row,
    and duplicate rows get separate slots. The text has no other effect on the assignment.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sorted_df = materialize(_range_partition_and_sort(docs))
    partition_counts = sorted_df.groupBy(F.shiftright("serial", ROW_BITS)).count()
    partition_sizes = np.zeros(shuffle_partitions(docs.sparkSession), np.int64)
    for partition_id, size in partition_counts.collect():
        partition_sizes[partition_id] = size
    partition_starts = sizes_to_offsets(partition_sizes)
    permutation = FeistelPermutation(int(partition_starts[-1]), seed)

    @F.arrow_udf("long")
    def compute_positions(row_ids: pa.Array) -> pa.Array:
        partition_ids, offsets = np.divmod(row_ids.to_numpy(), 1 << ROW_BITS)
        return pa.array(permutation.forward(partition_starts[partition_ids] + offsets))

    position_col = unique_column_name(docs, "position")
    with_positions = sorted_df.select(
        "row.*", compute_positions("serial").alias(position_col)
    )
    output_cols = {
        "shard": F.expr(f"int({position_col} % {shards})"),
        "slot": F.expr(f"{position_col} DIV {shards}"),
    }
    return with_positions.withColumns(output_cols).drop(position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order.

    Each task writes a range of slots, which preserves parallelism even with a few very large shards.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _range_partition_and_sort(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the rows. ``serial`` encodes the partition id and row offset."""
    hashable_cols = [
        F.col("row")[name]
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    packed = docs.select(F.struct("*").alias("row"), "doc_id")
    keyed = packed.withColumn("hash", F.xxhash64(*hashable_cols))
    sorted_df = repartition_by_range(keyed, ["doc_id", "hash"]).sortWithinPartitions(
        "doc_id", "hash"
    )
    return sorted_df.select("row", F.monotonically_increasing_id().alias("serial"))
