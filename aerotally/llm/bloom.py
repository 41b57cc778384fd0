"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame.

Each key hashes to one block of eight 64-bit words and sets one bit per word, so a probe reads a
single row.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import unique_column_name

WORDS_PER_BLOCK = 8
# Caps the broadcast bitset at 32 MiB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 1 << 19


class BloomFilter(NamedTuple):
    """A Bloom filter that stores its non-empty blocks as (``block``, ``words``) rows."""

    blocks: DataFrame
    block_count: int

    def possible_hits(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key is in the filter, plus false positives, without shuffling them."""
        return self._probe(df, key_col, "left_semi")

    def certain_misses(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key is definitely absent, the complement of :meth:`possible_hits`."""
        return self._probe(df, key_col, "left_anti")

    def _probe(self, df: DataFrame, key_col: str, how: str) -> DataFrame:
        bloom_col = unique_column_name(df, "bloom")
        blocks = F.broadcast(
            self.blocks.select(F.struct("block", "words").alias(bloom_col))
        )
        bit_checks = [
            F.col(bloom_col)["words"][word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bit_masks(key_col))
        ]
        in_block = F.col(bloom_col)["block"] == _block_index(key_col, self.block_count)
        return df.join(blocks, reduce(and_, bit_checks, in_block), how)


def build_filter(
    df: DataFrame, key_col: str, key_count: int, bits_per_key: float = 16
) -> BloomFilter:
    """Build a Bloom filter on a column. At 16 bits per key, about 0.1% of absent keys match."""
    required_blocks = math.ceil(key_count * bits_per_key / (64 * WORDS_PER_BLOCK))
    block_count = min(max(required_blocks, 1), MAX_BLOCKS)
    words = F.array(*map(F.bit_or, _bit_masks(key_col))).alias("words")
    return BloomFilter(
        df.groupBy(_block_index(key_col, block_count).alias("block")).agg(words),
        block_count,
    )


def bloom_left_join(
    docs: DataFrame,
    annotations: DataFrame,
    annotation_count: int,
    output_col: str,
    on: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` on doc_id, as the nullable struct ``output_col``.

    Intended for annotations that cover few documents: only documents that pass a Bloom filter are
    shuffled, and a shuffle hash join avoids sorting them. ``on`` replaces doc_id with a (document,
    annotation) pair of join keys, which must have the same type.
    """
    document_key, annotation_key = on or (F.col("doc_id").cast("long"),) * 2
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, document_key)
    keyed_annotations = annotations.select(
        annotation_key.alias(key_col), F.struct("*").alias(output_col)
    )
    bloom = build_filter(keyed_annotations, key_col, annotation_count)
    hits = bloom.possible_hits(keyed_docs, key_col).join(
        keyed_annotations.hint("shuffle_hash"), key_col, "left"
    )
    misses = bloom.certain_misses(keyed_docs, key_col).withColumn(
        output_col, F.lit(None)
    )
    return hits.drop(key_col).union(misses.drop(key_col))


def _block_index(key_col: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(block_count))


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask for each word, positioned by six bits of a second hash."""
    bit_hash = F.xxhash64(key_col, F.lit(1))
    positions = (
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63)
        for word in range(WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
