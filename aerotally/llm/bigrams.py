"""Corpus bigram counts as a sparse matrix, partitioned into a square grid of blocks.

The vocabulary is hash-partitioned into *slices*. Block ``i * grid_size + j`` holds the pairs whose
first word (the context) is in slice ``i`` and whose second is in slice ``j``. Each block therefore
needs only two vocabulary slices, and the pairs of a frequent word are spread over a whole row or
column of blocks.
"""

import math
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import (
    GOLDEN_RATIO,
    distinct,
    find_sorted_indices,
    is_run_start,
)
from aerotally.llm.compact import CompactLayout, ByteEncodedCounts, RunLengthEncoded
from aerotally.llm.frames import estimate_word_count, compute_task_count, utf8_bytes
from aerotally.llm.packing import Arrays, coalesce_batches
from aerotally.llm.words import chunk_batches, tokenize_words

# Marks the end of each text and serves as the context of its first word.
BOUNDARY_TOKEN = np.uint64(0)
TOKENS_PER_BLOCK = 1_500_000
MIN_SLICES = 3
# Task startup costs as much as aggregating one block, so each aggregation task handles several.
BLOCKS_PER_TASK = 4
# Small enough for a chunk to stay in the CPU cache between the steps of a lookup.
VALUES_PER_CHUNK = 1 << 15

# A block stores its contexts and words, and its pairs sorted by (context, word). ``sizes`` holds
# the number of pairs per context, and ``columns`` holds each pair's index into ``words``.
MATRIX_FIELDS = {
    "contexts": np.uint64,
    "words": np.uint64,
    "sizes": ByteEncodedCounts(),
    "columns": np.int32,
    "counts": ByteEncodedCounts(),
}
BLOCK_LAYOUT = CompactLayout(**MATRIX_FIELDS)
PAIR_COUNT_LAYOUT = CompactLayout(
    context=RunLengthEncoded(np.uint64), word=np.uint64, count=ByteEncodedCounts()
)


def compute_grid_size(docs: DataFrame, tokens_per_block: int) -> int:
    """Return the number of slices that gives roughly ``tokens_per_block`` tokens per block."""
    return max(
        MIN_SLICES, math.ceil(math.sqrt(estimate_word_count(docs) / tokens_per_block))
    )


def get_slice_ids(words: np.ndarray, grid_size: int) -> np.ndarray:
    """Return the slice id of each word hash."""
    return ((words >> 32) * grid_size >> 32).astype(np.int32)


def get_block_ids(
    contexts: np.ndarray, words: np.ndarray, grid_size: int
) -> np.ndarray:
    """Return the block id of each (context, word) pair."""
    return get_slice_ids(contexts, grid_size) * grid_size + get_slice_ids(
        words, grid_size
    )


def extract_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    """Yield per-token ``context`` and ``word`` arrays, passing through all columns but ``text``."""
    for chunk in chunk_batches(batches):
        words = tokenize_words(chunk["text"].to_pylist()).hashes
        tokens = np.insert(words.values, words.bounds[1:], BOUNDARY_TOKEN)
        extra_columns = [name for name in chunk.column_names if name != "text"]
        extras = {
            name: chunk[name].to_numpy().repeat(words.sizes + 1)
            for name in extra_columns
        }
        yield {"context": np.roll(tokens, 1), "word": tokens, **extras}


def count_pairs(docs: DataFrame, grid_size: int) -> DataFrame:
    """Count bigrams into one ``BLOCK_LAYOUT`` row per non-empty block.

    The ``total`` column holds the block's token count.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(
            {"word": chunk["word"]} for chunk in extract_pairs(batches)
        ):
            matrix = _count_adjacent_pairs(entries["word"])
            context, word = get_pair_words(matrix)
            block_ids = get_block_ids(context, word, grid_size)
            yield PAIR_COUNT_LAYOUT.scatter(
                block_ids, context=context, word=word, count=matrix.counts
            )

    def aggregate_block(key: tuple, rows: pa.Table) -> pa.Table:
        entries = PAIR_COUNT_LAYOUT.gather(rows)
        matrix = build_count_matrix(entries.context, entries.word, entries.count)
        return BLOCK_LAYOUT.pack(key[1].as_py(), matrix.counts.sum(), **vars(matrix))

    partial_counts = docs.select(utf8_bytes()).mapInArrow(
        count_batches, PAIR_COUNT_LAYOUT.schema
    )
    # Adjacent blocks share a task, and so an output file that readers of other blocks can skip.
    num_tasks = min(
        grid_size**2,
        compute_task_count(docs.sparkSession, grid_size**2, BLOCKS_PER_TASK),
    )
    with_task = partial_counts.withColumn(
        "task", F.expr(f"int(bigint(part) * {num_tasks} DIV {grid_size**2})")
    )
    blocks = with_task.repartitionById(num_tasks, "task").groupBy("task", "part")
    return blocks.applyInArrow(aggregate_block, BLOCK_LAYOUT.schema)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode 64-bit values, returning the sorted dictionary and each value's index."""
    dictionary = distinct(values)
    return dictionary, lookup_indices(dictionary, values)


def lookup_indices(dictionary: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each 64-bit value's index in ``dictionary``, or ``len(dictionary)`` if missing.

    ``dictionary`` must be sorted and distinct. A hash table resolves most lookups, so only the
    few misses fall back to binary search.
    """
    if not len(dictionary):
        return np.zeros(len(values), np.int64)
    bits = len(dictionary).bit_length() + 2

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> (64 - bits)).view(np.int64)

    hash_table = np.zeros(1 << bits, np.int32)
    hash_table[hash_to_slots(dictionary)] = np.arange(len(dictionary), dtype=np.int32)
    indices = np.empty(len(values), np.int64)
    is_miss = np.empty(len(values), bool)
    for start in range(0, len(values), VALUES_PER_CHUNK):
        chunk = slice(start, start + VALUES_PER_CHUNK)
        indices[chunk] = hash_table.take(hash_to_slots(values[chunk]))
        is_miss[chunk] = dictionary.take(indices[chunk]) != values[chunk]
    # Sort the misses for cache locality: consecutive binary searches follow nearly the same path.
    misses = np.flatnonzero(is_miss)
    misses = misses[np.argsort(values[misses])]
    indices[misses] = find_sorted_indices(dictionary, values[misses])
    return indices


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    When the indices fit in the keys' unused bits, a plain sort replaces the much slower argsort.
    """
    bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - bits):
        order = np.argsort(keys)
        return keys[order], order
    packed, order = keys << bits, np.arange(len(keys))
    packed |= order
    packed.sort()
    np.bitwise_and(packed, (1 << bits) - 1, out=order)
    packed >>= bits
    return packed, order


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    run_starts = np.flatnonzero(is_run_start(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def build_count_matrix(
    context: np.ndarray, word: np.ndarray, counts: np.ndarray
) -> SimpleNamespace:
    """Sum pair counts into a ``MATRIX_FIELDS`` matrix. The result is independent of input order."""
    # Pairs with the same context are mostly contiguous, so look up the context once per run.
    context, run_lengths = run_length_encode(context)
    (contexts, rows), (words, columns) = encode(context), encode(word)
    pair_keys, order = sort_with_indices(
        encode_pair_keys(rows.repeat(run_lengths), columns, words)
    )
    run_starts = np.flatnonzero(is_run_start(pair_keys))
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    return _build_matrix(
        contexts, words, *decode_pair_keys(pair_keys[run_starts], words), sums
    )


def filter_pairs(matrix: SimpleNamespace, mask: np.ndarray) -> SimpleNamespace:
    """Return a matrix of the pairs selected by ``mask``, dropping unused contexts and words."""

    def drop_unused(
        dictionary: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_used = np.bincount(indices, minlength=len(dictionary)) > 0
        return dictionary[is_used], (np.cumsum(is_used) - 1)[indices]

    selected = np.flatnonzero(mask)
    rows, columns = (indices[selected] for indices in get_pair_indices(matrix))
    contexts, rows = drop_unused(matrix.contexts, rows)
    words, columns = drop_unused(matrix.words, columns)
    return _build_matrix(contexts, words, rows, columns, matrix.counts[selected])


def encode_pair_keys(
    rows: np.ndarray, columns: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Pack each pair into an integer key that sorts by context index, then by word index."""
    return rows << len(words).bit_length() | columns


def decode_pair_keys(
    keys: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys from :func:`encode_pair_keys` into row and column indices."""
    bits = len(words).bit_length()
    return keys >> bits, keys & ((1 << bits) - 1)


def get_pair_indices(matrix: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's indices into ``matrix.contexts`` and ``matrix.words``."""
    return np.arange(len(matrix.contexts)).repeat(matrix.sizes), matrix.columns.astype(
        np.int64
    )


def get_pair_words(matrix: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's context hash and word hash."""
    return matrix.contexts.repeat(matrix.sizes), matrix.words.take(matrix.columns)


def reindex_pairs(
    matrix: SimpleNamespace, contexts: np.ndarray, words: np.ndarray
) -> tuple:
    """Like :func:`get_pair_indices`, but index into sorted supersets of the contexts and words."""
    rows = find_sorted_indices(contexts, matrix.contexts)
    columns = find_sorted_indices(words, matrix.words)
    return rows.repeat(matrix.sizes), columns.take(matrix.columns)


def _count_adjacent_pairs(tokens: np.ndarray) -> SimpleNamespace:
    """Build the count matrix of concatenated whole texts, where every token is also a context."""
    words, indices = encode(tokens)
    pair_keys, counts = run_length_encode(
        np.sort(encode_pair_keys(np.roll(indices, 1), indices, words))
    )
    return _build_matrix(words, words, *decode_pair_keys(pair_keys, words), counts)


def _build_matrix(contexts, words, rows, columns, counts) -> SimpleNamespace:
    sizes = np.bincount(rows, minlength=len(contexts))
    return SimpleNamespace(
        contexts=contexts, words=words, sizes=sizes, columns=columns, counts=counts
    )
