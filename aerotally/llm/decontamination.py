"""Detect benchmark contamination in documents with approximate word-level matching.

Items of similar length share a CGK hasher. A sliding window of that length over a document's words
is a candidate match for every item with which it shares a hash key. Candidates are verified by exact
word-level edit distance. A lossless bigram count filter prunes nearly all windows before hashing.
Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import GOLDEN_RATIO, Lists, distinct, expand_ranges
from aerotally.llm.cgk import CgkHasher, infix_distance, tune_hasher
from aerotally.llm.frames import count_text_bytes, utf8_bytes
from aerotally.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    iter_chunk_slices,
    tokenize_words,
)
from aerotally.workspace import materialize, release

# Items are indexed and sent to the executors in blocks of about this many bytes of text. Each block
# requires one pass over the documents.
BLOCK_BYTES = 4 << 20
# The CGK embedding distorts long sequences, so longer items are indexed as equal-length segments.
# By the pigeonhole principle, some segment has at most its proportional share of the edits.
MAX_SEGMENT_WORDS = 64
LENGTH_CLASS_RATIO = 1.25
PAIR_SLOTS_PER_WORD = 16
SEARCH_BYTES = 2 << 20
KEYS_PER_CHUNK = 1 << 16
MATCHES_SCHEMA = "array<struct<item_id long, edits int>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.98,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and ``edits`` of each match, sorted by item_id.

    An item matches if its word-level edit distance to some span of the text is at most
    ``max_edit_share`` times its word count (inclusive). Case (A-Z), ASCII punctuation and whitespace
    are ignored. Exact copies are always found. Copies with the maximum number of randomly placed
    edits are found with probability ``recall``. There are no false positives.

    Items with fewer than ``min_words`` words, including null and empty items, never match. Null or
    empty texts have no matches. Duplicate items are reported once. Document IDs are not used.
    """
    if not 0 <= max_edit_share <= 0.3 or min_words < 2:
        raise ValueError(
            "At most 0.3 of the words may be edited, and items need two words or more"
        )
    edit_ratio = Fraction(max_edit_share).limit_denominator(10_000)
    items = benchmark.select("item_id", utf8_bytes()).distinct()
    num_blocks = max(1, math.ceil(count_text_bytes(benchmark) / block_bytes))

    checkpoint_df = result_df = docs.withColumn(
        "matches", F.array().cast(MATCHES_SCHEMA)
    )
    for block_id in range(num_blocks):
        if block_id:
            previous_df = checkpoint_df
            checkpoint_df = materialize(result_df)
            release(previous_df)
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).collect()
        matches = F.arrow_udf(
            _ItemIndex(block_items, edit_ratio, recall, min_words).search,
            MATCHES_SCHEMA,
        )(utf8_bytes())
        result_df = checkpoint_df.withColumn(
            "matches", F.sort_array(F.concat("matches", matches))
        )
    return result_df


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the unmodified rows for which :func:`find_benchmark_items` finds no match."""
    packed_df = docs.select(F.struct("*").alias("document"), "text")
    matches_df = find_benchmark_items(packed_df, benchmark, **options)
    return matches_df.where(F.size("matches") == 0).select("document.*")


class _LengthClass(NamedTuple):
    """Bigram filter parameters and sorted hash keys for segments of similar length."""

    span: int
    least_pairs: int
    hasher: CgkHasher
    keys: np.ndarray
    segments: np.ndarray

    def windows(self, bigram_positions: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that cover enough of the given bigram positions."""
        last_positions = bigram_positions[self.least_pairs - 1 :]
        min_starts = np.maximum(last_positions + 2 - self.span, 0)
        max_starts = bigram_positions[: len(last_positions)]
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return expand_ranges(
            min_starts, np.maximum(max_starts - min_starts + 1, 0)
        ).values

    def collisions(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (window start, segment) pairs that share a hash key."""
        chunk_size = max(1, KEYS_PER_CHUNK // self.hasher.repetitions)
        for offset in range(0, len(window_starts), chunk_size):
            starts = window_starts[offset : offset + chunk_size]
            keys = self.hasher.keys(symbols, starts).ravel()
            left = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(left, mode="clip") == keys)
            hit_ranges = expand_ranges(
                left[hits], np.searchsorted(self.keys, keys[hits], "right") - left[hits]
            )
            hit_starts = starts[hits[hit_ranges.owners] // self.hasher.repetitions]
            for packed_pair in distinct(
                hit_starts << 32 | self.segments[hit_ranges.values]
            ).tolist():
                yield divmod(packed_pair, 1 << 32)


class _ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: list, edit_ratio: Fraction, recall: float, min_words: int
    ) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.words = tokenize_words(
            [bytes(text) for _, text in items], STRIP_PUNCTUATION_TABLE
        ).hashes
        word_counts = self.words.sizes
        self.edits = (
            word_counts * edit_ratio.numerator // edit_ratio.denominator
        ).tolist()

        segment_counts = np.where(
            word_counts >= min_words, -(-word_counts // MAX_SEGMENT_WORDS), 0
        )
        segment_indices = expand_ranges(np.zeros_like(segment_counts), segment_counts)
        self.segment_item = item_idx = segment_indices.owners
        self.segment_offset = (
            segment_indices.values * word_counts[item_idx] // segment_counts[item_idx]
        )
        lengths = (segment_indices.values + 1) * word_counts[
            item_idx
        ] // segment_counts[item_idx] - self.segment_offset
        starts = self.words.bounds[item_idx] + self.segment_offset
        max_edits = lengths * edit_ratio.numerator // edit_ratio.denominator

        # Each bigram hash slot holds a bitmask of the length classes that contain the bigram.
        self.slot_bits = (PAIR_SLOTS_PER_WORD * len(self.words.values) | 1).bit_length()
        self.pair_classes = np.zeros(1 << self.slot_bits, np.uint16)
        slots = self._pair_slots(self.words.values)
        self.classes = []
        class_ids = (np.log(lengths) / math.log(LENGTH_CLASS_RATIO)).astype(int)
        for bit, class_id in enumerate(distinct(class_ids)):
            members = np.flatnonzero(class_ids == class_id)
            self.pair_classes[
                slots[expand_ranges(starts[members], lengths[members] - 1).values]
            ] |= (1 << bit)
            hasher = tune_hasher(
                lengths[members].min(),
                lengths[members].max(),
                max_edits[members].max(),
                recall,
                0,
            )
            keys = hasher.keys(self.words.values, starts[members]).ravel()
            order = np.argsort(keys)
            # Each edit breaks at most two bigrams.
            span = (lengths + max_edits)[members].max()
            min_bigrams = (lengths - 1 - 2 * max_edits)[members].min()
            segments = members[order // hasher.repetitions].astype(np.int32)
            self.classes.append(
                _LengthClass(span, min_bigrams, hasher, keys[order], segments)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of (item_id, edits) matches for each text."""
        matches = []
        for chunk_slice in iter_chunk_slices(texts, SEARCH_BYTES):
            matches += self._matches(
                tokenize_words(
                    texts[chunk_slice].to_pylist(), STRIP_PUNCTUATION_TABLE
                ).hashes
            )
        return pa.array(
            matches, pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
        )

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return (
            (symbols[:-1] * GOLDEN_RATIO + symbols[1:]) >> (64 - self.slot_bits)
        ).view(np.int64)

    def _candidates(self, texts: Lists) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, approximate start offset in the text) candidates."""
        class_masks = self.pair_classes[self._pair_slots(texts.values)]
        bigram_positions = np.flatnonzero(class_masks)
        for bit, length_class in enumerate(self.classes):
            window_starts = length_class.windows(
                bigram_positions[class_masks[bigram_positions] >> bit & 1 == 1]
            )
            for start, segment in length_class.collisions(texts.values, window_starts):
                row = texts.bounds.searchsorted(start, "right") - 1
                offset = start - texts.bounds[row] - self.segment_offset[segment]
                yield int(row), int(self.segment_item[segment]), int(offset)

    def _matches(self, texts: Lists) -> list[list[tuple[int, int]]]:
        matches: list[list] = [[] for _ in texts.sizes]
        for (row, item_idx), candidates in groupby(
            sorted(self._candidates(texts)), lambda candidate: candidate[:2]
        ):
            pattern, max_edits = self.words.at(item_idx).tolist(), self.edits[item_idx]
            regions: list[list[int]] = []
            for _, _, offset in candidates:
                start = max(offset - 2 * max_edits, 0)
                end = offset + len(pattern) + 2 * max_edits
                if regions and start <= regions[-1][1]:
                    regions[-1][1] = end
                else:
                    regions.append([start, end])
            edits = min(
                infix_distance(pattern, texts.at(row)[lo:hi].tolist())
                for lo, hi in regions
            )
            if edits <= max_edits:
                matches[row].append((self.ids[item_idx], edits))
        return matches
