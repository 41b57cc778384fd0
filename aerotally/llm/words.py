"""Vectorized tokenization of UTF-8 texts into hashed words and word n-grams.

A word is a sequence of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words and n-grams are compared by 64-bit hashes.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerotally.llm.arrays import (
    Lists,
    sizes_to_offsets,
    mix64,
    expand_ranges,
    hash_with_salt,
    is_run_start,
)

# Texts are processed in chunks of about this size so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
POLYNOMIAL_BASE = 0xD1342543DE82EF95


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


PRESERVE_CASE_TABLE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
STRIP_PUNCTUATION_TABLE = _build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts. Offsets index into ``data``, the newline-joined texts."""

    hashes: Lists
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: bytes


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` bytes each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    for start, end in pairwise([*np.flatnonzero(is_run_start(chunk_ids)), len(texts)]):
        yield slice(start, end)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of rows holding about ``CHUNK_BYTES`` in ``column``."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column]):
            yield batch[row_slice]


def tokenize_words(
    texts: list[bytes], translation_table: bytes = LOWER_CASE_TABLE
) -> TokenizedTexts:
    """Normalize the bytes with one of the translation tables above, then find and hash words."""
    data = b"\n".join([b"", *texts, b"\n" * 8])
    normalized = data.translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    hashes = Lists(
        _hash_bytes(normalized, starts, ends), np.searchsorted(starts, text_starts)
    )
    return TokenizedTexts(hashes, starts, ends, text_starts, data)


def _hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. Most words fit in a single block."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        return hash_with_salt(blocks[offsets] << unused_bits, remaining_bytes)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_blocks = expand_ranges(
        np.ones_like(long_indices), (lengths[long_indices] - 1) >> 3
    )
    word_indices = long_indices[tail_blocks.owners]
    byte_offsets = tail_blocks.values << 3
    tail_hashes = hash_blocks(
        starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
    )
    hashes[long_indices] = mix64(
        hashes[long_indices] + np.add.reduceat(tail_hashes, tail_blocks.bounds[:-1])
    )
    return hashes


def hash_spans(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = POLYNOMIAL_BASE,
) -> np.ndarray:
    """Compute polynomial hashes of word spans in constant time per span. ``base`` must be odd."""

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * powers(pow(base, -1, 1 << 64))[starts]
    )


def window_starts(words: Lists, width: int) -> Lists:
    """Return the start indices of each text's sliding windows of ``width`` words."""
    return expand_ranges(words.bounds[:-1], np.maximum(words.sizes - width + 1, 0))


def shingle_sets(
    hashes: np.ndarray, span_starts: np.ndarray, lengths: np.ndarray, width: int
) -> Lists:
    """Return each span's sorted, distinct n-grams. A span shorter than ``width`` is one n-gram."""
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = expand_ranges(span_starts, counts)
    widths = np.repeat(np.minimum(lengths, width), counts)
    shingles = hash_spans(hashes, starts.values, widths)
    for start, end in pairwise(starts.bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[starts.bounds[:-1][counts > 0]] = True
    return Lists(shingles, starts.bounds).where(is_first_occurrence)


def text_shingles(texts: list[bytes], width: int) -> Lists:
    """Return the shingle set of each full text after ASCII lowercasing."""
    words = tokenize_words(texts).hashes
    return shingle_sets(words.values, words.bounds[:-1], words.sizes, width)
