"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from typing import NamedTuple

import numpy as np

GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Lists(NamedTuple):
    """A ragged array in which list ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def at(self, index: int) -> np.ndarray:
        """Return a view of the list at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter every list by a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def decode_hash_lists(blobs: list[bytes]) -> Lists:
    """Decode each blob into a list of 64-bit hashes."""
    sizes = [len(blob) // 8 for blob in blobs]
    return Lists(np.frombuffer(b"".join(blobs), np.uint64), sizes_to_offsets(sizes))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> Lists:
    """Expand each start and size into the integers in ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return Lists(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_with_salt(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each hash with its integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_RATIO)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_sorted_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_values``, or ``len(sorted_values)`` if missing."""
    indices = np.searchsorted(sorted_values, queries)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != queries] = len(
            sorted_values
        )
    return indices


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicated hashes, including their first occurrences."""
    sorted_hashes = np.sort(hashes)
    duplicates = distinct(sorted_hashes[~is_run_start(sorted_hashes)])
    # Duplicates are rare, so prefiltering on the leading bits avoids most binary searches.
    prefix_table = np.zeros(1 << 20, bool)
    prefix_table[(duplicates >> 44).view(np.int64)] = True
    mask = prefix_table[(hashes >> 44).view(np.int64)]
    candidates = np.flatnonzero(mask)
    mask[candidates] = find_sorted_indices(duplicates, hashes[candidates]) < len(
        duplicates
    )
    return mask
