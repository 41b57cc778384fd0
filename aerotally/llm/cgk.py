"""Locality-sensitive hashing for edit distance, and an exact distance for verifying candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current symbol, then advances or stays according to a random bit derived from the
step and the symbol. Two walks misaligned by an edit drift until they realign, and then stay
aligned. A small edit distance thus maps to a small Hamming distance, which can be detected by
sampling a few steps.
"""

import math
from typing import NamedTuple

import numpy as np

SAMPLED_STEPS = 3
# A walk advances every other step on average, so at this ratio it rarely overruns the sequence.
STEPS_PER_SYMBOL = 1.7
MAX_REPETITIONS = 512
TUNING_TRIALS = 500


class CgkHasher(NamedTuple):
    """A CGK hasher with arrays of shape (steps, repetitions). Unsampled steps have weight 0."""

    coins: np.ndarray
    weights: np.ndarray

    @property
    def repetitions(self) -> int:
        """The number of LSH keys per window."""
        return self.coins.shape[1]

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys for each window start in ``symbols`` (64-bit hashes)."""
        positions = np.repeat(starts[:, None], self.repetitions, axis=1)
        keys = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            current = symbols.take(positions, mode="clip")
            keys += current * weights
            positions += (current * coins >> 63).view(np.int64)
        return keys


def tune_hasher(
    min_length: int, max_length: int, edits: int, recall: float, seed: int
) -> CgkHasher:
    """Build a hasher for the given length range, with enough repetitions to reach ``recall``.

    The repetition count is calibrated on random sequences with ``edits`` edits at random positions.
    Exact copies always collide, because the first repetition only samples steps that cannot
    overrun the sequence.
    """
    rng = np.random.default_rng([seed, min_length])
    steps = math.ceil(STEPS_PER_SYMBOL * min_length)
    coins, weights = (
        rng.integers(1 << 64, size=(2, steps, MAX_REPETITIONS), dtype=np.uint64) | 1
    )
    priorities = rng.random((steps, MAX_REPETITIONS))
    priorities[min_length:, 0] = np.inf
    is_sampled = (
        priorities <= np.sort(priorities, axis=0)[SAMPLED_STEPS - 1]
    ) & np.isfinite(priorities)
    weights *= is_sampled

    trials = [
        _generate_edited_pair(rng, max_length, edits, steps)
        for _ in range(TUNING_TRIALS)
    ]
    missed_pairs = np.array(trials)
    # Target half the allowed miss rate to leave a margin for sampling error.
    for num_reps in range(16, MAX_REPETITIONS + 1, 16):
        batch_hasher = CgkHasher(
            coins[:, num_reps - 16 : num_reps], weights[:, num_reps - 16 : num_reps]
        )
        keys = batch_hasher.keys(
            missed_pairs.ravel(), np.arange(2 * len(missed_pairs)) * steps
        )
        missed_pairs = missed_pairs[(keys[0::2] != keys[1::2]).all(axis=1)]
        if len(missed_pairs) <= TUNING_TRIALS * (1 - recall) / 2:
            return CgkHasher(coins[:, :num_reps].copy(), weights[:, :num_reps].copy())
    raise ValueError(
        f"A recall of {recall} is out of reach with {edits} edits in {max_length} words"
    )


def _generate_edited_pair(
    rng: np.random.Generator, length: int, edits: int, size: int
) -> list:
    """Generate a random sequence and an edited copy, both randomly padded to ``size``."""

    def generate_symbols(count: int) -> list:
        return list(rng.integers(1 << 64, size=count, dtype=np.uint64))

    original = generate_symbols(length)
    edited = original.copy()
    for position in sorted(rng.choice(length, edits, replace=False), reverse=True):
        num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        edited[position : position + num_deleted] = generate_symbols(num_inserted)
    return [
        (sequence + generate_symbols(size))[:size] for sequence in (original, edited)
    ]


def infix_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
    return min_distance
