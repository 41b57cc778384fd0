"""Parity sketches for sets of hashes.

Each element is XORed into one cell of the sketch, so the elements that two sets share cancel out.
Every cell in which their sketches differ must hold an element of their symmetric difference, so the
Hamming distance is a lower bound on its size.
"""

import numpy as np

from aerotally.llm.arrays import Lists, hash_with_salt, is_run_start


def parity_bits(sets: Lists, num_words: int) -> np.ndarray:
    """Build a sketch of ``num_words`` 64-bit words per set, in which each element flips one bit."""
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    word_indices = sets.owners * num_words + (
        (sets.values >> 32) * num_words >> 32
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, num_words)


def parity_block_keys(sets: Lists, block_bits: np.ndarray) -> Lists:
    """Compute a key for each non-empty block in sketches of ``2 ** block_bits`` blocks.

    ``block_bits`` has one value per set. An element's leading bits select its block, and all 64
    bits are XORed into it to avoid chance collisions between unrelated sets. Each key hashes a
    block's position and contents. The sets must be sorted.
    """
    bits = block_bits.astype(np.uint64)[sets.owners]
    block_ids = (sets.values >> (64 - bits)) | (np.uint64(1) << bits)
    is_block_start = is_run_start(block_ids) | is_run_start(sets.owners)
    parities = np.bitwise_xor.reduceat(sets.values, np.flatnonzero(is_block_start))
    return Lists(
        hash_with_salt(parities, block_ids[is_block_start]),
        sets.where(is_block_start).bounds,
    )
