"""MinHash LSH: split signatures into bands so that similar sets are likely to share a band key."""

import math
from typing import NamedTuple

import numpy as np

from aerotally.llm.arrays import Lists, mix64, hash_with_salt


class Banding(NamedTuple):
    """LSH parameters for a signature of ``bands * rows`` MinHash values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Lists) -> np.ndarray:
        """Compute one row of band keys for each set of hashes. All sets must be non-empty."""
        elements = sets.values.astype(np.uint32)
        salts = np.arange(1, self.bands * self.rows + 1)
        multipliers = mix64(salts).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(elements * m, sets.bounds[:-1]) for m in multipliers
        ]
        signatures = hash_with_salt(np.stack(min_hashes, axis=1), salts)
        return signatures.reshape(-1, self.bands, self.rows).sum(axis=2)


def tune_banding(
    threshold: float, recall: float = 0.999, max_hashes: int = 96
) -> Banding:
    """Return the banding with the most rows (fewest false positives) that achieves ``recall``."""
    for rows in range(max_hashes, 0, -1):
        miss_prob = 1 - threshold**rows
        bands = (
            math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if miss_prob
            else 1
        )
        if bands * rows <= max_hashes:
            return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )
