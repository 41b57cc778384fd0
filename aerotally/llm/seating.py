"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish (word type).
Given an auxiliary Gamma variable for its restaurant (context), that count is independent of the
other dishes: ``c`` customers (occurrences) occupy ``t`` tables with probability proportional to
``S(c, t) * (discount * rate) ** t``. Here ``S`` denotes the generalized Stirling numbers, which sum
over all arrangements, and ``rate`` is the auxiliary variable times the dish's probability under the
parent distribution. Each table count can therefore be resampled in a single draw, and the dishes of
one restaurant can be partitioned across tasks.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aerotally.llm.arrays import is_run_start

# Stirling numbers are precomputed up to this customer count. Larger counts are sampled from a
# saddle-point approximation, whose error decreases as the count grows.
MAX_TABULATED_CUSTOMERS = 512
PROBS_PER_CHUNK = 1 << 18
# Dishes whose customer counts are within this factor of each other are sampled together.
BAND_RATIO = 1.2
# Floor on log probabilities relative to the maximum. Outcomes this unlikely are never sampled, and
# lower values are slow to exponentiate.
MIN_LOG_PROB = -700.0

_stirling_by_discount: dict[float, np.ndarray] = {}


class PitmanYorParams(NamedTuple):
    """Pitman-Yor hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def new_table_weight(self, tables: np.ndarray | int) -> np.ndarray:
        """Return the unnormalized weight of opening a new table, i.e. backing off to the parent."""
        return self.strength + self.discount * tables

    def draw_auxiliary(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable given its total table count."""
        return rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count for each dish."""
        tables = np.minimum(customers, 1)
        large_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
        tables[large_idx] = self._draw_for_many(
            customers[large_idx], rates[large_idx], rng
        )

        small_idx = np.flatnonzero(
            (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
        )
        small_idx = small_idx[
            np.argsort(customers[small_idx].astype(np.int16), kind="stable")
        ]
        band_ids = (np.log(customers[small_idx]) / np.log(BAND_RATIO)).astype(np.int16)
        for band in np.split(small_idx, np.flatnonzero(is_run_start(band_ids)))[1:]:
            num_probs = len(band) * customers[band[-1]]
            for chunk in np.array_split(band, 1 + num_probs // PROBS_PER_CHUNK):
                tables[chunk] = self._draw_for_few(customers[chunk], rates[chunk], rng)
        return tables

    def log_stirling(self, max_count: int) -> np.ndarray:
        """Compute ``log S(c, t)`` for up to ``max_count`` customers and tables."""
        log_s = np.full((max_count + 1, max_count + 1), -np.inf)
        log_s[0, 0] = 0
        for count in range(max_count):
            tables = np.arange(1, count + 1)
            existing_table_term = log_s[count, tables] + np.log(
                count - self.discount * tables
            )
            log_s[count + 1, tables] = np.logaddexp(
                existing_table_term, log_s[count, tables - 1]
            )
            log_s[count + 1, count + 1] = 0
        return log_s

    def _draw_for_few(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample from the exact distribution. ``customers`` must be sorted in ascending order."""
        if self.discount not in _stirling_by_discount:
            _stirling_by_discount[self.discount] = self.log_stirling(
                MAX_TABULATED_CUSTOMERS
            ).T.copy()
        max_count = customers[-1]
        log_probs = np.outer(
            np.arange(max_count, dtype=float), np.log(self.discount * rates)
        )
        log_probs += _stirling_by_discount[self.discount][1 : max_count + 1].take(
            customers, axis=1
        )
        log_probs -= log_probs.max(axis=0)
        cumulative = np.exp(log_probs.clip(MIN_LOG_PROB, out=log_probs), out=log_probs)
        # Adding whole rows is several times faster than cumsum along the short columns.
        for prev_row, row in pairwise(cumulative):
            row += prev_row
        return 1 + (cumulative < rng.random(len(customers)) * cumulative[-1]).sum(
            0, np.int16
        )

    def _draw_for_many(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a saddle-point approximation.

        The table count is Poisson with Sibuya-distributed table sizes, conditioned on the sizes
        summing to the customer count. Bisection finds the log-odds of the exponential tilt under
        which the expected sum equals that count.
        """
        discount = self.discount
        log_odds = np.zeros(len(customers))
        for step in range(48):
            tilt = 1 / (1 + np.exp(-log_odds))
            complement = 1 / (1 + np.exp(log_odds))
            expected = rates * discount * tilt * complement ** (discount - 1)
            log_odds += np.where(expected < customers, 256.0, -256.0) / 2**step
        mean = rates * (1 - complement**discount)
        variance = np.maximum(
            mean - customers * complement / (complement + tilt * (1 - discount)), 0
        )
        noise = (rng.poisson(mean) - mean) * np.sqrt(
            variance / np.maximum(mean, 1e-300)
        )
        return np.clip(np.rint(1 + mean + noise), 1, customers)
