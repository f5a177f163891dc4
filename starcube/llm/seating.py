"""Gibbs sampling step for a Pitman-Yor Chinese restaurant process (CRP).

Predictions depend on the seating arrangement only through the table count of each dish. Each step
therefore resamples all customers of a dish as a block, without tracking individual tables.
See Teh, "A Bayesian interpretation of interpolated Kneser-Ney" (2006).
"""

from __future__ import annotations

import random
from typing import NamedTuple

import numpy as np

from starcube.llm.arrays import run_start_mask

# Maximum customers per dish for exact enumeration; above this, use the asymptotic distribution.
ENUMERATION_LIMIT = 128


class SeatingContext(NamedTuple):
    """The seating state that each dish's table count is conditioned on.

    A dish with ``k`` tables opens a new one with weight
    ``(openness + discount * k) * (parent + feedback * k)``. ``openness`` is the backoff weight: the
    restaurant's strength plus the discounts of its other tables. ``parent`` is the dish's parent
    probability, which grows by ``feedback`` per table, since each table adds a parent customer.
    """

    openness: np.ndarray
    parent: np.ndarray
    feedback: float


class SeatingSampler:
    """Samples the table count of each dish, for restaurants with a given discount."""

    def __init__(self, discount: float) -> None:
        if not 0 < discount < 1:
            raise ValueError("a discount lies strictly between 0 and 1")
        self.discount = discount
        # Generalised Stirling numbers: the weight of all ways to seat c customers at t tables.
        self._log_seatings = np.full(
            (ENUMERATION_LIMIT + 1, ENUMERATION_LIMIT + 1), -np.inf
        )
        self._log_seatings[1, 1] = 0
        for customers in range(1, ENUMERATION_LIMIT):
            row, next_row = self._log_seatings[customers : customers + 2]
            tables = np.arange(1, customers + 1)
            next_row[tables] = row[tables] + np.log(customers - discount * tables)
            next_row[tables + 1] = np.logaddexp(next_row[tables + 1], row[tables])

    def _opening(
        self, context: SeatingContext, dishes: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        backoff_weight = context.openness[dishes] + self.discount * tables
        return backoff_weight * (context.parent[dishes] + context.feedback * tables)

    def _enumerate(
        self, customers: int, new_table_weights: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        log_weights = np.zeros((customers, len(seeds)))
        np.cumsum(np.log(new_table_weights), axis=0, out=log_weights[1:])
        log_weights += self._log_seatings[customers, 1 : customers + 1, None]
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        return 1 + np.count_nonzero(
            cumulative[:-1] < seeds / 2.0**64 * cumulative[-1], axis=0
        )

    def _draw_many(
        self, customers: np.ndarray, new_table_weights: np.ndarray, seeds: np.ndarray
    ) -> list:
        """Sample table counts from a binomial approximation, using the saddle point ``x``."""
        low = np.full(len(seeds), -700.0)
        high = np.zeros(len(seeds))
        for _ in range(60):
            log_x = (low + high) / 2
            log_expected_customers = (
                np.log(new_table_weights * -np.expm1(log_x))
                + (self.discount - 1) * log_x
            )
            too_many = log_expected_customers > np.log(customers)
            low = np.where(too_many, log_x, low)
            high = np.where(too_many, high, log_x)
        rates = np.minimum(
            new_table_weights
            * -np.expm1(self.discount * low)
            / self.discount
            / customers,
            1,
        )
        return [
            1 + random.Random(seed).binomialvariate(count - 1, rate)
            for seed, count, rate in zip(
                seeds.tolist(), customers.tolist(), rates.tolist()
            )
        ]

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        context: SeatingContext,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Resample all table counts. Each dish's randomness comes only from its own 64-bit seed."""
        sampled_tables = np.minimum(customers, 1)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= ENUMERATION_LIMIT))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint8), kind="stable")
        ]
        for dishes in np.split(
            exact_idx, np.flatnonzero(run_start_mask(customers[exact_idx]))
        )[1:]:
            count = int(customers[dishes[0]])
            new_table_weights = self._opening(
                context, dishes, np.arange(1, count)[:, None]
            )
            sampled_tables[dishes] = self._enumerate(
                count, new_table_weights, seeds[dishes]
            )
        approx_idx = np.flatnonzero(customers > ENUMERATION_LIMIT)
        new_table_weights = self._opening(context, approx_idx, tables[approx_idx])
        sampled_tables[approx_idx] = self._draw_many(
            customers[approx_idx], new_table_weights, seeds[approx_idx]
        )
        return sampled_tables
