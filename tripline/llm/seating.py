"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count, so only those counts
are sampled. Dishes are conditionally independent given two auxiliary variables: a scaled Gamma variable
per restaurant and the dish's probability under the parent. ``c`` customers then occupy ``t`` tables with
probability proportional to ``S(c, t) * table_weight ** t``, where ``S`` is the generalised Stirling number
and ``table_weight`` is the product of the two variables. All dishes can therefore be resampled in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripline.llm.arrays import counts_to_offsets, concat_ranges
from tripline.llm.stirling import log_large_stirling
from tripline.llm.texts import slice_bounds

_SAMPLING_BATCH_SIZE = 1 << 19
_DISH_BATCH_SIZE = 1 << 10


def _sample_by_inverse_cdf(
    customers: np.ndarray,
    table_weight: np.ndarray,
    stirling: np.ndarray,
    uniforms: np.ndarray,
) -> np.ndarray:
    offsets = counts_to_offsets(customers)
    tables = concat_ranges(1, customers)
    logits = stirling[np.repeat(customers, customers), tables] + tables * np.repeat(
        np.log(table_weight), customers
    )
    weights = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets[:-1]), customers)
    )
    cumulative = np.concatenate([[0], np.cumsum(weights)])
    low = cumulative[offsets[:-1]]
    high = cumulative[offsets[1:]]
    return (
        np.searchsorted(cumulative, low + uniforms * (high - low), side="right")
        - offsets[:-1]
    )


def _envelope_points(
    customers: np.ndarray, table_weight: np.ndarray, discount: float
) -> np.ndarray:
    """Return three distinct table counts: the approximate mode and 1.5 standard deviations either side of it."""
    other_customers = customers - 1.0
    # Solve other_customers = table_weight * z * (1 - z) ** (discount - 1) for log(1 - z) by bisection.
    low = np.full(len(other_customers), -700.0)
    high = np.zeros(len(other_customers))
    for _ in range(64):
        mid = (low + high) / 2
        exceeds_target = np.log(-table_weight * np.expm1(mid)) + (
            discount - 1
        ) * mid > np.log(other_customers)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = -table_weight * np.expm1(discount * low) / discount
    std = np.sqrt(
        (mean - other_customers / (1 + (1 - discount) * np.expm1(-low))).clip(min=0)
    )
    centre = np.rint(1 + mean).clip(2, other_customers)
    radius = np.rint(1.5 * std).clip(min=1)
    return np.stack(
        [np.maximum(centre - radius, 1), centre, np.minimum(centre + radius, customers)]
    ).astype(np.int64)


def _sample_by_rejection(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts exactly by rejection sampling, for arbitrarily large customer counts.

    The distribution is log-concave, so a secant through two log-probabilities is an upper bound outside their
    interval. Three points thus give an envelope of four geometric pieces. Their choice affects only the speed.
    """

    def compute_log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return log_large_stirling(
            discount, customers[dishes], tables
        ) + tables * np.log(table_weight[dishes])

    pending, points = np.arange(len(customers)), _envelope_points(
        customers, table_weight, discount
    )
    left, centre, right = points
    log_weights = np.stack([compute_log_weight(pending, point) for point in points])
    slopes = (np.diff(log_weights, axis=0) / np.diff(points, axis=0))[[0, 1, 0, 1]]
    bounds = np.stack([np.ones_like(left), left + 1, centre, right, customers + 1])
    # Each envelope piece decays geometrically from the endpoint where it peaks.
    peaks = np.where(slopes > 0, bounds[1:] - 1, bounds[:-1])
    decay = np.abs(slopes).clip(min=1e-100)
    cdf_limits = -np.expm1(-decay * np.diff(bounds, axis=0))
    with np.errstate(divide="ignore"):
        log_masses = slopes * (peaks - centre) + np.log(cdf_limits / -np.expm1(-decay))

    samples = np.empty(len(customers), np.int64)
    while len(pending):
        piece = (log_masses[:, pending] + rng.gumbel(size=(4, len(pending)))).argmax(
            axis=0
        ), pending
        steps = (
            -np.log1p(-cdf_limits[piece] * rng.random(len(pending))) // decay[piece]
        ).astype(np.int64)
        samples[pending] = tables = peaks[piece] + np.where(
            slopes[piece] > 0, -steps, steps
        )
        log_envelope = log_weights[1, pending] + slopes[piece] * (
            tables - centre[pending]
        )
        pending = pending[
            rng.exponential(size=len(pending))
            < log_envelope - compute_log_weight(pending, tables)
        ]
    return samples


class PitmanYorParams(NamedTuple):
    """Discount and strength parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def backoff(self, tables: np.ndarray) -> np.ndarray:
        """Return each restaurant's unnormalised backoff weight for its parent, given its table count."""
        return self.strength + self.discount * tables

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable, which weights new tables, given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self,
        customers: np.ndarray,
        table_weight: np.ndarray,
        stirling: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count from its exact conditional. ``stirling`` is ``log_stirling(discount)``."""
        tables = customers.clip(max=1)
        table_weight = table_weight.astype(np.float64).clip(min=1e-100)
        tabulated = np.flatnonzero((customers > 1) & (customers < len(stirling)))
        for start, stop in slice_bounds(customers[tabulated], _SAMPLING_BATCH_SIZE):
            dishes = tabulated[start:stop]
            tables[dishes] = _sample_by_inverse_cdf(
                customers[dishes],
                table_weight[dishes],
                stirling,
                rng.random(len(dishes)),
            )
        untabulated = np.flatnonzero(customers >= len(stirling))
        for start in range(0, len(untabulated), _DISH_BATCH_SIZE):
            dishes = untabulated[start : start + _DISH_BATCH_SIZE]
            tables[dishes] = _sample_by_rejection(
                customers[dishes], table_weight[dishes], self.discount, rng
            )
        return tables.clip(customers.clip(max=1), customers)
