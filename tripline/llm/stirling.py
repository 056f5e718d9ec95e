"""Generalised Stirling numbers ``S(c, t)``: the total weight of all ways to seat ``c`` customers at ``t`` tables.

Small values are computed by recurrence. Large values equal ``c! / (t! d ** t)`` times the coefficient of
``z ** c`` in ``(1 - (1 - z) ** d) ** t``, where ``d`` is the discount. Cauchy's integral along a contour
through the saddle point gives that coefficient to nearly full precision, in time independent of ``c``.
"""

from __future__ import annotations

import math

import numpy as np

MAX_TABULATED_CUSTOMERS = 1024

# Nodes and weights for double-exponential quadrature from 0 to infinity.
_QUADRATURE_STEPS = np.arange(-3.625, 6.5, 1 / 16)
_QUADRATURE_NODES = np.exp(_QUADRATURE_STEPS - np.exp(-_QUADRATURE_STEPS))
_QUADRATURE_WEIGHTS = _QUADRATURE_NODES * (1 + np.exp(-_QUADRATURE_STEPS)) / 16
_CONTOUR_DIRECTIONS = np.exp(1j * np.radians([60, 90, 120]))
_LOG_CUTOFF = -40


def log_stirling(
    discount: float, max_customers: int = MAX_TABULATED_CUSTOMERS
) -> np.ndarray:
    """Build a lookup table of ``log S(c, t)`` for all counts up to ``max_customers``."""
    lookup = np.full((max_customers + 1, max_customers + 1), -np.inf)
    lookup[0, 0] = 0.0
    for customers in range(max_customers):
        lookup[customers + 1, 1:] = lookup[customers, :-1]
        tables = np.arange(1, customers + 1)
        existing_table_term = lookup[customers, tables] + np.log(
            customers - discount * tables
        )
        lookup[customers + 1, tables] = np.logaddexp(
            lookup[customers + 1, tables], existing_table_term
        )
    return lookup


def _log1p(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + values)``. ``np.log1p`` loses precision on tiny complex values."""
    return np.log1p(
        values.real * (values.real + 2) + values.imag**2
    ) / 2 + 1j * np.angle(1 + values)


def _log1mexp(log_x: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - x)`` from ``log(x)``. Numerically stable for ``x`` near both 0 and 1."""
    return np.piecewise(
        log_x,
        [log_x.real < -1],
        [lambda v: _log1p(-np.exp(v)), lambda v: np.log(-np.expm1(v))],
    )


def _log_factorial(counts: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(count + 1) for count in counts.tolist()])


def log_large_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Compute ``log S(c, t)`` element-wise for customer counts too large to tabulate."""
    power = customers[:, None] + 1.0
    t = tables[:, None].astype(np.float64)

    # With w = 1 - z, the saddle point lies between 0 and 1. Find its logarithm by bisection.
    low, high = np.full(t.shape, -340.0), np.zeros(t.shape)
    for _ in range(64):
        mid = (low + high) / 2
        is_decreasing = t * discount * np.expm1(-mid) > power * np.expm1(
            -discount * mid
        )
        low, high = np.where(is_decreasing, mid, low), np.where(
            is_decreasing, high, mid
        )
    saddle_w = np.exp(low)
    saddle_z = -np.expm1(low)
    saddle_base = -np.expm1(discount * low)
    curvature = (
        power / saddle_z * (1 / saddle_z + (1 - discount / saddle_base) / saddle_w)
    )
    width = np.maximum(np.abs(curvature) ** -0.5, 1 / power)

    def log_integrand(offsets: np.ndarray) -> np.ndarray:
        log_w = low + _log1p(offsets / saddle_w)
        return t * _log1mexp(discount * log_w) - power * _log1mexp(log_w)

    # Integrate from the saddle point along the ray of fastest decay, truncating once the integrand is negligible.
    ray = (
        width
        * _CONTOUR_DIRECTIONS[
            log_integrand(12 * width * _CONTOUR_DIRECTIONS).real.argmin(
                axis=1, keepdims=True
            )
        ]
    )
    log_values = log_integrand(ray * _QUADRATURE_NODES)
    log_peak = log_values[:, :1].real
    past_cutoff = np.logical_or.accumulate(
        log_values.real < log_peak + _LOG_CUTOFF, axis=1
    )
    integral = (
        (ray * np.exp(np.where(past_cutoff, -np.inf, log_values - log_peak))).imag
        @ _QUADRATURE_WEIGHTS
        / math.pi
    )
    log_scale = (
        _log_factorial(customers) - _log_factorial(tables) - tables * math.log(discount)
    )
    return log_scale + log_peak[:, 0] + np.log(integral)
