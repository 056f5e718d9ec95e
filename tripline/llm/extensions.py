"""Longest common extension (LCE) queries: the common prefix length of two suffixes of a sequence.

Only suffixes starting at difference cover positions are sorted, about a fifth of the total. Any two
positions reach sampled positions after a common shift smaller than ``PERIOD``. A query compares that
many symbols directly, then finds the longest common prefix (LCP) of the two sampled suffixes with a
range minimum query on a sparse table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A perfect difference cover: every residue modulo the period is the difference of two of its members.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that puts both in the cover.
_STEPS_TO_SAMPLES = (_IS_SAMPLED_AFTER[:, None] & _IS_SAMPLED_AFTER[None, :]).argmax(
    axis=2
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as zero-based integer codes, one code per distinct row."""
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _sort_suffixes(codes: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``codes[i::stride]`` by prefix doubling. Each must end in a unique code.

    Returns the rank of each suffix and the LCP array, which holds each sorted suffix's common
    prefix length with its predecessor.
    """
    n_suffixes, ranks = len(codes), [codes]
    while ranks[-1].max() < n_suffixes - 1:
        offset = stride << (len(ranks) - 1)
        pair_keys = ranks[-1].astype(np.int64) * n_suffixes
        pair_keys[:-offset] += ranks[-1][offset:]
        ranks.append(np.unique(pair_keys, return_inverse=True)[1].astype(np.int32))
    order = np.empty(n_suffixes, np.int64)
    order[ranks[-1]] = np.arange(n_suffixes)
    lcp = np.zeros(n_suffixes - 1, np.int64)
    for level in reversed(range(len(ranks) - 1)):
        lcp += (
            ranks[level][order[:-1] + lcp * stride]
            == ranks[level][order[1:] + lcp * stride]
        ) << level
    return ranks[-1], np.append(0, lcp).astype(np.int32)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries.

    Row ``k`` holds the minimum of the ``2 ** k`` values starting at each position. The last row is
    all zeros and also serves any larger ``k``.
    """
    rows = [values]
    while rows[-1].any():
        offset = 1 << (len(rows) - 1)
        row = np.zeros_like(values)
        np.minimum(rows[-1][:-offset], rows[-1][offset:], out=row[:-offset])
        rows.append(row)
    return np.stack(rows)


class LongestCommonExtensionIndex:
    """An LCE index over a sequence of non-negative integers. Results are exact, with no risk of hash collisions."""

    def __init__(self, symbols: np.ndarray) -> None:
        n_periods = len(symbols) // PERIOD + 2
        # Pad with unique sentinels so that every comparison stops at the end of the sequence.
        padding = -1 - np.arange((n_periods + 1) * PERIOD - len(symbols))
        self._symbols = np.concatenate(
            [symbols, padding], dtype=np.int32, casting="same_kind"
        )
        sample_positions = np.add.outer(
            np.arange(n_periods) * PERIOD, DIFFERENCE_COVER
        ).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(self._symbols, PERIOD)[
            sample_positions
        ]
        self._ranks, lcp = _sort_suffixes(
            _factorize_rows(windows), len(DIFFERENCE_COVER)
        )
        self._least_shared = _build_sparse_table(lcp)

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The positions in a pair must differ."""
        steps = _STEPS_TO_SAMPLES[left % PERIOD, right % PERIOD]
        lengths = self._compare(left, right, steps)
        pending = np.flatnonzero(lengths == steps)
        left = left[pending] + steps[pending]
        right = right[pending] + steps[pending]
        skipped = PERIOD * self._shared_windows(left, right)
        lengths[pending] += skipped + self._compare(
            left + skipped, right + skipped, np.full(len(pending), PERIOD)
        )
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count each pair's leading matching symbols by direct comparison, up to its limit."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        for step in range(PERIOD):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            lengths[active] = step + 1
            active = active[limits[active] > step + 1]
        return lengths

    def _shared_windows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length, in whole periods, for each pair of sampled positions."""
        ranks = [
            self._ranks[i // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[i % PERIOD]]
            for i in (left, right)
        ]
        start = np.minimum(*ranks) + 1
        stop = np.maximum(*ranks) + 1
        level = np.minimum(np.frexp(stop - start)[1] - 1, len(self._least_shared) - 1)
        min_lcp = np.minimum(
            self._least_shared[level, start],
            self._least_shared[level, stop - (1 << level)],
        )
        return min_lcp.astype(np.int64)
