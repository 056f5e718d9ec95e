"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in text.

A run is a maximal span in which words one period apart are equal. Every sufficiently long run covers a
point on a sampling grid whose stride grows with the period, so checking all periods of an ``n``-word text
takes about ``n ln n`` probes (a harmonic sum). Each matching probe is extended in both directions with
``LongestCommonExtensionIndex``, in a bounded number of steps regardless of the run length.

Texts are processed independently in the task that reads them, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from tripline.llm.arrays import (
    span_mask,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    to_blobs,
    to_lists,
    to_struct,
)
from tripline.llm.extensions import LongestCommonExtensionIndex
from tripline.llm.texts import NON_SPACE_TABLE, Words, slice_bounds, text_udf

_PROBES_AT_ONCE = 1 << 18
_RESULT_TYPE = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, text string"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum run size: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"a run holds its period at least twice, not {self.min_repeats} times"
            )

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length, in words, for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def _symbols(words: Words) -> np.ndarray:
    """Dictionary-encode words as collision-free integer IDs."""
    word_bytes = np.frombuffer(words.data, np.uint8)[words.matching(NON_SPACE_TABLE)]
    return (
        to_blobs(word_bytes, counts_to_offsets(words.stops - words.starts))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _iter_matching_probes(
    symbols: np.ndarray, offsets: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (text index, position, period) for probes whose word recurs one period later."""
    text_lengths = np.diff(offsets)
    periods = concat_ranges(1, text_lengths // rule.min_repeats)
    text_indices = np.repeat(
        np.arange(len(text_lengths)), text_lengths // rule.min_repeats
    )
    # Every run has at least this many consecutive words that recur one period later, so none is skipped.
    strides = rule.least_length(periods) - periods
    probe_counts = (text_lengths[text_indices] - periods) // strides
    for start, stop in slice_bounds(probe_counts, _PROBES_AT_ONCE):
        grid_ids = np.repeat(np.arange(start, stop), probe_counts[start:stop])
        positions = (
            offsets[text_indices[grid_ids]]
            + concat_ranges(1, probe_counts[start:stop]) * strides[grid_ids]
            - 1
        )
        is_match = symbols[positions] == symbols[positions + periods[grid_ids]]
        yield text_indices[grid_ids[is_match]], positions[is_match], periods[
            grid_ids[is_match]
        ]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by (start, stop), keeping the smallest period.

    The same span can be found by several probes and at multiples of its period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def enumerate_runs(
    symbols: np.ndarray, offsets: np.ndarray, rule: RunThresholds
) -> np.ndarray:
    """Return run starts, stops and periods for the texts delimited by ``offsets``, sorted by (start, period)."""
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    last_index = len(symbols) - 1
    run_batches = []
    for text_indices, positions, periods in _iter_matching_probes(
        symbols, offsets, rule
    ):
        starts = np.maximum(
            positions
            + 1
            - backward_lce.lengths(
                last_index - positions, last_index - positions - periods
            ),
            offsets[text_indices],
        )
        stops = np.minimum(
            positions + periods + forward_lce.lengths(positions, positions + periods),
            offsets[text_indices + 1],
        )
        meets_min_length = stops - starts >= rule.least_length(periods)
        run_batches.append(
            _deduplicate_runs(np.stack([starts, stops, periods])[:, meets_min_length])
        )
    runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _analyze_runs(rule: RunThresholds, texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    starts, stops, periods = enumerate_runs(_symbols(words), words.offsets, rule)
    run_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(run_offsets))

    keep_mask = ~span_mask(
        words.stops[starts + periods - 1], words.stops[stops - 1], len(words.data)
    )
    keep_mask[words.text_bounds[1:] - 1] = False
    collapsed = to_blobs(
        np.frombuffer(words.data, np.uint8)[keep_mask],
        counts_to_offsets(row_sums(keep_mask, words.text_bounds)),
    )
    return to_struct(
        n_words=np.diff(words.offsets),
        n_dropped=row_sums(
            span_mask(starts + periods, stops, len(words.starts)), words.offsets
        ),
        runs=to_lists(
            to_struct(
                start=starts - text_starts, length=stops - starts, period=periods
            ),
            run_offsets,
        ),
        text=collapsed.view(pa.string()),
    )


def _run_analysis_column(rule: RunThresholds) -> Column:
    return text_udf(partial(_analyze_runs, rule), f"struct<{_RESULT_TYPE}>")(
        col("text").cast("string")
    )


def find_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Return each document's ``runs`` and its ``text`` with every run collapsed to its first period.

    Words are split on ASCII whitespace and compared exactly. Each run has a ``start`` (zero-based word
    index), a ``length`` and its smallest ``period``. Runs are sorted by (start, period) and may overlap.
    Words after the first period of any run are dropped along with the preceding whitespace.
    The result also includes ``doc_id``, ``n_words`` and ``n_dropped``.

    Null text is treated as empty and has no runs. Texts are never truncated, and memory use is linear in
    text length. Rows are processed independently, including duplicates. Empty input gives empty output.
    """
    return docs.select("doc_id", _run_analysis_column(rule).alias("found")).select(
        "doc_id", "found.*"
    )


def collapse_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Replace ``text`` with the collapsed text from :func:`find_runs`, preserving nulls and all other columns."""
    return docs.withColumn(
        "text", when(col("text").isNotNull(), _run_analysis_column(rule)["text"])
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
