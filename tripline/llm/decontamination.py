"""Detect benchmark contamination in training documents using winnowing.

Each sliding window of words is fingerprinted by its minimum k-gram hash. A window shared by two
texts has the same fingerprint in both, so every shared span at least one window long is detected.
Fingerprints that pass the benchmark's Bloom filter are paired with a hash of the full window
(``extension``). Using both as the join key keeps common k-grams from causing join fan-out.
Matching windows are then merged into maximal spans.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id, struct

from tripline.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    to_lists,
    to_struct,
)
from tripline.llm.texts import (
    Words,
    build_byte_class_table,
    merge_spans,
    text_key,
    text_udf,
    window_minima,
)
from tripline.operators.frames import checkpoint, checkpoint_with_metrics
from tripline.operators.joins import lookup_join

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Size of the Bloom filter that prunes most fingerprints before the join. Affects performance only.
BLOOM_FILTER_BITS = 1 << 26

_WORD_BYTES = build_byte_class_table(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_WINDOWS_SCHEMA = "n_words long, windows array<struct<start: long, stop: long, fingerprint: long, extension: long>>"

# Returns a selection mask given the windows' fingerprints, the window length and their texts' word counts.
_WindowSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def _winnow(
    texts: pa.Array, lengths: Sequence[int], gram_words: int, selector: _WindowSelector
) -> pa.Array:
    """Return each text's word count and its windows of the given lengths that pass ``selector``."""
    words = Words(texts, _WORD_BYTES, lower=True)
    n_words = np.diff(words.offsets)
    window_data = [np.empty((4, 0), np.int64)]
    for length in lengths:
        gram_size = min(gram_words, length)
        gram_hashes = words.run_hashes(gram_size)
        starts, offsets = words.runs(length)
        fingerprints = gram_hashes[
            window_minima(gram_hashes, length - gram_size + 1)[starts]
        ].view(np.int64)
        row_indices = offsets_to_row_indices(offsets)
        selected = np.flatnonzero(selector(fingerprints, length, n_words[row_indices]))
        window_data.append(
            np.stack(
                [
                    row_indices[selected],
                    starts[selected],
                    starts[selected] + length,
                    fingerprints[selected],
                ]
            )
        )
    window_data = np.hstack(window_data)
    row_indices, starts, stops, fingerprints = window_data[
        :, np.argsort(window_data[0], kind="stable")
    ]
    windows = to_struct(
        start=starts - words.offsets[row_indices],
        stop=stops - words.offsets[row_indices],
        fingerprint=np.ascontiguousarray(fingerprints),
        extension=words.span_hashes(starts, stops).view(np.int64),
    )
    return to_struct(
        n_words=n_words,
        windows=to_lists(
            windows, counts_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        ),
    )


def _extract_benchmark_windows(
    benchmark_df: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark windows and their distinct lengths. An item shorter than ``window_words`` is one window."""

    def winnow(texts: pa.Array) -> pa.Array:
        lengths = range(1, window_words + 1)
        return _winnow(
            texts,
            lengths,
            gram_words,
            lambda _, length, n_words: n_words.clip(max=window_words) == length,
        )

    windows_df, metrics = checkpoint_with_metrics(
        benchmark_df.select(
            col("item_id").cast("string").alias("item_id"),
            text_udf(winnow, _WINDOWS_SCHEMA)("text").alias("winnowed"),
        ).select("item_id", inline("winnowed.windows")),
        lengths="collect_set(stop - start)",
    )
    return windows_df, sorted(metrics["lengths"])


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter, stored as 64-bit words, setting one bit per fingerprint."""
    filter_words = (
        windows_df.selectExpr(f"fingerprint & {BLOOM_FILTER_BITS - 1} AS bit")
        .groupBy(expr("shiftright(bit, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bitset[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return bitset


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    """Merge the matching windows of each ``row`` into maximal spans and collect the matched item ids."""
    return (
        merge_spans(hits_df, "row", expr("flatten(collect_set(items)) AS items"))
        .groupBy("row")
        .agg(
            expr("sum(stop - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, stop))) AS spans"),
            expr("sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"),
        )
    )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, the matched ``spans`` as word positions
    (``stop`` is exclusive) and the matched ``item_ids``, sorted as strings.

    Null and empty texts in either input have no words. Items with a null id still match but are
    omitted from ``item_ids``, which is deduplicated. Duplicate documents get identical results. An
    empty benchmark matches nothing, and an empty ``docs_df`` returns no rows. Texts are never truncated.
    """
    benchmark_windows_df, lengths = _extract_benchmark_windows(
        benchmark_df, window_words, gram_words
    )
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows_df)
    )

    def might_contain(fingerprints: np.ndarray, *_: object) -> np.ndarray:
        bit_indices = fingerprints & (BLOOM_FILTER_BITS - 1)
        return bloom_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1

    winnow_udf = text_udf(
        lambda texts: _winnow(texts, lengths, gram_words, might_contain),
        _WINDOWS_SCHEMA,
    )
    winnowed_df = checkpoint(
        docs_df.select(
            "doc_id", text_key().alias("text_key"), winnow_udf("text").alias("winnowed")
        ).select(
            "doc_id",
            "text_key",
            "winnowed.*",
            monotonically_increasing_id().alias("row"),
        )
    )
    join_keys = ["fingerprint", "extension"]
    index_df = benchmark_windows_df.groupBy(*join_keys).agg(
        expr("sort_array(collect_set(item_id)) AS items")
    )
    hits_df = lookup_join(
        winnowed_df.select("row", inline("windows")), index_df, join_keys, "inner"
    )
    return (
        winnowed_df.drop("windows")
        .join(_merge_hits(hits_df), "row", "left")
        .selectExpr(
            "doc_id",
            "text_key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents in which ``find_overlaps`` finds a match, preserving all input columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Empty input returns no rows.
    """
    contaminated_df = (
        find_overlaps(docs_df, benchmark_df, window_words, gram_words)
        .where("n_hit > 0")
        .select("text_key")
    )
    keyed_df = docs_df.select(
        text_key().alias("text_key"), struct("*").alias("document")
    )
    return lookup_join(
        keyed_df, contaminated_df.distinct(), ["text_key"], "left_anti"
    ).select("document.*")
