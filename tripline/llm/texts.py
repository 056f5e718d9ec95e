"""Word tokenization and n-gram hashing, one slice of texts at a time.

Words and n-grams are compared by 64-bit hash. A task's memory usage scales with the size of one slice
(or of its longest text, if larger) rather than with the size of its partition.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from tripline.llm.arrays import (
    from_blobs,
    mix64,
    counts_to_offsets,
    concat_ranges,
    read_unaligned_uint64,
)
from tripline.llm.memory import release_memory

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MULTIPLIER = 0x9E3779B97F4A7C15


def build_byte_class_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


NON_SPACE_TABLE = build_byte_class_table(WORD_PATTERN)


def text_key(text: Column | str = "text") -> Column:
    """Return a 64-bit content hash of the text, so per-text results can be keyed without a unique ``doc_id``."""
    return xxhash64(coalesce(text, lit("")))


def merge_spans(spans_df: DataFrame, key_col: str, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``stop``) spans within each ``key_col`` group."""
    window = Window.partitionBy(key_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens_span",
            coalesce(F.col("start") > prev_max_stop, lit(True)).cast("int"),
        )
        .withColumn("span", F.sum("opens_span").over(window))
        .groupBy(key_col, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), *aggregates)
        .drop("span")
    )


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) bounds that split rows into consecutive slices totalling about ``target_size`` each."""
    split_points = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes + 1)[:-1] // target_size)) + 1
    )
    return itertools.pairwise([0, *split_points.tolist(), len(sizes)])


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a column into slices of whole texts and yield each with its row range. Nulls become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    for start, stop in slice_bounds(pc.binary_length(texts).to_numpy(), target_bytes):
        yield slice(start, stop), texts[start:stop]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of texts and the matching rows of any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        results = [
            func(text_slice, *(col[rows] for col in extra_cols))
            for rows, text_slice in text_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark evaluates it once, however many filters or projections use its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes. Ties go to the first."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    num_windows = max(len(keys) - width + 1, 0)
    min_keys = keys[:num_windows].copy()
    for shift in range(1, width):
        np.minimum(min_keys, keys[shift : shift + num_windows], out=min_keys)
    return (min_keys & index_mask).astype(np.int64)


def find_ngram_starts(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every n-gram of ``length`` words within the given spans, with per-span offsets."""
    counts = np.maximum(stops - starts - length + 1, 0)
    return concat_ranges(starts, counts), counts_to_offsets(counts)


class Words:
    """A slice of texts tokenized into words, which are indexed consecutively across the slice.

    ``data`` holds the concatenated texts, each followed by a newline, and ``text_bounds`` their byte offsets.
    Word ``i`` is ``data[starts[i]:stops[i]]``; the words of text ``t`` start at index ``offsets[t]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NON_SPACE_TABLE,
        lower: bool = False,
    ) -> None:
        data, self.text_bounds = from_blobs(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self.data = data.tobytes().lower() if lower else data.tobytes()
        boundaries = np.flatnonzero(
            np.diff(self.matching(word_byte_table), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.hashes = self._hash_words()
        self._prefix = self._inverse_powers = None

    def matching(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match a table from ``build_byte_class_table``."""
        return np.frombuffer(self.data.translate(table), bool)

    def _hash_words(self) -> np.ndarray:
        """Hash each word from its length and its 8-byte chunks."""
        uint64_view = read_unaligned_uint64(self.data)
        lengths = self.stops - self.starts
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix64(
            uint64_view[self.starts] & masks[lengths.clip(max=8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & masks[(lengths[word_idx] - byte_offsets).clip(max=8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + byte_offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each word span ``[start, stop)``. Identical word sequences get the same hash at any position."""
        if self._prefix is None:
            num_words = len(self.hashes)
            powers = np.cumprod(np.full(num_words, _MULTIPLIER, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(num_words + 1, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
            )
            self._prefix = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
            )
        return mix64(
            (self._prefix[stops] - self._prefix[starts]) * self._inverse_powers[starts]
        )

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words at every position, including those that cross text boundaries."""
        starts = np.arange(max(len(self.hashes) - length + 1, 0))
        return self.span_hashes(starts, starts + length)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every n-gram of ``length`` words within a single text, with per-text offsets."""
        return find_ngram_starts(self.offsets[:-1], self.offsets[1:], length)
