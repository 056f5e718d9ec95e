"""Content-defined chunking of texts into overlapping segments, independent of line breaks.

Each window of ``length`` words selects the minimum-hash shingle near its centre as an anchor, and a segment
is the window centred on an anchor. Two texts that share a window therefore have segments with the same
anchor, which extend past the shared window by few enough words to still meet the Jaccard threshold. With
50-word segments, 5-word shingles and a threshold of 0.8, this yields about one segment per six words.

Shingles are treated as a multiset; otherwise the similarity bound would not hold on repetitive text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tripline.llm.arrays import (
    span_mask,
    hash_rows,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    to_blobs,
    to_lists,
    to_struct,
)
from tripline.llm.minhash import Banding
from tripline.llm.texts import Words, text_udf, window_minima


def _to_slice_positions(
    words: Words, anchors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text word positions into slice-relative positions, and return them with per-text offsets."""
    offsets = counts_to_offsets(pc.list_value_length(anchors).to_numpy())
    return (
        words.offsets[offsets_to_row_indices(offsets)] + anchors.flatten().to_numpy(),
        offsets,
    )


def _to_text_positions(
    words: Words, positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return (positions - words.offsets[offsets_to_row_indices(offsets)]).astype(np.int32)


@dataclass(frozen=True)
class Segments:
    """Column functions for segments of ``length`` words. A segment is identified by its anchor position."""

    length: int
    shingle_words: int
    threshold: float

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.length:
            raise ValueError(
                f"a shingle must have between 1 and {self.length} words, not {self.shingle_words}"
            )

    @property
    def shingles(self) -> int:
        """Number of shingles per segment."""
        return self.length - self.shingle_words + 1

    @property
    def lead(self) -> int:
        """Number of words before the anchor in a segment, except at text boundaries."""
        return (self.shingles - 1) // 2

    @property
    def overhang(self) -> int:
        """Number of words by which two segments may differ at one end and still meet the threshold."""
        return min(
            int(self.shingles * (1 - self.threshold) / (1 + self.threshold)),
            self.lead // 2,
        )

    @property
    def reach(self) -> tuple[int, int]:
        """Context size in words, before an anchor and from it onward, covering all windows that could select it."""
        return self.lead + self.overhang, self.length - self.lead + self.overhang

    def _surroundings(
        self, words: Words, anchors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        text_idx, (before, after) = offsets_to_row_indices(offsets), self.reach
        return np.maximum(anchors - before, words.offsets[text_idx]), np.minimum(
            anchors + after, words.offsets[text_idx + 1]
        )

    def _starts(
        self, words: Words, anchors: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        context_starts, context_stops = self._surroundings(words, anchors, offsets)
        return (anchors - self.lead).clip(context_starts, context_stops - self.length)

    def _cores(self, words: Words, anchors: np.ndarray) -> np.ndarray:
        """Hash each anchor's core: its shingle plus adjacent words that lie in every window that selects it."""
        return words.span_hashes(
            anchors - self.overhang, anchors + self.shingle_words + self.overhang
        )

    def _ids(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return words.span_hashes(starts, starts + self.length).view(np.int64)

    def _shingle_rows(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return words.run_hashes(self.shingle_words)[
            starts[:, None] + np.arange(self.shingles)
        ]

    def _as_sets(self, rows: np.ndarray) -> np.ndarray:
        """Encode each row's shingle multiset as a set by hashing each shingle with its occurrence number."""
        rows = np.sort(rows, axis=1)
        columns = np.arange(self.shingles)
        first_occurrence = np.maximum.accumulate(
            np.where(rows != np.roll(rows, 1, axis=1), columns, 0), axis=1
        )
        return mix64(rows + (columns - first_occurrence).astype(np.uint64))

    def cut(self, text: Column | str) -> Column:
        """Return arrays of anchor positions (``at``), ``core`` hashes and context hashes (``surroundings``)."""

        def find_anchors(texts: pa.Array) -> pa.Array:
            words = Words(texts, lower=True)
            window_starts, window_offsets = words.runs(self.length)
            min_positions = window_minima(
                words.run_hashes(self.shingle_words), 2 * self.overhang + 1
            )
            window_anchors = min_positions[window_starts + self.lead - self.overhang]
            change_points = np.flatnonzero(np.diff(window_anchors, prepend=-1))
            anchors = window_anchors[change_points]
            offsets = np.searchsorted(change_points, window_offsets)
            context_hashes = words.span_hashes(
                *self._surroundings(words, anchors, offsets)
            )
            return to_struct(
                at=to_lists(_to_text_positions(words, anchors, offsets), offsets),
                core=to_lists(self._cores(words, anchors).view(np.int64), offsets),
                surroundings=to_lists(context_hashes.view(np.int64), offsets),
            )

        return text_udf(
            find_anchors, "at array<int>, core array<long>, surroundings array<long>"
        )(text)

    def sketches(
        self, text: Column | str, anchors: Column | str, banding: Banding
    ) -> Column:
        """Return ``at``, ``start``, ``id``, ``frame`` and the LSH ``bands`` of the segments at the given anchors.

        Every band key includes the core hash, so a segment does not collide with its overlapping neighbours.
        ``frame`` is a hash of the core and the first and last shingles. It is null if the first shingle repeats
        within the segment, because the segment could then match a shifted copy of itself.
        """
        multipliers = (
            mix64(
                np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )

        def compute_sketches(texts: pa.Array, anchor_lists: pa.Array) -> pa.Array:
            words = Words(texts, lower=True)
            positions, offsets = _to_slice_positions(words, anchor_lists)
            starts = self._starts(words, positions, offsets)
            core_hashes = self._cores(words, positions)
            rows = self._shingle_rows(words, starts)
            frame_hashes = hash_rows(rows[:, [0, -1]]) + core_hashes
            first_repeats = (rows[:, 1:] == rows[:, :1]).any(axis=1)
            columns = self._as_sets(rows).T.astype(np.uint32, order="C")
            signatures = np.column_stack(
                [(columns * multiplier).min(axis=0) for multiplier in multipliers]
            )
            band_keys = hash_rows(signatures.reshape(-1, banding.rows)) + np.repeat(
                core_hashes, banding.bands
            )
            sketches = to_struct(
                at=anchor_lists.flatten(),
                start=_to_text_positions(words, starts, offsets),
                id=self._ids(words, starts),
                frame=pa.array(frame_hashes.view(np.int64), mask=first_repeats),
                bands=to_lists(
                    band_keys.view(np.int64),
                    banding.bands * np.arange(len(positions) + 1),
                ),
            )
            return to_lists(sketches, offsets)

        fields = "at: int, start: int, id: long, frame: long, bands: array<long>"
        return text_udf(compute_sketches, f"array<struct<{fields}>>")(text, anchors)

    def shingle_sets(self, text: Column | str, anchors: Column | str) -> Column:
        """Return the ``id`` and the ``payload`` compared by ``jaccard_test`` for the segments at the given anchors."""

        def compute_shingle_sets(texts: pa.Array, anchor_lists: pa.Array) -> pa.Array:
            words = Words(texts, lower=True)
            positions, offsets = _to_slice_positions(words, anchor_lists)
            starts = self._starts(words, positions, offsets)
            sets = self._as_sets(self._shingle_rows(words, starts))
            payloads = to_blobs(
                sets.ravel(), self.shingles * np.arange(len(positions) + 1)
            )
            return to_lists(
                to_struct(id=self._ids(words, starts), payload=payloads), offsets
            )

        return text_udf(
            compute_shingle_sets, "array<struct<id: long, payload: binary>>"
        )(text, anchors)

    def shifts(self, text: Column | str, anchors: Column | str) -> Column:
        """Return arrays of the start (``at``) and ``id`` of every sliding window in the given anchors' contexts."""

        def compute_shifts(texts: pa.Array, anchor_lists: pa.Array) -> pa.Array:
            words = Words(texts, lower=True)
            context_starts, context_stops = self._surroundings(
                words, *_to_slice_positions(words, anchor_lists)
            )
            starts = np.flatnonzero(
                span_mask(
                    context_starts, context_stops - self.length + 1, len(words.starts)
                )
            )
            offsets = np.searchsorted(starts, words.offsets)
            text_positions = _to_text_positions(words, starts, offsets)
            return to_struct(
                at=to_lists(text_positions, offsets),
                id=to_lists(self._ids(words, starts), offsets),
            )

        return text_udf(compute_shifts, "at array<int>, id array<long>")(text, anchors)
