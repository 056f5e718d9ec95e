"""Word shingling, MinHash signatures, LSH banding and similarity predicates for candidate pairs.

Shingles are word n-grams, split on ASCII whitespace with A to Z lowercased. A text with at least
one word but fewer than the shingle size produces a single shingle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tripline.llm.arrays import (
    distinct,
    hash_rows,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_blobs,
    to_lists,
    to_struct,
)
from tripline.llm.texts import Words, text_udf
from tripline.llm.tiles import PairPredicate

_HASHES_PER_STEP = 32
_MATRIX_CELLS = 1 << 22


class Banding(NamedTuple):
    """LSH parameters. Two texts are candidates if their signatures match in all ``rows`` of any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, num_hashes: int, max_miss_rate: float) -> Banding:
        """Return the most selective banding whose false negative rate at the threshold is at most ``max_miss_rate``."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        for rows in range(num_hashes, 0, -1):
            for bands in range(1, num_hashes // rows + 1):
                if (1 - threshold**rows) ** bands <= max_miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{num_hashes} hashes are too few for a threshold of {threshold}"
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes, each text's offset into them, and each text's word count."""
    words = Words(texts, lower=True)
    n_words = np.diff(words.offsets)
    lengths = n_words.clip(1, shingle_words)
    counts = n_words - lengths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    return (
        words.span_hashes(starts, starts + np.repeat(lengths, counts)),
        counts_to_offsets(counts),
        n_words,
    )


def minhash_sketch(
    text: Column | str, shingle_words: int, num_hashes: int, banding: Banding
) -> Column:
    """Return a struct of ``n_words``, the ``signature`` (one byte per hash), and ``bands`` (one LSH key per band)."""
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets, n_words = _hash_shingles(texts, shingle_words)
        shingles = shingles.astype(np.uint32)
        has_words = n_words > 0
        starts = offsets[:-1][has_words]
        min_hashes = np.zeros((len(texts), num_hashes), np.uint32)
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes[has_words, hash_index] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        rows = banding.rows
        band_keys = [
            hash_rows(min_hashes[:, band * rows : (band + 1) * rows], band << 32)
            for band in range(banding.bands)
        ]
        row_offsets = np.arange(len(texts) + 1)
        return to_struct(
            n_words=n_words,
            signature=to_blobs(
                min_hashes.astype(np.uint8).ravel(), num_hashes * row_offsets
            ),
            bands=to_lists(
                np.column_stack(band_keys).view(np.int64).ravel(),
                banding.bands * row_offsets,
            ),
        )

    return text_udf(
        compute_sketches, "n_words long, signature binary, bands array<long>"
    )(text)


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return a text's distinct shingles as packed 64-bit hashes, for use with ``jaccard_test``."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets, _ = _hash_shingles(texts, shingle_words)
        text_indices = offsets_to_row_indices(offsets)
        unique_indices = np.sort(
            distinct(shingles + mix64(text_indices.astype(np.uint64)))[0]
        )
        return to_blobs(
            shingles[unique_indices], np.searchsorted(unique_indices, offsets)
        )

    return text_udf(compute_shingle_sets, "binary")(text)


def jaccard_test(threshold: float) -> PairPredicate:
    """Return a predicate that accepts pairs of shingle sets whose exact Jaccard similarity is at least ``threshold``."""

    def predicate(
        data: np.ndarray, byte_offsets: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        sizes = np.diff(byte_offsets) // 8
        _, shingle_ids, doc_counts = np.unique(
            data.view(np.uint64), return_inverse=True, return_counts=True
        )
        is_shared = doc_counts[shingle_ids] > 1
        row_indices = offsets_to_row_indices(byte_offsets // 8)[is_shared]
        column_indices = np.cumsum(doc_counts > 1)[shingle_ids[is_shared]] - 1
        # Compute intersection sizes as a product of incidence matrices, in column chunks to bound memory use.
        num_columns = int((doc_counts > 1).sum())
        chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
        intersection_sizes = np.zeros((len(sizes[left]), len(sizes[right])))
        for start in range(0, num_columns, chunk_size):
            in_chunk = (column_indices >= start) & (column_indices < start + chunk_size)
            incidence = np.zeros(
                (len(sizes), min(chunk_size, num_columns - start)), np.float32
            )
            incidence[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        return (
            intersection_sizes
            / (sizes[left, None] + sizes[None, right] - intersection_sizes)
            >= threshold
        )

    return predicate


def posterior_at_least(threshold: float, num_matches: int, num_compared: int) -> float:
    """Return P(similarity >= threshold) under a uniform prior, given ``num_matches`` of ``num_compared`` hashes match."""
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def _make_pruner(
    threshold: float, num_hashes: int, tolerance: float
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Build a function that compares signatures incrementally and prunes pairs whose posterior falls below ``tolerance``.

    One-byte hashes occasionally collide, which can keep extra pairs but never causes one to be pruned.
    """
    steps = []
    for start in range(0, num_hashes, _HASHES_PER_STEP):
        stop = min(start + _HASHES_PER_STEP, num_hashes)
        min_matches = next(
            (
                m
                for m in range(stop)
                if posterior_at_least(threshold, m, stop) >= tolerance
            ),
            stop,
        )
        steps.append((start, stop, min_matches))

    def prune(
        left_signatures: np.ndarray,
        right_signatures: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        matches = np.zeros(len(left_indices), np.int32)
        for start, stop, min_matches in steps:
            matches += (
                left_signatures[left_indices, start:stop]
                == right_signatures[right_indices, start:stop]
            ).sum(axis=1, dtype=np.int32)
            is_candidate = matches >= min_matches
            left_indices = left_indices[is_candidate]
            right_indices = right_indices[is_candidate]
            matches = matches[is_candidate]
        return left_indices, right_indices

    return prune


def bayesian_test(threshold: float, num_hashes: int, tolerance: float) -> PairPredicate:
    """Return a predicate that accepts the signature pairs that remain after Bayesian pruning."""
    prune = _make_pruner(threshold, num_hashes, tolerance)

    def predicate(
        data: np.ndarray, _: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        signatures = data.reshape(-1, num_hashes)
        left_signatures = signatures[left]
        right_signatures = signatures[right]
        pair_mask = np.zeros((len(left_signatures), len(right_signatures)), bool)
        pair_mask[
            prune(
                left_signatures,
                right_signatures,
                *np.divmod(np.arange(pair_mask.size), len(right_signatures)),
            )
        ] = True
        return pair_mask

    return predicate


def _verify_pairs(
    shingles: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each pair's exact Jaccard similarity is at least ``threshold``. Intended for a few pairs."""
    shingle_sets = np.split(shingles, offsets[1:-1])
    intersection_sizes = [
        len(np.intersect1d(shingle_sets[left], shingle_sets[right], assume_unique=True))
        for left, right in pairs
    ]
    return (
        intersection_sizes / (np.diff(offsets)[pairs].sum(axis=1) - intersection_sizes)
        >= threshold
    )


def pruned_jaccard_test(
    threshold: float, num_hashes: int, tolerance: float, banding: Banding
) -> PairPredicate:
    """Return a predicate on (signature, shingle set) payloads: band match, Bayesian pruning, then exact Jaccard."""
    prune = _make_pruner(threshold, num_hashes, tolerance)
    verify_all = jaccard_test(threshold)

    def predicate(
        data: np.ndarray, byte_offsets: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        signature_indices = byte_offsets[:-1, None] + np.arange(num_hashes)
        signatures = data[signature_indices]
        shingle_bytes = np.delete(data, signature_indices.ravel())
        byte_offsets = byte_offsets - num_hashes * np.arange(len(byte_offsets))
        bands = signatures[:, : banding.bands * banding.rows].reshape(-1, banding.rows)
        band_keys = hash_rows(bands).reshape(-1, banding.bands)
        pair_mask = (band_keys[left, None] == band_keys[None, right]).any(axis=2)
        left_indices, right_indices = np.nonzero(
            np.triu(pair_mask, 1) if left == right else pair_mask
        )
        left_indices, right_indices = prune(
            signatures[left], signatures[right], left_indices, right_indices
        )
        pair_mask[:] = False
        # When many pairs remain, one matrix product computes the intersections faster than a per-pair loop.
        if len(left_indices) > max(len(signatures), pair_mask.size // 32):
            pair_mask[left_indices, right_indices] = verify_all(
                shingle_bytes, byte_offsets, left, right
            )[left_indices, right_indices]
        elif len(left_indices):
            pairs = np.column_stack([left_indices, right_indices + right.start])
            pair_mask[left_indices, right_indices] = _verify_pairs(
                shingle_bytes.view(np.uint64), byte_offsets // 8, pairs, threshold
            )
        return pair_mask

    return predicate
