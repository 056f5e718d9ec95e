"""Vectorised operations on ragged arrays, stored as flat values plus row offsets.

``offsets`` holds the start index of each row, followed by the end index of the last row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(matrix: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each row of an integer matrix."""
    hashes = np.full(len(matrix), seed, np.uint64)
    for column in matrix.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row's values. Empty rows sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct key, and the inverse indices mapping each key to its distinct entry."""
    encoded = pa.array(keys).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.int64)
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[inverse] = np.arange(len(keys))
    return positions, inverse


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each key's value by binary search, returning ``default`` for missing keys."""
    if not len(sorted_keys):
        return np.full(len(keys), default, values.dtype)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], default)


def span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions within any ``[start, stop)`` span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def read_unaligned_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values as raw bytes to avoid per-element serialisation overhead in Spark."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must not contain nulls."""
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def compress(values: np.ndarray) -> bytes:
    """Compress integers with byte shuffling and zstd. Works best when most values are small."""
    byte_planes = np.ascontiguousarray(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    )
    return len(values).to_bytes(8, "little") + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def decompress(blob: pa.BinaryScalar) -> np.ndarray:
    """Decompress the integers encoded by ``compress``."""
    data = blob.as_buffer()
    count = int.from_bytes(data[:8].to_pybytes(), "little")
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], 8 * count, "zstd"), np.uint8
    ).reshape(8, count)
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
