"""Tokenize text with the tokenizers library and bit-pack the token ids."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripline.llm.arrays import (
    from_blobs,
    counts_to_offsets,
    to_blobs,
    to_lists,
    read_unaligned_uint64,
)

_ENCODE_BATCH_SIZE = 1000
_MAX_CACHED_PIECES = 1_000_000


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_token_bit_width(tokenizer_json: str) -> int:
    """Return the number of bits needed for the largest token id in a tokenizer's JSON definition."""
    return max(
        max(Tokenizer.from_str(tokenizer_json).get_vocab().values()).bit_length(), 1
    )


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, least significant bit first, with no padding between ids."""
    low_bytes = np.ascontiguousarray(
        ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : -(-bits // 8)]
    )
    bit_matrix = np.unpackbits(low_bytes, bitorder="little").reshape(
        -1, 8 * low_bytes.shape[1]
    )
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids in ``[start, stop)``. Ids are fixed-width, so earlier ones need not be decoded."""
    bit_offsets = np.arange(start, stop, dtype=np.int64) * bits
    shifted = read_unaligned_uint64(packed)[bit_offsets >> 3] >> (
        bit_offsets & 7
    ).astype(np.uint64)
    return (shifted & np.uint64((1 << bits) - 1)).astype("<u4")


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if splitting text at word boundaries could change its ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config.get("added_tokens", ())
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added)
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    table = np.zeros(max(lengths) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    return table


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span: between a word and the whitespace, period or comma after it."""
    data, bounds = from_blobs(texts)
    before, after = data[:-1], data[1:]
    is_non_space = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    is_non_space[1:] |= (before >= 0xC3) & (before <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[bounds] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_blobs(data, piece_offsets).cast(pa.string()), np.searchsorted(
        piece_offsets, bounds
    )


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    A byte-level tokenizer maps a word to the same ids regardless of context. For such tokenizers, each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The library's word cache outlives its tokenizer, so a reused worker would leak memory with every task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _library_ids(self, text: str | list[str]) -> np.ndarray:
        """Encode a text, or a list of independently encoded pieces, with the underlying tokenizer."""
        is_split = isinstance(text, list)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_split, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces in batches and cache their ids, recovering piece boundaries from token byte lengths."""
        piece_list = pieces.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(piece_list), _ENCODE_BATCH_SIZE)
        ids = np.concatenate(
            [
                self._library_ids(piece_list[i : i + _ENCODE_BATCH_SIZE])
                for i in batch_starts
            ]
        )
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), from_blobs(pieces)[1]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._piece_ids = pa.concat_arrays([self._piece_ids, to_lists(ids, offsets)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and the offsets that delimit each text."""
        if self._token_bytes is None:
            encoded = [self._library_ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), counts_to_offsets(
                [len(ids) for ids in encoded]
            )
        if (
            len(self._pieces) > _MAX_CACHED_PIECES
            or self._pieces.nbytes > 32 * _MAX_CACHED_PIECES
        ):
            self._forget()
        pieces, offsets = _pretokenize(texts)
        pieces = pieces.dictionary_encode()
        cache_indices = (
            pc.index_in(pieces.dictionary, self._pieces).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(pieces.dictionary.take(cache_misses))
        ids = self._piece_ids.take(cache_indices[pieces.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)
