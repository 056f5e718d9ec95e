"""Round-trip tests for token files, using the tokenizer as the reference."""

from __future__ import annotations

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tripline.llm.token_files import TokenStore, file_order_columns
from tripline.llm.tokenizing import Encoder, pack_ids, get_tokenizer_path, unpack_ids
from tripline.session import using_settings

BYTE_LEVEL = get_tokenizer_path("byte_bpe_50k.json")
WORD_LEVEL = get_tokenizer_path("word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "a",
    "Be",
    "é",
    "漢",
    "7",
    "'s",
    "'",
    ".",
    ",",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders():
    return [
        (Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path))
        for path in (BYTE_LEVEL, WORD_LEVEL)
    ]


@given(bits=st.integers(1, 32), data=st.data())
def test_packed_ids_round_trip_from_any_offset(bits, data):
    ids = np.array(
        data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40)), np.uint32
    )
    start = data.draw(st.integers(0, len(ids)))
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert unpack_ids(packed, bits, start, len(ids)).tolist() == ids[start:].tolist()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for encoder, tokenizer in encoders:
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_store_writes_all_documents_in_order_and_supports_random_access(
    spark, tmp_path, encoders
):
    rows = [
        (n * 37 % 101, generate_text(n, n, "bb")) for n in range(101)
    ] + make_edge_case_rows()
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenStore.write(
            documents(spark, rows), str(tmp_path), BYTE_LEVEL, end_id=0, block_ids=500
        )
    store = TokenStore(spark, str(tmp_path))
    tokenizer = encoders[0][1]
    stored = sorted(store.documents().collect(), key=lambda row: row.start)

    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in stored] == list(
        itertools.accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    checksums = {
        row.start: zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in stored
    }
    assert dict(store.checksums().select("start", "ids_crc32").collect()) == checksums

    all_tokens = [token for row in stored for token in row.ids]
    for start, stop in (
        (0, 1),
        (777, 9000),
        (len(all_tokens) - 3, len(all_tokens) + 5),
        (50, 50),
    ):
        assert store.read(start, stop).tolist() == all_tokens[start:stop]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path), BYTE_LEVEL, end_id=0)
    assert store.documents().collect() == [] and len(store.read(0, 10)) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, []), str(tmp_path), BYTE_LEVEL, end_id=0)


def test_preserves_file_order_when_part_numbers_exceed_zero_padding(spark, tmp_path):
    part_numbers = [
        (9_999, 0),
        (10_001, 999),
        (10_001, 1000),
        (20_000, 0),
        (99_999, 0),
        (100_000, 0),
        (100_001, 0),
    ]
    for doc_id, (partition_id, file_index) in enumerate(part_numbers):
        name = f"part-{partition_id:05d}-x-c{file_index:03d}.parquet"
        pq.write_table(pa.table({"doc_id": [doc_id], "text": ["a"]}), tmp_path / name)
    store = TokenStore.write(
        spark.read.parquet(str(tmp_path)),
        str(tmp_path / "_store"),
        BYTE_LEVEL,
        0,
        file_order_columns(),
    )
    assert [row.doc_id for row in store.checksums().orderBy("start").collect()] == list(
        range(len(part_numbers))
    )
