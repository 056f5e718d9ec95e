"""Tests for WARC round trips, Python gzip compatibility and corruption handling. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tripline.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tripline.llm.warc import read_archives, resolve_revisits, write_archives
from tripline.llm.warc_records import encode_record, read_records
from tripline.operators.frames import create_local_df

SCHEMA = "page_id long, url string, html string"
SHARED = f"<p>{generate_text(1, 50)}</p>"
JUST_ENOUGH = "é" * 50
TOO_SHORT = "x" * 99
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\x00\x1f\x8b\x08 😀"
)
PAGES = [
    *((n, f"http://a.test/{n}", SHARED) for n in (7, -3, 12)),
    *((n, f"http://a.test/{n}", JUST_ENOUGH) for n in (20, 21)),
    *((n, f"http://a.test/{n}", TOO_SHORT) for n in (30, 31)),
    (40, None, None),
    (41, "", ""),
    (42, "http://a.test/x y\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    *((100 + n, f"http://b.test/{n}", generate_text(n, 200)) for n in range(60)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA)
        .repartition(3)
        .selectExpr("*", "0 AS digest")
    )


def resource(block, **headers):
    return encode_record({"WARC-Type": "resource", **headers}, block)


def read(data, **options):
    return list(read_records(io.BytesIO(data), **options))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl 100%") / "archives"
    write_archives(
        make_pages_df(spark, PAGES),
        str(path),
        datetime(2024, 5, 1, tzinfo=UTC),
        archive_bytes=8000,
    )
    return path


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, folder):
    records = read_archives(spark, str(folder))
    original_ids = {7: -3, 12: -3, 21: 20}
    assert_rows(
        resolve_revisits(records).selectExpr(
            "page_id", "string(payload)", "original_page_id", "fault"
        ),
        [
            (page_id, html or "", original_ids.get(page_id), None)
            for page_id, _, html in PAGES
        ],
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "payload_bytes"
    )
    assert_rows(revisits, [(page_id, 0) for page_id in original_ids])
    assert_rows(
        records.where("page_id BETWEEN 40 AND 42")
        .select("url", "captured_at")
        .distinct(),
        [
            (url, "2024-05-01T00:00:00Z")
            for url in ("about:blank", "http://a.test/x%20y%0D%0AWARC-Type:%20revisit")
        ],
    )


def test_archives_are_standard_gzip_with_one_member_per_record(folder):
    archives = sorted(folder.glob("*.warc.gz"))
    assert (
        len(archives) > 3
        and max(archive.stat().st_size for archive in archives) < 10_000
    )
    for data in (archive.read_bytes() for archive in archives):
        records = read(data)
        assert records[0].headers["warc-type"] == "warcinfo"
        members = [
            gzip.decompress(data[record.offset :][: record.length])
            for record in records
        ]
        assert b"".join(members) == gzip.decompress(data)
        for member, record in zip(members, records):
            header, _, body = member.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and len(body) == int(record.headers["content-length"]) + 4
            )


def test_streaming_large_files_matches_whole_file_read(spark, folder):
    partly_streamed = read_archives(spark, str(folder), whole_file_bytes=8300)
    assert collect_sorted_rows(partly_streamed) == collect_sorted_rows(
        read_archives(spark, str(folder))
    )


def test_handles_ties_null_ids_duplicate_rows_and_large_pages(spark, tmp_path):
    long_page = "long " * 4_000_000
    rows = [
        (1, "b", SHARED),
        (1, "a", SHARED),
        (1, "a", SHARED),
        (None, "0", SHARED),
        (2, "c", long_page),
    ]
    write_archives(
        make_pages_df(spark, rows).orderBy("url").coalesce(1), str(tmp_path / "out")
    )
    captures = resolve_revisits(read_archives(spark, str(tmp_path), payloads=False))
    record_types = ["revisit", "response", "response", "revisit", "response"]
    assert_rows(
        captures.select("page_id", "url", "record_type", "payload_digest", "fault"),
        [
            (*row[:2], record_type, hashlib.sha256(row[2].encode()).hexdigest(), None)
            for row, record_type in zip(rows, record_types)
        ],
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    assert long_page.encode() in gzip.decompress(archive.read_bytes())


def test_reports_revisit_with_missing_response(spark, folder):
    captures = resolve_revisits(
        read_archives(spark, str(folder)).where("page_id IN (7, 20, 21)")
    )
    assert_rows(
        captures.where("fault LIKE '%missing' AND payload IS NULL").select("page_id"),
        [(7,)],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect() == []


def test_archived_pages_matches_reference_sql(spark, small_dir, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (small_dir, str(tmp_path)):
        assert_matches_sql(
            archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir
        )


def test_reads_third_party_record_with_folded_headers_and_base32_digest():
    block = b"HTTP/1.1 200 OK\r\nServer: none\r\n\r\nhello"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n\tmsgtype=response\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\ncontent-length: {len(block)}\r\n\r\n"
    ).encode()
    (record,) = read(gzip.compress(header + block + b"\r\n\r\n"))
    assert (record.payload, record.fault) == (b"hello", None)
    (tampered,) = read(
        gzip.compress(header + block.replace(b"hello", b"jello") + b"\r\n\r\n")
    )
    assert tampered.fault == "wrong payload digest"


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"second", b"secund", "wrong block digest"),
        (b"Length: 6", b"Length: 5", "does not end where"),
        (b"Length: 6", b"Length: 99", "does not end where"),
        (b"Length: 6", b"Length: -6", "no valid Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC version"),
        (b"WARC-Type:", b"WARC-Type", "malformed headers"),
        (b"sha256:", b"crc7:", "unknown digest"),
    ],
)
def test_corrupt_record_does_not_affect_other_records(old, new, fault):
    corrupted = gzip.compress(gzip.decompress(resource(b"second")).replace(old, new))
    first, second, third = read(resource(b"first") + corrupted + resource(b"third"))
    assert (first.payload, first.fault, third.payload, third.fault) == (
        b"first",
        None,
        b"third",
        None,
    )
    assert fault in second.fault


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 300, 16_384, 40_000]), min_size=1, max_size=5),
    st.data(),
)
def test_truncation_at_any_offset_loses_only_the_truncated_record(sizes, data):
    blocks = [random.Random(seed).randbytes(size) for seed, size in enumerate(sizes)]
    members = list(map(resource, blocks))
    assert [record.payload for record in read(b"".join(members))] == blocks

    truncated_idx = data.draw(st.integers(0, len(members) - 1))
    members[truncated_idx] = members[truncated_idx][
        : data.draw(st.integers(1, len(members[truncated_idx]) - 1))
    ]
    records = read(b"".join(members))
    assert [record.payload for record in records if not record.fault] == blocks[
        :truncated_idx
    ] + blocks[truncated_idx + 1 :]
    assert [record.length for record in records] == list(map(len, members))


def test_verifies_large_record_with_bounded_memory():
    member = resource(bytes(100_000_000))
    tracemalloc.start()
    (record,) = read(member, keep_payloads=False)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.fault) == (
        100_000_000,
        None,
    ) and peak < 8_000_000
