"""Read and write web pages as WARC archives, deduplicating identical payloads.

Archives are standard ``.warc.gz`` files with one gzip member per record, so other tools can read them.
Spark detects duplicate payloads by digest and distributes the files across tasks. Each task reads
its files sequentially and verifies every record.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.llm.memory import Batches, releasing
from tripline.llm.warc_records import Record, encode_record, read_records
from tripline.operators.frames import checkpoint
from tripline.operators.joins import lookup_join
from tripline.storage import files

SUFFIX = ".warc.gz"
# Below this size, a revisit record would be no smaller than the payload it replaces.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 26
# Spark's binaryFile reader loads entire files. Files above this size are streamed through Arrow's file systems.
WHOLE_FILE_BYTES = 1 << 27

_ROW_BYTES = 1 << 20
_MAX_CONCURRENT_RENAMES = 64
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = (
    f"file string, offset long, length long, page_id long, {', '.join(f'{name} string' for name in _HEADER_COLUMNS)},"
    " payload_bytes long, payload_digest string, payload binary, fault string"
)


def _batch_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += get_size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URL_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or _DEFAULT_URL
    )


def _encode_page_record(page: dict, date: str) -> bytes:
    """Encode a page as a response record, or as a headers-only revisit record that references its ``original``."""
    digest = page["digest"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(warc_headers, http_header.encode() + page["payload"])


def _encode_warcinfo_record(date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        warc_headers, b"software: tripline\r\nformat: WARC File Format 1.1\r\n"
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each payload's ``size`` and ``digest``, and replace duplicates with a reference to the ``original`` page."""
    hashed_pages = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "make_valid_utf8(CAST(url AS STRING)) AS url",
        "coalesce(CAST(html AS BINARY), X'') AS payload",
    ).selectExpr("*", "length(payload) AS size", "sha2(payload, 256) AS digest")
    canonical_pages = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("min(struct(page_id IS NULL, page_id, url)) AS first"),
            expr("count(*) AS pages"),
        )
        .where("pages > 1")
        .selectExpr("digest", "struct(first.page_id, first.url) AS first")
    )
    original = expr("IF(first <=> struct(page_id, url), NULL, first)")
    return (
        lookup_join(hashed_pages, canonical_pages, ["digest"])
        .withColumn("original", original)
        .withColumn("payload", expr("IF(original IS NULL, payload, X'')"))
        .drop("first")
    )


def _add_archive_suffix(spark: SparkSession, folder: str) -> None:
    """Rename new part files to use the archive suffix. Renames block on storage I/O, so they run concurrently."""
    part_paths = [part.path for part in files.iter_data_files(spark, folder)]

    def rename_files(worker_index: int) -> None:
        for path in part_paths[worker_index::_MAX_CONCURRENT_RENAMES]:
            files.rename(spark, path, path.removesuffix(".txt") + SUFFIX)

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_files, range(_MAX_CONCURRENT_RENAMES)))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record per page (``page_id``, ``url``, ``html``) to archives of about ``archive_bytes`` in a new folder.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the lowest ``page_id`` is written as the
    response and the rest as revisits. Null ids sort last, and ties are broken by the lowest URL. Duplicate rows
    produce duplicate records. Null HTML becomes an empty payload, and payloads are never truncated. A missing
    URL defaults to ``about:blank``; spaces and control characters in URLs are percent-encoded. Other columns
    are ignored, and empty input produces no archives.
    """
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    row_bytes = min(_ROW_BYTES, archive_bytes)
    rows_per_file = archive_bytes // row_bytes

    # Spark's text writer supports any file system and commits safely on task retries, but appends a separator
    # to each row. A gzip member under 16 MiB ends in a zero byte, so strip it and let the separator restore it.
    @releasing
    def encode_pages(batches: Batches) -> Batches:
        members = (
            _encode_page_record(page.as_py(), date)
            for batch in batches
            for page in batch.to_struct_array()
        )
        for row_index, row in enumerate(_batch_by_size(members, len, row_bytes)):
            if row_index % rows_per_file == 0:
                row.insert(0, _encode_warcinfo_record(date))
            if row[-1][-1] != 0:
                row.append(_encode_warcinfo_record(date))
            yield pa.record_batch({"members": [b"".join(row)[:-1]]})

    rows = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        encode_pages, "members binary"
    )
    writer = rows.select(col("members").cast("string")).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    _add_archive_suffix(pages.sparkSession, folder)


def _open(uri: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return io.BufferedReader(file_system.open_input_file(path), 8 * _ROW_BYTES)


def _as_row(uri: str, record: Record) -> dict:
    page_id = record.headers.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    header_values = {
        column: record.headers.get(header) for column, header in _HEADER_COLUMNS.items()
    }
    return {
        "file": uri,
        "page_id": int(page_id) if is_int64 else None,
        **header_values,
        **record._asdict(),
    }


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read the archives in ``folder``, including those from other tools, into one row per record.

    Returns the ``file``, the gzip member's ``offset`` and ``length``, the main headers, and the ``payload``
    with its size and SHA-256. If ``payloads`` is False, payloads are verified and measured but not returned.
    A record that fails digest verification has ``fault`` set. A corrupt section of a file produces a single
    row with ``fault`` set, and reading resumes at the next record.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for uri, content in zip(batch["uri"].to_pylist(), batch["content"]):
                with _open(uri, content) as file:
                    yield from (
                        _as_row(uri, record) for record in read_records(file, payloads)
                    )

    @releasing
    def read_partition(batches: Batches) -> Batches:
        for rows in _batch_by_size(
            iter_rows(batches),
            lambda row: 1024 + len(row["payload"] or b""),
            8 * _ROW_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_small = col("length") <= whole_file_bytes
    uri = col("_metadata.file_path").alias("uri")
    small_files = archives.where(is_small).select(uri, "content")
    large_files = archives.where(~is_small).select(uri, lit(None).cast("binary"))
    return small_files.union(large_files).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, filling in each revisit's payload from the response it references.

    ``original_page_id`` is that response's page id. A revisit gets a ``fault`` and a null payload if the
    response is missing, is invalid or declares a different digest.
    """
    captures = checkpoint(records.where("record_type IN ('response', 'revisit')"))
    responses, revisits = (
        captures.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    keys = ["refers_to", "stated_digest"]
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    valid_responses = responses.where(
        "fault IS NULL AND record_id IS NOT NULL"
    ).selectExpr(
        "record_id AS refers_to",
        "stated_digest",
        "page_id AS original_page_id",
        *payload_columns,
    )
    originals = lookup_join(
        valid_responses, revisits.select(*keys).distinct(), keys, "left_semi"
    ).dropDuplicates(keys)
    fault_sql = "coalesce(fault, IF(payload_digest IS NULL, 'the response that it refers to is missing', NULL))"
    resolved = lookup_join(revisits.drop(*payload_columns), originals, keys).withColumn(
        "fault", expr(fault_sql)
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
