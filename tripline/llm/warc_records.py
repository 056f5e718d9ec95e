"""Read and write WARC files (ISO 28500) in which each record is a separate gzip member.

Files are read sequentially. Each member is decompressed in chunks, ``Content-Length`` marks the end
of its block, and digests are computed incrementally. Memory usage therefore scales with the size of
one payload (or one chunk, if payloads are discarded) rather than the size of the file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes of a gzip member and a WARC record, and the terminator that follows a record's block.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when bytes cannot be parsed as a WARC record."""


class Record(NamedTuple):
    """The result of parsing ``length`` bytes at ``offset``: a record, an error (``fault``), or both.

    Header names are lowercased.
    """

    offset: int = 0
    length: int = 0
    headers: Mapping[str, str] = {}
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    fault: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting None headers and adding the block's length and digest."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END]),
        wbits=_GZIP_WBITS,
    )


class _GzipMemberReader(io.RawIOBase):
    """Streams the decompressed bytes of the gzip member at a given offset."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        file.seek(offset)
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            if chunk := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(chunk)] = chunk
                return len(chunk)
            if not compressed and not self._inflater.eof:
                raise CorruptRecordError("the file ends inside a record")
        return 0

    def end(self) -> int:
        """Return the offset of the next member. Only valid once this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)


class _DigestVerifier:
    """Verifies bytes against a header such as ``sha1:<base32>`` or ``sha256:<hex>``. A missing header passes."""

    def __init__(self, header: str | None) -> None:
        algorithm, _, self._value = (header or "").lower().partition(":")
        algorithm = algorithm.replace("-", "")
        if header and algorithm not in (
            "md5",
            "sha1",
            "sha224",
            "sha256",
            "sha384",
            "sha512",
        ):
            raise CorruptRecordError(f"unknown digest {algorithm[:20]!r}")
        self._hash = hashlib.new(algorithm) if header else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def holds(self) -> bool:
        if not self._hash:
            return True
        base32_digest = (
            base64.b32encode(self._hash.digest()).decode().lower().rstrip("=")
        )
        return self._value.rstrip("=") in (self._hash.hexdigest(), base32_digest)


def _read_headers(member: BinaryIO) -> dict[str, str]:
    if not member.readline(_CHUNK_BYTES).startswith(_RECORD_START):
        raise CorruptRecordError("no WARC version line")
    headers = {}
    name = None
    remaining = _MAX_HEADER_BYTES
    while (line := member.readline(remaining)) not in (b"\r\n", b"\n"):
        remaining -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] = f"{headers[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.lower()
            headers[name] = value.strip(" \t\r\n")
        else:
            raise CorruptRecordError("malformed headers")
    return headers


def _read_record(member: BinaryIO, keep_payload: bool) -> Record:
    """Parse an entire gzip member as a record. The payload is the block without any HTTP header section."""
    headers = _read_headers(member)
    content_length = headers.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 19):
        raise CorruptRecordError("no valid Content-Length")
    remaining = int(content_length)
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    # A revisit record's payload digest refers to a payload stored in another record.
    payload_verifier = _DigestVerifier(
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )

    in_http_headers = (
        headers.get("content-type", "").lower().startswith("application/http")
    )
    while in_http_headers and (
        line := member.readline(min(remaining, _MAX_HEADER_BYTES))
    ):
        block_verifier.update(line)
        remaining = remaining - len(line)
        in_http_headers = line not in (b"\r\n", b"\n")

    payload_size = remaining
    sha256 = hashlib.sha256()
    chunks = []
    while chunk := member.read(min(remaining, 64 * _CHUNK_BYTES)):
        remaining -= len(chunk)
        for digest in (block_verifier, payload_verifier, sha256):
            digest.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if remaining or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise CorruptRecordError("the block does not end where Content-Length says")

    mismatches = [
        name
        for name, verifier in (("block", block_verifier), ("payload", payload_verifier))
        if not verifier.holds()
    ]
    return Record(
        headers=headers,
        payload_bytes=payload_size,
        payload_digest=sha256.hexdigest(),
        payload=b"".join(chunks) if keep_payload else None,
        fault=f"wrong {' and '.join(mismatches)} digest" if mismatches else None,
    )


def _find_next_record(file: BinaryIO, offset: int) -> int:
    """Return the offset of the first gzip member at or after ``offset`` with a WARC prefix, or the end of the file."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES)
        index = chunk.find(_GZIP_MAGIC)
        if index < 0 and len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        if index < 0:
            offset += len(chunk) - len(_GZIP_MAGIC) + 1
            continue
        try:
            if (
                io.BufferedReader(_GzipMemberReader(file, offset + index), 1).read(
                    len(_RECORD_START)
                )
                == _RECORD_START
            ):
                return offset + index
        except (CorruptRecordError, zlib.error):
            pass
        offset += index + 1


def read_records(file: BinaryIO, keep_payloads: bool = True) -> Iterator[Record]:
    """Yield every record in a seekable file.

    Each corrupt byte range yields one entry with ``fault`` set, so the entries cover the whole file.
    """
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        member = _GzipMemberReader(file, offset)
        try:
            record, end = (
                _read_record(io.BufferedReader(member), keep_payloads),
                member.end(),
            )
        except (CorruptRecordError, zlib.error) as error:
            record, end = Record(fault=str(error)), _find_next_record(file, offset + 1)
        yield record._replace(offset=offset, length=end - offset)
        offset = end
