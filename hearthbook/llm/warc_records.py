"""WARC record serialization (ISO 28500), and a scanner that recovers from corrupt data."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

MAX_RECORD_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_HEADER_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**13
_BUFFER_BYTES = 2**22


@dataclass(frozen=True)
class Record:
    """A validated record. ``start:end`` is the byte range of the record or its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A quarantined byte range, with the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid gzip member or WARC record."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Fields set to None are omitted."""
    digest_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest())
    }
    lines = [
        f"{name}: {_escape_header_value(str(value))}"
        for name, value in {
            **fields,
            **digest_fields,
            "Content-Length": len(block),
        }.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member with deterministic output."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def salvage_records(
    file: pa.NativeFile,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    end: int | None = None,
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive, and the gaps between them, in order.

    After a validation failure, the scanner tries each subsequent gzip magic number or version
    line until one starts a valid member or record. Every byte belongs to a record or a gap.

    Only entries that begin in ``start:end`` are yielded, so an archive can be split across tasks.
    Scanning begins ``max_record_bytes`` earlier to detect the record that spans ``start``, so
    an archive nested in that record's payload is never mistaken for top-level records.
    """
    scanner = _ArchiveScanner(file, max_record_bytes, members=True)
    entries = scanner.entries(max(start - max_record_bytes, 0), end)
    return (entry for entry in entries if entry.start >= start)


class _ArchiveScanner:
    def __init__(self, file: pa.NativeFile, max_record_bytes: int, members: bool):
        self._file, self._size = file, file.size()
        self._limit = max_record_bytes
        self._members = members
        self._buffer, self._buffer_start = b"", 0

    def entries(self, start: int = 0, end: int | None = None) -> Iterator[Record | Gap]:
        offset, gap = start, None
        end = self._size if end is None else min(end, self._size)

        def should_report(gap: Gap | None) -> bool:
            """Return whether a gap exists and is not just an artifact of starting mid-file."""
            return gap is not None and (gap.start > start or not start)

        while offset < (self._size if should_report(gap) else end):
            try:
                is_gzip = (
                    self._members
                    and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                )
                parsed_entries = (
                    self._member(offset) if is_gzip else [self._record(offset)]
                )
            except _CorruptRecordError as error:
                gap = gap or Gap(offset, self._size, str(error))
                offset = self._next_start(offset + 1)
                continue
            if should_report(gap):
                yield replace(gap, end=offset)
            if offset < end:
                yield from parsed_entries
            offset, gap = parsed_entries[-1].end, None
        if should_report(gap):
            yield gap

    def _member(self, start: int) -> list[Record | Gap]:
        decompressor, content, end = zlib.decompressobj(_GZIP_WBITS), bytearray(), start
        while not decompressor.eof:
            chunk = self._read(end, _CHUNK_BYTES)
            if not chunk:
                raise _CorruptRecordError("truncated_member")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt_member") from error
            end += len(chunk) - len(decompressor.unused_data)
            if max(len(content), end - start) > self._limit:
                raise _CorruptRecordError("too_large")
        member_scanner = _ArchiveScanner(
            pa.BufferReader(content), self._limit, members=False
        )
        entries = [
            replace(entry, start=start, end=end) for entry in member_scanner.entries()
        ]
        return entries or [Gap(start, end, "empty_member")]

    def _record(self, start: int) -> Record:
        fields, block_start = self._header(start)
        if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
            raise _CorruptRecordError("wrong_length")
        length = int(fields["content-length"])
        end = block_start + length + len(_BLANK_LINE)
        if end > self._size:
            raise _CorruptRecordError("truncated_record")
        if end - start > self._limit:
            raise _CorruptRecordError("too_large")
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong_length")
        block = payload = self._read(block_start, length)
        if fields.get("content-type", "").lower().startswith("application/http"):
            payload = block.partition(_BLANK_LINE)[2]
        if not _record_digests_match(fields, block, payload):
            raise _CorruptRecordError("wrong_digest")
        return Record(start, end, fields, payload)

    def _header(self, start: int) -> tuple[dict[str, str], int]:
        buffer = self._read(start, _CHUNK_BYTES)
        version = _VERSION_LINE.match(buffer)
        if not version:
            raise _CorruptRecordError("no_record_start")
        while (end := buffer.find(_BLANK_LINE)) < 0:
            if len(buffer) >= min(self._size - start, _MAX_HEADER_BYTES):
                raise _CorruptRecordError("unended_header")
            buffer = self._read(start, 2 * len(buffer))
        text = re.sub(
            r"\r\n[ \t]+", " ", buffer[version.end() : end].decode(errors="replace")
        )
        field_matches = [_HEADER_FIELD.fullmatch(line) for line in text.split("\r\n")]
        if not all(field_matches):
            raise _CorruptRecordError("malformed_header")
        names = [match[1].lower() for match in field_matches]
        # A truncated header merges with the next one, so it contains that record's version line.
        embedded_version = _VERSION_LINE.search(buffer, version.end(), end)
        if embedded_version or any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("malformed_header")
        fields = {
            name: match[2].strip(" \t") for name, match in zip(names, field_matches)
        }
        return fields, start + end + len(_BLANK_LINE)

    def _next_start(self, start: int) -> int:
        for offset in range(start, self._size, _CHUNK_BYTES):
            if match := _RECORD_START.search(
                self._read(offset, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return offset + match.start()
        return self._size

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self._size - start)
        offset = start - self._buffer_start
        if offset < 0 or offset + length > len(self._buffer):
            read_size = min(max(length, _BUFFER_BYTES), self._size - start)
            self._buffer, self._buffer_start, offset = (
                self._file.read_at(read_size, start),
                start,
                0,
            )
        return self._buffer[offset : offset + length]


def _record_digests_match(
    fields: Mapping[str, str], block: bytes, payload: bytes
) -> bool:
    """Verify the block digest or, if absent, the payload digest of a fully stored payload."""
    if "warc-block-digest" in fields:
        return _digest_matches(fields["warc-block-digest"], block)
    http_headers = block[: len(block) - len(payload)].lower()
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if (
        is_partial
        or fields["warc-type"] == "revisit"
        or b"transfer-encoding" in http_headers
    ):
        return True
    return _digest_matches(fields.get("warc-payload-digest", ""), payload)


def _digest_matches(header_value: str, data: bytes) -> bool:
    algorithm, _, expected = header_value.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32.rstrip("="), digest.hex())


def _escape_header_value(value: str) -> str:
    """Percent-encode control characters, and the slash in text that looks like a version line."""
    unsafe_pattern = r"[\x00-\x1f\x7f]|(?<=WARC)/(?=\d\.\d{1,2}\Z)"
    return re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", value)
