"""Test WARC round trips and reader recovery from synthetic corruption."""

import base64
import gzip
import hashlib
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest

from hearthbook.llm import warc
from hearthbook.llm.warc_records import (
    Gap,
    Record,
    format_record,
    compress_gzip_member,
    salvage_records,
)
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BODIES = [generate_text(i, 12).encode() for i in range(4)]


def build_records(zipped):
    records = [format_record(FIELDS, body) for body in BODIES]
    return (
        [compress_gzip_member(record, 6) for record in records] if zipped else records
    )


def scan_archive(data, **options):
    """Return an archive's payloads and gaps, asserting that records and gaps cover every byte."""
    entries = list(salvage_records(pa.BufferReader(data), **options))
    spans = list(dict.fromkeys((entry.start, entry.end) for entry in entries))
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize("zipped", [True, False])
def test_truncation_at_any_offset_drops_only_truncated_record(zipped):
    first, second, *rest = build_records(zipped)
    for length in range(1, len(second)):
        payloads, gaps = scan_archive(
            b"".join([first, second[:length], *rest, second[:length]])
        )
        assert payloads == [BODIES[0], *BODIES[2:]]
        assert [gap.end - gap.start for gap in gaps] == [length, length]


@pytest.mark.parametrize("zipped", [True, False])
def test_corrupt_byte_never_alters_payloads_or_drops_adjacent_records(zipped):
    first, second, *rest = build_records(zipped)
    for offset in range(len(second)):
        corrupted = (
            second[:offset] + bytes([second[offset] ^ 0x41]) + second[offset + 1 :]
        )
        payloads, gaps = scan_archive(b"".join([first, corrupted, *rest]))
        assert payloads == ([BODIES[0], *BODIES[2:]] if gaps else BODIES)


def test_false_record_markers_do_not_split_gaps_in_mixed_format_archive():
    junk = random.Random(1).randbytes(20_000)
    junk += b"\x1f\x8b\x08\x00junk WARC/1.0\r\nno header\r\n\r\n"
    payloads, gaps = scan_archive(
        junk
        + build_records(True)[0]
        + junk
        + build_records(False)[1]
        + build_records(True)[2]
    )
    assert payloads == BODIES[:3]
    actual_gaps = [(gap.end - gap.start, gap.reason) for gap in gaps]
    assert actual_gaps == [(len(junk), "no_record_start")] * 2


def test_valid_archive_edge_cases():
    nested = format_record(FIELDS, b"".join(build_records(True) + build_records(False)))
    assert len(scan_archive(nested)[0]) == 1
    assert scan_archive(gzip.compress(b"".join(build_records(False)))) == (BODIES, [])
    folded_header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Date: x\r\n"
    assert scan_archive(folded_header + b"Content-Length: 2\r\n\r\nhi\r\n\r\n") == (
        [b"hi"],
        [],
    )
    assert scan_archive(b"") == ([], [])


def test_decompression_bomb_is_quarantined():
    payloads, gaps = scan_archive(
        gzip.compress(bytes(10**7)) + build_records(True)[0], max_record_bytes=10**5
    )
    assert (payloads, [gap.reason for gap in gaps]) == (BODIES[:1], ["too_large"])


def generate_malformed_archive(seed):
    """Randomly mix intact, truncated and nested records with junk. No record exceeds 3000 bytes."""
    rng = random.Random(seed)
    nested = format_record(FIELDS, b"".join(build_records(True) + build_records(False)))
    parts = [
        *build_records(True),
        *build_records(False),
        nested,
        compress_gzip_member(nested, 0),
    ] * 2
    parts += [part[: rng.randrange(len(part))] for part in rng.sample(parts, 5)]
    parts += [rng.randbytes(40), rng.randbytes(9000)]
    return b"".join(rng.sample(parts, len(parts)))


@pytest.mark.parametrize("range_bytes", [97, 1000, 12_000])
@pytest.mark.parametrize("seed", range(4))
def test_byte_range_scans_match_full_scan(seed, range_bytes):
    file = pa.BufferReader(generate_malformed_archive(seed))
    starts = range(0, file.size(), range_bytes)
    entries = [
        entry
        for start in starts
        for entry in salvage_records(file, 3000, start, start + range_bytes)
    ]
    assert entries == list(salvage_records(file))


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    data = b"".join(map(generate_malformed_archive, range(4)))
    (tmp_path / "a.warc").write_bytes(data)
    entries_df = warc.read_archives(spark, str(tmp_path), max_record_bytes=3000)
    expected = [
        (entry.start, entry.end - entry.start)
        for entry in salvage_records(pa.BufferReader(data))
    ]
    assert collect_sorted_rows(entries_df, "offset", "length") == expected
    assert entries_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_task_output_is_independent_of_row_order(spark, tmp_path):
    rows = [(i // 2, f"http://a/{i}", generate_text(i % 5, 30)) for i in range(30)]
    options = {
        "captured_at": datetime(2024, 1, 1, tzinfo=timezone.utc),
        "archive_bytes": 2000,
    }

    def write_and_read_files(dir_name, page_rows):
        warc.write_archives(
            pages(spark, page_rows).coalesce(1), str(tmp_path / dir_name), **options
        )
        return {
            file.name: file.read_bytes() for file in (tmp_path / dir_name).glob("*.gz")
        }

    first_output = write_and_read_files("first", rows)
    assert len(first_output) > 1
    assert write_and_read_files("second", rows[::-1]) == first_output


@pytest.mark.parametrize("gzip_level, min_bytes", [(4, 0), (None, 1)])
def test_pages_round_trip_with_revisits(spark, tmp_path, gzip_level, min_bytes):
    rows = [
        (1, None, None),
        (2, "http://a/\r\nWARC/1.1", ""),
        (3, "http://é/", "é\r\n\r\n" * 10**6),
    ]
    rows += [
        (page_id, f"http://a/{page_id}", "<p>same")
        for page_id in (4, 4, *range(5, 40), 39, None)
    ]
    output_dir = str(tmp_path / "an archive %20")
    input_df = with_conflicting_columns(pages(spark, rows))
    options = {"gzip_level": gzip_level, "archive_bytes": 2000}
    assert warc.write_archives(input_df, output_dir, min_bytes, **options) == len(rows)

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id is not None and page_id < canonical_id and len(payload) >= min_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        return page_id, len(payload), digest, *type_and_reference

    entries_df = warc.read_archives(spark, output_dir)
    expected = sorted(
        (build_expected_row(*row) for row in rows), key=lambda row: row[0] or 0
    )
    assert collect_sorted_rows(warc.build_capture_index(entries_df)) == expected
    assert collect_sorted_rows(entries_df.filter("url = 'http://é/'"), "payload") == [
        (rows[2][2].encode(),)
    ]


def test_salvage_writes_records_and_logs_gaps(spark, tmp_path):
    first, second, *rest = build_records(True)
    (input_dir := tmp_path / "in/deep").mkdir(parents=True)
    (input_dir / "a.warc.gz").write_bytes(b"".join([first, second[:-9], *rest]))
    (input_dir / "b.warc").write_bytes(b"not an archive")
    (input_dir / "c.warc").write_bytes(b"")
    gaps_df = warc.salvage_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(gaps_df, "offset", "length") == [
        (0, 14),
        (len(first), len(second) - 9),
    ]
    valid_df = spark.read.parquet(str(tmp_path / "out/quarantined=false"))
    assert collect_sorted_rows(valid_df, "payload") == sorted(
        (body,) for body in [BODIES[0], *BODIES[2:]]
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)) == 0
    assert warc.build_capture_index(warc.read_archives(spark, str(tmp_path))).isEmpty()
