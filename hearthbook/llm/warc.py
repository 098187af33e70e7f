"""Write WARC files with payload deduplication, and read them with recovery from corruption."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthbook.llm import files, warc_records
from hearthbook.llm.tasks import Batches, map_batches
from hearthbook.llm.warc_records import MAX_RECORD_BYTES, Gap, Record
from hearthbook.operators.skew import salted_lookup_join
from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize, scratch_scope

ARCHIVE_BYTES = 2**30
# Input split size, in maximum-size records. A reader scans one more to find a record boundary.
_RANGE_RECORDS = 4
_BATCH_BYTES = 2**22
_ENTRY_OVERHEAD_BYTES = 1024
_ROWS_PER_BATCH = 256

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps output columns to WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int | None = 4,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest
    ``page_id`` becomes the response record and the others become revisit records. Duplicate
    rows produce identical records. Null ``html`` becomes an empty payload, a null ``url``
    becomes ``about:blank``, and a page without an id is always a response. Empty input writes
    no files, and other columns are ignored. Each record is a separate gzip member, unless
    ``gzip_level`` is None.

    Return the number of records written.
    """
    output_dir = files.create_output_folder(pages.sparkSession, location).location
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def serialize_records(batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                for page in batch[start : start + _ROWS_PER_BATCH].to_pylist():
                    data = _format_page_record(page, date)
                    yield (
                        data
                        if gzip_level is None
                        else warc_records.compress_gzip_member(data, gzip_level)
                    )

    def write_partition(batches: Batches) -> Batches:
        for index, chunk in enumerate(
            files.chunk_by_size(serialize_records(batches), len, archive_bytes)
        ):
            with files.create(
                f"{output_dir}/{files.task_file_name(index, suffix)}"
            ) as stream:
                sizes = [stream.write(record) for record in chunk]
            yield pa.record_batch({"n_records": [len(sizes)]})

    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(coalesce(url, 'about:blank')) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    with scratch_scope():
        revisits = materialize(_find_revisits(captures, min_revisit_bytes))
        joined = captures.join(revisits, ["page_id", "digest"], "left")
        # Sort so all task attempts write identical files, making any mix of attempts complete.
        ordered = joined.sortWithinPartitions("page_id", "digest", "url")
        return (
            map_batches(ordered, write_partition, "n_records long")
            .groupBy()
            .sum()
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, location: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the records and gaps of all ``.warc`` and ``.warc.gz`` files under a directory.

    Each row covers ``length`` bytes at ``offset`` in its ``archive``. A record has passed
    gzip member, header, length and digest validation, and its ``damage`` is null. Its
    ``payload_digest`` is computed from the payload, or read from the header for a revisit.
    A gap is an unreadable byte range with no record fields; ``damage`` names the failed check.
    Corruption never fails the job or hides later records. Records or gzip members larger than
    ``max_record_bytes`` are also reported as gaps. Empty files and directories produce no rows.

    Archives are split into byte ranges, so large files are read in parallel with the same
    result as a sequential scan. Each task holds one record at a time.
    """
    split_bytes = _RANGE_RECORDS * max_record_bytes

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for archive, start in zip(
                batch["path"].to_pylist(), batch["start"].to_pylist()
            ):
                with files.open_file(archive) as file:
                    entries = warc_records.salvage_records(
                        file, max_record_bytes, start, start + split_bytes
                    )
                    yield from (_entry_to_row(archive, entry) for entry in entries)

    def read_partition(batches: Batches) -> Batches:
        for chunk in files.chunk_by_size(
            iter_rows(batches), _estimate_row_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)

    archive_files = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    start_offsets = (
        f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L)) AS start"
    )
    splits = archive_files.selectExpr("path", start_offsets)
    partitioned_splits = splits.repartitionByRange(task_count(spark), "path", "start")
    return map_batches(
        partitioned_splits, read_partition, from_arrow_schema(_ENTRY_SCHEMA)
    )


def salvage_archives(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Write the output of ``read_archives`` to Parquet and return the quarantine log.

    Records go to ``output/quarantined=false`` and gaps to ``output/quarantined=true``.
    """
    entries = read_archives(spark, location).withColumn(
        "quarantined", F.isnotnull("damage")
    )
    entries.write.parquet(output, partitionBy="quarantined")
    stored = spark.read.schema(entries.schema).parquet(output)
    return stored.where("quarantined").select("archive", "offset", "length", "damage")


def build_capture_index(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit, resolving each revisit to its original response.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, and ``refers_to`` is
    the original response's ``page_id``. If that response is missing, ``refers_to`` and
    ``payload_bytes`` are null.
    """
    captures = materialize(
        entries.where("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(other_fields['page-id'] AS long) AS page_id",
            "bigint(length(payload)) AS own_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "record_id",
            "refers_to AS original_id",
        )
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max("page_id").alias("refers_to"), F.max("own_bytes").alias("payload_bytes")
    )
    revisits = captures.where("record_type = 'revisit'")
    return (
        responses.withColumn("payload_bytes", F.col("own_bytes"))
        .unionByName(
            salted_lookup_join(revisits, originals, ["original_id"], "record_id"),
            allowMissingColumns=True,
        )
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``, without shuffling payloads."""
    # SHA-1 collisions can be forged, so duplicates must also match on a second hash.
    join_keys = ["digest", "second_hash"]
    digests = materialize(
        captures.where(
            f"page_id IS NOT NULL AND length(payload) >= {min_bytes}"
        ).select("page_id", "url", "digest", F.xxhash64("payload").alias("second_hash"))
    )
    originals = (
        digests.groupBy(*join_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("least"),
        )
        .where("least < original.page_id")
    )
    return (
        salted_lookup_join(digests.drop("url"), originals, join_keys, "page_id")
        .where("page_id < original.page_id")
        .groupBy("page_id", "digest")
        .agg(F.max("original").alias("original"))
    )


def _format_page_record(page: dict, date: str) -> bytes:
    digest = page["digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": warc_records.format_sha1_digest(digest),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not original:
        return warc_records.format_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return warc_records.format_record(fields | revisit_fields, http_header)


def _make_record_id(page: dict, digest: bytes, date: str) -> str:
    name = f"{date} {page['page_id']} {digest.hex()} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _entry_to_row(archive: str, entry: Record | Gap) -> dict:
    byte_range = {
        "archive": archive,
        "offset": entry.start,
        "length": entry.end - entry.start,
    }
    if isinstance(entry, Gap):
        return {**byte_range, "damage": entry.reason}
    other_fields = dict(entry.fields)
    header_columns = {
        column: other_fields.pop(field, None)
        for column, field in _FIELD_COLUMNS.items()
    }
    if header_columns["record_type"] == "revisit":
        digest = other_fields.get("warc-payload-digest")
    else:
        digest = warc_records.format_sha1_digest(hashlib.sha1(entry.payload).digest())
    content = {"payload": entry.payload, "payload_digest": digest}
    return {
        **byte_range,
        **header_columns,
        "other_fields": list(other_fields.items()),
        **content,
    }


def _estimate_row_bytes(row: dict) -> int:
    return _ENTRY_OVERHEAD_BYTES + len(row.get("payload", b""))
