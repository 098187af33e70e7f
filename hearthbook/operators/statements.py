"""Parse statement files into named, typed and fingerprinted records.

Parsing has three stages: files, blocks and records. Each file is validated as a whole and
split into small blocks of records. Blocks are repartitioned so that expensive cell parsing
is distributed evenly even when file sizes are skewed.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions import csv_text
from hearthbook.functions.binding import bind, case_when
from hearthbook.functions.csv_text import RECORDS_PER_BLOCK
from hearthbook.functions.dates import parse_timestamp
from hearthbook.functions.fingerprint import (
    fingerprint,
    serialize_amount,
    serialize_timestamp,
    serialize_text,
)
from hearthbook.functions.money import parse_amount
from hearthbook.functions.text import clean_text
from hearthbook.operators.skew import spread
from hearthbook.session import task_count
from hearthbook.sources.specs import DATETIME, NUMERIC, TEXT

_FILE_COLUMNS = (
    "file_id household_id file_path arrived_at loaded_at account failure".split()
)


def route_files(files: DataFrame) -> DataFrame:
    """Add an ``account`` column: the parent folder for CSV files, and null for other files."""
    is_statement = F.expr(
        "contains(file_path, '/') AND lower(right(file_path, 4)) = '.csv'"
    )
    folder = F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    return files.withColumn("account", F.when(is_statement, folder))


def scan_records(files: DataFrame) -> DataFrame:
    """Return all records of well-formed statements as raw ``cells``, padded to the file's width."""
    blocks = _repartition_blocks(_blocks(_split_into_blocks(spread(files, "file_id"))))
    padded_cells = _cells_at("sequence(0, width - 1)").alias("cells")
    return _raw_records(blocks).select("file_id", "record_no", "account", padded_cells)


def parse_file_headers(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the column ``names`` and declared ``types`` of each valid statement."""
    valid_header = F.expr(
        "CASE WHEN failure IS NULL AND account IS NOT NULL THEN array(header) END"
    )
    return _with_headers(spread(files, "file_id"), specs).select(
        "file_id", "household_id", "account", "arrived_at", F.inline(valid_header)
    )


def find_failed_files(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the statements that cannot be loaded, with the reason in ``failure``."""
    return _with_headers(spread(files, "file_id"), specs).selectExpr(
        "file_id",
        "household_id",
        "file_path",
        "explode(array_compact(array(failure))) AS failure",
    )


def parse_named_records(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Parse valid statements into data records with parallel ``names``, ``types`` and ``cells``."""
    return explode_records(
        _repartition_blocks(parse_file_blocks(spread(files, "file_id"), specs))
    )


def parse_file_blocks(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Split files into blocks with their ``header``. A failed or ignored file has a null block."""
    return _blocks(_with_headers(files, specs))


def sort_by_arrival(blocks: DataFrame) -> DataFrame:
    """Range-partition and sort the non-null blocks by file arrival order."""
    sort_keys = ["arrived_at", "file_id", "household_id", "block_no"]
    non_null_blocks = blocks.filter("block IS NOT NULL")
    partitioned = non_null_blocks.repartitionByRange(
        task_count(blocks.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into data records with the ``cells`` of named columns, preserving order."""
    records = _raw_records(blocks.select("*", "header.*")).filter(
        "record_no > header_row"
    )
    return records.withColumn("cells", _cells_at("named_at"))


def with_fingerprints(records: DataFrame, zone: str | None = None) -> DataFrame:
    """Clean named records and compute their fingerprints.

    Adds ``values`` (the typed cells), ``identity`` (the serialized values that are
    hashed), ``unique_hash`` and ``missing_columns`` (the required columns that are null).
    """
    values, identity = _cleaning_exprs(zone)
    missing = F.expr(
        "filter(required, name -> cells[array_position(names, name) - 1] IS NULL)"
    )
    return (
        records.withColumns({"values": values, "missing_columns": missing})
        .withColumn("identity", identity)
        .withColumn("unique_hash", fingerprint("account", "identity"))
    )


def get_accepted_records(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the fingerprinted records that a load would store."""
    return with_fingerprints(parse_named_records(files, specs)).filter(
        "size(missing_columns) = 0"
    )


def cells(records: DataFrame) -> DataFrame:
    """Explode named records into one row per cell."""
    return records.selectExpr(
        "file_id",
        "record_no",
        "account",
        "date_formats",
        "inline(arrays_zip(names, types, cells)) AS (column_name, declared_type, raw_value)",
    )


def parse_typed_value(
    declared_type: Column, raw: Column, zone: str | None = None
) -> Column:
    """Parse a cell into a struct in which only the field for its declared type can be non-null.

    Requires a ``date_formats`` column holding the account's date formats.
    """
    timestamp = parse_timestamp(raw, zone, F.col("date_formats"))
    return F.struct(
        case_when((declared_type == DATETIME, timestamp)).alias("instant"),
        case_when((declared_type == NUMERIC, parse_amount(raw))).alias("amount"),
        case_when((declared_type == TEXT, clean_text(raw))).alias("text"),
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Add each statement's ``blocks``, ``width`` (column count) and ``failure`` reason, if any."""
    defaults = {"loaded_at": F.col("arrived_at"), "refusal": F.lit(None).cast("string")}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in files.columns
    }
    result = route_files(files.withColumns(missing_columns))
    for columns in _block_split_steps():
        result = result.withColumns(columns)
    return result


@cache
def _block_split_steps() -> list[dict[str, Column]]:
    text = csv_text.strip_byte_order_mark(F.col("csv_text"))
    first_record = F.get(csv_text.split_records(F.get("blocks", 0)), 0)
    failure = """CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN NOT is_valid_utf8(text) THEN 'the text is not UTF-8'
        WHEN contains(skeleton, '"') THEN 'a quote is never closed'
        WHEN size(blocks) = 0 THEN 'there is no record'
        WHEN contains(skeleton, repeat(',', width)) THEN 'a record is wider than the first'
    END"""
    return [
        {"text": F.when(F.col("account").isNotNull(), text)},
        {
            "blocks": csv_text.split_blocks("text"),
            "skeleton": csv_text.skeleton("text"),
        },
        {"width": F.length(csv_text.skeleton(first_record)) + 1},
        {"failure": F.expr(failure)},
    ]


def _with_headers(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Resolve column names, types and fingerprint columns once per file."""
    result = _split_into_blocks(files).join(specs, "account", "left")
    for columns in _header_parse_steps():
        result = result.withColumns(columns)
    return result.select(*_FILE_COLUMNS, "header", "blocks")


@cache
def _header_parse_steps() -> list[dict[str, Column]]:
    header_block = F.expr(
        f"get(blocks, CAST((header_row - 1) DIV {RECORDS_PER_BLOCK} AS int))"
    )
    header_record = F.get(
        csv_text.split_records(header_block),
        F.expr(f"(header_row - 1) % {RECORDS_PER_BLOCK}"),
    )
    header_names = F.when(F.expr("header_row = 0"), F.col("headers")).otherwise(
        F.transform(bind(header_record, csv_text.split_cells), csv_text.nullify_missing)
    )
    failure = """CASE
        WHEN failure IS NOT NULL OR account IS NULL THEN failure
        WHEN titles IS NULL THEN 'the header record is missing'
        WHEN header_row = 0 AND size(titles) != width THEN 'the width is not the configured one'
        WHEN size(names) != size(array_distinct(names)) THEN 'a column name is repeated'
    END"""
    header = f"""struct(
        header_row,
        date_formats,
        names,
        transform(names, name -> CASE
            WHEN array_contains(datetime_columns, name) THEN '{DATETIME}'
            WHEN array_contains(numeric_columns, name) THEN '{NUMERIC}'
            ELSE '{TEXT}' END) AS types,
        array_intersect(names, coalesce(required_columns, array())) AS required,
        array_compact(transform(titles, (title, i) -> if(title IS NULL, NULL, i))) AS named_at,
        array_remove(
            transform(if(size(hash_columns) > 0, hash_columns, names),
                      name -> CAST(coalesce(array_position(names, name), 0) AS int) - 1),
            -1) AS identity_at
    )"""
    return [
        {"header_row": F.expr("if(size(headers) > 0, 0, greatest(header_row, 1))")},
        {"titles": header_names},
        {"names": F.array_compact("titles")},
        {"failure": F.expr(failure), "header": F.expr(header)},
    ]


def _blocks(files: DataFrame) -> DataFrame:
    """Explode files into one row per block. A failed or ignored file yields one null block."""
    file_columns = [name for name in files.columns if name != "blocks"]
    valid_blocks = "if(failure IS NULL, blocks, NULL)"
    return files.selectExpr(
        *file_columns, f"posexplode_outer({valid_blocks}) AS (block_no, block)"
    )


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    num_partitions = task_count(blocks.sparkSession)
    return blocks.filter("block IS NOT NULL").repartition(
        num_partitions, "file_id", "block_no"
    )


def _raw_records(blocks: DataFrame) -> DataFrame:
    records = F.posexplode_outer(csv_text.split_records("block")).alias(
        "place", "record"
    )
    record_no = F.expr(f"block_no * {RECORDS_PER_BLOCK} + place + 1")
    return blocks.select("*", records).withColumns(
        {"record_no": record_no, "raw": _raw_cells()}
    )


@cache
def _raw_cells() -> Column:
    return csv_text.split_cells(F.col("record"))


@cache
def _cells_at(places: str) -> Column:
    return F.transform(
        F.expr(places), lambda i: csv_text.nullify_missing(F.get("raw", i))
    )


@cache
def _cleaning_exprs(zone: str | None) -> tuple[Column, Column]:
    def serialize(declared_type: Column, value: Column) -> Column:
        return case_when(
            (declared_type == TEXT, serialize_text(value["text"])),
            (declared_type == NUMERIC, serialize_amount(value["amount"])),
            otherwise=serialize_timestamp(value["instant"]),
        )

    def build_identity(values: Column) -> Column:
        return F.transform(
            "identity_at", lambda i: serialize(F.get("types", i), F.get(values, i))
        )

    values = F.zip_with(
        "types", "cells", lambda dtype, raw: parse_typed_value(dtype, raw, zone)
    )
    return values, bind(F.col("values"), build_identity)
