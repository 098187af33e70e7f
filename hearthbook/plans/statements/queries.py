"""Read-only queries over pending statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.dates import parse_timestamp
from hearthbook.functions.money import parse_amount
from hearthbook.functions.text import clean_text
from hearthbook.jobs.configure import account_specs
from hearthbook.operators import statement_audits, statements
from hearthbook.sources.specs import DATETIME, NUMERIC, TEXT
from hearthbook.sources.tables import REJECTED_ROWS, STATEMENT_FILES
from hearthbook.sources.warehouse import Warehouse


def account_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending statements and the account each is routed to, without reading their content."""
    routed_df = statements.route_files(Warehouse(spark, data_dir).read(STATEMENT_FILES))
    return routed_df.filter("account IS NOT NULL").drop("csv_text")


def statement_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements that a load would reject, with the reason."""
    return statements.find_failed_files(*_read_inputs(spark, data_dir))


def statement_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the statement files into numbered records of raw cells."""
    return statements.scan_records(Warehouse(spark, data_dir).read(STATEMENT_FILES))


def header_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign column names to each data record's cells, dropping preambles and unnamed columns."""
    records_df = statements.parse_named_records(*_read_inputs(spark, data_dir))
    return records_df.select("file_id", "record_no", "account", "names", "cells")


def required_column_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a load rejects because a required value is missing."""
    records_df = statements.with_fingerprints(
        statements.parse_named_records(*_read_inputs(spark, data_dir))
    )
    return records_df.filter("size(missing_columns) > 0").select(*REJECTED_ROWS.columns)


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric cells into decimal amounts, handling currency symbols and separators."""
    return _read_non_null_cells(spark, data_dir, NUMERIC).withColumn(
        "amount", parse_amount("raw_value")
    )


def dates_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format date cells into UTC timestamps using the month-based DST rule."""
    dates_df = _read_non_null_cells(spark, data_dir, DATETIME, "date_formats")
    timestamp = parse_timestamp("raw_value", formats=dates_df["date_formats"])
    return dates_df.withColumn("instant", timestamp).drop("date_formats")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim text cells and collapse their whitespace."""
    return _read_non_null_cells(spark, data_dir, TEXT).withColumn(
        "clean_value", clean_text("raw_value")
    )


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deduplication fingerprint for each data record."""
    records_df = statements.with_fingerprints(
        statements.parse_named_records(*_read_inputs(spark, data_dir))
    )
    return records_df.select("file_id", "record_no", "account", "unique_hash")


def account_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each account's table schema from its first statement."""
    return statement_audits.infer_table_schemas(
        statements.parse_file_headers(*_read_inputs(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements whose columns differ from those of the account's first statement."""
    return statement_audits.detect_schema_drift(
        statements.parse_file_headers(*_read_inputs(spark, data_dir))
    )


def cell_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the dates and amounts that would parse to null."""
    return statement_audits.profile_cell_parsing(_read_cells(spark, data_dir))


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct transactions that share a fingerprint and would be treated as duplicates."""
    records_df = statements.get_accepted_records(*_read_inputs(spark, data_dir))
    return statement_audits.find_fingerprint_collisions(records_df)


def statement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that overlap or fully duplicate an earlier download."""
    records_df = statements.get_accepted_records(*_read_inputs(spark, data_dir))
    return statement_audits.find_statement_overlaps(records_df)


def daylight_saving_audit(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """List the dates for which the month-based DST rule differs from actual local time."""
    return statement_audits.find_month_rule_errors(
        _read_cells(spark, data_dir), time_zone
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return warehouse.read(STATEMENT_FILES), account_specs(warehouse)


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.cells(
        statements.parse_named_records(*_read_inputs(spark, data_dir))
    )


def _read_non_null_cells(
    spark: SparkSession, data_dir: str, declared_type: str, *extra_columns: str
) -> DataFrame:
    return (
        _read_cells(spark, data_dir)
        .filter(f"declared_type = '{declared_type}' AND raw_value IS NOT NULL")
        .select(
            "file_id",
            "record_no",
            "column_name",
            "account",
            "raw_value",
            *extra_columns,
        )
    )
