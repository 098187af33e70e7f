"""Queries that run a load on a scratch branch or audit past loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs import repairs, views
from hearthbook.jobs.load import backfill, load_statements
from hearthbook.jobs.reading import cash_rows
from hearthbook.operators import history_audits
from hearthbook.operators.accounts import union_with_source_table
from hearthbook.operators.duplicates import FINGERPRINT_KEY
from hearthbook.operators.ledger import cash_ledger
from hearthbook.sources import tables
from hearthbook.sources.layouts import MAIN_CARD
from hearthbook.sources.warehouse import Warehouse

_LOADED_COLUMNS = ["file_id", "record_no", *FINGERPRINT_KEY, "tags"]


def ingest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending statements into empty account tables, tagging duplicate rows."""
    return _load_pending_statements(Warehouse(spark, data_dir)).select(*_LOADED_COLUMNS)


def ignore_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending statements, skipping rows whose fingerprint is on the user's ignore list."""
    return _load_pending_statements(
        Warehouse(spark, data_dir), use_ignore_list=True
    ).select(*_LOADED_COLUMNS)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending statements to the existing account tables, tagging previously seen rows."""
    loaded = _load_pending_statements(
        Warehouse(spark, data_dir), *tables.ACCOUNT_TABLES
    )
    return loaded.select(*_LOADED_COLUMNS, "seen_before")


def typed_account_table(
    spark: SparkSession, data_dir: str, account: str = MAIN_CARD
) -> DataFrame:
    """Load pending statements and return one account's typed rows with source column names."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(tables.ACCOUNT_SPECS)
    load_statements(branch, source.read(tables.STATEMENT_FILES))
    return views.account_table(branch, account)


def typed_account_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending statements and return the non-null typed cells of all accounts."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(tables.ACCOUNT_SPECS)
    load_statements(branch, source.read(tables.STATEMENT_FILES))
    return views.account_cells(branch).drop("row_id")


def drop_folder_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending files and return each file's load status from the manifest."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(tables.ACCOUNT_SPECS)
    backfill(branch, source.read(tables.STATEMENT_FILES))
    return branch.read(tables.FILE_MANIFEST).select(
        "file_id",
        "household_id",
        "account",
        "status",
        "n_rows",
        "n_duplicates",
        "n_rejected",
        "completed_path",
    )


def retag_after_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix whitespace in the main card's merchant names and tag the duplicates this reveals."""
    repaired = repairs.repair_cards(Warehouse(spark, data_dir).branch(tables.CARD_ROWS))
    return repaired.filter(f"account = '{MAIN_CARD}'").select(
        "row_id", "household_id", "description", "unique_hash", "tags", "was_cleaned"
    )


def hidden_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legitimate repeat purchases that were wrongly tagged as duplicates."""
    return history_audits.find_false_duplicates(
        Warehouse(spark, data_dir).account_rows()
    )


def restore_hidden_purchases(
    spark: SparkSession, data_dir: str, tag: str = repairs.RESTORED
) -> DataFrame:
    """Restore false duplicates by updating their tags, then return all stored rows."""
    branch = Warehouse(spark, data_dir).branch(*tables.ACCOUNT_TABLES)
    join_keys = ["source_table", "row_id"]
    updates = repairs.restore_hidden_purchases(branch, tag).selectExpr(
        *join_keys, "true AS is_edited"
    )
    stored = union_with_source_table(branch.read_each(tables.ACCOUNT_TABLES)).join(
        updates, join_keys, "left"
    )
    return stored.selectExpr(
        *join_keys, *FINGERPRINT_KEY, "tags", "is_edited IS TRUE AS was_restored"
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each past load: row count, duplicates, date range and late-arriving rows."""
    return history_audits.summarize_loads(Warehouse(spark, data_dir).account_rows())


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months without transactions, which may indicate missing statements."""
    rows = cash_rows(Warehouse(spark, data_dir))
    return history_audits.find_coverage_gaps(cash_ledger(rows))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank rows that do not reconcile with their statement balances."""
    return history_audits.find_balance_mismatches(
        Warehouse(spark, data_dir).read(tables.BANK_ROWS)
    )


def _load_pending_statements(
    source: Warehouse, *seed_tables: tables.Table, **options
) -> DataFrame:
    """Load pending statements into a branch containing ``seed_tables`` and return the new rows."""
    branch = source.branch(tables.ACCOUNT_SPECS, *seed_tables)
    return load_statements(branch, source.read(tables.STATEMENT_FILES), **options)
