"""Read account rows using the warehouse configuration, and track incremental watermarks.

All views and reports read through this module, so they consistently include accounts with
a ledger mapping and use normalized merchant names once spellings have been merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.account_rows import with_mapped_roles
from hearthbook.operators.accounts import with_clean_merchants
from hearthbook.sources import tables
from hearthbook.sources.specs import LedgerMapping
from hearthbook.sources.tables import (
    LEDGER_MAPPINGS,
    MERCHANT_RENAMES,
    OTHER_ROWS,
    Table,
)
from hearthbook.sources.warehouse import Batch, Warehouse

LAST_ROW_ID = "last_row_id"

Source = Warehouse | Batch


def ledger_rows(source: Source) -> dict[Table, DataFrame]:
    """Return the rows of all ledger accounts, keyed by table."""
    return view_rows(source, *tables.LEDGER_TABLES, OTHER_ROWS)


def cash_rows(source: Source) -> dict[Table, DataFrame]:
    """Return the rows of all ledger accounts, excluding order items, keyed by table."""
    return view_rows(source, *tables.CASH_TABLES, OTHER_ROWS)


def view_rows(source: Source, *requested_tables: Table) -> dict[Table, DataFrame]:
    """Read and prepare tables for the views. ``other_rows`` is limited to mapped accounts."""
    table_dfs = {
        table: source.read(table) for table in requested_tables if table != OTHER_ROWS
    }
    if OTHER_ROWS in requested_tables and (mappings := stored_mappings(source)):
        mapped_dfs = (
            with_mapped_roles(source.read(OTHER_ROWS), mapping) for mapping in mappings
        )
        table_dfs[tables.MAPPED_ROWS] = reduce(
            lambda acc, df: acc.union(df), mapped_dfs
        )
    if source.has(MERCHANT_RENAMES):
        return {
            table: with_clean_merchants(table, df) for table, df in table_dfs.items()
        }
    return table_dfs


def table_rows(source: Source, table: Table) -> DataFrame:
    """Read a single table with a built-in layout and prepare it for the views."""
    return view_rows(source, table)[table]


def stored_mappings(source: Source) -> list[LedgerMapping]:
    """Return the ledger mappings from the rules files used to configure the warehouse."""
    if not source.has(LEDGER_MAPPINGS):
        return []
    return [LedgerMapping(*row) for row in source.read(LEDGER_MAPPINGS).collect()]


def last_row_id(warehouse: Warehouse) -> int:
    """Return the ``row_id`` high watermark: stored IDs are at or below it, future IDs above it."""
    watermark = warehouse.mark(LAST_ROW_ID)
    if watermark is not None:
        return watermark
    if not warehouse.has(*tables.ACCOUNT_TABLES):
        return 0
    return warehouse.account_rows().agg(F.max("row_id")).first()[0] or 0


def claim_new_rows(warehouse: Warehouse, batch: Batch, target: Table) -> Column | None:
    """Return a filter for account rows not yet processed into ``target``, or None if up to date.

    The target table's watermark advances when the batch commits.
    """
    watermark = warehouse.mark(_watermark_key(target))
    max_id = last_row_id(warehouse)
    if watermark == max_id:
        return None
    batch.marks[_watermark_key(target)] = max_id
    row_id = F.col("row_id")
    return (
        row_id <= max_id if watermark is None else row_id.between(watermark + 1, max_id)
    )


def reset_summary(batch: Batch, summary_table: Table) -> None:
    """Truncate a derived table and reset its watermark so the next update is a full refresh."""
    batch.clear(summary_table)
    batch.marks[_watermark_key(summary_table)] = None


def _watermark_key(target: Table) -> str:
    return f"{target.name}_row_id"
