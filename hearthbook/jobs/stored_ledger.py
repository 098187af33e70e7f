"""Materialize the ledger and merge subsequent loads and edits into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.jobs.reading import claim_new_rows, reset_summary, ledger_rows
from hearthbook.operators.ledger import ledger, compute_ledger_changes
from hearthbook.sources.scratch import scratch_scope
from hearthbook.sources.tables import LEDGER, MERCHANT_MONTHLY_STATS, MERCHANTS
from hearthbook.sources.warehouse import Batch, Warehouse


def store_ledger(warehouse: Warehouse, only: Column | None = None) -> None:
    """Rebuild the stored ledger from the account rows, optionally filtered by ``only``."""
    with scratch_scope(), warehouse.batch() as batch:
        batch.replace(LEDGER, _entries(batch, only))


def merge_into_ledger(warehouse: Warehouse, is_new: Column) -> None:
    """Upsert only the ledger rows affected by the account rows matching ``is_new``.

    If a new order item matches an existing card row, that row's ledger entries are replaced.
    The merge is idempotent.
    """
    with scratch_scope(), warehouse.batch() as batch:
        batch.upsert(
            LEDGER,
            compute_ledger_changes(ledger_rows(batch), batch.read(MERCHANTS), is_new),
        )


def update_ledger(warehouse: Warehouse, *, rebuild: bool = False) -> None:
    """Update the stored ledger with the rows loaded since its last update.

    Refresh the merchants first: a row stored before its merchant was added keeps
    its original category until a ``rebuild``.
    """
    with warehouse.batch() as batch:
        is_new = claim_new_rows(warehouse, batch, LEDGER)
        if rebuild or not warehouse.has(LEDGER):
            store_ledger(warehouse)
        elif is_new is not None:
            merge_into_ledger(warehouse, is_new)


def rebuild_if_stored(batch: Batch) -> None:
    """Reset merchant stats and rebuild any stored ledger after existing transactions change."""
    reset_summary(batch, MERCHANT_MONTHLY_STATS)
    if batch.has(LEDGER):
        with scratch_scope():
            batch.replace(LEDGER, _entries(batch))


def recategorize_if_stored(batch: Batch, merchants_df: DataFrame) -> None:
    """Rewrite only the stored ledger rows of the given merchants after their categories change."""
    if batch.has(LEDGER):
        merchant_ids_df = merchants_df.selectExpr("merchant_id AS tx_merchant")
        with scratch_scope():
            batch.upsert(
                LEDGER, _entries(batch).join(merchant_ids_df, "tx_merchant", "semi")
            )


def _entries(batch: Batch, only: Column | None = None) -> DataFrame:
    table_dfs = ledger_rows(batch)
    if only is not None:
        table_dfs = {table: df.filter(only) for table, df in table_dfs.items()}
    ledger_df = ledger(table_dfs, batch.read(MERCHANTS), ordered=False)
    return ledger_df.withColumn("merge_action", F.lit("kept"))
