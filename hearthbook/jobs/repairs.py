"""Jobs that correct stored rows and update dependent tables in the same commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.jobs.reading import reset_summary, ledger_rows
from hearthbook.jobs.stored_ledger import rebuild_if_stored
from hearthbook.operators.accounts import to_transactions, union_with_source_table
from hearthbook.operators.duplicates import DUPLICATE, repair_card_names
from hearthbook.operators.history_audits import find_rows_to_restore
from hearthbook.operators.merchants import (
    merge_spellings,
    build_merchant_id_mapping,
    find_new_merchants,
)
from hearthbook.sources import tables
from hearthbook.sources.scratch import materialize_and_measure, scratch_scope
from hearthbook.sources.tables import ACCOUNT_TABLES, CARD_ROWS, MERCHANTS
from hearthbook.sources.warehouse import Batch, Warehouse

RESTORED = "restored"


def set_tags(warehouse: Warehouse, edits_df: DataFrame) -> DataFrame:
    """Update ``tags`` on the stored rows identified by ``source_table`` and ``row_id``.

    The ``duplicate`` tag hides a row; any other tag makes it visible. Only tables with
    changes are rewritten. Returns the edits that changed a row.
    """
    join_keys = ["source_table", "row_id"]
    tags_df = edits_df.groupBy("source_table", F.expr("bigint(row_id) AS row_id")).agg(
        F.max("tags").alias("new_tags")
    )
    with warehouse.batch() as batch:
        stored_df = union_with_source_table(warehouse.read_each(ACCOUNT_TABLES))
        changes_df, metrics = materialize_and_measure(
            stored_df.join(tags_df, join_keys)
            .filter("tags IS DISTINCT FROM new_tags")
            .select(tags_df.columns),
            F.expr("collect_set(source_table) AS tables"),
        )
        for table in ACCOUNT_TABLES:
            if table.name in metrics["tables"]:
                table_changes_df = changes_df.filter(
                    F.col("source_table") == table.name
                )
                updated_df = batch.read(table).join(table_changes_df, "row_id", "left")
                updated_df = updated_df.withColumn(
                    "tags", F.nvl2("source_table", "new_tags", "tags")
                )
                batch.replace(table, updated_df.select(*table.columns))
        if metrics["tables"]:
            rebuild_if_stored(batch)
    return changes_df.withColumnRenamed("new_tags", "tags")


def restore_hidden_purchases(warehouse: Warehouse, tag: str = RESTORED) -> DataFrame:
    """Restore repeat purchases incorrectly flagged as duplicates, and return the edits."""
    if tag == DUPLICATE:
        raise ValueError(f"The tag '{DUPLICATE}' would leave the rows hidden.")
    hidden_df = find_rows_to_restore(
        union_with_source_table(warehouse.read_each(ACCOUNT_TABLES))
    )
    return set_tags(warehouse, hidden_df.withColumn("tags", F.lit(tag)))


def repair_cards(warehouse: Warehouse) -> DataFrame:
    """Rewrite the card table with clean merchant names, and return it with ``was_cleaned``."""
    with scratch_scope(), warehouse.batch() as batch:
        repaired_df = _repair_cards(batch)
        rebuild_if_stored(batch)
    return repaired_df


def merge_merchant_spellings(warehouse: Warehouse) -> DataFrame:
    """Merge names that differ only in whitespace, store the renames, and return the merchants.

    Afterwards, merchant names from all accounts are normalized before lookup or display.
    """
    with warehouse.batch() as batch:
        merged_df = _merge_spellings(batch)
        rebuild_if_stored(batch)
    return merged_df


def repair_merchant_names(warehouse: Warehouse) -> None:
    """Atomically repair card rows, merge merchant spellings and add new merchants."""
    with scratch_scope(), warehouse.batch() as batch:
        _repair_cards(batch)
        merged_df = _merge_spellings(batch)
        batch.append(
            MERCHANTS,
            find_new_merchants(to_transactions(ledger_rows(batch)), merged_df),
        )
        rebuild_if_stored(batch)


def _repair_cards(batch: Batch) -> DataFrame:
    reset_summary(batch, tables.FINGERPRINTS)
    reset_summary(batch, tables.FINGERPRINT_FILTER)
    return batch.replace(CARD_ROWS, repair_card_names(batch.read(CARD_ROWS)))


def _merge_spellings(batch: Batch) -> DataFrame:
    merchants_df = batch.read(MERCHANTS)
    batch.upsert(tables.MERCHANT_RENAMES, build_merchant_id_mapping(merchants_df))
    return batch.replace(MERCHANTS, merge_spellings(merchants_df))
