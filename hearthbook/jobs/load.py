"""Jobs that load statement files into the account tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.csv_text import RECORDS_PER_BLOCK
from hearthbook.functions.dates import format_utc_timestamp
from hearthbook.jobs.configure import account_specs
from hearthbook.jobs.households import HouseholdBuckets
from hearthbook.jobs.reading import LAST_ROW_ID, last_row_id
from hearthbook.operators import duplicates, statements
from hearthbook.operators.account_rows import to_stored_columns, with_column_positions
from hearthbook.operators.duplicates import DUPLICATE, FINGERPRINT_KEY
from hearthbook.operators.ordered import ascending_ids, number_rows
from hearthbook.operators.skew import spread
from hearthbook.session import run_in_background
from hearthbook.sources.drop_folder import is_listing, open_files, read_statement
from hearthbook.sources.scratch import materialize_and_measure, scratch_scope
from hearthbook.sources.tables import (
    ACCOUNT_TABLES,
    FILE_MANIFEST,
    FINGERPRINTS,
    REJECTED_ROWS,
    ROW_COLUMNS,
)
from hearthbook.sources.warehouse import Batch, Warehouse

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000_000
_MIN_ROWS_PER_TASK = 15_000
_IS_ACCEPTED = f"(target != '{REJECTED_ROWS.name}')"
_FILE_KEY = list(FILE_MANIFEST.key)


def load_statements(
    warehouse: Warehouse,
    files_df: DataFrame,
    *,
    use_ignore_list: bool = False,
    zone: str | None = None,
) -> DataFrame:
    """Load the pending files in ``files_df`` as one batch and return the inserted rows.

    ``files_df`` holds either file contents or a drop folder listing. Typed rows go to the
    account tables, with duplicates tagged against the full history. Records missing a required
    field go to ``rejected_rows``, and each file's status goes to ``file_manifest``. A malformed
    file adds no rows, does not block other files, and is retried the next time it is submitted.
    """
    return _load_batch(
        warehouse, pending_files(warehouse, files_df), use_ignore_list, zone
    )


def load_file(
    warehouse: Warehouse, path: str, account: str, household_id: int, **options
) -> DataFrame:
    """Load one CSV file for one account and return its manifest row."""
    file_df = read_statement(warehouse.spark, path, account, household_id)
    load_statements(warehouse, file_df, **options)
    return warehouse.read(FILE_MANIFEST).join(file_df, _FILE_KEY, "semi")


def backfill(
    warehouse: Warehouse,
    files_df: DataFrame,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    retry_failed: bool = True,
    **options,
) -> None:
    """Load a backlog, oldest files first, in batches of at most ``files_per_batch``.

    Pending files are identified from file names and timestamps, and only those are opened.
    An interruption loses at most the batch in progress.
    """
    with scratch_scope():
        pending_df, stats = materialize_and_measure(
            pending_files(warehouse, files_df.drop("csv_text"), retry_failed),
            F.expr("count(*) AS n"),
        )
        log.info("%d files are waiting.", stats["n"])
        is_full_load = stats["n"] <= files_per_batch and not warehouse.has(
            FILE_MANIFEST
        )
        for batch_df in _split_into_batches(pending_df, stats["n"], files_per_batch):
            if not is_listing(files_df):
                batch_df = (
                    files_df
                    if is_full_load
                    else _select_file_contents(batch_df, files_df)
                )
            _load_batch(warehouse, batch_df, **options)


def pending_files(
    warehouse: Warehouse, files_df: DataFrame, retry_failed: bool = True
) -> DataFrame:
    """Return the new files in ``files_df``, plus previously failed ones if ``retry_failed``."""
    if not warehouse.has(FILE_MANIFEST):
        return files_df
    attempted_df = warehouse.read(FILE_MANIFEST, superseded=True)
    processed_df = (
        attempted_df.filter("status != 'failed'") if retry_failed else attempted_df
    )
    return files_df.join(processed_df, _FILE_KEY, "anti")


def _split_into_batches(
    pending_df: DataFrame, n_files: int, size: int
) -> Iterator[DataFrame]:
    if n_files > size:
        numbered_df, _ = number_rows(
            pending_df.orderBy("arrived_at", "file_id", "household_id"), "turn"
        )
        for start in range(0, n_files, size):
            yield numbered_df.filter(
                F.col("turn").between(start, start + size - 1)
            ).drop("turn")
    elif n_files:
        yield pending_df


def _select_file_contents(batch_df: DataFrame, files_df: DataFrame) -> DataFrame:
    bounds_df = batch_df.selectExpr(
        "unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))"
    )
    start, end = (F.timestamp_micros(F.lit(micros)) for micros in bounds_df.first())
    return files_df.filter(F.col("arrived_at").between(start, end)).join(
        batch_df, _FILE_KEY, "semi"
    )


def _load_batch(
    warehouse: Warehouse,
    files_df: DataFrame,
    use_ignore_list: bool = False,
    zone: str | None = None,
) -> DataFrame:
    spark = warehouse.spark
    specs_df = account_specs(warehouse)
    buckets = HouseholdBuckets(warehouse)
    with scratch_scope(), warehouse.batch() as batch:
        files_df = (
            open_files(files_df)
            if is_listing(files_df)
            else spread(files_df, "file_id")
        )
        # Materialize the blocks so the sort's sampling pass does not recompute them.
        blocks, block_stats = materialize_and_measure(
            statements.parse_file_blocks(files_df, specs_df),
            F.expr("count(*) AS n"),
            *buckets.reach(),
        )
        if not block_stats["n"]:
            log.info("No statement is waiting.")
            return warehouse.account_rows().limit(0)

        with run_in_background(
            spark, _stored_fingerprints, warehouse, batch, buckets, block_stats
        ) as fingerprints_future:
            last_id = last_row_id(warehouse)
            max_rows = block_stats["n"] * RECORDS_PER_BLOCK
            rows_df = _parse_blocks(blocks, zone).withColumn(
                "row_id", ascending_ids(last_id + 1, max_rows)
            )
            rows_df, row_stats = materialize_and_measure(
                rows_df, F.expr("count(*) AS n"), F.expr("max(row_id) AS last_id")
            )
        if use_ignore_list:
            rows_df = duplicates.drop_ignored(rows_df, specs_df, among=_IS_ACCEPTED)
        tagged_df, new_fingerprints_df = duplicates.tag_repeats(
            rows_df, fingerprints_future.result(), counted=_IS_ACCEPTED
        )
        # Coalesce small loads to avoid writing many small files.
        tagged_df = tagged_df.coalesce(
            math.ceil((row_stats["n"] + 1) / _MIN_ROWS_PER_TASK)
        )
        with run_in_background(
            spark, buckets.append, batch, FINGERPRINTS, new_fingerprints_df
        ):
            written_df = batch.append_each(
                (*ACCOUNT_TABLES, REJECTED_ROWS), tagged_df, by="target"
            )
            batch.upsert(FILE_MANIFEST, _build_manifest(blocks, written_df))
        batch.marks[LAST_ROW_ID] = row_stats["last_id"] if row_stats["n"] else last_id
    log.info("Read %d records.", row_stats["n"])
    return written_df.filter(_IS_ACCEPTED).select(*ROW_COLUMNS)


def _stored_fingerprints(
    warehouse: Warehouse, batch: Batch, buckets: HouseholdBuckets, reach: Mapping
) -> DataFrame:
    """Read stored fingerprints for the batch's households, backfilling the index if missing."""
    if warehouse.has(*ACCOUNT_TABLES) and not warehouse.has(FINGERPRINTS):
        history_df = warehouse.account_rows().select(*FINGERPRINT_KEY)
        buckets.append(batch, FINGERPRINTS, history_df.distinct())
    return buckets.read(batch, FINGERPRINTS, reach)


def _parse_blocks(blocks: DataFrame, zone: str | None) -> DataFrame:
    """Parse all data records into the storage schema, in arrival order."""
    records_df = statements.explode_records(
        with_column_positions(statements.sort_by_arrival(blocks))
    )
    return to_stored_columns(statements.with_fingerprints(records_df, zone))


def _build_manifest(blocks: DataFrame, written_df: DataFrame) -> DataFrame:
    counts_df = written_df.groupBy(*_FILE_KEY).agg(
        F.expr(f"count_if({_IS_ACCEPTED}) AS n_rows"),
        F.expr(f"count_if({_IS_ACCEPTED} AND tags = '{DUPLICATE}') AS n_duplicates"),
        F.expr(f"count_if(NOT {_IS_ACCEPTED}) AS n_rejected"),
    )
    files_df = blocks.filter("block_no IS NULL OR block_no = 0").selectExpr(
        "* EXCEPT (header, block_no, block)",
        "header.names",
        "header.types",
        """CASE WHEN account IS NULL THEN 'ignored'
                WHEN failure IS NULL THEN 'loaded'
                ELSE 'failed' END AS status""",
    )
    completed_path = F.format_string(
        "%s/%s_%s",
        "account",
        format_utc_timestamp("loaded_at"),
        F.substring_index("file_path", "/", -1),
    )
    return (
        files_df.join(counts_df, _FILE_KEY, "left")
        .fillna(0, ["n_rows", "n_duplicates", "n_rejected"])
        .withColumn(
            "completed_path", F.when(F.expr("status = 'loaded'"), completed_path)
        )
    )
