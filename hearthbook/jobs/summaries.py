"""Summary tables that are updated incrementally from newly loaded account rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthbook.jobs.reading import cash_rows, claim_new_rows
from hearthbook.operators import screen
from hearthbook.operators.ledger import cash_ledger
from hearthbook.operators.sketches import build_monthly_reach_sketches
from hearthbook.sources.tables import FINGERPRINT_FILTER, MERCHANT_MONTHLY_STATS
from hearthbook.sources.warehouse import Warehouse

_FINGERPRINT_FILTER_BUCKETS_KEY = "fingerprint_screen_buckets"


def update_fingerprint_filter(warehouse: Warehouse) -> None:
    """Create the fingerprint filter, or add newly loaded fingerprints to it."""
    with warehouse.batch() as batch:
        is_new = claim_new_rows(warehouse, batch, FINGERPRINT_FILTER)
        if is_new is None:
            return
        rows_df = warehouse.account_rows()
        n_buckets = warehouse.mark(
            _FINGERPRINT_FILTER_BUCKETS_KEY
        ) or screen.choose_bucket_count(rows_df.count())
        filter_df = warehouse.read(FINGERPRINT_FILTER)
        updated_buckets_df = screen.merge_into_buckets(
            filter_df, rows_df.filter(is_new), n_buckets
        )
        batch.upsert(FINGERPRINT_FILTER, updated_buckets_df)
        batch.marks[_FINGERPRINT_FILTER_BUCKETS_KEY] = n_buckets


def flag_possible_duplicates(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Refresh the filter, then add ``maybe_seen`` to fingerprinted rows using only the filter."""
    update_fingerprint_filter(warehouse)
    return screen.with_maybe_seen(
        df,
        warehouse.read(FINGERPRINT_FILTER),
        warehouse.mark(_FINGERPRINT_FILTER_BUCKETS_KEY),
    )


def update_merchant_reach(warehouse: Warehouse) -> None:
    """Append sketches for new purchases. Sketches for the same month are merged on read."""
    with warehouse.batch() as batch:
        is_new = claim_new_rows(warehouse, batch, MERCHANT_MONTHLY_STATS)
        if is_new is not None:
            table_dfs = {
                table: df.filter(is_new) for table, df in cash_rows(warehouse).items()
            }
            batch.append(
                MERCHANT_MONTHLY_STATS,
                build_monthly_reach_sketches(cash_ledger(table_dfs)),
            )
