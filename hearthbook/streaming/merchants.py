"""Streaming jobs that keep the merchant table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthbook.jobs.merchants import apply_replies, refresh_merchants
from hearthbook.operators.accounts import AccountRows, to_transactions
from hearthbook.sources.layouts import LEDGER_ACCOUNTS
from hearthbook.sources.tables import MERCHANTS
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import start


def start_merchant_refresh(
    warehouse: Warehouse, account_rows: AccountRows, *, every: str | None = None
) -> StreamingQuery:
    """Insert each new merchant with the categories from the first micro-batch that contains it."""

    def refresh_batch(batch_df: DataFrame, _: int) -> None:
        refresh_merchants(warehouse, batch_df)

    stream_df = to_transactions(account_rows, LEDGER_ACCOUNTS).select(
        "tx_merchant", "tx_category"
    )
    return start(
        warehouse,
        "merchant_refresh",
        stream_df,
        refresh_batch,
        every=every,
        writes=[MERCHANTS],
    )


def start_metadata_updates(
    warehouse: Warehouse, replies_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Merge provider replies as they arrive. An out-of-order reply never overwrites a newer one."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        apply_replies(warehouse, batch_df)

    return start(
        warehouse,
        "metadata_updates",
        replies_df,
        merge_batch,
        every=every,
        writes=[MERCHANTS],
    )
