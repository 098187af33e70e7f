"""End-to-end pipeline: ingest statements, refresh merchants and publish the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.jobs.load import backfill
from hearthbook.jobs.merchants import refresh_from_new_rows
from hearthbook.jobs.reading import ledger_rows
from hearthbook.jobs.views import LEDGER_VIEW
from hearthbook.operators.accounts import to_transactions
from hearthbook.operators.enrichment import Provider
from hearthbook.operators.ledger import ledger
from hearthbook.sources.drop_folder import read_drop_folder
from hearthbook.sources.tables import MERCHANTS, PROVIDER_REPLIES
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.statements import start_folder_watch


def process_statements(
    warehouse: Warehouse,
    files_df: DataFrame,
    *,
    provider: Provider | None = None,
    **load_options,
) -> DataFrame:
    """Load ``files_df``, refresh the merchants once, then publish and return the ledger.

    If given, ``provider`` enriches the newly added merchants. Each ledger row includes
    its source file ID and record number.
    """
    backfill(warehouse, files_df, **load_options)
    refresh_from_new_rows(warehouse, provider)
    ledger_df = ledger(
        ledger_rows(warehouse),
        warehouse.read(MERCHANTS),
        ids=["row_id", "file_id", "record_no"],
        zone=load_options.get("zone"),
    )
    ledger_df.createOrReplaceTempView(LEDGER_VIEW)
    return ledger_df


def serve(
    warehouse: Warehouse,
    drop_folder: str,
    *,
    household_id: int | None = None,
    every: str | None = "30 seconds",
    **options,
) -> StreamingQuery:
    """Process the drop folder's backlog, then start a stream that loads files as they arrive.

    Accepts the same ``options`` as ``process_statements``.
    """
    backlog_df = read_drop_folder(warehouse.spark, drop_folder, household_id)
    process_statements(warehouse, backlog_df, **options)
    return start_folder_watch(warehouse, backlog_df, every=every, **options)


def enrichment_status(warehouse: Warehouse) -> DataFrame:
    """Return each merchant's transaction count, enrichment results and billed request count."""
    transaction_counts_df = (
        to_transactions(ledger_rows(warehouse))
        .groupBy(F.expr("tx_merchant AS merchant_id"))
        .agg(F.expr("count(*) AS n_transactions"))
    )
    request_counts_df = (
        warehouse.read(PROVIDER_REPLIES)
        .selectExpr("request_id", "explode(requested) AS merchant_id")
        .groupBy("merchant_id")
        .agg(F.expr("count(DISTINCT request_id) AS n_requests"))
    )
    return (
        warehouse.read(MERCHANTS)
        .join(transaction_counts_df, "merchant_id", "left")
        .join(request_counts_df, "merchant_id", "left")
        .selectExpr(
            "merchant_id",
            "nvl(n_transactions, 0) AS n_transactions",
            *("city", "region", "country", "phone_number", "url", "gpt_category"),
            "nvl2(answer, 'enriched', 'unanswered') AS outcome",
            "nvl(n_requests, 0) AS n_requests",
        )
    )
