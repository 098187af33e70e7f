"""Jobs that refresh, categorise and enrich the merchant table."""

from __future__ import annotations

import contextlib
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import clean_text
from hearthbook.jobs.reading import claim_new_rows, ledger_rows
from hearthbook.jobs.stored_ledger import recategorize_if_stored
from hearthbook.operators import enrichment
from hearthbook.operators.accounts import to_transactions
from hearthbook.operators.enrichment import BATCH_SIZE, MAX_ATTEMPTS, Provider
from hearthbook.operators.merchants import categorized_by_rules, find_new_merchants
from hearthbook.operators.skew import spread
from hearthbook.sources.scratch import scratch_scope
from hearthbook.sources.tables import (
    ENRICHMENT_QUEUE,
    MERCHANT_RENAMES,
    MERCHANTS,
    PROVIDER_REPLIES,
)
from hearthbook.sources.warehouse import Batch, ConcurrentWriteError, Warehouse

# Set while logged replies await merging; holds the last reply ID before the unmerged ones.
_REPLIES_WATERMARK_KEY = "replies_applied_up_to"
_MERGE_RETRIES = 3


def refresh_merchants(
    warehouse: Warehouse, transactions_df: DataFrame | None = None
) -> DataFrame:
    """Insert and return new merchants, leaving existing rows unchanged.

    Merchants are extracted from ``transactions_df``, which defaults to the full ledger.
    """
    if transactions_df is None:
        transactions_df = to_transactions(ledger_rows(warehouse))
    elif warehouse.has(MERCHANT_RENAMES):
        transactions_df = transactions_df.withColumn(
            "tx_merchant", clean_text("tx_merchant")
        )
    with warehouse.batch() as batch:
        return batch.append(
            MERCHANTS, find_new_merchants(transactions_df, warehouse.read(MERCHANTS))
        )


def refresh_from_new_rows(
    warehouse: Warehouse, provider: Provider | None = None
) -> None:
    """Refresh merchants incrementally, reading only the rows loaded since this job last ran.

    If ``provider`` is given, it enriches only the newly inserted merchants. They are enqueued
    in the commit that inserts them, so an interruption neither skips nor duplicates a request.
    """
    _apply_logged_replies(warehouse)
    with warehouse.batch() as batch:
        is_new = claim_new_rows(warehouse, batch, MERCHANTS)
        if is_new is not None:
            transactions_df = to_transactions(ledger_rows(warehouse)).filter(is_new)
            inserted_df = batch.append(
                MERCHANTS,
                find_new_merchants(transactions_df, warehouse.read(MERCHANTS)),
            )
            if provider is not None:
                batch.append(ENRICHMENT_QUEUE, inserted_df.select("merchant_id"))
    if provider is not None and warehouse.has(ENRICHMENT_QUEUE):
        _ask(warehouse, provider, warehouse.read(ENRICHMENT_QUEUE), BATCH_SIZE)
        _apply_logged_replies(warehouse)


def set_categories(warehouse: Warehouse, categories_df: DataFrame) -> DataFrame:
    """Set the manual ``category`` of each existing ``merchant_id`` and return the updated rows."""
    deduped_df = categories_df.groupBy("merchant_id").agg(
        F.expr("max(category) AS category")
    )
    with warehouse.batch() as batch:
        existing_df = batch.read(MERCHANTS).drop("category")
        return _recategorize(batch, existing_df.join(deduped_df, "merchant_id"))


def categorize_by_rules(
    warehouse: Warehouse, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Apply the first matching rule to merchants with no manual category; return the updated rows.

    Each rule is a (substring, category) pair, matched case-insensitively against the name.
    """
    with warehouse.batch() as batch:
        return _recategorize(batch, categorized_by_rules(batch.read(MERCHANTS), rules))


def apply_replies(warehouse: Warehouse, replies_df: DataFrame) -> DataFrame:
    """Merge provider replies into the merchant table and return the updated rows.

    The latest answer wins regardless of merge order, so late or duplicate replies are safe.
    """
    answers_df = enrichment.parse_answers(spread(replies_df, "reply_id"))
    with warehouse.batch() as batch:
        return batch.upsert(
            MERCHANTS, enrichment.updated_merchants(batch.read(MERCHANTS), answers_df)
        )


def enrich_merchants(
    warehouse: Warehouse,
    provider: Provider,
    *,
    batch_size: int = BATCH_SIZE,
    budget: int | None = None,
) -> DataFrame:
    """Enrich pending merchants with metadata from ``provider`` and return the updated rows.

    ``budget`` caps the number of merchants requested. Each round of calls is committed to
    the reply log before further processing, and unmerged replies from an interrupted run
    are applied first. An answer is accepted only for a name requested in the same call, and
    merchants without an answer remain pending.
    """
    _apply_logged_replies(warehouse)
    pending_df = enrichment.pending_merchants(warehouse.read(MERCHANTS))
    if budget is not None:
        pending_df = enrichment.select_least_requested(
            pending_df, warehouse.read(PROVIDER_REPLIES), budget
        )
    _ask(warehouse, provider, pending_df, batch_size)
    return _apply_logged_replies(warehouse)


def _recategorize(batch: Batch, updates_df: DataFrame) -> DataFrame:
    written_df = batch.upsert(MERCHANTS, updates_df)
    recategorize_if_stored(batch, written_df)
    return written_df


def _ask(
    warehouse: Warehouse, provider: Provider, merchants_df: DataFrame, batch_size: int
) -> None:
    """Call the provider, appending each round of calls to the reply log as soon as it completes."""
    reply_log_df = warehouse.read(PROVIDER_REPLIES)
    last_reply_id, last_request_id = reply_log_df.selectExpr(
        "nvl(max(reply_id), 0)", "nvl(max(request_id), 0)"
    ).first()
    reply_id_expr = (
        f"{last_reply_id} + (request_id - 1) * {batch_size + MAX_ATTEMPTS} + call_no"
    )

    def commit_replies(calls_df: DataFrame) -> None:
        replies_df = calls_df.select(
            F.expr(f"{reply_id_expr} AS reply_id"),
            F.expr(f"{last_request_id} + request_id AS request_id"),
            F.lit(datetime.now(timezone.utc)).alias("received_at"),
            "requested",
            "reply_text",
        )
        with warehouse.batch() as batch:
            batch.append(PROVIDER_REPLIES, replies_df)
            batch.marks[_REPLIES_WATERMARK_KEY] = last_reply_id
            if batch.has(ENRICHMENT_QUEUE):
                requested_df = calls_df.selectExpr("explode(requested) AS merchant_id")
                remaining_df = batch.read(ENRICHMENT_QUEUE).join(
                    requested_df, "merchant_id", "anti"
                )
                if batch.replace(ENRICHMENT_QUEUE, remaining_df).isEmpty():
                    batch.clear(ENRICHMENT_QUEUE)

    with scratch_scope():
        enrichment.fetch_with_retries(
            enrichment.batch_requests(merchants_df, batch_size),
            provider,
            commit_replies,
        )


def _apply_logged_replies(warehouse: Warehouse) -> DataFrame | None:
    """Merge the replies logged by ``_ask``, retrying on concurrent writes to the merchant table."""
    watermark = warehouse.mark(_REPLIES_WATERMARK_KEY)
    if watermark is None:
        return None
    replies_df = warehouse.read(PROVIDER_REPLIES).filter(F.col("reply_id") > watermark)
    answers_df = enrichment.parse_answers(replies_df).filter(
        "array_contains(requested, merchant_id)"
    )

    def merge() -> DataFrame:
        with warehouse.batch() as batch:
            batch.marks[_REPLIES_WATERMARK_KEY] = None
            updates_df = enrichment.updated_merchants(batch.read(MERCHANTS), answers_df)
            return batch.upsert(MERCHANTS, updates_df)

    for _ in range(_MERGE_RETRIES):
        with contextlib.suppress(ConcurrentWriteError):
            return merge()
    return merge()
