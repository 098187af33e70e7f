"""Queries that maintain, enrich and audit the merchant table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs import merchants as jobs
from hearthbook.jobs import repairs
from hearthbook.jobs.reading import cash_rows, ledger_rows
from hearthbook.jobs.stored_ledger import store_ledger
from hearthbook.operators import aliases, enrichment, providers
from hearthbook.operators.accounts import to_transactions
from hearthbook.operators.brands import parse_brand_names
from hearthbook.operators.enrichment import BATCH_SIZE, IS_PENDING
from hearthbook.operators.ledger import cash_ledger
from hearthbook.operators.merchants import find_stale_categories, find_new_merchants
from hearthbook.operators.reports import unlabelled_spend_ranking
from hearthbook.operators.similar_names import find_similar_names
from hearthbook.sources import tables
from hearthbook.sources.layouts import MARKETPLACE_CATEGORY
from hearthbook.sources.tables import MERCHANT_COLUMNS, MERCHANTS, PROVIDER_REPLIES
from hearthbook.sources.warehouse import Warehouse

# Pairs of (substring to match in the merchant name, category to assign).
CATEGORY_RULES = (
    ("zorvana", MARKETPLACE_CATEGORY),
    ("payroll", "Wages"),
    ("caf\u00e9", "Dining"),
    ("parking", "Transit"),
)


def merchant_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new merchants from the ledger to the merchant table, with their categories."""
    branch = Warehouse(spark, data_dir).branch(*tables.ACCOUNT_TABLES, MERCHANTS)
    existing_df = branch.read(MERCHANTS).selectExpr(
        *MERCHANT_COLUMNS, "false AS is_new"
    )
    return existing_df.union(
        jobs.refresh_merchants(branch).selectExpr(*MERCHANT_COLUMNS, "true")
    )


def new_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merchants and categories that a refresh would add, without writing."""
    warehouse = Warehouse(spark, data_dir)
    transactions_df = to_transactions(ledger_rows(warehouse))
    return find_new_merchants(transactions_df, warehouse.read(MERCHANTS)).select(
        "merchant_id", "tx_category"
    )


def merchant_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge merchants whose names differ only in whitespace, preserving their metadata."""
    merged_df = repairs.merge_merchant_spellings(
        Warehouse(spark, data_dir).branch(MERCHANTS)
    )
    return merged_df.select(*MERCHANT_COLUMNS, "n_spellings")


def repair_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize merchant names in the card, merchant and ledger tables, and return the ledger."""
    branch = Warehouse(spark, data_dir).branch(*tables.ACCOUNT_TABLES, MERCHANTS)
    store_ledger(branch)
    repairs.repair_merchant_names(branch)
    return branch.read(tables.LEDGER).drop("merge_action")


def set_manual_categories(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str]] = CATEGORY_RULES,
) -> DataFrame:
    """Categorize merchants by ``rules`` and return their ledger rows with the previous category."""
    branch = Warehouse(spark, data_dir).branch(*tables.ACCOUNT_TABLES, MERCHANTS)
    jobs.refresh_merchants(branch)
    store_ledger(branch)
    before_df = branch.read(tables.LEDGER)
    join_keys = list(tables.LEDGER.key)
    updated_df = jobs.categorize_by_rules(branch, rules).selectExpr(
        "merchant_id AS tx_merchant"
    )
    old_categories_df = before_df.join(updated_df, "tx_merchant", "semi").selectExpr(
        *join_keys, "tx_category AS old_category"
    )
    after_df = branch.read(tables.LEDGER).drop("merge_action")
    return after_df.join(old_categories_df.distinct(), join_keys).select(
        *after_df.columns, "old_category"
    )


def stale_merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants whose stored category list is missing categories now in the ledger."""
    warehouse = Warehouse(spark, data_dir)
    transactions_df = to_transactions(ledger_rows(warehouse))
    return find_stale_categories(transactions_df, warehouse.read(MERCHANTS))


def uncategorized_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants without a manual category by total spend."""
    warehouse = Warehouse(spark, data_dir)
    cash_df = cash_ledger(cash_rows(warehouse))
    return unlabelled_spend_ranking(cash_df, warehouse.read(MERCHANTS))


def pending_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all merchants with no location, which a full enrichment run would be billed for."""
    return enrichment.pending_merchants(_read_merchants(spark, data_dir))


def enrichment_next_batch(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the next batch of merchants with no location, for one provider call."""
    return enrichment.get_next_batch(_read_merchants(spark, data_dir), batch_size)


def enrichment_requests(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch all merchants with no location into provider requests."""
    pending_df = enrichment.pending_merchants(_read_merchants(spark, data_dir))
    return (
        enrichment.batch_requests(pending_df, batch_size)
        .selectExpr("*", "posexplode(names) AS (place, merchant_id)")
        .selectExpr(
            "merchant_id",
            "request_id",
            "place + 1 AS name_no",
            "array_join(names, char(10)) AS names_text",
        )
    )


def enrichment_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged replies through the retry policy and return each request's outcome."""
    replay_provider = providers.ReplayProvider(
        Warehouse(spark, data_dir).read(PROVIDER_REPLIES)
    )
    return enrichment.fetch_with_retries(
        replay_provider.requests(), replay_provider
    ).outcomes.selectExpr(
        "request_id",
        "status",
        "n_calls",
        "attempts_used",
        "names AS names_left",
        "if(status = 'answered', reply_id, NULL) AS reply_id",
    )


def enrichment_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logged replies and parse them into merchant metadata rows."""
    return enrichment.parse_answers(_read_replies(spark, data_dir)).drop("requested")


def provider_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid reply against its request for missing, unexpected and duplicate names."""
    return enrichment.audit_replies(_read_replies(spark, data_dir))


def merchant_metadata_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged answers into the merchant table, keeping the latest per merchant."""
    branch = Warehouse(spark, data_dir).branch(MERCHANTS, PROVIDER_REPLIES)
    jobs.apply_replies(branch, branch.read(PROVIDER_REPLIES))
    return branch.read(MERCHANTS).selectExpr(
        *MERCHANT_COLUMNS, "answer IS NOT NULL AS updated"
    )


def merchant_enrichment(
    spark: SparkSession, data_dir: str, provider: enrichment.Provider | None = None
) -> DataFrame:
    """Enrich all pending merchants using ``provider``, which defaults to the logged answers."""
    branch = Warehouse(spark, data_dir).branch(MERCHANTS, PROVIDER_REPLIES)
    provider = provider or providers.from_logged_answers(branch.read(PROVIDER_REPLIES))
    enriched_df = jobs.enrich_merchants(branch, provider).selectExpr(
        "merchant_id", "'enriched' AS done"
    )
    outcome_expr = (
        f"coalesce(done, if({IS_PENDING}, 'unanswered', 'not_pending')) AS outcome"
    )
    merchants_df = branch.read(MERCHANTS).join(enriched_df, "merchant_id", "left")
    return merchants_df.selectExpr(*MERCHANT_COLUMNS, outcome_expr)


def merchant_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster aliases of the same business by shared names, phone numbers and URLs."""
    return aliases.cluster_aliases(_read_merchants(spark, data_dir))


def merchant_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate manual categories from labelled merchants to their nearest aliases."""
    return aliases.propagate_categories(_read_merchants(spark, data_dir))


def similar_merchant_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find near-duplicate merchant names as merge candidates, excluding product names."""
    is_not_product = f"tx_category IS DISTINCT FROM '{MARKETPLACE_CATEGORY}'"
    return find_similar_names(
        _read_merchants(spark, data_dir).filter(is_not_product), threshold
    )


def merchant_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw merchant text into a readable brand name, store number and location."""
    read_table = Warehouse(spark, data_dir).read
    return parse_brand_names(read_table(MERCHANTS), read_table(tables.AGGREGATOR_ROWS))


def _read_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(MERCHANTS)


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(PROVIDER_REPLIES).distinct()
