"""Queries for the account views and the ledger built from them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.jobs.configure import configure
from hearthbook.jobs.reading import cash_rows, ledger_rows, view_rows
from hearthbook.jobs.service import process_statements
from hearthbook.jobs.stored_ledger import merge_into_ledger, store_ledger
from hearthbook.jobs.views import (
    LEDGER_VIEW,
    account_view,
    publish_account,
    publish_views,
)
from hearthbook.operators import ledger, reports
from hearthbook.operators.accounts import to_transactions
from hearthbook.sources import tables
from hearthbook.sources.layouts import LAYOUTS, MAIN_CARD
from hearthbook.sources.specs import DATETIME, NUMERIC, TEXT, Rules, ledger_mappings
from hearthbook.sources.warehouse import Warehouse

_MID_2024 = datetime(2024, 7, 1, tzinfo=timezone.utc)

BROKERAGE_RULES = {
    "brokerage": {
        "column_types": {
            "Date": DATETIME,
            "Fund": TEXT,
            "Units": NUMERIC,
            "Amount": NUMERIC,
        },
        "date_formats": ["yyyy/MM/dd", "MM/dd/yyyy"],
        "ledger": {
            "date": "Date",
            "merchant": "Fund",
            "amount": "-Amount",
            "category": "'Investments'",
        },
    }
}


def all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all fourteen account layouts into one categorised, chronological ledger."""
    warehouse = Warehouse(spark, data_dir)
    rows = ledger_rows(warehouse)
    return ledger.ledger(rows, warehouse.read(tables.MERCHANTS))


def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ledger that is safe to aggregate, with no order items and one row per charge."""
    warehouse = Warehouse(spark, data_dir)
    rows = cash_rows(warehouse)
    return ledger.cash_ledger(rows, warehouse.read(tables.MERCHANTS))


def ledger_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each household's transactions chronologically and add a running total."""
    return reports.build_register(
        to_transactions(cash_rows(Warehouse(spark, data_dir)))
    )


def amexcc_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main card's transactions, enriched with manual categories and matched products."""
    return account_view(Warehouse(spark, data_dir), MAIN_CARD)


def card_account_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other three cards' transactions, with outflows as negative amounts."""
    return _read_transactions(spark, data_dir, tables.CARD_ROWS)


def bank_account_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions for the checking, savings and home-loan accounts."""
    return _read_transactions(spark, data_dir, tables.BANK_ROWS)


def wallet_account_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both wallets' transactions, with the counterparty as the merchant."""
    return _read_transactions(spark, data_dir, tables.WALLET_ROWS)


def mint_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregator's transactions, with signed amounts and its own account names."""
    return _read_transactions(spark, data_dir, tables.AGGREGATOR_ROWS)


def amazon_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace order items as transactions, with the product as the merchant."""
    return _read_transactions(spark, data_dir, tables.ORDER_ROWS)


def amazon_digital_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digital orders as transactions. These are excluded from the ledger."""
    return _read_transactions(spark, data_dir, tables.DIGITAL_ROWS)


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the account and ledger views, and summarise each with Spark SQL."""
    # The all-null row keeps empty views in the report without affecting the aggregates.
    account_queries = (
        f"""SELECT '{name}' AS view_name, household_id, tx_merchant, tx_amount FROM `{name}`
            UNION ALL SELECT '{name}', NULL, NULL, NULL"""
        for name in publish_views(Warehouse(spark, data_dir))
        if name != LEDGER_VIEW
    )
    aggregates = """count(household_id) AS n_rows, count(DISTINCT household_id) AS n_households,
                 count(DISTINCT tx_merchant) AS n_merchants, sum(tx_amount) AS total_amount"""
    # Spark eliminates the ledger's sort only if there is no union between it and the aggregate.
    return spark.sql(
        f"""SELECT view_name, {aggregates} FROM ({" UNION ALL ".join(account_queries)}) GROUP BY view_name
            UNION ALL SELECT '{LEDGER_VIEW}', {aggregates} FROM {LEDGER_VIEW}"""
    )


def ledger_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = _MID_2024
) -> DataFrame:
    """Store the ledger as of ``cutoff``, then incrementally merge the rows loaded since."""
    branch = Warehouse(spark, data_dir).branch(*tables.ACCOUNT_TABLES, tables.MERCHANTS)
    is_new = F.col("created") >= cutoff
    store_ledger(branch, only=~is_new)
    merge_into_ledger(branch, is_new)
    return branch.read(tables.LEDGER)


def statements_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: load statements, refresh merchants and return the categorised ledger."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(tables.ACCOUNT_SPECS, tables.MERCHANTS)
    return process_statements(branch, source.read(tables.STATEMENT_FILES)).drop(
        "row_id"
    )


def new_account_to_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = BROKERAGE_RULES
) -> DataFrame:
    """Add an institution from ``rules``, run the pipeline and publish its SQL table and view."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(tables.ACCOUNT_SPECS, tables.MERCHANTS)
    configure(branch, rules)
    entries = process_statements(branch, source.read(tables.STATEMENT_FILES))
    for mapping in ledger_mappings(rules):
        publish_account(branch, mapping.account)
    return entries.drop("row_id")


def _read_transactions(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    accounts = [account for account in LAYOUTS if account != MAIN_CARD]
    return to_transactions(view_rows(Warehouse(spark, data_dir), table), accounts)
