"""Queries that report on spending, income and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs.reading import cash_rows, view_rows
from hearthbook.operators import reports
from hearthbook.operators.accounts import to_transactions
from hearthbook.operators.ledger import cash_ledger
from hearthbook.sources.layouts import PEER_WALLET
from hearthbook.sources.tables import BANK_ROWS, CARD_ROWS, MERCHANTS, WALLET_ROWS
from hearthbook.sources.warehouse import Warehouse


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income, spend and savings rate, excluding transfers and aggregator duplicates."""
    return reports.monthly_cash_flow(_read_cash_ledger(spark, data_dir))


def category_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the budget report: spending by household, year and category, with subtotals."""
    warehouse = Warehouse(spark, data_dir)
    cash_df = cash_ledger(cash_rows(warehouse), warehouse.read(MERCHANTS))
    return reports.category_rollup(cash_df)


def top_merchants(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each household's top merchants by annual spend, with a year-over-year comparison."""
    return reports.top_merchants(_read_cash_ledger(spark, data_dir), top_n)


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's daily spending with trailing 7-day and 30-day totals."""
    return reports.rolling_spend(_read_cash_ledger(spark, data_dir))


def spend_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by merchant country, region and city."""
    warehouse = Warehouse(spark, data_dir)
    cash_df = cash_ledger(cash_rows(warehouse))
    return reports.spend_by_place(cash_df, warehouse.read(MERCHANTS))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly subscriptions and bills, with their price changes and next due date."""
    return reports.recurring_charges(_read_cash_ledger(spark, data_dir))


def unusual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier charges that are far above the merchant's typical amount."""
    return reports.unusual_charges(_read_cash_ledger(spark, data_dir))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's month-end bank balances and net worth."""
    return reports.month_end_balances(Warehouse(spark, data_dir).read(BANK_ROWS))


def card_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a shared card's monthly charges and credits by card member."""
    return reports.card_member_spend(Warehouse(spark, data_dir).read(CARD_ROWS))


def wallet_counterparty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum wallet payments sent and received by household and counterparty."""
    payments_df = to_transactions(
        view_rows(Warehouse(spark, data_dir), WALLET_ROWS), [PEER_WALLET]
    )
    return reports.counterparty_totals(payments_df)


def _read_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash_ledger(cash_rows(Warehouse(spark, data_dir)))
