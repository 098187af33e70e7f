"""Queries that estimate results from sketches or train models on labelled rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs.configure import account_specs
from hearthbook.jobs.reading import cash_rows, view_rows
from hearthbook.jobs.summaries import flag_possible_duplicates, update_merchant_reach
from hearthbook.operators import sketches, statements, suggestions
from hearthbook.operators.accounts import to_transactions
from hearthbook.operators.duplicates import FINGERPRINT_KEY
from hearthbook.operators.forecast import forecast_spend
from hearthbook.operators.ledger import cash_ledger
from hearthbook.operators.segments import segment_households
from hearthbook.sources import tables
from hearthbook.sources.tables import CARD_ROWS, MERCHANTS, STATEMENT_FILES
from hearthbook.sources.warehouse import Warehouse

_LAST_QUARTER = datetime(2024, 10, 1, tzinfo=timezone.utc)


def seen_before_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible duplicates among pending rows using a sketch of all stored fingerprints."""
    source = Warehouse(spark, data_dir)
    pending = statements.get_accepted_records(
        source.read(STATEMENT_FILES), account_specs(source)
    )
    branch = source.branch(*tables.ACCOUNT_TABLES)
    return flag_possible_duplicates(
        branch, pending.select("file_id", "record_no", *FINGERPRINT_KEY)
    )


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct households per merchant from stored monthly sketches."""
    branch = Warehouse(spark, data_dir).branch(*tables.ACCOUNT_TABLES)
    update_merchant_reach(branch)
    return sketches.reach_by_year(branch.read(tables.MERCHANT_MONTHLY_STATS))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per category."""
    warehouse = Warehouse(spark, data_dir)
    transactions = cash_ledger(cash_rows(warehouse), warehouse.read(MERCHANTS))
    return sketches.estimate_spend_quantiles(transactions)


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ledger's most frequent merchants without keeping a count for every name."""
    transactions = cash_ledger(cash_rows(Warehouse(spark, data_dir)))
    return sketches.find_frequent_merchants(transactions)


def learn_transaction_category(
    spark: SparkSession, data_dir: str, until: datetime = _LAST_QUARTER
) -> DataFrame:
    """Train on one card's categories, then classify its newer rows and an unlabelled card."""
    cards = to_transactions(
        view_rows(Warehouse(spark, data_dir), CARD_ROWS), ["chasecc", "citicc"]
    )
    return suggestions.predict_transaction_categories(
        cards, teacher="chasecc", until=until
    )


def learn_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a manual category for every merchant using a model trained on labelled merchants."""
    return suggestions.merchant_categories(Warehouse(spark, data_dir).read(MERCHANTS))


def learn_statement_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement's layout from its content so that misfiled ones can be rerouted."""
    warehouse = Warehouse(spark, data_dir)
    records = statements.scan_records(warehouse.read(STATEMENT_FILES))
    return suggestions.predict_statement_accounts(records, account_specs(warehouse))


def household_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment households by card spending mix into peer groups for budget comparison."""
    warehouse = Warehouse(spark, data_dir)
    return segment_households(
        cash_ledger(view_rows(warehouse, CARD_ROWS)), warehouse.read(MERCHANTS)
    )


def forecast_monthly_spend(
    spark: SparkSession, data_dir: str, first_month: date = _LAST_QUARTER.date()
) -> DataFrame:
    """Forecast three months of spending per household and account."""
    transactions = cash_ledger(cash_rows(Warehouse(spark, data_dir)))
    return forecast_spend(transactions, first_month)
