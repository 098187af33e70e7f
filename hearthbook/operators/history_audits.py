"""Audits of stored history that detect missing, duplicated or wrongly deduplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import month_number
from hearthbook.functions.money import MONEY_TOTAL
from hearthbook.operators.accounts import filter_live_rows
from hearthbook.operators.duplicates import (
    ACCOUNT_KEY,
    DUPLICATE,
    FINGERPRINT_KEY,
    IS_LIVE,
)
from hearthbook.operators.ordered import max_before, with_running_aggregates, sum_before
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.layouts import DEPOSIT_ACCOUNTS
from hearthbook.sources.scratch import materialize

_LOAD_KEY = [*ACCOUNT_KEY, "created"]


def find_false_duplicates(rows: DataFrame) -> DataFrame:
    """Return fingerprints whose row count in a single load exceeds their total live row count.

    A statement never lists a purchase twice, so repeats within a load are separate purchases.
    """
    return _false_duplicate_groups(rows).drop("created")


def find_rows_to_restore(rows: DataFrame) -> DataFrame:
    """Return the ``source_table`` and ``row_id`` of rows wrongly tagged as duplicates.

    For each fingerprint, select the first duplicates from the load where it occurs most often.
    """
    join_keys = [*FINGERPRINT_KEY, "created"]
    groups = materialize(_false_duplicate_groups(rows).select(*join_keys, "n_hidden"))
    duplicates = rows.filter(f"tags = '{DUPLICATE}'").select(
        *join_keys, "source_table", "row_id"
    )
    ranked = with_running_aggregates(
        materialize(lookup_join(duplicates, groups, join_keys, "inner")),
        FINGERPRINT_KEY,
        ["row_id", "source_table"],
        {"n_before": sum_before("1")},
    )
    return ranked.filter("n_before < n_hidden").select("source_table", "row_id")


def _false_duplicate_groups(rows: DataFrame) -> DataFrame:
    """Return each ``find_false_duplicates`` group with the ``created`` of its largest load."""
    per_load = rows.groupBy(*FINGERPRINT_KEY, "created").agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if({IS_LIVE}) AS live"),
        F.expr("min(row_id) AS row_id"),
    )
    return (
        per_load.groupBy(*FINGERPRINT_KEY)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(*) AS n_loads"),
            F.expr("max(n) AS n_real"),
            F.expr("sum(live) AS n_live"),
            F.expr("max(n) - sum(live) AS n_hidden"),
            F.expr("min(row_id) AS first_row_id"),
            F.expr("min(struct(-n, created)).created AS created"),
        )
        .filter("n_real >= 2 AND n_hidden > 0")
    )


def summarize_loads(rows: DataFrame) -> DataFrame:
    """Summarize each load. A live row is late-arriving if an earlier load has a later date."""
    loads = materialize(rows.groupBy(*_LOAD_KEY).agg(F.expr("max(tx_date) AS reached")))
    timeline = with_running_aggregates(
        loads,
        ACCOUNT_KEY,
        ["created"],
        {"n_earlier": sum_before("1"), "reached_before": max_before("reached")},
    )
    return (
        lookup_join(rows, timeline, _LOAD_KEY, "inner")
        .groupBy(*_LOAD_KEY)
        .agg(
            F.expr("max(n_earlier) + 1 AS load_no"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if(tags = '{DUPLICATE}') AS n_duplicates"),
            F.expr("min(tx_date) AS first_tx"),
            F.expr("max(tx_date) AS last_tx"),
            F.expr(f"count_if({IS_LIVE} AND tx_date < reached_before) AS n_late"),
        )
    )


def find_coverage_gaps(cash: DataFrame) -> DataFrame:
    """Return the ranges of months with no transactions between an account's active months."""
    account_key = ["household_id", "source_account"]
    months = (
        cash.filter("tx_date IS NOT NULL")
        .groupBy(*account_key, month_number("tx_date").alias("month"))
        .agg(
            F.expr("min(tx_date) AS first_date_after"),
            F.expr("max(tx_date) AS last_date"),
        )
    )
    window = Window.partitionBy(*account_key).orderBy("month")
    return (
        months.withColumns(
            {
                "n_months": F.col("month") - F.lag("month").over(window) - 1,
                "last_date_before": F.lag("last_date").over(window),
            }
        )
        .filter("n_months > 0")
        .selectExpr(
            *account_key,
            "add_months(trunc(last_date_before, 'month'), 1) AS gap_start",
            "add_months(trunc(first_date_after, 'month'), -1) AS gap_end",
            "n_months",
            "last_date_before",
            "first_date_after",
        )
    )


def find_balance_mismatches(bank_rows: DataFrame) -> DataFrame:
    """Return deposit account rows whose reported balance does not reconcile with the previous one.

    The reported balance minus the running total of amounts is the account's implied
    opening balance. It is constant across rows unless a row is missing or duplicated.
    """
    rows = filter_live_rows(bank_rows, *DEPOSIT_ACCOUNTS).filter("tx_date IS NOT NULL")
    opening_balance = "balance - moved_before - coalesce(amount, 0)"
    balance_snapshot = (
        f"nvl2(balance, struct(tx_date, row_id, {opening_balance} AS opening), NULL)"
    )
    running_totals = with_running_aggregates(
        rows.select("row_id", *ACCOUNT_KEY, "tx_date", "amount", "balance"),
        ACCOUNT_KEY,
        ["tx_date", "row_id"],
        {"moved_before": sum_before("amount")},
        {"previous": max_before(balance_snapshot)},
    )
    difference = f"CAST({opening_balance} - previous.opening AS {MONEY_TOTAL})"
    return running_totals.filter(f"{difference} != 0").selectExpr(
        "row_id",
        *ACCOUNT_KEY,
        "tx_date",
        "previous.row_id AS previous_row_id",
        "balance",
        f"CAST(balance - {difference} AS {MONEY_TOTAL}) AS expected_balance",
        f"{difference} AS difference",
    )
