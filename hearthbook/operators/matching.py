"""Match related cash ledger rows: duplicates, refunds, transfers and double charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.text import clean_text
from hearthbook.operators.by_date import join_nearest_by_date
from hearthbook.operators.ledger import filter_outflows
from hearthbook.operators.ordered import max_before, with_running_aggregates
from hearthbook.sources.layouts import AGGREGATOR


def find_aggregator_duplicates(cash: DataFrame, max_days: int = 4) -> DataFrame:
    """Return aggregator rows that duplicate a directly loaded row up to ``max_days`` older."""
    direct_rows = cash.filter(f"source_account != '{AGGREGATOR}'")
    matched = join_nearest_by_date(
        cash.filter(f"source_account = '{AGGREGATOR}'"),
        direct_rows.selectExpr("*", "struct(source_account, row_id) AS match"),
        ["household_id", "tx_merchant", "tx_amount"],
        -max_days,
    )
    return matched.filter("match IS NOT NULL").selectExpr(
        "row_id",
        "household_id",
        "tx_date",
        "tx_merchant",
        "tx_amount",
        "match.source_account AS matched_account",
        "match.row_id AS matched_row_id",
        "datediff(tx_date, match_date) AS days_apart",
        "n_candidates",
    )


def match_refunds(card_cash: DataFrame, max_days: int = 90) -> DataFrame:
    """Match each card credit to the latest charge with the same merchant and amount.

    The charge may precede the credit by at most ``max_days``.
    """
    matched = join_nearest_by_date(
        card_cash.filter("tx_amount > 0").selectExpr("*", "tx_amount AS amount"),
        # Ties go to the smallest match, so the bitwise complement selects the largest row_id.
        filter_outflows(card_cash).selectExpr(
            "*", "spend AS amount", "~row_id AS match"
        ),
        ["household_id", "source_account", "tx_merchant", "amount"],
        -max_days,
    )
    return matched.filter("match IS NOT NULL").selectExpr(
        "row_id AS refund_row_id",
        "household_id",
        "source_account",
        "tx_merchant",
        "amount",
        "tx_date AS refund_date",
        "~match AS charge_row_id",
        "match_date AS charge_date",
        "datediff(tx_date, match_date) AS days_to_refund",
    )


def match_transfers(cash: DataFrame, max_days: int = 3) -> DataFrame:
    """Pair opposite amounts in two of a household's accounts that are mutual best matches.

    Candidates are ranked by distance in days, then by account and row ID. Only the first
    row per account, day and amount can be a best match, so rows are deduplicated first.
    This limits the window to a few rows per day for each amount.
    """
    deduped = (
        cash.filter(
            f"source_account != '{AGGREGATOR}' AND tx_date IS NOT NULL AND tx_amount != 0"
        )
        .groupBy("household_id", "tx_amount", "tx_date", "source_account")
        .agg(F.expr("min(row_id) AS row_id"))
        .selectExpr("*", "abs(tx_amount) AS amount", "unix_date(tx_date) AS day")
    )
    window = Window.partitionBy("household_id", "amount").orderBy("day")
    neighbours = F.expr("collect_list(struct(tx_amount, source_account, row_id, day))")
    best_match = """array_min(transform(neighbours, other -> if(
        other.tx_amount != tx_amount AND other.source_account != source_account,
        struct(abs(other.day - day) AS distance, other.source_account AS source_account,
               other.row_id AS row_id, other.day AS day),
        NULL)))"""
    return (
        deduped.withColumn(
            "neighbours", neighbours.over(window.rangeBetween(-max_days, max_days))
        )
        .filter("size(neighbours) > 1")
        .selectExpr("*", f"{best_match} AS choice", "tx_amount < 0 AS is_out")
        .filter("choice IS NOT NULL")
        .groupBy(
            F.expr("if(is_out, source_account, choice.source_account) AS out_account"),
            F.expr("if(is_out, row_id, choice.row_id) AS out_row_id"),
            "household_id",
            F.expr("date_from_unix_date(if(is_out, day, choice.day)) AS out_date"),
            F.expr("if(is_out, choice.source_account, source_account) AS in_account"),
            F.expr("if(is_out, choice.row_id, row_id) AS in_row_id"),
            F.expr("date_from_unix_date(if(is_out, choice.day, day)) AS in_date"),
            "amount",
        )
        .agg(F.expr("count(*) AS n_sides"))
        .filter("n_sides = 2")
        .drop("n_sides")
    )


def find_double_charges(card_cash: DataFrame, max_days: int = 3) -> DataFrame:
    """Return repeat charges with the same card, merchant and amount within ``max_days``."""
    partition_keys = ["household_id", "source_account", "merchant_name", "tx_amount"]
    charges = (
        filter_outflows(card_cash, "tx_date", "tx_merchant")
        .withColumn("merchant_name", clean_text("tx_merchant"))
        .select("row_id", *partition_keys, "tx_date")
    )
    aggregates = {"previous": max_before("struct(tx_date, row_id)")}
    return (
        with_running_aggregates(
            charges, partition_keys, ["tx_date", "row_id"], aggregates
        )
        .selectExpr(
            *charges.columns,
            "previous.row_id AS previous_row_id",
            "datediff(tx_date, previous.tx_date) AS days_apart",
        )
        .filter(f"days_apart <= {max_days}")
    )
