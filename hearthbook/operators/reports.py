"""Spending and balance reports.

Reports aggregate first, so windows over days, months or years have a bounded number
of rows per partition. Any other ordering uses ``with_running_aggregates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import local_date, month_number
from hearthbook.functions.money import (
    MONEY,
    MONEY_TOTAL,
    negative_total,
    positive_total,
    share,
)
from hearthbook.operators.accounts import filter_live_rows
from hearthbook.operators.ledger import filter_outflows
from hearthbook.operators.matching import find_aggregator_duplicates, match_transfers
from hearthbook.operators.ordered import group_sum, with_running_aggregates, sum_before
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.layouts import (
    AGGREGATOR,
    DEPOSIT_ACCOUNTS,
    HOME_LOAN,
    MAIN_CARD,
)
from hearthbook.sources.scratch import materialize

DISPLAY_CATEGORY = "coalesce(nullif(tx_category, ''), 'Uncategorized') AS category"


def build_register(cash_transactions: DataFrame) -> DataFrame:
    """Number each household's transactions in timestamp order and add a running total."""
    order_by = ["tx_date", "source_account", "row_id"]
    register = with_running_aggregates(
        cash_transactions.select("household_id", *order_by, "tx_merchant", "tx_amount"),
        ["household_id"],
        order_by,
        {"n_before": sum_before("1"), "total_before": sum_before("tx_amount")},
    )
    return register.withColumn("tx_date", local_date("tx_date")).selectExpr(
        "household_id",
        "n_before + 1 AS line_no",
        "source_account",
        "row_id",
        "tx_date",
        "tx_merchant",
        "tx_amount",
        f"CAST(total_before + coalesce(tx_amount, 0) AS {MONEY_TOTAL}) AS running_total",
    )


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute monthly income, spend and savings, excluding internal transfers and aggregator duplicates."""
    transactions = materialize(
        transactions.dropna(subset=["tx_date", "tx_amount"]).drop("account")
    )
    # Cancel out excluded rows by unioning them with weight -1, avoiding two joins on the ledger.
    columns = ["household_id", "tx_date", "tx_amount"]
    weighted = transactions.selectExpr(*columns, "1 AS weight")
    duplicates = find_aggregator_duplicates(transactions).selectExpr(*columns, "-1")
    transfers = match_transfers(transactions).selectExpr(
        "household_id", "stack(2, out_date, -amount, in_date, amount)", "-1"
    )
    monthly_totals = (
        weighted.union(duplicates)
        .union(transfers)
        .groupBy("household_id", F.expr("trunc(tx_date, 'month') AS month_start"))
        .agg(
            F.expr("sum(weight) AS n_rows"),
            F.expr(
                f"CAST(sum(weight * greatest(tx_amount, 0)) AS {MONEY_TOTAL}) AS income"
            ),
            F.expr(
                f"CAST(sum(weight * greatest(-tx_amount, 0)) AS {MONEY_TOTAL}) AS spend"
            ),
        )
        .filter("n_rows > 0")
    )
    month_window = Window.partitionBy("household_id").orderBy("month_start")
    return monthly_totals.withColumns(
        {
            "savings_rate": share("income - spend", "income"),
            "saved_to_date": F.expr("sum(income - spend)")
            .over(month_window)
            .cast(MONEY_TOTAL),
        }
    )


def category_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up spend by household, year and category, with subtotals and a grand total."""
    outflows = filter_outflows(transactions, "tx_date").selectExpr(
        "*", "year(tx_date) AS tx_year", DISPLAY_CATEGORY
    )
    rollup_cols = ["household_id", "tx_year", "category"]
    level_expr = "decode(grouping_id(), 0, 'category', 1, 'year', 3, 'household', 'all') AS level"
    return (
        _spend_by(outflows, *rollup_cols, "tx_merchant")
        .rollup(*rollup_cols)
        .agg(
            F.expr(level_expr),
            *_reaggregate_exprs(),
            F.expr("count(DISTINCT tx_merchant) AS n_merchants"),
        )
        .select("level", *rollup_cols, "n_rows", "spend", "n_merchants")
    )


def top_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each household's top merchants by yearly spend, with their prior-year spend."""
    year_keys = ["household_id", "tx_year"]
    outflows = filter_outflows(transactions, "tx_date", "tx_merchant").selectExpr(
        "*", "year(tx_date) AS tx_year"
    )
    year_window = Window.partitionBy("household_id", "tx_merchant").orderBy("tx_year")
    # Spark applies the rank limit before the shuffle, so few rows per task reach the window.
    rank_window = Window.partitionBy(*year_keys).orderBy(F.desc("spend"), "tx_merchant")
    top_ranked = (
        _spend_by(outflows, *year_keys, "tx_merchant")
        .withColumn(
            "previous_spend", F.max("spend").over(year_window.rangeBetween(-1, -1))
        )
        .withColumn("spend_rank", F.row_number().over(rank_window))
        .filter(f"spend_rank <= {top_n}")
    )
    yearly_totals = outflows.groupBy(*year_keys).agg(F.expr("sum(spend) AS year_spend"))
    return top_ranked.join(yearly_totals, year_keys).select(
        *year_keys,
        "spend_rank",
        "tx_merchant",
        "n_rows",
        "spend",
        share("spend", "year_spend").alias("spend_share"),
        "previous_spend",
    )


def rolling_spend(transactions: DataFrame) -> DataFrame:
    """Compute each household's daily spend with trailing 7-day and 30-day totals."""

    def trailing_sum(days: int) -> Column:
        window = (
            Window.partitionBy("household_id").orderBy("day").rangeBetween(1 - days, 0)
        )
        return F.sum("day_spend").over(window).cast(MONEY_TOTAL)

    return (
        _spend_by(filter_outflows(transactions, "tx_date"), "household_id", "tx_date")
        .selectExpr(
            "* EXCEPT (spend)", "spend AS day_spend", "unix_date(tx_date) AS day"
        )
        .withColumns({"spend_7d": trailing_sum(7), "spend_30d": trailing_sum(30)})
        .drop("day")
    )


def spend_by_place(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate spend by merchant country, region and city, using ``''`` for unknown values."""
    location_cols = ["country", "region", "city"]
    locations = merchants.selectExpr("merchant_id AS tx_merchant", *location_cols)
    return (
        _spend_by(filter_outflows(transactions), "tx_merchant", "household_id")
        .join(locations, "tx_merchant", "left")
        .fillna("", location_cols)
        .groupBy(*location_cols)
        .agg(
            *_reaggregate_exprs(),
            F.expr("count(DISTINCT household_id) AS n_households"),
            F.expr("count(DISTINCT tx_merchant) AS n_merchants"),
        )
    )


def recurring_charges(transactions: DataFrame) -> DataFrame:
    """Detect monthly bills: four or more charge dates, with at least 75% of gaps being 26-35 days."""
    bill_keys = ["household_id", "tx_merchant"]
    direct_charges = filter_outflows(transactions, "tx_date", "tx_merchant").filter(
        f"source_account != '{AGGREGATOR}'"
    )
    date_window = Window.partitionBy(*bill_keys).orderBy("tx_date")
    return (
        _spend_by(direct_charges, *bill_keys, "tx_date")
        .withColumns(
            {
                "gap": F.datediff("tx_date", F.lag("tx_date").over(date_window)),
                "previous_spend": F.lag("spend").over(date_window),
            }
        )
        .groupBy(*bill_keys)
        .agg(
            F.expr("count(*) AS n_charges"),
            F.expr("min(tx_date) AS first_date"),
            F.expr("max(tx_date) AS last_date"),
            F.expr("max_by(spend, tx_date) AS last_amount"),
            F.expr("count_if(spend != previous_spend) AS n_price_changes"),
            F.expr("add_months(max(tx_date), 1) AS next_due"),
            F.expr("count_if(gap BETWEEN 26 AND 35) AS n_monthly_gaps"),
        )
        .filter("n_charges >= 4 AND 4 * n_monthly_gaps >= 3 * (n_charges - 1)")
        .drop("n_monthly_gaps")
    )


def unusual_charges(transactions: DataFrame, min_charges: int = 10) -> DataFrame:
    """Find outlier charges using each merchant's median and median absolute deviation (MAD).

    An outlier exceeds both three times the median and the median plus ten MADs.
    Medians are exact, computed from each merchant's counts per distinct amount.
    """
    charges = filter_outflows(transactions, "tx_merchant")
    amount_counts = materialize(
        charges.groupBy("tx_merchant", "spend").agg(F.expr("count(*) AS n"))
    )
    medians = _weighted_median_rows(amount_counts, "spend").filter(
        f"n_all >= {min_charges}"
    )
    medians = medians.selectExpr("tx_merchant", "spend AS median_spend")
    deviations = materialize(
        lookup_join(amount_counts, medians, ["tx_merchant"], "inner").selectExpr(
            "*", f"CAST(abs(spend - median_spend) AS {MONEY}) AS deviation"
        )
    )
    merchant_stats = _weighted_median_rows(deviations, "deviation", "spend").selectExpr(
        "tx_merchant", "median_spend", "deviation AS median_deviation"
    )
    output_cols = [
        "source_account",
        "row_id",
        "household_id",
        "tx_date",
        "tx_merchant",
        "spend",
    ]
    return (
        lookup_join(charges, merchant_stats, ["tx_merchant"], "inner")
        .filter(
            "spend > 3 * median_spend AND spend > median_spend + 10 * median_deviation"
        )
        .select(*output_cols, "median_spend", "median_deviation")
    )


def unlabelled_spend_ranking(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Rank merchants without a manual category by spend and add their cumulative share."""
    labelled = merchants.filter("category IS NOT NULL").selectExpr(
        "merchant_id AS tx_merchant"
    )
    totals = _spend_by(filter_outflows(transactions, "tx_merchant"), "tx_merchant")
    ranked = with_running_aggregates(
        totals.join(labelled, "tx_merchant", "anti"),
        [],
        [F.desc("spend"), "tx_merchant"],
        {
            "n_above": sum_before("1"),
            "above": sum_before("spend"),
            "total": group_sum("spend"),
        },
    )
    return ranked.select(
        *totals.columns,
        F.expr("n_above + 1 AS spend_rank"),
        share("above + spend", "total").alias("cumulative_share"),
    )


def month_end_balances(bank_rows: DataFrame) -> DataFrame:
    """Compute month-end balances and net worth per household, forward-filling inactive months."""
    accounts = [*DEPOSIT_ACCOUNTS, HOME_LOAN]
    closing_template = (
        "max(struct(tx_date, row_id, balance)) FILTER (WHERE account = '{0}') AS {0}"
    )
    closing_balances = (
        filter_live_rows(bank_rows, *accounts)
        .dropna(subset=["tx_date", "balance"])
        .groupBy(
            "household_id", F.trunc(local_date("tx_date"), "month").alias("month_start")
        )
        .agg(*(F.expr(closing_template.format(account)) for account in accounts))
    )
    month_window = Window.partitionBy("household_id").orderBy("month_start")
    month_index = month_number("month_start")
    forward_filled = closing_balances.select(
        "household_id",
        "month_start",
        (F.lead(month_index).over(month_window) - month_index - 1).alias("n_quiet"),
        *(
            F.expr(f"last({name}.balance, true)").over(month_window).alias(name)
            for name in accounts
        ),
    )
    assets_expr = " + ".join(f"coalesce({account}, 0)" for account in DEPOSIT_ACCOUNTS)
    return forward_filled.selectExpr(
        "*", "explode(sequence(0, nvl(n_quiet, 0))) AS later"
    ).selectExpr(
        "household_id",
        "add_months(month_start, later) AS month_start",
        *accounts,
        f"CAST({assets_expr} - coalesce({HOME_LOAN}, 0) AS {MONEY_TOTAL}) AS net_worth",
    )


def card_member_spend(card_rows: DataFrame) -> DataFrame:
    """Sum the main card's monthly charges and credits per member, ranked within each household."""
    month_keys = ["household_id", "month_start"]
    member_totals = materialize(
        filter_live_rows(card_rows, MAIN_CARD)
        .dropna(subset=["tx_date", "amount"])
        .groupBy(
            "household_id",
            F.expr("coalesce(card_member, '') AS card_member"),
            F.trunc(local_date("tx_date"), "month").alias("month_start"),
        )
        .agg(
            F.expr("count_if(amount > 0) AS n_charges"),
            positive_total("amount").alias("charges"),
            negative_total("amount").alias("credits"),
        )
    )
    charge_ranks = with_running_aggregates(
        member_totals.groupBy(*month_keys, "charges").count(),
        month_keys,
        [F.desc("charges")],
        {"n_above": sum_before("count"), "month_charges": group_sum("count * charges")},
    )
    return lookup_join(
        member_totals, charge_ranks, [*month_keys, "charges"], "inner"
    ).select(
        *member_totals.columns,
        share("charges", "month_charges").alias("charge_share"),
        F.expr("CAST(n_above + 1 AS int) AS member_rank"),
    )


def counterparty_totals(payments: DataFrame) -> DataFrame:
    """Sum the amounts each household paid to and received from each counterparty."""
    latest_expr = "max(struct(tx_date, row_id, tx_note))"
    return (
        payments.dropna(subset=["tx_merchant", "tx_amount"])
        .groupBy("household_id", F.expr("tx_merchant AS party"))
        .agg(
            F.expr("count(*) AS n_payments"),
            negative_total("tx_amount").alias("paid"),
            positive_total("tx_amount").alias("received"),
            F.expr("sum(tx_amount) AS net"),
            F.expr(f"{latest_expr}.tx_date AS last_at"),
            F.expr(f"{latest_expr}.tx_note AS last_note"),
        )
    )


def _spend_by(charges: DataFrame, *keys: str) -> DataFrame:
    return charges.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(spend) AS spend")
    )


def _reaggregate_exprs() -> list[Column]:
    return [
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"CAST(sum(spend) AS {MONEY_TOTAL}) AS spend"),
    ]


def _weighted_median_rows(amount_counts: DataFrame, *order_by: str) -> DataFrame:
    """Return each merchant's lower median row, weighting rows by ``n``."""
    count_aggs = {"n_before": sum_before("n"), "n_all": group_sum("n")}
    return with_running_aggregates(
        amount_counts, ["tx_merchant"], order_by, count_aggs
    ).filter("(n_all + 1) DIV 2 BETWEEN n_before + 1 AND n_before + n")
