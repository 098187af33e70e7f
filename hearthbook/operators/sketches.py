"""Sketch-based approximations of aggregates that need a large shuffle to compute exactly.

Large sketches are merged in two stages, so no single task receives a sketch from every task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import MONEY
from hearthbook.operators.ledger import filter_outflows
from hearthbook.operators.reports import DISPLAY_CATEGORY

# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_UNITS_PER_DOLLAR = 10_000
_MERGE_GROUP = "spark_partition_id() DIV 512 AS merge_group"


def build_monthly_reach_sketches(transactions: DataFrame) -> DataFrame:
    """Count purchases and build a HyperLogLog sketch of households per merchant and month."""
    return (
        filter_outflows(transactions, "tx_date", "tx_merchant")
        .groupBy("tx_merchant", F.expr("trunc(tx_date, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("hll_sketch_agg(household_id) AS households"),
        )
    )


def reach_by_year(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each merchant's reach per year and for ``all`` years."""
    period_expr = "explode(array(CAST(year(month_start) AS string), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", period_expr)
        .groupBy("tx_merchant", "period")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(households)) AS approx_households"
            ),
        )
    )


def estimate_spend_quantiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate spend quantiles per category. Results are observed amounts, not interpolated."""
    scaled_spend = f"CAST(spend * {_UNITS_PER_DOLLAR} AS bigint)"
    quantile_exprs = (
        f"""CAST(CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS decimal(18))
            / {_UNITS_PER_DOLLAR} AS {MONEY}) AS p{percentile}"""
        for percentile in percentiles
    )
    return (
        filter_outflows(transactions)
        .selectExpr(DISPLAY_CATEGORY, _MERGE_GROUP, "spend")
        .groupBy("category", "merge_group")
        .agg(
            F.expr(
                f"kll_sketch_agg_bigint({scaled_spend}, {_QUANTILE_SKETCH_SIZE}) AS sketch"
            )
        )
        .groupBy("category")
        .agg(F.expr(f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"))
        .selectExpr(
            "category", "kll_sketch_get_n_bigint(sketch) AS n_rows", *quantile_exprs
        )
    )


def find_frequent_merchants(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all merchants with at least ``min_share`` of the rows, and none below half of that.

    Each task builds a fixed-size frequent-items sketch with a frequency error below
    a quarter of ``min_share``. Only the sketches are merged.
    """
    top_k = math.ceil(2 / min_share)
    n_tracked = math.ceil(12 / min_share)
    sketch_expr = f"approx_top_k_accumulate(tx_merchant, {n_tracked})"
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {top_k})"
    )
    return (
        transactions.filter("tx_merchant IS NOT NULL")
        .selectExpr("tx_merchant", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(F.expr(f"{sketch_expr} AS sketch"), F.expr("count(*) AS n"))
        .groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k_expr} AS top"), F.expr("sum(n) AS n"))
        .selectExpr("inline(top) AS (tx_merchant, approx_rows)", "n")
        .filter(f"approx_rows >= {0.75 * min_share}D * n")
        .drop("n")
    )
