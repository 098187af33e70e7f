"""Forecasts of monthly spend for every account of every household."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import month_number
from hearthbook.functions.money import MONEY_TOTAL
from hearthbook.operators.ledger import filter_outflows

_SERIES_KEY = ["household_id", "source_account"]


def forecast_spend(
    cash: DataFrame, first_month: date, n_months: int = 3, half_life: float = 12.0
) -> DataFrame:
    """Return forecast and actual spend for ``n_months`` starting at ``first_month``.

    The forecast is the weighted median of the series' earlier months, including those
    with no spend, with weights that halve every ``half_life`` months. The median minimises
    absolute error and is robust to one-off purchases and missing statements.
    """
    start = F.lit(first_month.replace(day=1))
    series = (
        filter_outflows(cash, "tx_date")
        .groupBy(
            *_SERIES_KEY, (month_number("tx_date") - month_number(start)).alias("month")
        )
        .agg(F.expr("sum(spend) AS spend"))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, spend))) AS by_month"),
            F.expr("min(month) AS first_seen"),
        )
        .filter("first_seen < 0")
    )
    history = f"""sort_array(transform(sequence(first_seen, -1), month -> struct(
        double(coalesce(by_month[month], 0)) AS spend, pow(2, month / {half_life}D) AS weight)))"""
    half_weight = "aggregate(history, 0D, (total, past) -> total + past.weight) / 2"
    median = f"""aggregate(history, struct({half_weight} AS to_go, 0D AS spend), (so_far, past) ->
        if(so_far.to_go > 0, struct(so_far.to_go - past.weight AS to_go, past.spend AS spend),
           so_far)).spend"""
    return (
        series.selectExpr("*", f"{history} AS history")
        .selectExpr("*", f"{median} AS forecast_spend")
        .selectExpr("*", f"explode(sequence(0, {n_months - 1})) AS month")
        .select(
            *_SERIES_KEY,
            F.add_months(start, "month").alias("month_start"),
            F.expr(
                f"CAST(coalesce(by_month[month], 0) AS {MONEY_TOTAL}) AS actual_spend"
            ),
            "forecast_spend",
        )
    )
