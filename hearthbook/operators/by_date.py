"""Joins on equal keys within a date range, without enumerating candidate pairs.

Both sides are first aggregated to one row per join key and day. The work per key is then
bounded by the number of days, regardless of how many rows share the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.ordered import with_running_aggregates, sum_before
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.scratch import materialize


def join_nearest_by_date(
    rows: DataFrame, candidates: DataFrame, join_keys: Sequence[str], days: int
) -> DataFrame:
    """As-of join each row to the nearest candidate with equal keys and ``tx_date`` within ``days``.

    Positive ``days`` searches forward and negative backward; both include the same day. Ties
    within a day go to the candidate with the smallest ``match`` value. Adds
    ``n_candidates``, ``match`` and ``match_date``, which are all null for unmatched rows.
    """
    daily_keys = [*join_keys, "tx_date"]
    combined = rows.select(*daily_keys).unionByName(
        candidates.select(*daily_keys, "match"), allowMissingColumns=True
    )
    daily = (
        combined.dropna(subset=daily_keys)
        .groupBy(*daily_keys)
        .agg(
            F.expr("count(match) AS n"),
            F.expr("min(match) AS match"),
            F.expr("bool_or(match IS NULL) AS is_asked"),
            F.expr(f"{'-' if days < 0 else ''}unix_date(tx_date) AS day"),
        )
    )
    window = Window.partitionBy(*join_keys).orderBy("day").rangeBetween(0, abs(days))
    nearest = F.expr(
        "min(nvl2(match, struct(day, match, tx_date AS match_date), NULL))"
    )
    matches = (
        daily.withColumns(
            {"n_candidates": F.sum("n").over(window), "best": nearest.over(window)}
        )
        .filter("is_asked AND n_candidates > 0")
        .select(*daily_keys, "n_candidates", "best.match", "best.match_date")
    )
    return lookup_join(rows, matches, daily_keys)


def assign_by_date(
    claims: DataFrame, offers: DataFrame, join_keys: Sequence[str], days: int
) -> DataFrame:
    """Match claims one-to-one to offers with equal keys, dated 0 to ``days`` days later.

    Rows are identified by the ``claim`` and ``offer`` columns. Matching is FIFO: the oldest
    claim gets the oldest available offer, which maximizes the number of matches.
    Returns the join keys, ``claim``, ``offer`` and ``offer_date``.
    """
    daily_keys = [*join_keys, "tx_date"]
    combined = claims.selectExpr(*daily_keys, "claim", "true AS is_claim").unionByName(
        offers.selectExpr(*daily_keys, "offer", "false AS is_claim"),
        allowMissingColumns=True,
    )
    combined = materialize(combined.dropna(subset=daily_keys))
    ranked = with_running_aggregates(
        combined,
        [*daily_keys, "is_claim"],
        ["claim", "offer"],
        {"rank": sum_before("1")},
    )
    return (
        lookup_join(
            ranked,
            _compute_offer_ranges(combined, join_keys, days),
            daily_keys,
            "inner",
        )
        .selectExpr("*", "if(is_claim, first_free, reach_from) + rank AS place")
        .filter("place < reach_to")
        .groupBy(*join_keys, "place")
        .agg(
            F.expr("max(claim) AS claim"),
            F.expr("max(offer) AS offer"),
            F.expr("max(tx_date) AS offer_date"),
        )
        .filter("claim IS NOT NULL")
        .drop("place")
    )


def _compute_offer_ranges(
    combined: DataFrame, join_keys: Sequence[str], days: int
) -> DataFrame:
    """Compute, per key and day, the index range in the key's offer queue that claims can match.

    The range is ``[reach_from, reach_to)``. Offers from ``first_free`` onward have not
    been assigned to claims from earlier days.
    """

    def count_offers_through(day_offset: int) -> Column:
        window = Window.partitionBy(*join_keys).orderBy("day")
        running_total = F.sum("n_offers").over(
            window.rangeBetween(Window.unboundedPreceding, day_offset)
        )
        return F.coalesce(running_total, F.lit(0))

    daily_stats_expr = (
        "sort_array(collect_list(struct(tx_date, n_claims, reach_from, reach_to)))"
    )
    queue_offsets_expr = """aggregate(calendar, array(0L), (taken, day) -> array_append(taken,
        least(greatest(element_at(taken, -1), day.reach_from) + day.n_claims, day.reach_to)))"""
    return (
        combined.groupBy(*join_keys, "tx_date")
        .agg(
            F.expr("count(claim) AS n_claims"),
            F.expr("count(offer) AS n_offers"),
            F.expr("unix_date(tx_date) AS day"),
        )
        .withColumns(
            {
                "reach_from": count_offers_through(-1),
                "reach_to": count_offers_through(days),
            }
        )
        .groupBy(*join_keys)
        .agg(F.expr(f"{daily_stats_expr} AS calendar"))
        .selectExpr(
            *join_keys,
            f"inline(arrays_zip(calendar, {queue_offsets_expr})) AS (day, taken)",
        )
        .selectExpr(
            *join_keys, "day.*", "greatest(taken, day.reach_from) AS first_free"
        )
    )
