"""Reconcile card charges with marketplace orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import local_date
from hearthbook.functions.money import MONEY_TOTAL
from hearthbook.operators.accounts import filter_live_rows
from hearthbook.operators.by_date import assign_by_date, join_nearest_by_date
from hearthbook.operators.ledger import (
    MATCH_KEY,
    charges_with_match_key,
    items_with_match_key,
)
from hearthbook.operators.ordered import group_sum, with_running_aggregates, sum_before
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.layouts import MARKETPLACE
from hearthbook.sources.scratch import materialize

_ORDER_KEY = ["household_id", "order_ref"]
_AMOUNT_KEY = ["household_id", "amount"]
_PAYMENT_COLUMNS = ["row_id", "billing", "offer", "offer_date", "amount", "n_items"]


def pair_items_with_charges(cards: DataFrame, orders: DataFrame) -> DataFrame:
    """Match order items one-to-one to main-card rows by day and amount, keeping unmatched items.

    Within each household, day and amount, the nth item is paired with the nth card row.
    """
    items = items_with_match_key(orders).selectExpr(
        *MATCH_KEY, "tx_date", "row_id", "true AS is_item", "product_name"
    )
    charges = charges_with_match_key(cards).selectExpr(
        *MATCH_KEY, "tx_date", "row_id", "false AS is_item"
    )
    combined = items.unionByName(
        charges.dropna(subset=MATCH_KEY), allowMissingColumns=True
    )
    ranked = with_running_aggregates(
        combined,
        [*MATCH_KEY, "is_item"],
        ["tx_date", "row_id"],
        {"rank": sum_before("1")},
    )
    return (
        ranked.groupBy(*MATCH_KEY, "rank")
        .agg(
            F.expr("max(row_id) FILTER (WHERE is_item) AS order_row_id"),
            F.expr("max(product_name) AS product_name"),
            F.expr("max(row_id) FILTER (WHERE NOT is_item) AS card_row_id"),
        )
        .filter("order_row_id IS NOT NULL")
        .select("order_row_id", *MATCH_KEY, "product_name", "card_row_id")
    )


def match_order_totals(
    card_cash: DataFrame, orders: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match each order to the earliest charge for its total within the next ``max_days``."""
    totals = (
        _prepare_items(orders)
        .filter("order_ref IS NOT NULL")
        .groupBy(*_ORDER_KEY)
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("sum(total_owed) AS amount"),
            F.expr("min(tx_date) AS tx_date"),
        )
    )
    charges = _prepare_charges(card_cash).withColumnRenamed("row_id", "match")
    return join_nearest_by_date(totals, charges, _AMOUNT_KEY, max_days).selectExpr(
        *_ORDER_KEY,
        "n_items",
        "amount AS order_total",
        "tx_date AS order_date",
        "coalesce(n_candidates, 0) AS n_candidates",
        "match AS charge_row_id",
        "match_date AS charge_date",
    )


def match_split_shipments(
    card_cash: DataFrame, orders: DataFrame, marketplace: str, max_days: int = 3
) -> DataFrame:
    """Assign groups of an order's items to the card charges that paid for them.

    An order is billed ``whole``, in two ``instalments`` (its items split at any
    position), by ``shipping_day`` or ``per_item``. Each order uses the billing plan
    whose candidate charges cover the most items, with ties going to the fewest
    charges. Its groups are then matched one-to-one to charges for exactly their
    total, 0 to ``max_days`` days after the order, so no charge is used twice.
    The order's unmatched items are retried as a single ``leftovers`` group.

    Charges whose merchant name contains ``marketplace`` (case-insensitive) are matched
    first. Other merchants' charges are considered only for the remaining items.

    Returns one row per live item. The columns from ``billing`` onward are null for
    unmatched items, including those without an order, a date or a positive price.
    """
    items = materialize(_prepare_items(orders))
    is_marketplace = (
        F.lower("tx_merchant").contains(marketplace.lower()).eqNullSafe(True)
    )
    unmatched = items.filter(
        "order_ref IS NOT NULL AND tx_date IS NOT NULL AND total_owed > 0"
    )
    match_dfs = []
    for cash in (card_cash.filter(is_marketplace), card_cash.filter(~is_marketplace)):
        matched = materialize(
            _match_by_billing_plan(unmatched, _prepare_charges(cash), max_days)
        )
        unmatched = materialize(unmatched.join(matched, "row_id", "anti"))
        unused = _prepare_charges(cash).join(
            matched.selectExpr("offer AS row_id"), "row_id", "anti"
        )
        fallback_matches = materialize(
            _match_remaining_items(unmatched, unused, max_days)
        )
        unmatched = unmatched.join(fallback_matches, "row_id", "anti")
        match_dfs += [matched, fallback_matches]
    all_matches = reduce(lambda acc, df: acc.unionByName(df), match_dfs)
    return items.join(all_matches, "row_id", "left").selectExpr(
        "row_id AS order_row_id",
        *_ORDER_KEY,
        "product_name",
        "total_owed AS item_amount",
        "billing",
        "offer AS charge_row_id",
        "offer_date AS charge_date",
        "amount AS charge_amount",
        "n_items AS n_items_in_charge",
    )


def _match_by_billing_plan(
    unmatched: DataFrame, charges: DataFrame, max_days: int
) -> DataFrame:
    """Return the items matched to a charge under their order's best billing plan."""
    aggregates = {
        "n_before": sum_before("1"),
        "owed_before": sum_before("total_owed"),
        "n_in_order": group_sum("1"),
        "order_total": group_sum("total_owed"),
    }
    items = materialize(
        with_running_aggregates(unmatched, _ORDER_KEY, ["row_id"], aggregates)
    )
    groups = _select_best_billing_plan(
        _build_candidate_groups(items), charges, max_days
    )
    matched = _assign_charges(
        groups, charges, max_days, "order_ref, billing, cut, part, n_items"
    )
    plans = matched.select(*_ORDER_KEY, "billing", "cut").distinct()
    part_expr = """CASE billing
        WHEN 'whole' THEN 0
        WHEN 'instalments' THEN if(n_before < cut, 0, 1)
        WHEN 'shipping_day' THEN ship_day
        WHEN 'per_item' THEN n_before END AS part"""
    items_with_part = lookup_join(items, plans, _ORDER_KEY).selectExpr(
        *items.columns, part_expr
    )
    return items_with_part.join(matched, [*_ORDER_KEY, "part"]).select(
        *_PAYMENT_COLUMNS
    )


def _match_remaining_items(
    unmatched: DataFrame, charges: DataFrame, max_days: int
) -> DataFrame:
    """Match each order's remaining items to a single charge for their combined total."""
    groups = unmatched.groupBy(*_ORDER_KEY).agg(
        F.expr("'leftovers' AS billing"),
        F.expr("count(*) AS n_items"),
        F.expr(f"CAST(sum(total_owed) AS {MONEY_TOTAL}) AS amount"),
        F.expr("min(tx_date) AS tx_date"),
    )
    matched = _assign_charges(groups, charges, max_days, "order_ref, billing, n_items")
    return lookup_join(unmatched, matched, _ORDER_KEY, "inner").select(
        *_PAYMENT_COLUMNS
    )


def _assign_charges(
    groups: DataFrame, charges: DataFrame, max_days: int, id_columns: str
) -> DataFrame:
    """Return the ``id_columns`` of each matched group with its unique charge as ``offer``."""
    keyed_groups = groups.selectExpr("*", f"struct({id_columns}) AS claim")
    eligible = lookup_join(
        charges, groups.select(*_AMOUNT_KEY).distinct(), _AMOUNT_KEY, "semi"
    )
    candidates = eligible.withColumnRenamed("row_id", "offer")
    return materialize(
        assign_by_date(keyed_groups, candidates, _AMOUNT_KEY, max_days)
        .select("*", "claim.*")
        .drop("claim")
    )


def _build_candidate_groups(items: DataFrame) -> DataFrame:
    """Build the item groups for every billing plan of each order, at most four per item."""

    def group_expr(
        billing: str, part: str, n_items: str, amount: str, split_at: str = "0L"
    ) -> str:
        return f"""struct('{billing}' AS billing, {split_at} AS cut, {part} AS part,
            {n_items} AS n_items, CAST({amount} AS {MONEY_TOTAL}) AS amount)"""

    whole_order = group_expr("whole", "0L", "n_in_order", "order_total")
    per_item = group_expr("per_item", "n_before", "1L", "total_owed")
    head = group_expr(
        "instalments", "0L", "n_before", "owed_before", split_at="n_before"
    )
    tail = group_expr(
        "instalments",
        "1L",
        "n_in_order - n_before",
        "order_total - owed_before",
        split_at="n_before",
    )
    shipment = group_expr("shipping_day", "ship_day", "count(*)", "sum(total_owed)")
    by_position = items.selectExpr(
        *_ORDER_KEY,
        f"""inline(CASE WHEN n_in_order = 1 THEN array({whole_order})
                        WHEN n_before = 0 THEN array({whole_order}, {per_item})
                        WHEN n_in_order = 2 THEN array({per_item})
                        ELSE array({per_item}, {head}, {tail}) END)""",
    )
    by_day = (
        items.filter("n_in_order > 2")
        .groupBy(*_ORDER_KEY, "ship_day")
        .agg(F.expr(f"{shipment} AS shipped"))
        .select(*_ORDER_KEY, "shipped.*")
    )
    order_dates = items.groupBy(*_ORDER_KEY).agg(F.expr("min(tx_date) AS tx_date"))
    return lookup_join(
        by_position.unionByName(by_day), order_dates, _ORDER_KEY, "inner"
    )


def _select_best_billing_plan(
    groups: DataFrame, charges: DataFrame, max_days: int
) -> DataFrame:
    """Return the groups in each order's best billing plan that have a candidate charge."""
    candidates = charges.withColumnRenamed("row_id", "match")
    eligible_groups = materialize(
        join_nearest_by_date(groups, candidates, _AMOUNT_KEY, max_days)
        .filter("n_candidates > 0")
        .select(*groups.columns, "n_candidates")
    )
    plan_key = [*_ORDER_KEY, "billing", "cut"]
    best_plans = (
        # Groups with the same total each need a distinct charge.
        eligible_groups.groupBy(*plan_key, "amount")
        .agg(
            F.expr("least(count(*), max(n_candidates)) AS n"),
            F.expr("avg(n_items) AS n_items"),
        )
        .groupBy(*plan_key)
        .agg(F.expr("sum(n * n_items) AS explained"), F.expr("sum(n) AS n_charges"))
        .groupBy(*_ORDER_KEY)
        .agg(
            F.expr(
                "min(struct(-explained, n_charges, billing != 'whole', cut, billing)) AS best"
            )
        )
        .select(*_ORDER_KEY, "best.billing", "best.cut")
    )
    return materialize(lookup_join(eligible_groups, best_plans, plan_key, "semi"))


def _prepare_items(orders: DataFrame) -> DataFrame:
    ship_day = F.coalesce(F.unix_date(local_date("ship_date")), F.lit(0)).cast("bigint")
    return (
        filter_live_rows(orders, MARKETPLACE)
        .withColumns({"tx_date": local_date("tx_date"), "ship_day": ship_day})
        .select(
            *_ORDER_KEY, "row_id", "product_name", "total_owed", "tx_date", "ship_day"
        )
    )


def _prepare_charges(card_cash: DataFrame) -> DataFrame:
    amount = f"CAST(-tx_amount AS {MONEY_TOTAL}) AS amount"
    return card_cash.selectExpr("household_id", amount, "tx_date", "row_id")
