"""The ledger: a unified, categorised view of the transactions of all accounts.

The merchant table grows with the data, so its join has no broadcast hint.
Spark broadcasts it while it is small and otherwise splits skewed merchant partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import local_date, utc_day
from hearthbook.operators.accounts import (
    ROW_ID,
    AccountRows,
    filter_live_rows,
    to_transactions,
)
from hearthbook.operators.skew import lookup_join, skew_join
from hearthbook.sources.layouts import (
    CASH_ACCOUNTS,
    LEDGER_ACCOUNTS,
    MAIN_CARD,
    MARKETPLACE,
    MARKETPLACE_CATEGORY,
)
from hearthbook.sources.tables import CARD_ROWS, ORDER_ROWS

# Join key between main-card rows and order items.
MATCH_KEY = ["household_id", "utc_day", "amount"]

_CARD_CATEGORY = "coalesce(manual_category, tx_category)"
_IS_MARKETPLACE = f"{_CARD_CATEGORY} = '{MARKETPLACE_CATEGORY}'"
_CARD_NOTE = f"coalesce(if({_IS_MARKETPLACE}, product, NULL), tx_note)"
_LEDGER_CATEGORY = "coalesce(manual_category, merchant_categories, tx_category)"


def charges_with_match_key(cards: DataFrame) -> DataFrame:
    """Return the main card's live rows with the ``MATCH_KEY`` columns."""
    return filter_live_rows(cards, MAIN_CARD).withColumn("utc_day", utc_day("tx_date"))


def items_with_match_key(orders: DataFrame) -> DataFrame:
    """Return the live order items with the ``MATCH_KEY`` columns."""
    key_columns = {"utc_day": utc_day("tx_date"), "amount": F.col("total_owed")}
    return filter_live_rows(orders, MARKETPLACE).withColumns(key_columns)


def build_main_card_view(
    cards: DataFrame, orders: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Enrich the main card's transactions with manual categories and matching products.

    A charge appears once for each order item with the same household, UTC day and amount.
    """
    charges = to_transactions({CARD_ROWS: cards}, [MAIN_CARD])
    return (
        _join_merchant_categories(
            _join_order_items(charges, orders, "-tx_amount"), merchants
        )
        .withColumns(
            {"tx_category": F.expr(_CARD_CATEGORY), "tx_note": F.expr(_CARD_NOTE)}
        )
        .select(*charges.columns, "order_row_id")
    )


def reconcile_credits(
    cards: DataFrame, orders: DataFrame, merchants: DataFrame, description: str
) -> DataFrame:
    """Join main-card rows with the given description to the order items they may refund.

    Items match on the same UTC day and the opposite amount.
    """
    filtered_cards = cards.filter(F.col("description") == description)
    rows = to_transactions({CARD_ROWS: filtered_cards}, [MAIN_CARD])
    return _join_merchant_categories(
        _join_order_items(rows, orders, "tx_amount"), merchants
    ).selectExpr(
        "household_id",
        "row_id",
        "short_hash",
        "account",
        "tx_date",
        "tx_merchant",
        "tx_amount",
        f"{_CARD_CATEGORY} AS tx_category",
        "order_row_id",
        "product",
        "utc_day AS card_date",
        "nvl2(order_row_id, utc_day, NULL) AS order_date",
        "tx_amount AS card_amount",
        "nvl2(order_row_id, amount, NULL) AS order_amount",
        f"if({_IS_MARKETPLACE}, concat(tx_note, ' - ', product), tx_note) AS tx_note",
    )


def ledger(
    rows: AccountRows,
    merchants: DataFrame,
    *,
    ids: Sequence[str] = ROW_ID,
    zone: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Combine all accounts except digital orders, with local dates and merchant categories.

    If ``ordered``, rows are sorted by timestamp. Row-level tie-breakers let the
    sort split a high-volume day across tasks.
    """
    entries = _entries(rows, rows[ORDER_ROWS], merchants, ids)
    if ordered:
        entries = entries.orderBy("tx_date", "source_account", *ids, "order_row_id")
    return entries.drop("order_row_id").withColumn(
        "tx_date", local_date("tx_date", zone)
    )


def compute_ledger_changes(
    rows: AccountRows, merchants: DataFrame, is_new: Column
) -> DataFrame:
    """Return the ledger rows inserted or updated by the account rows that satisfy ``is_new``.

    ``merge_action`` is ``inserted`` for a new account row, and ``rematched`` for all
    ledger rows of an existing main-card row that matches a new order item.
    """
    cards, orders = rows[CARD_ROWS], rows[ORDER_ROWS]
    new_keys = items_with_match_key(orders.filter(is_new)).select(*MATCH_KEY).distinct()
    rematched = lookup_join(
        charges_with_match_key(cards.filter(~is_new)), new_keys, MATCH_KEY, "semi"
    )
    changed = {table: df.filter(is_new) for table, df in rows.items()}
    changed[CARD_ROWS] = changed[CARD_ROWS].unionByName(rematched.drop("utc_day"))
    action = F.when(is_new, "inserted").otherwise("rematched")
    labelled = {
        table: df.withColumn("merge_action", action) for table, df in changed.items()
    }
    entries = _entries(labelled, orders, merchants, ["row_id", "merge_action"])
    return entries.drop("order_row_id").withColumn("tx_date", local_date("tx_date"))


def cash_ledger(
    rows: AccountRows, merchants: DataFrame | None = None, *, zone: str | None = None
) -> DataFrame:
    """Build a ledger that is safe to aggregate, with one row per transaction.

    Order items are excluded because they offset their charges. Without ``merchants``,
    the join is skipped and ``tx_category`` is omitted.
    """
    cash = to_transactions(rows, CASH_ACCOUNTS).withColumn(
        "tx_date", local_date("tx_date", zone)
    )
    columns = "source_account row_id household_id account tx_date tx_merchant tx_amount".split()
    if merchants is None:
        return cash.select(*columns)
    category = f"{_LEDGER_CATEGORY} AS tx_category"
    return _join_merchant_categories(cash, merchants).selectExpr(*columns, category)


def filter_outflows(cash: DataFrame, *required_columns: str) -> DataFrame:
    """Return outflows with non-null ``required_columns``, adding a positive ``spend`` column."""
    conditions = [
        "tx_amount < 0",
        *(f"{name} IS NOT NULL" for name in required_columns),
    ]
    return cash.filter(" AND ".join(conditions)).selectExpr("*", "-tx_amount AS spend")


def _entries(
    rows: AccountRows, orders: DataFrame, merchants: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Build unsorted ledger rows with raw timestamps, using one merchant join for all accounts."""
    charges = _join_order_items(
        to_transactions(rows, [MAIN_CARD], ids), orders, "-tx_amount"
    )
    others = to_transactions(
        rows, [name for name in LEDGER_ACCOUNTS if name != MAIN_CARD], ids
    )
    return (
        _join_merchant_categories(
            charges.unionByName(others, allowMissingColumns=True), merchants
        )
        .withColumns(
            {"tx_category": F.expr(_LEDGER_CATEGORY), "tx_note": F.expr(_CARD_NOTE)}
        )
        .select(*others.columns, "order_row_id")
    )


def _join_order_items(
    card_view: DataFrame, orders: DataFrame, amount_expr: str
) -> DataFrame:
    items = items_with_match_key(orders).selectExpr(
        *MATCH_KEY, "row_id AS order_row_id", "product_name AS product"
    )
    keyed = card_view.withColumns(
        {"utc_day": utc_day("tx_date"), "amount": F.expr(amount_expr)}
    )
    return skew_join(keyed, items, MATCH_KEY, "left")


def _join_merchant_categories(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    categories = merchants.selectExpr(
        "merchant_id AS tx_merchant",
        "category AS manual_category",
        "tx_category AS merchant_categories",
    )
    return transactions.join(categories, "tx_merchant", "left")
