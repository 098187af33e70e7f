"""Account views that map each layout's live (non-duplicate) rows to a common transaction schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.fingerprint import SHORT_HASH
from hearthbook.functions.money import MONEY
from hearthbook.functions.text import clean_text
from hearthbook.operators.duplicates import IS_LIVE
from hearthbook.sources import tables
from hearthbook.sources.layouts import CONFIGURED_ACCOUNT, VIEW_LAYOUTS
from hearthbook.sources.tables import Table

AccountRows = Mapping[Table, DataFrame]
ROW_ID = ("row_id",)

# Merchant name columns for tables that do not simply use ``description``.
_MERCHANT_COLUMNS = {
    tables.WALLET_ROWS: {
        **{name: name for name in ("from_name", "to_name", "destination")},
        # A missing name falls back to ``tx_type``, which must stay unchanged for the category.
        "contact_name": "coalesce(contact_name, tx_type)",
    },
    tables.AGGREGATOR_ROWS: {"original_description": "original_description"},
    tables.ORDER_ROWS: {"product_name": "product_name"},
    tables.DIGITAL_ROWS: {"product_name": "product_name"},
}


def filter_live_rows(rows: DataFrame, *accounts: str) -> DataFrame:
    """Return the rows of the given accounts that are not tagged as duplicates."""
    return rows.filter(f"{_account_predicate(accounts)} AND {IS_LIVE}")


def to_transactions(
    rows_by_table: AccountRows,
    accounts: Collection[str] = VIEW_LAYOUTS,
    id_cols: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Convert the live rows of ``accounts`` to transactions identified by ``id_cols``.

    Each input table is scanned once, regardless of how many accounts it holds. Accounts
    whose table is not provided produce no rows. Streaming DataFrames are supported.
    """
    views = []
    for table, df in rows_by_table.items():
        table_accounts = [
            account for account in accounts if VIEW_LAYOUTS[account].table == table
        ]
        if table_accounts:
            live_rows = (
                df.filter(IS_LIVE)
                if CONFIGURED_ACCOUNT in table_accounts
                else filter_live_rows(df, *table_accounts)
            )
            views.append(
                live_rows.selectExpr(*_view_select_exprs(table_accounts, id_cols))
            )
    return reduce(lambda acc, df: acc.unionByName(df), views)


def with_clean_merchants(table: Table, rows: DataFrame) -> DataFrame:
    """Normalize whitespace in a table's merchant columns."""
    columns = _MERCHANT_COLUMNS.get(table, {"description": "description"})
    return rows.withColumns(
        {name: clean_text(F.expr(sql)) for name, sql in columns.items()}
    )


def union_with_source_table(rows_by_table: AccountRows) -> DataFrame:
    """Union the tables on their shared columns, adding each table's name as ``source_table``."""
    source_dfs = (
        df.select(F.lit(table.name).alias("source_table"), *tables.ROW_COLUMNS)
        for table, df in rows_by_table.items()
    )
    return reduce(lambda acc, df: acc.union(df), source_dfs)


def _view_select_exprs(accounts: Sequence[str], id_cols: Sequence[str]) -> list[str]:
    return [
        "household_id",
        "account AS source_account",
        *id_cols,
        f"{SHORT_HASH} AS short_hash",
        f"{_role_expr_by_account(accounts, 'label', 'string')} AS account",
        "tx_date",
        f"{_role_expr_by_account(accounts, 'merchant', 'string')} AS tx_merchant",
        f"{_role_expr_by_account(accounts, 'amount', MONEY)} AS tx_amount",
        f"{_role_expr_by_account(accounts, 'category', 'string')} AS tx_category",
        f"{_role_expr_by_account(accounts, 'note', 'string')} AS tx_note",
    ]


def _role_expr_by_account(accounts: Sequence[str], role: str, data_type: str) -> str:
    """Build a single SQL expression that computes ``role`` using each row's account layout."""
    accounts_by_expr: dict[str, list[str]] = {}
    for account in accounts:
        accounts_by_expr.setdefault(getattr(VIEW_LAYOUTS[account], role), []).append(
            account
        )
    result, *other_exprs = accounts_by_expr
    for expression in other_exprs:
        result = f"if({_account_predicate(accounts_by_expr[expression])}, {expression}, {result})"
    return f"try_cast({result} AS {data_type})"


def _account_predicate(accounts: Sequence[str]) -> str:
    return f"account IN ({', '.join(map(repr, accounts))})"
