"""Expose warehouse data as Spark SQL temp views."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.jobs.reading import ledger_rows, stored_mappings, table_rows, view_rows
from hearthbook.operators.account_rows import (
    get_layout_columns,
    explode_cells,
    to_statement_columns,
)
from hearthbook.operators.accounts import to_transactions
from hearthbook.operators.ledger import ledger, build_main_card_view
from hearthbook.sources import tables
from hearthbook.sources.layouts import CONFIGURED_ACCOUNT, LAYOUTS, MAIN_CARD
from hearthbook.sources.tables import (
    CARD_ROWS,
    FILE_MANIFEST,
    MERCHANTS,
    ORDER_ROWS,
    OTHER_ROWS,
)
from hearthbook.sources.warehouse import Warehouse

LEDGER_VIEW = "all_transactions"
UNSORTED_LEDGER_VIEW = "unsorted_transactions"
MAX_TABLE_COLUMNS = 2000

_PUBLISHED_TABLES = (
    *tables.ACCOUNT_TABLES,
    MERCHANTS,
    tables.MERCHANT_RENAMES,
    tables.PROVIDER_REPLIES,
    FILE_MANIFEST,
    tables.REJECTED_ROWS,
    tables.LEDGER,
)

_ViewBuilders = dict[str, Callable[[], DataFrame]]


def publish_views(warehouse: Warehouse) -> list[str]:
    """Create or replace ``all_transactions`` and each ``<account>_view``; return the names.

    Each view is a snapshot as of publication. An account with no rows gets an empty view.
    """
    builders = _view_builders(warehouse, _ledger_accounts(warehouse))
    _register_temp_views(builders, builders)
    return list(builders)


def publish_tables(warehouse: Warehouse) -> None:
    """Publish the stored tables, and each ledger account's rows under the account name."""
    builders = _table_builders(warehouse, _ledger_accounts(warehouse))
    _register_temp_views(builders, builders)


def publish_account(warehouse: Warehouse, account: str) -> None:
    """Publish one account's rows under its name, and its transactions as ``<account>_view``."""
    builders = _view_builders(warehouse, [account]) | _table_builders(
        warehouse, [account]
    )
    _register_temp_views(builders, [account, f"{account}_view"])


def run_sql(warehouse: Warehouse, query: str, **parameters) -> DataFrame:
    """Run a SQL query, registering only the views it references. Use ``:name`` for parameters.

    The query can reference ``all_transactions``, ``unsorted_transactions``, ``account_cells``,
    a stored table, any previously loaded account, and any ``<account>_view``.
    """
    spark = warehouse.spark
    builtin_builders = _view_builders(warehouse, LAYOUTS) | _table_builders(
        warehouse, LAYOUTS
    )
    tokens = re.findall(
        r"\w+", " ".join(map(str, [query, *parameters.values()])).lower()
    )
    _register_temp_views(builtin_builders, builtin_builders.keys() & tokens)
    # Look up custom accounts only when Spark cannot resolve a name; drop their views afterwards.
    transient_views: list[str] = []
    try:
        while True:
            try:
                return spark.sql(query, args=parameters)
            except AnalysisException as error:
                quoted_name = (error.getMessageParameters() or {}).get(
                    "relationName", "``"
                )
                missing_name = quoted_name[1:-1].replace("``", "`").lower()
                builders = (
                    _custom_account_builders(warehouse, missing_name)
                    if missing_name not in transient_views
                    else {}
                )
                if not builders:
                    raise
                _register_temp_views(builders, builders)
                transient_views.append(missing_name)
    finally:
        for name in transient_views:
            spark.catalog.dropTempView(name)


def account_view(warehouse: Warehouse, account: str) -> DataFrame:
    """Return an account's active rows as transactions."""
    if account == MAIN_CARD:
        cards_df = table_rows(warehouse, CARD_ROWS)
        orders_df = table_rows(warehouse, ORDER_ROWS)
        return build_main_card_view(cards_df, orders_df, warehouse.read(MERCHANTS))
    if account in LAYOUTS:
        return to_transactions(view_rows(warehouse, LAYOUTS[account].table), [account])
    if account not in _ledger_accounts(warehouse):
        raise ValueError(f"The rules of {account} have no ledger mapping.")
    mapped_df = to_transactions(view_rows(warehouse, OTHER_ROWS), [CONFIGURED_ACCOUNT])
    return mapped_df.filter(F.col("source_account") == account)


def account_table(
    warehouse: Warehouse, account: str, household_id: int | None = None
) -> DataFrame:
    """Return an account's rows with every column ever loaded, optionally for one household.

    Columns are ordered by first appearance. Names that collide (case-insensitively)
    get a numeric suffix.
    """
    account_filter = F.col("account") == account
    if household_id is not None:
        account_filter &= F.col("household_id") == household_id
    loaded_columns = (
        _loaded_files(warehouse)
        .filter(account_filter)
        .selectExpr("*", "posexplode(names) AS (place, name)")
        .groupBy("name", F.expr("types[place] AS type"))
        .agg(F.expr("min(struct(arrived_at, file_id, place)) AS first"))
        .orderBy("first", "name")
        .select("name", "type")
        .take(MAX_TABLE_COLUMNS + 1)
    )
    if len(loaded_columns) > MAX_TABLE_COLUMNS:
        raise ValueError(
            f"{account} is too wide for one table; account_cells has all of it."
        )
    columns = [tuple(row) for row in loaded_columns]
    seen = {name for name, _ in columns}
    columns += [
        column
        for column in get_layout_columns(account).items()
        if column[0] not in seen
    ]
    table = LAYOUTS[account].table if account in LAYOUTS else OTHER_ROWS
    return to_statement_columns(
        warehouse.read(table).filter(account_filter), account, columns
    )


def account_cells(warehouse: Warehouse) -> DataFrame:
    """Return all accounts' non-empty cells in long format, which avoids the column limit."""
    return explode_cells(warehouse.read_each(tables.ACCOUNT_TABLES))


def _ledger_accounts(warehouse: Warehouse) -> list[str]:
    return [*LAYOUTS, *(mapping.account for mapping in stored_mappings(warehouse))]


def _ledger(warehouse: Warehouse, ordered: bool) -> DataFrame:
    return ledger(ledger_rows(warehouse), warehouse.read(MERCHANTS), ordered=ordered)


def _loaded_files(warehouse: Warehouse) -> DataFrame:
    # A loaded file's manifest row is never superseded, so no deduplication is needed.
    return warehouse.read(FILE_MANIFEST, superseded=True).filter("status = 'loaded'")


def _view_builders(warehouse: Warehouse, accounts: Iterable[str]) -> _ViewBuilders:
    return {
        LEDGER_VIEW: partial(_ledger, warehouse, True),
        **{
            f"{account}_view": partial(account_view, warehouse, account)
            for account in accounts
        },
    }


def _table_builders(warehouse: Warehouse, accounts: Iterable[str]) -> _ViewBuilders:
    return {
        **{account: partial(account_table, warehouse, account) for account in accounts},
        **{table.name: partial(warehouse.read, table) for table in _PUBLISHED_TABLES},
        UNSORTED_LEDGER_VIEW: partial(_ledger, warehouse, False),
        "account_cells": partial(account_cells, warehouse),
    }


def _custom_account_builders(warehouse: Warehouse, name: str) -> _ViewBuilders:
    """Return the custom account view or table builder matching the lowercase ``name``, if any."""
    if not name:
        return {}
    mapped_accounts = [mapping.account for mapping in stored_mappings(warehouse)]
    matching_files_df = _loaded_files(warehouse).filter(F.lower("account") == name)
    loaded_accounts = filter(None, matching_files_df.agg(F.min("account")).first())
    builders = _view_builders(warehouse, mapped_accounts) | _table_builders(
        warehouse, [*mapped_accounts, *loaded_accounts]
    )
    return {
        name: builder
        for view_name, builder in builders.items()
        if view_name.lower() == name
    }


def _register_temp_views(builders: _ViewBuilders, names: Iterable[str]) -> None:
    for name in names:
        builders[name]().createOrReplaceTempView(f"`{name.replace('`', '``')}`")
