"""Column mapping between source statements and the stored account tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import MONEY, parse_amount
from hearthbook.sources.layouts import LAYOUTS
from hearthbook.sources.specs import (
    DATETIME,
    DECLARED_TYPES,
    NUMERIC,
    TEXT,
    LedgerMapping,
)
from hearthbook.sources.tables import OTHER_ROWS, REJECTED_ROWS, ROW_COLUMNS, Table

_VALUE_FIELDS = {DATETIME: "instant", NUMERIC: "amount", TEXT: "text"}

# Maps (account, declared type, statement column) to the stored column. A column whose
# declared type in the spec differs from the layout's is stored in ``other_cells``.
_STORED_COLUMNS = {
    (account, DECLARED_TYPES[layout.table.columns[stored_col]], source_col): stored_col
    for account, layout in LAYOUTS.items()
    for stored_col, source_col in layout.columns.items()
}
_STORED_TYPES = {
    stored_col: col_type for (_, col_type, _), stored_col in _STORED_COLUMNS.items()
}
_STORED_NAMES = list(_STORED_TYPES)

# Output column and data type for each role in a ledger mapping.
_ROLE_COLUMNS = {
    "account": ("label", "string"),
    "date": ("tx_date", "timestamp"),
    "merchant": ("description", "string"),
    "amount": ("amount", MONEY),
    "category": ("category", "string"),
    "note": ("note", "string"),
}


def with_column_positions(blocks: DataFrame) -> DataFrame:
    """Map cell positions to stored columns, once per block of records.

    An amount declared as text still populates its column, and is also preserved as text. Its
    entry in ``stored_as`` is the bitwise complement of the column index.
    """
    entries: dict[str, list[str]] = {}
    for (account, col_type, source_col), stored_col in _STORED_COLUMNS.items():
        col_index = _STORED_NAMES.index(stored_col)
        entries.setdefault(account, []).append(
            f"'{col_type} {source_col}', {col_index}"
        )
        if col_type == NUMERIC:
            entries[account].append(f"'{TEXT} {source_col}', {~col_index}")
    by_account = ", ".join(
        f"'{name}', map({', '.join(pairs)})" for name, pairs in entries.items()
    )
    stored_as_expr = f"""zip_with(header.types, header.names,
        (kind, name) -> map({by_account})[account][concat(kind, ' ', name)])"""
    positions_expr = f"""transform(sequence(0, {len(_STORED_NAMES) - 1}),
        i -> int(array_position(stored_as, i) + array_position(stored_as, ~i)) - 1)"""
    return blocks.selectExpr("*", f"{stored_as_expr} AS stored_as").selectExpr(
        "*",
        f"{positions_expr} AS stored_at",
        "array_compact(transform(stored_as, (stored, i) -> if(stored >= 0, NULL, i))) AS other_at",
        "array_min(stored_as) < 0 AS has_text_amount",
    )


def to_stored_columns(records: DataFrame) -> DataFrame:
    """Convert fingerprinted records to the schema of their account's table.

    Requires the columns added by ``with_column_positions``. Unmapped cells go into
    the typed map ``other_cells``, and ``target`` holds the destination table name.
    """
    table_cases = [
        f"WHEN '{name}' THEN '{layout.table.name}'" for name, layout in LAYOUTS.items()
    ]
    with_amounts = F.transform(
        "values",
        lambda v: v.withField(
            "amount", F.coalesce(v["amount"], parse_amount(v["text"]))
        ),
    )
    roles = F.when(F.col("has_text_amount"), with_amounts).otherwise(F.col("values"))
    return records.withColumn("roles", roles).selectExpr(
        f"""CASE WHEN size(missing_columns) > 0 THEN '{REJECTED_ROWS.name}'
                 ELSE CASE account {" ".join(table_cases)} ELSE '{OTHER_ROWS.name}' END
            END AS target""",
        "file_id",
        "record_no",
        "household_id",
        "account",
        "unique_hash",
        "loaded_at AS created",
        "missing_columns",
        *(
            f"get(roles, stored_at[{col_index}]).{_VALUE_FIELDS[col_type]} AS {name}"
            for col_index, (name, col_type) in enumerate(_STORED_TYPES.items())
        ),
        "map_from_entries(transform(other_at, i -> (names[i], values[i]))) AS other_cells",
    )


def to_statement_columns(
    rows: DataFrame, account: str, columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Project an account's stored rows onto statement ``columns``, given as (name, type) pairs."""
    output_cols = {
        name: F.col(name) for name in ("household_id", "unique_hash", "tags", "created")
    }
    for name, declared_type in columns:
        candidates = (
            f"{name} ({suffix})" if suffix > 1 else name for suffix in count(1)
        )
        alias = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in output_cols
        )
        output_cols[alias.lower()] = _get_cell_value(
            account, name, declared_type
        ).alias(alias)
    return rows.filter(F.col("account") == account).select(*output_cols.values())


def explode_cells(rows_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Unpivot stored rows to one row per non-null cell, with ``column_name`` and a typed value."""
    id_cols = ["household_id", "account", "row_id", "file_id", "record_no", "tags"]
    cell_dfs = (
        df.select(
            *id_cols, F.inline(_cell_entries(table)).alias("column_name", "value")
        )
        for table, df in rows_by_table.items()
    )
    all_cells = reduce(lambda acc, df: acc.union(df), cell_dfs)
    typed_cells = all_cells.select(*id_cols, "column_name", "value.*")
    return typed_cells.dropna("all", subset=list(_VALUE_FIELDS.values()))


def with_mapped_roles(rows: DataFrame, mapping: LedgerMapping) -> DataFrame:
    """Return an account's stored rows with the columns derived from its ledger mapping."""
    account = mapping.account
    cells = (
        _get_cell_value(account, *column).alias(column[0])
        for column in mapping.column_types.items()
    )
    roles = {"account": F.lit(account)} | {
        role: F.expr(sql) for role, sql in mapping.roles.items()
    }
    return (
        rows.filter(F.col("account") == account)
        .select(F.struct(*ROW_COLUMNS).alias("_stored"), *cells)
        .select(
            *(f"_stored.{name}" for name in ROW_COLUMNS if name != "tx_date"),
            *(
                roles.get(role, F.lit(None)).try_cast(data_type).alias(name)
                for role, (name, data_type) in _ROLE_COLUMNS.items()
            ),
        )
    )


def get_layout_columns(account: str) -> dict[str, str]:
    """Return the statement columns of an account's layout, mapped to their declared types."""
    return {
        name: col_type
        for col_account, col_type, name in _STORED_COLUMNS
        if col_account == account
    }


def _get_cell_value(account: str, name: str, declared_type: str) -> Column:
    if stored_col := _STORED_COLUMNS.get((account, declared_type, name)):
        return F.col(stored_col)
    return F.try_element_at("other_cells", F.lit(name))[_VALUE_FIELDS[declared_type]]


def _cell_entries(table: Table) -> Column:
    """Build an array of all cells in a ``table`` row, using the entry schema of ``other_cells``."""

    def build_value_struct(col_type: str, stored_col: str) -> Column:
        return F.struct(
            *(
                F.expr(stored_col if field_type == col_type else "NULL")
                .cast(data_type)
                .alias(_VALUE_FIELDS[field_type])
                for data_type, field_type in DECLARED_TYPES.items()
            )
        )

    by_account: dict[str, list[Column]] = {}
    for (account, col_type, source_col), stored_col in _STORED_COLUMNS.items():
        if LAYOUTS[account].table == table:
            entry = F.struct(
                F.lit(source_col).alias("key"),
                build_value_struct(col_type, stored_col).alias("value"),
            )
            # For an amount loaded as text, emit only the text entry.
            not_in_other_cells = F.try_element_at(
                "other_cells", F.lit(source_col)
            ).isNull()
            by_account.setdefault(account, []).append(F.when(not_in_other_cells, entry))
    arrays = (
        F.when(F.col("account") == name, F.array(*entries))
        for name, entries in by_account.items()
    )
    return F.flatten(F.array_compact(F.array(*arrays, F.map_entries("other_cells"))))
