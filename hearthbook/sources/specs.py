"""Account specs: the rules for parsing each account's statements.

A rules file maps each account to any of these keys:

``header_row``       the 1-based number of the header record
``headers``          the column names for files that have no header record
``column_types``     column name to ``DATETIME`` or ``NUMERIC``; other columns are text
``required_column``  columns that must have a value for a record to be loaded
``hash_columns``     the ordered columns that identify a row; defaults to all columns
``ignore_hash``      fingerprints to exclude when a load enables this filter
``date_formats``     Spark date patterns to try in order, overriding the built-in formats
``ledger``           the ledger mapping for an account without a built-in layout

``ledger`` maps any of ``date``, ``merchant``, ``amount``, ``category``, ``note`` and ``account``
to a Spark SQL expression over the columns in ``column_types``, which also accepts ``TEXT``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.money import MONEY
from hearthbook.sources.layouts import AGGREGATOR, LAYOUTS, MAIN_CARD, PEER_WALLET
from hearthbook.sources.tables import ACCOUNT_SPECS, LEDGER_MAPPINGS, Table

DATETIME = "DATETIME"
NUMERIC = "NUMERIC"
TEXT = "TEXT"
DECLARED_TYPES = {"timestamp": DATETIME, MONEY: NUMERIC, "string": TEXT}

ROLES = ("account", "date", "merchant", "amount", "category", "note")

Rules = Mapping[str, Mapping[str, Any] | None]

# Built-in rules that cannot be derived from a layout's stored columns.
_RULE_OVERRIDES = {
    MAIN_CARD: {
        "hash_columns": ["Date", "Description", "Card Member", "Account #", "Amount"]
    },
    "amexsv": {"headers": ["Date", "Type", "Amount"]},
    AGGREGATOR: {
        "hash_columns": ["Date", "Original Description", "Amount", "Transaction Type"]
    },
    PEER_WALLET: {"header_row": 3, "required_column": ["ID"]},
}
_WALLET_SUMMARY_AMOUNTS = (
    "Tax Rate",
    "Tax Exempt",
    "Beginning Balance",
    "Ending Balance",
    "Statement Period Venmo Fees",
    "Year to Date Venmo Fees",
)


@dataclass(frozen=True)
class LedgerMapping:
    """Mapping from a rule-defined account's columns to the transaction schema."""

    account: str
    column_types: dict[str, str]
    roles: dict[str, str]


def built_in_rules() -> Rules:
    """Return the rules for all built-in layouts."""
    rules = {}
    for account, layout in LAYOUTS.items():
        column_types = {
            source_column: DECLARED_TYPES[layout.table.columns[stored_column]]
            for stored_column, source_column in layout.columns.items()
        }
        rules[account] = {
            "column_types": column_types,
            **_RULE_OVERRIDES.get(account, {}),
        }
    rules[PEER_WALLET]["column_types"].update(
        dict.fromkeys(_WALLET_SUMMARY_AMOUNTS, NUMERIC)
    )
    return rules


def read_rules(path: str) -> Rules:
    """Read rules from a local JSON file, or from a YAML file if PyYAML is installed."""
    text = Path(path).read_text(encoding="utf-8")
    if path.lower().endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"Reading {path} needs PyYAML; a .json rules file does not."
        ) from error
    return yaml.safe_load(text) or {}


def specs_from_rules(spark: SparkSession, rules: Rules) -> DataFrame:
    """Convert rules to rows of the ``account_specs`` table."""
    rows = [
        _rule_to_spec_row(str(account), rule or {}) for account, rule in rules.items()
    ]
    return _create_dataframe(spark, ACCOUNT_SPECS, rows)


def ledger_mappings(rules: Rules) -> list[LedgerMapping]:
    """Extract and validate the ledger mappings in ``rules``."""
    mappings = []
    for account, rule in rules.items():
        if not (roles := (rule or {}).get("ledger")):
            continue
        if account in LAYOUTS:
            raise ValueError(
                f"{account} has a built-in layout, so it takes no ledger mapping."
            )
        if not roles.keys() <= set(ROLES):
            raise ValueError(f"A ledger mapping can only give: {', '.join(ROLES)}.")
        declared_types = (rule.get("column_types") or {}).items()
        column_types = {
            name: dtype if dtype in (DATETIME, NUMERIC) else TEXT
            for name, dtype in declared_types
        }
        expressions = {role: str(sql) for role, sql in roles.items() if sql is not None}
        mappings.append(LedgerMapping(str(account), column_types, expressions))
    return mappings


def mappings_to_rows(spark: SparkSession, mappings: list[LedgerMapping]) -> DataFrame:
    """Convert mappings to rows of the ``ledger_mappings`` table."""
    return _create_dataframe(
        spark, LEDGER_MAPPINGS, [asdict(mapping) for mapping in mappings]
    )


def _create_dataframe(
    spark: SparkSession, table: Table, rows: list[dict[str, Any]]
) -> DataFrame:
    arrow_types = {
        "string": pa.string(),
        "int": pa.int32(),
        "array<string>": pa.list_(pa.string()),
        "map<string, string>": pa.map_(pa.string(), pa.string()),
    }
    schema = pa.schema(
        {name: arrow_types[dtype] for name, dtype in table.columns.items()}
    )
    # Spark has size statistics for Arrow tables, so it can broadcast them automatically.
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _rule_to_spec_row(account: str, rule: Mapping[str, Any]) -> dict[str, Any]:
    column_types = rule.get("column_types") or {}
    return {
        "account": account,
        "header_row": rule.get("header_row"),
        "headers": rule.get("headers"),
        "datetime_columns": [
            name for name, dtype in column_types.items() if dtype == DATETIME
        ],
        "numeric_columns": [
            name for name, dtype in column_types.items() if dtype == NUMERIC
        ],
        "required_columns": rule.get("required_column"),
        "hash_columns": rule.get("hash_columns"),
        "ignore_hashes": rule.get("ignore_hash"),
        "date_formats": rule.get("date_formats"),
    }
