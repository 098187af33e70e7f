"""Warehouse table definitions and schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from hearthbook.functions.money import MONEY, MONEY_TOTAL


@dataclass(frozen=True)
class Table:
    """A table definition. An upsert replaces all earlier rows that have the same ``key``.

    If ``folder_by`` is set, the table is partitioned by that column and sorted by all its columns.
    """

    name: str
    columns: dict[str, str] = field(compare=False, repr=False)
    key: tuple[str, ...] = ()
    folder_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a Spark SQL DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


STATEMENT_FILES = Table(
    "statement_files",
    {
        "file_id": "bigint",
        "household_id": "bigint",
        "file_path": "string",
        "arrived_at": "timestamp",
        "csv_text": "string",
    },
)

ACCOUNT_SPECS = Table(
    "account_specs",
    {
        "account": "string",
        "header_row": "int",
        **_columns_of_type("array<string>", "headers datetime_columns numeric_columns"),
        **_columns_of_type(
            "array<string>", "required_columns hash_columns ignore_hashes date_formats"
        ),
    },
)

LEDGER_MAPPINGS = Table(
    "ledger_mappings",
    {
        "account": "string",
        **_columns_of_type("map<string, string>", "column_types roles"),
    },
)

# Columns shared by all account tables. Historical data that was not loaded
# by this library lacks the last four, which are read as null.
ROW_COLUMNS = {
    "row_id": "bigint",
    "household_id": "bigint",
    "account": "string",
    "unique_hash": "string",
    "tags": "string",
    "created": "timestamp",
    "tx_date": "timestamp",
    "file_id": "bigint",
    "record_no": "int",
    "seen_before": "boolean",
    "other_cells": f"map<string, struct<instant: timestamp, amount: {MONEY}, text: string>>",
}


def _define_account_table(name: str, **columns: str) -> Table:
    return Table(name, {**ROW_COLUMNS, **columns})


CARD_ROWS = _define_account_table(
    "card_rows",
    post_date="timestamp",
    **_columns_of_type("string", "description card_member account_no category note"),
    **_columns_of_type(MONEY, "amount debit credit principal interest fees balance"),
)
BANK_ROWS = _define_account_table(
    "bank_rows",
    **_columns_of_type("string", "description category note"),
    **_columns_of_type(MONEY, "amount balance check_misc unapplied"),
)
WALLET_ROWS = _define_account_table(
    "wallet_rows",
    tx_time="timestamp",
    **_columns_of_type(
        "string", "payment_ref tx_type from_name to_name destination contact_name note"
    ),
    **_columns_of_type(MONEY, "amount tip tax fee balance"),
)
AGGREGATOR_ROWS = _define_account_table(
    "aggregator_rows",
    **_columns_of_type("string", "description original_description tx_type category"),
    **_columns_of_type("string", "account_name label_text note"),
    amount=MONEY,
)
ORDER_ROWS = _define_account_table(
    "order_rows",
    ship_date="timestamp",
    **_columns_of_type("string", "order_ref purchase_order product_name"),
    **_columns_of_type(
        MONEY, "quantity unit_price unit_price_tax shipping_charge total_discounts"
    ),
    **_columns_of_type(MONEY, "total_owed shipment_subtotal shipment_subtotal_tax"),
)
DIGITAL_ROWS = _define_account_table(
    "digital_rows",
    fulfilled_date="timestamp",
    **_columns_of_type("string", "order_ref asin product_name gift_message"),
    **_columns_of_type(
        MONEY, "original_quantity quantity_ordered our_price list_price list_price_tax"
    ),
)
OTHER_ROWS = _define_account_table("other_rows")
# Never persisted: the subset of OTHER_ROWS with ledger mapping rules, with one column per role.
MAPPED_ROWS = _define_account_table(
    "mapped_rows",
    amount=MONEY,
    **_columns_of_type("string", "label description category note"),
)

CASH_TABLES = (CARD_ROWS, BANK_ROWS, WALLET_ROWS, AGGREGATOR_ROWS)
LEDGER_TABLES = (*CASH_TABLES, ORDER_ROWS)
ACCOUNT_TABLES = (*LEDGER_TABLES, DIGITAL_ROWS, OTHER_ROWS)

# Distinct fingerprints of the stored rows, so that loads avoid scanning the account tables.
FINGERPRINTS = Table(
    "fingerprints",
    {
        "household_id": "bigint",
        **_columns_of_type("string", "account unique_hash"),
        "bucket": "int",
    },
    folder_by="bucket",
)

REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "file_id": "bigint",
        "record_no": "int",
        "household_id": "bigint",
        "account": "string",
        "unique_hash": "string",
        "missing_columns": "array<string>",
    },
)

FILE_MANIFEST = Table(
    "file_manifest",
    {
        **_columns_of_type("bigint", "file_id household_id"),
        **_columns_of_type("string", "file_path account status failure completed_path"),
        **_columns_of_type("timestamp", "arrived_at loaded_at"),
        **_columns_of_type("array<string>", "names types"),
        **_columns_of_type("bigint", "n_rows n_duplicates n_rejected"),
    },
    key=("household_id", "file_id"),
)

MERCHANT_COLUMNS = (
    "merchant_id",
    "city",
    "region",
    "country",
    "phone_number",
    "url",
    "category",
    "tx_category",
    "gpt_category",
)

MERCHANTS = Table(
    "merchants",
    {
        **dict.fromkeys(MERCHANT_COLUMNS, "string"),
        # Identifies the provider reply applied to this row, so an older one cannot overwrite it.
        "answer": "struct<received_at: timestamp, reply_id: bigint, item_no: int>",
    },
    key=("merchant_id",),
)

MERCHANT_RENAMES = Table(
    "merchant_renames",
    _columns_of_type("string", "old_merchant_id merchant_id"),
    key=("old_merchant_id",),
)

# Config tables that control how account rows are converted to transactions on read.
VIEW_CONFIG_TABLES = (LEDGER_MAPPINGS, MERCHANT_RENAMES)

ENRICHMENT_QUEUE = Table("enrichment_queue", {"merchant_id": "string"})

PROVIDER_REPLIES = Table(
    "provider_replies",
    {
        **_columns_of_type("bigint", "reply_id request_id"),
        "received_at": "timestamp",
        "requested": "array<string>",
        "reply_text": "string",
    },
)

LEDGER = Table(
    "ledger",
    {
        "household_id": "bigint",
        "source_account": "string",
        "row_id": "bigint",
        **_columns_of_type("string", "short_hash account"),
        "tx_date": "date",
        "tx_merchant": "string",
        "tx_amount": MONEY,
        **_columns_of_type("string", "tx_category tx_note merge_action"),
    },
    key=("source_account", "row_id"),
)

FINGERPRINT_FILTER = Table(
    "fingerprint_screen", {"bucket": "bigint", "codes": "binary"}, key=("bucket",)
)

MERCHANT_MONTHLY_STATS = Table(
    "merchant_reach",
    {
        "tx_merchant": "string",
        "month_start": "date",
        "n_rows": "bigint",
        "households": "binary",
    },
)

MONTHLY_TOTALS = Table(
    "monthly_totals",
    {
        "household_id": "bigint",
        "source_account": "string",
        "month_start": "date",
        "n_rows": "bigint",
        **_columns_of_type(MONEY_TOTAL, "money_in money_out"),
    },
    key=("household_id", "source_account", "month_start"),
)

LATEST_BALANCES = Table(
    "latest_balances",
    {
        "household_id": "bigint",
        "account": "string",
        "row_id": "bigint",
        "tx_date": "timestamp",
        **_columns_of_type(MONEY, "balance lowest_balance"),
    },
    key=("household_id", "account"),
)

CARD_ORDER_PAIRS = Table(
    "card_order_pairs",
    {
        **_columns_of_type("bigint", "card_row_id order_row_id household_id"),
        "utc_day": "date",
        "amount": MONEY,
        **_columns_of_type("string", "description product_name"),
    },
)

# Charges and order items already processed by the stream, retained to join with later arrivals.
PAIR_CANDIDATES = Table(
    "pair_candidates",
    {
        "household_id": "bigint",
        "utc_day": "date",
        "amount": MONEY,
        "is_charge": "boolean",
        "row_id": "bigint",
        "name": "string",
        "bucket": "int",
    },
    folder_by="bucket",
)

UPLOAD_SLOTS = Table(
    "upload_slots",
    {
        **_columns_of_type("bigint", "household_id slot"),
        "account": "string",
        **_columns_of_type("timestamp", "first_arrival last_arrival"),
        "n_files": "bigint",
    },
    key=("household_id", "slot", "account"),
)

UPLOAD_SESSIONS = Table(
    "upload_sessions",
    {
        "household_id": "bigint",
        **_columns_of_type("timestamp", "first_arrival last_arrival"),
        **_columns_of_type("bigint", "n_files n_accounts"),
    },
    key=("household_id",),
)
