"""Tests that data repairs propagate to all downstream consumers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthbook import Warehouse
from hearthbook.jobs import merchants, repairs, summaries
from hearthbook.jobs.load import load_statements
from hearthbook.jobs.stored_ledger import update_ledger
from hearthbook.operators.history_audits import find_false_duplicates
from hearthbook.operators.sketches import reach_by_year
from hearthbook.plans.ledger.queries import all_transactions
from hearthbook.plans.merchants.queries import repair_merchant_names
from hearthbook.sources import tables
from hearthbook.sources.tables import BANK_ROWS, CARD_ROWS, LEDGER, MERCHANTS
from tests.support import (
    SQL,
    collect_sorted_rows,
    run_sql,
    make_statement_file,
    statement_files,
    stored,
    write_tables,
)

CHARGE = {
    "tx_date": "2024-01-15T05:00",
    "card_member": "SAM",
    "account_no": "1",
    "amount": 5,
}
HEADER = "Date,Description,Card Member,Account #,Amount\n"


@pytest.fixture
def books(spark, tmp_path):
    repeat_purchase = {"description": "GYM", "amount": -9, "unique_hash": "f" * 64}
    rows = {
        CARD_ROWS: stored(
            "amexcc", *(CHARGE | {"description": name} for name in ("A  B", "A B "))
        ),
        BANK_ROWS: stored(
            "psecuch",
            {"description": "A  B", "category": "Bank"},
            repeat_purchase,
            repeat_purchase | {"tags": "duplicate"},
            repeat_purchase | {"tags": "duplicate", "created": "2025-01-01"},
        ),
        MERCHANTS: [{"merchant_id": "A  B", "category": "Manual"}],
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, rows))
    update_ledger(warehouse)
    return warehouse


def read_verified_ledger(warehouse):
    """Assert that the stored ledger is up to date and return its merchants and categories."""
    entries = warehouse.read(LEDGER).drop("merge_action")
    assert collect_sorted_rows(entries) == collect_sorted_rows(
        all_transactions(warehouse.spark, warehouse.folder.location)
    )
    return collect_sorted_rows(entries, "tx_merchant", "tx_category")


def test_merged_spellings_keep_category_and_are_not_recreated_on_refresh(books):
    repairs.merge_merchant_spellings(books)
    assert read_verified_ledger(books) == [*[("A B", "Manual")] * 3, ("GYM", None)]
    assert collect_sorted_rows(merchants.refresh_merchants(books), "merchant_id") == [
        ("GYM",)
    ]


def test_card_repair_propagates_to_derived_tables(spark, books):
    load_statements(
        books, statement_files(spark, make_statement_file(1, "amexcc/a.csv", HEADER))
    )
    summaries.update_fingerprint_filter(books)
    summaries.update_merchant_reach(books)
    repairs.repair_cards(books)

    assert read_verified_ledger(books) == [
        ("A  B", "Manual"),
        ("A B", None),
        ("GYM", None),
    ]
    assert (
        summaries.flag_possible_duplicates(books, books.account_rows())
        .filter("NOT maybe_seen")
        .isEmpty()
    )
    summaries.update_merchant_reach(books)
    assert ("A B", "all", 1, 1) in collect_sorted_rows(
        reach_by_year(books.read(tables.MERCHANT_MONTHLY_STATS))
    )
    duplicate_file = make_statement_file(
        2, "amexcc/b.csv", f"{HEADER}1/15/2024,A B,SAM,1,5"
    )
    assert collect_sorted_rows(
        load_statements(books, statement_files(spark, duplicate_file)), "tags"
    ) == [("duplicate",)]


def test_restoring_purchases_updates_ledger_and_is_idempotent(books):
    assert collect_sorted_rows(repairs.restore_hidden_purchases(books)) == [
        ("bank_rows", 3, "restored")
    ]
    assert read_verified_ledger(books).count(("GYM", None)) == 2
    assert find_false_duplicates(books.account_rows()).isEmpty()
    assert repairs.restore_hidden_purchases(books).isEmpty()
    assert [part.path for part in books.parts(CARD_ROWS)] == ["card_rows.parquet"]


def test_first_matching_rule_applies_only_to_uncategorised_merchants(books):
    merchants.refresh_merchants(books)
    rules = [("gy", "Sport"), ("GYM", "Too late"), ("a  b", "Never")]
    assert collect_sorted_rows(
        merchants.categorize_by_rules(books, rules), "merchant_id"
    ) == [("GYM",)]
    assert merchants.categorize_by_rules(books, rules).isEmpty()
    assert read_verified_ledger(books) == [
        *[("A  B", "Manual")] * 2,
        ("A B ", None),
        ("GYM", "Sport"),
    ]


def test_end_to_end_repair_matches_reference_sql_steps(spark, awkward_dir, tmp_path):
    def materialize(name, query, source_dir=tmp_path):
        pq.write_table(run_sql(source_dir, query), tmp_path / f"{name}.parquet")

    def normalize_whitespace(expr):
        return rf"trim(regexp_replace({expr}, '[\s\pZ]+', ' ', 'g'), ' ')"

    for path in Path(awkward_dir).glob("*.parquet"):
        materialize(path.stem, f"FROM {path.stem}", awkward_dir)
    materialize(
        "card_rows",
        f"""SELECT card.* REPLACE (coalesce(new.unique_hash, card.unique_hash) AS unique_hash,
                                   coalesce(new.tags, card.tags) AS tags)
            FROM card_rows AS card
            LEFT JOIN ({SQL["retag_after_name_cleanup"]}) AS new USING (row_id)""",
    )
    merchant_columns = {
        "card_rows": ["description"],
        "bank_rows": ["description"],
        "wallet_rows": ["from_name", "to_name", "destination", "contact_name"],
        "aggregator_rows": ["original_description"],
        "order_rows": ["product_name"],
    }
    materialize(
        "wallet_rows",
        "SELECT * REPLACE (coalesce(contact_name, tx_type) AS contact_name) FROM wallet_rows",
    )
    for name, columns in merchant_columns.items():
        replacements = ", ".join(
            f"{normalize_whitespace(column)} AS {column}" for column in columns
        )
        materialize(name, f"SELECT * REPLACE ({replacements}) FROM {name}")
    materialize(
        "merchants",
        f"SELECT * EXCLUDE (n_spellings) FROM ({SQL['merchant_name_merge']})",
    )
    materialize(
        "merchants", f"SELECT * EXCLUDE (is_new) FROM ({SQL['merchant_refresh']})"
    )
    expected = collect_sorted_rows(run_sql(tmp_path, SQL["all_transactions"]))
    assert collect_sorted_rows(repair_merchant_names(spark, awkward_dir)) == expected
