"""Tests for onboarding an institution through configuration only, using synthetic statements."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from hearthbook.jobs import views
from hearthbook.jobs.configure import configure
from hearthbook.jobs.service import process_statements
from hearthbook.jobs.stored_ledger import update_ledger
from hearthbook.plans.ledger import queries
from hearthbook.sources.tables import LEDGER, MERCHANTS
from tests.support import (
    SQL,
    at,
    collect_sorted_rows,
    run_sql,
    make_statement_file,
    statement_files,
)

BANK_SPEC = {
    "column_types": {
        "Day": "DATETIME",
        "Paid to": "TEXT",
        "Out": "NUMERIC",
        "Memo": "TEXT",
    },
    "date_formats": ["yyyy/MM/dd", "d MMM yyyy HH:mm"],
    "ledger": {
        "date": "Day",
        "merchant": "`Paid to`",
        "amount": "-Out",
        "note": "Memo",
    },
}
RENT = """Day,Paid to,Out,Tags
2024/01/15,LANDLORD,900,a
2024/02/15,LANDLORD,900,a
29 Sep 2024 02:30,LANDLORD,900,a
01/15/2024,LANDLORD,900,a
"""


def test_configured_bank_appears_in_ledger_and_sql_views(spark, warehouse):
    configure(warehouse, {"My Bank": BANK_SPEC})
    configure(warehouse, {"chasemo": {"column_types": {"Date": "DATETIME"}}})
    files = statement_files(
        spark,
        make_statement_file(1, "My Bank/a.csv", RENT),
        make_statement_file(2, "amexsv/a.csv", "1/2/2024,Bonus,5\n"),
        make_statement_file(
            3, "chasemo/a.csv", "Date,Description,Amount\n1/3/2024,Loan,- $7.50\n"
        ),
        make_statement_file(4, "inbox/a.csv", "Any,any\n1,2\n"),
    )
    columns = ["account", "tx_date", "tx_merchant", "tx_amount", "tx_note"]
    rent_dates = [None, date(2024, 1, 15), date(2024, 2, 15), date(2024, 9, 29)]
    assert collect_sorted_rows(process_statements(warehouse, files), *columns) == [
        *(("My Bank", day, "LANDLORD", -900, None) for day in rent_dates),
        ("amexsv", date(2024, 1, 2), "Bonus", 5, None),
        ("chasemo", date(2024, 1, 3), "Loan", Decimal("-7.5"), None),
    ]
    assert warehouse.read(MERCHANTS).count() == 3
    assert queries.cash_ledger(spark, warehouse.folder.location).count() == 6

    def run_query(query):
        return collect_sorted_rows(views.run_sql(warehouse, query))

    assert run_query("SELECT max(Day), max(`Tags (2)`) FROM `my bank`") == [
        (at("2024-09-29T06:30"), "a")
    ]
    assert run_query(
        "SELECT count(*) FROM `My Bank_view`, inbox WHERE `any (2)` = '2'"
    ) == [(4,)]
    assert run_query("SELECT Amount FROM chasemo") == [("- $7.50",)]
    assert run_query("SELECT text FROM account_cells WHERE account = 'inbox'") == [
        ("1",),
        ("2",),
    ]
    with pytest.raises(AnalysisException, match="nowhere"):
        run_query("SELECT * FROM nowhere")

    update_ledger(warehouse)
    configure(warehouse, {"My Bank": BANK_SPEC | {"ledger": None}})
    assert collect_sorted_rows(warehouse.read(LEDGER), "account") == [
        ("amexsv",),
        ("chasemo",),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        {"bank": BANK_SPEC | {"ledger": {"merchant": "Undeclared"}}},
        {"bank": BANK_SPEC | {"ledger": {"payee": "Memo"}}},
        {"bank": BANK_SPEC | {"date_formats": ["yyyy-MM-dd XXX"]}},
        {"bank": BANK_SPEC | {"date_formats": ["not a pattern"]}},
        {"amexcc": BANK_SPEC},
    ],
)
def test_rejects_invalid_rules(warehouse, rules):
    with pytest.raises(ValueError):
        configure(warehouse, rules)
    assert not warehouse.folder.names()


def test_sql_without_table_references_reads_no_tables(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse, "parts", None)
    assert collect_sorted_rows(views.run_sql(warehouse, "SELECT 1")) == [(1,)]


def test_new_account_preserves_existing_ledger_rows(spark, sample_dir):
    entries = queries.new_account_to_ledger(spark, sample_dir).drop("tx_category")
    baseline = run_sql(
        sample_dir,
        f"SELECT * EXCLUDE (tx_category) FROM ({SQL['statements_to_ledger']})",
    )
    assert collect_sorted_rows(
        entries.filter("source_account != 'brokerage'")
    ) == collect_sorted_rows(baseline)
    table = spark.sql("SELECT Fund, -Amount FROM brokerage WHERE tags = ''")
    new_entries = entries.filter("account = 'brokerage'")
    assert (
        collect_sorted_rows(new_entries, "tx_merchant", "tx_amount")
        == collect_sorted_rows(table)
        != []
    )
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT tx_category FROM brokerage_view")
    ) == [("Investments",)]
