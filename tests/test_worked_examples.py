"""Tests for views, matching and reports on small synthetic inputs with hand-computed results."""

from datetime import date

import pytest

from hearthbook.plans.catalog import discover_queries
from hearthbook.sources import tables as t
from tests.support import at, collect_sorted_rows, stored, write_tables

QUERIES = discover_queries()


def make_row(day, account, description=None, amount=None, **extra_fields):
    """Build a row timestamped 17:00 UTC (noon EST) on `day`; the year defaults to 2024."""
    timestamp = f"{day if len(day) > 5 else f'2024-{day}'}T17:00"
    return dict(
        tx_date=timestamp,
        account=account,
        description=description,
        amount=amount,
        **extra_fields,
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, rows_by_table, columns, **kwargs):
        input_tables = {
            table: rows if table == t.MERCHANTS else stored(None, *rows)
            for table, rows in rows_by_table.items()
        }
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(tmp_path, input_tables), **kwargs),
            *columns.split(),
        )

    return run_query


TEXT_FIELDS = {"category": "cat", "note": "note"}
PARTY_FIELDS = {
    "from_name": "from",
    "to_name": "to",
    "destination": "bank",
    "tx_type": "kind",
    "note": "note",
}
EXPORT_FIELDS = {
    "original_description": "RAW",
    "account_name": "Visa",
    "category": "cat",
}
ORDER_ITEM_FIELDS = {
    "product_name": "Lamp",
    "order_ref": "o1",
    "total_owed": 4,
    "our_price": 3,
}
# Query name -> (source table, *cases). Each case pairs an input row with its expected
# (account, merchant, amount, category, note).
VIEW_CASES = {
    "card_account_views": (
        t.CARD_ROWS,
        (
            make_row("01-15", "chasecc", "A", -5, **TEXT_FIELDS),
            ("chasecc", "A", -5, "cat", "note"),
        ),
        (
            make_row("01-15", "citicc", "A", debit=5, credit=-1, **TEXT_FIELDS),
            ("citicc", "A", -5, None, None),
        ),
        (
            make_row("01-15", "citicc", "A", debit=0, credit=-2),
            ("citicc", "A", 2, None, None),
        ),
        (
            make_row("01-15", "psecucc", principal=5, interest=2, fees=1),
            ("psecucc", None, -8, None, None),
        ),
        (
            make_row("01-15", "psecucc", principal=5, fees=1, **TEXT_FIELDS),
            ("psecucc", None, None, "cat", "note"),
        ),
        (
            make_row("01-15", "psecucc", principal=10**14 - 1, interest=1, fees=0),
            ("psecucc", *[None] * 4),
        ),
    ),
    "bank_account_views": (
        t.BANK_ROWS,
        (
            make_row("01-15", "amexsv", "Interest", 1, **TEXT_FIELDS),
            ("amexsv", "Interest", 1, None, None),
        ),
        (
            make_row("01-15", "psecuch", "A", -2, **TEXT_FIELDS),
            ("psecuch", "A", -2, "cat", "note"),
        ),
        (
            make_row("01-15", "psecupe", "A", -3, **TEXT_FIELDS),
            ("psecuch", "A", -3, "cat", "note"),
        ),
        (
            make_row("01-15", "psecuxd", "A", 4, tags=None),
            ("psecuxd", "A", 4, None, None),
        ),
        (
            make_row("01-15", "psecudr", "A", 5, tags="Duplicate"),
            ("psecudr", "A", 5, None, None),
        ),
        (
            make_row("01-15", "chasemo", "Loan", 6, **TEXT_FIELDS),
            ("chasemo", "Loan", 6, None, None),
        ),
    ),
    "wallet_account_views": (
        t.WALLET_ROWS,
        (
            make_row("01-15", "venmo", amount=-1, **PARTY_FIELDS),
            ("venmo", "to", -1, "kind", "note"),
        ),
        (
            make_row("01-15", "venmo", amount=0, **PARTY_FIELDS),
            ("venmo", "from", 0, "kind", "note"),
        ),
        (
            make_row("01-15", "venmo", **PARTY_FIELDS),
            ("venmo", "bank", None, "kind", "note"),
        ),
        (
            make_row("01-15", "paypal", amount=2, contact_name="Kim"),
            ("paypal", "Kim", 2, None, None),
        ),
        (
            make_row("01-15", "paypal", amount=2, **PARTY_FIELDS),
            ("paypal", "kind", 2, "kind", None),
        ),
    ),
    "mint_view": (
        t.AGGREGATOR_ROWS,
        (
            make_row(
                "01-15", "mint", "A", 5, tx_type="debit", note="n", **EXPORT_FIELDS
            ),
            ("Visa", "RAW", -5, "cat", "A, n"),
        ),
        (
            make_row("01-15", "mint", None, 5, tx_type="Debit", label_text="x"),
            (None, None, 5, None, ", x"),
        ),
        (
            make_row("01-15", "mint", label_text="", note=""),
            (None, None, None, None, ""),
        ),
    ),
    "amazon_view": (
        t.ORDER_ROWS,
        (
            make_row("01-15", "amazon", purchase_order="p", **ORDER_ITEM_FIELDS),
            ("amazon", "Lamp", 4, "AMAZON", "p, o1"),
        ),
        (
            make_row("01-15", "amazon", **ORDER_ITEM_FIELDS),
            ("amazon", "Lamp", 4, "AMAZON", None),
        ),
    ),
    "amazon_digital_view": (
        t.DIGITAL_ROWS,
        (
            make_row("01-15", "amazon_digital", asin="B", **ORDER_ITEM_FIELDS),
            ("amazon_digital", "Lamp", 3, None, "B, o1, "),
        ),
        (
            make_row("01-15", "amazon_digital", **ORDER_ITEM_FIELDS),
            ("amazon_digital", "Lamp", 3, None, None),
        ),
    ),
}


@pytest.mark.parametrize("name", VIEW_CASES)
def test_views_map_columns_and_exclude_duplicates(run, name):
    table, *cases = VIEW_CASES[name]
    rows = [row for row, _ in cases] + [cases[0][0] | {"tags": "duplicate"}]
    columns = (
        "row_id short_hash tx_date account tx_merchant tx_amount tx_category tx_note"
    )
    assert run(name, {table: rows}, columns) == [
        (row_id, f"00000...000{row_id}", at("2024-01-15T17:00"), *expected)
        for row_id, (_, expected) in enumerate(cases, 1)
    ]


def test_matches_card_transactions_to_order_items(run):
    charges = [("SHOP", 4), ("CAFE", 4), ("SHOP", -4), ("SHOP", -9), ("SHOP", 14)]
    items = [
        ORDER_ITEM_FIELDS,
        ORDER_ITEM_FIELDS | {"product_name": "Bulb"},
        ORDER_ITEM_FIELDS | {"product_name": "Rug", "total_owed": 6},
    ]
    rows = {
        t.CARD_ROWS: [
            make_row("01-15", "amexcc", *charge, **TEXT_FIELDS) for charge in charges
        ],
        t.ORDER_ROWS: [make_row("01-15", "amazon", **item) for item in items],
        t.MERCHANTS: [{"merchant_id": "SHOP", "category": "AMAZON"}],
    }
    assert run(
        "amexcc_view", rows, "row_id order_row_id tx_amount tx_category tx_note"
    ) == [
        (1, 1, -4, "AMAZON", "Lamp"),
        (1, 2, -4, "AMAZON", "Bulb"),
        (2, 1, -4, "cat", "note"),
        (2, 2, -4, "cat", "note"),
        (3, None, 4, "AMAZON", "note"),
        (4, None, 9, "AMAZON", "note"),
        (5, None, -14, "AMAZON", "note"),
    ]
    columns = "row_id order_row_id card_amount order_amount order_date tx_note"
    reconciled = run("opposite_sign_reconciliation", rows, columns, description="SHOP")
    assert reconciled == [
        (1, None, -4, None, None, None),
        (3, 1, 4, 4, date(2024, 1, 15), "note - Lamp"),
        (3, 2, 4, 4, date(2024, 1, 15), "note - Bulb"),
        (4, None, 9, None, None, None),
        (5, None, -14, None, None, None),
    ]
    assert (
        run("reconciliation_sample", rows, columns, description="SHOP", limit=2)
        == reconciled[:2]
    )
    assert run("card_order_one_to_one", rows, "order_row_id card_row_id") == [
        (1, 1),
        (2, 2),
        (3, None),
    ]
    assert run(
        "order_total_matching", rows, "order_ref n_items order_total charge_row_id"
    ) == [("o1", 3, 14, 5)]


def test_refunds_and_double_charges(run):
    transactions = [
        ("01-10", -8),
        ("01-13", -8),
        ("01-17", -8),
        ("01-20", 8),
        ("01-21", 7),
        ("06-01", 8),
    ]
    rows = {
        t.CARD_ROWS: [
            make_row(day, "chasecc", "SHOP", amount) for day, amount in transactions
        ]
    }
    assert run(
        "refund_matching", rows, "refund_row_id charge_row_id days_to_refund"
    ) == [(4, 3, 3)]
    assert run("double_charge_alerts", rows, "row_id previous_row_id days_apart") == [
        (2, 1, 3)
    ]


def test_cash_flow_excludes_transfers_and_aggregator_duplicates(run):
    rows = {
        t.BANK_ROWS: [
            make_row("01-02", "psecuch", "PAY", 100),
            make_row("01-05", "psecuch", "TO SAVINGS", -40),
            make_row("01-07", "psecudr", "FROM CHECKING", 40),
            make_row("01-10", "psecuch", "SHOP", -25),
            make_row("02-10", "psecuch", "SHOP", -10),
        ],
        t.AGGREGATOR_ROWS: [
            make_row(
                "01-12", "mint", None, 25, tx_type="debit", original_description="SHOP"
            )
        ],
    }
    assert run("transfer_matching", rows, "out_row_id in_row_id amount") == [(2, 3, 40)]
    assert run("aggregator_overlap", rows, "row_id matched_row_id days_apart") == [
        (1, 4, 2)
    ]
    columns = "month_start income spend savings_rate saved_to_date"
    assert run("monthly_cash_flow", rows, columns) == [
        (date(2024, 1, 1), 100, 25, 0.75, 75),
        (date(2024, 2, 1), 0, 10, None, 65),
    ]
    running_totals = [100, 60, 100, 75, 50, 40]
    assert run("ledger_register", rows, "line_no running_total") == list(
        enumerate(running_totals, 1)
    )


def test_spending_reports(run):
    transactions = [
        ("2023-12-30", "CAFE", 2),
        ("01-05", "CAFE", 6),
        ("01-06", "GYM", 18),
        ("01-07", "GYM", -1),
    ]
    rows = {
        t.CARD_ROWS: [
            make_row(day, "amexcc", merchant, amount, card_member=merchant[0])
            for day, merchant, amount in transactions
        ],
        t.MERCHANTS: [{"merchant_id": "CAFE", "category": "Food", "city": "Haven"}],
    }
    assert run("category_spend_rollup", rows, "level tx_year category spend") == [
        ("all", None, None, 26),
        ("category", 2023, "Food", 2),
        ("category", 2024, "Food", 6),
        ("category", 2024, "Uncategorized", 18),
        ("household", None, None, 26),
        ("year", 2023, None, 2),
        ("year", 2024, None, 24),
    ]
    columns = "tx_year spend_rank tx_merchant spend_share previous_spend"
    assert run("top_merchants", rows, columns) == [
        (2023, 1, "CAFE", 1, None),
        (2024, 1, "GYM", 0.75, None),
        (2024, 2, "CAFE", 0.25, 2),
    ]
    assert run("rolling_spend", rows, "day_spend spend_7d spend_30d") == [
        (2, 2, 2),
        (6, 8, 8),
        (18, 24, 26),
    ]
    assert run("spend_by_place", rows, "city n_rows spend") == [
        ("", 1, 18),
        ("Haven", 2, 8),
    ]
    columns = "card_member charges credits charge_share member_rank"
    assert run("card_member_spend", rows, columns) == [
        ("C", 2, 0, 1, 1),
        ("C", 6, 0, 0.25, 2),
        ("G", 18, 1, 0.75, 1),
    ]


def test_recurring_and_unusual_charges(run):
    bills = [
        make_row(f"0{month}-15", "psecuch", "RENT", -70 - month // 4)
        for month in range(1, 5)
    ]
    meals = [
        make_row("01-15", "psecuch", "CAFE", -amount)
        for amount in [4, 5, 6] * 3 + [15, 16]
    ]
    rows = {t.BANK_ROWS: bills + meals}
    columns = "tx_merchant n_charges last_amount n_price_changes next_due"
    assert run("recurring_charges", rows, columns) == [
        ("RENT", 4, 71, 1, date(2024, 5, 15))
    ]
    assert run("unusual_charges", rows, "spend median_spend median_deviation") == [
        (16, 5, 1)
    ]


def test_balances_are_forward_filled_for_inactive_months(run):
    balances = [
        ("01-05", "psecuch", 9),
        ("01-20", "psecuch", 50),
        ("03-01", "chasemo", 80),
    ]
    rows = {
        t.BANK_ROWS: [
            make_row(day, account, balance=balance)
            for day, account, balance in balances
        ]
    }
    assert run("month_end_balances", rows, "month_start psecuch chasemo net_worth") == [
        (date(2024, 1, 1), 50, None, 50),
        (date(2024, 2, 1), 50, None, 50),
        (date(2024, 3, 1), 50, 80, -30),
    ]


def test_wallet_counterparty_totals_and_connected_components(run):
    payments = [("Me", "Kim", -5), ("Kim", "Me", 2), ("Al", "Kim", 1), ("Yo", "Zed", 1)]
    rows = {
        t.WALLET_ROWS: [
            make_row("01-15", "venmo", amount=amount, from_name=payer, to_name=payee)
            for payer, payee, amount in payments
        ]
    }
    assert run(
        "wallet_counterparty_totals", rows, "party n_payments paid received net"
    ) == [
        ("Al", 1, 0, 1, 1),
        ("Kim", 2, 5, 2, -3),
        ("Yo", 1, 0, 1, 1),
    ]
    assert run(
        "wallet_payment_circles", rows, "party circle_id circle_size n_partners"
    ) == [
        ("Al", "Al", 3, 1),
        ("Kim", "Al", 3, 2),
        ("Me", "Al", 3, 1),
        ("Yo", "Yo", 2, 1),
        ("Zed", "Yo", 2, 1),
    ]
