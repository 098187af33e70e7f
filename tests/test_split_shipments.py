"""Tests for matching groups of order items to the card charges that paid for them."""

from collections import defaultdict

import pytest

from hearthbook.plans.matching.queries import split_shipment_matching
from hearthbook.sources.tables import CARD_ROWS, ORDER_ROWS
from tests.support import (
    SQL,
    collect_sorted_rows,
    run_sql,
    stored,
    collect_rows,
    write_tables,
)


def test_matches_each_billing_type(spark, tmp_path):
    # (order reference, price, shipping day, expected billing type, expected charge amount)
    items = [
        ("a", 1, 2, "whole", 3),
        ("a", 2, 2, "whole", 3),
        ("b", 10, 2, "instalments", 30),
        ("b", 20, 2, "instalments", 30),
        ("b", 40, 2, "instalments", 40),
        ("c", 100, 2, "shipping_day", 500),
        ("c", 200, 3, "shipping_day", 200),
        ("c", 400, 2, "shipping_day", 500),
        ("d", 7, 2, "per_item", 7),
        ("d", 7, 2, "per_item", 7),
        ("d", 7, 2, None, None),
        ("e", 3, 2, None, None),
        ("f", 99, 2, None, None),
    ]
    order_rows = [
        {"order_ref": ref, "total_owed": price, "tx_date": "2024-05-01T12:00"}
        | {"ship_date": f"2024-05-0{day}T12:00"}
        for ref, price, day, *_ in items
    ]
    charges = [
        {"amount": n, "tx_date": "2024-05-04T04:00"}
        for n in (3, 30, 40, 500, 200, 7, 7)
    ]
    charges.append({"amount": 99, "tx_date": "2024-05-05T04:00"})
    tables = {
        ORDER_ROWS: stored("amazon", *order_rows),
        CARD_ROWS: stored("amexcc", *charges),
    }
    actual = split_shipment_matching(spark, write_tables(tmp_path, tables))
    expected = [(row_id, *item[3:]) for row_id, item in enumerate(items, 1)]
    assert (
        collect_sorted_rows(actual, "order_row_id", "billing", "charge_amount")
        == expected
    )


def test_groups_remaining_items_prefers_marketplace_and_retains_unmatched_items(
    spark, tmp_path
):
    base_row = {"tx_date": "2024-05-01T12:00"}
    prices = [
        ("a", 10),
        ("a", 21),
        ("a", 43),
        ("b", 7),
        ("c", 0),
        ("c", None),
        (None, 7),
    ]
    order_rows = [
        base_row | {"order_ref": ref, "total_owed": price} for ref, price in prices
    ]
    order_rows.append({"order_ref": "d", "total_owed": 7})
    amounts = [("CAFE", 7), *(("Zorvana Retail", amount) for amount in (53, 21, 7))]
    charges = [
        base_row | {"description": name, "amount": amount} for name, amount in amounts
    ]
    tables = {
        ORDER_ROWS: stored("amazon", *order_rows),
        CARD_ROWS: stored("amexcc", *charges),
    }
    actual = split_shipment_matching(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(actual, "order_row_id", "billing", "charge_row_id") == [
        (1, "leftovers", 2),
        (2, "per_item", 3),
        (3, "leftovers", 2),
        (4, "whole", 4),
        *((row_id, None, None) for row_id in range(5, 9)),
    ]


@pytest.mark.parametrize(
    "data, least_explained", [("sample_dir", 0.8), ("awkward_dir", 0.5)]
)
def test_each_matched_charge_equals_sum_of_its_items(
    spark, request, data, least_explained
):
    data_dir = request.getfixturevalue(data)
    query = f"SELECT row_id, household_id, tx_date, -tx_amount FROM ({SQL['card_transactions']})"
    charges = {row[0]: row[1:] for row in collect_rows(run_sql(data_dir, query))}
    items = split_shipment_matching(spark, data_dir).collect()
    query = """SELECT row_id, order_ref IS NOT NULL AND tx_date IS NOT NULL AND total_owed > 0
              FROM order_rows WHERE account = 'amazon' AND tags IS DISTINCT FROM 'duplicate'"""
    can_match = dict(collect_rows(run_sql(data_dir, query)))
    assert sorted(item.order_row_id for item in items) == sorted(can_match)

    items_by_charge = defaultdict(list)
    for item in items:
        items_by_charge[item.charge_row_id].append(item)
    n_matched = len(items) - len(items_by_charge.pop(None, []))
    assert n_matched >= least_explained * sum(map(bool, can_match.values()))
    for row_id, group in items_by_charge.items():
        total = sum(item.item_amount for item in group)
        assert {(item.household_id, item.charge_date, total) for item in group} == {
            charges[row_id]
        }
        assert len({item.order_ref for item in group}) == 1
        assert group[0].n_items_in_charge == len(group)
