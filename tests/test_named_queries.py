"""Tests that compare each exact query with its reference SQL and check its physical plan."""

from collections import Counter
from hashlib import sha256
from itertools import repeat

import pytest

from hearthbook.plans.catalog import discover_queries
from hearthbook.sources.scratch import scratch_scope
from tests.support import (
    SQL,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    collect_rows,
)

QUERIES = discover_queries()
END_TO_END_QUERIES = [
    "incremental_ingest",
    "statements_to_ledger",
    "all_transactions",
    "merchant_refresh",
]
CASES = [(name, "awkward_dir") for name in QUERIES if name in SQL]
CASES += [(name, "sample_dir") for name in END_TO_END_QUERIES]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, data", CASES)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    with scratch_scope():
        result = QUERIES[name](spark, data_dir)
        assert assert_matches_sql(result, data_dir, SQL[name]) > 0
        plan = get_physical_plan(result)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan


def test_ledger_is_sorted_by_timestamp_with_nulls_first(spark, awkward_dir):
    query = (
        f"SELECT source_account, row_id, tx_date FROM ({SQL['account_transactions']})"
    )
    timestamps = {row[:2]: row[2] for row in collect_rows(run_sql(awkward_dir, query))}
    ledger = QUERIES["all_transactions"](spark, awkward_dir)
    actual = [
        timestamps[key] for key in collect_rows(ledger, "source_account", "row_id")
    ]
    assert actual == [None] * actual.count(None) + sorted(filter(None, actual))


def test_reconciliation_sample_is_subset_of_full_result(spark, awkward_dir):
    all_rows = set(
        collect_rows(run_sql(awkward_dir, SQL["opposite_sign_reconciliation"]))
    )
    sample = set(
        collect_sorted_rows(QUERIES["reconciliation_sample"](spark, awkward_dir))
    )
    assert len(sample) == 10 and sample <= all_rows


def test_ignore_list_drops_only_listed_rows(spark, awkward_dir):
    all_rows = set(collect_rows(run_sql(awkward_dir, SQL["ingest_statements"])))
    retained_rows = set(collect_rows(QUERIES["ignore_list"](spark, awkward_dir)))
    assert retained_rows < all_rows
    assert {row[3:5] for row in all_rows - retained_rows} == {
        ("citicc", sha256(b"citicc5.05.0").hexdigest())
    }


@pytest.mark.parametrize("account", ["amexcc", "amexcc/2025"])
def test_typed_table_contains_every_loaded_cell(spark, awkward_dir, account):
    query = f"""SELECT household_id, column_name, instant, amount, text
               FROM ({SQL["typed_account_cells"]}) WHERE account = '{account}'"""
    cells = collect_rows(run_sql(awkward_dir, query))
    expected = Counter(
        (*cell[:2], value) for cell in cells for value in cell[2:] if value is not None
    )
    table = QUERIES["typed_account_table"](spark, awkward_dir, account)
    unpivoted = (
        zip(repeat(row[0]), table.columns[4:], row[4:]) for row in collect_rows(table)
    )
    assert (
        Counter(cell for row in unpivoted for cell in row if cell[2] is not None)
        == expected
    )
    assert len({name for _, name, _ in expected}) > 7


def test_cash_flow_reads_each_table_once_and_summaries_avoid_global_sort(
    spark, awkward_dir
):
    assert "_rows.parquet" not in "".join(
        QUERIES["monthly_cash_flow"](spark, awkward_dir).inputFiles()
    )
    assert "rangepartitioning" not in get_physical_plan(
        QUERIES["publish_sql_views"](spark, awkward_dir)
    )


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir, capsys):
    QUERIES["rolling_spend"](spark, sample_dir).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    schemas = [line for line in lines if line.startswith("ReadSchema")]
    assert len(schemas) == 4
    assert not any(
        name in line for line in schemas for name in ("note", "unique_hash", "category")
    )
    assert all("tags" in line for line in lines if line.startswith("PushedFilters"))


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
