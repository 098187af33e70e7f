"""Streaming jobs, tested on two input batches with a crash and a micro-batch replay in between."""

import json
import os
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hearthbook.jobs.service import serve
from hearthbook.operators import providers
from hearthbook.sources import tables
from hearthbook.sources.tables import (
    BANK_ROWS,
    CARD_ROWS,
    MERCHANTS,
    ORDER_ROWS,
    STATEMENT_FILES,
)
from hearthbook.sources.warehouse import Batch, Warehouse
from hearthbook.streaming import accounts, merchants, runner, statements
from tests.support import (
    create_arrow_table,
    at,
    create_dataframe,
    collect_sorted_rows,
    make_statement_file,
    stored,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job on the first input batch, crash it after commit, then restart with the second."""
    original_commit = Warehouse._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise RuntimeError("power cut")

    def run_with_restart(start_query, batches_by_table):
        def stage_batch(batch_index):
            for table, batches in batches_by_table.items():
                (input_dir := tmp_path / table.name).mkdir(exist_ok=True)
                pq.write_table(
                    create_arrow_table(table, batches[batch_index]),
                    input_dir / f"{batch_index}.parquet",
                )
            return [
                runner.read_stream(spark, t, str(tmp_path / t.name))
                for t in batches_by_table
            ]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Warehouse, "_commit", commit_and_crash)
            start_query(*stage_batch(0)).awaitTermination()
        start_query(*stage_batch(1)).awaitTermination()

    return run_with_restart


def test_ingest(warehouse, deliver):
    bonus_line = "1/2/2024,Bonus,5\n"
    first_batch = [
        make_statement_file(5, "amexsv/a.csv", bonus_line),
        make_statement_file(6, "amexsv/narrow.csv", "x"),
    ]
    late_batch = [
        make_statement_file(1, "amexsv/a.csv", bonus_line + "1/3/2024,Interest,1\n")
    ]
    deliver(
        lambda files: statements.start_ingest(warehouse, files, refresh=True),
        {STATEMENT_FILES: [first_batch, late_batch]},
    )
    assert collect_sorted_rows(
        warehouse.read(BANK_ROWS), "file_id", "description", "tags"
    ) == [
        (1, "Bonus", "duplicate"),
        (1, "Interest", ""),
        (5, "Bonus", ""),
    ]
    manifest = collect_sorted_rows(
        warehouse.read(tables.FILE_MANIFEST), "file_id", "status"
    )
    assert manifest == [(1, "loaded"), (5, "loaded"), (6, "failed")]
    assert collect_sorted_rows(warehouse.read(MERCHANTS), "merchant_id") == [
        ("Bonus",),
        ("Interest",),
    ]


def test_ingest_requests_metadata_once_per_new_merchant(warehouse, deliver):
    # The provider response is synthetic test data.
    provider = providers.from_function(
        lambda _: '[{"merchant": "Bonus", "city": "Haven"}]'
    )
    first_batch = [
        make_statement_file(1, "amexsv/a.csv", "1/2/2024,Bonus,5\n1/2/2024,Unknown,5\n")
    ]
    second_batch = [
        make_statement_file(2, "amexsv/b.csv", "2/2/2024,Unknown,6\n2/2/2024,Later,6\n")
    ]
    deliver(
        lambda files: statements.start_ingest(warehouse, files, provider=provider),
        {STATEMENT_FILES: [first_batch, second_batch]},
    )
    cities = collect_sorted_rows(warehouse.read(MERCHANTS), "merchant_id", "city")
    assert cities == [("Bonus", "Haven"), ("Later", None), ("Unknown", None)]
    requested_merchants = collect_sorted_rows(
        warehouse.read(tables.PROVIDER_REPLIES), "requested"
    )
    assert requested_merchants == [(["Bonus", "Unknown"],), (["Later"],)]


def test_service_processes_backlog_then_valid_and_invalid_uploads(warehouse, tmp_path):
    (account_dir := tmp_path / "drop/1/amexsv").mkdir(parents=True)
    (account_dir / "waiting.csv").write_text("1/2/2024,Bonus,5\n")
    new_uploads = {
        "1/amexsv/old é+%.csv": "1/2/2024,Bonus,5\n1/3/2001,Interest,1\n",
        "1/amexsv/waiting.csv": "1/4/2024,Bonus,5\n1/5/2024,Bonus,5\n",
        "1/amexsv/_empty.csv": "",
        "misplaced.csv": "x",
    }
    query = serve(warehouse, str(tmp_path / "drop"), every="200 milliseconds")
    try:
        for relative_path, content in new_uploads.items():
            (staging_file := tmp_path / "drop/upload.part").write_text(content)
            os.utime(staging_file, (0, 10**9))
            staging_file.replace(tmp_path / "drop" / relative_path)
        deadline = time.monotonic() + 300
        expected_counts = {tables.FILE_MANIFEST: 5, MERCHANTS: 2}
        while any(
            warehouse.read(table).count() != n_rows
            for table, n_rows in expected_counts.items()
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    columns = ["file_path", "status", "n_rows", "n_duplicates"]
    assert collect_sorted_rows(warehouse.read(tables.FILE_MANIFEST), *columns) == [
        ("amexsv/_empty.csv", "failed", 0, 0),
        ("amexsv/old é+%.csv", "loaded", 2, 1),
        ("amexsv/waiting.csv", "loaded", 1, 0),
        ("amexsv/waiting.csv", "loaded", 2, 0),
        ("misplaced.csv", "ignored", 0, 0),
    ]
    assert serve(warehouse, str(tmp_path / "drop"), every=None).awaitTermination(300)
    assert warehouse.account_rows().count() == 5


def test_late_file_merges_two_upload_sessions(warehouse, deliver):
    first_batch = [make_statement_file(minute, "a/f.csv", "") for minute in (0, 60, 91)]
    late_batch = [
        make_statement_file(30, "b/f.CSV", ""),
        make_statement_file(75, "a/f.txt", ""),
    ]
    deliver(
        lambda files: statements.start_upload_sessions(warehouse, files),
        {STATEMENT_FILES: [first_batch, late_batch]},
    )
    assert collect_sorted_rows(warehouse.read(tables.UPLOAD_SESSIONS)) == [
        (1, at("2025-01-02T00:00"), at("2025-01-02T01:00"), 3, 2),
        (1, at("2025-01-02T01:31"), at("2025-01-02T01:31"), 1, 1),
    ]


def test_compaction_preserves_monthly_totals(warehouse, deliver, monkeypatch):
    monkeypatch.setattr("hearthbook.sources.warehouse.MAX_SMALL_PARTS", 2)
    rows = stored(
        "amexcc",
        {"tx_date": "2024-02-01T04:59", "amount": 10},
        {"tx_date": "2024-12-01T12:00", "amount": 1},
        {"tx_date": "2024-01-05T12:00", "amount": -3},
        {"tx_date": "2024-01-05T12:00", "amount": 7, "tags": "duplicate"},
        {"amount": 7},
    )
    deliver(
        lambda cards: accounts.start_monthly_totals(warehouse, {CARD_ROWS: cards}),
        {CARD_ROWS: [rows[:2], rows[2:]]},
    )
    assert collect_sorted_rows(warehouse.read(tables.MONTHLY_TOTALS)) == [
        (1, "amexcc", date(2024, 1, 1), 2, 3, 10),
        (1, "amexcc", date(2024, 12, 1), 1, 0, 1),
    ]
    assert len(warehouse.parts(tables.MONTHLY_TOTALS)) == 1


def test_late_statement_does_not_overwrite_newer_balance(warehouse, deliver):
    newer, older, missing_balance = stored(
        "psecuch",
        {"tx_date": "2024-05-01", "balance": 50},
        {"tx_date": "2024-01-01", "balance": 5},
        {"tx_date": "2024-06-01"},
    )
    deliver(
        lambda bank_stream: accounts.start_latest_balances(warehouse, bank_stream),
        {BANK_ROWS: [[newer], [older, missing_balance]]},
    )
    balances = collect_sorted_rows(warehouse.read(tables.LATEST_BALANCES))
    assert balances == [(1, "psecuch", 1, at("2024-05-01"), 50, 5)]


def test_join_writes_each_pair_once_regardless_of_arrival_order(warehouse, deliver):
    base_row = {"tx_date": "2024-01-15T12:00"}
    charges = stored("amexcc", *[base_row | {"amount": 25}] * 6, base_row)
    items = stored("amazon", *[base_row | {"total_owed": 25}] * 4, base_row)
    deliver(
        lambda cards, orders: accounts.start_card_order_pairs(warehouse, cards, orders),
        {CARD_ROWS: [charges[:3], charges[3:]], ORDER_ROWS: [items[:2], items[2:]]},
    )
    pairs = collect_sorted_rows(
        warehouse.read(tables.CARD_ORDER_PAIRS), "card_row_id", "order_row_id"
    )
    assert pairs == [(charge, item) for charge in range(1, 7) for item in range(1, 5)]


def test_join_stores_candidates_once_and_splits_skewed_key(
    spark, warehouse, tmp_path, monkeypatch
):
    base_row = {"tx_date": "2024-01-15T12:00"}
    rows = {
        CARD_ROWS: stored(
            "amexcc", *[base_row | {"amount": 25}] * 80, base_row | {"amount": 1}
        ),
        ORDER_ROWS: stored("amazon", *[base_row | {"total_owed": 25}] * 80),
    }
    streams = [
        runner.read_stream(
            spark, table, write_tables(tmp_path / table.name, {table: rows[table]})
        )
        for table in rows
    ]
    partition_sizes = []
    original_append = Batch.append

    def append_spy(batch, table, df):
        if table == tables.CARD_ORDER_PAIRS:
            partition_sizes.extend(
                collect_sorted_rows(df.groupBy(F.spark_partition_id()).count(), "count")
            )
        return original_append(batch, table, df)

    monkeypatch.setattr(Batch, "append", append_spy)
    accounts.start_card_order_pairs(
        warehouse, *streams, tile_rows=20
    ).awaitTermination()
    assert (
        len(partition_sizes) > 8
        and warehouse.read(tables.CARD_ORDER_PAIRS).distinct().count() == 80 * 80
    )
    assert warehouse.read(tables.PAIR_CANDIDATES).count() == 161


def test_merchant_categories_are_not_updated_after_insert(warehouse, deliver):
    merchant_categories = [
        ("CAFE", "Food"),
        ("CAFE", "Dining"),
        (None, "Food"),
        ("CAFE", "Bar"),
        ("GYM", None),
    ]
    rows = stored(
        "chasecc",
        *(
            {"description": name, "category": category}
            for name, category in merchant_categories
        ),
    )
    deliver(
        lambda cards: merchants.start_merchant_refresh(warehouse, {CARD_ROWS: cards}),
        {CARD_ROWS: [rows[:3], rows[3:]]},
    )
    actual = collect_sorted_rows(
        warehouse.read(MERCHANTS), "merchant_id", "tx_category"
    )
    assert actual == [("CAFE", "Dining,Food"), ("GYM", None)]


def test_metadata_uses_latest_reply_regardless_of_arrival_order(
    spark, warehouse, deliver
):
    # The provider responses are synthetic test data.
    def make_reply(reply_id, *names):
        text = json.dumps(
            [{"merchant": name, "city": f"city {reply_id}"} for name in names]
        )
        return {"reply_id": reply_id, "received_at": "2025-01-01", "reply_text": text}

    with warehouse.batch() as batch:
        batch.append(
            MERCHANTS,
            create_dataframe(
                spark, MERCHANTS, [{"merchant_id": name} for name in "abc"]
            ),
        )
    deliver(
        lambda replies: merchants.start_metadata_updates(warehouse, replies),
        {
            tables.PROVIDER_REPLIES: [
                [make_reply(2, "a", "b")],
                [make_reply(1, "a"), make_reply(3, "b", "z")],
            ]
        },
    )
    actual = collect_sorted_rows(warehouse.read(MERCHANTS), "merchant_id", "city")
    assert actual == [("a", "city 2"), ("b", "city 3"), ("c", None)]
