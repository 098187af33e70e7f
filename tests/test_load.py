"""Tests for loading synthetic statements into a warehouse and running the post-load jobs."""

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook.jobs import load, stored_ledger, summaries, views
from hearthbook.jobs.configure import configure
from hearthbook.jobs.merchants import refresh_merchants
from hearthbook.jobs.service import process_statements
from hearthbook.operators import duplicates
from hearthbook.operators.history_audits import find_false_duplicates
from hearthbook.operators.ledger import ledger
from hearthbook.operators.sketches import reach_by_year
from hearthbook.sources import tables
from hearthbook.sources.drop_folder import NO_HOUSEHOLD, read_drop_folder
from hearthbook.sources.tables import FILE_MANIFEST, MERCHANTS
from hearthbook.sources.warehouse import Batch
from tests.support import (
    at,
    create_dataframe,
    collect_sorted_rows,
    make_statement_file,
    statement_files,
    collect_rows,
)

CARD_CSV = """Date,Description,Card Member,Account #,Amount,Extended Details,Category
01/15/2024,SHOP  ONLINE,SAM,-1001,25.00,det1,Retail
01/15/2024,SHOP ONLINE,SAM,-1001,$25.00,det2,Retail
01/16/2024,CAFE,SAM,-1001,4.50,det3,Dining
"""
ORDERS_CSV = """Order Date,Order ID,Purchase Order Number,Product Name,Total Owed
2024-01-15 10:00:00,ord1,po1,Cable,25.00
2024-01-15 11:00:00,ord2,,Mouse,25.00
2024-01-15 20:30:00,ord3,po3,Lamp,25.00
"""
OTHER_CARD_CSV = """Transaction Date,Post Date,Description,Category,Amount,Memo
01/17/2024,01/18/2024,CAFE,Food,-3.00,
"""


def test_process_statements_builds_categorised_ledger(spark, warehouse):
    existing_merchants = [{"merchant_id": "SHOP ONLINE", "category": "AMAZON"}]
    with warehouse.batch() as batch:
        batch.append(MERCHANTS, create_dataframe(spark, MERCHANTS, existing_merchants))
    files = statement_files(
        spark,
        make_statement_file(1, "amexcc/jan.csv", CARD_CSV),
        make_statement_file(2, "amazon/jan.csv", ORDERS_CSV),
        make_statement_file(3, "chasecc/jan.csv", OTHER_CARD_CSV),
        make_statement_file(4, "amexcc/jan again.csv", CARD_CSV),
    )
    process_statements(warehouse, files)

    columns = [
        "account",
        "tx_date",
        "tx_merchant",
        "tx_amount",
        "tx_category",
        "tx_note",
    ]
    assert collect_rows(spark.table("all_transactions"), *columns) == [
        ("amexcc", date(2024, 1, 15), "SHOP ONLINE", -25, "AMAZON", "Cable"),
        ("amexcc", date(2024, 1, 15), "SHOP ONLINE", -25, "AMAZON", "Mouse"),
        ("amazon", date(2024, 1, 15), "Cable", 25, "AMAZON", "po1, ord1"),
        ("amazon", date(2024, 1, 15), "Mouse", 25, "AMAZON", None),
        ("amazon", date(2024, 1, 15), "Lamp", 25, "AMAZON", "po3, ord3"),
        ("amexcc", date(2024, 1, 16), "CAFE", -4.5, "Dining,Food", "det3"),
        ("chasecc", date(2024, 1, 17), "CAFE", -3, "Dining,Food", None),
    ]
    assert refresh_merchants(warehouse).isEmpty()

    counts_sql = """SELECT (SELECT count(*) FROM venmo_view), (SELECT count(*) FROM amexcc_view),
                       (SELECT count(*) FROM amexcc WHERE `Card Member` = :member)"""
    assert tuple(views.run_sql(warehouse, counts_sql, member="SAM").first()) == (
        0,
        3,
        6,
    )


def test_explicit_time_zone_preserves_statement_date(spark, warehouse):
    files = statement_files(
        spark, make_statement_file(1, "amexsv/a.csv", "2024-03-31T00:30:00,Bonus,5\n")
    )
    entries = process_statements(warehouse, files, zone="Europe/Berlin")
    assert collect_sorted_rows(warehouse.account_rows(), "tx_date") == [
        (at("2024-03-30T23:30"),)
    ]
    assert collect_sorted_rows(entries, "tx_date") == [(date(2024, 3, 31),)]


def test_interrupted_backfill_resumes_without_reloading_files(
    spark, warehouse, monkeypatch
):
    files = statement_files(
        spark,
        make_statement_file(1, "amexcc/a.csv", CARD_CSV),
        make_statement_file(2, "amexcc/broken.csv", 'Date\n"'),
        make_statement_file(3, "amexcc/a.csv", CARD_CSV),
        make_statement_file(4, "amexcc/a.csv", CARD_CSV, household_id=2),
    )
    original_upsert = Batch.upsert

    def interrupt_second_batch(batch, table, rows):
        if warehouse.has(FILE_MANIFEST):
            raise KeyboardInterrupt
        return original_upsert(batch, table, rows)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Batch, "upsert", interrupt_second_batch)
        load.backfill(warehouse, files, files_per_batch=2)
    assert collect_sorted_rows(warehouse.account_rows(), "file_id") == [(1,)] * 3

    load.backfill(warehouse, files)
    assert load.load_statements(warehouse, files).isEmpty()

    manifest = warehouse.read(FILE_MANIFEST)
    assert collect_sorted_rows(
        manifest, "file_id", "status", "n_rows", "n_duplicates"
    ) == [
        (1, "loaded", 3, 1),
        (2, "failed", 0, 0),
        (3, "loaded", 3, 3),
        (4, "loaded", 3, 1),
    ]
    assert collect_sorted_rows(load.pending_files(warehouse, files), "file_id") == [
        (2,)
    ]
    loaded_rows = collect_sorted_rows(
        warehouse.account_rows(), "row_id", "file_id", "record_no"
    )
    assert len({row[0] for row in loaded_rows}) == 9
    assert [row[1:] for row in loaded_rows] == [
        (f, r) for f in (1, 3, 4) for r in (2, 3, 4)
    ]


def test_failed_files_load_after_rule_update_and_columns_align_by_name(
    spark, warehouse
):
    files = statement_files(
        spark,
        make_statement_file(
            1, "fund/a.csv", "x,x,\nDay,No. `units`,Ref\n1/2/1700,$7,r1\n1/3/2024,8,\n"
        ),
        make_statement_file(
            2, "fund/b.csv", "x,x,\nRef,Note,Day\nr2, a  b ,1/4/2024\n"
        ),
    )
    assert load.load_statements(warehouse, files).isEmpty()

    types = {"Day": "DATETIME", "No. `units`": "NUMERIC"}
    rules = {
        "fund": {"header_row": 2, "column_types": types, "required_column": ["Ref"]}
    }
    configure(warehouse, rules)
    load.load_statements(warehouse, files)

    table = views.account_table(warehouse, "fund", household_id=1)
    assert table.columns[3:] == ["created", "Day", "No. `units`", "Ref", "Note"]
    assert sorted(row[3:] for row in collect_rows(table)) == [
        (at("2025-01-02T00:01"), at("1700-01-02T05:00"), Decimal(7), "r1", None),
        (at("2025-01-02T00:02"), at("2024-01-04T05:00"), None, "r2", "a b"),
    ]
    rejected = warehouse.read(tables.REJECTED_ROWS)
    assert collect_sorted_rows(rejected, "file_id", "record_no", "missing_columns") == [
        (1, 4, ["Ref"])
    ]
    assert collect_sorted_rows(
        warehouse.read(FILE_MANIFEST), "status", "completed_path"
    ) == [
        ("loaded", "fund/20250102000100_a.csv"),
        ("loaded", "fund/20250102000200_b.csv"),
    ]


def test_backfill_from_drop_folder_on_disk(spark, warehouse, tmp_path):
    root = tmp_path / "drop zone"
    contents = {
        "7/amexcc/a b+%20.CSV": CARD_CSV.encode(),
        "7/amexcc/2025/latin.csv": "Name\nCafé".encode("latin-1"),
        "7/amexcc/notes.txt": b"x",
        "7/amexcc/empty.csv": b"",
        "7/amexsv/_jan.csv": b"1/2/2024,Bonus,5",
        "7/amexsv/.feb.csv": b"2/2/2024,Bonus,5",
        "7/loose.csv": b"x",
        "top.csv": b"x",
        "shared/amexcc/a.csv": b"x",
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    load.backfill(warehouse, read_drop_folder(spark, str(root)))

    modified_file = root / "7/amexcc/a b+%20.CSV"
    os.utime(modified_file, (0, modified_file.stat().st_mtime + 60))
    load.backfill(warehouse, read_drop_folder(spark, str(root / "7"), household_id=7))

    columns = ["household_id", "file_path", "status", "n_duplicates", "failure"]
    assert collect_sorted_rows(warehouse.read(FILE_MANIFEST), *columns) == [
        (
            NO_HOUSEHOLD,
            "shared/amexcc/a.csv",
            "failed",
            0,
            "the file is in no household's folder",
        ),
        (NO_HOUSEHOLD, "top.csv", "ignored", 0, "the file is in no household's folder"),
        (7, "amexcc/2025/latin.csv", "failed", 0, "the text is not UTF-8"),
        (7, "amexcc/a b+%20.CSV", "loaded", 1, None),
        (7, "amexcc/a b+%20.CSV", "loaded", 3, None),
        (7, "amexcc/empty.csv", "failed", 0, "there is no record"),
        (7, "amexsv/.feb.csv", "loaded", 0, None),
        (7, "amexsv/_jan.csv", "loaded", 0, None),
        (7, "loose.csv", "ignored", 0, None),
    ]
    assert all((root / name).exists() for name in contents)


def test_loaded_files_get_distinct_load_timestamps_and_are_opened_once(
    spark, warehouse, tmp_path, monkeypatch
):
    (folder := tmp_path / "drop/1/amexsv").mkdir(parents=True)
    bonus_csv = "1/2/2024,Bonus,5"
    for name, text in {
        "a.csv": bonus_csv,
        "copy.csv": bonus_csv,
        "bad.csv": '"',
    }.items():
        (folder / name).write_text(text)
        os.utime(folder / name, (0, 10**9))
    opened_paths = []
    original_open_files = load.open_files

    def spy_open_files(listing):
        opened_paths.append(
            [path for (path,) in collect_sorted_rows(listing, "file_path")]
        )
        return original_open_files(listing)

    monkeypatch.setattr(load, "open_files", spy_open_files)
    start_time = datetime.now(timezone.utc)
    for _ in range(2):
        load.backfill(warehouse, read_drop_folder(spark, str(tmp_path / "drop")))

    assert opened_paths == [
        ["amexsv/a.csv", "amexsv/bad.csv", "amexsv/copy.csv"],
        ["amexsv/bad.csv"],
    ]
    (first_created,), (second_created,) = collect_sorted_rows(
        warehouse.account_rows(), "created"
    )
    assert start_time < first_created < second_created
    assert find_false_duplicates(warehouse.account_rows()).isEmpty()


def test_small_load_prunes_unrelated_fingerprint_buckets(spark, warehouse, monkeypatch):
    history = (
        make_statement_file(n, "amexcc/a.csv", CARD_CSV, household_id=n)
        for n in range(1, 60)
    )
    load.load_statements(warehouse, statement_files(spark, *history))
    warehouse.compact(tables.FINGERPRINTS)
    fingerprint_reads = []
    original_tag_repeats = duplicates.tag_repeats

    def spy_tag_repeats(rows, stored, **kwargs):
        fingerprint_reads.append(
            (len(stored.inputFiles()), collect_sorted_rows(stored, "household_id"))
        )
        return original_tag_repeats(rows, stored, **kwargs)

    monkeypatch.setattr(duplicates, "tag_repeats", spy_tag_repeats)
    monkeypatch.setattr(warehouse, "account_rows", None)
    duplicate_files = statement_files(
        spark, make_statement_file(99, "amexcc/b.csv", CARD_CSV, household_id=7)
    )
    assert (
        collect_sorted_rows(
            load.load_statements(warehouse, duplicate_files), "seen_before"
        )
        == [(True,)] * 3
    )
    assert fingerprint_reads == [(1, [(7,), (7,)])]
    assert len(warehouse.read(tables.FINGERPRINTS).inputFiles()) > 10
    assert warehouse.read(tables.FINGERPRINTS).count() == 2 * 59


def test_stored_ledger_and_summaries_update_incrementally(spark, warehouse):
    def load_and_update(*files):
        new_rows = load.load_statements(warehouse, statement_files(spark, *files))
        for _ in range(2):
            stored_ledger.update_ledger(warehouse)
            summaries.update_fingerprint_filter(warehouse)
            summaries.update_merchant_reach(warehouse)
        return new_rows

    load_and_update(make_statement_file(1, "amexcc/a.csv", CARD_CSV))
    load_and_update(
        make_statement_file(2, "amazon/a.csv", ORDERS_CSV),
        make_statement_file(3, "amexcc/a.csv", CARD_CSV, household_id=2),
    )
    stored_ledger.merge_into_ledger(warehouse, F.col("file_id") > 1)

    merged = warehouse.read(tables.LEDGER)
    recomputed = ledger(
        warehouse.read_each(tables.LEDGER_TABLES), warehouse.read(MERCHANTS)
    )
    assert collect_sorted_rows(merged.drop("merge_action")) == collect_sorted_rows(
        recomputed
    )
    action_counts = collect_sorted_rows(merged.groupBy("merge_action").count())
    assert action_counts == [("inserted", 5), ("kept", 1), ("rematched", 2)]

    rows = warehouse.account_rows().select("household_id", "account", "unique_hash")
    probes = rows.union(rows.withColumn("household_id", F.lit(3).cast("bigint")))
    flagged = summaries.flag_possible_duplicates(warehouse, probes).select(
        "household_id", "maybe_seen"
    )
    assert collect_sorted_rows(flagged.distinct()) == [(1, True), (2, True), (3, False)]

    reach = reach_by_year(warehouse.read(tables.MERCHANT_MONTHLY_STATS)).filter(
        "tx_merchant = 'CAFE'"
    )
    assert collect_sorted_rows(reach) == [("CAFE", "2024", 2, 2), ("CAFE", "all", 2, 2)]
