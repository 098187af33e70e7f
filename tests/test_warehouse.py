"""Tests for warehouse batches, upserts, branches and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthbook.sources.scratch import materialize, new_scratch_location, scratch_scope
from hearthbook.sources.tables import Table
from hearthbook.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import create_dataframe, collect_sorted_rows, write_tables

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
LOG = Table("log", NOTES.columns)


def notes(spark, *pairs):
    return create_dataframe(
        spark, NOTES, [{"id": key, "text": text} for key, text in pairs]
    )


def test_missing_directory_raises_but_missing_table_is_empty(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "typo"))
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    assert warehouse.read(NOTES).isEmpty()


def test_upsert_replaces_all_existing_rows_with_matching_keys(spark, warehouse):
    with warehouse.batch() as batch:
        batch.append(NOTES, notes(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
        batch.upsert(NOTES, notes(spark, (1, "e"), (2, "f")))
    with warehouse.batch() as batch:
        batch.upsert(NOTES, notes(spark, (2, "g"), (2, "h")))
    with warehouse.batch() as batch:
        batch.append(NOTES, notes(spark, (4, "i")))
    expected = [(1, "e"), (2, "g"), (2, "h"), (3, "d"), (4, "i")]
    assert (
        collect_sorted_rows(Warehouse(spark, warehouse.folder.location).read(NOTES))
        == expected
    )

    warehouse.compact(NOTES)
    assert len(warehouse.parts(NOTES)) == 1
    assert collect_sorted_rows(warehouse.read(NOTES)) == expected


def test_incremental_compaction_does_not_rewrite_base_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hearthbook.sources.warehouse.MAX_SMALL_PARTS", 2)
    warehouse = Warehouse(
        spark, write_tables(tmp_path, {NOTES: [{"id": 1}, {"id": 2}]})
    )
    for text in "abcd":
        with warehouse.batch() as batch:
            batch.upsert(NOTES, notes(spark, (2, text)))
        warehouse.compact_recent(NOTES)
        assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, None), (2, text)]
    base_part, *recent_parts = warehouse.parts(NOTES)
    assert base_part.path == "notes.parquet" and len(recent_parts) == 2


def test_failed_batch_commits_nothing(spark, warehouse):
    with pytest.raises(ValueError, match="no key"), warehouse.batch() as batch:
        batch.append(NOTES, notes(spark, (1, "a")))
        batch.marks["done"] = 1
        batch.upsert(LOG, notes(spark, (1, "a")))
    assert warehouse.read(NOTES).isEmpty() and warehouse.mark("done") is None


def test_concurrent_batches_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.location)
    with warehouse.batch() as outer, other_writer.batch() as inner:
        outer.append(NOTES, notes(spark, (1, "a")))
        inner.append(LOG, notes(spark, (2, "b")))
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.batch() as outer, other_writer.batch() as inner:
        outer.append(NOTES, notes(spark, (3, "refused")))
        inner.append(NOTES, notes(spark, (4, "c")))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "a"), (4, "c")]
    assert collect_sorted_rows(warehouse.read(LOG)) == [(2, "b")]


def test_branch_writes_do_not_modify_source(spark, tmp_path):
    source = Warehouse(spark, write_tables(tmp_path, {NOTES: [{"id": 1}, {"id": 2}]}))
    branch = source.branch(NOTES)
    with branch.batch() as batch:
        batch.upsert(NOTES, notes(spark, (2, "new")))
    assert collect_sorted_rows(branch.read(NOTES)) == [(1, None), (2, "new")]
    assert [path.name for path in tmp_path.iterdir()] == ["notes.parquet"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=context))
