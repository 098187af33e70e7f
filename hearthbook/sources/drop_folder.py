"""List statement files on disk, then read only those that have not been loaded yet.

A drop folder contains ``<household_id>/<account>/<name>.csv``. When ``household_id``
is given, the root is that household's folder and contains ``<account>/<name>.csv``.
Files are never moved or modified; the manifest prevents them from being loaded twice.

Listing runs on the executors. Spark's file sources would collect every path on the
driver, and would skip empty files and names that start with ``_`` or ``.``.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.operators.ordered import number_rows
from hearthbook.session import distribute_library, task_count
from hearthbook.sources.files import resolve
from hearthbook.sources.folder import Folder

NO_HOUSEHOLD = -1

_FILES_PER_BATCH = 64
_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "millis": pa.int64(),
    }
)


def read_drop_folder(
    spark: SparkSession, root: str, household_id: int | None = None
) -> DataFrame:
    """Return a lazily evaluated, recursive listing of all CSV files under ``root``.

    A file outside any household's folder gets ``NO_HOUSEHOLD`` and a reason in ``refusal``.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"There is no drop folder at {root}.")
    distribute_library(spark.sparkContext)
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist([{"name": "", "is_folder": True}], _ENTRY_SCHEMA)
    )
    # Repartition by household folder, then by account folder; each task then lists recursively.
    for _ in range(2 if household_id is None else 1):
        expanded_df = entries_df.mapInArrow(
            partial(_expand_folders, folder.location, False), entries_df.schema
        )
        entries_df = expanded_df.repartition(task_count(spark), "name")
    files_df = entries_df.mapInArrow(
        partial(_expand_folders, folder.location, True), entries_df.schema
    )

    location = F.concat(F.lit(folder / ""), "name")
    if household_id is not None:
        return _build_listing(files_df, location, F.lit(household_id), F.col("name"))
    household = F.regexp_extract("name", r"^(\d+)/", 1).try_cast("bigint")
    file_path = F.nvl2(household, F.regexp_replace("name", r"^\d+/", ""), "name")
    rejection_reason = F.when(
        household.isNull(), "the file is in no household's folder"
    )
    return _build_listing(
        files_df,
        location,
        F.coalesce(household, F.lit(NO_HOUSEHOLD)),
        file_path,
        rejection_reason,
    )


def read_statement(
    spark: SparkSession, path: str, account: str, household_id: int
) -> DataFrame:
    """Return a single-file listing assigned to ``account``, regardless of path or extension."""
    location = Folder(spark, path).location
    filesystem, resolved_path = resolve(location)
    info = filesystem.get_file_info(resolved_path)
    if not info.is_file:
        raise FileNotFoundError(f"There is no file at {path}.")
    name = info.base_name if _is_csv(info.base_name) else f"{info.base_name}.csv"
    files_df = spark.createDataFrame(
        pa.Table.from_pylist([_make_entry(info, name)], _ENTRY_SCHEMA)
    )
    return _build_listing(
        files_df, F.lit(location), F.lit(household_id), F.lit(f"{account}/{name}")
    )


def is_listing(files_df: DataFrame) -> bool:
    """Return whether ``files_df`` contains only file metadata, without ``csv_text``."""
    return "csv_text" not in files_df.columns


def open_files(listing: DataFrame) -> DataFrame:
    """Add ``csv_text`` and ``loaded_at`` to each listed file, setting ``refusal`` if unreadable.

    Load timestamps are a microsecond apart, because rows that share one count as a single load.
    """
    spark = listing.sparkSession
    distribute_library(spark.sparkContext)
    numbered_df, _ = number_rows(listing.orderBy("arrived_at", "file_id"), "place")
    timestamped_df = numbered_df.withColumn(
        "loaded_at", F.timestamp_micros(time.time_ns() // 1000 + F.col("place"))
    )
    schema = StructType(list(timestamped_df.schema)).add("content", "binary")
    contents_df = timestamped_df.repartition(task_count(spark), "file_id").mapInArrow(
        _read, schema
    )
    return contents_df.selectExpr(
        "* EXCEPT (place, content, refusal)",
        "string(content) AS csv_text",
        "coalesce(refusal, nvl2(content, NULL, 'the file cannot be read')) AS refusal",
    )


def _build_listing(
    files_df: DataFrame,
    location: Column,
    household: Column,
    file_path: Column,
    rejection_reason: Column | None = None,
) -> DataFrame:
    household = household.cast("bigint")
    modified_at = F.timestamp_millis("millis")
    return files_df.select(
        # A reused path with a different modification time or size counts as a new file.
        F.xxhash64(household, file_path, modified_at, "n_bytes").alias("file_id"),
        household.alias("household_id"),
        file_path.alias("file_path"),
        modified_at.alias("arrived_at"),
        location.alias("location"),
        F.lit(rejection_reason).cast("string").alias("refusal"),
    )


def _expand_folders(
    root: str, deep: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its CSV files and subfolders, or all nested CSV files if ``deep``."""
    filesystem, root_path = resolve(root)
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
        for name in batch.filter(batch["is_folder"])["name"].to_pylist():
            selector = fs.FileSelector(
                f"{root_path}/{name}", allow_not_found=True, recursive=deep
            )
            entries = [
                _make_entry(info, info.path.removeprefix(root_path).lstrip("/"))
                for info in filesystem.get_file_info(selector)
                if (
                    _is_csv(info.path)
                    if info.is_file
                    else not deep and _is_folder(info)
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            contents = [
                _try_read_bytes(location) for location in chunk["location"].to_pylist()
            ]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _try_read_bytes(location: str) -> bytes | None:
    filesystem, path = resolve(location)
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None


def _make_entry(info: fs.FileInfo, name: str) -> dict:
    mtime_ms = (info.mtime_ns or 0) // 10**6
    return {
        "name": name,
        "is_folder": _is_folder(info),
        "n_bytes": info.size,
        "millis": mtime_ms,
    }


def _is_folder(info: fs.FileInfo) -> bool:
    return info.type == fs.FileType.Directory


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")
