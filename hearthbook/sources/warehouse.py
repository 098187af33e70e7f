"""A folder of Parquet tables that jobs update in atomic batches.

Any folder of ``<table>.parquet`` datasets is a valid warehouse. A batch writes
its rows to new folders and then adds one small commit file that lists the
parts of each table. Readers see only committed parts, so a job that fails
midway has no visible effect and can be retried. Files are never overwritten or deleted.
A warehouse supports one writer process, and within it one writer at a time per table.
"""

from __future__ import annotations

import contextlib
import itertools
import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.skew import lookup_join
from hearthbook.sources.folder import Folder
from hearthbook.sources.scratch import new_scratch_location
from hearthbook.sources.tables import (
    ACCOUNT_TABLES,
    ROW_COLUMNS,
    VIEW_CONFIG_TABLES,
    Table,
)

MAX_SMALL_PARTS = 24
_SMALL_PART_BYTES = 4 * 2**30

# Each written row is versioned with the index of its part within the table.
_VERSION = "_version"
_FOLDER = "folder"
_commit_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job changed a table while this batch was being written."""


@dataclass(frozen=True)
class Part:
    """One Parquet dataset of a table. ``root`` is set if it is stored in another warehouse."""

    path: str
    n_bytes: int | None = None
    upsert: bool = False
    root: str | None = None

    def is_small(self) -> bool:
        """Return whether the part's size is known and small enough to rewrite cheaply."""
        return self.n_bytes is not None and self.n_bytes < _SMALL_PART_BYTES


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    parts: dict[str, list[Part]] = field(default_factory=dict)
    marks: dict[str, int | None] = field(default_factory=dict)


class Warehouse:
    """The tables under an existing folder. A table that was never written is empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        self._known = _Commit()

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the warehouse at ``location``, creating the folder if it does not exist."""
        Folder(spark, location).make()
        return cls(spark, location)

    def branch(self, *tables: Table, location: str | None = None) -> Warehouse:
        """Create a new warehouse with zero-copy clones of the given tables.

        Changes to the branch do not affect this warehouse. Without a ``location``
        the branch uses scratch storage. It inherits this warehouse's view config tables.
        """
        branch = Warehouse.create(
            self.spark, location or new_scratch_location(self.spark)
        )
        with branch.batch() as batch:
            for table in (*tables, *VIEW_CONFIG_TABLES):
                batch.parts[table.name] = [
                    replace(part, root=part.root or self.folder.location)
                    for part in self.parts(table)
                ]
        return branch

    def read(self, table: Table, *, superseded: bool = False) -> DataFrame:
        """Read a table's current rows, plus those replaced by upserts if ``superseded`` is set."""
        parts = self.parts(table)
        return (
            self._scan(parts, table.columns)
            if superseded
            else self._current(parts, table)
        )

    def read_each(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read the current rows of each table."""
        return {table: self.read(table) for table in tables}

    def account_rows(self) -> DataFrame:
        """Read the shared columns of all account tables in a single scan."""
        parts = [part for table in ACCOUNT_TABLES for part in self.parts(table)]
        return self._scan(parts, ROW_COLUMNS)

    def has(self, *tables: Table) -> bool:
        """Return whether any of the given tables has been written."""
        return any(self.parts(table) for table in tables)

    def parts(self, table: Table) -> list[Part]:
        """Return the Parquet datasets that make up a table, oldest first."""
        committed_parts = self._latest().parts.get(table.name)
        if committed_parts is not None:
            return committed_parts
        default_path = f"{table.name}.parquet"
        return [Part(default_path)] if self.folder.exists(default_path) else []

    def mark(self, name: str) -> int | None:
        """Return the named integer marker that an earlier batch committed with its rows."""
        return self._latest().marks.get(name)

    @contextlib.contextmanager
    def batch(self) -> Iterator[Batch]:
        """Stage writes and commit them atomically if the block exits without an error."""
        base_commit = self._latest()
        batch = Batch(self)
        yield batch
        if batch.parts or batch.marks:
            self._commit(batch, base_commit)

    def compact(self, table: Table, start: int = 0) -> None:
        """Compact a table's parts from index ``start`` onward into one to speed up reads."""
        with self.batch() as batch:
            parts = self.parts(table)
            batch.parts[table.name], to_compact = parts[:start], parts[start:]
            write = (
                batch.upsert
                if any(part.upsert for part in to_compact)
                else batch.append
            )
            write(table, self._current(to_compact, table).hint("rebalance"))

    def compact_recent(self, table: Table) -> None:
        """Compact only the trailing small parts, once their count exceeds ``MAX_SMALL_PARTS``."""
        parts = self.parts(table)
        n_small = sum(1 for _ in itertools.takewhile(Part.is_small, reversed(parts)))
        if n_small > MAX_SMALL_PARTS:
            self.compact(table, start=len(parts) - n_small)

    def _current(self, parts: list[Part], table: Table) -> DataFrame:
        upsert_indices = [
            index for index, part in enumerate(parts) if index and part.upsert
        ]
        if not upsert_indices:
            return self._scan(parts, table.columns, nested=bool(table.folder_by))
        versioned_cols = {**table.columns, _VERSION: "bigint"}
        upserts_df = self._scan(
            [parts[index] for index in upsert_indices], versioned_cols
        )
        latest_df = upserts_df.groupBy(*table.key).agg(F.max(_VERSION).alias("_newest"))
        return (
            lookup_join(
                self._scan(parts[: upsert_indices[-1]], versioned_cols),
                latest_df,
                table.key,
            )
            .filter(f"_newest IS NULL OR {_VERSION} >= _newest")
            .select(*table.columns)
            .union(self._scan(parts[upsert_indices[-1] :], table.columns))
        )

    def _scan(
        self, parts: list[Part], columns: Mapping[str, str], nested: bool = False
    ) -> DataFrame:
        if not parts:
            nulls = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            ]
            return self.spark.range(1).selectExpr(*nulls).limit(0)
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        paths = map(self._location, parts)
        return self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=nested
        )

    def _location(self, part: Part) -> str:
        return f"{part.root or self.folder.location}/{part.path}"

    def _latest(self) -> _Commit:
        # Versions are contiguous, so exponential search finds the latest without listing files.
        cached = self._known
        version, step = cached.version, 1
        while step:
            if self.folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != cached.version:
            content = json.loads(self.folder.read_text(_commit_file_path(version)))
            parts = {
                name: [Part(**part) for part in entries]
                for name, entries in content["parts"].items()
            }
            cached = self._known = _Commit(version, parts, content["marks"])
        return cached

    def _commit(self, batch: Batch, start: _Commit) -> None:
        with _commit_lock:
            head = self._latest()
            conflicts = [
                name
                for name in batch.parts
                if head.parts.get(name) != start.parts.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"Changed by another job: {', '.join(conflicts)}."
                )
            commit = _Commit(
                head.version + 1, head.parts | batch.parts, head.marks | batch.marks
            )
            content = json.dumps(asdict(commit)).encode()
            self.folder.create_bytes(_commit_file_path(commit.version), content)
            self._known = commit


class Batch:
    """Writes that are committed atomically. Each write returns its rows, read back from storage."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.parts: dict[str, list[Part]] = {}
        self.marks: dict[str, int | None] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this batch's uncommitted writes."""
        return self._warehouse._current(self._parts_so_far(table), table)

    def read_folders(self, table: Table, values: Iterable[int]) -> DataFrame:
        """Read only the ``folder_by`` partitions in ``values``, including uncommitted writes."""
        warehouse = self._warehouse
        partition_names = {f"{_FOLDER}={value}" for value in values}
        partitions = [
            replace(part, path=f"{part.path}/{name}")
            for part in self._parts_so_far(table)
            for name in Folder(warehouse.spark, warehouse._location(part)).names()
            if name in partition_names
        ]
        return warehouse._scan(partitions, table.columns)

    def has(self, table: Table) -> bool:
        """Return whether the table has any parts, including uncommitted ones."""
        return bool(self._parts_so_far(table))

    def clear(self, table: Table) -> None:
        """Truncate a table, resetting it to its unwritten state."""
        self.parts[table.name] = []

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table. For a keyed table, their keys must not already exist."""
        return self._add(table, df, self._parts_so_far(table))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows, replacing all earlier rows with the same key. Only ``df`` is written."""
        if not table.key:
            raise ValueError(f"{table.name} has no key.")
        return self._add(table, df, self._parts_so_far(table), upsert=True)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table's entire contents with ``df``."""
        return self._add(table, df, [])

    def append_each(self, tables: Iterable[Table], df: DataFrame, by: str) -> DataFrame:
        """Append each row to the unkeyed table named in its ``by`` column, in a single pass."""
        path, written_df = self._write(df, "loads", by)
        partition_names = self._warehouse.folder.names(path)
        for table in tables:
            if (subfolder := f"{by}={table.name}") in partition_names:
                part = self._part(f"{path}/{subfolder}")
                self.parts[table.name] = [*self._parts_so_far(table), part]
        return written_df

    def _parts_so_far(self, table: Table) -> list[Part]:
        return (
            self.parts[table.name]
            if table.name in self.parts
            else self._warehouse.parts(table)
        )

    def _add(
        self,
        table: Table,
        df: DataFrame,
        existing_parts: list[Part],
        upsert: bool = False,
    ) -> DataFrame:
        version = F.lit(len(existing_parts)).cast("bigint")
        df = df.withColumn(_VERSION, version)
        partition_cols = []
        if table.folder_by:
            df = df.withColumn(_FOLDER, F.col(table.folder_by)).hint(
                "rebalance", _FOLDER
            )
            df = df.sortWithinPartitions(_FOLDER, *table.columns)
            partition_cols = [_FOLDER]
        path, written_df = self._write(df, table.name, *partition_cols)
        self.parts[table.name] = [*existing_parts, self._part(path, upsert)]
        return written_df.drop(_VERSION, *partition_cols)

    def _part(self, path: str, upsert: bool = False) -> Part:
        return Part(path, self._warehouse.folder.size(path), upsert)

    def _write(
        self, df: DataFrame, parent: str, *partition_by: str
    ) -> tuple[str, DataFrame]:
        path = f"{parent}/{uuid.uuid4().hex}"
        location = self._warehouse.folder / path
        df.write.parquet(location, partitionBy=list(partition_by) or None)
        return path, self._warehouse.spark.read.schema(df.schema).parquet(location)


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"
