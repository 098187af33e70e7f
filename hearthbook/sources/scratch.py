"""Intermediate tables, stored in the cluster's shared checkpoint folder.

They survive executor loss, truncate the lineage of iterative jobs, and give Spark
accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hearthbook.sources.folder import Folder


class _TempFolder(Folder):
    """A randomly named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_shared_location(spark)}/hearthbook-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        with contextlib.suppress(Py4JError, OSError):
            self._fs.delete(self._path(""), True)


_process_folders: list[_TempFolder] = []
_scoped_folders: ContextVar[list[_TempFolder]] = ContextVar("scratch_folders")


def new_scratch_location(spark: SparkSession) -> str:
    """Return a new location that is deleted on scope exit, or on process exit outside a scope."""
    folder = _TempFolder(spark)
    _scoped_folders.get(_process_folders).append(folder)
    return folder.location


def new_process_temp_folder(spark: SparkSession) -> Folder:
    """Return a new temporary folder that is kept until process exit, regardless of scope."""
    _process_folders.append(folder := _TempFolder(spark))
    return folder


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    folders: list[_TempFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        _remove_folders(folders)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back."""
    location = new_scratch_location(df.sparkSession)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_and_measure(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and also return the named aggregates observed during the write."""
    observation = Observation()
    return materialize(df.observe(observation, *aggregates)), observation.get


def _get_shared_location(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def _remove_folders(folders: list[_TempFolder]) -> None:
    while folders:
        folders.pop().remove()


atexit.register(_remove_folders, _process_folders)
