"""Helpers for executors to read and write binary files in a shared folder."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from hearthbook.sources.files import resolve
from hearthbook.sources.folder import Folder

_WRITE_BUFFER_BYTES = 2**20

Item = TypeVar("Item")


def create_output_folder(spark: SparkSession, location: str) -> Folder:
    """Create an output folder, raising ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, location)
    if folder.exists() and folder.names():
        raise FileExistsError(f"{location} is not empty.")
    folder.make()
    return folder


def task_file_name(file_idx: int, suffix: str) -> str:
    """Return the name of the current task's nth file. Names are stable across task attempts."""
    return f"shard-{TaskContext.get().partitionId():06d}-{file_idx:04d}{suffix}"


@contextlib.contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    An executor failure leaves only a hidden temporary file, and a task retry
    overwrites any files committed by an earlier attempt.
    """
    filesystem, path = resolve(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, None, _WRITE_BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[Iterator[Item]]:
    """Lazily split items into chunks, each ending with the item that reaches ``target_size``."""
    iterator = iter(items)

    def iter_chunk(first_item: Item) -> Iterator[Item]:
        yield first_item
        total_size = size_fn(first_item)
        while total_size < target_size and (item := next(iterator, None)) is not None:
            yield item
            total_size += size_fn(item)

    return map(iter_chunk, iterator)
