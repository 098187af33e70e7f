"""Helpers for running NumPy code over Arrow batches on executors, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hearthbook.llm.arrays import lengths_to_bounds, run_bounds
from hearthbook.session import distribute_library

CHUNK_BYTES = 2**19
_MAX_CHUNK_ROWS = 2048
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21

Batches = Iterable[pa.RecordBatch]


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Yield texts in order, in chunks of about ``chunk_bytes``, without splitting any text.

    Nulls become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    raw = texts.cast(pa.large_binary())
    min_row_bytes = chunk_bytes // _MAX_CHUNK_ROWS
    sizes = np.maximum(pc.binary_length(raw).fill_null(0).to_numpy(), min_row_bytes)
    bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // chunk_bytes)
    for start, end in zip(bounds, bounds[1:]):
        yield [
            (text or b"").decode(errors="replace")
            for text in raw[start:end].to_pylist()
        ]


def map_texts(
    func: Callable[[list[str]], pa.Array],
    return_type: DataType | str,
    text: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return one ``return_type`` value per text."""
    _prepare_session(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in text_chunks(texts, chunk_bytes)]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into later filters and evaluates it twice.
    return apply_to_texts.asNondeterministic()(text)


def map_text_stream(
    func: Callable[[Iterator[list[str]]], Iterator[pa.Array]],
    return_type: DataType | str,
) -> Column:
    """Like ``map_texts``, but ``func`` receives all of a task's chunks as a single iterator."""
    _prepare_session(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_stream(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(chunk for texts in batches for chunk in text_chunks(texts))

    return apply_to_stream.asNondeterministic()("text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: DataType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after distributing this library to the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer ``keys`` so no group is split; yield (batch, group bounds)."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        pending = rows[bounds[-1] :] if len(bounds) else None
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the library and cap the Arrow batch size unless a limit is already configured.

    With the default settings, a batch of documents takes tens of megabytes, and several copies
    are held off-heap, where Spark cannot spill them.
    """
    distribute_library(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
