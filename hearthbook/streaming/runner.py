"""Helpers for reading tables as streams and writing micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthbook.sources.scratch import new_process_temp_folder, scratch_scope
from hearthbook.sources.tables import Table
from hearthbook.sources.warehouse import Warehouse


def read_stream(
    spark: SparkSession, table: Table, location: str, **options: str
) -> DataFrame:
    """Read the Parquet files under ``location`` as a stream, using the table's schema."""
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d", **options
    )
    return reader.schema(table.ddl).parquet(location)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    *,
    every: str | None,
    writes: Sequence[Table],
    output_mode: str = "append",
    resume: bool = True,
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch and compact the tables in ``writes`` as needed.

    Spark replays interrupted micro-batches, so ``batch_handler`` must be idempotent.
    If ``resume`` is False, the checkpoint is temporary and every run starts from scratch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)
        for table in writes:
            warehouse.compact_recent(table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_root = (
        warehouse.folder if resume else new_process_temp_folder(warehouse.spark)
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_root / f"_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_upserts(
    warehouse: Warehouse, table: Table, aggregates_df: DataFrame, *, every: str | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the changed groups.

    The values are absolute rather than deltas, so replaying a micro-batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.batch() as batch:
            batch.upsert(table, batch_df)

    return start(
        warehouse,
        table.name,
        aggregates_df,
        upsert_batch,
        every=every,
        writes=[table],
        output_mode="update",
    )
