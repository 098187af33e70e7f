"""Streaming jobs over incoming statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.jobs.load import backfill, load_statements
from hearthbook.jobs.merchants import refresh_from_new_rows
from hearthbook.operators.enrichment import Provider
from hearthbook.operators.skew import lookup_join
from hearthbook.operators.statements import route_files
from hearthbook.sources import tables
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import UPLOAD_SESSIONS, UPLOAD_SLOTS
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import start

_INGEST_TABLES = (
    *tables.ACCOUNT_TABLES,
    *(tables.FINGERPRINTS, tables.REJECTED_ROWS, tables.FILE_MANIFEST),
    *(tables.MERCHANTS, tables.PROVIDER_REPLIES),
)


def start_ingest(
    warehouse: Warehouse,
    files_df: DataFrame,
    *,
    refresh: bool = False,
    provider: Provider | None = None,
    every: str | None = None,
    **load_options,
) -> StreamingQuery:
    """Load each statement as it arrives and, if ``refresh`` is set, insert its new merchants.

    A ``provider`` implies ``refresh`` and is queried once for each new merchant.
    Duplicates are tagged against the stored rows, so fingerprints never expire.
    The manifest is committed with the rows, so a replayed micro-batch loads nothing.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_statements(warehouse, batch_df, **load_options)
        if refresh or provider is not None:
            refresh_from_new_rows(warehouse, provider)

    return start(
        warehouse, "ingest", files_df, load_batch, every=every, writes=_INGEST_TABLES
    )


def start_folder_watch(
    warehouse: Warehouse,
    listing_df: DataFrame,
    *,
    provider: Provider | None = None,
    every: str | None = None,
    **backfill_options,
) -> StreamingQuery:
    """Poll a drop folder's ``listing_df`` on each trigger, loading new files and their merchants.

    The manifest tracks processed files, so the stream is stateless, file names can be reused,
    and a backlog of any size is loaded in bounded batches. A failed file is retried when
    it changes, or by the next backfill. Every trigger produces input, so end the query
    with ``stop`` and do not block on ``processAllAvailable``.
    """

    def poll_folder(*_) -> None:
        backfill(warehouse, listing_df, retry_failed=False, **backfill_options)
        refresh_from_new_rows(warehouse, provider)

    rate_df = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(
        warehouse,
        "watch",
        rate_df,
        poll_folder,
        every=every,
        writes=_INGEST_TABLES,
        resume=False,
    )


def start_upload_sessions(
    warehouse: Warehouse,
    files_df: DataFrame,
    *,
    gap_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each household's uploads, ending a session after ``gap_minutes`` of inactivity.

    The streaming state is one row per account and time slot (a tumbling window of the gap's
    length). A slot cannot span two sessions, so the sessions of the households in a micro-batch
    are rebuilt from their slots alone, and a late file can merge two sessions.
    """
    gap_micros = gap_minutes * 60_000_000
    slot = F.expr(f"floor(unix_micros(arrived_at) / {gap_micros}) AS slot")
    slots_df = (
        route_files(files_df)
        .filter("account IS NOT NULL")
        .groupBy("household_id", slot, "account")
        .agg(
            F.expr("min(arrived_at) AS first_arrival"),
            F.expr("max(arrived_at) AS last_arrival"),
            F.expr("count(*) AS n_files"),
        )
    )

    def rebuild_sessions(batch_df: DataFrame, _: int) -> None:
        with warehouse.batch() as batch:
            households_df = (
                batch.upsert(UPLOAD_SLOTS, batch_df).select("household_id").distinct()
            )
        with warehouse.batch() as batch:
            affected_df = lookup_join(
                warehouse.read(UPLOAD_SLOTS), households_df, ["household_id"], "semi"
            )
            batch.upsert(
                UPLOAD_SESSIONS, _build_sessions(materialize(affected_df), gap_micros)
            )

    return start(
        warehouse,
        UPLOAD_SESSIONS.name,
        slots_df,
        rebuild_sessions,
        every=every,
        writes=[UPLOAD_SLOTS, UPLOAD_SESSIONS],
        output_mode="update",
    )


def _build_sessions(slots_df: DataFrame, gap_micros: int) -> DataFrame:
    first_arrival = F.expr("min(first_arrival) AS first_arrival")
    last_arrival = F.expr("max(last_arrival) AS last_arrival")
    window = Window.partitionBy("household_id").orderBy("slot")
    idle_micros = F.unix_micros("first_arrival") - F.unix_micros(
        F.lag("last_arrival").over(window)
    )
    session_ids_df = (
        slots_df.groupBy("household_id", "slot")
        .agg(first_arrival, last_arrival)
        .withColumn("follows_gap", idle_micros > gap_micros)
        .select(
            "household_id",
            "slot",
            F.count_if("follows_gap").over(window).alias("session"),
        )
    )
    counts = F.expr("sum(n_files) AS n_files"), F.expr(
        "count(DISTINCT account) AS n_accounts"
    )
    return (
        slots_df.join(session_ids_df, ["household_id", "slot"])
        .groupBy("household_id", "session")
        .agg(first_arrival, last_arrival, *counts)
        .drop("session")
    )
