"""Recommended Spark settings, task parallelism and code distribution to executors."""

from __future__ import annotations

import contextlib
import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from hearthbook.sources.scratch import new_process_temp_folder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Popular merchants and large households skew most joins. Splitting the
    # skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding lets date filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state never expires here, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single load overflows the default codegen cache, and streaming runs the load repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("hearthbook")
        .config(map=merged_settings)
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark cannot estimate from input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


@contextlib.contextmanager
def run_in_background(
    spark: SparkSession, job: Callable, *arguments
) -> Iterator[Future]:
    """Run an independent Spark job in a background thread and wait for it when the block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job), *arguments)
        yield future
        future.result()


@cache
def distribute_library(context: SparkContext) -> None:
    """Zip and distribute the package once per context, so executors don't need it installed."""
    package_dir = Path(__file__).resolve().parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    folder = new_process_temp_folder(SparkSession.active())
    zip_name = f"{package_dir.name}-shipped.zip"
    folder.create_bytes(zip_name, buffer.getvalue())
    context.addPyFile(folder.uri(zip_name))
