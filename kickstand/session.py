"""Helpers for SparkSession setup, broadcast joins and concurrent actions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_BYTES = 10 * 2**20

_MAX_CONCURRENT_ACTIONS = 8
_MAX_OPEN_FILES = 16

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming runs the same few dozen plans in every micro-batch; keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Jobs run unattended, so skip the overhead of the UI and interactive debugging features.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int | None = None) -> dict[str, str]:
    """Return ``build_session`` settings for local mode, where fixed overhead dominates run time."""
    cores = cores or os.cpu_count()
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, listing files on the driver is faster than a Spark job, and checksum files are unnecessary.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def build_session(
    name: str = "kickstand", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, plus config from ``settings`` or ``spark-submit``."""
    conf = SparkConf().setAll(list({**_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, as estimated from its source file sizes."""
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast join hint if the DataFrame passes ``is_broadcastable``.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return rows.hint("broadcast") if is_broadcastable(rows) else rows


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes, instead of at the next garbage collection.

    A loop that materializes each iteration's result then needs disk space for only one iteration at a time.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def unsorted_writes(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with concurrent output writers enabled, so partitioned writes avoid a sort and spill.

    A task that exceeds the writer limit falls back to sorting its remaining rows. The config is set in an isolated
    session, because a concurrent write would fail if the value changed between its planning and execution.
    """
    spark = rows.sparkSession
    view_name = f"unsorted_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which already apply to every session.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    isolated_session.conf.set(
        conf_key, max(int(isolated_session.conf.get(conf_key)), _MAX_OPEN_FILES)
    )
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently over a small number of items and return the results in input order.

    Submitting independent writes together keeps the executors busy while straggler tasks finish.
    All actions complete before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
