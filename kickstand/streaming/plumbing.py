"""Shared streaming utilities for file sources, checkpointing and micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kickstand.sources import files
from kickstand.sources.warehouse import Warehouse, collect_distinct_dates
from kickstand.tables import Feed, Table

MAX_STATE_PARTITIONS = 64

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def arrivals(
    spark: SparkSession,
    input_dir: files.Location,
    feed: Feed,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``<input_dir>/<feed name>`` as a stream, including subdirectories.

    The ``delivered_on`` column is optional in the source files.
    """
    reader = spark.readStream.schema(feed.delivered_schema).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files.join(input_dir, feed.name))


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes ``process_batch`` each micro-batch and a name that is stable on replay."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(stream_name))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"stream-{stream_name}-{batch_id}"
            )
        )
        .trigger(**trigger)
        .start()
    )


def start_upserting(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None,
    then: Callable[[list[date]], object] = lambda dates: None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation and call ``then`` with the affected dates."""
    warehouse.create(table)

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        batch_df.persist()
        try:
            if dates := collect_distinct_dates(batch_df, table.date_column):
                warehouse.upsert(table, batch_df, dates)
                then(dates)
        finally:
            batch_df.unpersist()

    with _limit_state_partitions(aggregated_df.sparkSession):
        return start(aggregated_df, warehouse, table.name, process_batch, every)


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Cap the number of state store partitions for streams started in this context.

    A stream fixes its shuffle partition count on first start, then commits that many state files
    per micro-batch. State scales with zones and days rather than fact rows, so a count tuned for
    batch jobs would produce thousands of small files.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    num_partitions = min(
        int(original_partitions),
        spark.sparkContext.defaultParallelism,
        MAX_STATE_PARTITIONS,
    )
    spark.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
