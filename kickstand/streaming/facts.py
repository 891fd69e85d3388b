"""Streaming jobs that append to fact tables, on top of any batch-loaded data.

Jobs that write to the same fact table share a checkpoint. Only one of them can run per warehouse at
a time, and no row is loaded by both.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.functions.exact import total
from kickstand.functions.rules import is_missing_fare
from kickstand.jobs.incremental_load import add_batch
from kickstand.operators.aggregates import get_dependent_aggregates
from kickstand.operators.versions import get_new_records
from kickstand.session import run_concurrently
from kickstand.sources.warehouse import Warehouse, collect_distinct_dates
from kickstand.streaming.plumbing import start
from kickstand.tables import QUARANTINED_RIDES, RIDES, Feed, Table


def keep_aggregates(
    rows: DataFrame,
    warehouse: Warehouse,
    *,
    feed: Feed = RIDES,
    aggregates: Sequence[Table] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append a feed's incoming rows, including duplicates, and incrementally update ``aggregates``.

    Defaults to all aggregates that depend on the feed. The market summary's repair columns
    are 0 unless that day's repairs have also been loaded.
    """
    aggregates = (
        get_dependent_aggregates(feed.fact) if aggregates is None else aggregates
    )
    run_concurrently(warehouse.spark, warehouse.create, aggregates)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        add_batch(warehouse, feed, batch_df, batch_name, aggregates)

    return start(rows, warehouse, feed.name, process_batch, every)


def ingest_rides(
    rides: DataFrame,
    warehouse: Warehouse,
    *,
    aggregates: Sequence[Table] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and load ride records, quarantining those with a null or zero fare.

    A redelivered record has the same ``ride_date`` as the original, so deduplication only needs to
    scan the dates in the micro-batch, no matter how long ago the original arrived.
    """
    reason = F.when(F.col("fare_usd").isNull(), "null fare").otherwise("zero fare")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        dates = collect_distinct_dates(batch_df, "ride_date")
        records_df = batch_df.select(RIDES.fact.columns)

        def deduplicate_against(table: Table, rows: DataFrame) -> DataFrame:
            return get_new_records(
                rows, warehouse.read_days(table, dates, without_batch=batch_name)
            )

        quarantined_df = deduplicate_against(
            QUARANTINED_RIDES,
            records_df.filter(is_missing_fare()).withColumn("reason", reason),
        )
        accepted_df = deduplicate_against(
            RIDES.fact, records_df.filter(~is_missing_fare())
        )
        writes = [
            lambda: warehouse.put_batch(QUARANTINED_RIDES, quarantined_df, batch_name),
            lambda: add_batch(warehouse, RIDES, accepted_df, batch_name, aggregates),
        ]
        run_concurrently(warehouse.spark, call, writes)

    run_concurrently(
        warehouse.spark, warehouse.create, (RIDES.fact, QUARANTINED_RIDES, *aggregates)
    )
    return start(rides, warehouse, RIDES.name, process_batch, every)


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Return accepted and quarantined record counts and accepted revenue per day and market."""
    records_df = warehouse.read(RIDES.fact).unionByName(
        warehouse.read(QUARANTINED_RIDES), allowMissingColumns=True
    )
    is_accepted = F.col("reason").isNull()
    return records_df.groupBy("ride_date", "market_id").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("quarantined"),
        total(F.when(is_accepted, F.col("fare_usd"))).alias("revenue_usd"),
    )
