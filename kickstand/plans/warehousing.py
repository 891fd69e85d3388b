"""Ingest deliveries, publish fact tables and rebuild aggregate tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kickstand import tables
from kickstand.dataset import open_dataset
from kickstand.jobs import daily_load, landing_load
from kickstand.operators import quality
from kickstand.operators.aggregates import AGGREGATE_SPECS
from kickstand.sources import scratch
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import Feed, Table


def raw_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the required files and columns missing from each landed delivery."""
    return landing_load.validate(_read_landing_lines(spark, folder))


def ingested_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed ride files and return the valid, typed records as stored."""
    return _ingest_feed(spark, folder, tables.RIDES)


def ingested_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed status files and return the valid, typed records as stored, in table column order."""
    return _ingest_feed(spark, folder, tables.SNAPSHOTS)


def parsed_repair_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamps and dates in all landed repair records and count parse failures."""
    return landing_load.parse_temporal_columns(
        _read_landing_lines(spark, folder), tables.REPAIRS
    )


def staged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the valid landed deliveries and report each delivery's outcome."""
    return landing_load.stage_deliveries(
        _read_landing_lines(spark, folder), Warehouse.scratch(spark)
    )


def published_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dataset's records to monthly fact partitions and profile them by month and market.

    The publish runs twice, so the profile also shows that it is idempotent: it overwrites rather than appends.
    """
    data = open_dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    staged = {feed: data.read(feed.fact) for feed in tables.FEEDS}
    for _ in range(2):
        daily_load.publish_facts(warehouse, staged)
    profiles = (
        quality.profile_by_month(
            feed.fact.name, warehouse.read(feed.fact), feed.fact.date_column
        )
        for feed in tables.FEEDS
    )
    return reduce(DataFrame.unionByName, profiles)


def daily_zone_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the daily ride metrics per start zone."""
    return _rebuild_aggregate(spark, folder, tables.ZONE_KPI)


def fleet_idle_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the daily idle percentage and battery level per zone."""
    return _rebuild_aggregate(spark, folder, tables.IDLE_HOURS)


def market_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the daily rides, revenue, riders and repairs per market."""
    return _rebuild_aggregate(spark, folder, tables.MARKET_SUMMARY)


def _read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return open_dataset(spark, folder).read(tables.LANDING_LINES)


def _ingest_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    output_folder = scratch.new_scratch_path(spark, "ingested")
    return landing_load.ingest(
        _read_landing_lines(spark, folder), feed, output_folder
    ).accepted


def _rebuild_aggregate(spark: SparkSession, folder: str, aggregate: Table) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        aggregate, AGGREGATE_SPECS[aggregate].build(open_dataset(spark, folder).read)
    )
    return warehouse.read(aggregate)
