"""Data quality queries for the fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kickstand import tables
from kickstand.dataset import Source, open_dataset
from kickstand.jobs import quality_gate
from kickstand.operators import quality

# Maps each foreign key column to the dimension table it references.
_DIMENSION_BY_KEY = {
    "user_id": tables.USERS,
    "scooter_id": tables.SCOOTERS,
    "market_id": tables.MARKETS,
    "zone_id": tables.ZONES,
    "start_zone_id": tables.ZONES,
    "end_zone_id": tables.ZONES,
}


def quality_findings(spark: SparkSession, folder: Source) -> DataFrame:
    """Run the five quality gate checks and return the results without raising on failed checks."""
    return quality_gate.run(open_dataset(spark, folder))


def duplicate_rides(spark: SparkSession, folder: Source) -> DataFrame:
    """Find duplicate ride IDs and classify them as exact duplicates or conflicting versions."""
    data = open_dataset(spark, folder)
    return quality.find_duplicate_rides(data.rides(), data.arrivals(tables.RIDES))


def invalid_fares(spark: SparkSession, folder: Source) -> DataFrame:
    """Find the markets and dates that have rides with a null or zero fare."""
    return quality.find_invalid_fares(open_dataset(spark, folder).rides())


def empty_tables(spark: SparkSession, folder: Source) -> DataFrame:
    """Count the rows in each fact table and check it is non-empty, skipping the more expensive checks."""
    data = open_dataset(spark, folder)
    return quality.check_not_empty(
        {feed.name: data.read(feed.fact) for feed in tables.FEEDS}
    )


def orphan_keys(spark: SparkSession, folder: Source) -> DataFrame:
    """Count fact rows that reports drop because a foreign key is null or missing from its dimension."""
    data = open_dataset(spark, folder)
    dimensions = {
        column: data.read(table) for column, table in _DIMENSION_BY_KEY.items()
    }
    orphan_counts = (
        quality.count_orphan_keys(
            feed.name,
            data.read(feed.fact),
            {
                column: dimensions[column]
                for column in feed.fact.columns
                if column in dimensions
            },
        )
        for feed in tables.FEEDS
    )
    return reduce(DataFrame.unionByName, orphan_counts)


def delivery_lateness(spark: SparkSession, folder: Source) -> DataFrame:
    """Profile the arrival lag of ride, snapshot and repair records per market."""
    data = open_dataset(spark, folder)
    lag_profiles = (
        quality.profile_arrival_lag(
            feed.name, data.arrivals(feed), feed.fact.date_column
        )
        for feed in tables.FEEDS
    )
    return reduce(DataFrame.unionByName, lag_profiles)
