"""Named queries for rider activity, retention and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import Source, open_dataset
from kickstand.jobs import exports
from kickstand.operators import riders
from kickstand.operators.skew import salted_join
from kickstand.parameters import PINNED_PARAMETERS, Parameters
from kickstand.sources import scratch
from kickstand.tables import RIDER_SKETCHES


def rolling_active_riders(spark: SparkSession, folder: Source) -> DataFrame:
    """Return exact daily, weekly and monthly active rider counts per market."""
    return riders.count_rolling_active(open_dataset(spark, folder).rides())


def estimated_active_riders(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate weekly and monthly active riders per country from a stored sketch per market and day.

    A warehouse's sketches are updated on every load. For an extract, they are materialized first.
    """
    dataset = open_dataset(spark, folder)
    sketches = dataset.read(RIDER_SKETCHES)
    if not dataset.stores(RIDER_SKETCHES):
        sketches = scratch.stored(sketches, RIDER_SKETCHES.name)
    return riders.estimate_rolling_active(sketches, dataset.markets())


def cohort_retention(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute weekly cohort retention by home market."""
    dataset = open_dataset(spark, folder)
    return riders.compute_cohort_retention(dataset.rides(), dataset.users())


def winback_audience(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Export each market's list of lapsed returning riders, and read the lists back."""
    dataset = open_dataset(spark, folder)
    output_folder = scratch.new_scratch_path(spark, "export")
    return exports.export_winback_lists(
        dataset, output_folder, params.as_of_date, params.inactive_days
    )


def pseudonymized_rides(spark: SparkSession, folder: Source) -> DataFrame:
    """Export pseudonymized copies of rides and riders, and join them on the hashed key."""
    dataset = open_dataset(spark, folder)
    output_folder = scratch.new_scratch_path(spark, "export")
    rides, users = exports.export_pseudonymized_tables(dataset, output_folder)
    joined = salted_join(rides, users.select("user_key", "segment"), "user_key", "left")
    return joined.select("ride_id", "user_key", "ride_date", "segment")
