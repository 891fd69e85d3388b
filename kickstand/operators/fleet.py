"""Utilization metrics for the deployed scooter fleet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import hours_between, week_start
from kickstand.functions.exact import total
from kickstand.functions.rules import is_idle
from kickstand.operators import timelines
from kickstand.operators.lookups import filter_by_markets, with_zone


def whole_fleet_utilization(snapshots: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute daily rides and revenue per scooter with a snapshot or ride, including those with no revenue."""
    snapshot_events = snapshots.select(
        "market_id",
        F.col("snapshot_date").alias("fleet_date"),
        "scooter_id",
        is_idle().alias("idle"),
    )
    ride_events = rides.select(
        "market_id",
        F.col("ride_date").alias("fleet_date"),
        "scooter_id",
        F.lit(True).alias("ride"),
        "fare_usd",
    )
    scooter_days = (
        snapshot_events.unionByName(ride_events, allowMissingColumns=True)
        .groupBy("market_id", "fleet_date", "scooter_id")
        .agg(
            F.bool_or("idle").alias("was_available"),
            F.count("ride").alias("rides"),
            total("fare_usd").alias("revenue"),
        )
    )
    return scooter_days.groupBy("market_id", "fleet_date").agg(
        F.count("*").alias("fleet_scooters"),
        F.count_if(F.col("rides") > 0).alias("ridden_scooters"),
        F.count_if((F.col("rides") == 0) & F.col("was_available")).alias(
            "unused_available"
        ),
        F.sum("rides").alias("rides"),
        (F.sum("rides") / F.count("*")).alias("rides_per_scooter"),
        (total("revenue") / F.count("*")).alias("revenue_per_scooter"),
    )


def diagnose_idle_fleet(
    snapshots: DataFrame, rides: DataFrame, markets: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare supply, idle share and demand week over week for each market and zone type.

    A rising idle share suggests oversupply if snapshot counts also rise, or lost demand if rides fall.
    """
    keys = ["market_id", "zone_type", "week_start"]
    supply = (
        with_zone(snapshots, zones)
        .withColumn("week_start", week_start("snapshot_date"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("snapshots"),
            F.count_distinct("scooter_id").alias("scooters"),
            (F.count_if(is_idle()) / F.count("*")).alias("idle_share"),
        )
    )
    demand = (
        with_zone(rides.withColumnRenamed("start_zone_id", "zone_id"), zones)
        .withColumn("week_start", week_start("ride_date"))
        .groupBy(keys)
        .agg(F.count("*").alias("rides"))
    )
    previous_week_window = (
        Window.partitionBy("market_id", "zone_type")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    metric_columns = ("snapshots", "idle_share", "rides")
    return (
        filter_by_markets(supply, markets)
        .join(demand, keys, "left")
        .fillna(0, ["rides"])
        .withColumns(
            {
                f"prev_{name}": F.max(name).over(previous_week_window)
                for name in metric_columns
            }
        )
    )


def find_idle_periods(
    snapshots: DataFrame,
    min_length: timedelta = timedelta(hours=24),
    max_gap: timedelta = timedelta(hours=7),
) -> DataFrame:
    """Find periods of at least ``min_length`` during which a scooter was continuously idle.

    A scooter is idle at a timestamp only if all its snapshots for that timestamp are idle. Scooters
    report about every three hours, so the default ``max_gap`` tolerates one missed snapshot.
    """
    readings = snapshots.groupBy("scooter_id", "snapshot_at").agg(
        F.bool_and(is_idle()).alias("idle")
    )
    return timelines.find_streaks(
        readings,
        "idle",
        key="scooter_id",
        time="snapshot_at",
        max_gap=max_gap,
        min_length=min_length,
    ).select(
        "scooter_id",
        F.col("first_at").alias("spell_start"),
        F.col("last_at").alias("spell_end"),
        "readings",
        hours_between("first_at", "last_at").alias("idle_hours"),
    )


def with_battery_at_start(
    rides: DataFrame, snapshots: DataFrame, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """As-of join each distinct ride to its scooter's latest battery reading, up to ``max_age`` old.

    Conflicting readings with the same timestamp are resolved by taking the minimum.
    """
    readings = (
        snapshots.filter(F.col("battery_pct").isNotNull())
        .groupBy("scooter_id", "snapshot_at")
        .agg(F.min("battery_pct").alias("battery_pct"))
    )
    return timelines.as_of_join(
        rides.select("ride_id", "scooter_id", "started_at").distinct(),
        readings,
        key="scooter_id",
        event_time="started_at",
        reading_time="snapshot_at",
        max_age=max_age,
    )


def infer_relocations(rides: DataFrame) -> DataFrame:
    """Infer crew relocations from rides whose start zone differs from the scooter's previous end zone."""
    tie_breakers = ("ride_id", "market_id", "start_zone_id", "end_zone_id")
    distinct_rides = rides.select("scooter_id", "started_at", *tie_breakers).distinct()
    return (
        timelines.with_previous(
            distinct_rides,
            "end_zone_id",
            key="scooter_id",
            time="started_at",
            tie_breakers=tie_breakers,
        )
        .filter(F.col("previous") != F.col("start_zone_id"))
        .groupBy(
            "market_id",
            F.col("previous").alias("from_zone_id"),
            F.col("start_zone_id").alias("to_zone_id"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("scooter_id").alias("scooters"),
        )
    )
