"""Zone rankings and origin-destination flows.

Rides are attributed to their start zone. Rankings by name and type merge zones that share both.
Rides are aggregated by zone id before any dimension is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kickstand.functions.exact import (
    round_half_even,
    rounded_ratio,
    total,
    sum_as_double,
)
from kickstand.operators.lookups import ZONE_LABEL_COLUMNS, with_zone


def rank_by_shortest_duration(
    rides: DataFrame, zones: DataFrame, limit: int = 30
) -> DataFrame:
    """Return the zones with the shortest average ride duration."""
    return (
        _group_by_zone_label(
            rides,
            zones,
            sum_as_double("duration_sec").alias("seconds"),
            F.count("duration_sec").alias("timed"),
            sum_as_double("distance_m").alias("metres"),
            F.count("distance_m").alias("measured"),
        )
        .agg(
            F.sum("rides").alias("ride_count"),
            rounded_ratio(F.sum("seconds"), F.sum("timed") * 60, 2).alias(
                "avg_duration_min"
            ),
            rounded_ratio(F.sum("metres"), F.sum("measured"), 0).alias(
                "avg_distance_m"
            ),
        )
        .orderBy(F.asc_nulls_last("avg_duration_min"), *ZONE_LABEL_COLUMNS)
        .limit(limit)
    )


def rank_by_revenue(rides: DataFrame, zones: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top zones by revenue, with the average of their non-null fares."""
    return (
        _group_by_zone_label(
            rides,
            zones,
            total("fare_usd").alias("revenue"),
            F.count("fare_usd").alias("fares"),
        )
        .agg(
            F.sum("rides").alias("rides"),
            round_half_even(total("revenue"), 2).alias("revenue_usd"),
            rounded_ratio(total("revenue"), F.sum("fares"), 4).alias("avg_fare_usd"),
        )
        .orderBy(F.desc("revenue_usd"), *ZONE_LABEL_COLUMNS)
        .limit(limit)
    )


def rank_by_idle_pct(
    idle_hours: DataFrame, zones: DataFrame, limit: int = 25
) -> DataFrame:
    """Return the zones with the highest idle percentage (0 to 100) in one day's idle-hours aggregate."""
    return (
        with_zone(idle_hours, zones)
        .select(
            "market_id",
            "zone_id",
            *ZONE_LABEL_COLUMNS,
            "total_snapshots",
            "idle_snapshots",
            rounded_ratio(F.col("idle_snapshots") * 100, "total_snapshots", 2).alias(
                "idle_pct"
            ),
            round_half_even("avg_battery_pct", 1).alias("avg_battery_pct"),
        )
        .orderBy(F.desc("idle_pct"), *ZONE_LABEL_COLUMNS, "market_id", "zone_id")
        .limit(limit)
    )


def estimate_duration_percentiles(rides: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum ride duration per start zone.

    Percentiles come from mergeable sketches of bounded size. Each is an observed duration with a
    relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "duration_sec", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        rides.filter(F.col("duration_sec").isNotNull())
        .groupBy("market_id", F.col("start_zone_id").alias("zone_id"))
        .agg(
            F.count("*").alias("rides"),
            *(
                estimates[i].alias(f"p{percentile}_sec")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("duration_sec").alias("max_duration_sec"),
        )
    )


def aggregate_daily_demand(zone_kpi: DataFrame) -> DataFrame:
    """Return total ``rides`` per ``zone_id`` and ``ride_date`` across all reporting markets."""
    return (
        zone_kpi.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id", F.col("kpi_date").alias("ride_date"))
        .agg(F.sum("ride_count").alias("rides"))
    )


def routes(rides: DataFrame) -> DataFrame:
    """Aggregate rides and revenue per origin-destination pair, with its share of the origin's rides."""
    origin_total = F.sum("rides").over(Window.partitionBy("market_id", "start_zone_id"))
    return (
        rides.filter(
            F.col("start_zone_id").isNotNull() & F.col("end_zone_id").isNotNull()
        )
        .groupBy("market_id", "start_zone_id", "end_zone_id")
        .agg(F.count("*").alias("rides"), total("fare_usd").alias("revenue_usd"))
        .withColumn("share_of_origin", F.col("rides") / origin_total)
    )


def compute_net_flows(rides: DataFrame) -> DataFrame:
    """Return ``routes`` with ``net_rides``: each route's rides minus those in the reverse direction."""
    endpoints = ("start_zone_id", "end_zone_id")
    pair_total = F.sum("rides").over(
        Window.partitionBy("market_id", F.least(*endpoints), F.greatest(*endpoints))
    )
    net_rides = F.when(F.col(endpoints[0]) == F.col(endpoints[1]), 0).otherwise(
        2 * F.col("rides") - pair_total
    )
    return routes(rides).withColumn("net_rides", net_rides)


def _group_by_zone_label(
    rides: DataFrame, zones: DataFrame, *partial_sums: Column
) -> GroupedData:
    per_zone = rides.groupBy(F.col("start_zone_id").alias("zone_id")).agg(
        F.count("*").alias("rides"), *partial_sums
    )
    return with_zone(per_zone, zones).groupBy(*ZONE_LABEL_COLUMNS)
