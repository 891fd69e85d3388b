"""Management reports built on the daily aggregates.

Averages of daily values are unweighted, so every day or zone counts equally regardless of volume.
Days without rides are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.exact import round_half_even, rounded_ratio, total
from kickstand.operators.lookups import (
    CITY_COLUMNS,
    ZONE_LABEL_COLUMNS,
    with_city,
    with_zone,
)


def compute_city_utilization(zone_kpi: DataFrame, markets: DataFrame) -> DataFrame:
    """Return rides, revenue and mean zone utilization for each city and day."""
    return (
        with_city(zone_kpi, markets)
        .groupBy(*CITY_COLUMNS, "kpi_date")
        .agg(
            F.sum("ride_count").alias("rides"),
            round_half_even(F.avg("utilization_rate"), 4).alias("avg_utilization_rate"),
            round_half_even(total("revenue_usd"), 2).alias("revenue_usd"),
        )
        .orderBy("kpi_date", *CITY_COLUMNS)
    )


def compute_city_daily_averages(
    market_summary: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return the average daily rides, revenue and active riders for each city."""
    day_count = F.count("*")
    return (
        with_city(market_summary, markets)
        .groupBy(*CITY_COLUMNS)
        .agg(
            rounded_ratio(F.sum("total_rides"), day_count, 0).alias("avg_daily_rides"),
            rounded_ratio(total("total_revenue_usd"), day_count, 2).alias(
                "avg_daily_revenue_usd"
            ),
            rounded_ratio(F.sum("active_users"), day_count, 0).alias("avg_dau"),
        )
        .orderBy(F.desc("avg_daily_revenue_usd"), *CITY_COLUMNS)
    )


def build_city_summary(market_summary: DataFrame, markets: DataFrame) -> DataFrame:
    """Build the weekly report summary: one row per city, highest revenue first."""
    return (
        with_city(market_summary, markets)
        .groupBy(*CITY_COLUMNS)
        .agg(
            F.sum("total_rides").alias("total_rides"),
            round_half_even(total("total_revenue_usd"), 2).alias("revenue_usd"),
            rounded_ratio(F.sum("active_users"), F.count("*"), 0).alias("avg_dau"),
            round_half_even(F.avg("avg_ride_duration_sec") / 60, 2).alias(
                "avg_duration_min"
            ),
            F.sum("maintenance_events").alias("maintenance_events"),
        )
        .orderBy(F.desc("revenue_usd"), *CITY_COLUMNS)
    )


def zone_heatmap(zone_kpi: DataFrame, zones: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top zones by revenue with mean daily utilization. Zones with identical labels are merged."""
    return (
        with_zone(zone_kpi, zones)
        .groupBy(*ZONE_LABEL_COLUMNS)
        .agg(
            F.sum("ride_count").alias("rides"),
            round_half_even(total("revenue_usd"), 2).alias("revenue_usd"),
            round_half_even(F.avg("utilization_rate"), 4).alias("utilization"),
        )
        .orderBy(F.desc("revenue_usd"), *ZONE_LABEL_COLUMNS)
        .limit(limit)
    )
