"""Pricing and revenue queries over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import Source, open_dataset
from kickstand.operators import pricing, revenue


def ride_pricing(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute each ride's list fare from its market's tariff, in local currency and USD."""
    data = open_dataset(spark, folder)
    return pricing.with_list_price(
        data.rides(), data.markets(), data.usd_rates()
    ).select("ride_id", "market_id", "duration_sec", "list_fare_local", "list_fare_usd")


def fare_audit(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare billed fares with list fares by market and week."""
    data = open_dataset(spark, folder)
    return pricing.fare_audit(data.rides(), data.markets(), data.usd_rates())


def revenue_mix(spark: SparkSession, folder: Source) -> DataFrame:
    """Decompose each market's weekly revenue change into volume, ticket size and zone mix effects."""
    data = open_dataset(spark, folder)
    return revenue.compute_mix_effects(data.rides(), data.markets())


def weekly_rollup(spark: SparkSession, folder: Source) -> DataFrame:
    """Roll up weekly rides, revenue, riders and scooters to market, country and grand total levels."""
    data = open_dataset(spark, folder)
    return revenue.build_weekly_rollup(data.rides(), data.markets())


def local_peak_hours(spark: SparkSession, folder: Source) -> DataFrame:
    """Aggregate demand by weekday and hour in each market's local time zone."""
    data = open_dataset(spark, folder)
    return revenue.aggregate_by_local_hour(data.rides(), data.markets())
