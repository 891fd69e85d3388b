"""Standard business queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.dataset import open_dataset
from kickstand.jobs import weekly_report
from kickstand.operators import repairs, reports, revenue, riders, zones
from kickstand.operators.lookups import (
    ZONE_CENTRE_COLUMNS,
    ZONE_LABEL_COLUMNS,
    filter_by_country,
    get_markets_in_countries,
)
from kickstand.parameters import PINNED_PARAMETERS, RECENT_DAYS, Parameters
from kickstand.periods import Period, start_of_week


def daily_active_users(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Count daily active riders per city over the period."""
    data = open_dataset(spark, folder)
    return riders.count_daily_active(data.rides(params.period), data.markets())


def zone_ride_duration(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return the 30 start zones in a country with the shortest ride durations."""
    data = open_dataset(spark, folder)
    rides = filter_by_country(
        data.rides(params.period), data.markets(), params.market_code
    )
    return zones.rank_by_shortest_duration(rides, data.zones())


def revenue_per_scooter(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Compute each market's daily revenue per scooter, counting only scooters with rides."""
    data = open_dataset(spark, folder)
    return revenue.compute_revenue_per_scooter(
        data.rides(params.period), data.markets(), params.period.days
    )


def churn_proxy(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Count lapsed riders registered in a country, by segment."""
    data = open_dataset(spark, folder)
    users = filter_by_country(data.users(), data.markets(), params.market_code)
    return riders.count_lapsed_by_segment(
        data.rides(), users, params.as_of_date, params.inactive_days
    )


def peak_hours(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Aggregate rides and revenue by city and UTC hour."""
    data = open_dataset(spark, folder)
    return revenue.aggregate_by_utc_hour(data.rides(params.period), data.markets())


def maintenance_downtime(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Aggregate a country's repairs and downtime by city and issue type."""
    data = open_dataset(spark, folder)
    markets = get_markets_in_countries(data.markets(), params.market_code)
    return repairs.aggregate_downtime_by_issue(data.repairs(params.period), markets)


def cross_market_benchmark(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Compare cities across the selected countries."""
    data = open_dataset(spark, folder)
    markets = get_markets_in_countries(data.markets(), *params.countries)
    return revenue.benchmark_cities(data.rides(params.period), markets)


def top_zones_by_revenue(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return a country's top start zones by revenue."""
    data = open_dataset(spark, folder)
    rides = filter_by_country(
        data.rides(params.period), data.markets(), params.market_code
    )
    return zones.rank_by_revenue(rides, data.zones(), params.limit)


def utilization_by_market(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Compute daily rides, revenue and mean zone utilization per city."""
    data = open_dataset(spark, folder)
    return reports.compute_city_utilization(
        data.zone_kpi(params.period), data.markets()
    )


def rebalancing_priority(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return a market's highest-priority zones for scooter removal, with a recommended action."""
    ranked = weekly_report.rank_priority_zones(
        open_dataset(spark, folder), params, [params.market_code]
    )
    return ranked.orderBy("priority").select(
        "city",
        "zone_id",
        *ZONE_LABEL_COLUMNS,
        *ZONE_CENTRE_COLUMNS,
        "idle_hours_pct",
        "daily_rides",
        "demand_gap",
        "rebalancing_score",
        F.col("action").alias("recommended_action"),
    )


def weekly_revenue_change(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Compute each market's week-over-week revenue change for the week containing ``week_end_date``."""
    data = open_dataset(spark, folder)
    week_start = start_of_week(params.week_end_date)
    return revenue.compare_week_over_week(
        data.rides(revenue.get_comparison_period(week_start)),
        data.markets(),
        week_start,
    )


def user_segments(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Aggregate a country's riders, rides and revenue by rider segment."""
    data = open_dataset(spark, folder)
    rides = filter_by_country(
        data.rides(params.period), data.markets(), params.market_code
    )
    return riders.aggregate_by_segment(rides, data.users())


def revenue_decomposition(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Decompose a country's weekly revenue change into volume and price effects."""
    data = open_dataset(spark, folder)
    week_start = params.current_week_start
    rides = filter_by_country(
        data.rides(revenue.get_comparison_period(week_start)),
        data.markets(),
        params.market_code,
    )
    return revenue.compute_volume_and_price_effects(rides, week_start)


def idle_fleet_by_zone(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return the 25 zones in a country with the highest idle percentage on the target date."""
    data = open_dataset(spark, folder)
    idle_hours = data.idle_hours(Period.day(params.target_date))
    return zones.rank_by_idle_pct(
        filter_by_country(idle_hours, data.markets(), params.market_code), data.zones()
    )


def high_downtime_scooters(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return the top scooters by repair downtime among those registered in a country."""
    data = open_dataset(spark, folder)
    period = params.period
    scooters = filter_by_country(data.scooters(), data.markets(), params.market_code)
    return repairs.find_high_downtime_scooters(
        scooters,
        data.repairs(period),
        data.snapshots(period),
        data.rides(period),
        params.limit,
    )


def market_kpi(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Compute average daily rides, revenue and riders per city, from 30 days ago onwards."""
    data = open_dataset(spark, folder)
    recent_period = Period(first=params.today).with_history(RECENT_DAYS)
    return reports.compute_city_daily_averages(
        data.market_summary(recent_period), data.markets()
    )
