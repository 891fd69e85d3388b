"""Revenue by market, hour and week, and price-volume-mix analysis of its changes.

A null fare counts as zero revenue. Results are rounded half-even where a report shows them rounded.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions import clock
from kickstand.functions.exact import (
    as_decimal,
    round_half_even,
    rounded_ratio,
    total,
    sum_as_double,
)
from kickstand.operators.lookups import (
    CITY_COLUMNS,
    filter_by_markets,
    with_city,
    with_market,
)
from kickstand.periods import Period

WEEK = timedelta(weeks=1)
MIN_BASE_REVENUE = 0.01
EPSILON_USD = 1e-9


def revenue_usd() -> Column:
    """Return an aggregate expression for the sum of fares, rounded to cents."""
    return round_half_even(total("fare_usd"), 2).alias("revenue_usd")


def compute_revenue_per_scooter(
    rides: DataFrame, markets: DataFrame, day_count: int
) -> DataFrame:
    """Return each market's daily revenue per active scooter over ``day_count`` days, with or without rides."""
    market_totals = rides.groupBy("market_id").agg(
        total("fare_usd").alias("revenue"),
        F.count_distinct("scooter_id").alias("active_scooters"),
        F.count("*").alias("total_rides"),
    )
    scooter_days = F.col("active_scooters") * max(day_count, 1)
    return (
        with_city(market_totals, markets)
        .select(
            "market_id",
            *CITY_COLUMNS,
            rounded_ratio("revenue", scooter_days, 4).alias(
                "revenue_per_scooter_per_day"
            ),
            "active_scooters",
            "total_rides",
            round_half_even("revenue", 2).alias("total_revenue_usd"),
        )
        .orderBy(F.desc("revenue_per_scooter_per_day"), "market_id")
    )


def aggregate_by_utc_hour(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate rides and revenue by city name and UTC start hour, busiest hours first."""
    return (
        with_city(rides, markets)
        .groupBy("city", clock.utc_hour("started_at").alias("hour_of_day"))
        .agg(F.count("*").alias("ride_count"), revenue_usd())
        .orderBy("city", F.desc("ride_count"), "hour_of_day")
    )


def aggregate_by_local_hour(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate rides and revenue by weekday and hour in each market's local time zone.

    Rides are pre-aggregated per minute, so that each minute is converted to local time only once.
    """
    per_minute = rides.groupBy(
        "market_id", clock.time_slot("started_at", clock.MINUTE).alias("minute")
    ).agg(F.count("*").alias("rides"), total("fare_usd").alias("revenue"))
    timestamp = F.timestamp_seconds(F.col("minute") * 60)
    timezone = F.col("timezone")
    market_rides = F.sum("ride_count").over(Window.partitionBy("market_id"))
    return (
        with_market(per_minute, markets, "timezone")
        .groupBy(
            "market_id",
            clock.local_weekday(timestamp, timezone).alias("local_weekday"),
            clock.local_hour(timestamp, timezone).alias("local_hour"),
        )
        .agg(F.sum("rides").alias("ride_count"), total("revenue").alias("revenue_usd"))
        .withColumn("share_of_rides", F.col("ride_count") / market_rides)
    )


def benchmark_cities(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Compare ride volume, revenue, ride length and fleet usage across the cities in ``markets``."""
    return (
        with_city(rides, markets)
        .groupBy(*CITY_COLUMNS)
        .agg(
            F.count("*").alias("total_rides"),
            revenue_usd(),
            rounded_ratio(
                sum_as_double("duration_sec"), F.count("duration_sec") * 60, 2
            ).alias("avg_duration_min"),
            rounded_ratio(sum_as_double("distance_m"), F.count("distance_m"), 0).alias(
                "avg_distance_m"
            ),
            F.count_distinct("user_id").alias("unique_users"),
            rounded_ratio(F.count("*"), F.count_distinct("scooter_id"), 2).alias(
                "rides_per_scooter"
            ),
        )
        .orderBy("country_code", F.desc("revenue_usd"), "city")
    )


def get_comparison_period(current_week: date) -> Period:
    """Return the date range covering ``current_week`` and the previous week."""
    return Period(current_week - WEEK, current_week + timedelta(days=6))


def compare_week_over_week(
    rides: DataFrame, markets: DataFrame, current_week: date
) -> DataFrame:
    """Return the week-over-week revenue change of each market with rides in both weeks, worst first."""
    current = as_decimal("current_revenue")
    previous = as_decimal("prev_revenue")
    base_revenue = F.greatest("prev_revenue", F.lit(MIN_BASE_REVENUE))
    return (
        with_city(
            _aggregate_comparison_weeks(rides, current_week, "market_id"), markets
        )
        .select(
            "market_id",
            *CITY_COLUMNS,
            round_half_even("current_revenue", 2).alias("current_week_revenue"),
            round_half_even("prev_revenue", 2).alias("prev_week_revenue"),
            rounded_ratio((current - previous) * 100, base_revenue, 2).alias("wow_pct"),
        )
        .orderBy("wow_pct", "market_id")
    )


def compute_volume_and_price_effects(rides: DataFrame, current_week: date) -> DataFrame:
    """Decompose the week-over-week revenue change into volume and price effects.

    Returns one row, or none if either week has no rides or ``current_week`` is not a Monday.
    """
    current = as_decimal("current_revenue")
    previous = as_decimal("prev_revenue")
    current_rides = F.col("current_rides")
    prev_rides = F.col("prev_rides")
    volume_numerator = previous * (current_rides - prev_rides)
    price_numerator = current * prev_rides - previous * current_rides
    return _aggregate_comparison_weeks(rides, current_week).select(
        F.lit(current_week).alias("current_week"),
        round_half_even("current_revenue", 2).alias("current_revenue"),
        round_half_even("prev_revenue", 2).alias("prev_revenue"),
        round_half_even(current - previous, 2).alias("revenue_delta"),
        rounded_ratio(volume_numerator, prev_rides, 2).alias("volume_effect_usd"),
        rounded_ratio(price_numerator, prev_rides, 2).alias("price_effect_usd"),
        current_rides,
        prev_rides,
    )


def compute_mix_effects(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Decompose each market's weekly revenue change into volume, ticket and zone-mix effects.

    The ticket effect compares each zone with its own previous mean fare, or with the market's if
    the zone is new. The mix effect is the residual: rides shifting between low- and high-fare zones.
    """
    zone_weeks = rides.groupBy(
        "market_id", "start_zone_id", clock.week_start("ride_date").alias("week_start")
    ).agg(F.count("*").alias("rides"), total("fare_usd").alias("revenue"))

    # Emit each zone-week twice: as the current week, and as the baseline for the following week.
    offset_days = F.explode(F.array(F.lit(0), F.lit(WEEK.days)))
    is_current = F.col("shift") == 0
    paired_weeks = (
        zone_weeks.withColumn("shift", offset_days)
        .groupBy(
            "market_id",
            "start_zone_id",
            F.date_add("week_start", "shift").alias("week_start"),
        )
        .agg(
            F.sum(F.when(is_current, F.col("rides"))).alias("rides"),
            F.sum(F.when(is_current, F.col("revenue"))).alias("revenue"),
            F.sum(F.when(~is_current, F.col("rides"))).alias("prev_rides"),
            F.sum(F.when(~is_current, F.col("revenue"))).alias("prev_revenue"),
        )
    )
    is_new_zone = F.col("prev_rides").isNull()
    market_weeks = (
        paired_weeks.groupBy("market_id", "week_start")
        .agg(
            F.sum("rides").alias("rides"),
            total("revenue").alias("revenue"),
            F.sum("prev_rides").alias("prev_rides"),
            total("prev_revenue").alias("prev_revenue"),
            F.sum(_price_effect("revenue", "rides")).alias("ticket_of_old_zones"),
            F.sum(F.when(is_new_zone, F.col("rides")).otherwise(0)).alias(
                "rides_of_new_zones"
            ),
            total(F.when(is_new_zone, F.col("revenue"))).alias("revenue_of_new_zones"),
        )
        .filter(F.col("rides").isNotNull() & F.col("prev_rides").isNotNull())
    )

    revenue_delta = (as_decimal("revenue") - as_decimal("prev_revenue")).cast("double")
    volume_effect = (
        (F.col("rides") - F.col("prev_rides"))
        * F.col("prev_revenue")
        / F.col("prev_rides")
    )
    ticket_effect = F.coalesce("ticket_of_old_zones", F.lit(0.0)) + _price_effect(
        "revenue_of_new_zones", "rides_of_new_zones"
    )
    mix_effect = _price_effect("revenue", "rides") - ticket_effect
    return filter_by_markets(market_weeks, markets).select(
        "market_id",
        "week_start",
        _zero_if_negligible(revenue_delta).alias("revenue_delta"),
        _zero_if_negligible(volume_effect).alias("volume_effect_usd"),
        _zero_if_negligible(ticket_effect).alias("ticket_effect_usd"),
        _zero_if_negligible(mix_effect).alias("mix_effect_usd"),
    )


def build_weekly_rollup(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up weekly rides, revenue, riders and scooters per market, per country and overall.

    A rider active in multiple markets counts once at higher levels. Rides are pre-aggregated by week,
    market and rider or scooter, so the three grouping sets expand those rows instead of the raw rides.
    """
    week = F.col("week_start")
    country = F.col("country_code")
    market = F.col("market_id")
    entity_totals = (
        rides.withColumn("week_start", clock.week_start("ride_date"))
        .groupingSets(
            [[week, market, "user_id"], [week, market, "scooter_id"]],
            week,
            market,
            "user_id",
            "scooter_id",
        )
        .agg(F.count("*").alias("rides"), total("fare_usd").alias("revenue"))
        .withColumns(
            {
                "is_scooter": F.col("scooter_id").isNotNull(),
                "id": F.coalesce("scooter_id", "user_id"),
            }
        )
    )
    is_scooter = F.col("is_scooter")
    grouping_sets = [
        [is_scooter, week, country, market],
        [is_scooter, week, country],
        [is_scooter, week],
    ]
    scope_totals = (
        with_city(entity_totals, markets)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("rides").alias("rides"),
            total("revenue").alias("revenue"),
            F.count_distinct("id").alias("members"),
        )
    )
    scope = (
        F.when(market.isNotNull(), "market")
        .when(country.isNotNull(), "country")
        .otherwise("all")
    )
    return scope_totals.groupBy(week, scope.alias("scope"), country, market).agg(
        F.max(F.when(is_scooter, F.col("rides"))).alias("rides"),
        F.max(F.when(is_scooter, F.col("revenue"))).alias("revenue_usd"),
        F.max(F.when(~is_scooter, F.col("members"))).alias("riders"),
        F.max(F.when(is_scooter, F.col("members"))).alias("scooters"),
    )


def _aggregate_comparison_weeks(
    rides: DataFrame, current_week: date, *keys: str
) -> DataFrame:
    """Aggregate rides and revenue for a Monday-based week and the previous one, for keys present in both."""
    is_current_week = clock.week_start("ride_date") == current_week
    is_previous_week = clock.week_start("ride_date") == current_week - WEEK
    return (
        rides.groupBy(*keys)
        .agg(
            F.count_if(is_current_week).alias("current_rides"),
            total(F.when(is_current_week, F.col("fare_usd"))).alias("current_revenue"),
            F.count_if(is_previous_week).alias("prev_rides"),
            total(F.when(is_previous_week, F.col("fare_usd"))).alias("prev_revenue"),
        )
        .filter((F.col("current_rides") > 0) & (F.col("prev_rides") > 0))
    )


def _price_effect(revenue_column: str, rides_column: str) -> Column:
    """Return revenue minus what the same rides would have earned at the previous mean fare.

    The subtraction is exact and comes before the division, so equal fares give exactly 0.
    """
    numerator = as_decimal(revenue_column) * F.col("prev_rides") - as_decimal(
        "prev_revenue"
    ) * F.col(rides_column)
    return numerator.cast("double") / F.col("prev_rides")


def _zero_if_negligible(amount: Column) -> Column:
    return F.when(F.abs(amount) <= EPSILON_USD, 0.0).otherwise(amount)
