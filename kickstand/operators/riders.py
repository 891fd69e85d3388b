"""Rider activity, retention and churn.

Rides are pre-aggregated to a few rows per rider before any window or join with the rider dimension,
so a shared guest account with a large share of all rides does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import week_start
from kickstand.functions.exact import (
    round_half_even,
    rounded_ratio,
    total,
    sum_as_double,
)
from kickstand.functions.rules import pseudonymize_id
from kickstand.operators.lookups import CITY_COLUMNS, with_city
from kickstand.operators.ranking import with_row_number

# 2^14 registers take at most 16 KiB per sketch and give a standard error of 0.8%.
SKETCH_PRECISION = 14


def filter_identified_rides(rides: DataFrame) -> DataFrame:
    """Return the rides with a non-null ``user_id``."""
    return rides.filter(F.col("user_id").isNotNull())


def count_daily_active(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the exact distinct rider count per city and day."""
    return (
        with_city(rides, markets)
        .groupBy(*CITY_COLUMNS, F.col("ride_date").alias("activity_date"))
        .agg(F.count_distinct("user_id").alias("daily_active_users"))
        .orderBy("activity_date", *CITY_COLUMNS)
    )


def aggregate_by_segment(rides: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate riders, rides and revenue per segment, for registered riders only."""
    per_rider = rides.groupBy("user_id").agg(
        F.count("*").alias("rides"),
        total("fare_usd").alias("revenue"),
        sum_as_double("duration_sec").alias("seconds"),
        F.count("duration_sec").alias("timed"),
    )
    return (
        per_rider.join(users.select("user_id", "segment"), "user_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("riders"),
            F.sum("rides").alias("rides"),
            round_half_even(total("revenue"), 2).alias("revenue_usd"),
            rounded_ratio(F.sum("seconds"), F.sum("timed") * 60, 2).alias(
                "avg_duration_min"
            ),
        )
        .orderBy(F.desc("revenue_usd"), "segment")
    )


def count_lapsed_by_segment(
    rides: DataFrame, users: DataFrame, as_of: date, inactive_days: int = 14
) -> DataFrame:
    """Count the ``users`` per segment whose last ride was at least ``inactive_days`` before ``as_of``.

    The last ride is computed per rider and market, so a rider in two markets can be counted twice.
    ``pct_of_base`` is the segment's share of the lapsed riders, not of all riders.
    """
    lapsed = (
        rides.groupBy("user_id", "market_id")
        .agg(F.datediff(F.lit(as_of), F.max("ride_date")).alias("days"))
        .filter(F.col("days") >= inactive_days)
    )
    # The unpartitioned window is safe because its input has only one row per segment.
    total_lapsed = F.sum("user_count").over(Window.partitionBy())
    return (
        lapsed.join(users.select("user_id", "segment"), "user_id")
        .groupBy("segment")
        .agg(F.count("*").alias("user_count"), F.sum("days").alias("days"))
        .select(
            "segment",
            "user_count",
            rounded_ratio(F.col("user_count") * 100, total_lapsed, 2).alias(
                "pct_of_base"
            ),
            rounded_ratio("days", "user_count", 1).alias("avg_days_since_last_ride"),
        )
        .orderBy(F.desc("user_count"), "segment")
    )


def count_rolling_active(
    rides: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct riders per market over trailing windows of ``window_days``, for each day with riders.

    Each active day contributes +1 on that date and -1 when it leaves the window or the rider rides
    again, whichever is first. A running sum of these deltas gives exact distinct counts without
    exploding each ride into every window that contains it.
    """
    next_ride_date = F.lead("ride_date").over(
        Window.partitionBy("market_id", "user_id").orderBy("ride_date")
    )
    gap_counts = (
        filter_identified_rides(rides)
        .select("market_id", "user_id", "ride_date")
        .distinct()
        .withColumn(
            "pause",
            F.least(F.datediff(next_ride_date, "ride_date"), F.lit(max(window_days))),
        )
        .groupBy("market_id", "ride_date", "pause")
        .agg(F.count("*").alias("riders"))
    )
    events = [
        F.struct(
            F.lit(0).alias("leaves_span"), F.col("ride_date").alias("activity_date")
        )
    ]
    for days in window_days:
        exit_date = F.date_add("ride_date", F.least("pause", F.lit(days)))
        events.append(
            F.struct(F.lit(days).alias("leaves_span"), exit_date.alias("activity_date"))
        )

    is_entry = F.col("leaves_span") == 0
    riders = F.col("riders")
    running_window = Window.partitionBy("market_id").orderBy("activity_date")
    column_names = {days: f"riders_{days}d" for days in window_days}
    deltas = [
        F.sum(
            F.when(is_entry, riders).when(F.col("leaves_span") == days, -riders)
        ).alias(name)
        for days, name in column_names.items()
    ]
    return (
        gap_counts.select("market_id", "riders", F.inline(F.array(*events)))
        .groupBy("market_id", "activity_date")
        .agg(*deltas, F.bool_or(is_entry).alias("has_riders"))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in column_names.values()}
        )
        .filter("has_riders")
        .drop("has_riders")
        .withColumn(
            "stickiness",
            F.col(column_names[min(window_days)])
            / F.col(column_names[max(window_days)]),
        )
    )


def daily_sketches(rides: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of riders per market and day, along with their ride count."""
    # Hash the ids first because sketches ignore empty strings.
    return (
        filter_identified_rides(rides)
        .groupBy("ride_date", "market_id")
        .agg(
            F.count("*").alias("rides"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION).alias("riders"),
        )
    )


def estimate_rolling_active(
    sketches: DataFrame, markets: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct riders per country over trailing windows of ``window_days``, from ``daily_sketches``."""
    date_window = Window.partitionBy("country_code").orderBy(
        F.unix_date("activity_date")
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("riders").over(date_window.rangeBetween(1 - days, 0))
        ).alias(f"riders_{days}d")
        for days in window_days
    ]
    return (
        with_city(sketches, markets)
        .groupBy("country_code", F.col("ride_date").alias("activity_date"))
        .agg(F.sum("rides").alias("rides"), F.hll_union_agg("riders").alias("riders"))
        .select("country_code", "activity_date", "rides", *estimates)
    )


def compute_cohort_retention(rides: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by home market and first-ride week."""
    rider_weeks = rides.groupBy("user_id", week_start("ride_date").alias("week")).agg(
        total("fare_usd").alias("revenue")
    )
    # Every member is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_riders").over(
        Window.partitionBy("market_id", "cohort_week")
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        rider_weeks.join(users.select("user_id", "market_id"), "user_id")
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("market_id", "cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_riders"), total("revenue").alias("revenue_usd"))
        .select(
            "market_id",
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_riders",
            (F.col("active_riders") / cohort_size).alias("retention"),
            "revenue_usd",
        )
    )


def winback_audience(
    rides: DataFrame, users: DataFrame, as_of: date, inactive_days: int = 14
) -> DataFrame:
    """Return lapsed riders in the 'returning' segment, ranked by revenue within their home market."""
    per_zone = rides.groupBy("user_id", "start_zone_id").agg(
        F.count("*").alias("rides"),
        total("fare_usd").alias("revenue"),
        F.max("ride_date").alias("last_ride_date"),
    )
    zone = F.col("start_zone_id")
    zone_sort_key = F.when(zone.isNotNull(), F.struct(-F.col("rides"), zone))
    lapsed = (
        per_zone.groupBy("user_id")
        .agg(
            F.max("last_ride_date").alias("last_ride_date"),
            F.sum("rides").alias("rides"),
            total("revenue").alias("revenue_usd"),
            F.min_by(zone, zone_sort_key).alias("usual_zone_id"),
        )
        .filter(F.datediff(F.lit(as_of), "last_ride_date") >= inactive_days)
    )
    returning_users = users.filter(F.col("segment") == "returning").select(
        "user_id", "market_id"
    )
    return with_row_number(
        lapsed.join(returning_users, "user_id"),
        "priority",
        key="market_id",
        order=[F.desc("revenue_usd"), "user_id"],
    ).select(
        "user_id",
        "market_id",
        "priority",
        "last_ride_date",
        "rides",
        "revenue_usd",
        "usual_zone_id",
    )


def upsert_user_dimension(users: DataFrame, rides: DataFrame) -> DataFrame:
    """Upsert the rider dimension, extending its dates to cover ``rides`` and adding ``merge_action``.

    Unknown riders are inserted as 'new', in the market of their first ride. No rows are deleted.
    """
    per_market = (
        filter_identified_rides(rides)
        .groupBy("user_id", "market_id")
        .agg(
            F.min("ride_date").alias("first_seen"),
            F.max("ride_date").alias("last_seen"),
        )
    )
    per_rider = per_market.groupBy("user_id").agg(
        F.min_by("market_id", F.struct("first_seen", "market_id")).alias(
            "first_market_id"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    first_date = F.least("first_ride_date", "first_seen")
    last_date = F.greatest("last_ride_date", "last_seen")
    is_unchanged = first_date.eqNullSafe(
        F.col("first_ride_date")
    ) & last_date.eqNullSafe(F.col("last_ride_date"))
    is_new = F.col("market_id").isNull()
    action = (
        F.when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    return users.join(per_rider, "user_id", "full").select(
        "user_id",
        F.coalesce("market_id", "first_market_id").alias("market_id"),
        F.when(is_new, "new").otherwise(F.col("segment")).alias("segment"),
        first_date.alias("first_ride_date"),
        last_date.alias("last_ride_date"),
        action.alias("merge_action"),
    )


def pseudonymized(df: DataFrame) -> DataFrame:
    """Replace ``user_id`` with a hashed ``user_key``."""
    return df.withColumn(
        "user_id", pseudonymize_id("user_id", "user")
    ).withColumnRenamed("user_id", "user_key")
