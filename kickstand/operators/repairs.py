"""Repair metrics: downtime, backlog, and reliability by scooter and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import (
    DAY,
    HOUR,
    hours_between,
    to_microseconds,
    utc_date,
)
from kickstand.functions.exact import (
    round_half_even,
    rounded_ratio,
    total,
    sum_as_double,
)
from kickstand.functions.rules import is_idle
from kickstand.operators import timelines, versions
from kickstand.operators.lookups import with_city
from kickstand.operators.ranking import compute_exact_medians
from kickstand.operators.skew import salted_join
from kickstand.periods import Period


def aggregate_downtime_by_issue(repairs: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate reported repairs and downtime in ``markets`` by city and issue type, most downtime first."""
    total_hours = total("downtime_hours")
    return (
        with_city(repairs, markets)
        .groupBy("city", "issue_type")
        .agg(
            F.count("*").alias("maintenance_events"),
            round_half_even(total_hours, 2).alias("total_downtime_hours"),
            rounded_ratio(total_hours, F.count("downtime_hours"), 2).alias(
                "avg_downtime_hours"
            ),
        )
        .orderBy(F.desc("total_downtime_hours"), "city", "issue_type")
    )


def find_high_downtime_scooters(
    scooters: DataFrame,
    repairs: DataFrame,
    snapshots: DataFrame,
    rides: DataFrame,
    limit: int = 20,
) -> DataFrame:
    """Return the ``scooters`` with the most downtime, with their idle share and rides across all markets.

    ``avg_idle_pct`` is only a flag: 1 if the scooter was ever available, 0 if it has no snapshots,
    and otherwise null. ``idle_share`` is the share of its snapshots in which it was available.
    """
    downtime = repairs.groupBy("scooter_id").agg(total("downtime_hours").alias("hours"))
    idle_shares = snapshots.groupBy("scooter_id").agg(
        (F.count_if(is_idle()) / F.count("*")).alias("share")
    )
    ride_counts = rides.groupBy("scooter_id").agg(F.count("*").alias("rides"))
    share = F.col("share")
    return (
        scooters.join(downtime, "scooter_id", "left")
        .join(idle_shares, "scooter_id", "left")
        .join(ride_counts, "scooter_id", "left")
        .select(
            "scooter_id",
            "model",
            F.coalesce("hours", F.lit(0.0)).alias("maintenance_downtime_hours"),
            F.when(share.isNull(), 0.0).when(share > 0, 1.0).alias("avg_idle_pct"),
            F.coalesce("rides", F.lit(0)).alias("ride_count"),
            F.coalesce(share, F.lit(0.0)).alias("idle_share"),
        )
        .orderBy(
            F.desc("maintenance_downtime_hours"),
            F.desc_nulls_last("avg_idle_pct"),
            "scooter_id",
        )
        .limit(limit)
    )


def rides_during_repair(rides: DataFrame, delivered_repairs: DataFrame) -> DataFrame:
    """Return rides that started while their scooter was under repair, using each repair's latest version."""
    ride_starts = rides.select(
        "ride_id", "scooter_id", F.col("started_at").alias("ride_started_at")
    )
    latest_repairs = versions.get_latest_records(delivered_repairs, "event_id").select(
        "event_id", "scooter_id", "issue_type", "started_at", "ended_at"
    )
    return timelines.interval_join(
        ride_starts.distinct(),
        latest_repairs,
        key="scooter_id",
        time="ride_started_at",
        start="started_at",
        end="ended_at",
    ).select(
        "event_id",
        "ride_id",
        "ride_started_at",
        "scooter_id",
        "issue_type",
        F.col("started_at").alias("repair_started_at"),
        F.col("ended_at").isNull().alias("repair_open"),
    )


def backlog(
    delivered_repairs: DataFrame, markets: DataFrame, period: Period
) -> DataFrame:
    """Count repairs opened, closed and still open per market and UTC day, with the scooter hours lost.

    Repairs are deduplicated to their latest version; those that end before they start are dropped.
    Each repair becomes two events regardless of duration, and a running sum fills in the days between.
    """
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    boundary_events = F.array(
        F.struct(started_at.alias("at"), F.lit(1).alias("change")),
        F.struct(ended_at.alias("at"), F.lit(-1).alias("change")),
    )
    micros_since_midnight = F.pmod(F.unix_micros("at"), F.lit(to_microseconds(DAY)))
    events = (
        versions.get_latest_records(delivered_repairs, "event_id")
        .filter(ended_at.isNull() | (ended_at >= started_at))
        .select("market_id", F.inline(boundary_events))
        .filter(F.col("at").isNotNull())
        .select(
            "market_id",
            utc_date("at").alias("backlog_date"),
            "change",
            (F.col("change") * micros_since_midnight)
            .cast("decimal(20,0)")
            .alias("not_lost"),
        )
    )
    date_spine = markets.select(
        "market_id",
        F.explode(period.dates()).alias("backlog_date"),
        F.lit(True).alias("reported"),
    )
    running_window = Window.partitionBy("market_id").orderBy("backlog_date")
    lost_micros = F.col("backlog").cast("decimal(20,0)") * to_microseconds(
        DAY
    ) - F.coalesce("not_lost", F.lit(0))
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("market_id", "backlog_date")
        .agg(
            F.count_if(F.col("change") > 0).alias("opened"),
            F.count_if(F.col("change") < 0).alias("closed"),
            F.sum("not_lost").alias("not_lost"),
            F.bool_or("reported").alias("reported"),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
        .filter("reported")
        .select(
            "market_id",
            "backlog_date",
            "opened",
            "closed",
            "backlog",
            (lost_micros.cast("double") / to_microseconds(HOUR)).alias("lost_hours"),
        )
    )


def model_reliability(
    scooters: DataFrame, rides: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Compute repairs per 1,000 km and the median hours between repairs for each scooter model.

    Repairs are deduplicated by scooter and start time. Unregistered scooters are excluded.
    """
    models = scooters.select("scooter_id", "model")
    repair_starts = salted_join(
        repairs.select("scooter_id", "started_at"), models, "scooter_id"
    ).distinct()
    intervals = timelines.with_previous(
        repair_starts, "started_at", key="scooter_id", time="started_at"
    ).withColumn("hours", hours_between("previous", "started_at"))
    distances = rides.groupBy("scooter_id").agg(
        sum_as_double("distance_m").alias("metres")
    )

    # Union and group instead of joining on model, so that a null model is kept as its own group.
    combined = (
        models.join(distances, "scooter_id", "left")
        .unionByName(
            repair_starts.select("model", "started_at"), allowMissingColumns=True
        )
        .unionByName(
            compute_exact_medians(intervals, "hours", key="model", band_width=1.0),
            allowMissingColumns=True,
        )
    )
    distance_km = F.coalesce(F.sum("metres"), F.lit(0)) / 1000
    repair_count = F.count("started_at")
    return combined.groupBy("model").agg(
        F.count("scooter_id").alias("scooters"),
        distance_km.alias("distance_km"),
        repair_count.alias("repairs"),
        F.when(distance_km > 0, 1000 * repair_count / distance_km).alias(
            "repairs_per_1000_km"
        ),
        F.max("median").alias("median_hours_between"),
    )
