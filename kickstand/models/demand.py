"""Seven-day ride demand forecasts per zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.zones import aggregate_daily_demand
from kickstand.periods import Period
from kickstand.sources.scratch import checkpoint_rows

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 35.0

# Pseudo-count of rides used to smooth a zone's weekday factor towards that of its zone type.
WEEKDAY_PRIOR_WEIGHT = 100.0


def forecast(demand: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_rides`` per zone for each of the seven days after ``cutoff``.

    ``demand`` is the output of ``aggregate_daily_demand``; only dates up to the cutoff are used. Each
    prediction is the zone's level times a weekday factor, both exponentially weighted towards recent
    days. The factor uses that of the zone type as its prior. Days with no rides in an entire market
    are treated as outages rather than zero demand.
    """
    decay_weight = F.pow(0.5, F.datediff(F.lit(cutoff), "ride_date") / HALF_LIFE_DAYS)
    weekday = F.weekday("ride_date").alias("weekday")
    history = demand.filter(F.col("ride_date") <= cutoff).join(
        zones.select("zone_id", "market_id"), "zone_id"
    )
    observed = history.groupBy("zone_id", weekday).agg(
        F.sum(decay_weight * F.col("rides")).alias("observed")
    )
    open_days = (
        history.select("market_id", "ride_date")
        .distinct()
        .groupBy("market_id", weekday)
        .agg(F.sum(decay_weight).alias("open_days"))
    )

    zone_window = Window.partitionBy("zone_id")
    type_window = Window.partitionBy("zone_type", "weekday")
    level = F.try_divide(
        F.sum("observed").over(zone_window), F.sum("open_days").over(zone_window)
    )
    expected = F.col("level") * F.col("open_days")
    type_factor = _smoothed_factor(
        F.sum("observed").over(type_window),
        F.sum(expected).over(type_window),
        F.lit(1.0),
    )
    predicted = F.col("level") * _smoothed_factor(
        F.col("observed"), expected, type_factor
    )
    return (
        zones.withColumn(
            "forecast_date", F.explode(Period.after(cutoff, HORIZON_DAYS).dates())
        )
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(observed, ["zone_id", "weekday"], "left")
        .join(open_days, ["market_id", "weekday"], "left")
        .fillna(0.0, ["observed", "open_days"])
        .withColumn("level", F.coalesce(level, F.lit(0.0)))
        .select(
            "zone_id", "forecast_date", F.round(predicted, 6).alias("predicted_rides")
        )
    )


def backtest(zone_kpi: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Join the ``forecast`` with actuals and a seasonal naive baseline that repeats the previous week."""
    demand = checkpoint_rows(aggregate_daily_demand(zone_kpi))
    join_keys = ["zone_id", "forecast_date"]
    naive_forecast = demand.withColumn("ride_date", F.date_add("ride_date", 7))
    return (
        forecast(demand, zones, cutoff)
        .join(demand.toDF(*join_keys, "actual_rides"), join_keys, "left")
        .join(naive_forecast.toDF(*join_keys, "naive_rides"), join_keys, "left")
        .fillna(0, ["actual_rides", "naive_rides"])
        .select(*join_keys, "actual_rides", "naive_rides", "predicted_rides")
    )


def _smoothed_factor(observed: Column, expected: Column, prior: Column) -> Column:
    """Return the ratio of observed to expected rides, shrunk towards ``prior`` when counts are low."""
    return (observed + WEEKDAY_PRIOR_WEIGHT * prior) / (expected + WEEKDAY_PRIOR_WEIGHT)
