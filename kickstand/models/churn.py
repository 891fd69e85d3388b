"""Churn prediction: identify active riders who will not ride in the next two weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.literals import is_in
from kickstand.models import logistic
from kickstand.operators.riders import filter_identified_rides
from kickstand.sources.scratch import checkpoint_rows

ACTIVE_DAYS = 28
HORIZON_DAYS = 14


def predict(
    rides: DataFrame, cutoff: date, training_weeks: int | None = None
) -> DataFrame:
    """Predict ``churn_probability`` for every rider active in the 28 days up to ``cutoff``.

    The model uses ride recency and frequency features and is trained only on rides up to the cutoff.
    Any later rides are used only to populate the ``churned`` label for evaluation.

    Training examples come from every week with 28 days of history, or only the latest ``training_weeks``.
    """
    first_day = rides.agg(F.min("ride_date")).first()[0] or cutoff
    origins = logistic.get_origin_dates(
        cutoff,
        HORIZON_DAYS,
        first_day + timedelta(days=ACTIVE_DAYS - 1),
        training_weeks,
    )
    activity = checkpoint_rows(_build_rider_features(rides, origins))
    recency = F.col("days_since_last_ride")
    days_ridden = F.col("days_ridden")
    frequency = days_ridden / (F.col("days_since_first_ride") - recency + 7)
    features = {
        "away": recency,
        "regularity": F.log(days_ridden),
        "missed": F.log1p(recency * frequency),
    }
    probability = logistic.fit(
        activity.filter(F.col("origin") < cutoff), features, "churned"
    )
    return activity.filter(F.col("origin") == cutoff).select(
        "user_id",
        "recent_rides",
        recency,
        "churned",
        probability.alias("churn_probability"),
    )


def _build_rider_features(rides: DataFrame, origins: list[date]) -> DataFrame:
    """Build recent activity features and the churn label for each active rider at each origin date."""
    age = F.col("age")
    is_history = age >= 0
    first_origin = logistic.week_ending(
        F.date_sub("ride_date", HORIZON_DAYS), max(origins)
    )
    offset_days = F.explode(
        F.sequence(F.lit(0), F.lit(HORIZON_DAYS + ACTIVE_DAYS - 1), F.lit(7))
    )
    return (
        filter_identified_rides(rides)
        .groupBy("user_id", "ride_date")
        .agg(F.count("*").alias("rides"))
        .withColumn("days_on", offset_days)
        .withColumn("origin", F.date_add(first_origin, "days_on"))
        .withColumn("age", F.datediff("origin", "ride_date"))
        .filter(is_in("origin", origins) & (age < ACTIVE_DAYS))
        .groupBy("user_id", "origin")
        .agg(
            F.sum(F.when(is_history, F.col("rides"))).alias("recent_rides"),
            F.count_if(is_history).alias("days_ridden"),
            F.min(F.when(is_history, age)).alias("days_since_last_ride"),
            F.max(age).alias("days_since_first_ride"),
            F.bool_and(is_history).alias("churned"),
        )
        .filter(F.col("days_ridden") > 0)
    )
