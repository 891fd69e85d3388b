"""Predict which deployed scooters will need a repair in the next week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.literals import is_in
from kickstand.models import logistic
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import checkpoint_rows, stored

HORIZON_DAYS = 7

# Prior pseudo-counts: the repairs a scooter or scooter model needs to outweigh its peer group's rate.
SCOOTER_PRIOR_WEIGHT = 2.0
MODEL_PRIOR_WEIGHT = 20.0


def predict(
    snapshots: DataFrame,
    repairs: DataFrame,
    scooters: DataFrame,
    cutoff: date,
    training_weeks: int | None = None,
) -> DataFrame:
    """Predict ``repair_probability`` for every scooter with a snapshot on ``cutoff``.

    Each scooter's repair rate per deployed day is shrunk towards the rate of its scooter model, so
    new scooters rely on the model rate and older ones on their own history. A logistic regression
    converts that rate to a probability. Data after the cutoff only populates the ``repaired`` label.

    Training uses the full history, or only the latest ``training_weeks`` if given.
    """
    first_day = snapshots.agg(F.min("snapshot_date")).first()[0] or cutoff
    origin_dates = logistic.get_origin_dates(
        cutoff, HORIZON_DAYS, first_day, training_weeks
    )
    scooter_features = checkpoint_rows(
        _build_scooter_features(snapshots, repairs, scooters, origin_dates)
    )

    fleet_window = Window.partitionBy("origin")
    fleet_rate = (F.sum("past_repairs").over(fleet_window) + 1) / F.sum(
        "street_days"
    ).over(fleet_window)
    model_rates = (
        scooter_features.groupBy("origin", "model")
        .agg(
            F.sum("past_repairs").alias("past_repairs"),
            F.sum("street_days").alias("street_days"),
        )
        .select(
            "origin",
            "model",
            _posterior_repair_rate(fleet_rate, MODEL_PRIOR_WEIGHT).alias("model_rate"),
        )
    )
    examples = scooter_features.join(
        broadcast_if_small(stored(model_rates, "model-rates")), ["origin", "model"]
    )
    features = {
        "rate": F.log(_posterior_repair_rate(F.col("model_rate"), SCOOTER_PRIOR_WEIGHT))
    }
    probability = logistic.fit(
        examples.filter(F.col("origin") < cutoff), features, "repaired"
    )
    return examples.filter(F.col("origin") == cutoff).select(
        "scooter_id",
        "past_repairs",
        "repaired",
        probability.alias("repair_probability"),
    )


def _posterior_repair_rate(prior_rate: Column, prior_weight: float) -> Column:
    """Return the posterior mean repairs per deployed day, using a gamma prior with mean ``prior_rate``."""
    return (F.col("past_repairs") + prior_weight) / (
        F.col("street_days") + prior_weight / prior_rate
    )


def _build_scooter_features(
    snapshots: DataFrame,
    repairs: DataFrame,
    scooters: DataFrame,
    origin_dates: list[date],
) -> DataFrame:
    """Build history features and the ``repaired`` label for each scooter deployed on each origin date.

    Features are running totals of weekly counts, so the cost per week does not grow with the history.
    """
    cutoff, day = max(origin_dates), F.col("day")

    def assign_origin_week(df: DataFrame, *measures: Column) -> DataFrame:
        return df.select(
            "scooter_id", logistic.week_ending(day, cutoff).alias("origin"), *measures
        )

    deployed_days = snapshots.select(
        "scooter_id", F.col("snapshot_date").alias("day")
    ).distinct()
    deduplicated_repairs = repairs.groupBy("scooter_id", "event_id").agg(
        F.min("event_date").alias("day")
    )
    label_events = repairs.withColumn("day", F.date_sub("event_date", HORIZON_DAYS))
    cumulative_window = Window.partitionBy("scooter_id").orderBy("origin")
    scooter_models = scooters.select(
        "scooter_id", F.lower(F.trim("model")).alias("model")
    )
    return (
        assign_origin_week(deployed_days, day.alias("seen"))
        .unionByName(
            assign_origin_week(deduplicated_repairs, F.col("event_id")),
            allowMissingColumns=True,
        )
        .unionByName(
            assign_origin_week(label_events, F.col("event_date")),
            allowMissingColumns=True,
        )
        .groupBy("scooter_id", "origin")
        .agg(
            F.count("seen").alias("street_days"),
            F.max("seen").alias("last_seen"),
            F.count("event_id").alias("past_repairs"),
            (F.count("event_date") > 0).alias("repaired"),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("street_days", "past_repairs")
            }
        )
        .filter(is_in("origin", origin_dates) & (F.col("last_seen") == F.col("origin")))
        .join(scooter_models, "scooter_id", "left")
        .fillna({"model": ""})
    )
