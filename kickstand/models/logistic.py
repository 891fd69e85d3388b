"""Logistic regression for binary outcomes, trained on examples from earlier forecast origins."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.sources.scratch import checkpoint_rows

FEATURE_DECIMALS = 2
PROBABILITY_DECIMALS = 6


def get_origin_dates(
    cutoff: date, horizon_days: int, earliest: date, training_weeks: int | None
) -> list[date]:
    """Return the cutoff, followed by the weekly training origins whose labels are known by the cutoff.

    Training origins go back to ``earliest`` and are limited to the latest ``training_weeks`` if given.
    """
    latest_labelled_origin = cutoff - timedelta(days=horizon_days)
    week_offsets = range(max((latest_labelled_origin - earliest).days // 7, 0) + 1)[
        :training_weeks
    ]
    return [
        cutoff,
        *(latest_labelled_origin - timedelta(weeks=offset) for offset in week_offsets),
    ]


def week_ending(day: Column, cutoff: date) -> Column:
    """Return the first date on or after ``day`` that falls on the cutoff's weekday, as all origins do."""
    return F.date_add(day, F.pmod(F.datediff(F.lit(cutoff), day), F.lit(7)))


def fit(train_df: DataFrame, features: Mapping[str, Column], label_col: str) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the features.

    Features are rounded to ``FEATURE_DECIMALS`` for both training and scoring. Identical examples are
    aggregated into one weighted row, so the optimiser iterates over a few thousand rows regardless of
    input size. If either class is missing, the result is the Laplace-smoothed positive rate.
    """
    features = {
        name: F.round(expr, FEATURE_DECIMALS) for name, expr in features.items()
    }
    weighted_df = (
        train_df.groupBy(
            *(expr.alias(name) for name, expr in features.items()), label_col
        )
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions(*features, label_col)
        .select(
            array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
            F.col(label_col).cast("double").alias("label"),
            "weight",
        )
    )
    weighted_df = checkpoint_rows(weighted_df)
    num_examples, num_positives = weighted_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    if not num_positives or num_positives == num_examples:
        return F.lit(((num_positives or 0) + 1) / ((num_examples or 0) + 2))

    model = LogisticRegression(weightCol="weight", regParam=1 / num_examples).fit(
        weighted_df
    )
    log_odds = F.lit(model.intercept)
    for coefficient, expr in zip(
        model.coefficients.toArray().tolist(), features.values()
    ):
        log_odds += coefficient * expr
    return F.round(1 / (1 + F.exp(-log_odds)), PROBABILITY_DECIMALS)
