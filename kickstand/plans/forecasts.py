"""Predictions and what-if estimates.

Each prediction is a backtest: it covers the most recent days using only earlier data, and is returned
with the actual outcome. To predict future dates, call ``kickstand.models`` with today as the cutoff.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import Source, open_dataset
from kickstand.jobs import exports
from kickstand.models import churn, demand, payback, price_response, repair_risk
from kickstand.operators import rebalancing
from kickstand.parameters import PINNED_PARAMETERS, Parameters
from kickstand.sources.scratch import checkpoint_rows


def zone_demand(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Backtest each zone's ride forecast for the past week against actuals and a naive baseline."""
    data = open_dataset(spark, folder)
    cutoff = params.today - timedelta(days=demand.HORIZON_DAYS)
    return demand.backtest(data.zone_kpi(), data.zones(), cutoff)


def rider_churn(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return each active rider's churn probability for the past 14 days, with the actual outcome."""
    data = open_dataset(spark, folder)
    cutoff = params.today - timedelta(days=churn.HORIZON_DAYS)
    return churn.predict(data.rides(), cutoff, params.training_weeks)


def scooter_repair_risk(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return each scooter's repair probability for the past week, with the actual outcome."""
    data = open_dataset(spark, folder)
    cutoff = params.today - timedelta(days=repair_risk.HORIZON_DAYS)
    return repair_risk.predict(
        data.snapshots(), data.repairs(), data.scooters(), cutoff, params.training_weeks
    )


def rebalancing_payback(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Estimate the one-week ride and revenue uplift of the target date's move plan against its crew cost."""
    data = open_dataset(spark, folder)
    targets = exports.compute_zone_targets(data, params.target_date)
    zone_kpi = checkpoint_rows(
        data.zone_kpi().select(
            "kpi_date", "market_id", "zone_id", "ride_count", "revenue_usd"
        )
    )
    activity = rebalancing.zone_activity(data.idle_hours(), zone_kpi)
    return payback.estimate_move_plan_payback(
        targets, rebalancing.moves(targets), activity, zone_kpi, data.markets()
    )


def offpeak_price_response(spark: SparkSession, folder: Source) -> DataFrame:
    """Simulate the effect of a 15% off-peak discount on each market's rides and revenue."""
    data = open_dataset(spark, folder)
    return price_response.simulate_offpeak_discount(data.rides(), data.markets())
