"""Simulate the effect of an off-peak discount on rides and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions import clock
from kickstand.functions.exact import total
from kickstand.models.elasticity import ElasticityPrior, with_elasticity
from kickstand.operators.lookups import CITY_COLUMNS, with_city, with_market
from kickstand.sources.scratch import checkpoint_rows

# Studies of urban transport commonly find a short-run fare elasticity near -0.4.
FARE_ELASTICITY_PRIOR = ElasticityPrior(
    value=-0.4, spread=0.25, lowest=-3.0, highest=0.0
)

_Z_SCORE_90_PERCENT = 1.645

# Billed-to-list price ratios outside these bounds are billing errors and carry no price signal.
LIST_PRICE_RATIO_BOUNDS = (0.25, 4.0)


def simulate_offpeak_discount(
    rides: DataFrame,
    markets: DataFrame,
    discount: float = 0.15,
    peak_hours: int = 6,
    prior: ElasticityPrior = FARE_ELASTICITY_PRIOR,
    ratio_bounds: tuple[float, float] = LIST_PRICE_RATIO_BOUNDS,
) -> DataFrame:
    """Estimate the effect of an off-peak discount per market over the period covered by ``rides``.

    Off-peak is every local hour except the market's ``peak_hours`` busiest. Elasticity is estimated
    by comparing off-peak ride counts across days with the same weekday but different billed-to-list
    price ratios. The revenue change includes a 90% interval and is positive only if the elasticity
    is below -1. Demand shifting from peak to off-peak hours is not modelled.

    All rides count towards volume and revenue. The price level uses only fares whose ratio to the list
    price is within ``ratio_bounds``; ``unpriced_rides`` counts the excluded rides.
    """
    if not 0 < discount < 1:
        raise ValueError("The discount must lie between 0 and 1")
    hourly_totals = checkpoint_rows(
        _aggregate_by_local_hour(rides, markets, ratio_bounds)
    )
    volume_rank_window = Window.partitionBy("market_id").orderBy(
        F.desc("rides"), "hour"
    )
    classified_hours = (
        hourly_totals.groupBy("market_id", "hour")
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("priced").alias("priced"),
            total("revenue").alias("revenue"),
        )
        .withColumn("offpeak", F.row_number().over(volume_rank_window) > peak_hours)
    )
    is_offpeak = F.col("offpeak")
    baseline = classified_hours.groupBy("market_id").agg(
        F.sum("rides").alias("rides"),
        (F.sum("rides") - F.sum("priced")).alias("unpriced_rides"),
        total("revenue").alias("revenue_usd"),
        F.sum(F.when(is_offpeak, F.col("rides")).otherwise(0)).alias("offpeak_rides"),
        total(F.when(is_offpeak, F.col("revenue"))).alias("offpeak_revenue_usd"),
    )
    priced_count = F.sum("priced").cast("double")
    price_level = F.try_divide(F.sum("markups"), priced_count)
    daily_offpeak = (
        hourly_totals.join(
            classified_hours.filter(is_offpeak), ["market_id", "hour"], "left_semi"
        )
        .groupBy("market_id", "day", F.weekday("day").alias("weekday"))
        .agg(
            price_level.alias("log_lever"),
            F.try_divide(
                F.sum("squares") - price_level * F.sum("markups"),
                priced_count * (priced_count - 1),
            ).alias("lever_variance"),
            F.log(F.sum("rides")).alias("log_rides"),
        )
    )

    def estimate_revenue_change(elasticity: Column) -> Column:
        return F.col("offpeak_revenue_usd") * (F.pow(1 - discount, 1 + elasticity) - 1)

    elasticity = F.col("elasticity")
    margin = _Z_SCORE_90_PERCENT * F.col("elasticity_error")
    return with_city(
        with_elasticity(baseline, daily_offpeak, ["weekday"], prior), markets
    ).select(
        "market_id",
        *CITY_COLUMNS,
        F.lit(discount).alias("discount"),
        "rides",
        "unpriced_rides",
        "revenue_usd",
        "offpeak_rides",
        "offpeak_revenue_usd",
        "measured_elasticity",
        "data_weight",
        elasticity,
        (F.col("offpeak_rides") * (F.pow(1 - discount, elasticity) - 1)).alias(
            "extra_rides"
        ),
        estimate_revenue_change(elasticity).alias("revenue_change_usd"),
        estimate_revenue_change(
            F.least(elasticity + margin, F.lit(prior.highest))
        ).alias("change_low_usd"),
        estimate_revenue_change(
            F.greatest(elasticity - margin, F.lit(prior.lowest))
        ).alias("change_high_usd"),
    )


def _aggregate_by_local_hour(
    rides: DataFrame, markets: DataFrame, ratio_bounds: tuple[float, float]
) -> DataFrame:
    """Aggregate rides, revenue and log billed-to-list price ratios by market, local day and hour."""
    list_fare = (
        F.col("base_fare_local")
        + F.col("per_minute_local") * F.col("duration_sec") / 60
    )
    price_ratio = F.try_divide("fare_local", list_fare)
    log_price_ratio = F.when(price_ratio.between(*ratio_bounds), F.log(price_ratio))
    agg_exprs = {
        "rides": F.count("*"),
        "revenue": total("fare_usd"),
        "priced": F.count(log_price_ratio),
        "markups": F.sum(log_price_ratio),
        "squares": F.sum(log_price_ratio * log_price_ratio),
    }
    minute_totals = (
        with_market(rides, markets, "base_fare_local", "per_minute_local")
        .groupBy(
            "market_id", clock.time_slot("started_at", clock.MINUTE).alias("minute")
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    local_time = F.from_utc_timestamp(
        F.timestamp_seconds(F.col("minute") * 60), F.col("timezone")
    )
    return (
        with_market(minute_totals, markets, "timezone")
        .groupBy(
            "market_id",
            clock.utc_date(local_time).alias("day"),
            clock.utc_hour(local_time).alias("hour"),
        )
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
