"""Compute list prices and reconcile billed fares against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import week_start
from kickstand.functions.exact import divide_half_even, total
from kickstand.operators.lookups import filter_by_markets
from kickstand.session import broadcast_if_small

MICROS_PER_UNIT = 1_000_000


def with_list_price(
    rides: DataFrame, markets: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """Add ``list_fare_local``, ``list_fare_usd`` and ``usd_rate`` to every ride.

    The list price is the base fare plus the per-minute rate times fractional minutes, rounded
    half-even to cents. The rounded price is converted to USD and rounded to four decimal places.
    Prices are null if a required duration, tariff or exchange rate is missing. Half-cent ties are
    common, so the calculation uses integer and decimal arithmetic instead of floating point.
    """
    tariffs = markets.select(
        "market_id",
        F.rint(F.col("base_fare_local") * MICROS_PER_UNIT).cast("long").alias("_base"),
        F.rint(F.col("per_minute_local") * MICROS_PER_UNIT)
        .cast("long")
        .alias("_per_minute"),
    )
    exchange_rates = usd_rates.select(
        "market_id",
        "usd_rate",
        (F.col("usd_rate").cast("decimal(20,14)") * 100)
        .cast("decimal(18,12)")
        .alias("_per_cent"),
    )
    scaled_base_fare = F.col("_base") * 60
    per_minute_rate = F.col("_per_minute")
    duration_sec = F.col("duration_sec")
    cents_divisor = F.lit(60 * MICROS_PER_UNIT // 100)
    # Decimal arithmetic is slow, so fall back to it only when a corrupt duration overflows 64 bits.
    list_fare_cents = F.coalesce(
        divide_half_even(
            F.try_add(scaled_base_fare, F.try_multiply(per_minute_rate, duration_sec)),
            cents_divisor,
        ),
        divide_half_even(
            scaled_base_fare + per_minute_rate * duration_sec.cast("decimal(19,0)"),
            cents_divisor,
        ),
    )
    usd_ten_thousandths = F.bround(
        F.col("_cents").cast("decimal(19,0)") * F.col("_per_cent")
    )
    return (
        rides.join(broadcast_if_small(tariffs), "market_id", "left")
        .join(broadcast_if_small(exchange_rates), "market_id", "left")
        .withColumn("_cents", list_fare_cents)
        .select(
            *rides.columns,
            (F.col("_cents") / 100.0).alias("list_fare_local"),
            (usd_ten_thousandths.cast("double") / 10_000.0).alias("list_fare_usd"),
            "usd_rate",
        )
    )


def fare_audit(rides: DataFrame, markets: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Compute weekly list totals, billed totals and the shortfall from underbilled rides per market.

    Null fares are treated as 0. Rides that cannot be priced are excluded.
    """
    rides_with_duration = filter_by_markets(
        rides.filter(F.col("duration_sec").isNotNull()), markets
    )
    list_fare = F.col("list_fare_local")
    billed_fare = F.coalesce("fare_local", F.lit(0.0))
    is_underbilled = billed_fare < list_fare
    shortfall = total(F.when(is_underbilled, list_fare), 2) - total(
        F.when(is_underbilled, billed_fare), 2
    )
    return (
        with_list_price(rides_with_duration, markets, usd_rates)
        .filter(F.col("usd_rate").isNotNull())
        .groupBy("market_id", week_start("ride_date").alias("week_start"))
        .agg(
            F.count("*").alias("rides"),
            total(list_fare, 2).alias("list_local"),
            total(billed_fare, 2).alias("billed_local"),
            F.count_if(is_underbilled).alias("underbilled_rides"),
            (shortfall * F.max("usd_rate")).alias("shortfall_usd"),
        )
    )
