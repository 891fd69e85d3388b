"""Estimate whether the revenue from rebalancing idle scooters exceeds the crew cost."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.exact import total
from kickstand.models.elasticity import ElasticityPrior, with_elasticity
from kickstand.operators.lookups import CITY_COLUMNS, with_city

# Walking distance to the nearest scooter scales with the inverse square root of the scooter count.
SUPPLY_ELASTICITY_PRIOR = ElasticityPrior(
    value=0.5, spread=0.2, lowest=0.0, highest=1.0
)


@dataclass(frozen=True)
class CrewAssumptions:
    """Crew cost and throughput. The defaults are planning estimates: replace them with your own."""

    shift_cost_usd: float = 120.0
    shift_hours: float = 8.0
    minutes_per_scooter: float = 6.0
    van_capacity: int = 20
    van_speed_kmh: float = 20.0

    def hours(self, scooter_count: Column, distance_km: Column) -> Column:
        """Return the hours needed to load and unload scooters, plus one round trip per van load."""
        driving_hours = (
            F.ceil(scooter_count / self.van_capacity)
            * 2
            * distance_km
            / self.van_speed_kmh
        )
        return scooter_count * self.minutes_per_scooter / 60 + driving_hours


DEFAULT_CREW_ASSUMPTIONS = CrewAssumptions()


def estimate_move_plan_payback(
    targets: DataFrame,
    moves: DataFrame,
    activity: DataFrame,
    zone_kpi: DataFrame,
    markets: DataFrame,
    crew: CrewAssumptions = DEFAULT_CREW_ASSUMPTIONS,
    prior: ElasticityPrior = SUPPLY_ELASTICITY_PRIOR,
) -> DataFrame:
    """Estimate a move plan's incremental rides, incremental revenue and crew cost per market.

    ``targets`` and ``moves`` define the plan. ``activity`` and ``zone_kpi`` provide the history used
    to estimate the elasticity of zone rides to idle supply and the mean fare. Rides lost in source
    zones are subtracted. The gain covers a period of the same length as the plan's ``demand``, and
    assumes that the new scooter distribution persists throughout it.
    """
    crew_workload = moves.groupBy("market_id").agg(
        F.sum("scooters").alias("scooters_moved"),
        F.sum(F.col("scooters") * F.col("distance_km")).alias("scooter_km"),
        F.ceil(
            F.sum(crew.hours(F.col("scooters"), F.col("distance_km")))
            / crew.shift_hours
        ).alias("crew_shifts"),
    )
    mean_fares = zone_kpi.groupBy("market_id").agg(
        (total("revenue_usd") / F.sum("ride_count")).alias("mean_fare_usd")
    )
    # The +1 accounts for scooters within walking distance in neighbouring zones.
    uplift = (
        F.pow((F.col("target") + 1) / (F.col("supply") + 1), F.col("elasticity")) - 1
    )
    incremental_rides = (
        with_elasticity(
            targets, _build_supply_observations(activity), ["zone_id"], prior
        )
        .groupBy("market_id", "measured_elasticity", "elasticity")
        .agg(F.sum(F.col("demand") * uplift).alias("extra_rides"))
    )
    cost = F.col("crew_shifts") * crew.shift_cost_usd
    revenue = F.col("extra_rides") * F.col("mean_fare_usd")
    return (
        with_city(incremental_rides, markets)
        .join(crew_workload, "market_id", "left")
        .join(mean_fares, "market_id", "left")
        .fillna(0, ["scooters_moved", "scooter_km", "crew_shifts", "mean_fare_usd"])
        .select(
            "market_id",
            *CITY_COLUMNS,
            "scooters_moved",
            "scooter_km",
            "crew_shifts",
            cost.alias("crew_cost_usd"),
            "measured_elasticity",
            "elasticity",
            "extra_rides",
            revenue.alias("extra_revenue_usd"),
            (revenue - cost).alias("net_gain_usd"),
            F.try_divide(revenue, cost).alias("return_per_usd"),
            F.try_divide(cost, "mean_fare_usd").alias("break_even_rides"),
        )
    )


def _build_supply_observations(activity: DataFrame) -> DataFrame:
    """Normalize each zone's daily idle snapshot and ride counts by the zone's mean.

    Ratios are used instead of logarithms, which would drop the many days with zero rides.
    """
    zone_window = Window.partitionBy("market_id", "zone_id")
    return activity.select(
        "market_id",
        "zone_id",
        F.try_divide("idle_snapshots", F.avg("idle_snapshots").over(zone_window)).alias(
            "log_lever"
        ),
        F.try_divide("daily_rides", F.avg("daily_rides").over(zone_window)).alias(
            "log_rides"
        ),
        F.lit(0.0).alias("lever_variance"),
    )
