"""Fleet rebalancing: score zones with idle scooters and low demand, and plan moves for crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.exact import round_half_even
from kickstand.functions.rules import is_idle
from kickstand.operators import kernels
from kickstand.operators.lookups import (
    ZONE_CENTRE_COLUMNS,
    ZONE_LABEL_COLUMNS,
    filter_by_markets,
    with_city,
    with_zone,
)
from kickstand.operators.zones import routes
from kickstand.sources.scratch import stored

# Lower bound on the demand gap, so that the busiest zone's score still increases with its idle share.
MIN_DEMAND_GAP = 0.1
URGENT_THRESHOLD = 0.5
MEDIUM_THRESHOLD = 0.2

MOVES_SCHEMA = "market_id long, from_zone_id long, to_zone_id long, scooters long, distance_km double"

_ZONE_DAY_KEYS = ["snapshot_date", "market_id", "zone_id"]


def zone_activity(idle_hours: DataFrame, zone_kpi: DataFrame) -> DataFrame:
    """Return snapshot, idle snapshot and ride counts for every zone and day with any activity."""
    supply = idle_hours.select(*_ZONE_DAY_KEYS, "total_snapshots", "idle_snapshots")
    demand = zone_kpi.select("kpi_date", "market_id", "zone_id", "ride_count")
    has_zone = F.col("zone_id").isNotNull()
    return (
        supply.where(has_zone)
        .join(
            demand.toDF(*_ZONE_DAY_KEYS, "daily_rides").where(has_zone),
            _ZONE_DAY_KEYS,
            "full",
        )
        .fillna(0, ["total_snapshots", "idle_snapshots", "daily_rides"])
    )


def score_zones(activity: DataFrame, markets: DataFrame, zones: DataFrame) -> DataFrame:
    """Score each known zone and day with snapshots by its idle share and demand gap.

    The demand gap is measured from the market's busiest zone of the day, even if that zone is
    unknown or has no snapshots. The square root keeps large zones from ranking first on size alone.
    """
    peak_rides = F.max("daily_rides").over(
        Window.partitionBy("snapshot_date", "market_id")
    )
    idle_share = F.col("idle_snapshots") / F.col("total_snapshots")
    clamped_gap = F.greatest("demand_gap", F.lit(MIN_DEMAND_GAP))
    activity_with_gap = (
        with_city(activity, markets)
        .withColumn("demand_gap", (peak_rides - F.col("daily_rides")).cast("double"))
        .where(F.col("total_snapshots") > 0)
    )
    return with_zone(activity_with_gap, zones).select(
        "snapshot_date",
        "market_id",
        "city",
        "zone_id",
        *ZONE_LABEL_COLUMNS,
        *ZONE_CENTRE_COLUMNS,
        idle_share.alias("idle_hours_pct"),
        "daily_rides",
        "demand_gap",
        (idle_share * clamped_gap / F.sqrt(F.col("total_snapshots") + 1)).alias(
            "rebalancing_score"
        ),
    )


def rank_priorities(zone_scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` rows of ``score_zones`` per market and day, with a priority and an action."""
    rank_window = Window.partitionBy("snapshot_date", "market_id").orderBy(
        _rounded_score().desc(), *ZONE_LABEL_COLUMNS, "zone_id"
    )
    return (
        zone_scores.withColumns(
            {
                "priority": F.row_number().over(rank_window),
                "action": _action_for_score(),
            }
        )
        .where(F.col("priority") <= limit)
        .withColumns(
            {
                name: round_half_even(name, 4)
                for name in ("idle_hours_pct", "rebalancing_score")
            }
        )
    )


def find_overdue_actions(
    zone_scores: DataFrame, urgent_days: int = 1, medium_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a zone needed the same action for longer than its SLA."""
    action = F.col("action")
    action_window = Window.partitionBy("market_id", "zone_id", "action").orderBy(
        "snapshot_date"
    )
    sla_days = F.when(action == "urgent", urgent_days).when(
        action == "medium", medium_days
    )
    return (
        zone_scores.withColumn("action", _action_for_score())
        .withColumn(
            "run", F.unix_date("snapshot_date") - F.row_number().over(action_window)
        )
        .groupBy("market_id", "zone_id", "zone_name", "action", "run")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            (F.count("*") - sla_days).alias("days_overdue"),
            F.max("rebalancing_score").alias("peak_score"),
        )
        .where(F.col("days_overdue") > 0)
        .drop("run")
    )


def crew_lists(priorities: DataFrame, markets: DataFrame) -> DataFrame:
    """Select the ``rank_priorities`` columns that field crews need, ordered by country and priority."""
    return (
        priorities.join(markets.select("market_id", "country_code"), "market_id")
        .select(
            "country_code",
            "priority",
            "zone_id",
            *ZONE_LABEL_COLUMNS,
            *ZONE_CENTRE_COLUMNS,
            F.col("idle_hours_pct").alias("idle_pct"),
            "daily_rides",
            "rebalancing_score",
            "action",
        )
        .orderBy("country_code", "priority")
    )


def zone_targets(snapshots: DataFrame, rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's scooter ``supply``, ride ``demand`` and ``target`` allocation.

    A scooter is assigned to the known zone where it was last available. A market's supply is allocated
    in proportion to demand by the largest remainder method; with no demand, target equals supply.
    """
    idle_snapshots = with_zone(snapshots.where(is_idle()), zones)
    supply = (
        idle_snapshots.groupBy("scooter_id", "zone_id")
        .agg((-F.unix_micros(F.max("snapshot_at"))).alias("age"))
        .groupBy("scooter_id")
        .agg(F.min_by("zone_id", F.struct("age", "zone_id")).alias("zone_id"))
        .groupBy("zone_id")
        .agg(F.count("*").alias("supply"))
    )
    demand = rides.groupBy(F.col("start_zone_id").alias("zone_id")).agg(
        F.count("*").alias("demand")
    )

    market_window = Window.partitionBy("market_id")
    market_demand = F.nullif(F.sum("demand").over(market_window), F.lit(0))
    numerator = F.sum("supply").over(market_window).cast("decimal(19,0)") * F.col(
        "demand"
    )
    unallocated = F.sum(F.col("supply") - F.col("whole")).over(market_window)
    remainder_rank = F.row_number().over(
        market_window.orderBy(F.desc("remainder"), "zone_id")
    )
    target = F.coalesce(
        F.col("whole") + (remainder_rank <= unallocated).cast("long"), "supply"
    )
    return (
        zones.join(supply, "zone_id", "left")
        .join(demand, "zone_id", "left")
        .fillna(0, ["supply", "demand"])
        .withColumns(
            {
                "whole": F.call_function("div", numerator, market_demand),
                "remainder": numerator % market_demand,
            }
        )
        .select(
            "zone_id",
            "market_id",
            *ZONE_CENTRE_COLUMNS,
            "supply",
            "demand",
            target.alias("target"),
        )
    )


def moves(targets: DataFrame) -> DataFrame:
    """Plan the moves within each market that meet its ``zone_targets`` with minimum total distance.

    Each task receives one row per unbalanced zone of one market, regardless of fact table size.
    """
    return (
        targets.withColumn("surplus", F.col("supply") - F.col("target"))
        .where(F.col("surplus") != 0)
        .select("market_id", "zone_id", *ZONE_CENTRE_COLUMNS, "surplus")
        .groupBy("market_id")
        .applyInPandas(kernels.plan_moves, MOVES_SCHEMA)
    )


def summarize_moves(targets: DataFrame, planned_moves: DataFrame) -> DataFrame:
    """Return each zone's targets with outbound and inbound scooter counts and its market's scooter-km."""
    outbound = planned_moves.groupBy(F.col("from_zone_id").alias("zone_id")).agg(
        F.sum("scooters").alias("moved_out"),
        F.sum(F.col("scooters") * F.col("distance_km")).alias("scooter_km"),
    )
    inbound = planned_moves.groupBy(F.col("to_zone_id").alias("zone_id")).agg(
        F.sum("scooters").alias("moved_in")
    )
    return (
        targets.join(outbound, "zone_id", "left")
        .join(inbound, "zone_id", "left")
        .fillna(0, ["moved_out", "moved_in", "scooter_km"])
        .select(
            "zone_id",
            "market_id",
            "supply",
            "demand",
            "target",
            "moved_out",
            "moved_in",
            F.sum("scooter_km")
            .over(Window.partitionBy("market_id"))
            .alias("market_scooter_km"),
        )
    )


def simulate_fleet_drift(
    snapshots: DataFrame, rides: DataFrame, steps: int = 10
) -> DataFrame:
    """Return each zone's fleet share in ``snapshots`` and after ``steps`` rides per scooter.

    Each step is a Markov transition based on past rides; a zone with no outbound rides keeps its
    share. The fact tables are scanned once, and each step joins only the observed routes.
    """
    zone_keys = ["market_id", "zone_id"]
    initial_shares = stored(
        snapshots.where(F.col("zone_id").isNotNull())
        .groupBy(zone_keys)
        .count()
        .select(
            *zone_keys,
            (
                F.col("count") / F.sum("count").over(Window.partitionBy("market_id"))
            ).alias("share"),
        ),
        "fleet-shares",
    )
    transitions = stored(
        filter_by_markets(routes(rides), initial_shares).select(
            "market_id",
            F.col("start_zone_id").alias("zone_id"),
            "end_zone_id",
            "share_of_origin",
        ),
        "routes",
    )

    shares = initial_shares
    for _ in range(steps):
        shares = (
            shares.join(transitions, zone_keys, "left")
            .groupBy("market_id", F.coalesce("end_zone_id", "zone_id").alias("zone_id"))
            .agg(
                F.sum(F.col("share") * F.coalesce("share_of_origin", F.lit(1.0))).alias(
                    "share"
                )
            )
        )

    route_zones = transitions.select(
        "market_id", F.explode(F.array("zone_id", "end_zone_id")).alias("zone_id")
    )
    return (
        initial_shares.withColumnRenamed("share", "start_share")
        .unionByName(
            shares.withColumnRenamed("share", "final_share"), allowMissingColumns=True
        )
        .unionByName(route_zones, allowMissingColumns=True)
        .groupBy(zone_keys)
        .agg(
            F.sum("start_share").alias("start_share"),
            F.sum("final_share").alias("final_share"),
        )
        .fillna(0.0, ["start_share", "final_share"])
    )


def _rounded_score() -> Column:
    """Round the score to nine decimals so floating-point error cannot break a tie or cross a threshold."""
    return F.bround("rebalancing_score", 9)


def _action_for_score() -> Column:
    score = _rounded_score()
    return (
        F.when(score > URGENT_THRESHOLD, "urgent")
        .when(score > MEDIUM_THRESHOLD, "medium")
        .otherwise("low")
    )
