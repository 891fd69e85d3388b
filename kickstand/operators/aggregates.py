"""Daily aggregates used as input by most reports.

No cleaning or rounding is applied: duplicate rows are counted, and null zones and unknown ids form
their own groups. Distinct counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand import tables
from kickstand.functions.exact import total
from kickstand.functions.rules import is_idle
from kickstand.operators import ride_totals, riders
from kickstand.tables import Table

_ZONE_DAY_KEYS = {
    "kpi_date": "ride_date",
    "market_id": "market_id",
    "zone_id": "start_zone_id",
}
_MARKET_DAY_KEYS = {"summary_date": "ride_date", "market_id": "market_id"}


def zone_kpi(rides: DataFrame) -> DataFrame:
    """Compute ride metrics per day and start zone. Utilization is rides per distinct scooter ridden."""
    return _compute_zone_metrics(ride_totals.of(rides, _ZONE_DAY_KEYS)).select(
        tables.ZONE_KPI.columns
    )


def idle_hours(snapshots: DataFrame) -> DataFrame:
    """Compute idle share (0 to 1) and mean battery level per day and zone. Supports streaming input."""
    return snapshots.groupBy("snapshot_date", "market_id", "zone_id").agg(
        F.count("*").alias("total_snapshots"),
        F.count_if(is_idle()).alias("idle_snapshots"),
        (F.count_if(is_idle()) / F.count("*")).alias("idle_hours_pct"),
        F.avg("battery_pct").alias("avg_battery_pct"),
    )


def aggregate_daily_repairs(repairs: DataFrame) -> DataFrame:
    """Aggregate repair event counts and downtime per day and market. Supports streaming input."""
    return repairs.groupBy("event_date", "market_id").agg(
        F.count("*").alias("maintenance_events"),
        total("downtime_hours").alias("maintenance_downtime_hours"),
    )


def market_summary(rides: DataFrame, repairs: DataFrame) -> DataFrame:
    """Aggregate rides, revenue, riders and repairs per day and market.

    Only days with rides produce a row, so repairs on other days are excluded.
    """
    return _compute_market_metrics(
        ride_totals.of(rides, _MARKET_DAY_KEYS), repairs
    ).select(tables.MARKET_SUMMARY.columns)


def _compute_zone_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*",
        "totals.rides AS ride_count",
        "totals.revenue AS revenue_usd",
        "totals.seconds / totals.timed AS avg_duration_sec",
        "totals.metres / totals.measured AS avg_distance_m",
        "totals.users AS unique_users",
        "totals.rides / greatest(totals.scooters, 1) AS utilization_rate",
    )


def _compute_market_metrics(totals: DataFrame, repairs: DataFrame) -> DataFrame:
    ride_metrics = totals.selectExpr(
        "*",
        "totals.rides AS total_rides",
        "totals.revenue AS total_revenue_usd",
        "totals.users AS active_users",
        "totals.scooters AS active_scooters",
        "totals.seconds / totals.timed AS avg_ride_duration_sec",
    )
    repair_metrics = aggregate_daily_repairs(repairs).withColumnRenamed(
        "event_date", "summary_date"
    )
    return ride_metrics.join(repair_metrics, list(_MARKET_DAY_KEYS), "left").fillna(
        0, ["maintenance_events", "maintenance_downtime_hours"]
    )


@dataclass(frozen=True)
class AggregateSpec:
    """Definition of a daily aggregate. Each output date depends only on that date's fact rows.

    If ``ride_keys`` is set, the first fact must be rides, and ``compute`` receives its ``ride_totals`` instead.
    """

    compute: Callable[..., DataFrame]
    facts: tuple[Table, ...]
    ride_keys: Mapping[str, str] | None = None

    def build(
        self, read_table: Callable[[Table], DataFrame], totals: DataFrame | None = None
    ) -> DataFrame:
        """Build the aggregate from facts loaded by ``read_table``, reusing ride ``totals`` if given."""
        first_fact, *other_facts = self.facts
        if totals is None and self.ride_keys:
            totals = ride_totals.of(read_table(first_fact), self.ride_keys)
        return self.compute(
            read_table(first_fact) if totals is None else totals,
            *map(read_table, other_facts),
        )


AGGREGATE_SPECS = {
    tables.ZONE_KPI: AggregateSpec(
        _compute_zone_metrics, (tables.RIDES.fact,), _ZONE_DAY_KEYS
    ),
    tables.IDLE_HOURS: AggregateSpec(idle_hours, (tables.SNAPSHOTS.fact,)),
    tables.MARKET_SUMMARY: AggregateSpec(
        _compute_market_metrics,
        (tables.RIDES.fact, tables.REPAIRS.fact),
        _MARKET_DAY_KEYS,
    ),
    tables.RIDER_SKETCHES: AggregateSpec(riders.daily_sketches, (tables.RIDES.fact,)),
}


def get_dependent_aggregates(fact: Table) -> list[Table]:
    """Return the aggregate tables that depend on the given fact table."""
    return [table for table, spec in AGGREGATE_SPECS.items() if fact in spec.facts]
