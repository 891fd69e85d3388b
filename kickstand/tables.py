"""The data model: column definitions, types and storage layout for every table.

A market is a city, and a country can have several. Key constraints are not enforced: fact tables may
contain duplicates and reference markets, zones, scooters or riders missing from the dimensions. A fact's
date column is its business date, which may differ from the date of its timestamp. Timestamps are UTC.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


class Partitioning(Enum):
    """How a table is partitioned on disk.

    A daily table is partitioned by month, then by date. The date column itself is therefore a
    partition column, so any filter on it enables partition pruning, including in plain SQL.
    """

    SINGLE = auto()
    MONTHLY = auto()
    DAILY = auto()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` lists the columns that identify a row for upserts. A ``batched`` table stores each
    load in its own subdirectory, which makes loads idempotent.
    An ``aggregated`` table grows with days, markets and zones, not with the number of fact rows.
    ``hidden`` columns are stored for the jobs that maintain the table and are not exposed to queries.
    """

    name: str
    fields: tuple[StructField, ...]
    date_column: str | None = None
    partitioning: Partitioning = Partitioning.SINGLE
    key: tuple[str, ...] = ()
    batched: bool = False
    aggregated: bool = False
    hidden: tuple[StructField, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.fields, *self.hidden])

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed for one record type, with the staging and fact tables it is loaded into.

    The fact table does not store delivery dates. ``arrivals`` does, with one row per fact row and only
    the columns needed to detect late-arriving data and identify the latest version of a record.
    """

    name: str
    staging: Table
    fact: Table
    arrivals: Table

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def delivered_schema(self) -> StructType:
        """The fact table's columns, followed by the delivery date."""
        return StructType([*self.fact.fields, DELIVERED_ON])


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def _build_feed(
    name: str,
    date_column: str,
    fields: tuple[StructField, ...],
    traced: set[str] | None = None,
) -> Feed:
    """Build a feed whose arrivals table stores the market, date and ``traced`` columns (all by default)."""
    arrival_fields = [
        field
        for field in fields
        if traced is None or field.name in {*traced, "market_id", date_column}
    ]
    return Feed(
        name,
        Table(
            f"stg_{name}",
            (*fields, _optional_field("delivery_id", LONG)),
            hidden=(DELIVERED_ON,),
        ),
        Table(f"fact_{name}", fields, date_column, Partitioning.DAILY, batched=True),
        Table(
            f"arrivals_{name}",
            (*arrival_fields, DELIVERED_ON),
            date_column,
            Partitioning.MONTHLY,
            batched=True,
        ),
    )


DELIVERED_ON = _optional_field("delivered_on", DATE)

# Intermediate sums and counts used to derive the metrics in ride aggregates.
RIDE_TOTALS = _required_field(
    "totals",
    StructType(
        [
            _optional_field("rides", LONG),
            _optional_field("revenue", DOUBLE),
            _optional_field("seconds", DOUBLE),
            _optional_field("timed", LONG),
            _optional_field("metres", DOUBLE),
            _optional_field("measured", LONG),
            _optional_field("users", LONG),
            _optional_field("scooters", LONG),
        ]
    ),
)

RIDES = _build_feed(
    "rides",
    "ride_date",
    (
        _required_field("ride_id", TEXT),
        _optional_field("user_id", TEXT),
        _required_field("scooter_id", TEXT),
        _required_field("market_id", LONG),
        _optional_field("start_zone_id", LONG),
        _optional_field("end_zone_id", LONG),
        _required_field("started_at", TIMESTAMP),
        _optional_field("ended_at", TIMESTAMP),
        _optional_field("distance_m", LONG),
        _optional_field("duration_sec", LONG),
        _optional_field("fare_local", DOUBLE),
        _optional_field("fare_usd", DOUBLE),
        _required_field("ride_date", DATE),
    ),
    traced={"ride_id"},
)

SNAPSHOTS = _build_feed(
    "scooter_status",
    "snapshot_date",
    (
        _required_field("snapshot_at", TIMESTAMP),
        _required_field("scooter_id", TEXT),
        _required_field("market_id", LONG),
        _optional_field("zone_id", LONG),
        _optional_field("lat", DOUBLE),
        _optional_field("lon", DOUBLE),
        _optional_field("battery_pct", INT),
        _required_field("status", TEXT),
        _required_field("snapshot_date", DATE),
    ),
    traced=set(),
)

REPAIRS = _build_feed(
    "maintenance",
    "event_date",
    (
        _required_field("event_id", TEXT),
        _required_field("scooter_id", TEXT),
        _required_field("market_id", LONG),
        _optional_field("zone_id", LONG),
        _required_field("started_at", TIMESTAMP),
        _optional_field("ended_at", TIMESTAMP),
        _optional_field("downtime_hours", DOUBLE),
        _optional_field("issue_type", TEXT),
        _required_field("event_date", DATE),
    ),
)

FEEDS = (RIDES, SNAPSHOTS, REPAIRS)

MARKETS = Table(
    "dim_market",
    (
        _required_field("market_id", LONG),
        _required_field("country_code", TEXT),
        _required_field("city", TEXT),
        _required_field("currency", TEXT),
        _required_field("timezone", TEXT),
        _required_field("fleet_size_target", INT),
        _required_field("base_fare_local", DOUBLE),
        _required_field("per_minute_local", DOUBLE),
    ),
)

USD_RATES = Table(
    "usd_rates",
    (_required_field("market_id", LONG), _required_field("usd_rate", DOUBLE)),
)

ZONES = Table(
    "dim_zone",
    (
        _required_field("zone_id", LONG),
        _required_field("geofence_id", TEXT),
        _required_field("market_id", LONG),
        _required_field("zone_name", TEXT),
        _required_field("zone_type", TEXT),
        _required_field("center_lat", DOUBLE),
        _required_field("center_lon", DOUBLE),
    ),
)

SCOOTERS = Table(
    "dim_scooter",
    (
        _required_field("scooter_id", TEXT),
        _required_field("market_id", LONG),
        _optional_field("model", TEXT),
        _required_field("battery_capacity", LONG),
        _required_field("deploy_date", DATE),
    ),
)

USERS = Table(
    "dim_user",
    (
        _required_field("user_id", TEXT),
        _required_field("market_id", LONG),
        _optional_field("segment", TEXT),
        _optional_field("first_ride_date", DATE),
        _optional_field("last_ride_date", DATE),
    ),
)

DELIVERED_DIMENSIONS = (ZONES, SCOOTERS, USERS)

LANDING_LINES = Table(
    "landing_lines",
    (
        _required_field("delivery_id", LONG),
        _required_field("file_name", TEXT),
        _required_field("line_no", INT),
        _required_field("line_text", TEXT),
    ),
)

ZONE_KPI = Table(
    "daily_zone_kpi",
    (
        _required_field("kpi_date", DATE),
        _required_field("market_id", LONG),
        _optional_field("zone_id", LONG),
        _required_field("ride_count", LONG),
        _required_field("revenue_usd", DOUBLE),
        _optional_field("avg_duration_sec", DOUBLE),
        _optional_field("avg_distance_m", DOUBLE),
        _required_field("unique_users", LONG),
        _required_field("utilization_rate", DOUBLE),
    ),
    "kpi_date",
    Partitioning.DAILY,
    aggregated=True,
    hidden=(RIDE_TOTALS,),
)

IDLE_HOURS = Table(
    "fleet_idle_hours",
    (
        _required_field("snapshot_date", DATE),
        _required_field("market_id", LONG),
        _optional_field("zone_id", LONG),
        _required_field("total_snapshots", LONG),
        _required_field("idle_snapshots", LONG),
        _required_field("idle_hours_pct", DOUBLE),
        _optional_field("avg_battery_pct", DOUBLE),
    ),
    "snapshot_date",
    Partitioning.MONTHLY,
    key=("snapshot_date", "market_id", "zone_id"),
    aggregated=True,
)

MARKET_SUMMARY = Table(
    "market_daily_summary",
    (
        _required_field("summary_date", DATE),
        _required_field("market_id", LONG),
        _required_field("total_rides", LONG),
        _required_field("total_revenue_usd", DOUBLE),
        _required_field("active_users", LONG),
        _required_field("active_scooters", LONG),
        _optional_field("avg_ride_duration_sec", DOUBLE),
        _required_field("maintenance_events", LONG),
        _required_field("maintenance_downtime_hours", DOUBLE),
    ),
    "summary_date",
    Partitioning.MONTHLY,
    aggregated=True,
    hidden=(RIDE_TOTALS,),
)

ANOMALY_LOG = Table(
    "anomaly_log",
    (
        _required_field("detected_at", TIMESTAMP),
        _required_field("anomaly_date", DATE),
        _required_field("market_id", LONG),
        _optional_field("zone_id", LONG),
        _required_field("anomaly_type", TEXT),
        _required_field("metric_name", TEXT),
        _required_field("metric_value", DOUBLE),
        _required_field("baseline_value", DOUBLE),
        _required_field("z_score", DOUBLE),
        _required_field("severity", TEXT),
        _required_field("details", TEXT),
    ),
    "anomaly_date",
    Partitioning.MONTHLY,
    aggregated=True,
)

STAR_SCHEMA = (
    MARKETS,
    *DELIVERED_DIMENSIONS,
    *(feed.staging for feed in FEEDS),
    *(feed.fact for feed in FEEDS),
    ZONE_KPI,
    IDLE_HOURS,
    MARKET_SUMMARY,
    ANOMALY_LOG,
)

# The tables below are outside the star schema. Each is created by the job that maintains it.

CURRENT_RIDES = Table(
    "current_rides", (*RIDES.fact.fields, DELIVERED_ON), "ride_date", Partitioning.DAILY
)

PUBLISHED_REVENUE = Table(
    "published_revenue",
    (
        _required_field("ride_date", DATE),
        _required_field("market_id", LONG),
        _required_field("rides", LONG),
        _required_field("revenue_usd", DOUBLE),
    ),
    "ride_date",
    Partitioning.MONTHLY,
    aggregated=True,
)

QUARANTINED_RIDES = Table(
    "quarantined_rides",
    (*RIDES.fact.fields, _required_field("reason", TEXT)),
    "ride_date",
    Partitioning.MONTHLY,
    batched=True,
)

RIDER_SKETCHES = Table(
    "rider_sketches",
    (
        _required_field("ride_date", DATE),
        _required_field("market_id", LONG),
        _required_field("rides", LONG),
        _required_field("riders", BinaryType()),
    ),
    "ride_date",
    Partitioning.MONTHLY,
    aggregated=True,
)

FLEET_STATE = Table(
    "fleet_state",
    (
        _required_field("scooter_id", TEXT),
        _required_field("snapshot_at", TIMESTAMP),
        _required_field("market_id", LONG),
        _optional_field("zone_id", LONG),
        _optional_field("lat", DOUBLE),
        _optional_field("lon", DOUBLE),
        _optional_field("battery_pct", INT),
        _required_field("status", TEXT),
    ),
)

LIVE_IDLE_HOURS = replace(IDLE_HOURS, name="live_idle_hours")

ZONE_ACTIVITY = Table(
    "zone_activity",
    (
        _required_field("snapshot_date", DATE),
        _required_field("market_id", LONG),
        _required_field("zone_id", LONG),
        _required_field("total_snapshots", LONG),
        _required_field("idle_snapshots", LONG),
        _required_field("daily_rides", LONG),
    ),
    "snapshot_date",
    Partitioning.MONTHLY,
    key=("snapshot_date", "market_id", "zone_id"),
    aggregated=True,
)

LIVE_SCORES = Table(
    "live_rebalancing_score",
    (
        _required_field("snapshot_date", DATE),
        _required_field("market_id", LONG),
        _required_field("zone_id", LONG),
        _required_field("idle_hours_pct", DOUBLE),
        _required_field("daily_rides", LONG),
        _required_field("demand_gap", DOUBLE),
        _required_field("rebalancing_score", DOUBLE),
    ),
    "snapshot_date",
    Partitioning.MONTHLY,
    aggregated=True,
)

REPAIR_COUNTS = Table(
    "daily_repair_counts",
    (
        _required_field("event_date", DATE),
        _required_field("market_id", LONG),
        _required_field("maintenance_events", LONG),
    ),
    "event_date",
    Partitioning.MONTHLY,
    key=("event_date", "market_id"),
    aggregated=True,
)

REPAIR_ALERTS = Table(
    "repair_alerts",
    (
        _required_field("alert_date", DATE),
        _required_field("market_id", LONG),
        _required_field("repairs", LONG),
        _required_field("baseline_value", DOUBLE),
        _required_field("z_score", DOUBLE),
        _required_field("severity", TEXT),
    ),
    "alert_date",
    Partitioning.MONTHLY,
    aggregated=True,
)

SIDE_TABLES = (
    USD_RATES,
    *(feed.arrivals for feed in FEEDS),
    CURRENT_RIDES,
    PUBLISHED_REVENUE,
    QUARANTINED_RIDES,
    RIDER_SKETCHES,
    FLEET_STATE,
    LIVE_IDLE_HOURS,
    ZONE_ACTIVITY,
    LIVE_SCORES,
    REPAIR_COUNTS,
    REPAIR_ALERTS,
)
