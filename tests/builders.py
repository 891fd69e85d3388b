"""Test data builders. Each has valid defaults, so a test overrides only the fields it needs."""

import csv
from datetime import date, datetime, time, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand import tables

TODAY = date(2025, 3, 16)

EXTRACT_SCHEMAS = {feed.name: feed.delivered_schema for feed in tables.FEEDS} | {
    table.name: table.schema
    for table in (
        tables.MARKETS,
        tables.USD_RATES,
        *tables.DELIVERED_DIMENSIONS,
        tables.LANDING_LINES,
    )
}


def day(offset=0):
    return TODAY + timedelta(days=offset)


def at(offset=0, **since_midnight):
    return datetime.combine(day(offset), time(), timezone.utc) + timedelta(
        **since_midnight
    )


def ride(**values):
    return {
        "ride_id": "r1",
        "user_id": "u1",
        "scooter_id": "s1",
        "market_id": 1,
        "start_zone_id": 10,
        "end_zone_id": 10,
        "started_at": at(hours=12),
        "ended_at": at(hours=12, minutes=10),
        "distance_m": 2000,
        "duration_sec": 600,
        "fare_local": 10.0,
        "fare_usd": 2.0,
        "ride_date": TODAY,
        "delivered_on": TODAY,
    } | values


def snapshot(**values):
    return {
        "snapshot_at": at(hours=9),
        "scooter_id": "s1",
        "market_id": 1,
        "zone_id": 10,
        "lat": 40.0,
        "lon": 20.0,
        "battery_pct": 80,
        "status": "available",
        "snapshot_date": TODAY,
        "delivered_on": TODAY,
    } | values


def repair(**values):
    return {
        "event_id": "e1",
        "scooter_id": "s1",
        "market_id": 1,
        "zone_id": 10,
        "started_at": at(hours=6),
        "ended_at": at(hours=8),
        "downtime_hours": 2.0,
        "issue_type": "brake",
        "event_date": TODAY,
        "delivered_on": TODAY,
    } | values


def market(market_id=1, **values):
    return {
        "market_id": market_id,
        "country_code": "XA",
        "city": f"City {market_id}",
        "currency": "XAQ",
        "timezone": "Etc/UTC",
        "fleet_size_target": 100,
        "base_fare_local": 4.0,
        "per_minute_local": 0.5,
    } | values


def zone(zone_id=10, **values):
    return {
        "zone_id": zone_id,
        "geofence_id": f"g{zone_id}",
        "market_id": 1,
        "zone_name": f"Zone {zone_id}",
        "zone_type": "downtown",
        "center_lat": 40.0,
        "center_lon": 20.0,
    } | values


def scooter(scooter_id="s1", **values):
    return {
        "scooter_id": scooter_id,
        "market_id": 1,
        "model": "Swift",
        "battery_capacity": 400,
        "deploy_date": day(-300),
    } | values


def user(user_id="u1", **values):
    return {
        "user_id": user_id,
        "market_id": 1,
        "segment": "returning",
        "first_ride_date": day(-60),
        "last_ride_date": day(-30),
    } | values


def landed(delivery_id, file_name, *lines):
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def as_text(value):
    if isinstance(value, datetime):
        return str(value.replace(tzinfo=None))
    return "" if value is None else str(value)


def csv_line(row, columns):
    """Format a row as an unquoted CSV line."""
    return ",".join(as_text(row[name]) for name in columns)


def write_csv(path, rows, columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        lines = ([as_text(row.get(name)) for name in columns] for row in rows)
        csv.writer(file, lineterminator="\n").writerows([columns, *lines])


def write_extract(folder, **rows_by_table):
    """Write a Parquet extract and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class DataFrameFactory:
    """Creates DataFrames from test rows."""

    def __init__(self, spark):
        self._spark = spark

    def of(self, schema, rows):
        """Create a DataFrame from dicts or tuples, using a StructType or DDL schema."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return self._spark.createDataFrame(_to_arrow_table(records, schema), schema)

    def rides(self, rows=()):
        return self.of(tables.RIDES.delivered_schema, rows)

    def snapshots(self, rows=()):
        return self.of(tables.SNAPSHOTS.delivered_schema, rows)

    def repairs(self, rows=()):
        return self.of(tables.REPAIRS.delivered_schema, rows)

    def markets(self, rows=(market(),)):
        return self.of(tables.MARKETS.schema, rows)

    def zones(self, rows=(zone(),)):
        return self.of(tables.ZONES.schema, rows)

    def scooters(self, rows=(scooter(),)):
        return self.of(tables.SCOOTERS.schema, rows)

    def users(self, rows=(user(),)):
        return self.of(tables.USERS.schema, rows)

    def lines(self, rows=()):
        return self.of(tables.LANDING_LINES.schema, rows)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
