"""Check query values, column types and row order against hand-computed results for a small synthetic fleet."""

import pytest
from pyspark.sql import functions as F

from kickstand.plans import catalog
from tests.builders import (
    TODAY,
    at,
    day,
    market,
    repair,
    ride,
    scooter,
    snapshot,
    user,
    write_extract,
    zone,
)
from tests.compare import assert_rows, column, values

MONDAY, LAST_MONDAY = day(-6), day(-13)

# Ride defaults: user u1, scooter s1, within zone 10, noon today, 10 minutes, 2 km, fare_local 10, fare_usd 2.
FLEET_TABLES = {
    "dim_market": [market(1), market(2, country_code="XC", timezone="Asia/Kolkata")],
    "usd_rates": [{"market_id": 1, "usd_rate": 0.25}],
    "dim_zone": [zone(10), zone(11, zone_type="suburb")],
    "dim_scooter": [scooter("s1")],
    "dim_user": [user("u1"), user("u2", segment="new")],
    "rides": [
        ride(
            ride_id="a",
            ride_date=day(-7),
            started_at=at(-7, hours=8),
            fare_usd=1.0,
            delivered_on=day(-7),
        ),
        ride(ride_id="b", end_zone_id=11),
        ride(
            ride_id="b",
            end_zone_id=11,
            fare_local=5.0,
            fare_usd=0.0,
            delivered_on=day(2),
        ),
        ride(
            ride_id="c",
            user_id="u2",
            scooter_id="s2",
            start_zone_id=11,
            duration_sec=1200,
            fare_usd=7.0,
        ),
        ride(
            ride_id="d",
            market_id=2,
            start_zone_id=None,
            started_at=at(hours=20),
            fare_usd=None,
        ),
    ],
    "scooter_status": [
        snapshot(snapshot_date=day(-8), status="ride", delivered_on=day(-8)),
        snapshot(snapshot_date=day(-7), status="ride", delivered_on=day(-7)),
        snapshot(snapshot_date=day(-7), delivered_on=day(-7)),
        snapshot(scooter_id="s3"),
    ],
    "maintenance": [
        repair(),
        repair(
            event_id="e2",
            started_at=at(-1, hours=21),
            ended_at=None,
            downtime_hours=None,
        ),
        repair(event_id="e3", issue_type="tire", downtime_hours=2.345),
    ],
}

EXPECTED_ORDERED_RESULTS = {
    "q01": (
        "string string date bigint",
        [
            ("XA", "City 1", day(-7), 1),
            ("XA", "City 1", TODAY, 2),
            ("XC", "City 2", TODAY, 1),
        ],
    ),
    "q05": (
        "string int bigint double",
        [("City 1", 12, 3, 9.0), ("City 1", 8, 1, 1.0), ("City 2", 20, 1, 0.0)],
    ),
    "q06": (
        "string string bigint double double",
        [("City 1", "tire", 1, 2.34, 2.34), ("City 1", "brake", 2, 2.0, 2.0)],
    ),
    "q07": (
        "string string bigint double double double bigint double",
        [
            ("XA", "City 1", 4, 10.0, 12.5, 2000.0, 2, 2.0),
            ("XC", "City 2", 1, 0.0, 10.0, 2000.0, 1, 1.0),
        ],
    ),
    "q12": (
        "string bigint bigint double double",
        [("new", 1, 1, 7.0, 20.0), ("returning", 1, 3, 3.0, 10.0)],
    ),
    "q16": (
        "string string double double double",
        [("XA", "City 1", 2.0, 5.0, 2.0), ("XC", "City 2", 1.0, 0.0, 1.0)],
    ),
}

EXPECTED_UNORDERED_RESULTS = {
    "fare_audit": (
        "bigint date bigint double double bigint double",
        [(1, LAST_MONDAY, 1, 9.0, 10.0, 0, 0.0), (1, MONDAY, 3, 32.0, 25.0, 2, 2.0)],
    ),
    "peak_hours_local": (
        "bigint int int bigint double double",
        [(1, 7, 8, 1, 1.0, 0.25), (1, 7, 12, 3, 9.0, 0.75), (2, 1, 1, 1, 0.0, 1.0)],
    ),
    "weekly_kpi_rollup": (
        "date string string bigint bigint double bigint bigint",
        [
            (LAST_MONDAY, "market", "XA", 1, 1, 1.0, 1, 1),
            (LAST_MONDAY, "country", "XA", None, 1, 1.0, 1, 1),
            (LAST_MONDAY, "all", None, None, 1, 1.0, 1, 1),
            (MONDAY, "market", "XA", 1, 3, 9.0, 2, 2),
            (MONDAY, "market", "XC", 2, 1, 0.0, 1, 1),
            (MONDAY, "country", "XA", None, 3, 9.0, 2, 2),
            (MONDAY, "country", "XC", None, 1, 0.0, 1, 1),
            (MONDAY, "all", None, None, 4, 9.0, 2, 2),
        ],
    ),
    "rolling_active_riders": (
        "bigint date bigint bigint bigint double",
        [
            (1, day(-7), 1, 1, 1, 1.0),
            (1, TODAY, 2, 2, 2, 1.0),
            (2, TODAY, 1, 1, 1, 1.0),
        ],
    ),
    "rider_cohort_retention": (
        "bigint date int bigint bigint double double",
        [
            (1, LAST_MONDAY, 0, 1, 1, 1.0, 1.0),
            (1, LAST_MONDAY, 1, 1, 1, 1.0, 2.0),
            (1, MONDAY, 0, 1, 1, 1.0, 7.0),
        ],
    ),
    "idle_fleet_diagnosis": (
        "bigint string date bigint bigint double bigint bigint double bigint",
        [
            (1, "downtown", LAST_MONDAY, 3, 1, 1 / 3, 1, None, None, None),
            (1, "downtown", MONDAY, 1, 1, 1.0, 2, 3, 1 / 3, 1),
        ],
    ),
    "whole_fleet_utilization": (
        "bigint date bigint bigint bigint bigint double double",
        [
            (1, day(-8), 1, 0, 0, 0, 0.0, 0.0),
            (1, day(-7), 1, 1, 0, 1, 1.0, 1.0),
            (1, TODAY, 3, 2, 1, 3, 1.0, 3.0),
            (2, TODAY, 1, 1, 0, 1, 1.0, 0.0),
        ],
    ),
    "zone_flow_matrix": (
        "bigint bigint bigint bigint double double bigint",
        [
            (1, 10, 10, 1, 1.0, 1 / 3, 0),
            (1, 10, 11, 2, 2.0, 2 / 3, 1),
            (1, 11, 10, 1, 7.0, 1.0, -1),
        ],
    ),
    "maintenance_backlog": (
        "bigint date bigint bigint bigint double",
        [(1, day(-1), 1, 0, 1, 3.0), (1, TODAY, 2, 2, 1, 28.0)]
        + [(1, day(-n), 0, 0, 0, 0.0) for n in range(2, 84)]
        + [(2, day(-n), 0, 0, 0, 0.0) for n in range(84)],
    ),
    "dq_duplicate_rides": (
        "string bigint bigint date date",
        [("b", 1, 2, TODAY, day(2))],
    ),
    "dq_invalid_fares": (
        "bigint date bigint bigint bigint double",
        [(1, TODAY, 3, 0, 1, 1 / 3), (2, TODAY, 1, 1, 0, 1.0)],
    ),
    "dq_delivery_lateness": (
        "string bigint int bigint double",
        [
            ("rides", 1, 0, 3, 0.75),
            ("rides", 1, 2, 1, 1.0),
            ("rides", 2, 0, 1, 1.0),
            ("scooter_status", 1, 0, 4, 1.0),
            ("maintenance", 1, 0, 3, 1.0),
        ],
    ),
    "dq_orphan_keys": (
        "string string bigint bigint bigint bigint",
        [("rides", "scooter_id", 5, 0, 1, 1), ("rides", "start_zone_id", 5, 1, 0, 0)]
        + [
            ("rides", name, 5, 0, 0, 0)
            for name in ("user_id", "market_id", "end_zone_id")
        ]
        + [("scooter_status", "scooter_id", 4, 0, 1, 1)]
        + [("scooter_status", name, 4, 0, 0, 0) for name in ("market_id", "zone_id")]
        + [
            ("maintenance", name, 3, 0, 0, 0)
            for name in ("scooter_id", "market_id", "zone_id")
        ],
    ),
}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("fleet"), **FLEET_TABLES)


@pytest.mark.parametrize(
    "name", [*EXPECTED_ORDERED_RESULTS, *EXPECTED_UNORDERED_RESULTS]
)
def test_query_matches_expected_types_and_rows(spark, fleet, name):
    expected_types, expected_rows = (
        EXPECTED_ORDERED_RESULTS | EXPECTED_UNORDERED_RESULTS
    )[name]
    result_df = catalog.run(spark, fleet, name, today=TODAY)
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    if name in EXPECTED_ORDERED_RESULTS:
        assert values(result_df) == expected_rows
    else:
        assert_rows(result_df, expected_rows)


def test_idle_ratio_z_score_of_three_is_high_severity(spark, fleet):
    result_df = catalog.run(spark, fleet, "anomaly_idle_fleet").drop("details")
    assert values(result_df) == [
        (TODAY, 1, 10, "idle_fleet", "idle_hours_pct", 1.0, 0.25, 3.0, "high")
    ]


def test_revenue_drop_is_attributed_to_zones_and_urgent_zone_is_flagged_overdue(
    spark, tmp_path
):
    zone_fares = [(-2, 10, 8.0), (-2, 11, 4.0), (-1, 10, 8.0), (0, 10, 2.0)]
    rides = [
        ride(ride_date=day(n), start_zone_id=zone_id, fare_usd=fare)
        for n, zone_id, fare in zone_fares
    ]
    idle_snapshots = [snapshot(snapshot_date=day(n), zone_id=11) for n in (-2, -1, 0)]
    extract_dir = write_extract(
        tmp_path, **FLEET_TABLES | {"rides": rides, "scooter_status": idle_snapshots}
    )
    causes_df = catalog.run(spark, extract_dir, "revenue_drop_causes")
    assert_rows(
        causes_df,
        [(TODAY, 1, 10, 2.0, 8.0, 6.0, 0.75), (TODAY, 1, 11, 0.0, 2.0, 2.0, 0.25)],
    )
    overdue_df = catalog.run(spark, extract_dir, "rebalancing_overdue")
    assert_rows(overdue_df, [(1, 11, "Zone 11", "urgent", day(-1), TODAY, 1, 0.5**0.5)])


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("q03", "-revenue_per_scooter_per_day"),
        ("q04", "-user_count"),
        ("q09", "(kpi_date, country_code)"),
        ("q11", "wow_pct"),
    ],
)
def test_query_results_are_sorted(spark, sample_folder, name, order):
    sort_keys = column(
        catalog.run(spark, sample_folder, name, today=TODAY), F.expr(order)
    )
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name", ["q02", "q07", "q09", "q12", "model_reliability", "report_market_summary"]
)
def test_extreme_duration_and_distance_do_not_raise_overflow_error(
    spark, tmp_path, name
):
    rides = [ride(duration_sec=2**63 - 1, distance_m=2**63 - 1)] * 2
    extract_dir = write_extract(tmp_path, **FLEET_TABLES | {"rides": rides})
    assert len(catalog.run(spark, extract_dir, name, today=TODAY).collect()) == 1
