"""Tests for non-obvious business rules, using hand-computed expected results."""

from dataclasses import replace

import pytest

from kickstand.parameters import PINNED_PARAMETERS
from kickstand.plans import business, finance, reporting, warehousing
from tests.builders import (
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


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables, defaulting to one market and one zone."""

    def run_query(query, *params, **table_rows):
        folder = write_extract(
            tmp_path, **{"dim_market": [market()], "dim_zone": [zone()]} | table_rows
        )
        return query(spark, folder, *params)

    return run_query


TWO_WEEK_RIDES = [ride(ride_date=day(-7), fare_usd=2.0)] * 100 + [
    ride(fare_usd=2.25)
] * 80


def test_revenue_per_scooter_divides_by_all_days_in_period(ask):
    rides = [
        ride(fare_usd=31.0),
        ride(fare_usd=None, scooter_id="s2"),
        ride(ride_date=day(-31)),
    ]
    assert values(ask(business.revenue_per_scooter, rides=rides)) == [
        (1, "XA", "City 1", 0.5, 2, 2, 31.0)
    ]


def test_churn_counts_only_lapsed_riders_once_per_market(ask):
    rides = [
        ride(user_id="recent", ride_date=day(-13)),
        ride(user_id="roamer", ride_date=day(-14)),
        ride(user_id="roamer", ride_date=day(-20), market_id=99),
        ride(user_id="unregistered", ride_date=day(-20)),
    ]
    users = [user("recent"), user("roamer"), user("never rode")]
    assert values(ask(business.churn_proxy, rides=rides, dim_user=users)) == [
        ("returning", 2, 100.0, 17.0)
    ]


def test_weekly_revenue_change_covers_full_week_for_midweek_date(ask):
    midweek_params = replace(PINNED_PARAMETERS, week_end_date=day(-4))
    assert values(
        ask(business.weekly_revenue_change, midweek_params, rides=TWO_WEEK_RIDES)
    ) == [(1, "XA", "City 1", 180.0, 200.0, -10.0)]


def test_weekly_revenue_change_divides_by_one_cent_when_prior_revenue_is_zero(ask):
    rides = [ride(ride_date=day(-7), fare_usd=None), ride(fare_usd=1.0)]
    assert column(ask(business.weekly_revenue_change, rides=rides), "wow_pct") == [
        10_000.0
    ]


def test_volume_and_price_effects_sum_to_revenue_change(ask):
    assert values(ask(business.revenue_decomposition, rides=TWO_WEEK_RIDES)) == [
        (day(-6), 180.0, 200.0, -20.0, -40.0, 20.0, 80, 100)
    ]


@pytest.mark.parametrize(
    "query",
    [
        business.weekly_revenue_change,
        business.revenue_decomposition,
        finance.revenue_mix,
    ],
)
def test_week_over_week_queries_require_consecutive_weeks(ask, query):
    assert values(ask(query, rides=[ride(), ride(ride_date=day(-14))])) == []


def test_revenue_decomposition_requires_monday_week_start(ask):
    tuesday_params = replace(PINNED_PARAMETERS, current_week_start=day(-5))
    assert (
        values(
            ask(business.revenue_decomposition, tuesday_params, rides=TWO_WEEK_RIDES)
        )
        == []
    )


def test_shift_to_higher_fare_zone_is_pure_mix_effect(ask):
    low_fare = ride(start_zone_id=None, fare_usd=1.0)
    high_fare = ride(start_zone_id=2, fare_usd=3.0)
    last_week = [
        row | {"ride_date": day(-7)} for row in (low_fare, low_fare, high_fare)
    ]
    assert values(
        ask(finance.revenue_mix, rides=[*last_week, low_fare, high_fare, high_fare])
    ) == [(1, day(-6), 2.0, 0.0, 0.0, 2.0)]


def test_utilization_is_unweighted_mean_across_zones(ask):
    rides = [ride()] * 4 + [
        ride(start_zone_id=11, scooter_id=scooter_id) for scooter_id in ("s2", "s3")
    ]
    assert column(
        ask(business.utilization_by_market, rides=rides), "avg_utilization_rate"
    ) == [2.5]


def test_scooter_idle_flag_differs_from_idle_share(ask):
    snapshots = [
        snapshot(scooter_id=scooter_id, status="ride")
        for scooter_id in ["some"] * 3 + ["busy"] * 4
    ]
    result_df = ask(
        business.high_downtime_scooters,
        dim_scooter=[scooter(scooter_id) for scooter_id in ("busy", "silent", "some")],
        scooter_status=[*snapshots, snapshot(scooter_id="some")],
    )
    assert values(result_df, "scooter_id", "avg_idle_pct", "idle_share") == [
        ("some", 1.0, 0.25),
        ("silent", 0.0, 0.0),
        ("busy", None, 0.0),
    ]


@pytest.mark.parametrize(
    ("query", "market_id", "zone_ids"),
    [
        (business.rebalancing_priority, None, [1]),
        (business.rebalancing_priority, 2, [2]),
        (business.idle_fleet_by_zone, None, [1, 2]),
    ],
)
def test_only_rebalancing_priority_filters_to_single_market(
    ask, query, market_id, zone_ids
):
    result_df = ask(
        query,
        replace(PINNED_PARAMETERS, market_id=market_id),
        dim_market=[market(2), market(1)],
        dim_zone=[zone(1), zone(2)],
        scooter_status=[
            snapshot(market_id=n, zone_id=n, snapshot_date=day(-1)) for n in (1, 2)
        ],
    )
    assert column(result_df, "zone_id") == zone_ids


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (business.zone_ride_duration, 30),
        (business.top_zones_by_revenue, 20),
        (business.idle_fleet_by_zone, 25),
        (business.rebalancing_priority, 20),
        (reporting.zone_heatmap, 30),
    ],
)
def test_top_n_queries_break_ties_by_zone_name(ask, query, limit):
    result_df = ask(
        query,
        dim_zone=[zone(n, zone_name=f"Zone {99 - n}") for n in range(40)],
        rides=[ride(start_zone_id=n) for n in range(40)],
        scooter_status=[snapshot(zone_id=n, snapshot_date=day(-1)) for n in range(40)],
    )
    assert column(result_df, "zone_name") == [
        f"Zone {n}" for n in range(60, 60 + limit)
    ]


def test_weekly_summary_spans_eight_dates(ask):
    rides = [ride(ride_date=day(-days_ago)) for days_ago in range(-1, 10)]
    assert column(ask(reporting.weekly_market_summary, rides=rides), "total_rides") == [
        8
    ]


def test_market_summary_excludes_repairs_on_days_without_rides(ask):
    result_df = ask(
        warehousing.market_daily_summary,
        rides=[ride()],
        maintenance=[repair(event_date=day(-1))],
    )
    assert_rows(result_df.select("summary_date", "maintenance_events"), [(day(), 0)])
