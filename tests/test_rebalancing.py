"""Tests for rebalancing scores, priorities, move plans and fleet drift."""

import itertools
import math

import numpy as np
import pytest

from kickstand.dataset import open_dataset
from kickstand.jobs import exports
from kickstand.operators import kernels, rebalancing
from kickstand.tables import ZONE_ACTIVITY
from tests.builders import TODAY, at, day, ride, snapshot, write_extract, zone
from tests.compare import assert_matches_sql, assert_rows, column, values

KM_PER_DEGREE = 6371 * math.pi / 180


def compute_rebalancing_scores(frames, counts, known_zones):
    activity_df = frames.of(ZONE_ACTIVITY.schema, [(TODAY, 1, *row) for row in counts])
    return rebalancing.score_zones(
        activity_df, frames.markets(), frames.zones(known_zones)
    )


def test_busiest_zone_gets_small_score_despite_zero_demand_gap(frames):
    scores_df = compute_rebalancing_scores(
        frames, [(10, 15, 6, 2), (11, 15, 6, 10)], [zone(10), zone(11)]
    )
    assert_rows(
        scores_df.select("zone_id", "demand_gap", "rebalancing_score"),
        [(10, 8.0, 0.8), (11, 0.0, 0.01)],
    )


def test_unknown_zone_without_snapshots_sets_peak_demand_but_is_excluded_from_output(
    frames,
):
    scores_df = compute_rebalancing_scores(
        frames, [(10, 15, 6, 2), (77, 0, 0, 10)], [zone(10)]
    )
    assert values(scores_df, "zone_id", "demand_gap") == [(10, 8.0)]


def test_action_requires_score_strictly_above_threshold(frames):
    counts = [
        (1, 15, 6, 5),
        (2, 15, 15, 7),
        (3, 15, 6, 8),
        (4, 15, 6, 7),
        (9, 0, 0, 10),
    ]
    ranked_df = rebalancing.rank_priorities(
        compute_rebalancing_scores(frames, counts, map(zone, range(1, 5)))
    )
    assert_rows(
        ranked_df.select("priority", "rebalancing_score", "action"),
        [(1, 0.75, "urgent"), (2, 0.5, "medium"), (3, 0.3, "medium"), (4, 0.2, "low")],
    )


def test_score_ties_are_broken_by_zone_name_then_id(frames):
    zones = [
        zone(1, zone_name="b"),
        zone(2, zone_name="a"),
        zone(3, zone_name="a"),
        zone(4, zone_name="B"),
    ]
    ranked_df = rebalancing.rank_priorities(
        compute_rebalancing_scores(frames, [(n, 3, 3, 0) for n in range(1, 5)], zones),
        limit=3,
    )
    assert column(ranked_df.orderBy("priority"), "zone_id") == [4, 2, 3]


@pytest.mark.parametrize("seed", range(40))
def test_transportation_solver_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(4, size=6)
    destinations = rng.integers(5, size=6)
    cost = rng.integers(4, size=(4, 5)) if seed % 2 else rng.random((4, 5))
    supply = np.bincount(sources, minlength=4)
    demand = np.bincount(destinations, minlength=5)
    flow = kernels.solve_transportation_problem(supply, demand, cost)
    min_cost = min(
        cost[sources, list(assignment)].sum()
        for assignment in itertools.permutations(destinations)
    )
    assert flow.min() >= 0
    assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) == demand).all()
    assert (flow * cost).sum() == pytest.approx(min_cost)


def test_large_transportation_solution_has_no_negative_residual_cycle():
    rng = np.random.default_rng(0)
    supply = rng.multinomial(10**9, [1 / 40] * 40)
    demand = rng.multinomial(10**9, [1 / 60] * 60)
    cost = rng.random((40, 60))
    flow = kernels.solve_transportation_problem(supply, demand, cost)
    distances = np.full((100, 100), np.inf)
    distances[:40, 40:], distances[40:, :40] = (
        cost + 1e-12,
        np.where(flow > 0, -cost, np.inf).T,
    )
    for via in range(100):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    assert (flow.sum(axis=0) == demand).all()
    assert distances.diagonal().min() >= 0


def test_zone_targets_allocate_supply_by_largest_remainder(frames):
    snapshots = [snapshot(scooter_id=f"s{n}", zone_id=3) for n in range(3)] + [
        snapshot(scooter_id="moved", zone_id=3, snapshot_at=at(hours=1)),
        snapshot(scooter_id="moved", zone_id=2, snapshot_at=at(hours=2)),
        snapshot(scooter_id="moved", zone_id=3, snapshot_at=at(hours=2)),
        snapshot(scooter_id="moved", zone_id=77, snapshot_at=at(hours=3)),
        snapshot(scooter_id="moved", zone_id=1, snapshot_at=at(hours=4), status="ride"),
        snapshot(scooter_id="no demand", zone_id=4),
    ]
    targets_df = rebalancing.zone_targets(
        frames.snapshots(snapshots),
        frames.rides(ride(start_zone_id=zone_id) for zone_id in (1, 2, 3, None)),
        frames.zones(
            [zone(1), zone(2), zone(3), zone(4, market_id=2), zone(5, market_id=2)]
        ),
    )
    assert_rows(
        targets_df.select("zone_id", "supply", "demand", "target"),
        [(1, 0, 1, 2), (2, 1, 1, 1), (3, 3, 1, 1), (4, 1, 0, 1), (5, 0, 0, 0)],
    )


def test_exported_move_plan_beats_greedy_nearest_zone_assignment(spark, tmp_path):
    longitudes = {1: 0.03, 2: 0.0, 3: 0.02, 4: 0.05}
    folder = write_extract(
        tmp_path / "extract",
        dim_zone=[
            zone(n, center_lat=0.0, center_lon=lon) for n, lon in longitudes.items()
        ],
        scooter_status=[snapshot(scooter_id=f"s{n}", zone_id=n) for n in (1, 2)],
        rides=[
            ride(start_zone_id=3),
            ride(start_zone_id=4),
            ride(start_zone_id=1, ride_date=day(-7)),
        ],
    )
    summary_df = exports.move_plan(open_dataset(spark, folder), tmp_path, TODAY)
    move_km = 0.02 * KM_PER_DEGREE
    assert_rows(
        spark.read.parquet(str(tmp_path / "move_plan")),
        [(1, 1, 4, 1, move_km), (1, 2, 3, 1, move_km)],
    )
    assert column(summary_df, "market_scooter_km") == pytest.approx([2 * move_km] * 4)


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
def test_move_plan_meets_every_zone_target(spark, request, tmp_path, extract):
    dataset = open_dataset(spark, request.getfixturevalue(extract))
    rows = exports.move_plan(dataset, tmp_path, day(-1)).collect()
    assert len(rows) == dataset.zones().count()
    assert any(row.moved_out for row in rows)
    for row in rows:
        assert (row.moved_out, row.moved_in) == (
            max(row.supply - row.target, 0),
            max(row.target - row.supply, 0),
        )


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
def test_zone_targets_match_reference_sql(spark, request, extract):
    folder = request.getfixturevalue(extract)
    assert_matches_sql(
        exports.compute_zone_targets(open_dataset(spark, folder), day(-1)).select(
            "zone_id", "supply", "demand", "target"
        ),
        folder,
        """WITH standing AS (
               SELECT first(zone_id ORDER BY snapshot_at DESC, zone_id) AS stands_in
               FROM scooter_status SEMI JOIN dim_zone USING (zone_id)
               WHERE snapshot_date = '2025-03-15' AND status = 'available' GROUP BY scooter_id
           ), counted AS (
               SELECT zone_id, market_id, (SELECT count(*) FROM standing WHERE stands_in = zone_id) AS supply,
                   (SELECT count(*) FROM rides WHERE start_zone_id = zone_id
                    AND ride_date BETWEEN '2025-03-09' AND '2025-03-15') AS demand
               FROM dim_zone
           ), quotas AS (
               SELECT *, demand * sum(supply) OVER market AS quota, sum(demand) OVER market AS whole
               FROM counted WINDOW market AS (PARTITION BY market_id)
           )
           SELECT zone_id, supply, demand, coalesce(quota // nullif(whole, 0) + (
               row_number() OVER (market ORDER BY quota % nullif(whole, 0) DESC, zone_id)
               <= sum(supply - quota // nullif(whole, 0)) OVER market)::INT, supply) AS target
           FROM quotas WINDOW market AS (PARTITION BY market_id)""",
    )


def test_fleet_drift_accumulates_in_absorbing_zone(frames):
    routes = [(1, 1), (1, 2), (3, 1), (1, None)]
    shares_df = rebalancing.simulate_fleet_drift(
        frames.snapshots([snapshot(zone_id=1), snapshot(zone_id=None)]),
        frames.rides(
            [
                *(ride(start_zone_id=start, end_zone_id=end) for start, end in routes),
                ride(market_id=2),
            ]
        ),
        steps=3,
    )
    assert_rows(shares_df, [(1, 1, 1.0, 0.125), (1, 2, 0.0, 0.875), (1, 3, 0.0, 0.0)])
