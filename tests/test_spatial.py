"""Hotspots and nearby supply match brute-force reference implementations."""

import math
import random
from collections import Counter

import pytest

from kickstand.operators import spatial
from kickstand.operators.components import find_connected_components
from kickstand.plans import operations
from tests.builders import TODAY, ride, snapshot, zone
from tests.compare import assert_rows, query_extract

CELL_SCHEMA = "market_id long, y long, x long, snapshots long"


def merge_cells_into_patches(cells):
    """Group {(market, y, x): snapshots} into 8-connected components and return one summary row for each."""
    components = []
    for market, y, x in cells:
        neighbors = {(market, y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)}
        adjacent = [component for component in components if component & neighbors]
        components = [
            component for component in components if not component & neighbors
        ] + [{(market, y, x)}.union(*adjacent)]
    return [
        (
            *min(component),
            len(component),
            sum(map(cells.get, component)),
            max(map(cells.get, component)),
        )
        for component in components
    ]


def haversine_metres(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
def test_hotspots_match_brute_force_search(spark, request, extract):
    folder = request.getfixturevalue(extract)
    _, idle_positions = query_extract(
        folder,
        """SELECT market_id, lat, lon FROM scooter_status SEMI JOIN dim_market USING (market_id)
           WHERE status = 'available' AND abs(lat) + abs(lon) > 0""",
    )
    cells = Counter(
        (market, math.floor(lat * 2000), math.floor(lon * 2000))
        for market, lat, lon in idle_positions
    )
    cells_per_market = Counter(cell[0] for cell in cells)
    snapshots_per_market = Counter(row[0] for row in idle_positions)
    dense_cells = {
        cell: count
        for cell, count in cells.items()
        if count * cells_per_market[cell[0]] >= snapshots_per_market[cell[0]]
    }
    assert_rows(
        operations.idle_hotspots(spark, folder), merge_cells_into_patches(dense_cells)
    )


@pytest.mark.parametrize("tile_side", [3, 16])
def test_connected_cells_are_merged_across_tile_boundaries(frames, tile_side):
    rng = random.Random(tile_side)
    grid = [
        (market, y, x)
        for market in (1, 2)
        for y in range(-15, 15)
        for x in range(-15, 15)
    ]
    cells = {cell: rng.randint(1, 9) for cell in grid if rng.random() < 0.38}
    cells |= {(3, step, -step): 1 for step in range(-40, 40)}
    cells_df = frames.of(CELL_SCHEMA, [(*cell, count) for cell, count in cells.items()])
    assert_rows(
        spatial.aggregate_connected_cells(cells_df, tile_side),
        merge_cells_into_patches(cells),
    )


def test_finds_connected_components_in_long_chains_and_star_graphs(frames):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert_rows(find_connected_components(frames.of("a long, b long", edges)), expected)


def test_nearby_supply_handles_poles_and_antimeridian(frames):
    rng = random.Random(3)
    centres = [
        (0.0, 0.001),
        (0.003, 0.001),
        (65.0, 179.999),
        (89.999, 10.0),
        (-33.0, -70.0),
    ]
    positions = [
        (
            min(lat + rng.uniform(-0.007, 0.007), 90.0),
            (lon + rng.uniform(-0.007, 0.007) / math.cos(math.radians(lat)) + 180) % 360
            - 180,
        )
        for lat, lon in centres * 150
    ]
    snapshots = [
        snapshot(scooter_id=f"s{n}", lat=lat, lon=lon)
        for n, (lat, lon) in enumerate(positions)
    ]
    excluded_snapshots = [
        snapshot(scooter_id="no fix", lat=0.0, lon=0.0),
        snapshot(scooter_id="half a fix", lat=0.001, lon=None),
        snapshot(scooter_id="in use", lat=0.0, lon=0.001, status="ride"),
    ]
    result_df = spatial.compute_nearby_supply(
        frames.snapshots(snapshots * 2 + excluded_snapshots),
        frames.rides([ride(start_zone_id=0, market_id=99)]),
        frames.zones(
            zone(n, center_lat=lat, center_lon=lon)
            for n, (lat, lon) in enumerate(centres)
        ),
    )
    expected_counts = [
        sum(haversine_metres(centre, position) <= 500 for position in positions)
        for centre in centres
    ]
    assert_rows(
        result_df,
        [
            (n, TODAY, count, int(n == 0), (n == 0) / count)
            for n, count in enumerate(expected_counts)
        ],
    )
