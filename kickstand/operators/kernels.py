"""Two grouped-map pandas functions that run on executors, each on a small group of aggregated rows."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from kickstand.functions.geo import EARTH_RADIUS_M

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]


def label_patches(tile: pd.DataFrame) -> pd.DataFrame:
    """Label each cell of a map tile with the minimum cell of its connected component within the tile."""
    cells = list(zip(tile["y"].tolist(), tile["x"].tolist()))
    unvisited, root_by_cell = set(cells), {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                root_by_cell[cell] = start
                frontier.extend((y + dy, x + dx) for dy, dx in _NEIGHBOUR_OFFSETS)
    patch_y, patch_x = zip(*(root_by_cell[cell] for cell in cells))
    return tile.assign(patch_y=patch_y, patch_x=patch_x)


def plan_moves(zones: pd.DataFrame) -> pd.DataFrame:
    """Plan the minimum-distance moves that rebalance every ``surplus`` across one market's zones."""
    zones = zones.sort_values("zone_id")
    sources = zones[zones["surplus"] > 0]
    sinks = zones[zones["surplus"] < 0]
    distance = _great_circle_km(sources, sinks)
    flow = solve_transportation_problem(
        sources["surplus"].to_numpy(), -sinks["surplus"].to_numpy(), distance
    )
    source_idx, sink_idx = np.nonzero(flow)
    return pd.DataFrame(
        {
            "market_id": sources["market_id"].to_numpy()[source_idx],
            "from_zone_id": sources["zone_id"].to_numpy()[source_idx],
            "to_zone_id": sinks["zone_id"].to_numpy()[sink_idx],
            "scooters": flow[source_idx, sink_idx],
            "distance_km": distance[source_idx, sink_idx],
        }
    )


def solve_transportation_problem(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Solve a transportation problem exactly, returning the minimum-cost integer flow that meets all demand.

    Uses the successive shortest path algorithm (Edmonds and Karp, 1972). Each iteration pushes as
    much flow as possible along the cheapest augmenting path of forward and reverse edges, so the
    runtime depends on the number of nodes rather than on the quantities.
    """
    if supply.sum() != demand.sum():
        raise ValueError("Stock and need must add up to the same quantity")
    supply = supply.copy()
    demand = demand.copy()
    reduced_cost = cost.astype(float)
    flow = np.zeros(cost.shape, dtype=np.int64)
    for origin in range(len(supply)):
        while supply[origin]:
            sources, sinks = _find_shortest_augmenting_path(
                origin, demand, flow, reduced_cost
            )
            reverse_edges = (sources[:-1], sinks[1:])
            quantity = min(supply[origin], demand[sinks[0]], *flow[reverse_edges])
            flow[sources, sinks] += quantity
            flow[reverse_edges] -= quantity
            supply[origin] -= quantity
            demand[sinks[0]] -= quantity
    return flow


def _find_shortest_augmenting_path(
    origin: int, demand: np.ndarray, flow: np.ndarray, reduced_cost: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the forward edges from ``origin`` to the nearest sink with unmet demand, in reverse order.

    Updates ``reduced_cost`` in place with the distances found. Reduced costs stay at 0 on edges with
    flow and non-negative elsewhere, so the next search can also use Dijkstra's algorithm.
    """
    source_dist = np.full(len(flow), np.inf)
    source_parent = {}
    sink_dist = reduced_cost[origin].copy()
    sink_parent = np.full(len(demand), origin)
    source_dist[origin], unvisited = 0.0, np.ones(len(demand), dtype=bool)
    while True:
        sink = int(np.where(unvisited, sink_dist, np.inf).argmin())
        unvisited[sink], current_dist = False, sink_dist[sink]
        if demand[sink]:
            break
        for source in np.flatnonzero((flow[:, sink] > 0) & np.isinf(source_dist)):
            source_dist[source], source_parent[source] = current_dist, sink
            is_shorter = unvisited & (current_dist + reduced_cost[source] < sink_dist)
            sink_dist[is_shorter], sink_parent[is_shorter] = (
                current_dist + reduced_cost[source, is_shorter],
                source,
            )
    reduced_cost += np.minimum(source_dist, current_dist)[:, None] - np.minimum(
        sink_dist, current_dist
    )

    sources, sinks = [sink_parent[sink]], [sink]
    while sources[-1] != origin:
        sinks.append(source_parent[sources[-1]])
        sources.append(sink_parent[sinks[-1]])
    return sources, sinks


def _great_circle_km(origins: pd.DataFrame, destinations: pd.DataFrame) -> np.ndarray:
    lat_a, lon_a = np.radians(origins[["center_lat", "center_lon"]].to_numpy()).T[
        :, :, None
    ]
    lat_b, lon_b = np.radians(destinations[["center_lat", "center_lon"]].to_numpy()).T
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M / 1000 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
