"""Spatial analysis of available scooters, based on their coordinates rather than their reported zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.geo import chord_length_m, to_ecef
from kickstand.functions.rules import has_position, is_idle
from kickstand.operators import aggregates, kernels
from kickstand.operators.components import find_connected_components
from kickstand.operators.lookups import filter_by_markets
from kickstand.operators.zones import aggregate_daily_demand
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import checkpoint_rows

CELLS_PER_DEGREE = 2000
TILE_SIDE = 256

_AXES = ("x", "y", "z")


def compute_nearby_supply(
    snapshots: DataFrame, rides: DataFrame, zones: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Count available scooters within ``radius_m`` of each zone centre per day, with the zone's ride count.

    Positions are bucketed into a 3D grid with cells as wide as the search diameter. Each zone is
    replicated to the eight cells it can overlap and each snapshot falls in one, so an equi-join
    finds all candidate pairs for the distance filter.
    """
    chord_m = chord_length_m(radius_m)

    def to_grid_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * chord_m))

    idle_snapshots = snapshots.where(is_idle() & has_position())
    idle_snapshots = idle_snapshots.select("scooter_id", "snapshot_date", "lat", "lon")
    centres = zones.select("zone_id", "center_lat", "center_lon")
    positions = zip(_AXES, to_ecef("lat", "lon"), to_ecef("center_lat", "center_lon"))
    for axis, scooter_pos, zone_pos in positions:
        idle_snapshots = idle_snapshots.withColumns(
            {axis: scooter_pos, f"cube_{axis}": to_grid_index(scooter_pos)}
        )
        centres = centres.withColumn(f"centre_{axis}", zone_pos).withColumn(
            f"cube_{axis}",
            F.explode(
                F.sequence(
                    to_grid_index(zone_pos - chord_m), to_grid_index(zone_pos + chord_m)
                )
            ),
        )

    offsets = [F.col(axis) - F.col(f"centre_{axis}") for axis in _AXES]
    supply = (
        idle_snapshots.join(
            broadcast_if_small(centres), [f"cube_{axis}" for axis in _AXES]
        )
        .where(sum(offset * offset for offset in offsets) <= chord_m**2)
        .groupBy("zone_id", "snapshot_date")
        .agg(F.count_distinct("scooter_id").alias("nearby_scooters"))
    )
    demand = aggregate_daily_demand(aggregates.zone_kpi(rides)).toDF(
        "zone_id", "snapshot_date", "daily_rides"
    )
    return (
        supply.join(demand, ["zone_id", "snapshot_date"], "left")
        .fillna(0, ["daily_rides"])
        .withColumn(
            "rides_per_nearby_scooter", F.col("daily_rides") / F.col("nearby_scooters")
        )
    )


def idle_hotspots(
    snapshots: DataFrame, markets: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Find each market's connected components of grid cells with a high density of idle scooters.

    A cell spans about 55 m north to south. It is dense if its idle snapshot count is at least the mean
    over its market's non-empty cells. Dense cells connect through edges and corners (8-connectivity).
    """
    cells = (
        filter_by_markets(snapshots.where(is_idle() & has_position()), markets)
        .groupBy(
            "market_id",
            F.floor(F.col("lat") * CELLS_PER_DEGREE).alias("y"),
            F.floor(F.col("lon") * CELLS_PER_DEGREE).alias("x"),
        )
        .agg(F.count("*").alias("snapshots"))
    )
    market_means = cells.groupBy("market_id").agg(F.avg("snapshots").alias("usual"))
    dense_cells = (
        cells.join(market_means, "market_id")
        .where(F.col("snapshots") >= F.col("usual"))
        .drop("usual")
    )
    return aggregate_connected_cells(dense_cells, tile_side)


def aggregate_connected_cells(
    cells: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Aggregate each market's cells (``market_id``, ``y``, ``x``, ``snapshots``) by connected component.

    Each square tile is labelled independently, so a task holds at most ``(tile_side + 1) ** 2`` cells.
    Tiles overlap by one row and one column, and the shared cells link components across tiles.
    """
    tiled = cells.select("market_id", "y", "x", "snapshots")
    for axis in ("y", "x"):
        tiles = F.sequence(
            F.floor((F.col(axis) - 1) / tile_side), F.floor(F.col(axis) / tile_side)
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(tiles))
    labelled_schema = ", ".join(
        f"{name} long" for name in [*tiled.columns, "patch_y", "patch_x"]
    )
    is_original = (F.col("tile_y") == F.floor(F.col("y") / tile_side)) & (
        F.col("tile_x") == F.floor(F.col("x") / tile_side)
    )
    labelled = checkpoint_rows(
        tiled.groupBy("market_id", "tile_y", "tile_x")
        .applyInPandas(kernels.label_patches, labelled_schema)
        .select(
            F.array("market_id", "y", "x").alias("cell"),
            F.array("market_id", "patch_y", "patch_x").alias("node"),
            "snapshots",
            is_original.alias("is_original"),
            ((F.col("y") % tile_side == 0) | (F.col("x") % tile_side == 0)).alias(
                "is_shared"
            ),
        )
    )
    roots = find_connected_components(
        labelled.where("is_shared").select("cell", "node")
    )
    tile_components = (
        labelled.where("is_original")
        .groupBy("node")
        .agg(
            F.count("*").alias("cells"),
            F.sum("snapshots").alias("snapshots"),
            F.max("snapshots").alias("peak"),
        )
    )
    component_id = F.coalesce("root", "node")
    return (
        tile_components.join(roots, "node", "left")
        .groupBy(
            component_id[0].alias("market_id"),
            component_id[1].alias("cell_y"),
            component_id[2].alias("cell_x"),
        )
        .agg(
            F.sum("cells").alias("cells"),
            F.sum("snapshots").alias("snapshots"),
            F.max("peak").alias("peak_snapshots"),
        )
    )
