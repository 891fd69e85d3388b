"""Streaming jobs for fleet idle time, latest scooter state and rebalancing scores.

These jobs do not write fact tables. Each maintains its own tables, covering exactly the rows it has read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.dataset import Dataset, WarehouseDataset
from kickstand.functions.rules import is_idle
from kickstand.operators import aggregates, rebalancing, versions
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming.plumbing import start, start_upserting
from kickstand.tables import FLEET_STATE, LIVE_IDLE_HOURS, LIVE_SCORES, ZONE_ACTIVITY


def keep_idle_hours(
    snapshots: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each zone's daily idle ratio and battery level using a stateful aggregation."""
    return start_upserting(
        aggregates.idle_hours(snapshots), warehouse, LIVE_IDLE_HOURS, every
    )


def keep_fleet_state(
    snapshots: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest snapshot per scooter. Out-of-order snapshots never overwrite newer ones.

    The target table is the only state, and the merge is idempotent.
    """
    warehouse.create(FLEET_STATE)

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        combined_df = warehouse.read(FLEET_STATE).unionByName(
            batch_df.select(FLEET_STATE.columns)
        )
        warehouse.replace(
            FLEET_STATE,
            versions.get_latest_records(combined_df, "scooter_id", "snapshot_at"),
        )

    return start(snapshots, warehouse, FLEET_STATE.name, process_batch, every)


def keep_rebalancing_scores(
    rides: DataFrame,
    snapshots: DataFrame,
    warehouse: Warehouse,
    *,
    dimensions: Dataset | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each zone's rebalancing score from the ride and snapshot streams.

    A single ride can raise a market's peak and change all of its scores, so entire days are
    rescored from the stored counts. Markets and zones are reloaded for every micro-batch, from the
    warehouse unless ``dimensions`` is provided.
    """
    dimensions = dimensions or WarehouseDataset(warehouse)
    warehouse.create(LIVE_SCORES)
    snapshot_events_df = snapshots.select(
        "snapshot_date", "market_id", "zone_id", is_idle().alias("idle")
    )
    ride_events_df = rides.select("ride_date", "market_id", "start_zone_id").toDF(
        *ZONE_ACTIVITY.key
    )
    activity_df = (
        snapshot_events_df.withColumn("is_ride", F.lit(False))
        .unionByName(
            ride_events_df.withColumn("is_ride", F.lit(True)), allowMissingColumns=True
        )
        .filter(F.col("zone_id").isNotNull())
        .groupBy(*ZONE_ACTIVITY.key)
        .agg(
            F.count_if(~F.col("is_ride")).alias("total_snapshots"),
            F.count_if("idle").alias("idle_snapshots"),
            F.count_if("is_ride").alias("daily_rides"),
        )
    )

    def recompute_scores(dates: list[date]) -> None:
        counts_df = warehouse.read_days(ZONE_ACTIVITY, dates)
        scores_df = rebalancing.score_zones(
            counts_df, dimensions.markets(), dimensions.zones()
        )
        warehouse.replace_days(LIVE_SCORES, scores_df, dates)

    return start_upserting(
        activity_df, warehouse, ZONE_ACTIVITY, every, then=recompute_scores
    )
