"""Exports for downstream teams. Each writes to a new path under the output folder and never overwrites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.dataset import Dataset
from kickstand.operators import rebalancing, riders
from kickstand.periods import Period
from kickstand.session import run_concurrently
from kickstand.sources import files
from kickstand.sources.scratch import checkpoint_rows

DEMAND_LOOKBACK_DAYS = 7


def export_pseudonymized_tables(
    data: Dataset, output_folder: files.Location
) -> tuple[DataFrame, DataFrame]:
    """Write and return the rides and users with IDs replaced by hashes that remain valid join keys."""
    source_dfs = {"rides": data.rides(), "dim_user": data.users()}
    rides_df, users_df = run_concurrently(
        data.spark,
        lambda name: _save(riders.pseudonymized(source_dfs[name]), output_folder, name),
        source_dfs,
    )
    return rides_df, users_df


def export_winback_lists(
    data: Dataset, output_folder: files.Location, as_of: date, inactive_days: int = 14
) -> DataFrame:
    """Write and return lapsed returning riders, partitioned by market with the most valuable first."""
    audience_df = riders.winback_audience(
        data.rides(), data.users(), as_of, inactive_days
    )
    sorted_df = audience_df.sortWithinPartitions("market_id", F.col("priority"))
    return _save(sorted_df, output_folder, "winback_audience", "market_id")


def compute_zone_targets(data: Dataset, day: date) -> DataFrame:
    """Compute each zone's end-of-day scooter count and its target based on the past week's demand."""
    snapshots_df = data.snapshots(Period.day(day))
    rides_df = data.rides(Period.ending(day, DEMAND_LOOKBACK_DAYS))
    return checkpoint_rows(
        rebalancing.zone_targets(snapshots_df, rides_df, data.zones())
    )


def move_plan(data: Dataset, output_folder: files.Location, day: date) -> DataFrame:
    """Write the crews' end-of-day rebalancing moves and return a summary per zone."""
    targets_df = compute_zone_targets(data, day)
    return rebalancing.summarize_moves(
        targets_df, _save(rebalancing.moves(targets_df), output_folder, "move_plan")
    )


def _save(
    df: DataFrame, output_folder: files.Location, name: str, *partition_by: str
) -> DataFrame:
    path = files.join(output_folder, name)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
