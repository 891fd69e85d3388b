"""Upsert corrected rides, and the riders seen in rides, into warehouse tables."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.literals import is_in
from kickstand.operators import riders, versions
from kickstand.session import broadcast_if_small
from kickstand.sources import scratch
from kickstand.sources.warehouse import Warehouse, collect_distinct_dates
from kickstand.tables import CURRENT_RIDES, USERS


class RideChanges(NamedTuple):
    """A merge's change set: stored versions to delete (``outdated``) and rows to insert (``fresh``)."""

    outdated: DataFrame
    fresh: DataFrame


def merge_rides(warehouse: Warehouse, incoming_df: DataFrame) -> list[date]:
    """Upsert rides into ``current_rides``, keeping the latest version of each ``ride_id``.

    Only date partitions containing a replaced version are rewritten, and their dates are returned; others
    are appended to. The result does not depend on how rides are batched or on the order of merges.
    Rerunning a merge completes it if it was interrupted and is otherwise a no-op.
    """
    return apply_ride_changes(warehouse, ride_changes(warehouse, incoming_df))


def ride_changes(warehouse: Warehouse, incoming_df: DataFrame) -> RideChanges:
    """Compute the change set for ``merge_rides``. The full table scan reads only IDs and does not shuffle them."""
    warehouse.create(CURRENT_RIDES)
    source_df = incoming_df.select(CURRENT_RIDES.columns)
    target_df = warehouse.read(CURRENT_RIDES)
    if target_df.isEmpty():
        return RideChanges(
            target_df.limit(0), versions.get_latest_records(source_df, "ride_id")
        )

    source_ids_df = broadcast_if_small(source_df.select("ride_id").distinct())
    days = collect_distinct_dates(
        target_df.join(source_ids_df, "ride_id", "left_semi"), "ride_date"
    )
    matched_df = warehouse.read_days(CURRENT_RIDES, days).join(
        source_ids_df, "ride_id", "left_semi"
    )
    changes_df = scratch.stored(_resolve_upserts(matched_df, source_df), "ride-changes")
    outdated_df = changes_df.select("ride_id", F.explode("stored").alias("version"))
    return RideChanges(
        outdated_df.select("ride_id", "version.*"),
        changes_df.select("ride_id", "winner.*"),
    )


def apply_ride_changes(warehouse: Warehouse, changes: RideChanges) -> list[date]:
    """Apply a change set from ``ride_changes`` and return the dates of the rewritten partitions."""
    days = collect_distinct_dates(changes.outdated, "ride_date")
    needs_rewrite = is_in("ride_date", days)
    outdated_ids_df = broadcast_if_small(changes.outdated.select("ride_id"))

    def upsert(target_df: DataFrame) -> DataFrame:
        return target_df.join(outdated_ids_df, "ride_id", "left_anti").unionByName(
            changes.fresh.filter(needs_rewrite)
        )

    # Append first, so a failure between these writes duplicates a ride that changed date instead of losing it.
    warehouse.append(CURRENT_RIDES, changes.fresh.filter(~needs_rewrite))
    warehouse.update(CURRENT_RIDES, days, upsert)
    return days


def merge_riders(warehouse: Warehouse, rides: DataFrame) -> DataFrame:
    """Upsert the riders seen in ``rides`` into the user dimension and return it with each row's ``merge_action``."""
    warehouse.create(USERS)
    merged_df = scratch.stored(
        riders.upsert_user_dimension(warehouse.read(USERS), rides), "merged-riders"
    )
    warehouse.replace(USERS, merged_df)
    return merged_df


def _resolve_upserts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each source ride's latest version as ``winner``, unless it is already the only stored version.

    ``stored`` lists the stored versions: none, one, or two if a merge failed while moving the ride to another date.
    """
    version = F.struct(
        *versions.get_precedence_columns(
            CURRENT_RIDES.columns, "ride_id", "delivered_on"
        )
    )
    versions_df = target_df.withColumn("is_stored", F.lit(True)).unionByName(
        source_df.withColumn("is_stored", F.lit(False))
    )
    return (
        versions.group_by_id(versions_df, "ride_id")
        .agg(
            F.max(version).alias("winner"),
            F.collect_list(F.when(F.col("is_stored"), version)).alias("stored"),
        )
        .filter(F.col("stored") != F.array("winner"))
        .select("ride_id", "winner", "stored")
    )
