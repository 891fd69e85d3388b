"""Restate published daily figures for late-arriving and corrected rides, and break down the change by cause."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.exact import as_decimal, total
from kickstand.functions.literals import is_in
from kickstand.jobs import merges
from kickstand.sources import csv_files, files
from kickstand.sources.scratch import checkpoint_rows
from kickstand.sources.warehouse import Warehouse, collect_distinct_dates
from kickstand.tables import CURRENT_RIDES, PUBLISHED_REVENUE

_MARKET_DAY_KEYS = ["ride_date", "market_id"]
_CAUSE_COLUMNS = ["late_usd", "corrected_usd", "moved_usd"]


def run(
    spark: SparkSession,
    warehouse_folder: files.Location,
    incoming_df: DataFrame,
    output_folder: files.Location,
) -> DataFrame:
    """Upsert rides into ``current_rides``, restate ``published_revenue``, and write and return a report.

    The report shows previously reported and restated rides and revenue per market and day. The revenue
    delta is split into ``late_usd`` for previously unreported rides, ``corrected_usd`` for fare changes
    within the same date and market, and ``moved_usd`` for rides whose date or market changed. Each run
    writes the report as CSV to a new timestamped subfolder. Reapplying the same rides changes no table.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.create(PUBLISHED_REVENUE)
    changes = merges.ride_changes(warehouse, incoming_df)
    deltas_df = checkpoint_rows(_compute_deltas(changes))
    days = collect_distinct_dates(deltas_df, "ride_date")

    # Rides are merged last, so until then current_rides reflects the reported figures, even on a retry.
    reported_df = warehouse.read_days(CURRENT_RIDES, days).select(
        *_MARKET_DAY_KEYS, F.lit(1), "fare_usd"
    )
    reported_df = reported_df.union(
        warehouse.read(PUBLISHED_REVENUE).filter(~is_in("ride_date", days))
    )
    breakdown_df = _build_restatement_report(
        reported_df.toDF(*_MARKET_DAY_KEYS, "reported_rides", "reported_usd"), deltas_df
    )
    name = f"restatement_{datetime.now(timezone.utc):%Y-%m-%dT%H%M%S.%f}"
    written_df = csv_files.export(breakdown_df, files.join(output_folder, name))

    restated_df = written_df.filter(F.col("restated_rides") > 0).select(
        *_MARKET_DAY_KEYS, "restated_rides", "restated_usd"
    )
    warehouse.replace_days(
        PUBLISHED_REVENUE, restated_df.toDF(*PUBLISHED_REVENUE.columns), days
    )
    merges.apply_ride_changes(warehouse, changes)
    return written_df


def _compute_deltas(changes: merges.RideChanges) -> DataFrame:
    """Compute the ride count delta (``gained_rides``) and the revenue delta by cause, per market and day."""
    old_df, new_df = (
        df.select(
            "ride_id",
            F.struct(*_MARKET_DAY_KEYS, "fare_usd", F.lit(sign).alias("sign")).alias(
                name
            ),
        )
        for df, name, sign in ((changes.outdated, "old", -1), (changes.fresh, "new", 1))
    )
    keys_match = (F.col("old.ride_date") == F.col("new.ride_date")) & (
        F.col("old.market_id") == F.col("new.market_id")
    )
    cause = (
        F.when(F.col("old").isNull(), "late_usd")
        .when(keys_match, "corrected_usd")
        .otherwise("moved_usd")
    )
    old_versions_df = old_df.groupBy("ride_id").agg(F.collect_list("old").alias("olds"))
    signed_fare = F.col("sign") * F.col("fare_usd")
    return (
        new_df.join(old_versions_df, "ride_id", "left")
        .withColumn("old", F.array_min("olds"))
        .select(
            cause.alias("cause"),
            F.inline(F.array_append(F.coalesce("olds", F.array()), F.col("new"))),
        )
        .groupBy(_MARKET_DAY_KEYS)
        .agg(
            F.sum("sign").alias("gained_rides"),
            *(
                total(F.when(F.col("cause") == name, signed_fare)).alias(name)
                for name in _CAUSE_COLUMNS
            ),
        )
    )


def _build_restatement_report(
    reported_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    combined_df = reported_df.unionByName(deltas_df, allowMissingColumns=True).fillna(0)
    return (
        combined_df.groupBy(_MARKET_DAY_KEYS)
        .agg(
            F.sum("reported_rides").alias("reported_rides"),
            F.sum(F.col("reported_rides") + F.col("gained_rides")).alias(
                "restated_rides"
            ),
            total("reported_usd").alias("reported_usd"),
            sum(as_decimal(total(name)) for name in ["reported_usd", *_CAUSE_COLUMNS])
            .cast("double")
            .alias("restated_usd"),
            *(total(name).alias(name) for name in _CAUSE_COLUMNS),
        )
        .orderBy(_MARKET_DAY_KEYS)
    )
