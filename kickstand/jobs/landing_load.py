"""Validate and load deliveries that have landed as raw text lines."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand import tables
from kickstand.jobs import daily_load
from kickstand.session import broadcast_if_small, run_concurrently
from kickstand.sources import files, landing, scratch
from kickstand.sources.csv_files import MissingColumnsError
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import Feed

_COUNT_COLUMNS = {
    tables.RIDES: "rides_rows",
    tables.SNAPSHOTS: "status_rows",
    tables.REPAIRS: "maintenance_rows",
}


class IngestResult(NamedTuple):
    """A feed's persisted typed rows, and its quarantined lines with their rejection reasons."""

    accepted: DataFrame
    quarantined: DataFrame


def validate(lines_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Report the missing files and columns of every delivery, or raise on any if ``strict``.

    The error lists every missing file and column, and exposes the full report as its ``report`` attribute.
    """
    report_df = landing.validate_deliveries(
        scratch.checkpoint_rows(landing.inventory(lines_df))
    )
    if strict:
        _raise_on_invalid_deliveries(report_df)
    return report_df


def ingest(
    lines_df: DataFrame, feed: Feed, output_folder: files.Location
) -> IngestResult:
    """Parse a feed's files line by line into a new folder, quarantining invalid lines.

    A single pass writes the ``outcome=accepted`` and ``outcome=quarantined`` partitions, so every
    data line ends up in exactly one of them.
    """
    is_valid = F.col("reason").isNull()
    classified_df = landing.parse_records(
        lines_df, _build_file_inventory(lines_df, feed), feed
    ).withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "outcome": F.when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    path = files.join(output_folder, feed.name)
    classified_df.write.partitionBy("outcome").parquet(path)

    written_df = lines_df.sparkSession.read.schema(classified_df.schema).parquet(path)
    line_keys = ("delivery_id", "line_no")
    return IngestResult(
        written_df.filter(F.col("outcome") == "accepted").select(
            *line_keys, *feed.fact.columns
        ),
        written_df.filter(F.col("outcome") == "quarantined").select(
            *line_keys, "line_text", "reason"
        ),
    )


def parse_temporal_columns(
    lines_df: DataFrame, feed: Feed, *, strict: bool = False
) -> DataFrame:
    """Parse the timestamps and dates in a feed's lines; see ``landing.parse_temporal_values``."""
    return landing.parse_temporal_values(
        lines_df, _build_file_inventory(lines_df, feed), feed, strict=strict
    )


def stage_deliveries(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the staging tables with the deliveries that pass validation.

    Each delivery is loaded in full or not at all. Returns its ``outcome`` and staged row counts.
    """
    inventory_df = scratch.stored(landing.inventory(lines_df), "inventory")

    def parse_feed(feed: Feed) -> DataFrame:
        return scratch.stored(
            landing.parse_records(lines_df, inventory_df, feed).drop("line_text"),
            "parsed-lines",
        )

    parsed_dfs = run_concurrently(warehouse.spark, parse_feed, tables.FEEDS)
    outcomes_df = scratch.stored(
        _classify_deliveries(parsed_dfs, inventory_df), "outcomes"
    )
    valid_deliveries_df = broadcast_if_small(
        outcomes_df.filter(F.col("outcome") == "loaded")
    )
    valid_dfs = [
        df.join(valid_deliveries_df, "delivery_id", "left_semi") for df in parsed_dfs
    ]
    daily_load.clear_checkpoint(warehouse)
    daily_load.stage(warehouse, dict(zip(tables.FEEDS, valid_dfs)))

    report_df = outcomes_df
    for feed, column in _COUNT_COLUMNS.items():
        counts_df = (
            warehouse.read(feed.staging)
            .groupBy("delivery_id")
            .agg(F.count("*").alias(column))
        )
        report_df = report_df.join(counts_df, "delivery_id", "left")
    return report_df.fillna(0, list(_COUNT_COLUMNS.values()))


def _build_file_inventory(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's file inventory, materialized so Spark knows whether it is small enough to broadcast."""
    feed_lines_df = lines_df.filter(F.col("file_name") == feed.file_name)
    return scratch.stored(
        landing.inventory(feed_lines_df).drop("data_lines"), "inventory"
    )


def _classify_deliveries(
    parsed_dfs: list[DataFrame], inventory_df: DataFrame
) -> DataFrame:
    """Label each delivery with its highest-priority validation error, or 'loaded' if it has none."""
    validation_dfs = [
        landing.validate_deliveries(inventory_df).select("delivery_id", "verdict")
    ] + [
        df.select(
            "delivery_id",
            F.when(F.col("reason").isNotNull(), "bad_line").alias("verdict"),
        )
        for df in parsed_dfs
    ]
    error_exprs = [
        F.when(F.bool_or(F.col("verdict") == error_code), error_code)
        for error_code in ("missing_file", "missing_columns", "bad_line")
    ]
    return (
        reduce(DataFrame.unionByName, validation_dfs)
        .groupBy("delivery_id")
        .agg(F.coalesce(*error_exprs, F.lit("loaded")).alias("outcome"))
    )


def _raise_on_invalid_deliveries(report_df: DataFrame) -> None:
    # Safe to collect: at most one row per required file and column, regardless of the number of deliveries.
    failures = (
        report_df.filter(F.col("verdict") != "ok")
        .select(
            "delivery_id",
            "file_name",
            F.explode_outer(F.split("missing_columns", ",")).alias("column"),
        )
        .groupBy("file_name", "column")
        .agg(F.min("delivery_id").alias("first"), (F.count("*") - 1).alias("others"))
        .groupBy("file_name", "first", "others")
        .agg(F.array_join(F.sort_array(F.collect_list("column")), ",").alias("columns"))
        .collect()
    )
    if not failures:
        return
    details = "; ".join(
        f"delivery {first_id}{f' and {other_count} more' if other_count else ''}: {file_name} "
        + (f"lacks {columns}" if columns else "is missing")
        for file_name, first_id, other_count, columns in sorted(failures)
    )
    error_class = (
        MissingColumnsError
        if all(failure.columns for failure in failures)
        else FileNotFoundError
    )
    error = error_class(f"Required files are missing or incomplete: {details}")
    error.report = report_df
    raise error
