"""Daily full refresh: load CSV files into dimensions, staging, facts and aggregates, then run quality checks.

Each stage reads only the previous stage's persisted output and fully overwrites its own, so it can
run as a standalone task in any scheduler and be retried after a failure. No cleaning or
deduplication is applied.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kickstand import tables
from kickstand.dataset import WarehouseDataset
from kickstand.functions.exact import total
from kickstand.jobs import quality_gate, setup
from kickstand.operators.aggregates import AGGREGATE_SPECS
from kickstand.parameters import ParameterError
from kickstand.session import run_concurrently
from kickstand.sources import csv_files, files
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import Feed, Table

log = logging.getLogger(__name__)

STAGES = ("validate", "dimensions", "staging", "facts", "aggregates", "checks")

# The checkpoint that records the most recent load and its completed stages.
_CHECKPOINT_NAME = "daily-load"

# For each loaded table, an expression whose sum the data provider can compute independently.
_CONTROL_TOTAL_EXPRS = {
    tables.ZONES: "center_lat",
    tables.SCOOTERS: "battery_capacity",
    tables.USERS: "length(segment)",
    tables.RIDES.fact: "fare_usd",
    tables.SNAPSHOTS.fact: "lat",
    tables.REPAIRS.fact: "downtime_hours",
    tables.ZONE_KPI: "unique_users",
    tables.IDLE_HOURS: "idle_snapshots",
    tables.MARKET_SUMMARY: "maintenance_events",
}


def run(
    spark: SparkSession,
    raw_folder: files.Location,
    warehouse_folder: files.Location,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load a folder of CSV files into a warehouse and return the quality check results; see ``load``.

    Nothing is written if a fact file or a required column is missing. A run is resumed only if the names,
    sizes and modification times of the files are unchanged.
    """
    records = read_feeds(spark, raw_folder)
    dimensions = read_dimensions(spark, raw_folder)
    fs = files.FileSystem(spark, raw_folder)
    input_fingerprint = run_id and [
        fs.describe(files.join(raw_folder, pattern)) for pattern in ("*.csv", "*.csv/*")
    ]
    return _run_load(
        Warehouse(spark, warehouse_folder),
        records,
        dimensions,
        strict,
        run_id,
        input_fingerprint,
    )


def load(
    warehouse: Warehouse,
    records: Mapping[Feed, DataFrame],
    dimensions: Mapping[Table, DataFrame] | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the stages in order on typed DataFrames, stopping at the first failure.

    A retry with the same ``run_id`` and input resumes at the failed stage, unless another load ran in
    between. Different input restarts the load. A feed missing from ``records`` is published from its
    existing staging table. Quality checks run after publishing, so a ``strict`` run that fails them has
    already overwritten the tables.
    """

    def compute_checksum(df: DataFrame) -> Row:
        return df.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")),
        ).first()

    inputs = {
        source.name: df for source, df in {**records, **(dimensions or {})}.items()
    }
    checksums = run_id and sorted(
        zip(
            inputs, run_concurrently(warehouse.spark, compute_checksum, inputs.values())
        )
    )
    return _run_load(warehouse, records, dimensions or {}, strict, run_id, checksums)


def run_stage(
    name: str,
    warehouse: Warehouse,
    raw_folder: files.Location | None = None,
    *,
    strict: bool = False,
) -> DataFrame | None:
    """Run one of the ``STAGES``. ``staging`` returns row counts and ``checks`` returns the check results."""
    if name in STAGES[:3] and raw_folder is None:
        raise ParameterError(f"The stage {name} needs the folder of delivered files")
    if name == "validate":
        return validate(warehouse.spark, raw_folder)
    if name == "checks":
        return quality_gate.run(WarehouseDataset(warehouse), strict=strict)
    stage_fn = {
        "dimensions": lambda: reload_dimensions(warehouse, raw_folder),
        "staging": lambda: stage(warehouse, read_feeds(warehouse.spark, raw_folder)),
        "facts": lambda: publish_facts(warehouse),
        "aggregates": lambda: rebuild_aggregates(warehouse),
    }[name]
    clear_checkpoint(warehouse)
    return stage_fn()


def clear_checkpoint(warehouse: Warehouse) -> None:
    """Clear the checkpoint so the previous load cannot be resumed after its tables are modified."""
    warehouse.note(_CHECKPOINT_NAME).write({})


def validate(spark: SparkSession, raw_folder: files.Location) -> None:
    """Raise if a fact file or one of its columns is missing."""
    for feed in tables.FEEDS:
        csv_files.header(
            spark, files.join(raw_folder, feed.file_name), feed.fact.fields
        )


def read_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a fact file as a typed DataFrame, including ``delivered_on`` if the file has that column."""
    return csv_files.read_typed(
        spark, path, feed.fact.fields, if_present=[tables.DELIVERED_ON]
    )


def read_feeds(
    spark: SparkSession, raw_folder: files.Location
) -> dict[Feed, DataFrame]:
    """Read the three fact files as typed DataFrames. Raises if a file or one of its columns is missing."""

    def read(feed: Feed) -> DataFrame:
        return read_feed(spark, files.join(raw_folder, feed.file_name), feed)

    return dict(zip(tables.FEEDS, run_concurrently(spark, read, tables.FEEDS)))


def read_dimensions(
    spark: SparkSession, raw_folder: files.Location
) -> dict[Table, DataFrame]:
    """Read the dimension files as typed DataFrames, skipping any that are missing."""
    dimensions = {}
    for table in tables.DELIVERED_DIMENSIONS:
        path = files.join(raw_folder, f"{table.name}.csv")
        try:
            dimensions[table] = csv_files.read_typed(spark, path, table.fields)
        except FileNotFoundError:
            log.warning("%s was not delivered; keeping the stored %s", path, table.name)
    return dimensions


def reload_dimensions(warehouse: Warehouse, raw_folder: files.Location) -> None:
    """Overwrite each dimension that has a file in the folder, leaving the others unchanged."""
    warehouse.replace_each(read_dimensions(warehouse.spark, raw_folder))


def stage(warehouse: Warehouse, records: Mapping[Feed, DataFrame]) -> DataFrame:
    """Overwrite the staging tables of the given feeds and return the row counts of all three.

    The input may include the optional ``delivery_id`` and ``delivered_on`` metadata columns.
    """
    warehouse.replace_each(
        {
            feed.staging: _add_missing_delivery_columns(df)
            for feed, df in records.items()
        }
    )
    return setup.count_table_rows(warehouse, [feed.staging for feed in tables.FEEDS])


def publish_facts(
    warehouse: Warehouse, staged_dfs: Mapping[Feed, DataFrame] | None = None
) -> None:
    """Overwrite the fact and arrival tables from the staging tables, or from ``staged_dfs`` if given.

    Month partitions absent from the staged data are dropped.
    """
    if staged_dfs is None:
        staged_dfs = {
            feed: warehouse.read_with_hidden(feed.staging) for feed in tables.FEEDS
        }
    warehouse.replace_each(
        {
            table: _add_missing_delivery_columns(df)
            for feed, df in staged_dfs.items()
            for table in (feed.fact, feed.arrivals)
        }
    )


def rebuild_aggregates(
    warehouse: Warehouse, aggregates: Iterable[Table] = tuple(AGGREGATE_SPECS)
) -> None:
    """Rebuild the given daily aggregates (all by default) from the stored facts."""
    warehouse.replace_each(
        {table: AGGREGATE_SPECS[table].build(warehouse.read) for table in aggregates}
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each loaded table's row count and control total for reconciliation with its source."""
    total_dfs = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(F.expr(expr).cast("double"), places=6).alias("control_total"),
        )
        for table, expr in _CONTROL_TOTAL_EXPRS.items()
    )
    return reduce(DataFrame.unionByName, total_dfs)


def _run_load(
    warehouse: Warehouse,
    records: Mapping[Feed, DataFrame],
    dimensions: Mapping[Table, DataFrame],
    strict: bool,
    run_id: str | None,
    input_fingerprint: object,
) -> DataFrame:
    stages = {
        "dimensions": lambda: warehouse.replace_each(dimensions),
        "staging": lambda: stage(warehouse, records),
        "facts": lambda: publish_facts(warehouse),
        "aggregates": lambda: rebuild_aggregates(warehouse),
    }
    checkpoint = warehouse.note(_CHECKPOINT_NAME)
    run_key = f"{run_id} {hashlib.sha256(repr(input_fingerprint).encode()).hexdigest()}"
    completed_stages = checkpoint.read().get(run_key, []) if run_id else []
    checkpoint.write({run_key: completed_stages})
    for name, stage_fn in stages.items():
        if name in completed_stages:
            log.info("Stage %s of run %s had already finished", name, run_id)
            continue
        stage_fn()
        completed_stages.append(name)
        checkpoint.write({run_key: completed_stages})
        log.info("Stage %s finished", name)
    return quality_gate.run(WarehouseDataset(warehouse), strict=strict)


def _add_missing_delivery_columns(df: DataFrame) -> DataFrame:
    """Add ``delivery_id`` and ``delivered_on`` as null columns if they are missing."""
    return df.withColumns(
        dict.fromkeys({"delivery_id", "delivered_on"} - set(df.columns), F.lit(None))
    )
