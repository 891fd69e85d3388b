"""Daily job that detects anomalies, logs them, and writes a digest of the severe ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.dataset import Dataset
from kickstand.operators import aggregates, anomalies
from kickstand.operators.anomalies import ALL_TYPES, DEFAULT_SENSITIVITY, Sensitivity
from kickstand.periods import ALL_TIME, Period, day_before, utc_today
from kickstand.sources import files
from kickstand.sources.scratch import checkpoint_rows
from kickstand.sources.warehouse import Warehouse, collect_distinct_dates
from kickstand.tables import ANOMALY_LOG

log = logging.getLogger(__name__)

_DIGEST_FILE = "digest.md"
_DIGEST_HEADING = "# Severe anomalies"


def run(
    data: Dataset,
    warehouse: Warehouse,
    target_date: date | None = None,
    *,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    detected_at: datetime | None = None,
    digest: files.Location | None = None,
) -> DataFrame:
    """Detect and return the anomalies for ``target_date`` (default: yesterday).

    Anomalies are appended to the warehouse's log, and severe ones to ``digest`` (default: the
    warehouse's digest). Nothing is written if there are none. This job is not idempotent: rerunning
    a day appends duplicates. Use ``rescore`` to replace log entries instead.
    """
    day = target_date or day_before(utc_today())
    anomalies_df = checkpoint_rows(
        detect(data, Period.day(day), sensitivity=sensitivity)
    )
    logged_count = append_to_log(warehouse, anomalies_df, detected_at)
    if logged_count:
        append_to_digest(digest or get_digest_path(warehouse.root), anomalies_df)
    log.info("Found %d anomalies on %s", logged_count, day)
    return anomalies_df


def detect(
    data: Dataset,
    period: Period = ALL_TIME,
    types: Sequence[str] = ALL_TYPES,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Detect anomalies of the given types in ``period``, reading only that period and its lookback window."""
    if not types or not set(types) <= set(ALL_TYPES):
        raise ValueError(f"Choose anomaly types from {', '.join(ALL_TYPES)}")
    scan_period = period.with_history(sensitivity.lookback)
    markets_df = data.markets()
    dfs = []
    if drop_types := [
        anomaly_type for anomaly_type in anomalies.DROP_METRICS if anomaly_type in types
    ]:
        dfs.append(
            anomalies.detect_market_drops(
                data.market_summary(scan_period), markets_df, drop_types, sensitivity
            )
        )
    if anomalies.IDLE_FLEET in types:
        dfs.append(
            anomalies.idle_fleet(
                data.idle_hours(scan_period), markets_df, data.zones(), sensitivity
            )
        )
    if anomalies.MAINTENANCE_SPIKE in types:
        daily_repairs_df = aggregates.aggregate_daily_repairs(data.repairs(scan_period))
        dfs.append(
            anomalies.detect_maintenance_spikes(
                daily_repairs_df, markets_df, sensitivity
            )
        )
    return reduce(DataFrame.unionByName, dfs).filter(period.covers("anomaly_date"))


def append_to_log(
    warehouse: Warehouse, anomalies_df: DataFrame, detected_at: datetime | None = None
) -> int:
    """Append anomalies to the log with a ``detected_at`` timestamp (default: now) and return the row count."""
    row_count = anomalies_df.count()
    if row_count:
        warehouse.append(ANOMALY_LOG, _add_detected_at(anomalies_df, detected_at))
    return row_count


def rescore(
    data: Dataset,
    warehouse: Warehouse,
    period: Period,
    types: Sequence[str] = ALL_TYPES,
    *,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    detected_at: datetime | None = None,
) -> None:
    """Rerun detection for ``period`` after late data arrives and replace its log entries of the given types.

    Anomalies invalidated by the late data are removed. Entries for other dates and types are unchanged.
    """
    warehouse.create(ANOMALY_LOG)
    anomalies_df = checkpoint_rows(
        _add_detected_at(detect(data, period, types, sensitivity), detected_at)
    )
    in_scope = period.covers("anomaly_date") & F.col("anomaly_type").isin(*types)
    stale_df = warehouse.read(ANOMALY_LOG, period).filter(in_scope)
    affected_dates = collect_distinct_dates(
        stale_df.unionByName(anomalies_df), "anomaly_date"
    )
    warehouse.update(
        ANOMALY_LOG,
        affected_dates,
        lambda log_df: log_df.filter(~in_scope).unionByName(anomalies_df),
    )


def get_digest_path(parent_dir: files.Location) -> str:
    """Return the digest path under a warehouse or output directory."""
    return files.join(parent_dir, "anomaly_digest")


def append_to_digest(folder: files.Location, anomalies_df: DataFrame) -> None:
    """Add a line per severe anomaly to the Markdown digest in ``folder``, keeping all entries sorted by date.

    Lines are first appended to a sidecar Parquet table and the file is regenerated from it, so a
    failure loses no entries. The digest has at most a few lines per zone and day.
    """
    lines_df = checkpoint_rows(
        _add_detected_at(anomalies.format_digest_lines(anomalies_df), None)
    )
    spark = anomalies_df.sparkSession
    if not lines_df.isEmpty():
        lines_df.write.mode("append").parquet(files.join(folder, "lines"))
        all_lines_df = spark.read.schema(lines_df.schema).parquet(
            files.join(folder, "lines")
        )
        sorted_df = all_lines_df.orderBy(
            "anomaly_date", "detected_at", "market_id", "anomaly_type", "zone_id"
        )
        markdown_lines = chain(
            [_DIGEST_HEADING, ""],
            (row.digest_line for row in sorted_df.toLocalIterator()),
        )
        files.FileSystem(spark, folder).write_lines(
            files.join(folder, _DIGEST_FILE), markdown_lines
        )


def read_digest(spark: SparkSession, folder: files.Location) -> DataFrame:
    """Read all digest entries with their parsed values and 1-based ``digest_position``.

    Returns an empty DataFrame if the digest does not exist.
    """
    digest_paths = list(
        files.FileSystem(spark, folder).glob(files.join(folder, _DIGEST_FILE))
    )
    entries = F.filter(F.split("value", "\n"), lambda line: line.startswith("- "))
    lines_df = spark.read.text(digest_paths, wholetext=True).select(
        F.posexplode(entries).alias("place", "digest_line")
    )
    position = (F.col("place") + 1).cast("long").alias("digest_position")
    return anomalies.parse_digest_lines(lines_df.select("digest_line", position))


def _add_detected_at(
    anomalies_df: DataFrame, detected_at: datetime | None
) -> DataFrame:
    return anomalies_df.withColumn(
        "detected_at", F.lit(detected_at or datetime.now(timezone.utc))
    )
