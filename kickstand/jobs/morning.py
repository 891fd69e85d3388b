"""Single entry point for all morning jobs, for a scheduler that makes one call a day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import WarehouseDataset
from kickstand.jobs import (
    anomaly_detection,
    incremental_load,
    quality_gate,
    weekly_report,
)
from kickstand.periods import day_before, start_of_week
from kickstand.sources import files
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import ANOMALY_LOG, Feed


def run(
    spark: SparkSession,
    run_date: date,
    deliveries: Mapping[Feed, DataFrame],
    warehouse_folder: files.Location,
    output_folder: files.Location,
) -> DataFrame:
    """Load the overnight deliveries, detect yesterday's anomalies and, on Mondays, write the weekly report.

    Returns the quality check results; failed checks do not stop the run. The digest and the report are
    written to the output folder. Rerunning a date skips completed deliveries and anomaly detection.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    data = WarehouseDataset(warehouse)
    yesterday = day_before(run_date)
    for feed, df in deliveries.items():
        incremental_load.load_delivery(warehouse, feed, df, f"morning-{run_date}")
    check_results_df = quality_gate.run(data)
    digest_path = anomaly_detection.get_digest_path(output_folder)
    detect_anomalies = partial(
        anomaly_detection.run, data, warehouse, yesterday, digest=digest_path
    )
    warehouse.once(ANOMALY_LOG, f"morning-{run_date}", detect_anomalies)
    if run_date == start_of_week(run_date):
        weekly_report.run(data, output_folder, run_date)
    return check_results_df
