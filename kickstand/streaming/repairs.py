"""Streaming job that creates, updates and retracts repair-spike alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kickstand.dataset import Dataset, WarehouseDataset
from kickstand.operators import aggregates, anomalies
from kickstand.operators.anomalies import DEFAULT_SENSITIVITY, Sensitivity
from kickstand.periods import Period
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming.plumbing import start_upserting
from kickstand.tables import REPAIR_ALERTS, REPAIR_COUNTS


def keep_alerts(
    repairs: DataFrame,
    warehouse: Warehouse,
    *,
    dimensions: Dataset | None = None,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for days whose repair count spikes above the baseline.

    A late-arriving repair changes its own day's count and the baseline of the following days. All
    affected dates are rescored from the stored daily counts, which can also retract an alert.
    Markets are read from the warehouse unless ``dimensions`` is provided.
    """
    dimensions = dimensions or WarehouseDataset(warehouse)
    warehouse.create(REPAIR_ALERTS)

    def recompute_alerts(dates: list[date]) -> None:
        affected_dates = {
            day + timedelta(days=offset)
            for day in dates
            for offset in range(sensitivity.lookback + 1)
        }
        history_period = Period(min(affected_dates), max(affected_dates)).with_history(
            sensitivity.lookback
        )
        spikes_df = anomalies.detect_maintenance_spikes(
            warehouse.read(REPAIR_COUNTS, history_period),
            dimensions.markets(),
            sensitivity,
        )
        alerts_df = spikes_df.withColumnsRenamed(
            {"anomaly_date": "alert_date", "metric_value": "repairs"}
        )
        warehouse.replace_days(REPAIR_ALERTS, alerts_df, affected_dates)

    return start_upserting(
        aggregates.aggregate_daily_repairs(repairs),
        warehouse,
        REPAIR_COUNTS,
        every,
        then=recompute_alerts,
    )
