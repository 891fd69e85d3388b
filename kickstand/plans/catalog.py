"""Query catalog: run a parameterized query by name and optionally export the result."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import open_dataset
from kickstand.parameters import (
    PINNED_PARAMETERS,
    ParameterError,
    Parameters,
    split_assignment,
)
from kickstand.periods import Period, utc_today
from kickstand.plans import (
    audience,
    business,
    data_quality,
    finance,
    forecasts,
    monitoring,
    operations,
    reporting,
)
from kickstand.sources import csv_files, files, scratch

QUERIES: dict[str, Callable[..., DataFrame]] = {
    "q01_daily_active_users": business.daily_active_users,
    "q02_zone_ride_duration": business.zone_ride_duration,
    "q03_revenue_per_scooter": business.revenue_per_scooter,
    "q04_churn_proxy": business.churn_proxy,
    "q05_peak_hours": business.peak_hours,
    "q06_maintenance_downtime": business.maintenance_downtime,
    "q07_cross_market_benchmark": business.cross_market_benchmark,
    "q08_top_zones_by_revenue": business.top_zones_by_revenue,
    "q09_utilization_by_market": business.utilization_by_market,
    "q10_rebalancing_priority": business.rebalancing_priority,
    "q11_wow_revenue_change": business.weekly_revenue_change,
    "q12_user_segments": business.user_segments,
    "q13_idle_fleet_by_zone": business.idle_fleet_by_zone,
    "q14_revenue_decomposition": business.revenue_decomposition,
    "q15_high_downtime_scooters": business.high_downtime_scooters,
    "q16_market_kpi": business.market_kpi,
    "report_market_summary": reporting.weekly_market_summary,
    "report_zone_heatmap": reporting.zone_heatmap,
    "report_rebalancing": reporting.crew_list,
    "quality_gate": data_quality.quality_findings,
    "dq_duplicate_rides": data_quality.duplicate_rides,
    "dq_empty_tables": data_quality.empty_tables,
    "dq_invalid_fares": data_quality.invalid_fares,
    "dq_orphan_keys": data_quality.orphan_keys,
    "dq_delivery_lateness": data_quality.delivery_lateness,
    "anomaly_all": monitoring.all_anomalies,
    "anomaly_idle_fleet": monitoring.idle_fleet_rises,
    "anomaly_maintenance_spike": monitoring.maintenance_spikes,
    "anomaly_revenue_drop": monitoring.revenue_drops,
    "anomaly_ride_volume_drop": monitoring.ride_volume_drops,
    "baseline_zscore": monitoring.zone_demand_scores,
    "market_outages": monitoring.market_outages,
    "revenue_drop_causes": monitoring.revenue_drop_causes,
    "fare_audit": finance.fare_audit,
    "peak_hours_local": finance.local_peak_hours,
    "revenue_mix_decomposition": finance.revenue_mix,
    "ride_pricing": finance.ride_pricing,
    "weekly_kpi_rollup": finance.weekly_rollup,
    "approx_active_riders": audience.estimated_active_riders,
    "rider_cohort_retention": audience.cohort_retention,
    "rolling_active_riders": audience.rolling_active_riders,
    "winback_audience": audience.winback_audience,
    "approx_ride_percentiles": operations.ride_duration_percentiles,
    "battery_at_ride_start": operations.battery_at_ride_start,
    "crew_relocations": operations.crew_relocations,
    "fleet_drift_forecast": operations.fleet_drift,
    "idle_fleet_diagnosis": operations.idle_fleet_diagnosis,
    "idle_hotspots": operations.idle_hotspots,
    "maintenance_backlog": operations.maintenance_backlog,
    "model_reliability": operations.model_reliability,
    "nearby_scooter_supply": operations.nearby_supply,
    "rebalancing_move_plan": operations.move_plan,
    "rebalancing_overdue": operations.overdue_rebalancing,
    "rebalancing_score": operations.rebalancing_score,
    "rides_during_repair": operations.rides_during_repair,
    "scooter_idle_spells": operations.idle_spells,
    "whole_fleet_utilization": operations.whole_fleet_utilization,
    "zone_flow_matrix": operations.zone_flows,
    "offpeak_price_response": forecasts.offpeak_price_response,
    "rebalancing_payback": forecasts.rebalancing_payback,
    "repair_risk_model": forecasts.scooter_repair_risk,
    "rider_churn_model": forecasts.rider_churn,
    "zone_demand_forecast": forecasts.zone_demand,
}


class UnknownQueryError(LookupError):
    """Raised when no catalog query matches the requested name or prefix."""


def resolve_query_name(name: str, query_names: Iterable[str] = QUERIES) -> str:
    """Return the exact match for ``name``, falling back to the alphabetically first prefix match."""
    matches = [
        candidate for candidate in query_names if name and candidate.startswith(name)
    ]
    if not matches:
        raise UnknownQueryError(f"No query is named {name!r} or starts with it")
    return min(matches)


def run(
    spark: SparkSession,
    folder: str,
    name: str,
    assignments: Sequence[str] = (),
    output: files.Location | None = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Run a catalog query, applying ``key=value`` overrides to the default parameters for ``today``.

    Full-history queries accept ``date_from`` and ``date_to``, which have no defaults. These filter the
    input, so the query cannot see any data outside that range.

    If ``output`` is set, write the result there as CSV, preserving row order, and return the rows
    read back from it. The directory must not already exist.
    """
    name = resolve_query_name(name)
    query = QUERIES[name]
    params = Parameters.from_assignments(today or utc_today(), assignments)
    if "params" in inspect.signature(query).parameters:
        result = query(spark, folder, params)
    else:
        overrides = {
            key: getattr(params, key) for key, _ in map(split_assignment, assignments)
        }
        period = Period(
            overrides.pop("date_from", None), overrides.pop("date_to", None)
        )
        if overrides:
            raise ParameterError(
                f"{name} takes no parameters but date_from and date_to"
            )
        result = query(spark, open_dataset(spark, folder).within(period))
    return result if output is None else csv_files.export(result, output)


def exported_top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top 100 zones by year-to-date revenue via the catalog and read the export back."""
    assignments = [
        f"date_from={PINNED_PARAMETERS.today.replace(month=1, day=1)}",
        "limit=100",
    ]
    output = scratch.new_scratch_path(spark, "export")
    return run(spark, folder, "q08", assignments, output, today=PINNED_PARAMETERS.today)
