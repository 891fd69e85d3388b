"""Anomaly and outage detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import Source, open_dataset
from kickstand.jobs import anomaly_detection
from kickstand.operators import anomalies
from kickstand.parameters import PINNED_PARAMETERS, Parameters
from kickstand.sources import scratch
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import ANOMALY_LOG


def zone_demand_scores(spark: SparkSession, folder: Source) -> DataFrame:
    """Score each zone's daily ride count against its trailing two-week baseline."""
    return anomalies.score_zone_demand(open_dataset(spark, folder).zone_kpi())


def revenue_drops(spark: SparkSession, folder: Source) -> DataFrame:
    """Find all dates on which a market's revenue fell far below its baseline."""
    return _detect_historical_anomalies(spark, folder, anomalies.REVENUE_DROP)


def revenue_drop_causes(spark: SparkSession, folder: Source) -> DataFrame:
    """Attribute each revenue drop to the contributing zones, with each zone's share of the drop."""
    data = open_dataset(spark, folder)
    return anomalies.revenue_drop_causes(data.zone_kpi(), data.markets())


def ride_volume_drops(spark: SparkSession, folder: Source) -> DataFrame:
    """Find all dates on which a market's ride count fell far below its baseline."""
    return _detect_historical_anomalies(spark, folder, anomalies.RIDE_VOLUME_DROP)


def idle_fleet_rises(spark: SparkSession, folder: Source) -> DataFrame:
    """Find all dates on which a zone's idle percentage rose far above its baseline."""
    return _detect_historical_anomalies(spark, folder, anomalies.IDLE_FLEET)


def maintenance_spikes(spark: SparkSession, folder: Source) -> DataFrame:
    """Find all dates on which a market's repair count rose far above its baseline."""
    return _detect_historical_anomalies(spark, folder, anomalies.MAINTENANCE_SPIKE)


def all_anomalies(spark: SparkSession, folder: Source) -> DataFrame:
    """Detect all four anomaly types over the full history."""
    return _detect_historical_anomalies(spark, folder, *anomalies.ALL_TYPES)


def daily_anomalies(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Run the daily anomaly job for the target date and return the logged anomalies."""
    warehouse = Warehouse.scratch(spark)
    anomaly_detection.run(open_dataset(spark, folder), warehouse, params.target_date)
    return warehouse.read_days(ANOMALY_LOG, [params.target_date]).drop("detected_at")


def market_anomaly_digest(spark: SparkSession, folder: Source) -> DataFrame:
    """Write a digest of severe market-level anomalies over the full history and read it back."""
    digest_path = scratch.new_scratch_path(spark, "digest")
    market_anomalies = _detect_historical_anomalies(
        spark, folder, *anomalies.DROP_METRICS, anomalies.MAINTENANCE_SPIKE
    )
    anomaly_detection.append_to_digest(digest_path, market_anomalies)
    return anomaly_detection.read_digest(spark, digest_path).drop("digest_position")


def market_outages(spark: SparkSession, folder: Source) -> DataFrame:
    """Find date ranges in which a market had fleet snapshots but no rides."""
    data = open_dataset(spark, folder)
    return anomalies.market_outages(
        data.idle_hours(), data.market_summary(), data.markets()
    )


def _detect_historical_anomalies(
    spark: SparkSession, folder: Source, *anomaly_types: str
) -> DataFrame:
    return anomaly_detection.detect(open_dataset(spark, folder), types=anomaly_types)
