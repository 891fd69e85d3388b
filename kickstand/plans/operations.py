"""Fleet operations queries: scooter distribution, movement and reliability."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kickstand.dataset import Source, open_dataset
from kickstand.jobs import exports
from kickstand.operators import fleet, rebalancing, repairs, spatial, zones
from kickstand.parameters import PINNED_PARAMETERS, Parameters
from kickstand.periods import Period
from kickstand.sources import scratch
from kickstand.tables import REPAIRS

BACKLOG_LOOKBACK = timedelta(weeks=12)


def rebalancing_score(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute each zone's daily rebalancing score, which measures idle supply combined with low demand."""
    data = open_dataset(spark, folder)
    activity = rebalancing.zone_activity(data.idle_hours(), data.zone_kpi())
    return rebalancing.score_zones(activity, data.markets(), data.zones())


def overdue_rebalancing(spark: SparkSession, folder: Source) -> DataFrame:
    """Find zones that stayed at urgent priority for over a day, or at medium priority for over three days."""
    return rebalancing.find_overdue_actions(rebalancing_score(spark, folder))


def move_plan(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Export the shortest moves that match supply to demand and return a summary by zone."""
    data = open_dataset(spark, folder)
    output_folder = scratch.new_scratch_path(spark, "export")
    return exports.move_plan(data, output_folder, params.target_date)


def fleet_drift(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Simulate how rides would redistribute today's fleet without rebalancing."""
    data = open_dataset(spark, folder)
    return rebalancing.simulate_fleet_drift(
        data.snapshots(Period.day(params.today)), data.rides()
    )


def zone_flows(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute ride counts and net flows between origin and destination zones."""
    return zones.compute_net_flows(open_dataset(spark, folder).rides())


def ride_duration_percentiles(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate median and tail ride durations per start zone, which averages do not capture."""
    return zones.estimate_duration_percentiles(open_dataset(spark, folder).rides())


def crew_relocations(spark: SparkSession, folder: Source) -> DataFrame:
    """Infer crew relocations from the end and start locations of consecutive rides."""
    return fleet.infer_relocations(open_dataset(spark, folder).rides())


def whole_fleet_utilization(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute daily rides and revenue per deployed scooter, including scooters with no rides."""
    data = open_dataset(spark, folder)
    return fleet.whole_fleet_utilization(data.snapshots(), data.rides())


def idle_fleet_diagnosis(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare idle percentage, supply and demand week over week, by market and zone type."""
    data = open_dataset(spark, folder)
    return fleet.diagnose_idle_fleet(
        data.snapshots(), data.rides(), data.markets(), data.zones()
    )


def idle_spells(spark: SparkSession, folder: Source) -> DataFrame:
    """Find periods of at least one day in which a scooter was available but unused."""
    return fleet.find_idle_periods(open_dataset(spark, folder).snapshots())


def idle_hotspots(spark: SparkSession, folder: Source) -> DataFrame:
    """Find contiguous spatial clusters of idle scooters, regardless of zone boundaries."""
    data = open_dataset(spark, folder)
    return spatial.idle_hotspots(data.snapshots(), data.markets())


def nearby_supply(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare each zone's demand with the scooters available within walking distance of its centre."""
    data = open_dataset(spark, folder)
    return spatial.compute_nearby_supply(data.snapshots(), data.rides(), data.zones())


def battery_at_ride_start(spark: SparkSession, folder: Source) -> DataFrame:
    """Enrich each ride with its scooter's last reported battery level before the ride started."""
    data = open_dataset(spark, folder)
    return fleet.with_battery_at_start(data.rides(), data.snapshots())


def rides_during_repair(spark: SparkSession, folder: Source) -> DataFrame:
    """Find rides that started while the scooter was recorded as under repair."""
    data = open_dataset(spark, folder)
    return repairs.rides_during_repair(data.rides(), data.arrivals(REPAIRS))


def maintenance_backlog(
    spark: SparkSession, folder: Source, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Compute each market's daily repair backlog and scooter downtime hours over the last 12 weeks."""
    data = open_dataset(spark, folder)
    period = Period.ending(params.today, BACKLOG_LOOKBACK.days)
    return repairs.backlog(data.arrivals(REPAIRS), data.markets(), period)


def model_reliability(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare scooter models by repairs per unit of distance and time between repairs."""
    data = open_dataset(spark, folder)
    return repairs.model_reliability(data.scooters(), data.rides(), data.repairs())
