"""Streaming output matches the batch result after every micro-batch, including after failures and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from kickstand import tables
from kickstand.dataset import open_dataset
from kickstand.jobs import daily_load
from kickstand.operators import aggregates, anomalies, rebalancing
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming import facts, fleet, repairs
from kickstand.streaming.plumbing import MAX_STATE_PARTITIONS, arrivals
from kickstand.tables import REPAIRS, RIDES, SNAPSHOTS
from tests.builders import TODAY, day, repair, ride, snapshot
from tests.compare import assert_rows, values


class FlakyWarehouse(Warehouse):
    """A warehouse that can inject a single failure immediately after a successful write."""

    fail_after_write = False

    def _overwrite(self, *args):
        result = super()._overwrite(*args)
        if self.fail_after_write:
            self.fail_after_write = False
            raise OSError("made-up outage")
        return result


class StreamingHarness:
    """Writes rows to an input directory and runs a streaming job until all available data is processed."""

    def __init__(self, spark, base_dir, job, *feeds):
        self.warehouse = FlakyWarehouse(spark, base_dir / "warehouse")
        self._inbox = base_dir / "inbox"
        self._job = job
        self._feeds = feeds

    def deliver(self, feed, df):
        df.write.mode("append").parquet(str(self._inbox / feed.name))

    def delivered(self, feed):
        return self.warehouse.spark.read.parquet(str(self._inbox / feed.name))

    def start(self, max_files=None):
        streams = (
            arrivals(self.warehouse.spark, self._inbox, feed, max_files)
            for feed in self._feeds
        )
        return self._job(*streams, self.warehouse)

    def catch_up(self, max_files=None):
        self.start(max_files).awaitTermination()

    def halves_of(self, dataset):
        """Stream the dataset in two hash buckets, yielding each feed's cumulative input after each bucket.

        The second bucket fails once and is replayed.
        """
        for bucket in (0, 1):
            for feed in self._feeds:
                df = dataset.delivered(feed)
                self.deliver(
                    feed,
                    df.filter(F.pmod(F.hash("*"), F.lit(2)) == bucket).drop(
                        "delivered_on"
                    ),
                )
            if bucket:
                self.warehouse.fail_after_write = True
                with pytest.raises(StreamingQueryException, match="made-up outage"):
                    self.catch_up()
            self.catch_up()
            yield [self.delivered(feed) for feed in self._feeds]


@pytest.fixture
def harness(spark, tmp_path):
    return partial(StreamingHarness, spark, tmp_path)


@pytest.fixture
def data(spark, awkward_folder):
    return open_dataset(spark, awkward_folder)


def test_ride_aggregates(harness, data, frames):
    stream = harness(facts.keep_aggregates, RIDES)
    for (rides_df,) in stream.halves_of(data):
        summary_df = aggregates.market_summary(rides_df, frames.repairs())
        assert_rows(
            stream.warehouse.read(tables.ZONE_KPI), aggregates.zone_kpi(rides_df)
        )
        assert_rows(stream.warehouse.read(tables.MARKET_SUMMARY), summary_df)


def test_aggregates_combine_streamed_and_batch_loaded_snapshots(harness, frames):
    stream = harness(partial(facts.keep_aggregates, feed=SNAPSHOTS), SNAPSHOTS)
    daily_load.publish_facts(
        stream.warehouse, {SNAPSHOTS: frames.snapshots([snapshot()] * 3)}
    )
    stream.deliver(SNAPSHOTS, frames.snapshots([snapshot(status="ride")]))
    stream.catch_up()
    assert values(
        stream.warehouse.read(tables.IDLE_HOURS), "total_snapshots", "idle_hours_pct"
    ) == [(4, 0.75)]


def test_idle_hours(harness, data):
    stream = harness(fleet.keep_idle_hours, SNAPSHOTS)
    for (snapshots_df,) in stream.halves_of(data):
        assert_rows(
            stream.warehouse.read(tables.LIVE_IDLE_HOURS),
            aggregates.idle_hours(snapshots_df),
        )


def test_fleet_state(harness, data):
    stream = harness(fleet.keep_fleet_state, SNAPSHOTS)
    key, *value_cols = tables.FLEET_STATE.columns
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, value_cols))
    )
    for (snapshots_df,) in stream.halves_of(data):
        latest_df = (
            snapshots_df.withColumn("place", row_number)
            .filter("place = 1")
            .select(key, *value_cols)
        )
        assert_rows(stream.warehouse.read(tables.FLEET_STATE), latest_df)


def test_rebalancing_scores(harness, data):
    stream = harness(
        partial(fleet.keep_rebalancing_scores, dimensions=data), RIDES, SNAPSHOTS
    )
    for rides_df, snapshots_df in stream.halves_of(data):
        activity_df = rebalancing.zone_activity(
            aggregates.idle_hours(snapshots_df), aggregates.zone_kpi(rides_df)
        )
        scores_df = rebalancing.score_zones(activity_df, data.markets(), data.zones())
        assert_rows(
            stream.warehouse.read(tables.LIVE_SCORES),
            scores_df.select(tables.LIVE_SCORES.columns),
        )


def test_repair_alerts(harness, data):
    stream = harness(partial(repairs.keep_alerts, dimensions=data), REPAIRS)
    for (repairs_df,) in stream.halves_of(data):
        spikes_df = anomalies.detect_maintenance_spikes(
            aggregates.aggregate_daily_repairs(repairs_df), data.markets()
        )
        assert_rows(
            stream.warehouse.read(tables.REPAIR_ALERTS).drop("repairs"),
            spikes_df.select(
                "anomaly_date", "market_id", "baseline_value", "z_score", "severity"
            ),
        )


def test_late_arriving_repairs_retract_alert_dated_two_weeks_later(
    harness, data, frames
):
    stream = harness(partial(repairs.keep_alerts, dimensions=data), REPAIRS)
    stream.deliver(
        REPAIRS,
        frames.repairs(repair(event_date=day(n)) for n in [-2, -2, -2, -1] + [0] * 5),
    )
    stream.catch_up()
    assert values(stream.warehouse.read(tables.REPAIR_ALERTS)) == [
        (TODAY, 1, 5, 2.0, 3.0, "high")
    ]

    stream.deliver(REPAIRS, frames.repairs([repair(event_date=day(-14))] * 9))
    stream.catch_up()
    assert values(stream.warehouse.read(tables.REPAIR_ALERTS)) == []


def test_ingest_stores_each_record_exactly_once(harness, data):
    stream = harness(facts.ingest_rides, RIDES)
    for (rides_df,) in stream.halves_of(data):
        quarantined_df = stream.warehouse.read(tables.QUARANTINED_RIDES).drop("reason")
        assert_rows(
            stream.warehouse.read(RIDES.fact),
            rides_df.filter("fare_usd <> 0").distinct(),
        )
        assert_rows(
            quarantined_df, rides_df.filter("coalesce(fare_usd, 0) = 0").distinct()
        )


def test_ingest_drops_exact_duplicates_but_keeps_corrections(harness, frames):
    stream = harness(partial(facts.ingest_rides, aggregates=[tables.ZONE_KPI]), RIDES)
    original_rides = [ride(user_id=None), ride(fare_usd=None), ride(fare_usd=0.0)]
    stream.deliver(RIDES, frames.rides(original_rides).coalesce(1))
    stream.deliver(
        RIDES,
        frames.rides([*original_rides, ride(user_id=None, fare_usd=-0.5)]).coalesce(1),
    )
    stream.catch_up(max_files=1)

    assert values(facts.summarize_ingestion(stream.warehouse)) == [
        (TODAY, 1, 2, 2, 1.5)
    ]
    assert values(stream.warehouse.read(tables.ZONE_KPI), "ride_count") == [(2,)]
    assert_rows(
        stream.warehouse.read(tables.QUARANTINED_RIDES).select("reason"),
        [("null fare",), ("zero fare",)],
    )


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, harness, frames, configured
):
    configured("spark.sql.shuffle.partitions", "5000")
    stream = harness(partial(fleet.keep_idle_hours, every="1 second"), SNAPSHOTS)
    stream.deliver(SNAPSHOTS, frames.snapshots([snapshot()]))
    query = stream.start()
    try:
        query.processAllAvailable()
        stream.deliver(SNAPSHOTS, frames.snapshots([snapshot(status="ride")]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(stream.warehouse.read(tables.LIVE_IDLE_HOURS), "idle_hours_pct") == [
        (0.5,)
    ]
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        <= MAX_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
