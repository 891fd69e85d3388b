"""Tests for anomaly baselines, thresholds, the anomaly log and the digest."""

from pathlib import Path

import pytest

from kickstand.dataset import open_dataset
from kickstand.jobs import anomaly_detection
from kickstand.operators import aggregates, anomalies
from kickstand.periods import ALL_TIME, Period
from kickstand.tables import ANOMALY_LOG, REPAIR_COUNTS
from tests.builders import TODAY, at, day, market, repair, ride, snapshot, write_extract
from tests.compare import assert_rows, column, values

# A 14-day baseline with a mean of 10 and a standard deviation of 2.
BASELINE = {-days_ago: 8 if days_ago % 2 else 12 for days_ago in range(1, 15)}


def make_dataset(spark, folder, ride_counts, repair_counts=None):
    """Build a dataset from ride and repair counts keyed by day offset."""
    return open_dataset(
        spark,
        write_extract(
            folder,
            dim_market=[market(city="Жельвир\nEast")],
            rides=[
                ride(ride_date=day(n))
                for n, count in ride_counts.items()
                for _ in range(count)
            ],
            maintenance=[
                repair(event_date=day(n))
                for n, count in (repair_counts or {}).items()
                for _ in range(count)
            ],
        ),
    )


def make_market_series(todays_values):
    return [
        (day(n), value, count)
        for value in todays_values
        for n, count in (BASELINE | {0: value}).items()
    ]


def severity_by_market(anomalies_df):
    return dict(
        values(
            anomalies_df.filter(Period.day(TODAY).covers("anomaly_date")),
            "market_id",
            "severity",
        )
    )


def test_drops_are_flagged_at_exactly_two_and_three_standard_deviations(frames):
    summary_df = frames.of(
        "summary_date date, market_id long, total_rides long",
        make_market_series([7, 6, 4, 16]),
    )
    anomalies_df = anomalies.detect_market_drops(
        summary_df, frames.markets(map(market, range(20))), [anomalies.RIDE_VOLUME_DROP]
    )
    assert severity_by_market(anomalies_df) == {6: "medium", 4: "high"}


@pytest.mark.parametrize(
    ("sensitivity", "expected"),
    [
        (anomalies.DEFAULT_SENSITIVITY, {14: "medium", 16: "high"}),
        (
            anomalies.Sensitivity(threshold=1.5, high=2.0),
            {13: "medium", 14: "high", 16: "high"},
        ),
    ],
)
def test_spike_detection_uses_configured_sensitivity(frames, sensitivity, expected):
    counts_df = frames.of(REPAIR_COUNTS.schema, make_market_series([4, 13, 14, 16]))
    anomalies_df = anomalies.detect_maintenance_spikes(
        counts_df, frames.markets(map(market, range(20))), sensitivity
    )
    assert severity_by_market(anomalies_df) == expected


@pytest.mark.parametrize(
    ("series", "expected"),
    [
        pytest.param(
            {-15: 100, -14: 8, -1: 12, 0: 14},
            [(2, 10.0, 2.0, 2.0)],
            id="calendar days, not rows",
        ),
        pytest.param(
            {-3: 0.1, -2: 0.1, -1: 0.1, 0: 1}, [(3, 0.1, 0.0, 0.0)], id="flat baseline"
        ),
        pytest.param({-15: 5, 0: 1}, [], id="no baseline"),
    ],
)
def test_baselines(frames, series, expected):
    series_df = frames.of(
        "key int, day date, metric_value double",
        [(None, day(n), v) for n, v in series.items()],
    )
    scored_df = anomalies.with_baseline(series_df, ["key"], "day").filter(
        Period.day(TODAY).covers("day")
    )
    assert_rows(scored_df.drop("key", "day", "metric_value"), expected)


def test_outage_ends_at_day_without_snapshots(frames):
    rides_df = frames.rides(
        ride(ride_date=day(n), fare_usd=fare)
        for n, fare in ((-18, 1.0), (-5, 3.0), (0, 9.0))
    )
    outages_df = anomalies.market_outages(
        aggregates.idle_hours(
            frames.snapshots(
                snapshot(snapshot_date=day(n)) for n in (-30, -5, -4, -3, -1)
            )
        ),
        aggregates.market_summary(rides_df, frames.repairs()),
        frames.markets(),
    )
    assert_rows(
        outages_df.drop("market_id", "city"),
        [
            (day(-30), day(-30), 1, None),
            (day(-4), day(-3), 2, 4.0),
            (day(-1), day(-1), 1, 3.0),
        ],
    )


def test_daily_job_appends_to_log_and_digest(spark, tmp_path, warehouse):
    dataset = make_dataset(
        spark, tmp_path / "extract", BASELINE | {0: 6}, BASELINE | {0: 16}
    )
    for hour in (7, 8):
        anomaly_detection.run(dataset, warehouse, TODAY, detected_at=at(hours=hour))

    expected_anomalies = [
        ("revenue_drop", "medium"),
        ("ride_volume_drop", "medium"),
        ("maintenance_spike", "high"),
    ]
    assert_rows(
        warehouse.read(ANOMALY_LOG).select("detected_at", "anomaly_type", "severity"),
        [
            (at(hours=hour), *anomaly)
            for hour in (7, 8)
            for anomaly in expected_anomalies
        ],
    )
    expected_line = (
        "- **2025-03-16** | maintenance_spike | market=1 | z=3.0 | "
        "Жельвир East: 16 repairs against a mean of 10.0"
    )
    digest_df = anomaly_detection.read_digest(
        spark, anomaly_detection.get_digest_path(warehouse.root)
    )
    assert values(digest_df) == [
        (TODAY, 1, "maintenance_spike", 3.0, expected_line, position)
        for position in (1, 2)
    ]


def test_digest_is_single_file_sorted_by_date_regardless_of_run_order(
    spark, tmp_path, warehouse
):
    dataset = make_dataset(spark, tmp_path / "extract", {}, BASELINE | {0: 20, 1: 50})
    for offset in (1, 0):
        anomaly_detection.run(
            dataset, warehouse, day(offset), digest=tmp_path / "digest"
        )
    heading, _, *entries = (
        (tmp_path / "digest" / "digest.md").read_text(encoding="utf-8").splitlines()
    )
    assert heading.startswith("# ") and [entry[4:14] for entry in entries] == [
        str(day(0)),
        str(day(1)),
    ]


def test_daily_job_scores_yesterday_by_default(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(anomaly_detection, "utc_today", lambda: day(1))
    anomalies_df = anomaly_detection.run(
        make_dataset(spark, tmp_path / "extract", {}, BASELINE | {0: 14}), warehouse
    )
    assert column(anomalies_df, "anomaly_date") == [TODAY]
    assert (
        values(
            anomaly_detection.read_digest(
                spark, anomaly_detection.get_digest_path(warehouse.root)
            )
        )
        == []
    )


def test_day_without_anomalies_writes_nothing(spark, tmp_path, warehouse):
    anomaly_detection.run(
        make_dataset(spark, tmp_path / "extract", BASELINE | {0: 10}), warehouse, TODAY
    )
    assert not Path(warehouse.root).exists()


def test_rescoring_removes_false_positives_only_for_selected_period_and_types(
    spark, tmp_path, warehouse
):
    history = {-42: 8, -41: 12, -40: 1} | BASELINE
    partial_dataset = make_dataset(spark, tmp_path / "early", history | {0: 4})
    complete_dataset = make_dataset(
        spark, tmp_path / "complete", history | {-40: 10, 0: 10}
    )
    anomaly_detection.rescore(partial_dataset, warehouse, ALL_TIME)

    def read_anomaly_log():
        return warehouse.read(ANOMALY_LOG).select("anomaly_date", "anomaly_type")

    older_anomalies = [(day(-40), "revenue_drop"), (day(-40), "ride_volume_drop")]
    anomaly_detection.rescore(
        complete_dataset, warehouse, Period(first=day(-5)), [anomalies.RIDE_VOLUME_DROP]
    )
    assert_rows(read_anomaly_log(), [*older_anomalies, (TODAY, "revenue_drop")])
    anomaly_detection.rescore(complete_dataset, warehouse, Period(first=day(-5)))
    assert_rows(read_anomaly_log(), older_anomalies)


def test_unknown_anomaly_type_raises(spark, sample_folder):
    with pytest.raises(ValueError, match="revenue_drop"):
        anomaly_detection.detect(open_dataset(spark, sample_folder), types=["revenue"])
