"""Tests for the full refresh from CSV files. The malformed files are synthetic test data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kickstand import tables
from kickstand.dataset import open_dataset
from kickstand.jobs import daily_load, dry_run, quality_gate
from kickstand.operators import aggregates
from kickstand.sources import csv_files
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import REPAIRS, RIDES, SCOOTERS, SNAPSHOTS, ZONES
from tests.builders import (
    at,
    day,
    repair,
    ride,
    scooter,
    snapshot,
    write_csv,
    write_extract,
    zone,
)
from tests.compare import assert_rows, column, list_data_files, values

RIDE_ROWS = [
    ride(fare_usd=0.00001, started_at=at(microseconds=250)),
    ride(
        user_id=None,
        start_zone_id=None,
        ended_at=None,
        fare_usd=None,
        ride_date=day(-40),
    ),
]
STATUS_ROWS = [snapshot(status="available ", lat=-1.5, lon=None)]
REPAIR_ROWS = [repair(issue_type=' worn, "badly" \\ é\\')]


@pytest.fixture
def raw(tmp_path):
    """Write a CSV delivery with reversed column order and extra columns that are not in any schema."""
    for feed, rows in zip(tables.FEEDS, (RIDE_ROWS, STATUS_ROWS, REPAIR_ROWS)):
        write_csv(
            tmp_path / "raw" / feed.file_name,
            rows,
            ["", *reversed(feed.fact.columns), "note"],
        )
    return tmp_path / "raw"


def make_feed_frames(frames, rides=(), snapshots=(), repairs=()):
    return {
        RIDES: frames.rides(rides),
        SNAPSHOTS: frames.snapshots(snapshots),
        REPAIRS: frames.repairs(repairs),
    }


def test_load_is_idempotent_and_preserves_values(spark, frames, raw, warehouse):
    daily_load.run(spark, raw, warehouse.root)
    checks_df = daily_load.run(spark, raw, warehouse.root)

    feed_dfs = make_feed_frames(frames, RIDE_ROWS, STATUS_ROWS, REPAIR_ROWS)
    for feed, df in feed_dfs.items():
        assert_rows(warehouse.read(feed.fact), df.drop("delivered_on"))
    fact_dfs = {feed.fact: df for feed, df in feed_dfs.items()}
    for table, spec in aggregates.AGGREGATE_SPECS.items():
        assert_rows(
            warehouse.read(table), spec.build(fact_dfs.get).select(table.columns)
        )
    assert_rows(
        checks_df.filter("NOT passed").select("check_name", "observed"),
        [("duplicate_ride_ids", 1), ("null_or_zero_fares", 1)],
    )


def test_missing_fact_file_fails_load_before_any_write(spark, tmp_path, warehouse):
    write_csv(tmp_path / "raw" / "rides.csv", RIDE_ROWS, RIDES.fact.columns)
    write_csv(tmp_path / "raw" / "dim_zone.csv", [zone()], ZONES.columns)
    with pytest.raises(FileNotFoundError, match="scooter_status.csv"):
        daily_load.run(spark, tmp_path / "raw", warehouse.root)
    assert not Path(warehouse.root).exists()


def test_missing_column_fails_load_before_any_write(spark, raw, warehouse):
    write_csv(raw / "maintenance.csv", [], ["EVENT_ID", *REPAIRS.fact.columns[1:]])
    with pytest.raises(
        csv_files.MissingColumnsError,
        match="maintenance.csv lacks the columns event_id",
    ):
        daily_load.run(spark, raw, warehouse.root)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    ("name", "text"),
    [("distance_m", "far"), ("ride_date", "2025-02-30"), ("ride_id", None)],
)
def test_invalid_value_fails_load_before_writing_facts(
    spark, raw, warehouse, name, text
):
    write_csv(raw / "rides.csv", [ride(**{name: text})], RIDES.fact.columns)
    with pytest.raises(Exception, match=f"column {name} needs"):
        daily_load.run(spark, raw, warehouse.root)
    assert not warehouse.has(RIDES.fact)


@pytest.mark.parametrize("line", ["s1,1,A,400", "s1,1,A,400,2025-01-01,extra"])
def test_wrong_field_count_raises(spark, tmp_path, line):
    (tmp_path / "file.csv").write_text(f"{','.join(SCOOTERS.columns)}\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        csv_files.read_typed(
            spark, str(tmp_path / "file.csv"), SCOOTERS.fields
        ).collect()


def test_part_files_with_different_column_orders_raise(spark, tmp_path):
    reordered_columns = [
        "scooter_id",
        "battery_capacity",
        "model",
        "market_id",
        "deploy_date",
    ]
    write_csv(tmp_path / "part-0.csv", [scooter()], SCOOTERS.columns)
    write_csv(tmp_path / "part-1.csv", [scooter()], reordered_columns)
    with pytest.raises(Exception, match="column market_id needs"):
        csv_files.read_typed(spark, str(tmp_path), SCOOTERS.fields).collect()


@pytest.mark.parametrize("model", ["one line", "two\nlines"])
def test_reads_csv_with_bom_and_crlf(spark, tmp_path, model):
    text = (
        f'\ufeff{",".join(SCOOTERS.columns)}\r\ns1,1,"{model}",400,2025-01-01\r\n\r\n'
    )
    (tmp_path / "file.csv").write_bytes(text.encode())
    df = csv_files.read_typed(spark, str(tmp_path / "file.csv"), SCOOTERS.fields)
    assert values(df, "scooter_id", "model") == [("s1", model)]


def test_only_multiline_csv_is_read_as_single_partition(spark, tmp_path, configured):
    configured("spark.sql.files.maxPartitionBytes", "2000")
    folder = tmp_path / "in parts"
    write_csv(folder / "plain.csv", [scooter(model='12" deck')] * 500, SCOOTERS.columns)
    write_csv(
        folder / "with break.csv", [scooter(model='a"\nb')] * 500, SCOOTERS.columns
    )
    df = csv_files.read_typed(spark, str(folder), SCOOTERS.fields).withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats_df = df.groupBy("model").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert_rows(partition_stats_df, [('12" deck', 500, True), ('a"\nb', 500, False)])


def test_corrected_delivery_is_reloaded_under_same_run_id(spark, raw, warehouse):
    with pytest.raises(quality_gate.QualityError):
        daily_load.run(spark, raw, warehouse.root, strict=True, run_id="monday")
    write_csv(raw / "rides.csv", [ride()], RIDES.fact.columns)
    daily_load.run(spark, raw, warehouse.root, strict=True, run_id="monday")
    published_files = list_data_files(warehouse, RIDES.fact)
    daily_load.run(spark, raw, warehouse.root, strict=True, run_id="monday")
    assert list_data_files(warehouse, RIDES.fact) == published_files


def test_dry_run_reports_row_changes_without_writing(spark, frames, raw, warehouse):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(warehouse.root).rglob("*")
        }

    warehouse.replace(
        RIDES.fact,
        frames.rides(
            [RIDE_ROWS[0], RIDE_ROWS[0], RIDE_ROWS[1] | {"user_id": ""}, ride()]
        ),
    )
    mtimes_before = get_mtimes()
    preview = dry_run.run(spark, raw, warehouse.root)
    assert values(preview.changes) == [
        ("fact_maintenance", day(), 0, 1, 1, 0),
        ("fact_rides", day(-40), 1, 1, 0, 0),
        ("fact_rides", day(), 3, 1, 0, 2),
        ("fact_scooter_status", day(), 0, 1, 1, 0),
    ]
    assert column(preview.findings.filter("NOT passed"), "check_name") == [
        "duplicate_ride_ids",
        "null_or_zero_fares",
    ]
    write_csv(raw / "rides.csv", [ride(distance_m="far")], RIDES.fact.columns)
    with pytest.raises(Exception, match="column distance_m needs"):
        dry_run.run(spark, raw, warehouse.root)
    assert get_mtimes() == mtimes_before


def test_dimension_without_source_file_is_preserved(
    frames, tmp_path, warehouse, caplog
):
    warehouse.replace_each(
        {ZONES: frames.zones(), SCOOTERS: frames.scooters([scooter("retired")])}
    )
    incoming_rows = [scooter("a", model=' 12" deck, Ж '), scooter("b", model="")]
    write_csv(tmp_path / "raw" / "dim_scooter.csv", incoming_rows, SCOOTERS.columns)
    daily_load.reload_dimensions(warehouse, tmp_path / "raw")

    assert_rows(warehouse.read(ZONES), frames.zones())
    assert_rows(
        warehouse.read(SCOOTERS).select("scooter_id", "model"),
        [("a", ' 12" deck, Ж '), ("b", None)],
    )
    assert "dim_zone.csv was not delivered" in caplog.text


def test_staging_returns_row_counts(frames, warehouse):
    counts_df = daily_load.stage(
        warehouse, make_feed_frames(frames, [ride()] * 2, [snapshot()])
    )
    assert_rows(
        counts_df, [("stg_rides", 2), ("stg_scooter_status", 1), ("stg_maintenance", 0)]
    )


class FailingRepairsWarehouse(Warehouse):
    def replace(self, table, df):
        if table is REPAIRS.fact:
            raise OSError("made-up outage")
        super().replace(table, df)


def test_retry_resumes_from_failed_stage(spark, frames, warehouse):
    daily_load.load(
        warehouse,
        make_feed_frames(
            frames, [ride(ride_date=day(-60))], [snapshot()], [repair()] * 5
        ),
    )
    incoming_dfs = make_feed_frames(frames, [ride(), ride()], [snapshot()], [repair()])
    with pytest.raises(OSError):
        daily_load.load(
            FailingRepairsWarehouse(spark, warehouse.root),
            incoming_dfs,
            run_id="monday",
        )
    assert column(warehouse.read(RIDES.fact), "ride_date") == [day(), day()]
    assert column(warehouse.read(tables.MARKET_SUMMARY), "summary_date") == [day(-60)]

    staged_files = list_data_files(warehouse, RIDES.staging)
    daily_load.load(warehouse, incoming_dfs, run_id="monday")
    assert list_data_files(warehouse, RIDES.staging) == staged_files
    assert_rows(
        warehouse.read(tables.MARKET_SUMMARY),
        aggregates.market_summary(incoming_dfs[RIDES], incoming_dfs[REPAIRS]),
    )


def test_strict_load_raises_after_publishing_and_lists_all_failed_checks(
    frames, warehouse
):
    rides = [
        ride(ride_id=ride_id, fare_usd=fare)
        for ride_id, fare in zip("aaab", (0.0, None, -1.0, 5.0))
    ]
    with pytest.raises(quality_gate.QualityError) as exc_info:
        daily_load.load(
            warehouse, make_feed_frames(frames, rides, [snapshot()]), strict=True
        )
    assert str(exc_info.value) == (
        "Quality checks failed: duplicate_ride_ids on rides (observed 2); "
        "null_or_zero_fares on rides (observed 2); not_empty on maintenance (observed 0)"
    )
    assert warehouse.read(RIDES.fact).count() == 4


def test_valid_facts_pass_strict_quality_gate(spark, tmp_path):
    folder = write_extract(
        tmp_path, rides=[ride()], scooter_status=[snapshot()], maintenance=[repair()]
    )
    assert (
        column(quality_gate.run(open_dataset(spark, folder), strict=True), "passed")
        == [True] * 5
    )


def test_compressed_export_is_smaller_and_round_trips(spark, frames, tmp_path):
    repairs_df = frames.repairs(
        [*REPAIR_ROWS, repair(issue_type="two\nlines"), *(repair() for _ in range(400))]
    )
    for name, compressed in (("plain", False), ("packed", True)):
        csv_files.export(
            repairs_df.repartition(2), tmp_path / name, compressed=compressed
        )
    sizes = {
        folder.name: sum(part.stat().st_size for part in folder.glob("part-*"))
        for folder in tmp_path.iterdir()
    }
    assert sizes["packed"] < sizes["plain"] / 4
    assert_rows(
        daily_load.read_feed(spark, str(tmp_path / "packed"), REPAIRS), repairs_df
    )
