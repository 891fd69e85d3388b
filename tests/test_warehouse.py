"""Tests for warehouse table writes, overwrites and schema migrations."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kickstand import session, tables
from kickstand.jobs import setup
from kickstand.periods import Period
from kickstand.sources.files import FileSystem
from kickstand.tables import IDLE_HOURS, REPAIR_COUNTS, RIDES, SCOOTERS
from tests.builders import at, day, market, ride, scooter, snapshot
from tests.compare import assert_rows, column, list_data_files, values


def counts(frames, *rows):
    return frames.of(
        REPAIR_COUNTS.schema, [(day(offset), *rest) for offset, *rest in rows]
    )


def with_column_type(table, name, data_type):
    fields = tuple(
        StructField(name, data_type) if field.name == name else field
        for field in table.fields
    )
    return replace(table, fields=fields)


def read_parquet_column_types(warehouse, table, name):
    return {
        str(pq.read_schema(file).field(name).type)
        for file in list_data_files(warehouse, table)
    }


def test_setup_creates_typed_empty_tables_and_seeds_markets_once(
    spark, frames, tmp_path
):
    warehouse = setup.initialize_warehouse(
        spark, tmp_path, frames.markets([market(1), market(2)])
    )
    warehouse.append(RIDES.fact, frames.rides([ride(), ride()]))
    setup.initialize_warehouse(spark, tmp_path, frames.markets([market(3)]))

    row_counts = dict(values(setup.count_table_rows(warehouse)))
    assert row_counts == {table.name: 0 for table in tables.STAR_SCHEMA} | {
        "dim_market": 2,
        "fact_rides": 2,
    }
    assert len(row_counts) == 14
    assert read_parquet_column_types(
        warehouse, tables.SNAPSHOTS.fact, "battery_pct"
    ) == {"int32"}


def test_facts_are_partitioned_by_month_and_date(frames, warehouse):
    offsets = [0, -16, -3, -1, -2]
    rides_df = frames.rides(
        ride(ride_date=day(offset), started_at=at(-70)) for offset in offsets
    )
    warehouse.replace(RIDES.fact, rides_df.coalesce(1))
    partitions = {
        file.parts[-4:-2]
        for file in Path(warehouse.path(RIDES.fact)).rglob("*.parquet")
    }
    assert partitions == {
        (f"month_key={day(offset):%Y%m}", f"ride_date={day(offset)}")
        for offset in offsets
    }
    assert column(
        warehouse.read(RIDES.fact, Period(day(-15), day(-3))), "ride_date"
    ) == [day(-3)]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_removes_existing_partitions_and_batches(
    frames, warehouse, configured, session_mode
):
    configured("spark.sql.sources.partitionOverwriteMode", session_mode)
    warehouse.replace(
        RIDES.fact, frames.rides([ride(ride_id="old", ride_date=day(-60))])
    )
    warehouse.put_batch(RIDES.fact, frames.rides([ride(ride_id="added")]), "monday")
    assert sorted(column(warehouse.read(RIDES.fact), "ride_id")) == ["added", "old"]

    warehouse.replace(RIDES.fact, frames.rides([ride(ride_id="new")]))
    assert column(warehouse.read(RIDES.fact), "ride_id") == ["new"]


def test_replace_with_no_rows_leaves_table_empty_and_readable(spark, frames, warehouse):
    for table, df in (
        (RIDES.fact, frames.rides([ride()])),
        (SCOOTERS, frames.scooters()),
    ):
        warehouse.replace(table, df)
        warehouse.replace(table, df.limit(0))
        assert (
            values(warehouse.read(table))
            == values(spark.read.parquet(*list_data_files(warehouse, table)))
            == []
        )


def test_failed_write_preserves_existing_dimension(frames, warehouse):
    warehouse.replace(SCOOTERS, frames.scooters([scooter("old")]))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            SCOOTERS,
            warehouse.read(SCOOTERS).withColumn(
                "model", F.raise_error("made-up failure")
            ),
        )
    assert column(warehouse.read(SCOOTERS), "scooter_id") == ["old"]


@pytest.mark.parametrize("table", [SCOOTERS, tables.FLEET_STATE, REPAIR_COUNTS])
def test_replace_is_atomic_and_retryable_after_commit_failure(
    frames, warehouse, monkeypatch, table
):
    def build_df(*offsets):
        base_row = scooter() | snapshot() | {"maintenance_events": 1}
        return frames.of(
            table.schema,
            [base_row | {"market_id": n, "event_date": day(n)} for n in offsets],
        )

    def simulate_partial_write(_, path, lines):
        Path(path).write_text("".join(lines)[:9])
        raise OSError("made-up power cut")

    for offsets in ([-90], [0, -30]):
        warehouse.replace(table, build_df(*offsets))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "write_lines", simulate_partial_write)
        warehouse.replace(table, build_df(-1, -60))
    assert_rows(warehouse.read(table), build_df(0, -30))
    warehouse.append(table, build_df(-2))
    assert_rows(warehouse.read(table), build_df(0, -30, -2))
    warehouse.replace(table, build_df(-1, -60))
    assert_rows(warehouse.read(table), build_df(-1, -60))


def test_put_batch_fully_overwrites_batch_with_same_name(frames, warehouse):
    warehouse.put_batch(
        RIDES.fact, frames.rides([ride(), ride(ride_date=day(-60))]), "monday"
    )
    warehouse.put_batch(RIDES.fact, frames.rides([ride(ride_id="again")]), "monday")
    assert column(warehouse.read(RIDES.fact), "ride_id") == ["again"]


@pytest.mark.parametrize("name", ["full", "../elsewhere", "*", "it's", ""])
def test_put_batch_rejects_reserved_or_unsafe_names(frames, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.put_batch(RIDES.fact, frames.rides(), name)


def test_replace_days_overwrites_only_specified_dates(frames, warehouse):
    warehouse.replace(
        REPAIR_COUNTS, counts(frames, (0, 1, 5), (-1, 1, 5), (-30, 1, 5), (-60, 1, 5))
    )
    january_files = {
        file for file in list_data_files(warehouse, REPAIR_COUNTS) if "=202501" in file
    }
    warehouse.replace_days(
        REPAIR_COUNTS, counts(frames, (0, 2, 9), (-2, 2, 9)), [day(0), day(-30)]
    )
    assert_rows(
        warehouse.read(REPAIR_COUNTS),
        counts(frames, (0, 2, 9), (-1, 1, 5), (-60, 1, 5)),
    )
    assert january_files and january_files <= list_data_files(warehouse, REPAIR_COUNTS)


def test_upsert_matches_null_keys(frames, warehouse):
    def build_idle_hours(*rows):
        return frames.of(
            IDLE_HOURS.schema,
            [
                (day(), 1, zone_id, snapshot_count, 0, 0.0, None)
                for zone_id, snapshot_count in rows
            ],
        )

    warehouse.replace(IDLE_HOURS, build_idle_hours((None, 1), (10, 1)))
    warehouse.upsert(IDLE_HOURS, build_idle_hours((None, 2), (11, 2)), [day()])
    assert_rows(
        warehouse.read(IDLE_HOURS), build_idle_hours((None, 2), (10, 1), (11, 2))
    )


def test_widening_is_idempotent_and_preserves_values(frames, warehouse):
    df = frames.scooters(
        [
            scooter("a", battery_capacity=2**31 - 1, model=None),
            scooter("b", model=" X "),
        ]
    )
    warehouse.replace(with_column_type(SCOOTERS, "battery_capacity", tables.INT), df)
    assert setup.widen_columns(warehouse, SCOOTERS)
    assert read_parquet_column_types(warehouse, SCOOTERS, "battery_capacity") == {
        "int64"
    }

    widened_files = list_data_files(warehouse, SCOOTERS)
    assert not setup.widen_columns(warehouse, SCOOTERS)
    assert list_data_files(warehouse, SCOOTERS) == widened_files
    assert_rows(warehouse.read(SCOOTERS), df)


def test_widening_migrates_mixed_schema_fact_table_and_preserves_batches(
    frames, warehouse
):
    warehouse.put_batch(
        with_column_type(RIDES.fact, "distance_m", tables.INT),
        frames.rides([ride()]),
        "narrow",
    )
    warehouse.put_batch(RIDES.fact, frames.rides([ride(distance_m=2**40)]), "wide")
    assert setup.widen_columns(warehouse, RIDES.fact)
    assert read_parquet_column_types(warehouse, RIDES.fact, "distance_m") == {"int64"}
    assert column(warehouse.read_batch(RIDES.fact, "narrow"), "distance_m") == [2000]
    assert column(warehouse.read_batch(RIDES.fact, "wide"), "distance_m") == [2**40]


def test_failed_migration_preserves_existing_table(frames, warehouse, monkeypatch):
    narrow_table = with_column_type(SCOOTERS, "battery_capacity", tables.INT)
    warehouse.replace(narrow_table, frames.scooters())
    failing_df = warehouse._scan(SCOOTERS).withColumn(
        "model", F.raise_error("made-up failure").cast("string")
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(warehouse, "_scan", lambda table: failing_df)
        setup.widen_columns(warehouse, SCOOTERS)
    assert_rows(warehouse.read(narrow_table), frames.scooters())


def test_type_narrowing_is_rejected(frames, warehouse):
    warehouse.replace(SCOOTERS, frames.scooters())
    with pytest.raises(TypeError, match="battery_capacity"):
        setup.widen_columns(
            warehouse, with_column_type(SCOOTERS, "battery_capacity", tables.INT)
        )


@pytest.mark.parametrize(
    ("days_back", "files_per_day"), [("id DIV 20", 2), ("id % 4", 1)]
)
def test_large_fact_table_is_shuffled_only_if_not_clustered_by_date(
    spark, frames, warehouse, monkeypatch, days_back, files_per_day
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", -1)
    base_df = spark.range(80, numPartitions=8).crossJoin(
        F.broadcast(frames.rides([ride()]))
    )
    ride_date = F.date_sub(F.lit(day()), F.expr(days_back).cast("int"))
    rides_df = base_df.withColumns(
        {"distance_m": F.col("id"), "ride_date": ride_date}
    ).select(RIDES.fact.columns)
    warehouse.replace(RIDES.fact, rides_df)
    assert len(list_data_files(warehouse, RIDES.fact)) == 4 * files_per_day
    assert_rows(warehouse.read(RIDES.fact), rides_df)


def test_unsorted_writes_inherit_session_config_without_modifying_it(spark, configured):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    configured("spark.sql.files.maxRecordsPerFile", "7")
    with session.unsorted_writes(spark.range(3)) as df:
        assert column(df, "id") == [0, 1, 2]
        assert (
            int(df.sparkSession.conf.get(config_key)) > 1
            and spark.conf.get(config_key) == "0"
        )
        assert df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile") == "7"


@pytest.mark.parametrize("table", [RIDES.staging, RIDES.fact])
def test_staging_and_fact_tables_use_zstd_compression(frames, warehouse, table):
    warehouse.replace(
        table,
        frames.of(
            table.stored_schema, [ride() | {"delivery_id": 1, "delivered_on": day()}]
        ),
    )
    footers = [pq.read_metadata(file) for file in list_data_files(warehouse, table)]
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == ["ZSTD"]
