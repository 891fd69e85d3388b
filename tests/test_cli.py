"""End-to-end tests of the warehouse lifecycle through the CLI."""

import pytest

from kickstand import cli, plans, tables
from kickstand.dataset import open_dataset
from kickstand.jobs import daily_load, setup
from kickstand.jobs.quality_gate import QualityError
from kickstand.plans import (
    audience,
    business,
    catalog,
    forecasts,
    monitoring,
    operations,
    reporting,
)
from kickstand.sources import csv_files
from kickstand.sources.warehouse import Warehouse
from tests.builders import (
    at,
    csv_line,
    day,
    landed,
    market,
    repair,
    ride,
    snapshot,
    write_csv,
)
from tests.compare import assert_matches_sql, assert_rows, column, query_extract, values


def run(*args):
    cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def loaded(spark, awkward_folder, tmp_path_factory):
    """Set up a warehouse, load it from a CSV export of the edge-case extract, and return its path."""
    dataset = open_dataset(spark, awkward_folder)
    raw_dir = tmp_path_factory.mktemp("raw")
    for table in (tables.MARKETS, tables.USD_RATES, *tables.DELIVERED_DIMENSIONS):
        csv_files.export(dataset.read(table), raw_dir / f"{table.name}.csv")
    for feed in tables.FEEDS:
        csv_files.export(dataset.delivered(feed), raw_dir / feed.file_name)
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    run(
        "setup",
        warehouse_dir,
        "--markets",
        raw_dir / "dim_market.csv",
        "--rates",
        raw_dir / "usd_rates.csv",
    )
    run("load", warehouse_dir, raw_dir)
    return str(warehouse_dir)


@pytest.mark.parametrize(
    "query",
    [
        business.utilization_by_market,
        business.rebalancing_priority,
        business.idle_fleet_by_zone,
        business.market_kpi,
        reporting.weekly_market_summary,
        reporting.zone_heatmap,
    ],
)
def test_aggregate_queries_do_not_scan_fact_tables(
    spark, loaded, awkward_folder, query
):
    result_df = query(spark, loaded)
    assert not any("/fact_" in file for file in result_df.inputFiles())
    assert_matches_sql(
        result_df, awkward_folder, plans.get_sql_definition(query.__name__)
    )


@pytest.mark.parametrize(
    "query",
    [
        audience.estimated_active_riders,
        monitoring.market_outages,
        forecasts.zone_demand,
    ],
)
def test_estimate_and_outage_queries_do_not_scan_fact_tables(
    spark, loaded, monkeypatch, query
):
    scan, scanned = Warehouse._scan, set()
    monkeypatch.setattr(
        Warehouse,
        "_scan",
        lambda self, table, *args: scanned.add(table) or scan(self, table, *args),
    )
    assert query(spark, loaded).count() > 0
    assert scanned and scanned.isdisjoint(feed.fact for feed in tables.FEEDS)


@pytest.mark.parametrize("name", catalog.QUERIES)
def test_warehouse_query_results_match_source_extract(
    spark, loaded, awkward_folder, name
):
    assert_rows(
        *(
            catalog.run(spark, folder, name, today=day())
            for folder in (loaded, awkward_folder)
        )
    )


def test_control_totals_match_source(loaded, awkward_folder, capsys):
    run("totals", loaded)
    _, [(ride_count, total_fare)] = query_extract(
        awkward_folder, "SELECT count(*), round(sum(fare_usd), 4) FROM rides"
    )
    assert f"|fact_rides|{ride_count}|{total_fare}|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_query_sql_and_report_commands_output_results(
    spark, loaded, awkward_folder, tmp_path, capsys
):
    run("query", loaded, "q03", "-p", "today=2025-03-16")
    assert "Irvelo d'Oss" in capsys.readouterr().out

    statement = "SELECT count(*) AS n FROM fact_rides WHERE ride_date = :on"
    run("sql", loaded, statement, "-p", "on:date=2025-03-15", "-o", tmp_path / "count")
    _, [(expected,)] = query_extract(
        awkward_folder, "SELECT count(*) FROM rides WHERE ride_date = '2025-03-15'"
    )
    assert column(spark.read.csv(str(tmp_path / "count"), header=True), "n") == [
        str(expected)
    ]

    run("report", loaded, tmp_path, "--date", day(), "-p", "market_code=XB")
    assert (tmp_path / "report_date=2025-03-16" / "zone_heatmap_XB").is_dir()


def test_landed_lines_are_staged_and_published(frames, tmp_path, warehouse):
    lines = []
    for feed, row in zip(tables.FEEDS, (ride(), snapshot(), repair())):
        lines += landed(
            1,
            feed.file_name,
            ",".join(feed.fact.columns),
            csv_line(row, feed.fact.columns),
        )
    frames.lines(lines).write.parquet(str(tmp_path / "lines"))
    run("stage", warehouse.root, tmp_path / "lines")
    run("publish", warehouse.root, "--strict")
    assert values(
        warehouse.read(tables.MARKET_SUMMARY), "total_rides", "maintenance_events"
    ) == [(1, 1)]


def test_unknown_parameter_exits_with_usage_error(loaded, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("query", loaded, "q08", "-p", "limt=3")
    assert "Unknown parameter 'limt'" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(frames, tmp_path, warehouse):
    frames.snapshots([snapshot()]).write.parquet(
        str(tmp_path / "inbox" / "scooter_status")
    )
    run("stream", warehouse.root, tmp_path / "inbox", "fleet-state")
    assert column(warehouse.read(tables.FLEET_STATE), "scooter_id") == ["s1"]


def test_add_appends_delivery_idempotently_after_strict_load(tmp_path, warehouse):
    write_csv(tmp_path / "markets.csv", [market()], tables.MARKETS.columns)
    for feed, row in zip(tables.FEEDS, (ride(fare_usd=0.0), snapshot(), repair())):
        write_csv(tmp_path / "raw" / feed.file_name, [row], feed.fact.columns)
    run("setup", warehouse.root, "--markets", tmp_path / "markets.csv")
    with pytest.raises(QualityError):
        run("load", warehouse.root, tmp_path / "raw", "--strict")
    for _ in range(2):
        run("add", warehouse.root, tmp_path / "raw", "--delivery", "monday")
    run("migrate", warehouse.root)

    assert values(
        warehouse.read(tables.MARKET_SUMMARY), "total_rides", "maintenance_events"
    ) == [(2, 2)]
    assert column(warehouse.read(tables.IDLE_HOURS), "total_snapshots") == [2]


def deliver(folder, get_columns=lambda feed: feed.delivered_schema.names, **overrides):
    for feed, make_row in zip(tables.FEEDS, (ride, snapshot, repair)):
        write_csv(folder / feed.file_name, [make_row(**overrides)], get_columns(feed))
    return folder


@pytest.fixture
def empty_warehouse(spark, frames, tmp_path):
    return setup.initialize_warehouse(spark, tmp_path / "warehouse", frames.markets())


def test_morning_run_applies_repair_correction_with_earlier_end_time(
    spark, tmp_path, empty_warehouse
):
    root = empty_warehouse.root
    run("load", root, deliver(tmp_path / "first", ended_at=at(2), delivered_on=day(-1)))
    for _ in range(2):
        run(
            "morning",
            root,
            deliver(tmp_path / "second", ended_at=at(hours=8)),
            tmp_path / "out",
            "--date",
            day(1),
        )
    assert sum(column(operations.maintenance_backlog(spark, root), "lost_hours")) == 2
    assert values(operations.rides_during_repair(spark, root)) == []
    assert column(empty_warehouse.read(tables.MARKET_SUMMARY), "total_rides") == [2]
    assert (tmp_path / "out" / "report_date=2025-03-17" / "market_summary").is_dir()


def test_load_stages_run_individually_and_unknown_delivery_dates_raise(
    spark, tmp_path, empty_warehouse
):
    root = empty_warehouse.root
    raw_dir = deliver(tmp_path / "raw", lambda feed: feed.fact.columns, fare_usd=0.0)
    with pytest.raises(SystemExit):
        run("load-stage", root, "staging")
    with pytest.raises(FileNotFoundError):
        run("load-stage", root, "validate", "--raw", tmp_path)
    run("dry-run", root, raw_dir, "-o", tmp_path / "preview")
    targets = [tables.RIDES.staging, tables.RIDES.fact, tables.ZONE_KPI]
    for stage, num_loaded in zip(daily_load.STAGES, (0, 0, 1, 2, 3, 3)):
        run("load-stage", root, stage, "--raw", raw_dir)
        assert [empty_warehouse.read(table).count() for table in targets] == [
            1
        ] * num_loaded + [0] * (3 - num_loaded)
    with pytest.raises(QualityError):
        run("load-stage", root, "checks", "--strict")
    with pytest.raises(Exception, match="unknown when some .* rows were delivered"):
        run("query", root, "dq_delivery_lateness")


def test_export_and_merge_commands_write_to_output_dir(
    spark, loaded, tmp_path, empty_warehouse, capsys
):
    for export_type in ("move-plan", "winback", "pseudonymized"):
        run("export", loaded, export_type, tmp_path / "out", "-p", f"today={day()}")
    for name in ("move_plan", "winback_audience", "rides", "dim_user"):
        assert spark.read.parquet(str(tmp_path / "out" / name)).count() > 0

    root = empty_warehouse.root
    raw_dir = deliver(tmp_path / "raw", fare_usd=12.34)
    run("merge-rides", root, raw_dir / "rides.csv", tmp_path / "restated")
    run("merge-riders", root)
    (tmp_path / "revenue.sql").write_text(
        "SELECT 2 * revenue_usd FROM published_revenue"
    )
    run("saved", root, tmp_path, "rev")
    assert (
        "24.68" in capsys.readouterr().out
        and len(list(tmp_path.glob("restated/*/*.csv"))) == 1
    )
