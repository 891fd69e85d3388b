"""Tests for the query catalog, ad hoc SQL, reports and exports."""

import csv
import hashlib
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from kickstand.dataset import open_dataset
from kickstand.jobs import exports, weekly_report
from kickstand.parameters import ParameterError, Parameters
from kickstand.plans import analyst_sql, catalog, saved_sql
from kickstand.sources import csv_files
from tests.builders import TODAY, at, day, ride, user, write_extract
from tests.compare import assert_rows, column, values


def read_saved_rows(folder):
    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_parameter_defaults_derive_from_reporting_date():
    params = Parameters.from_assignments(
        date(2030, 1, 1), ["today=2025-03-12", " limit = 5", "countries=A, B"]
    )
    assert (params.date_from, params.date_to) == (date(2025, 2, 10), date(2025, 3, 12))
    assert (params.target_date, params.current_week_start) == (
        date(2025, 3, 11),
        date(2025, 3, 10),
    )
    assert (params.limit, params.countries) == (5, ("A", "B"))


@pytest.mark.parametrize(
    "assignment",
    [
        "limit",
        "=5",
        "limit=many",
        "limit=-1",
        "date_from=2025-02-30",
        "colour=red",
        "market_code=",
    ],
)
def test_malformed_parameters_are_rejected(assignment):
    with pytest.raises(ParameterError):
        Parameters.from_assignments(TODAY, [assignment])


def test_query_prefix_resolves_to_first_alphabetical_match():
    assert catalog.resolve_query_name("q1") == "q10_rebalancing_priority"
    assert all(catalog.resolve_query_name(name) == name for name in catalog.QUERIES)
    for name in ("q99", ""):
        with pytest.raises(catalog.UnknownQueryError):
            catalog.resolve_query_name(name)


def test_parameterless_query_rejects_parameters(spark, awkward_folder):
    with pytest.raises(ParameterError, match="takes no parameters"):
        catalog.run(spark, awkward_folder, "fare_audit", ["limit=3"])


def test_full_history_query_can_be_filtered_by_date_range(spark, tmp_path):
    rides = [ride(ride_date=day(offset), fare_usd=None) for offset in (-90, -5, 0)]
    folder = write_extract(tmp_path, rides=rides)
    cases = [
        ([], [-90, -5, 0]),
        ([f"date_to={day(-1)}"], [-90, -5]),
        ([f"date_from={day()}"], [0]),
    ]
    for assignments, expected_offsets in cases:
        result_df = catalog.run(spark, folder, "dq_invalid_fares", assignments)
        assert sorted(column(result_df, "ride_date")) == list(
            map(day, expected_offsets)
        )


def test_saved_sql_supports_standard_and_custom_parameters(spark, tmp_path):
    def run_query(name, *assignments):
        return values(
            saved_sql.run(
                open_dataset(spark, tmp_path), tmp_path, name, assignments, today=TODAY
            )
        )

    (tmp_path / "ask.sql").write_text(
        "-- Жé\nSELECT :prev_week_start, :limit;", encoding="utf-8"
    )
    assert (
        run_query("ask")
        == run_query("a")
        == run_query("ask.sql", "limit=20")
        == [(day(-13), 20)]
    )
    (tmp_path / "ask-more.sql").write_text(
        "-- param city:text=St Ives\n-- param n:integer\nSELECT :city, :n"
    )
    assert run_query("ask-", "n=2") == [("St Ives", 2)] and run_query(
        "ask", "limit=1"
    ) == [(day(-13), 1)]
    for invalid_args in (
        ["ask-more"],
        ["ask-more", "n=two"],
        ["ask", "n=2"],
        ["ask", "limit"],
    ):
        with pytest.raises(ParameterError):
            run_query(*invalid_args)
    with pytest.raises(catalog.UnknownQueryError):
        run_query("b")


def test_export_preserves_row_order_and_does_not_overwrite(
    spark, awkward_folder, tmp_path, configured
):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    catalog.run(spark, awkward_folder, "q01", output=tmp_path / "out", today=TODAY)
    expected = catalog.run(spark, awkward_folder, "q01", today=TODAY).collect()
    assert read_saved_rows(tmp_path / "out") == [
        {k: str(v) for k, v in row.asDict().items()} for row in expected
    ]

    with pytest.raises(AnalysisException, match="already exists"):
        catalog.run(spark, awkward_folder, "q01", output=tmp_path / "out", today=TODAY)


def test_csv_export_round_trips_edge_case_values(frames, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "two\nlines",
        "#",
        "null",
        "Жé😀 ",
    ]
    rows = [
        (text, 1e-7 * i, at(microseconds=i), day(i)) for i, text in enumerate(texts)
    ]
    assert_rows(
        csv_files.export(
            frames.of("t string, x double, at timestamp, d date", rows),
            tmp_path / "out",
        ),
        rows,
    )


# These values are synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "text",
    [
        "' OR 1=1 --",
        "\\' OR true --",
        "back\\",
        "a\\nb",
        ":other",
        "${spark.app.name}",
        "''",
    ],
)
def test_parameter_binding_prevents_sql_injection(spark, tmp_path, text):
    result_df = analyst_sql.run(
        open_dataset(spark, tmp_path), "SELECT :text", {"text": "text"}, {"text": text}
    )
    assert values(result_df) == [(text,)]


@pytest.mark.parametrize(
    ("types", "given"),
    [
        ({}, {}),
        ({"n": "integer"}, {}),
        ({}, {"n": 1}),
        ({"n": "float"}, {"n": 1.0}),
        ({"n": "integer"}, {"n": "1"}),
        ({"n": "integer"}, {"n": True}),
        ({"n": "date"}, {"n": datetime(2025, 1, 1)}),
    ],
)
def test_missing_or_mistyped_sql_parameter_is_rejected(spark, tmp_path, types, given):
    with pytest.raises(ParameterError):
        analyst_sql.run(open_dataset(spark, tmp_path), "SELECT :n", types, given)


def test_parses_typed_sql_parameter_assignments():
    assert analyst_sql.parse_typed_assignments(
        ["on:date=2025-03-16", "city:text= a=b"]
    ) == (
        {"on": "date", "city": "text"},
        {"on": TODAY, "city": " a=b"},
    )
    for assignment in ("n=1", "n:integer=one"):
        with pytest.raises(ParameterError):
            analyst_sql.parse_typed_assignments([assignment])


def test_sql_can_query_aggregates_and_score_view(spark, awkward_folder):
    dataset = open_dataset(spark, awkward_folder)
    statement = """SELECT (SELECT sum(ride_count) FROM daily_zone_kpi) = (SELECT count(*) FROM fact_rides),
                          (SELECT min(rebalancing_score) FROM rebalancing_score) >= 0"""
    assert values(analyst_sql.run(dataset, statement)) == [(True, True)]


def test_weekly_report_rerun_overwrites_only_its_report_date(
    spark, awkward_folder, tmp_path
):
    dataset = open_dataset(spark, awkward_folder)
    weekly_report.run(dataset, tmp_path, day(-7))
    previous_week_files = set(tmp_path.rglob("*.csv"))
    weekly_report.run(dataset, tmp_path, TODAY)
    report_dfs = weekly_report.run(
        dataset, tmp_path, TODAY, limit=2, crew_countries=("XA", "XB", "XC", "XG")
    )

    report_dir = tmp_path / "report_date=2025-03-16"
    assert len(previous_week_files) == 5 and previous_week_files < set(
        tmp_path.rglob("*.csv")
    )
    assert (
        len(read_saved_rows(report_dir / "market_summary"))
        == report_dfs["market_summary"].count()
        == 3
    )
    assert len(read_saved_rows(report_dir / "zone_heatmap_XA")) == 9
    for country, priorities in (("XA", ["1", "2"]), ("XC", ["1", "2"]), ("XG", [])):
        country_dir = report_dir / f"rebalancing_{country}_2025-03-16"
        assert (
            country_dir.is_dir()
            and [row["priority"] for row in read_saved_rows(country_dir)] == priorities
        )


def test_pseudonymized_tables_replace_user_id_with_consistent_join_key(spark, tmp_path):
    folder = write_extract(
        tmp_path / "in",
        rides=[ride(user_id=" Ж"), ride(user_id=None)],
        dim_user=[user(" Ж")],
    )
    exports.export_pseudonymized_tables(open_dataset(spark, folder), tmp_path)
    rides_df, users_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("rides", "dim_user")
    )
    expected_key = hashlib.sha256("user- Ж".encode()).hexdigest()[:16]
    assert "user_id" not in rides_df.columns + users_df.columns
    assert set(column(rides_df, "user_key")) == {expected_key, None}
    assert column(users_df, "user_key") == [expected_key]


def test_winback_export_is_partitioned_by_market(spark, awkward_folder, tmp_path):
    audience_df = exports.export_winback_lists(
        open_dataset(spark, awkward_folder), tmp_path, TODAY
    )
    partitions = {
        path.name for path in (tmp_path / "winback_audience").glob("market_id=*")
    }
    assert len(partitions) > 1 and partitions == {
        f"market_id={n}" for n in column(audience_df, "market_id")
    }
