"""Tests for ingesting deliveries landed as raw text lines. The malformed lines are synthetic test data."""

import pytest

from kickstand import session, tables
from kickstand.jobs import landing_load
from kickstand.sources.csv_files import MissingColumnsError
from kickstand.tables import REPAIRS, RIDES, SNAPSHOTS
from tests.builders import csv_line, landed, repair, ride, snapshot
from tests.compare import assert_rows, column, values


def make_feed_lines(delivery_id, feed, *rows, columns=None):
    columns = columns or feed.fact.columns
    data_lines = (
        row if isinstance(row, str) else csv_line(row, columns) for row in rows
    )
    return landed(delivery_id, feed.file_name, ",".join(columns), *data_lines)


def delivery(delivery_id, *repairs):
    return [
        *make_feed_lines(delivery_id, RIDES, ride(), "", ride()),
        *make_feed_lines(delivery_id, SNAPSHOTS),
        *make_feed_lines(delivery_id, REPAIRS, *repairs),
    ]


def test_ingest_accepts_valid_lines_and_quarantines_invalid_with_text_and_reason(
    frames, tmp_path
):
    lines = [
        *make_feed_lines(
            1, SNAPSHOTS, snapshot(), columns=SNAPSHOTS.fact.columns[::-1]
        ),
        *make_feed_lines(
            2,
            SNAPSHOTS,
            "",
            "cut,short",
            snapshot(battery_pct="full"),
            snapshot(status=None),
        ),
        *landed(
            3, SNAPSHOTS.file_name, ",".join(SNAPSHOTS.fact.columns[:-2]), "anything"
        ),
        *make_feed_lines(4, RIDES, ride()),
    ]
    accepted_df, quarantined_df = landing_load.ingest(
        frames.lines(lines), SNAPSHOTS, tmp_path
    )
    assert values(accepted_df) == [
        (1, 2, *(snapshot()[name] for name in SNAPSHOTS.fact.columns))
    ]
    text_by_key = {
        (line["delivery_id"], line["line_no"]): line["line_text"] for line in lines
    }
    expected_reasons = {
        (2, 3): "wrong number of fields",
        (2, 4): "bad value: battery_pct",
        (2, 5): "missing value: status",
        (3, 2): "missing columns: status,snapshot_date",
    }
    assert_rows(
        quarantined_df,
        [(*key, text_by_key[key], reason) for key, reason in expected_reasons.items()],
    )


def test_headers_join_to_all_lines_without_broadcast(frames, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", -1)
    lines_df = frames.lines(make_feed_lines(1, RIDES, *[ride()] * 8)).repartition(5)
    accepted_df, _ = landing_load.ingest(lines_df, RIDES, tmp_path)
    assert sorted(column(accepted_df, "line_no")) == list(range(2, 10))


def test_strict_validation_reports_missing_files_and_columns(frames):
    assert (
        column(landing_load.validate(frames.lines(delivery(1)), strict=True), "verdict")
        == ["ok"] * 3
    )

    lines_without_repairs = [*make_feed_lines(7, RIDES), *make_feed_lines(7, SNAPSHOTS)]
    with pytest.raises(
        FileNotFoundError, match="delivery 7: maintenance.csv is missing"
    ):
        landing_load.validate(frames.lines(lines_without_repairs), strict=True)

    incomplete_header = make_feed_lines(7, REPAIRS, columns=REPAIRS.fact.columns[2:])
    with pytest.raises(
        MissingColumnsError, match="maintenance.csv lacks event_id,scooter_id"
    ):
        landing_load.validate(
            frames.lines(lines_without_repairs + incomplete_header), strict=True
        )


def test_strict_validation_reports_missing_column_among_many_missing_files(frames):
    lines = [
        line
        for n in range(30)
        for feed in (RIDES, SNAPSHOTS)
        for line in make_feed_lines(n, feed)
    ]
    lines += make_feed_lines(29, REPAIRS, columns=REPAIRS.fact.columns[1:])
    with pytest.raises(
        FileNotFoundError,
        match="0 and 28 more: maintenance.csv is missing.*lacks event_id",
    ) as exc_info:
        landing_load.validate(frames.lines(lines), strict=True)
    assert exc_info.value.report.filter("verdict <> 'ok'").count() == 30


def test_strict_temporal_parsing_reports_invalid_column(frames):
    valid_times_df = frames.lines(
        make_feed_lines(
            1, REPAIRS, repair(ended_at=None, zone_id="junk"), "a,b,c,d,junk"
        )
    )
    assert column(
        landing_load.parse_temporal_columns(valid_times_df, REPAIRS, strict=True),
        "bad_fields",
    ) == [0]

    invalid_times_df = frames.lines(
        make_feed_lines(1, REPAIRS, repair(ended_at="soon"))
    )
    with pytest.raises(
        Exception, match="line 2: column ended_at cannot be read from 'soon'"
    ):
        landing_load.parse_temporal_columns(
            invalid_times_df, REPAIRS, strict=True
        ).count()


def test_staging_rejects_entire_delivery_with_one_invalid_line(frames, warehouse):
    lines = delivery(1, repair()) + delivery(
        2, repair(), repair(event_date="2025-02-30")
    )
    assert_rows(
        landing_load.stage_deliveries(frames.lines(lines), warehouse),
        [(1, "loaded", 2, 0, 1), (2, "bad_line", 0, 0, 0)],
    )
    assert_rows(
        warehouse.read(RIDES.staging).drop("delivery_id"),
        frames.rides([ride()] * 2).drop("delivered_on"),
    )

    status_df = landing_load.stage_deliveries(
        frames.lines(make_feed_lines(3, RIDES, "junk")), warehouse
    )
    assert values(status_df) == [(3, "missing_file", 0, 0, 0)]
    assert all(warehouse.read(feed.staging).isEmpty() for feed in tables.FEEDS)
