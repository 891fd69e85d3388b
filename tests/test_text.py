"""Tests for CSV line splitting and type casting of raw text. All malformed input is synthetic."""

import csv
import io
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand.functions.text import split_csv_line, typed, typed_export
from kickstand.tables import DATE, DOUBLE, INT, LONG, TIMESTAMP
from tests.compare import column

FIELDS_STRATEGY = st.lists(
    st.text(alphabet='ab,"\\ $1é😀', max_size=6), min_size=1, max_size=6
)


def split(frames, lines):
    return column(
        frames.of("line string", [(line,) for line in lines]),
        split_csv_line(F.col("line")),
    )


def parse(frames, texts, data_type, parser=typed):
    df = frames.of("text string", [(text,) for text in texts])
    return column(df, parser(F.col("text"), data_type))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(FIELDS_STRATEGY, min_size=20, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_fields(frames, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert split(frames, buffer.getvalue().splitlines()) == records


def test_malformed_quote_handling_matches_csv_module(frames):
    lines = [
        'a"b,c',
        '"cut, short',
        '"a"b,c',
        ' "a,b"',
        'a,"',
        ",,",
        '12" deck,12" deck',
    ]
    assert split(frames, lines) == [next(csv.reader([line])) for line in lines]


def test_long_quoted_field_is_not_truncated(frames):
    assert split(frames, ['1,"' + 'x"",' * 100_000 + '",2']) == [
        ["1", 'x",' * 100_000, "2"]
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (INT, {"007": 7, "-0": 0, "-2147483648": -(2**31)}),
        (LONG, {"2147483648": 2**31, "9223372036854775807": 2**63 - 1}),
        (DOUBLE, {"3": 3.0, "-0.25": -0.25}),
        (
            DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-01-31T23:59:59.9": date(2025, 1, 31),
            },
        ),
        (
            TIMESTAMP,
            {
                "2025-01-31": datetime(2025, 1, 31, tzinfo=timezone.utc),
                "2025-01-31T23:59:59.9999999": datetime(
                    2025, 1, 31, 23, 59, 59, tzinfo=timezone.utc
                ),
            },
        ),
    ],
)
def test_valid_text_casts_to_target_type(frames, data_type, expected):
    assert parse(frames, expected, data_type) == list(expected.values())


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        (INT, ["2147483648", " 1", "1 ", "1\n", "+1", "1.0", "-", "", "١"]),
        (LONG, ["9223372036854775808", "1e3"]),
        (DOUBLE, ["1.", ".5", "1e3", "NaN", "Infinity", "1.5d", "1,5", "9" * 400]),
        (
            DATE,
            [
                "2025-02-29",
                "2025-1-1",
                "2025",
                "0000-01-01",
                "2025-01-01 ",
                "2025-01-01 25:00:00",
            ],
        ),
        (
            TIMESTAMP,
            [
                "2025-13-01",
                "2025-01-01 24:00:00",
                "2025-01-01 10:00",
                "2025-01-01T10:00:00Z",
            ],
        ),
    ],
)
def test_invalid_text_casts_to_null(frames, data_type, texts):
    assert parse(frames, texts, data_type) == [None] * len(texts)


def test_export_parser_accepts_common_numeric_and_timestamp_formats(frames):
    assert parse(frames, ["1.0E-4", "1e999", "NaN"], DOUBLE, typed_export) == [
        0.0001,
        None,
        None,
    ]
    assert parse(frames, ["327.0", "-4", "327.5", "327."], LONG, typed_export) == [
        327,
        -4,
        None,
        None,
    ]
    timestamps = [
        "2025-01-31 01:02:03.25",
        "2025-01-31T01:02:03.25Z",
        "2025-01-31 06:32:03.250+05:30",
    ]
    expected = datetime(2025, 1, 31, 1, 2, 3, 250_000, tzinfo=timezone.utc)
    assert parse(frames, [*timestamps, "2025-01-31Z"], TIMESTAMP, typed_export) == [
        expected
    ] * 3 + [None]
