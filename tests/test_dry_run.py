"""Tests for the row-level diff between existing and incoming fact data."""

from kickstand.jobs.dry_run import count_row_changes
from kickstand.tables import RIDES
from tests.builders import at, day, ride
from tests.compare import values
from tests.test_merges import count_shuffled_rows


def test_unchanged_rows_and_new_dates_are_not_shuffled(frames):
    existing_rows = [ride(ride_id=f"r{n}") for n in range(2_000)]
    new_rows = [ride(ride_id=f"n{n}", ride_date=day(1)) for n in range(1_000)]
    incoming_rows = [
        existing_rows[0] | {"fare_usd": 99.0},
        *existing_rows[1:],
        existing_rows[1],
        *new_rows,
    ]
    changes_df = count_row_changes(
        RIDES.fact, frames.rides(existing_rows), frames.rides(incoming_rows)
    )
    assert sorted(map(tuple, changes_df.collect())) == [
        ("fact_rides", day(), 2_000, 2_001, 2, 1),
        ("fact_rides", day(1), 0, 1_000, 1_000, 0),
    ]
    assert (
        0 < count_shuffled_rows(changes_df._jdf.queryExecution().executedPlan()) < 100
    )


def test_diff_detects_small_changes_and_ignores_equivalent_values(frames):
    cases = [
        (
            {"start_zone_id": 1, "end_zone_id": None},
            {"start_zone_id": None, "end_zone_id": 1},
            1,
        ),
        ({"ride_id": "ab", "user_id": "c"}, {"ride_id": "a", "user_id": "bc"}, 1),
        ({"started_at": at()}, {"started_at": at(microseconds=1)}, 1),
        ({"user_id": ""}, {"user_id": None}, 0),
        ({"fare_usd": 0.0}, {"fare_usd": -0.0}, 0),
    ]
    base_row = ride()
    existing_df, incoming_df = (
        frames.rides(
            base_row | case[side] | {"ride_date": day(n)}
            for n, case in enumerate(cases)
        )
        for side in (0, 1)
    )
    actual = values(
        count_row_changes(RIDES.fact, existing_df, incoming_df),
        "fact_date",
        "added_rows",
        "removed_rows",
    )
    assert sorted(actual) == [
        (day(n), num_changed, num_changed)
        for n, (_, _, num_changed) in enumerate(cases)
    ]
