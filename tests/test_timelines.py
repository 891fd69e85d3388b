"""Time-bucketed timeline operators match a plain Python reference computed over each key's history."""

import random
from datetime import timedelta

import pytest

from kickstand.operators import timelines
from tests.builders import at
from tests.compare import assert_rows

HOUR = timedelta(hours=1)


def generate_skewed_events(seed, count):
    """Return sorted, distinct (key, timestamp) pairs on a half-hour grid, skewed towards one key."""
    rng = random.Random(seed)
    return sorted(
        {
            (rng.choice("aaaabc"), at(minutes=30 * rng.randrange(500)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("slot", [HOUR / 4, 5 * HOUR, 9000 * HOUR])
def test_with_previous_lags_values_across_time_buckets(frames, slot):
    rng = random.Random(1)
    events = [
        (key, time, sequence_number, rng.choice([None, 1, 2, 3]))
        for key, time in generate_skewed_events(1, 200)
        for sequence_number in range(rng.randint(1, 3))
    ]
    expected = [
        (*event, previous[3] if previous and previous[0] == event[0] else None)
        for previous, event in zip([None, *events], events)
    ]
    df = frames.of("key string, time timestamp, turn int, value int", events)
    result_df = timelines.with_previous(
        df, "value", key="key", time="time", tie_breakers=["turn"], slot=slot
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("max_age", [0 * HOUR, HOUR, 6 * HOUR])
def test_as_of_join_matches_latest_reading_within_max_age(frames, max_age):
    events = [*generate_skewed_events(2, 150), ("never reported", at())] * 2
    readings = [
        (key, time, level)
        for level, (key, time) in enumerate(generate_skewed_events(3, 150))
    ]
    expected = []
    for key, time in events:
        candidates = [
            (ts, level)
            for reading_key, ts, level in readings
            if reading_key == key and time - max_age <= ts <= time
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))
    result_df = timelines.as_of_join(
        frames.of("key string, time timestamp", events),
        frames.of("key string, seen timestamp, level int", readings),
        key="key",
        event_time="time",
        reading_time="seen",
        max_age=max_age,
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("slot", [HOUR, 24 * HOUR])
def test_interval_join_includes_start_and_excludes_end(frames, slot):
    rng = random.Random(4)
    events = generate_skewed_events(4, 300)
    durations = [None, -HOUR, 0 * HOUR, HOUR, 30 * HOUR, timedelta(days=2_000_000)]
    intervals = [("never ridden", at(), None), ("a", at(-20_000), at(1))]
    for key, start in generate_skewed_events(5, 40):
        duration = rng.choice(durations)
        intervals.append((key, start, None if duration is None else start + duration))
    expected = [
        (key, time, start, end)
        for key, time in events
        for interval_key, start, end in intervals
        if interval_key == key and start <= time and (end is None or time < end)
    ]
    result_df = timelines.interval_join(
        frames.of("key string, time timestamp", events),
        frames.of("key string, start timestamp, end timestamp", intervals),
        key="key",
        time="time",
        start="start",
        end="end",
        slot=slot,
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("gap_hours", "min_hours"), [(1, 0), (2, 3), (7, 24), (40, 30)]
)
def test_streaks_merge_across_time_buckets(frames, gap_hours, min_hours):
    rng = random.Random(gap_hours)
    readings = [
        (key, time, rng.random() < 0.96) for key, time in generate_skewed_events(6, 500)
    ]
    runs = [[]]
    for key, time, flag in readings:
        if runs[-1] and (
            not flag
            or key != runs[-1][-1][0]
            or time - runs[-1][-1][1] > gap_hours * HOUR
        ):
            runs.append([])
        if flag:
            runs[-1].append((key, time))
    expected = [
        (*run[0], run[-1][1], len(run))
        for run in runs
        if run and run[-1][1] - run[0][1] >= min_hours * HOUR
    ]
    result_df = timelines.find_streaks(
        frames.of("key string, time timestamp, flag boolean", readings),
        "flag",
        key="key",
        time="time",
        max_gap=gap_hours * HOUR,
        min_length=min_hours * HOUR,
    )
    assert expected
    assert_rows(result_df, expected)
