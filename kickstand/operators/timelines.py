"""Skew-resistant time series operations that never send a key's full history to a single task.

A faulty tracker or a placeholder id can account for a large share of a table. Each operation
partitions a key's history into time slots, processes the slots in parallel, and merges the results
using the few rows at slot boundaries. Slots skewed by a burst of events are split further.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from kickstand.functions.clock import DAY, HOUR, to_microseconds, time_slot
from kickstand.functions.literals import long_array, is_in

_SLOT_COUNT_THRESHOLD = 3
_MAX_SLOT_SPLITS = 256


def with_previous(
    events: DataFrame,
    value: str,
    *,
    key: str,
    time: str,
    tie_breakers: Sequence[str] = (),
    slot: timedelta = HOUR,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the key's preceding event, or null for its first event.

    Only the first event of each slot needs a cross-slot lag, so only those rows share a partition.
    """
    slot_window = _slot_window(key).orderBy(time, *tie_breakers)
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_slot_value = F.lag("_closing_value").over(_slot_window(key).orderBy(time))
    return (
        events.transform(
            _with_slot,
            key,
            _build_skew_aware_slots(events.select(key, time), slot)(F.col(time)),
        )
        .withColumns(
            {
                "previous": F.lag(value).over(slot_window),
                "_opens": F.row_number().over(slot_window) == 1,
                "_closing_value": F.last(value).over(full_slot_window),
            }
        )
        .transform(_with_slot, key, F.when(~F.col("_opens"), F.col("_slot")))
        .withColumn(
            "previous",
            F.when(F.col("_opens"), prev_slot_value).otherwise(F.col("previous")),
        )
        .select(*events.columns, "previous")
    )


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    *,
    key: str,
    event_time: str,
    reading_time: str,
    max_age: timedelta,
) -> DataFrame:
    """Left join each event to its key's latest reading that is between 0 and ``max_age`` old.

    Readings must be unique per key and timestamp. Events and readings are unioned, sorted and
    forward-filled to avoid a range join. The last reading of each slot is replicated to the later
    slots that are within ``max_age`` of it.
    """
    timestamps = events.select(key, event_time).union(
        readings.select(key, reading_time)
    )
    to_slot = _build_skew_aware_slots(timestamps, 16 * max(max_age, HOUR))
    reading_columns = [name for name in readings.columns if name != key]
    reading = F.struct(*reading_columns)
    reading_ts = F.col(f"_reading.{reading_time}")
    first = to_slot(reading_ts)
    last = to_slot(
        F.timestamp_micros(F.unix_micros(reading_ts) + to_microseconds(max_age))
    )
    slotted = readings.select(key, reading.alias("_reading")).withColumn("_slot", first)
    latest = (
        slotted.filter(last > first)
        .groupBy(key, "_slot")
        .agg(F.max_by("_reading", reading_ts).alias("_reading"))
    )
    candidates = (
        slotted.unionByName(
            latest.withColumn("_slot", F.explode(F.sequence(F.col("_slot") + 1, last)))
        )
        .transform(_with_slot, key, F.col("_slot"))
        .withColumn(event_time, reading_ts)
    )
    running_window = (
        _slot_window(key)
        .orderBy(event_time, "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_fresh = F.unix_micros(event_time) - F.unix_micros(
        f"_reading.{reading_time}"
    ) <= to_microseconds(max_age)
    return (
        events.transform(_with_slot, key, to_slot(F.col(event_time)))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_is_event", F.col("_reading").isNull())
        .withColumn(
            "_reading", F.last("_reading", ignorenulls=True).over(running_window)
        )
        .filter("_is_event")
        .select(
            *events.columns,
            *(
                F.when(is_fresh, F.col(f"_reading.{name}")).alias(name)
                for name in reading_columns
            ),
        )
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    time: str,
    start: str,
    end: str,
    slot: timedelta = DAY,
) -> DataFrame:
    """Join each event to the intervals with the same key where ``start <= time < end``.

    A null end means the interval is open-ended. Intervals are replicated to the slots they cover, so
    an event is compared only with those that overlap its slot. Long or open-ended intervals are
    replicated only to slots that contain events, a short list bounded by the events' date range.
    """
    slotted_events = _with_slot(events, key, time_slot(time, slot))
    event_slots = long_array(
        [row[0] for row in slotted_events.select("_slot").dropna().distinct().collect()]
    )
    first = time_slot(start, slot)
    last = time_slot(end, slot)
    covered_slots = F.when(
        (last - first).between(0, _SLOT_COUNT_THRESHOLD), F.sequence(first, last)
    ).otherwise(
        F.filter(
            event_slots,
            lambda slot_id: slot_id.between(first, F.coalesce(last, slot_id)),
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    slotted_intervals = _with_slot(intervals, key, F.explode(covered_slots)).hint(
        "merge"
    )
    in_interval = (F.col(start) <= F.col(time)) & (
        F.col(end).isNull() | (F.col(time) < F.col(end))
    )
    return (
        slotted_events.join(slotted_intervals, ["_hash", key, "_slot"])
        .filter(in_interval)
        .drop("_hash", "_slot")
    )


def find_streaks(
    readings: DataFrame,
    flag: str,
    *,
    key: str,
    time: str,
    max_gap: timedelta,
    min_length: timedelta,
) -> DataFrame:
    """Find each key's maximal runs of consecutive readings where ``flag`` is true (gaps and islands).

    Readings must be unique per key and timestamp. A gap of more than ``max_gap`` ends a run.
    Returns ``key``, ``first_at``, ``last_at`` and ``readings`` for the runs that span at least
    ``min_length``. Only partial runs at slot boundaries need to be merged in a single task.
    """
    slot_window = _slot_window(key).orderBy(time)
    flagged_at = F.when(F.col(flag), F.col(time))
    meets_min_length = F.unix_micros("last_at") - F.unix_micros(
        "first_at"
    ) >= to_microseconds(min_length)

    def get_start_value(name: str) -> Column:
        return F.when(F.col("_starts"), F.col(name)).otherwise(
            F.lag(name).over(slot_window)
        )

    partial_runs = (
        readings.transform(_with_slot, key, time_slot(time, max(DAY, max_gap)))
        .withColumns(
            {
                "_starts": ~_close(F.lag(flagged_at).over(slot_window), time, max_gap),
                "_ends": ~_close(time, F.lead(flagged_at).over(slot_window), max_gap),
                "_number": F.row_number().over(slot_window),
                "_closes_slot": F.lead(time).over(slot_window).isNull(),
            }
        )
        .filter(F.col(flag) & (F.col("_starts") | F.col("_ends")))
        .withColumns(
            {
                "first_at": get_start_value(time),
                "_first_number": get_start_value("_number"),
            }
        )
        .filter("_ends")
        .select(
            key,
            "first_at",
            F.col(time).alias("last_at"),
            (F.col("_number") - F.col("_first_number") + 1).alias("readings"),
            (F.col("_first_number") == 1).alias("_opens_slot"),
            "_closes_slot",
        )
        .filter(F.col("_opens_slot") | F.col("_closes_slot") | meets_min_length)
    )

    key_window = Window.partitionBy(key).orderBy("first_at")
    prev_boundary_ts = F.lag(F.when(F.col("_closes_slot"), F.col("last_at"))).over(
        key_window
    )
    return (
        partial_runs.withColumn(
            "_continues",
            F.col("_opens_slot") & _close(prev_boundary_ts, "first_at", max_gap),
        )
        .withColumn("_run", F.count_if(~F.col("_continues")).over(key_window))
        .groupBy(key, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
        )
        .filter(meets_min_length)
        .drop("_run")
    )


def _build_skew_aware_slots(
    timestamps: DataFrame, slot: timedelta
) -> Callable[[Column], Column]:
    """Build a monotonic function from timestamp to slot id, given the key and timestamp of every row.

    A slot in which one key has too many rows for a single task is split at those rows' time quantiles.
    """
    num_splits = min(
        2 * int(timestamps.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SLOT_SPLITS,
    )
    key, time = timestamps.columns
    hashed = timestamps.select(
        F.hash(key, time_slot(time, slot)).alias("group"),
        F.unix_micros(time).alias("at"),
    )

    def get_quantiles(df: DataFrame, column: str) -> list[int]:
        return (
            df.agg(
                F.percentile_approx(column, [i / num_splits for i in range(num_splits)])
            ).first()[0]
            or []
        )

    # Only a skewed group can span two adjacent quantiles, so this detects skew without shuffling the rows.
    skewed_groups = {
        group
        for group, next_group in pairwise(get_quantiles(hashed, "group"))
        if group == next_group
    }
    if not skewed_groups:
        return lambda ts: time_slot(ts, slot)
    split_points = long_array(
        set(get_quantiles(hashed.filter(is_in("group", skewed_groups)), "at"))
    )
    return lambda ts: time_slot(ts, slot) + F.size(
        F.filter(split_points, lambda point: point <= F.unix_micros(ts))
    )


def _with_slot(rows: DataFrame, key: str, slot: Column) -> DataFrame:
    """Add ``_slot``, and a ``_hash`` of key and slot that windows use as their leading sort key.

    Spark sorts fastest when keys differ in their eight-byte sort prefix, which ids often share.
    """
    return rows.withColumn("_slot", slot).withColumn("_hash", F.hash(key, "_slot"))


def _slot_window(key: str) -> WindowSpec:
    return Window.partitionBy("_hash", key, "_slot")


def _close(earlier: Column | str, later: Column | str, max_gap: timedelta) -> Column:
    """Return whether both timestamps are non-null and at most ``max_gap`` apart."""
    return F.coalesce(
        F.unix_micros(later) - F.unix_micros(earlier) <= to_microseconds(max_gap),
        F.lit(False),
    )
