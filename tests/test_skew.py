"""Rows for a heavily skewed key are distributed across multiple partitions."""

import pytest
from pyspark.sql import functions as F

from kickstand import session
from kickstand.functions.clock import HOUR
from kickstand.operators import timelines
from kickstand.operators.ranking import with_row_number
from kickstand.operators.skew import salted_join
from tests.compare import assert_rows, column

ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def plain_shuffles(configured, monkeypatch):
    """Disable broadcast joins and partition coalescing so small inputs shuffle like large ones."""
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", -1)
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def events(spark):
    """Return skewed events at ten-minute intervals: 70% have key 0 and 20% have a null key."""
    key = F.when(F.col("id") % 10 < 7, 0).when(F.col("id") % 10 == 7, F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=8).select(
        "id", key.alias("key"), F.timestamp_seconds(F.col("id") * 600).alias("time")
    )


def assert_balanced_partitions(df):
    partition_sizes = column(
        df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.max(F.hash("*"))
        ),
        "n",
    )
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_partitions_and_matches_unsalted_join(spark, events, how):
    dimension_df = spark.range(0, ROW_COUNT, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    joined_df = salted_join(events, dimension_df, "key", how)
    assert_balanced_partitions(joined_df)
    assert_rows(joined_df, events.join(dimension_df, "key", how))


def test_with_previous_balances_partitions(events):
    assert_balanced_partitions(
        timelines.with_previous(events, "id", key="key", time="time")
    )


def test_as_of_join_balances_partitions(events):
    readings_df = events.select("key", F.col("time").alias("seen"))
    assert_balanced_partitions(
        timelines.as_of_join(
            events,
            readings_df,
            key="key",
            event_time="time",
            reading_time="seen",
            max_age=HOUR,
        )
    )


def test_burst_within_one_hour_is_balanced_and_correct_across_partitions(spark):
    burst_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "0 AS key", "timestamp_millis(id) AS time"
    )
    readings_df = burst_df.filter("id % 5000 = 0").select(
        "key", F.col("time").alias("seen"), F.col("id").alias("reading")
    )
    lagged_df = timelines.with_previous(burst_df, "id", key="key", time="time")
    as_of_df = timelines.as_of_join(
        burst_df,
        readings_df,
        key="key",
        event_time="time",
        reading_time="seen",
        max_age=HOUR,
    )
    for df, expected_condition in (
        (lagged_df, "coalesce(previous, -1) = id - 1"),
        (as_of_df, "reading = id - id % 5000"),
    ):
        assert_balanced_partitions(df)
        assert df.filter(expected_condition).count() == ROW_COUNT


def test_interval_join_balances_partitions(events):
    open_intervals_df = events.filter("id < 3").selectExpr(
        "key", "time AS start", "CAST(NULL AS TIMESTAMP) AS end"
    )
    assert_balanced_partitions(
        timelines.interval_join(
            events, open_intervals_df, key="key", time="time", start="start", end="end"
        )
    )


def test_with_row_number_balances_partitions(events):
    assert_balanced_partitions(
        with_row_number(events, "place", key="key", order=["id"])
    )
