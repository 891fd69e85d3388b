"""Incremental loads and upserts produce the same results as a full rebuild."""

import pytest
from pyspark.sql import functions as F

from kickstand.dataset import open_dataset
from kickstand.jobs import daily_load, incremental_load, merges, restatement
from kickstand.operators import aggregates
from kickstand.tables import (
    CURRENT_RIDES,
    MARKET_SUMMARY,
    PUBLISHED_REVENUE,
    REPAIRS,
    RIDES,
    USERS,
    ZONE_KPI,
)
from tests.builders import day, repair, ride, user
from tests.compare import assert_rows, column, list_data_files, values


def test_late_delivery_rewrites_only_affected_partitions(frames, warehouse):
    initial_rides = [ride(ride_date=day(offset)) for offset in (-50, -2, -1)]
    late_rides = [
        ride(ride_date=day(-50)),
        ride(ride_date=day(-50), user_id="u2"),
        ride(start_zone_id=None),
    ]
    incremental_load.load_delivery(
        warehouse, RIDES, frames.rides(initial_rides), "first"
    )
    files_before = list_data_files(warehouse, ZONE_KPI)
    incremental_load.load_delivery(warehouse, RIDES, frames.rides(late_rides), "late")
    incremental_load.load_delivery(
        warehouse, REPAIRS, frames.repairs([repair()]), "late"
    )

    all_rides_df = frames.rides(initial_rides + late_rides)
    assert_rows(warehouse.read(ZONE_KPI), aggregates.zone_kpi(all_rides_df))
    assert_rows(
        warehouse.read(MARKET_SUMMARY),
        aggregates.market_summary(all_rides_df, frames.repairs([repair()])),
    )
    unchanged_partitions = {
        file.split("/")[-3]
        for file in files_before & list_data_files(warehouse, ZONE_KPI)
    }
    assert unchanged_partitions == {"kpi_date=2025-03-14", "kpi_date=2025-03-15"}


def test_delivery_is_loaded_exactly_once_after_partial_failure(
    frames, warehouse, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("made-up outage")

    def load():
        return incremental_load.load_delivery(
            warehouse, RIDES, frames.rides([ride()]), "monday", [ZONE_KPI]
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental_load, "refresh_days", raise_os_error)
        load()
    assert load()
    files_before = list_data_files(warehouse, RIDES.fact) | list_data_files(
        warehouse, ZONE_KPI
    )
    assert not load()
    assert (
        list_data_files(warehouse, RIDES.fact) | list_data_files(warehouse, ZONE_KPI)
        == files_before
    )
    assert column(warehouse.read(ZONE_KPI), "ride_count") == [1]


def test_delivery_removed_by_full_load_can_be_reloaded(frames, warehouse):
    for _ in range(2):
        daily_load.publish_facts(
            warehouse, {RIDES: frames.rides([ride(ride_id="exported")])}
        )
        assert incremental_load.load_delivery(
            warehouse, RIDES, frames.rides([ride()]), "monday", [ZONE_KPI]
        )
        assert column(warehouse.read(ZONE_KPI), "ride_count") == [2]


def test_out_of_order_retry_with_changed_rows_counts_each_rider_once(frames, warehouse):
    warehouse.put_batch(
        RIDES.fact, frames.rides([ride(), ride(ride_date=day(-3))]), "delivery-failed"
    )
    later_rides = [ride(), ride(ride_date=day(-3), user_id="u3")]
    corrected_rides = [ride(), ride(user_id="u2")]
    for delivery_name, rows in (("later", later_rides), ("failed", corrected_rides)):
        incremental_load.load_delivery(
            warehouse, RIDES, frames.rides(rows), delivery_name, [ZONE_KPI]
        )
    assert_rows(
        warehouse.read(ZONE_KPI),
        aggregates.zone_kpi(frames.rides(later_rides + corrected_rides)),
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_single_late_ride_does_not_shuffle_entire_date_partition(
    frames, warehouse, monkeypatch
):
    initial_df = frames.rides(
        ride(user_id=f"u{n}", scooter_id=f"s{n}") for n in range(5_000)
    )
    incremental_load.load_delivery(warehouse, RIDES, initial_df, "first", [ZONE_KPI])
    refreshed_dfs = []
    monkeypatch.setattr(
        warehouse, "replace_days", lambda table, rows, days: refreshed_dfs.append(rows)
    )
    incremental_load.load_delivery(
        warehouse, RIDES, frames.rides([ride(user_id="new")]), "late", [ZONE_KPI]
    )

    (row,) = refreshed_dfs[0].collect()
    assert (row.ride_count, row.unique_users, row.utilization_rate) == (
        5_001,
        5_001,
        5_001 / 5_000,
    )
    assert (
        0
        < count_shuffled_rows(refreshed_dfs[0]._jdf.queryExecution().executedPlan())
        < 20
    )


def test_correction_does_not_rewrite_other_files_in_same_month(frames, warehouse):
    merges.merge_rides(
        warehouse,
        frames.rides(ride(ride_id=f"r{n}", ride_date=day(-n)) for n in range(5)),
    )
    files_before = list_data_files(warehouse, CURRENT_RIDES)
    merges.merge_rides(
        warehouse,
        frames.rides([ride(ride_date=day(-1), fare_usd=9.0), ride(ride_id="new")]),
    )
    assert {
        file.split("/")[-3]
        for file in files_before - list_data_files(warehouse, CURRENT_RIDES)
    } == {"ride_date=2025-03-15"}
    assert warehouse.read(CURRENT_RIDES).count() == 6


def test_restatement_attributes_each_revenue_change_after_retry(
    spark, frames, warehouse, tmp_path, monkeypatch
):
    def run_restatement(*rides):
        rows = [
            ride(
                ride_id=ride_id,
                ride_date=day(ride_offset),
                fare_usd=fare,
                delivered_on=day(delivery_offset),
            )
            for ride_id, ride_offset, fare, delivery_offset in rides
        ]
        return restatement.run(
            spark, warehouse.root, frames.rides(rows), tmp_path / "out"
        ).drop("market_id")

    run_restatement(
        ("kept", -1, 0.1, -1),
        ("corrected", -1, 2.0, -1),
        ("moved", -40, 4.0, -1),
        ("idle", -2, None, -1),
    )
    updates = [
        ("corrected", -1, 2.2, 0),
        ("moved", -1, 5.0, 0),
        ("late", -1, 8.0, 0),
        ("kept", -1, 99.0, -9),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merges, "apply_ride_changes", lambda *_: 1 / 0)
        run_restatement(*updates)
    assert sorted(values(run_restatement(*updates))) == [
        (day(-40), 1, 0, 4.0, 0.0, 0.0, 0.0, -4.0),
        (day(-2), 1, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
        (day(-1), 2, 4, 2.1, 15.3, 8.0, 0.2, 5.0),
    ]
    assert set(
        values(run_restatement(*updates), "late_usd", "corrected_usd", "moved_usd")
    ) == {(0, 0, 0)}
    assert_rows(
        warehouse.read(PUBLISHED_REVENUE), [(day(-2), 1, 1, 0.0), (day(-1), 1, 4, 15.3)]
    )


def test_merge_rides_is_independent_of_batching(spark, awkward_folder, warehouse):
    rides_df = open_dataset(spark, awkward_folder).delivered(RIDES)
    for bucket in (2, 0, 1):
        merges.merge_rides(
            warehouse,
            rides_df.filter(
                F.pmod(F.hash("user_id", "started_at"), F.lit(3)) == bucket
            ),
        )

    def precedence_key(row):
        return [(value is not None, value) for value in (row[-1], *row[1:-1])]

    latest_by_ride_id = {
        row[0]: row for row in sorted(values(rides_df), key=precedence_key)
    }
    assert_rows(warehouse.read(CURRENT_RIDES), latest_by_ride_id.values())


def test_cross_month_correction_removes_ride_from_old_partition(frames, warehouse):
    original = ride(ride_date=day(-20), delivered_on=day(-20))
    merges.merge_rides(
        warehouse,
        frames.rides([original, ride(ride_id="bystander", ride_date=day(-60))]),
    )
    correction_df = frames.rides([ride(ride_date=day(-1), fare_usd=None)])
    assert merges.merge_rides(warehouse, correction_df) == [day(-20)]
    assert_rows(
        warehouse.read(CURRENT_RIDES).select("ride_id", "ride_date", "fare_usd"),
        [("r1", day(-1), None), ("bystander", day(-60), 2.0)],
    )

    files_before = list_data_files(warehouse, CURRENT_RIDES)
    assert (
        merges.merge_rides(warehouse, correction_df.union(frames.rides([original])))
        == []
    )
    assert list_data_files(warehouse, CURRENT_RIDES) == files_before


def test_retry_completes_interrupted_cross_partition_move(frames, warehouse):
    correction = ride(ride_date=day(-1))
    warehouse.replace(
        CURRENT_RIDES,
        frames.rides([ride(ride_date=day(-20), delivered_on=day(-20)), correction]),
    )
    merges.merge_rides(warehouse, frames.rides([correction]))
    assert_rows(warehouse.read(CURRENT_RIDES), frames.rides([correction]))


def test_merge_riders_upserts_without_deleting(frames, warehouse):
    existing_users = [
        user("same"),
        user("later"),
        user("undated", first_ride_date=None),
        user("absent", segment=None),
    ]
    warehouse.replace(USERS, frames.users(existing_users))
    rides_df = frames.rides(
        ride(user_id=user_id, ride_date=day(offset), market_id=market_id)
        for user_id, offset, market_id in [
            ("same", -40, 1),
            ("later", 0, 9),
            ("undated", -40, 1),
            ("stranger", -5, 7),
            ("stranger", -5, 6),
            ("stranger", -1, 2),
            (None, 0, 1),
        ]
    )
    expected = [
        ("same", 1, "returning", day(-60), day(-30), "unchanged"),
        ("later", 1, "returning", day(-60), day(0), "updated"),
        ("undated", 1, "returning", day(-40), day(-30), "updated"),
        ("absent", 1, None, day(-60), day(-30), "unchanged"),
        ("stranger", 6, "new", day(-5), day(-1), "inserted"),
    ]
    assert_rows(merges.merge_riders(warehouse, rides_df), expected)
    assert set(column(merges.merge_riders(warehouse, rides_df), "merge_action")) == {
        "unchanged"
    }
    assert_rows(warehouse.read(USERS), [row[:-1] for row in expected])
