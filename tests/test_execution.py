"""Tests for the query plan and execution properties needed to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kickstand import session
from kickstand.dataset import WarehouseDataset
from kickstand.periods import Period
from kickstand.plans import (
    analyst_sql,
    business,
    catalog,
    finance,
    monitoring,
    warehousing,
)
from kickstand.sources import scratch
from kickstand.tables import RIDES
from tests.builders import TODAY, day, ride, write_extract


@pytest.fixture
def plan_of(capsys, configured):
    configured("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", catalog.QUERIES)
def test_queries_run_on_empty_input_without_broadcast(
    spark, empty_folder, plan_of, configured, monkeypatch, name
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", -1)
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = catalog.run(spark, empty_folder, name, today=TODAY)
    assert not re.findall(
        "Broadcast|CartesianProduct|BatchEvalPython", plan_of(result_df)
    )
    assert len(result_df.collect()) == {
        "quality_gate": 5,
        "dq_empty_tables": 3,
        "dq_orphan_keys": 11,
    }.get(name, 0)


def test_plan_uses_predicate_pushdown_column_pruning_and_broadcast_joins(
    spark, sample_folder, plan_of
):
    plan = plan_of(business.top_zones_by_revenue(spark, sample_folder))
    assert (
        "GreaterThanOrEqual(ride_date,2025-02-14), LessThanOrEqual(ride_date,2025-03-16)"
        in plan
    )
    assert (
        "ReadSchema: struct<market_id:bigint,start_zone_id:bigint,fare_usd:double,ride_date:date>"
        in plan
    )
    assert "SortMergeJoin" not in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query", [finance.ride_pricing, warehousing.parsed_repair_times]
)
def test_row_level_queries_do_not_shuffle(
    spark, sample_folder, plan_of, configured, query
):
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hashpartitioning" not in plan_of(query(spark, sample_folder))


def test_unused_aggregate_measures_are_pruned(spark, sample_folder, plan_of):
    plan = plan_of(monitoring.ride_volume_drops(spark, sample_folder))
    assert "ReadSchema: struct<market_id:bigint,ride_date:date>" in plan
    assert "Expand" not in plan and "maintenance.parquet" not in plan


def test_date_filters_prune_fact_partitions_in_dataframe_and_sql_reads(
    frames, warehouse, plan_of
):
    warehouse.replace(
        RIDES.fact, frames.rides(ride(ride_date=day(offset)) for offset in (0, -9, -60))
    )
    recent_df = warehouse.read(RIDES.fact, Period.ending(TODAY, 7))
    assert {file.split("/")[-3] for file in recent_df.inputFiles()} == {
        "ride_date=2025-03-16"
    }
    sql_df = analyst_sql.execute_statement(
        WarehouseDataset(warehouse),
        "SELECT * FROM fact_rides WHERE ride_date = :d",
        {"d": TODAY},
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ride_date#\d+ = 2025-03-16", plan_of(sql_df)
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.stored(spark.range(3), "numbers").inputFiles()
    )
    assert scratch.checkpoint_rows(spark.range(3)).agg(F.sum("id")).first()[0] == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    completed_counts = []

    def count_rows(divisor):
        completed_counts.append(spark.range(12 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, count_rows, [0, 3, 4])
    assert sorted(completed_counts) == [3, 4]
