"""Data quality checks on the published fact tables, and diagnostics for investigating failures."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.rules import is_missing_fare
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import stored


def checks(rides: DataFrame, snapshots: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return five check results: duplicate ride ids, missing fares, and each fact table's row count."""
    duplicate_count = F.count("*") - F.count_distinct("ride_id")
    missing_fare_count = F.count_if(is_missing_fare())
    ride_checks = F.array(
        _check_result(
            "duplicate_ride_ids", "rides", duplicate_count, duplicate_count == 0
        ),
        _check_result(
            "null_or_zero_fares", "rides", missing_fare_count, missing_fare_count == 0
        ),
        _not_empty_check("rides"),
    )
    return (
        rides.agg(ride_checks.alias("findings"))
        .select(F.inline("findings"))
        .unionByName(
            check_not_empty({"scooter_status": snapshots, "maintenance": repairs})
        )
    )


def check_not_empty(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return one check result per table, which reports its row count and passes if it has any rows."""
    results = (
        df.agg(_not_empty_check(table_name).alias("finding")).select("finding.*")
        for table_name, df in tables_by_name.items()
    )
    return reduce(DataFrame.unionByName, results)


def find_duplicate_rides(rides: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return ride ids that occur more than once. Multiple versions mean the duplicates conflict.

    The ids are counted first, so that full rows are shuffled only for the few duplicated ids.
    """
    id_counts = arrivals.groupBy("ride_id").agg(
        (F.count("*") - 1).alias("surplus_rows"),
        F.min("delivered_on").alias("first_delivered"),
        F.max("delivered_on").alias("last_delivered"),
    )
    id_counts = stored(id_counts.filter(F.col("surplus_rows") > 0), "repeated-rides")
    versions = rides.join(
        broadcast_if_small(id_counts), "ride_id", "left_semi"
    ).distinct()
    return id_counts.join(
        versions.groupBy("ride_id").agg(F.count("*").alias("versions")), "ride_id"
    ).select("ride_id", "surplus_rows", "versions", "first_delivered", "last_delivered")


def find_invalid_fares(rides: DataFrame) -> DataFrame:
    """Return each market and date that has rides with a null or zero fare."""
    return (
        rides.groupBy("market_id", "ride_date")
        .agg(
            F.count("*").alias("rides"),
            F.count_if(F.col("fare_usd").isNull()).alias("null_fares"),
            F.count_if(F.col("fare_usd") == 0).alias("zero_fares"),
            (F.count_if(is_missing_fare()) / F.count("*")).alias("invalid_share"),
        )
        .filter(F.col("invalid_share") > 0)
    )


def count_orphan_keys(
    table_name: str, fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """For each foreign key of a fact table, count the rows an inner join to its dimension would drop.

    ``dimensions`` maps a foreign key column to the dimension whose first column it references. The
    fact table is scanned once and aggregated to its distinct key values before matching.
    """
    key_columns = list(dimensions)
    column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in key_columns)
    )
    fact_keys = (
        fact.groupingSets([[column] for column in key_columns], *key_columns)
        .agg(column_name.alias("column_name"), F.count("*").alias("rows"))
        .select(
            "column_name",
            F.coalesce(*(F.col(column).cast("string") for column in key_columns)).alias(
                "value"
            ),
            "rows",
        )
    )
    dimension_keys = [
        dimension.select(
            F.lit(column).alias("column_name"),
            dimension[0].cast("string").alias("value"),
            F.lit(True).alias("known"),
        )
        for column, dimension in dimensions.items()
    ]
    # Placeholder rows keep every column in the output even when the fact and its dimension are both empty.
    placeholders = fact.sparkSession.range(1).select(
        F.explode(F.lit(key_columns)).alias("column_name")
    )

    all_keys = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [fact_keys, *dimension_keys, placeholders],
    )
    row_count, value = F.col("rows"), F.col("value")
    is_orphan = value.isNotNull() & F.col("known").isNull()
    return (
        all_keys.groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"), F.bool_or("known").alias("known"))
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
        .fillna(0)
    )


def profile_arrival_lag(
    table_name: str, delivered: DataFrame, date_column: str
) -> DataFrame:
    """Count each market's rows by arrival lag in days, with the cumulative share received.

    This shows how complete the previous day is when it is scored, and how far back to rescore.
    """
    market_window = Window.partitionBy("market_id")
    days_late = F.datediff("delivered_on", date_column).alias("days_late")
    completeness = F.sum("row_count").over(market_window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(market_window)
    return (
        delivered.groupBy(F.lit(table_name).alias("table_name"), "market_id", days_late)
        .agg(F.count("*").alias("row_count"))
        .withColumn("share_complete", completeness)
    )


def profile_by_month(table_name: str, fact: DataFrame, date_column: str) -> DataFrame:
    """Return the row count, date range and scooter count per month and market, to reconcile a publish."""
    month_key = F.year(date_column) * 100 + F.month(date_column)
    return fact.groupBy(
        F.lit(table_name).alias("table_name"), month_key.alias("month_key"), "market_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        F.count_distinct("scooter_id").alias("scooters"),
    )


def _check_result(
    check_name: str, table_name: str, observed: Column, passed: Column
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        observed.alias("observed"),
        passed.alias("passed"),
    )


def _not_empty_check(table_name: str) -> Column:
    return _check_result("not_empty", table_name, F.count("*"), F.count("*") > 0)
