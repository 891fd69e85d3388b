"""Queries for the weekly report and its sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.dataset import open_dataset
from kickstand.jobs import weekly_report
from kickstand.operators.lookups import CITY_COLUMNS
from kickstand.parameters import PINNED_PARAMETERS, Parameters
from kickstand.sources import scratch


def weekly_market_summary(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Summarize rides, revenue, riders and repairs per city over the report period."""
    return weekly_report.market_summary(open_dataset(spark, folder), params)


def zone_heatmap(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return a country's top 30 zones by revenue over the report period, with their utilization."""
    return weekly_report.zone_heatmap(open_dataset(spark, folder), params)


def crew_list(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Return the highest-priority zones for scooter removal by a country's field crew."""
    ranked = weekly_report.build_crew_lists(
        open_dataset(spark, folder), params, [params.market_code]
    )
    return ranked.drop("country_code", "priority", "zone_id")


def saved_crew_lists(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Write a rebalancing list for each country with a crew and read the lists back."""
    output_folder = scratch.new_scratch_path(spark, "report")
    return weekly_report.write_crew_lists(
        open_dataset(spark, folder), output_folder, params
    )


def saved_weekly_report(
    spark: SparkSession, folder: str, params: Parameters = PINNED_PARAMETERS
) -> DataFrame:
    """Write the full weekly report and read its market summary back."""
    output_folder = scratch.new_scratch_path(spark, "report")
    sections = weekly_report.write_all(
        open_dataset(spark, folder), output_folder, params
    )
    return sections["market_summary"].orderBy(F.desc("revenue_usd"), *CITY_COLUMNS)
