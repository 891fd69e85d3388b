"""The weekly report: a market summary, a zone heatmap and the field teams' rebalancing lists.

Each is written as CSV under ``report_date=<today>`` in the output folder, ready for a spreadsheet or
a dashboard. A rerun overwrites only the outputs for its own report date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.dataset import Dataset
from kickstand.operators import rebalancing, reports
from kickstand.operators.lookups import (
    filter_by_country,
    filter_by_markets,
    get_first_market_per_country,
    get_markets_in_countries,
)
from kickstand.parameters import Parameters
from kickstand.periods import Period, utc_today
from kickstand.session import run_concurrently
from kickstand.sources import csv_files, files
from kickstand.sources.scratch import checkpoint_rows


def run(
    data: Dataset,
    output_folder: files.Location,
    report_date: date | None = None,
    **overrides: object,
) -> dict[str, DataFrame]:
    """Write the report for ``report_date`` (today by default) and return each section as written.

    ``overrides`` set other ``Parameters``, such as the heatmap's ``market_code``.
    """
    return write_all(
        data, output_folder, Parameters.for_day(report_date or utc_today(), **overrides)
    )


def write_all(
    data: Dataset, output_folder: files.Location, params: Parameters
) -> dict[str, DataFrame]:
    """Write the three report sections concurrently and return each as written."""
    writers = {
        "market_summary": write_market_summary,
        "zone_heatmap": write_zone_heatmap,
        "rebalancing": write_crew_lists,
    }
    written_dfs = run_concurrently(
        data.spark, lambda write: write(data, output_folder, params), writers.values()
    )
    return dict(zip(writers, written_dfs))


def market_summary(data: Dataset, params: Parameters) -> DataFrame:
    """Return one summary row per city for the report period."""
    return reports.build_city_summary(
        data.market_summary(params.report_period), data.markets()
    )


def zone_heatmap(data: Dataset, params: Parameters) -> DataFrame:
    """Return the report period's top zones in the country given by ``market_code``."""
    zone_kpi_df = filter_by_country(
        data.zone_kpi(params.report_period), data.markets(), params.market_code
    )
    return reports.zone_heatmap(zone_kpi_df, data.zones())


def rank_priority_zones(
    data: Dataset, params: Parameters, countries: Sequence[str]
) -> DataFrame:
    """Rank zones by rebalancing priority on the target date, for one market per country."""
    markets_df = get_markets_in_countries(data.markets(), *countries)
    if params.market_id is not None:
        markets_df = markets_df.filter(F.col("market_id") == params.market_id)
    day = Period.day(params.target_date)
    supply_df = filter_by_markets(data.idle_hours(day), markets_df)
    demand_df = filter_by_markets(data.zone_kpi(day), markets_df)
    activity_df = rebalancing.zone_activity(supply_df, demand_df)
    scored_df = rebalancing.score_zones(
        activity_df, get_first_market_per_country(markets_df), data.zones()
    )
    return rebalancing.rank_priorities(scored_df, params.limit)


def build_crew_lists(
    data: Dataset, params: Parameters, countries: Sequence[str]
) -> DataFrame:
    """Format the output of ``rank_priority_zones`` for the field teams."""
    return rebalancing.crew_lists(
        rank_priority_zones(data, params, countries), data.markets()
    )


def write_market_summary(
    data: Dataset, output_folder: files.Location, params: Parameters
) -> DataFrame:
    """Write the market summary and return the written rows."""
    return _save(
        market_summary(data, params), _path(output_folder, params, "market_summary")
    )


def write_zone_heatmap(
    data: Dataset, output_folder: files.Location, params: Parameters
) -> DataFrame:
    """Write the heatmap to a path suffixed with its country code and return the written rows."""
    name = f"zone_heatmap_{params.market_code}"
    return _save(zone_heatmap(data, params), _path(output_folder, params, name))


def write_crew_lists(
    data: Dataset, output_folder: files.Location, params: Parameters
) -> DataFrame:
    """Rank zones for all crew countries in one pass, then write one list per country, even if it is empty."""
    crew_lists_df = checkpoint_rows(
        build_crew_lists(data, params, params.crew_countries)
    )

    def write_country_list(country: str) -> DataFrame:
        path = _path(output_folder, params, f"rebalancing_{country}_{params.today}")
        return _save(crew_lists_df.filter(F.col("country_code") == country), path)

    written_df = crew_lists_df.limit(0)
    for country_df in run_concurrently(
        data.spark, write_country_list, sorted(set(params.crew_countries))
    ):
        written_df = written_df.unionByName(country_df)
    return written_df.orderBy("country_code", "priority")


def _path(output_folder: files.Location, params: Parameters, name: str) -> str:
    return files.join(
        output_folder, f"report_date={params.today}", files.validate_path_segment(name)
    )


def _save(df: DataFrame, path: str) -> DataFrame:
    return csv_files.export(df, path, mode="overwrite")
