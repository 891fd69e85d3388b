"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kickstand import tables
from kickstand.dataset import open_dataset
from kickstand.jobs import (
    anomaly_detection,
    daily_load,
    dry_run,
    exports,
    incremental_load,
    landing_load,
    merges,
    morning,
    restatement,
    setup,
    weekly_report,
)
from kickstand.operators.aggregates import get_dependent_aggregates
from kickstand.operators.anomalies import DEFAULT_SENSITIVITY, Sensitivity
from kickstand.parameters import ParameterError, Parameters
from kickstand.periods import Period, utc_today
from kickstand.plans import analyst_sql, catalog, saved_sql
from kickstand.session import build_session, local_settings
from kickstand.sources import csv_files
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming import facts, fleet, repairs
from kickstand.streaming.plumbing import arrivals

MAX_DISPLAY_ROWS = 100

# Maps each streaming job name to its entry point and input feeds.
STREAMS = {
    "rides": (facts.keep_aggregates, tables.RIDES),
    "distinct-rides": (
        partial(
            facts.ingest_rides, aggregates=get_dependent_aggregates(tables.RIDES.fact)
        ),
        tables.RIDES,
    ),
    "snapshots": (
        partial(facts.keep_aggregates, feed=tables.SNAPSHOTS),
        tables.SNAPSHOTS,
    ),
    "idle-hours": (fleet.keep_idle_hours, tables.SNAPSHOTS),
    "fleet-state": (fleet.keep_fleet_state, tables.SNAPSHOTS),
    "rebalancing": (fleet.keep_rebalancing_scores, tables.RIDES, tables.SNAPSHOTS),
    "repair-alerts": (repairs.keep_alerts, tables.REPAIRS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the process arguments) and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    settings = local_settings() if options.local else None
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        result_df = options.command(spark, options)
    except (ParameterError, catalog.UnknownQueryError) as exc:
        parser.error(str(exc))
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _cmd_setup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create missing tables and seed the markets table if it is empty."""
    markets_df = csv_files.read_typed(spark, options.markets, tables.MARKETS.fields)
    rates_df = (
        csv_files.read_typed(spark, options.rates, tables.USD_RATES.fields)
        if options.rates
        else None
    )
    return setup.count_table_rows(
        setup.initialize_warehouse(spark, options.warehouse, markets_df, rates_df)
    )


def _cmd_migrate(spark: SparkSession, options: Namespace) -> None:
    """Widen stored column types to match the declared schema."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in filter(warehouse.has, (*tables.STAR_SCHEMA, *tables.SIDE_TABLES)):
        setup.widen_columns(warehouse, table)


def _cmd_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the warehouse from a directory of CSV files and validate the result."""
    return daily_load.run(
        spark,
        options.raw,
        options.warehouse,
        strict=options.strict,
        run_id=options.run_id,
    )


def _cmd_load_stage(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a single stage of the full load as a scheduler task."""
    warehouse = Warehouse(spark, options.warehouse)
    return daily_load.run_stage(
        options.stage, warehouse, options.raw, strict=options.strict
    )


def _cmd_dry_run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show how many fact rows a full load would add and remove on each day, without loading."""
    preview = dry_run.run(spark, options.raw, options.warehouse)
    preview.findings.show(truncate=False)
    return (
        csv_files.export(preview.changes, options.output)
        if options.output
        else preview.changes
    )


def _cmd_stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the staging tables with the valid deliveries from a landing table of raw text lines."""
    lines_df = spark.read.schema(tables.LANDING_LINES.schema).parquet(options.lines)
    return landing_load.stage_deliveries(lines_df, Warehouse(spark, options.warehouse))


def _cmd_publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the facts and aggregates from the staging tables and validate the result."""
    return daily_load.load(
        Warehouse(spark, options.warehouse), records={}, strict=options.strict
    )


def _cmd_totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the row count and a control total of every loaded table."""
    return daily_load.compute_control_totals(Warehouse(spark, options.warehouse))


def _cmd_add(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load a directory of CSV files into the facts and refresh aggregates for the affected dates."""
    warehouse = Warehouse(spark, options.warehouse)
    for feed, df in daily_load.read_feeds(spark, options.raw).items():
        incremental_load.load_delivery(warehouse, feed, df, options.delivery)


def _cmd_morning(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load CSV files, detect yesterday's anomalies and, on Mondays, write the weekly report."""
    deliveries = daily_load.read_feeds(spark, options.raw)
    return morning.run(
        spark,
        options.date or utc_today(),
        deliveries,
        options.warehouse,
        options.output,
    )


def _cmd_merge_rides(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert late and corrected rides, restate published revenue and report the differences."""
    rides_df = incremental_load.add_delivery_date(
        daily_load.read_feed(spark, options.rides, tables.RIDES)
    )
    reconciliation_df = restatement.run(
        spark, options.warehouse, rides_df, options.output
    )
    return reconciliation_df.filter(
        "reported_rides <> restated_rides OR reported_usd <> restated_usd"
    )


def _cmd_merge_riders(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert riders from the stored rides, updating their first and last ride dates."""
    warehouse = Warehouse(spark, options.warehouse)
    return (
        merges.merge_riders(warehouse, warehouse.read(tables.RIDES.fact))
        .groupBy("merge_action")
        .count()
    )


def _cmd_export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the crew move plan, the win-back lists or pseudonymized copies of rides and riders."""
    data = open_dataset(spark, options.warehouse)
    params = Parameters.from_assignments(utc_today(), options.params)
    if options.what == "move-plan":
        return exports.move_plan(data, options.output, params.target_date)
    if options.what == "winback":
        return exports.export_winback_lists(
            data, options.output, params.as_of_date, params.inactive_days
        )
    return exports.export_pseudonymized_tables(data, options.output)[0]


def _cmd_detect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Detect anomalies for one day and append them to the log and the digest."""
    data = open_dataset(spark, options.warehouse)
    warehouse = Warehouse(spark, options.warehouse)
    return anomaly_detection.run(
        data, warehouse, options.date, sensitivity=_build_sensitivity(options)
    )


def _cmd_rescore(spark: SparkSession, options: Namespace) -> None:
    """Rerun anomaly detection from a date onward and replace the log entries for those days."""
    data = open_dataset(spark, options.warehouse)
    warehouse = Warehouse(spark, options.warehouse)
    anomaly_detection.rescore(
        data,
        warehouse,
        Period(first=options.since),
        sensitivity=_build_sensitivity(options),
    )


def _build_sensitivity(options: Namespace) -> Sensitivity:
    return Sensitivity(options.lookback, options.threshold, options.high)


def _cmd_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates tables from Parquet files arriving in an inbox directory."""
    job, *feeds = STREAMS[options.job]
    sources = (
        arrivals(spark, options.inbox, feed, options.max_files) for feed in feeds
    )
    job(
        *sources, Warehouse(spark, options.warehouse), every=options.every
    ).awaitTermination()


def _cmd_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the weekly report."""
    params = Parameters.from_assignments(options.date or utc_today(), options.params)
    report_dfs = weekly_report.write_all(
        open_dataset(spark, options.warehouse), options.output, params
    )
    return report_dfs["market_summary"]


def _cmd_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a catalog query."""
    return catalog.run(
        spark, options.warehouse, options.name, options.params, options.output
    )


def _cmd_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse tables."""
    param_types, param_values = analyst_sql.parse_typed_assignments(options.params)
    result_df = analyst_sql.run(
        open_dataset(spark, options.warehouse),
        options.statement,
        param_types,
        param_values,
    )
    return csv_files.export(result_df, options.output) if options.output else result_df


def _cmd_saved(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a saved SQL file by name, with the standard defaults for its parameters."""
    data = open_dataset(spark, options.warehouse)
    return saved_sql.run(
        data, options.queries, options.name, options.params, options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kickstand", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine, tuned for small data"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., DataFrame | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.set_defaults(command=handler)
        return subparser

    setup_parser = add_command("setup", _cmd_setup)
    setup_parser.add_argument("--markets", required=True, help="a CSV file of markets")
    setup_parser.add_argument("--rates", help="a CSV file of each market's USD rate")
    add_command("migrate", _cmd_migrate)
    add_command("totals", _cmd_totals)

    load_parser = add_command("load", _cmd_load)
    add_parser = add_command("add", _cmd_add)
    dry_run_parser = add_command("dry-run", _cmd_dry_run)
    morning_parser = add_command("morning", _cmd_morning)
    for subparser in (load_parser, add_parser, dry_run_parser, morning_parser):
        subparser.add_argument("raw", help="the folder of delivered CSV files")
    load_stage_parser = add_command("load-stage", _cmd_load_stage)
    load_stage_parser.add_argument("stage", choices=daily_load.STAGES)
    load_stage_parser.add_argument(
        "--raw", help="the folder of delivered CSV files, for the first three stages"
    )
    add_command("stage", _cmd_stage).add_argument(
        "lines", help="a Parquet table of landed lines"
    )
    for subparser in (
        load_parser,
        load_stage_parser,
        add_command("publish", _cmd_publish),
    ):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on any quality finding"
        )
    load_parser.add_argument(
        "--run-id", help="reuse it to resume a failed run at the failed stage"
    )
    add_parser.add_argument(
        "--delivery", required=True, help="its name; each name is loaded only once"
    )
    morning_parser.add_argument(
        "output", help="the folder that holds the digest and the reports"
    )
    morning_parser.add_argument(
        "--date", type=date.fromisoformat, help="by default today"
    )

    add_command("merge-riders", _cmd_merge_riders)
    merge_parser = add_command("merge-rides", _cmd_merge_rides)
    export_parser = add_command("export", _cmd_export)
    merge_parser.add_argument(
        "rides", help="a CSV file of new, late and corrected rides"
    )
    export_parser.add_argument(
        "what", choices=("move-plan", "winback", "pseudonymized")
    )
    for subparser in (merge_parser, export_parser):
        subparser.add_argument("output", help="the folder to write into")

    detect_parser = add_command("detect", _cmd_detect)
    rescore_parser = add_command("rescore", _cmd_rescore)
    detect_parser.add_argument(
        "--date", type=date.fromisoformat, help="by default yesterday"
    )
    rescore_parser.add_argument("--since", type=date.fromisoformat, required=True)
    for subparser in (detect_parser, rescore_parser):
        subparser.add_argument(
            "--lookback",
            type=int,
            default=DEFAULT_SENSITIVITY.lookback,
            help="days in a baseline",
        )
        subparser.add_argument(
            "--threshold",
            type=float,
            default=DEFAULT_SENSITIVITY.threshold,
            help="least |z| to log",
        )
        subparser.add_argument(
            "--high",
            type=float,
            default=DEFAULT_SENSITIVITY.high,
            help="least |z| that is severe",
        )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("inbox", help="a folder with one sub-folder per feed")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '15 minutes'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    report_parser = add_command("report", _cmd_report)
    query_parser = add_command("query", _cmd_query)
    sql_parser = add_command("sql", _cmd_sql)
    report_parser.add_argument(
        "output", help="the folder that holds the reports of all dates"
    )
    report_parser.add_argument(
        "--date", type=date.fromisoformat, help="by default today"
    )
    query_parser.add_argument(
        "name", help=f"one of these, or its prefix: {', '.join(catalog.QUERIES)}"
    )
    sql_parser.add_argument(
        "statement", help="a statement, with :name wherever a parameter goes"
    )
    saved_parser = add_command("saved", _cmd_saved)
    saved_parser.add_argument("queries", help="a folder of .sql files")
    saved_parser.add_argument("name", help="the name of one of them, or its prefix")
    for subparser in (
        report_parser,
        query_parser,
        sql_parser,
        saved_parser,
        export_parser,
    ):
        metavar = "NAME:TYPE=VALUE" if subparser is sql_parser else "KEY=VALUE"
        subparser.add_argument("-p", "--params", nargs="*", default=[], metavar=metavar)
    for subparser in (query_parser, sql_parser, saved_parser, dry_run_parser):
        subparser.add_argument(
            "-o", "--output", help="a new folder to save the whole result in, as CSV"
        )
    return parser
