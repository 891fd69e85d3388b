"""Load one delivery into the fact tables and refresh the aggregates for the affected dates."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.literals import is_in
from kickstand.operators import ride_totals
from kickstand.operators.aggregates import AGGREGATE_SPECS, get_dependent_aggregates
from kickstand.periods import utc_today
from kickstand.session import run_concurrently
from kickstand.sources.warehouse import Warehouse, collect_distinct_dates
from kickstand.tables import RIDES, Feed, Table

log = logging.getLogger(__name__)


def load_delivery(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    delivery: str,
    aggregates: Iterable[Table] | None = None,
) -> bool:
    """Load the named delivery unless already loaded since the last full load, and return whether it ran.

    A partially failed delivery is safe to retry.
    """
    batch_id = f"delivery-{delivery}"
    did_run = warehouse.once(
        feed.fact,
        batch_id,
        lambda: add_batch(warehouse, feed, df, batch_id, aggregates),
    )
    log.info(
        "Delivery %s of %s %s",
        delivery,
        feed.name,
        "loaded" if did_run else "had already been loaded",
    )
    return did_run


def add_batch(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    batch_id: str,
    aggregates: Iterable[Table] | None = None,
) -> None:
    """Write a named batch to a fact table and refresh ``aggregates`` for the batch's dates.

    ``aggregates`` defaults to every aggregate that depends on the fact table. This operation is idempotent.
    """
    tables = [feed.fact, feed.arrivals]
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.put_batch(table, add_delivery_date(df), batch_id),
        tables,
    )
    days = warehouse.batch_days(feed.fact, batch_id)
    ride_batch_id = batch_id if feed is RIDES else None
    refresh_days(
        warehouse,
        get_dependent_aggregates(feed.fact) if aggregates is None else aggregates,
        days,
        ride_batch_id,
    )


def add_delivery_date(df: DataFrame) -> DataFrame:
    """Default ``delivered_on`` to today's UTC date where it is missing or null."""
    delivered_on = (
        F.col("delivered_on") if "delivered_on" in df.columns else F.lit(None)
    )
    return df.withColumn("delivered_on", F.coalesce(delivered_on, F.lit(utc_today())))


def refresh_days(
    warehouse: Warehouse,
    aggregates: Iterable[Table],
    days: Collection[date],
    ride_batch_id: str | None = None,
) -> None:
    """Refresh the aggregates for the given days from the stored facts, with no lookback limit.

    Aggregates with exact distinct counts merge the batch ``ride_batch_id`` into their stored totals. The
    others are recomputed, which shuffles at most one row per group and task.
    """

    def read_fact(fact: Table) -> DataFrame:
        return warehouse.read_days(fact, days)

    def refresh_aggregate(aggregate: Table) -> None:
        spec = AGGREGATE_SPECS[aggregate]
        totals_df = (
            _compute_ride_totals(warehouse, aggregate, days, ride_batch_id)
            if spec.ride_keys
            else None
        )
        warehouse.replace_days(aggregate, spec.build(read_fact, totals_df), days)

    run_concurrently(warehouse.spark, refresh_aggregate, aggregates if days else ())


def _compute_ride_totals(
    warehouse: Warehouse, aggregate: Table, days: Collection[date], batch_id: str | None
) -> DataFrame:
    """Compute the totals of all stored rides for the given days.

    A day's stored totals are updated incrementally if their ride count matches the rides outside the batch.
    Otherwise, such as after a batch replay or an earlier partial failure, that day is fully recomputed.
    """
    keys = AGGREGATE_SPECS[aggregate].ride_keys
    date_col = aggregate.date_column
    stored_df = warehouse.read_days(aggregate, days)
    prior_rides_df = warehouse.read_days(RIDES.fact, days, batch_id)
    counts_df = stored_df.select(date_col, "totals.rides").union(
        prior_rides_df.select("ride_date", F.lit(-1))
    )
    stale_days = collect_distinct_dates(
        counts_df.groupBy(date_col)
        .agg(F.sum("rides").alias("rides"))
        .filter("rides <> 0"),
        date_col,
    )

    valid_days = set(days).difference(stale_days)
    totals_df = stored_df.filter(is_in(date_col, valid_days)).select(*keys, "totals")
    if batch_id is not None:
        batch_df = warehouse.read_batch(RIDES.fact, batch_id)
        is_valid_day = is_in("ride_date", valid_days)
        totals_df = ride_totals.add(
            totals_df,
            batch_df.filter(is_valid_day),
            prior_rides_df.filter(is_valid_day),
            keys,
        )
    if stale_days:
        totals_df = totals_df.unionByName(
            ride_totals.of(warehouse.read_days(RIDES.fact, stale_days), keys)
        )
    return totals_df
