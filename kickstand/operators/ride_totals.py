"""Sums and exact distinct counts for the daily ride aggregates, with support for incremental updates.

``keys`` maps each grouping column of the totals to its source column in the rides.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.exact import total, sum_as_double
from kickstand.operators.versions import get_new_records
from kickstand.tables import RIDE_TOTALS

_DISTINCT_COUNT_COLUMNS = {"users": "user_id", "scooters": "scooter_id"}


def of(rides: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Compute each group's ``totals`` struct. Spark shuffles by group and id, reducing skew from busy zones."""
    distinct_counts = [
        F.count_distinct(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return _pack_totals(
        rides.groupBy(_alias_keys(keys)).agg(*_additive_aggregates(), *distinct_counts),
        keys,
    )


def add(
    totals: DataFrame,
    new_rides: DataFrame,
    existing_rides: DataFrame,
    keys: Mapping[str, str],
) -> DataFrame:
    """Incrementally add ``new_rides`` to the ``totals`` computed from ``existing_rides``.

    Existing rides are only probed for the rider and scooter ids in the new rides, so shuffle size scales
    with the number of new rides, not with all rides on the affected days.
    """

    def unpivot_ids(rides: DataFrame) -> DataFrame:
        unpivoted = rides.unpivot(
            _alias_keys(keys), list(_DISTINCT_COUNT_COLUMNS.values()), "kind", "member"
        )
        return unpivoted.filter(F.col("member").isNotNull())

    new_id_counts = get_new_records(
        unpivot_ids(new_rides), unpivot_ids(existing_rides)
    ).select(
        *keys,
        *(
            (F.col("kind") == column).cast("long").alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    combined = totals.select(*keys, "totals.*")
    for increment in (
        new_rides.groupBy(_alias_keys(keys)).agg(*_additive_aggregates()),
        new_id_counts,
    ):
        combined = combined.unionByName(increment, allowMissingColumns=True)
    sums = [
        (total if name == "revenue" else F.sum)(name).alias(name)
        for name in RIDE_TOTALS.dataType.names
    ]
    return _pack_totals(combined.groupBy(*keys).agg(*sums), keys)


def _additive_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rides"),
        total("fare_usd").alias("revenue"),
        sum_as_double("duration_sec").alias("seconds"),
        F.count("duration_sec").alias("timed"),
        sum_as_double("distance_m").alias("metres"),
        F.count("distance_m").alias("measured"),
    ]


def _alias_keys(keys: Mapping[str, str]) -> list[Column]:
    return [F.col(source).alias(name) for name, source in keys.items()]


def _pack_totals(measures: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    return measures.select(
        *keys, F.struct(*RIDE_TOTALS.dataType.names).alias(RIDE_TOTALS.name)
    )
