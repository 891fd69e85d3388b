"""Deduplication of redelivered records: select the latest version and skip records already stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kickstand.session import broadcast_if_small


def get_precedence_columns(
    columns: Sequence[str], key: str, recency_column: str
) -> list[str]:
    """Return the columns that order versions: ``recency_column``, then the other non-key columns."""
    return [
        recency_column,
        *(name for name in columns if name not in (key, recency_column)),
    ]


def group_by_id(df: DataFrame, key: str) -> GroupedData:
    """Group rows by an id for aggregates over structs, which use Spark's sort-based aggregation.

    The id's hash goes first because ids often share leading bytes, which defeats Spark's prefix sort.
    """
    return df.groupBy(F.hash(key), key)


def get_latest_records(
    df: DataFrame, key: str, recency_column: str = "delivered_on"
) -> DataFrame:
    """Return the latest record for each key, with all its columns.

    Ties are broken by the greatest values of the other columns, in column order with nulls lowest,
    so the result does not depend on row order or partitioning. Using an aggregate instead of a
    window lets partial aggregation deduplicate hot keys before the shuffle.
    """
    version = F.struct(*get_precedence_columns(df.columns, key, recency_column))
    latest = group_by_id(df, key).agg(F.max(version).alias("version"))
    return latest.select(key, "version.*").select(df.columns)


def get_new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` records that are not in ``existing``.

    A semi join on row hashes narrows ``existing`` to a few candidate matches, without a shuffle if
    the batch is small enough to broadcast. The candidates are then compared on all columns.
    """
    row_hash = F.xxhash64(*incoming.columns)
    incoming_hashes = broadcast_if_small(
        incoming.select(row_hash.alias("fingerprint")).distinct()
    )
    candidates = existing.join(
        incoming_hashes, row_hash == F.col("fingerprint"), "left_semi"
    )
    return (
        candidates.withColumn("is_new", F.lit(False))
        .unionByName(incoming.withColumn("is_new", F.lit(True)))
        .groupBy(incoming.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
