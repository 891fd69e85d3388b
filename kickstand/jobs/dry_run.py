"""Preview a full load without writing to the warehouse."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.jobs import daily_load, quality_gate
from kickstand.session import broadcast_if_small, run_concurrently
from kickstand.sources import files, scratch
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import FEEDS, TEXT, Table

_BUCKETS_PER_DAY = 256


class DryRunResult(NamedTuple):
    """Counts of rows a load would add and remove per fact table and day, and its quality check results."""

    changes: DataFrame
    findings: DataFrame


def run(
    spark: SparkSession, raw_folder: files.Location, warehouse_folder: files.Location
) -> DryRunResult:
    """Compare the fact files of a full export with the stored facts that they would replace.

    Raises the same errors as a real load for a missing file, missing column or unparseable value.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    records = daily_load.read_feeds(spark, raw_folder)
    parsed_dfs = run_concurrently(
        spark, lambda feed: scratch.stored(records[feed], "incoming"), FEEDS
    )
    diff_dfs = (
        count_row_changes(
            feed.fact,
            warehouse.read(feed.fact) if warehouse.has(feed.fact) else df.limit(0),
            df,
        )
        for feed, df in zip(FEEDS, parsed_dfs)
    )
    changes_df = reduce(DataFrame.unionByName, diff_dfs).orderBy(
        "table_name", "fact_date"
    )
    return DryRunResult(changes_df, quality_gate.check(*parsed_dfs))


def count_row_changes(
    fact: Table, stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Count the stored, incoming, added and removed rows for each day.

    This is a multiset diff: duplicates match one to one, and a changed row counts as one added and one
    removed. Empty strings are treated as null, as in a load, and comparisons are null-safe.

    Rows are compared by a 128-bit hash of all their values. Hashes are first summed per day and bucket,
    and are shuffled for row-level matching only where both sides have rows and their checksums differ.
    """
    hashed_df = _hash_rows(fact, stored_df, -1).union(_hash_rows(fact, incoming_df, 1))
    sign = F.col("sign")
    count_exprs = [
        F.count_if(sign < 0).alias("stored"),
        F.count_if(sign > 0).alias("incoming"),
    ]
    # Split the hash into 32-bit parts to avoid overflow when summing.
    hash_parts = [
        F.shiftright(hash_col, bits).bitwiseAND(2**32 - 1)
        for hash_col in ("high", "low")
        for bits in (0, 32)
    ]
    checksums_match = reduce(
        and_, (F.try_sum(sign * part).eqNullSafe(0) for part in (1, *hash_parts))
    )
    is_resolved = (checksums_match | (F.min(sign) == F.max(sign))).alias("settled")
    buckets_df = scratch.stored(
        hashed_df.groupBy("fact_date", "bucket").agg(*count_exprs, is_resolved),
        "digest-buckets",
    )

    unresolved_df = buckets_df.filter(~F.col("settled")).selectExpr(
        "fact_date AS open_date", "bucket AS open_bucket"
    )
    join_condition = F.expr("fact_date <=> open_date AND bucket = open_bucket")
    hash_counts_df = (
        hashed_df.join(broadcast_if_small(unresolved_df), join_condition, "left_semi")
        # Nearly all rows in a task are distinct, so partial aggregation before the shuffle would only spill.
        .repartition("high")
        .groupBy("fact_date", "high", "low")
        .agg(*count_exprs)
    )
    count_delta = F.col("incoming") - F.col("stored")
    columns = ["fact_date", "stored", "incoming"]
    return (
        hash_counts_df.select(columns)
        .union(buckets_df.filter("settled").select(columns))
        .groupBy(F.lit(fact.name).alias("table_name"), "fact_date")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("incoming").alias("incoming_rows"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added_rows"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("removed_rows"),
        )
    )


def _hash_rows(fact: Table, df: DataFrame, sign: int) -> DataFrame:
    """Return each row's ``fact_date``, the ``high`` and ``low`` 64 bits of its hash, its ``bucket`` and ``sign``."""
    hash_inputs = []
    for field in fact.fields:
        value = F.col(field.name).cast(field.dataType)
        value = F.nullif(value, F.lit("")) if field.dataType == TEXT else value
        # xxhash64 skips nulls, so without the flag a value could move to a null column and hash the same.
        hash_inputs += [value.isNull(), value]
    return df.select(
        F.col(fact.date_column).alias("fact_date"),
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *reversed(hash_inputs)).alias("low"),
        F.lit(sign).alias("sign"),
    ).withColumn("bucket", F.pmod("low", F.lit(_BUCKETS_PER_DAY)))
