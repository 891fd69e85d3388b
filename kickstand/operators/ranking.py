"""Exact ranks and medians within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.sources.scratch import checkpoint_rows


def with_row_number(
    df: DataFrame, output_column: str, *, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by ``order``, which must have no ties.

    A window would sort each key in a single task. Instead, the rows are evenly range-partitioned, and
    a row's number is its position in its partition plus the key's row count in earlier partitions. The
    partitions are checkpointed because Spark would choose different boundaries on recomputation.
    """
    partitioned = checkpoint_rows(
        df.repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .withColumns(
            {
                "_range": F.struct(key, F.spark_partition_id().alias("number")),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(f"_range.{key}").orderBy("_range.number")
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select("_range", (cumulative_count - F.col("_last_place")).alias("_shift"))
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )


def compute_exact_medians(
    df: DataFrame, value_column: str, *, key: str, band_width: float
) -> DataFrame:
    """Return the exact ``median`` of each key's non-null values. Null keys form their own group.

    Values are bucketed into bands of ``band_width``. The band counts identify the one or two bands
    that contain a group's median, so only the distinct values in those bands are sorted.
    """
    band = F.struct(key, F.floor(F.col(value_column) / band_width).alias("number"))
    value_counts = (
        df.filter(F.col(value_column).isNotNull()).groupBy(key, value_column).count()
    )
    value_counts = checkpoint_rows(value_counts.withColumn("_band", band))

    group_window = Window.partitionBy(f"_band.{key}")
    group_size = F.sum("count").over(group_window)
    median_bands = (
        value_counts.groupBy("_band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "_low": F.floor((group_size + 1) / 2),
                "_high": F.floor((group_size + 2) / 2),
                "_before": F.sum("count").over(group_window.orderBy("_band.number"))
                - F.col("count"),
            }
        )
        .filter(_contains_median())
        .drop("count")
    )
    offset_in_band = F.sum("count").over(
        Window.partitionBy("_band").orderBy(value_column)
    ) - F.col("count")
    return (
        value_counts.join(median_bands, "_band")
        .withColumn("_before", F.col("_before") + offset_in_band)
        .filter(_contains_median())
        .groupBy(key)
        .agg(F.avg(value_column).alias("median"))
    )


def _contains_median() -> Column:
    """Return whether the ``count`` values starting at offset ``_before`` include a median position."""
    return (F.col("_before") < F.col("_high")) & (
        F.col("_before") + F.col("count") >= F.col("_low")
    )
