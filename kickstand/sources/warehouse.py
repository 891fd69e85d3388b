"""A directory of partitioned Parquet tables. Each table supports one writer at a time.

Fact tables are either appended to, one subdirectory per batch, or fully reloaded from staging. All other
tables are updated in place and may hold the only copy of their data, so each partition has two version
directories. A write goes to the inactive versions, then commits them atomically for the whole table.
Even if it is interrupted, readers see either all of the old rows or all of the new ones.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.literals import is_in
from kickstand.periods import ALL_TIME, Period
from kickstand.session import is_broadcastable, run_concurrently, unsorted_writes
from kickstand.sources import files, scratch
from kickstand.tables import INT, TEXT, Partitioning, Table

MONTH = "month_key"
BATCH = "batch"
VERSION = "version"
FULL_LOAD = "full"

_MAX_AGGREGATE_WRITERS = 128
_MAX_SMALL_FILES_PER_DAY = 4
_MIN_ROWS_PER_FILE = 100_000
_GLOB_CHARACTERS = "*?[]{}"

# A load writes every row twice (staging and fact table), so better compression is worth the extra time.
_COMPRESSION = "zstd"

# Partitions are identified by their start date. This sentinel is for tables not partitioned by date.
_UNDATED_PARTITION = date(1970, 1, 1)


class Warehouse:
    """Reads and writes the tables defined in ``kickstand.tables`` under one root directory."""

    def __init__(self, spark: SparkSession, root: files.Location) -> None:
        self.spark = spark
        self.root = files.join(root)
        if set(self.root) & set(_GLOB_CHARACTERS):
            raise ValueError(
                f"A warehouse is one folder, so its path cannot hold {_GLOB_CHARACTERS}"
            )
        self._files = files.FileSystem(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return files.join(self.root, table.name)

    def has(self, table: Table) -> bool:
        return self._files.exists(self.path(table))

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read a table's rows within ``period``, pruning partitions that do not overlap it."""
        if period == ALL_TIME:
            return self._scan(table).select(table.columns)
        start_date = _partition_for_day(table, period.first or date.min)
        end_date = period.last or date.max
        partitions = [
            partition
            for partition in self._partitions(table)
            if start_date <= partition <= end_date
        ]
        return (
            self._scan(table, partitions)
            .filter(period.covers(table.date_column))
            .select(table.columns)
        )

    def read_with_hidden(self, table: Table) -> DataFrame:
        return self._scan(table).select(table.stored_schema.names)

    def read_days(
        self, table: Table, dates: Collection[date], without_batch: str | None = None
    ) -> DataFrame:
        """Read any rows stored for ``dates``, including hidden columns and optionally excluding one batch."""
        if not self.has(table):
            return self._no_rows(table)
        df = self._scan(table, _partitions_for_days(table, dates)).filter(
            is_in(table.date_column, dates)
        )
        if without_batch is not None:
            df = df.filter(F.col(BATCH) != without_batch)
        return df.select(table.stored_schema.names)

    def batch_days(self, table: Table, batch_name: str) -> list[date]:
        """Return a batch's partition dates in a daily table, including any emptied by a rerun."""
        return sorted(self._partitions(table, files.validate_path_segment(batch_name)))

    def read_batch(self, table: Table, batch_name: str) -> DataFrame:
        df = self._scan(
            table, self._partitions(table, files.validate_path_segment(batch_name))
        )
        return df.filter(F.col(BATCH) == batch_name).select(table.columns)

    def create(self, table: Table) -> None:
        """Initialize a table that has no partitions with a schema-only file so it can be read."""
        if not self._partitions(table):
            self._write_empty(
                table,
                self._folder(
                    table, _UNDATED_PARTITION, FULL_LOAD if table.batched else "0"
                ),
            )
            if not table.batched:
                self._make_current(table, {_UNDATED_PARTITION: 0})

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting committed data files."""
        if table.batched:
            _build_writer(table, _prepare_for_write(table, df, F.lit(FULL_LOAD))).mode(
                "append"
            ).parquet(self.path(table))
            return
        current_versions = self._versions(table)
        # Clear uncommitted partitions left by a failed write so their rows do not become visible.
        for partition in self._listed(table, "0") - current_versions.keys():
            self._write_empty(table, self._folder(table, partition, "0"))
        _build_writer(
            table,
            _prepare_for_write(table, df, _partition_version(table, current_versions)),
        ).mode("append").parquet(self.path(table))
        self._make_current(
            table, dict.fromkeys(self._listed(table, "0"), 0) | current_versions
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite an entire table.

        A batched table is truncated first, so ``df`` must not read from it and a failed write must be retried.
        """
        if table.batched:
            prepared_df = _prepare_for_write(table, df, F.lit(FULL_LOAD))
            is_clustered = _is_clustered_by_day(table, prepared_df)
            with (unsorted_writes if is_clustered else nullcontext)(
                prepared_df
            ) as output_df:
                writer = _build_writer(table, output_df, is_clustered).mode("overwrite")
                writer.option("partitionOverwriteMode", "static").parquet(
                    self.path(table)
                )
            self.create(table)
        else:
            self._write_version(table, df, None)

    def replace_each(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            lambda table: self.replace(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def put_batch(self, table: Table, df: DataFrame, batch_name: str) -> None:
        """Write a named batch to a batched table, overwriting any previous batch with that name."""
        if not table.batched or files.validate_path_segment(batch_name) == FULL_LOAD:
            raise ValueError(f"{table.name} cannot take a batch named {batch_name!r}")
        previous_partitions = self._partitions(table, batch_name)
        written_partitions = self._overwrite(
            table,
            _prepare_for_write(table, df, F.lit(batch_name)),
            [self._folder(table, None, batch_name)],
        )
        for partition in previous_partitions - written_partitions:
            self._write_empty(table, self._folder(table, partition, batch_name))
        if not written_partitions:
            self.create(table)

    def update(
        self,
        table: Table,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that contain ``dates`` by applying ``transform`` to their rows.

        The transformed rows must fall within those partitions. Other partitions are not written.
        """
        if partitions := _partitions_for_days(table, dates):
            existing_df = (
                self._scan(table, partitions)
                if self.has(table)
                else self._no_rows(table)
            )
            self._write_version(
                table,
                transform(existing_df.select(table.stored_schema.names)),
                partitions,
            )

    def replace_days(
        self, table: Table, df: DataFrame, dates: Collection[date]
    ) -> None:
        """Overwrite ``dates`` with the matching rows of ``df``. Dates with no new rows are cleared."""
        date_filter = is_in(table.date_column, dates)
        replacement_df = df.filter(date_filter).select(table.stored_schema.names)
        if table.partitioning is not Partitioning.DAILY:
            self.update(
                table,
                dates,
                lambda existing_df: existing_df.filter(~date_filter).unionByName(
                    replacement_df
                ),
            )
        elif dates:
            self._write_version(table, replacement_df, set(dates))

    def upsert(self, table: Table, df: DataFrame, dates: Collection[date]) -> None:
        """Upsert ``df`` on the table's key. Every row's date must be in ``dates``."""
        updates_df = df.select(table.columns)

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[name].eqNullSafe(updates_df[name]) for name in table.key
            ]
            return existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)

        self.update(table, dates, merge_updates)

    def rewrite(self, table: Table) -> None:
        """Rewrite all rows with the table's declared types, preserving their partitions and batches."""
        if table.batched:
            self._overwrite(
                table, _prepare_for_write(table, self._scan(table), F.col(BATCH)), []
            )
        else:
            self.replace(table, self._scan(table))

    def once(self, table: Table, step_name: str, action: Callable[[], object]) -> bool:
        """Run a write step unless it has already succeeded, and return whether it ran.

        Success markers are stored in the table's directory, so a full reload of a fact table resets them.
        """
        marker_path = files.join(
            self.path(table), "_finished", files.validate_path_segment(step_name)
        )
        if self._files.exists(marker_path):
            return False
        action()
        self._files.touch(marker_path)
        return True

    def note(self, name: str) -> files.AtomicStateFile:
        """Return a named state file for tracking job progress."""
        return files.AtomicStateFile(
            self._files,
            files.join(self.root, "_notes", files.validate_path_segment(name)),
        )

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables it writes."""
        return files.join(
            self.root, "_streams", files.validate_path_segment(stream_name)
        )

    def _scan(
        self, table: Table, partitions: Iterable[date] | None = None
    ) -> DataFrame:
        """Read a table with its partition columns, optionally limited to those ``partitions`` that exist."""
        if not self.has(table) or (table.batched and partitions is None):
            paths = [self.path(table)]
        elif table.batched:
            selected_partitions = self._partitions(table).intersection(partitions)
            paths = [
                posixpath.dirname(self._folder(table, partition))
                for partition in selected_partitions
            ]
        else:
            current_versions = self._versions(table)
            selected_partitions = (
                current_versions
                if partitions is None
                else current_versions.keys() & partitions
            )
            paths = [
                self._folder(table, partition, str(current_versions[partition]))
                for partition in selected_partitions
            ]
        schema = table.stored_schema.add(MONTH, INT).add(
            _partition_columns(table)[-1], TEXT
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(*sorted(paths))
        )

    def _folder(
        self, table: Table, partition: date | None, batch_or_version: str = "*"
    ) -> str:
        """Return the directory of a partition's batch or version, with wildcards for unspecified parts."""
        partition_spec = (
            {
                MONTH: f"{partition.year * 100 + partition.month}",
                table.date_column: partition,
            }
            if partition
            else {}
        )
        partition_spec |= {BATCH: batch_or_version, VERSION: batch_or_version}
        return files.join(
            self.path(table),
            *(
                f"{name}={partition_spec.get(name, '*')}"
                for name in _partition_columns(table)
            ),
        )

    def _partitions(self, table: Table, batch_name: str | None = None) -> set[date]:
        return (
            self._listed(table, batch_name)
            if table.batched
            else set(self._versions(table))
        )

    def _listed(self, table: Table, batch_or_version: str | None) -> set[date]:
        """List the partitions on the file system, optionally only those with a given batch or version."""
        pattern = (
            self._folder(table, None, batch_or_version)
            if batch_or_version
            else posixpath.dirname(self._folder(table, None))
        )
        return {_partition_from_path(table, path) for path in self._files.glob(pattern)}

    def _current(self, table: Table) -> files.AtomicStateFile:
        return files.AtomicStateFile(
            self._files, files.join(self.path(table), "_current")
        )

    def _versions(self, table: Table) -> dict[date, int]:
        return {
            date.fromisoformat(day): version
            for day, version in self._current(table).read().items()
        }

    def _make_current(self, table: Table, versions: Mapping[date, int]) -> None:
        self._current(table).write(
            {str(partition): version for partition, version in sorted(versions.items())}
        )

    def _write_version(
        self, table: Table, df: DataFrame, partitions: set[date] | None
    ) -> None:
        """Write and commit a new version of ``partitions``, or of the whole table if None."""
        current_versions = self._versions(table)
        next_versions = {
            partition: 1 - version for partition, version in current_versions.items()
        }
        dir_patterns = [
            self._folder(table, partition) for partition in partitions or [None]
        ]
        written_partitions = self._overwrite(
            table,
            _prepare_for_write(table, df, _partition_version(table, next_versions)),
            dir_patterns,
        )
        empty_partitions = (
            current_versions.keys() & (partitions or current_versions)
        ) - written_partitions
        run_concurrently(
            self.spark,
            lambda partition: self._write_empty(
                table, self._folder(table, partition, str(next_versions[partition]))
            ),
            empty_partitions,
        )
        self._make_current(
            table,
            current_versions
            | {
                partition: next_versions.get(partition, 0)
                for partition in written_partitions | empty_partitions
            },
        )
        if not written_partitions:
            self.create(table)

    def _overwrite(
        self, table: Table, prepared_df: DataFrame, dir_patterns: list[str]
    ) -> set[date]:
        """Run a dynamic partition overwrite and return the partitions written under ``dir_patterns``."""

        def list_parquet_files() -> set[str]:
            return {
                path
                for pattern in dir_patterns
                for path in self._files.glob(files.join(pattern, "*.parquet"))
            }

        previous_files = list_parquet_files()
        writer = _build_writer(table, prepared_df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))
        return {
            _partition_from_path(table, path)
            for path in list_parquet_files() - previous_files
        }

    def _write_empty(self, table: Table, path: str) -> None:
        self._no_rows(table).drop(*_partition_columns(table)).write.mode(
            "overwrite"
        ).parquet(path)

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) {field.name}"
            for field in table.stored_schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs)


def collect_distinct_dates(df: DataFrame, column: Column | str) -> list[date]:
    """Collect a column's sorted distinct dates. The result is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _partition_for_day(table: Table, day: date) -> date:
    return {Partitioning.DAILY: day, Partitioning.MONTHLY: day.replace(day=1)}.get(
        table.partitioning, _UNDATED_PARTITION
    )


def _partitions_for_days(table: Table, dates: Collection[date]) -> set[date]:
    return {_partition_for_day(table, day) for day in dates}


def _partition_from_path(table: Table, path: str) -> date:
    partition_spec = dict(segment.partition("=")[::2] for segment in path.split("/"))
    if table.partitioning is Partitioning.DAILY:
        return date.fromisoformat(partition_spec[table.date_column])
    return (
        date(*divmod(int(partition_spec[MONTH]), 100), 1)
        if table.partitioning is Partitioning.MONTHLY
        else _UNDATED_PARTITION
    )


def _partition_columns(table: Table) -> list[str]:
    date_columns = {
        Partitioning.DAILY: [MONTH, table.date_column],
        Partitioning.MONTHLY: [MONTH],
    }
    return [
        *date_columns.get(table.partitioning, []),
        BATCH if table.batched else VERSION,
    ]


def _partition_version(table: Table, versions: Mapping[date, int]) -> Column:
    """Return a column that maps each row's partition to its version, defaulting to 0."""
    partition_expr = {
        Partitioning.DAILY: table.date_column,
        Partitioning.MONTHLY: f"trunc({table.date_column}, 'month')",
    }.get(table.partitioning, f"DATE '{_UNDATED_PARTITION}'")
    return is_in(
        partition_expr,
        [partition for partition, version in versions.items() if version],
    ).cast("int")


def _prepare_for_write(
    table: Table, df: DataFrame, batch_or_version: Column
) -> DataFrame:
    """Cast rows to the table's stored schema and add its month and batch or version partition columns."""
    select_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in table.stored_schema
    ]
    if table.partitioning is not Partitioning.SINGLE:
        select_exprs.append(
            f"year({table.date_column}) * 100 + month({table.date_column}) AS {MONTH}"
        )
    leaf_column = _partition_columns(table)[-1]
    return df.withColumn(leaf_column, batch_or_version).selectExpr(
        *select_exprs, leaf_column
    )


def _is_clustered_by_day(table: Table, df: DataFrame) -> bool:
    """Return whether a large daily table can skip the shuffle without writing too many small files.

    This counts rows per task and date, which is much cheaper than shuffling full rows.
    """
    if table.partitioning is not Partitioning.DAILY or is_broadcastable(df):
        return False
    by_task_and_date = df.select(
        F.spark_partition_id().alias("task"), table.date_column
    ).groupBy("task", table.date_column)
    daily_stats_df = (
        by_task_and_date.count()
        .groupBy(table.date_column)
        .agg(F.count("*").alias("files"), F.sum("count").alias("rows"))
    )
    excess_files = (
        F.col("files") - _MAX_SMALL_FILES_PER_DAY - F.col("rows") / _MIN_ROWS_PER_FILE
    )
    return bool(daily_stats_df.agg(F.sum(excess_files) <= 0).first()[0])


def _build_writer(
    table: Table, df: DataFrame, is_clustered: bool = False
) -> DataFrameWriter:
    """Build a partitioned writer that avoids writing a small file per task in every partition.

    Aggregates and small batches are compacted into one file per partition. Larger daily data is rebalanced,
    which spreads skewed dates across tasks, unless ``is_clustered`` is set. Monthly partitions are
    sorted by date to enable data skipping.
    """
    partition_columns = _partition_columns(table)
    if table.partitioning is Partitioning.DAILY and (
        table.aggregated or is_broadcastable(df)
    ):
        num_writers = min(
            df.sparkSession.sparkContext.defaultParallelism, _MAX_AGGREGATE_WRITERS
        )
        df = df.repartition(num_writers, table.date_column)
    elif table.aggregated or (
        table.partitioning is Partitioning.DAILY and not is_clustered
    ):
        df = df.hint("rebalance", *partition_columns[:-1])
    if table.partitioning is Partitioning.MONTHLY:
        df = df.sortWithinPartitions(*partition_columns, table.date_column)
    return df.write.option("compression", _COMPRESSION).partitionBy(*partition_columns)
