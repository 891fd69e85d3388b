"""Common interface for reading fleet tables from a warehouse or a flat extract."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand import tables
from kickstand.operators import aggregates
from kickstand.periods import ALL_TIME, Period
from kickstand.sources import files
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import Feed, Table


class Dataset(ABC):
    """Read access to the dimensions, facts and daily aggregates used by queries."""

    spark: SparkSession

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table can be read."""

    @abstractmethod
    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read a table, filtered to the dates in ``period``."""

    def stores(self, table: Table) -> bool:
        """Return whether the table is materialized, so reading it scans no other table."""
        return self.has(table)

    def within(self, period: Period) -> Dataset:
        """Return a view of this dataset filtered to the dates in ``period``."""
        return _FilteredDataset(self, period)

    def arrivals(self, feed: Feed) -> DataFrame:
        """Read a feed's ``arrivals`` table. A query fails if it evaluates a null ``delivered_on``."""
        error_message = f"It is unknown when some {feed.name} rows were delivered: load them with a delivered_on column"
        delivered_on = F.coalesce("delivered_on", F.raise_error(F.lit(error_message)))
        return self.read(feed.arrivals).withColumn("delivered_on", delivered_on)

    def rides(self, period: Period = ALL_TIME) -> DataFrame:
        return self.read(tables.RIDES.fact, period)

    def snapshots(self, period: Period = ALL_TIME) -> DataFrame:
        return self.read(tables.SNAPSHOTS.fact, period)

    def repairs(self, period: Period = ALL_TIME) -> DataFrame:
        return self.read(tables.REPAIRS.fact, period)

    def zone_kpi(self, period: Period = ALL_TIME) -> DataFrame:
        return self.read(tables.ZONE_KPI, period)

    def idle_hours(self, period: Period = ALL_TIME) -> DataFrame:
        return self.read(tables.IDLE_HOURS, period)

    def market_summary(self, period: Period = ALL_TIME) -> DataFrame:
        return self.read(tables.MARKET_SUMMARY, period)

    def markets(self) -> DataFrame:
        return self.read(tables.MARKETS)

    def usd_rates(self) -> DataFrame:
        return self.read(tables.USD_RATES)

    def zones(self) -> DataFrame:
        return self.read(tables.ZONES)

    def scooters(self) -> DataFrame:
        return self.read(tables.SCOOTERS)

    def users(self) -> DataFrame:
        return self.read(tables.USERS)


class WarehouseDataset(Dataset):
    """Dataset backed by a warehouse. Daily aggregates are read from storage, not recomputed from facts."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse

    def has(self, table: Table) -> bool:
        return self._warehouse.has(table)

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        return self._warehouse.read(table, period)


class ExtractDataset(Dataset):
    """Dataset backed by a directory with one ``<name>.parquet`` per feed and dimension, such as ``rides.parquet``.

    Daily aggregates are computed at query time, for only the dates and measures the query uses.
    """

    _FEED_NAMES = {
        table: feed.name
        for feed in tables.FEEDS
        for table in (feed.fact, feed.arrivals)
    }

    def __init__(self, spark: SparkSession, root: files.Location) -> None:
        self.spark = spark
        self._folder = root

    def has(self, table: Table) -> bool:
        if table in aggregates.AGGREGATE_SPECS:
            return all(
                self.has(fact) for fact in aggregates.AGGREGATE_SPECS[table].facts
            )
        return files.FileSystem(self.spark, self._folder).exists(self._path(table))

    def stores(self, table: Table) -> bool:
        return table not in aggregates.AGGREGATE_SPECS and self.has(table)

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        if table in aggregates.AGGREGATE_SPECS:
            return (
                aggregates.AGGREGATE_SPECS[table]
                .build(lambda fact: self.read(fact, period))
                .select(table.columns)
            )
        df = self._scan(table, table.schema)
        return df if period == ALL_TIME else df.filter(period.covers(table.date_column))

    def delivered(self, feed: Feed) -> DataFrame:
        """Read all columns of a feed, including ``delivered_on``."""
        return self._scan(feed.fact, feed.delivered_schema)

    def _scan(self, table: Table, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return files.join(
            self._folder, f"{self._FEED_NAMES.get(table, table.name)}.parquet"
        )


class _FilteredDataset(Dataset):
    def __init__(self, whole: Dataset, period: Period) -> None:
        self.spark = whole.spark
        self._whole, self._period = whole, period

    def has(self, table: Table) -> bool:
        return self._whole.has(table)

    def stores(self, table: Table) -> bool:
        return self._whole.stores(table)

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        return self._whole.read(
            table, period.overlap(self._period) if table.date_column else period
        )


Source = files.Location | Dataset


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Open a directory as a warehouse if it was initialized as one, otherwise as an extract.

    An existing ``Dataset`` is returned unchanged.
    """
    if isinstance(source, Dataset):
        return source
    warehouse = Warehouse(spark, source)
    if warehouse.has(tables.MARKETS) or warehouse.has(tables.RIDES.fact):
        return WarehouseDataset(warehouse)
    return ExtractDataset(spark, source)
