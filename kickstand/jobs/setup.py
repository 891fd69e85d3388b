"""Initialize a warehouse and migrate existing tables to the current schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand import tables
from kickstand.session import run_concurrently
from kickstand.sources import files
from kickstand.sources.warehouse import Warehouse
from kickstand.tables import Partitioning, Table

log = logging.getLogger(__name__)

# Maps each type to the types it can be widened to without loss.
_TYPE_PROMOTIONS = {
    "tinyint": {"smallint", "int", "bigint"},
    "smallint": {"int", "bigint"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


def initialize_warehouse(
    spark: SparkSession,
    warehouse_folder: files.Location,
    markets_df: DataFrame,
    usd_rates_df: DataFrame | None = None,
) -> Warehouse:
    """Create any missing star schema tables, and seed the market and exchange rate tables if they are empty.

    Existing rows are never deleted, updated or duplicated, so this is safe to run on every deployment.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run_concurrently(spark, warehouse.create, tables.STAR_SCHEMA)
    for table, seed_df in (
        (tables.MARKETS, markets_df),
        (tables.USD_RATES, usd_rates_df),
    ):
        if seed_df is not None and (
            not warehouse.has(table) or warehouse.read(table).isEmpty()
        ):
            warehouse.replace(table, seed_df)
            log.info("Seeded %s", table.name)
    return warehouse


def count_table_rows(
    warehouse: Warehouse, tables_to_count: Iterable[Table] = tables.STAR_SCHEMA
) -> DataFrame:
    """Return the ``row_count`` of each given table."""
    count_dfs = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables_to_count
    )
    return reduce(DataFrame.unionByName, count_dfs)


def widen_columns(warehouse: Warehouse, table: Table) -> bool:
    """Rewrite a table if its files use narrower types than its definition, and return whether it was rewritten.

    To widen a column, change its type in ``kickstand.tables`` and run this. Dimensions and aggregates are
    written as a new version, so their migration is atomic. Fact partitions are swapped one at a time
    once all are written, so republish the fact table after a crash during that swap.
    """
    stored_schema = _read_stored_schema(warehouse, table)
    if stored_schema is not None and not _find_columns_to_widen(stored_schema, table):
        return False
    warehouse.rewrite(table)
    log.info("Widened %s", table.name)
    return True


def _read_stored_schema(warehouse: Warehouse, table: Table) -> StructType | None:
    """Return the merged schema of a table's files, or None if they conflict, e.g. after a partial migration."""
    try:
        return warehouse.spark.read.parquet(
            *warehouse.read(table).inputFiles(), mergeSchema=True
        ).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            return None
        raise


def _find_columns_to_widen(stored_schema: StructType, table: Table) -> list[str]:
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    if table.partitioning is Partitioning.DAILY:
        stored_types[table.date_column] = "date"
    columns_to_widen = []
    for field in table.fields:
        old_type = stored_types.get(field.name, "missing")
        new_type = field.dataType.simpleString()
        if new_type in _TYPE_PROMOTIONS.get(old_type, ()):
            columns_to_widen.append(field.name)
        elif new_type != old_type:
            raise TypeError(
                f"{table.name}.{field.name} is {old_type} and cannot be widened to {new_type}"
            )
    return columns_to_widen
