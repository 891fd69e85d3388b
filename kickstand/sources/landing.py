"""Validate and parse delivered CSV files stored as raw text lines in the landing table.

``lines_df`` has the schema of ``tables.LANDING_LINES``. Line 1 of each file is its header, and column
order may vary by file. Column names must match exactly; for duplicate names, the first is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kickstand.functions.text import split_csv_line, typed
from kickstand.operators.skew import salted_join
from kickstand.tables import DATE, FEEDS, TIMESTAMP, Feed

_FILE_KEYS = ["delivery_id", "file_name"]


def inventory(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` columns and count of non-empty ``data_lines``."""
    line_counts_df = lines_df.groupBy(_FILE_KEYS).agg(
        F.count_if(_is_data_line()).alias("data_lines")
    )
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        *_FILE_KEYS, split_csv_line(F.col("line_text")).alias("header")
    )
    empty_header = F.array().cast("array<string>")
    return line_counts_df.join(headers_df, _FILE_KEYS, "left").withColumn(
        "header", F.coalesce("header", empty_header)
    )


def validate_deliveries(inventory_df: DataFrame) -> DataFrame:
    """Check each delivery in an ``inventory`` for missing files and missing or extra columns."""
    required_files = F.array(
        *(
            F.struct(
                F.lit(feed.file_name).alias("file_name"),
                F.lit(feed.fact.columns).alias("needed"),
            )
            for feed in FEEDS
        )
    )
    missing_columns = F.array_except("needed", "header")
    extra_columns = F.array_remove(F.array_except("header", "needed"), "")
    status = (
        F.when(F.col("header").isNull(), "missing_file")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        inventory_df.select("delivery_id")
        .distinct()
        .select("delivery_id", F.inline(required_files))
        .join(inventory_df, _FILE_KEYS, "left")
        .select(
            *_FILE_KEYS,
            status.alias("verdict"),
            F.array_join(F.sort_array(missing_columns), ",").alias("missing_columns"),
            F.array_join(F.sort_array(extra_columns), ",").alias("extra_columns"),
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        )
    )


def parse_records(
    lines_df: DataFrame, inventory_df: DataFrame, feed: Feed
) -> DataFrame:
    """Parse every data line of a feed's files in an ``inventory`` into the feed's typed columns.

    ``reason`` is null for valid lines and otherwise describes the line- or file-level error.
    """
    fields = feed.fact.fields
    field_errors = [
        F.when(_has_cast_error(field), f"bad value: {field.name}") for field in fields
    ] + [
        F.when(F.col(field.name).isNull(), f"missing value: {field.name}")
        for field in fields
        if not field.nullable
    ]
    reason = F.coalesce(
        F.when(F.col("_lacks") != "", F.concat(F.lit("missing columns: "), "_lacks")),
        F.when(~F.col("_fits_header"), "wrong number of fields"),
        *field_errors,
    )
    return _parse_lines(lines_df, inventory_df, feed.file_name, fields).select(
        "delivery_id",
        "line_no",
        *feed.fact.columns,
        "line_text",
        reason.alias("reason"),
    )


def parse_temporal_values(
    lines_df: DataFrame, inventory_df: DataFrame, feed: Feed, *, strict: bool = False
) -> DataFrame:
    """Parse a feed's timestamp and date columns, counting cast errors per line in ``bad_fields``.

    Files missing any of these columns and lines with the wrong field count are skipped. Unparseable
    values become null or, with ``strict``, raise an error when the result is evaluated.
    """
    fields = [
        field for field in feed.fact.fields if field.dataType in (TIMESTAMP, DATE)
    ]
    parsed_df = _parse_lines(lines_df, inventory_df, feed.file_name, fields)
    is_well_formed = (F.col("_lacks") == "") & F.col("_fits_header")
    if strict:
        error_message = F.coalesce(
            *(
                F.when(_has_cast_error(field), _cast_error_message(field))
                for field in fields
            )
        )
        is_well_formed = F.when(
            is_well_formed,
            F.assert_true(error_message.isNull(), error_message).isNull(),
        )
    return parsed_df.filter(is_well_formed).select(
        "delivery_id",
        "line_no",
        *(field.name for field in fields),
        sum(_has_cast_error(field).cast("int") for field in fields).alias("bad_fields"),
    )


def _parse_lines(
    lines_df: DataFrame,
    inventory_df: DataFrame,
    file_name: str,
    fields: Sequence[StructField],
) -> DataFrame:
    """Parse data lines into a raw and a typed column per field.

    Also adds ``_fits_header`` (field count matches the header) and ``_lacks`` (missing columns).
    """
    column_names = [field.name for field in fields]
    layouts_df = inventory_df.filter(F.col("file_name") == file_name).select(
        "delivery_id",
        F.size("header").alias("_width"),
        *(
            (F.array_position("header", name) - 1).cast("int").alias(f"_{name}_place")
            for name in column_names
        ),
        F.array_join(F.array_except(F.lit(column_names), "header"), ",").alias(
            "_lacks"
        ),
    )
    raw_columns = {
        _text(field): F.nullif(F.get("_fields", f"_{field.name}_place"), F.lit(""))
        for field in fields
    }
    return (
        lines_df.filter((F.col("file_name") == file_name) & _is_data_line())
        .transform(salted_join, layouts_df, "delivery_id")
        .withColumn("_fields", split_csv_line(F.col("line_text")))
        .withColumns(
            {"_fits_header": F.size("_fields") == F.col("_width"), **raw_columns}
        )
        .withColumns(
            {field.name: typed(F.col(_text(field)), field.dataType) for field in fields}
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _text(field: StructField) -> str:
    return f"_{field.name}_text"


def _has_cast_error(field: StructField) -> Column:
    return F.isnull(field.name) & F.isnotnull(_text(field))


def _cast_error_message(field: StructField) -> Column:
    template = f"Delivery %d, line %d: column {field.name} cannot be read from '%s'"
    return F.format_string(template, "delivery_id", "line_no", _text(field))
