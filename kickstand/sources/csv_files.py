"""Read and write CSV files with headers: comma-delimited, quotes escaped by doubling, whitespace preserved.

A path may be a single file or a directory of part files with the same header.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kickstand.functions.text import typed_export
from kickstand.sources import files

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Higher compression levels are much slower for only slightly smaller files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Use a sentinel absent from the data, so unquoted empty fields read as null and quoted ones as empty strings.
_NULL_MARKER = "\u0000"


class MissingColumnsError(ValueError):
    """Raised when an input file is missing a required column."""


def header(
    spark: SparkSession, path: str, required_fields: Sequence[StructField]
) -> list[str]:
    """Return the column names from a file's header. Raise if the file or a required column is missing."""
    if not files.FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"Missing file: {path}")
    first_line = spark.read.text(path).filter(F.col("value") != "").first()
    column_names = next(csv.reader([first_line.value])) if first_line else []
    if missing := [
        field.name for field in required_fields if field.name not in column_names
    ]:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    return column_names


def read_typed(
    spark: SparkSession,
    path: str,
    fields: Sequence[StructField],
    if_present: Sequence[StructField] = (),
) -> DataFrame:
    """Read and cast ``fields``, plus any ``if_present`` fields in the file, matching columns by header name.

    A missing file or column raises immediately. A wrong field count, an unparsable value or an empty
    required value fails the job when the rows are evaluated. Empty strings in nullable columns become null.

    Quoted values may contain line breaks. Multiline and gzip files are not splittable, so large ones should
    be delivered as multiple part files. All other files are split across tasks as usual.
    """
    column_names = header(spark, path, fields)
    fields = [*fields, *(field for field in if_present if field.name in column_names)]

    # Read header rows as data and drop only exact matches. A part file with a different column
    # order then fails to parse, instead of having its values silently swapped by position.
    string_schema = StructType(
        [StructField(f"c{index}", StringType()) for index in range(len(column_names))]
    )
    raw_df = _read_records(spark, path, string_schema)
    is_header = reduce(
        and_,
        (
            F.coalesce(raw_df[index], F.lit("")) == name
            for index, name in enumerate(column_names)
        ),
    )
    return raw_df.filter(~is_header).select(
        *(
            _cast_and_validate(raw_df[column_names.index(field.name)], field, path)
            for field in fields
        )
    )


def export(
    df: DataFrame,
    folder: files.Location,
    mode: str = "errorifexists",
    *,
    compressed: bool = False,
) -> DataFrame:
    """Write a DataFrame to a directory of CSV files with headers and read it back.

    Sort order is preserved across the numbered part files. With ``compressed``, the part files are gzipped;
    ``read_typed`` reads them transparently, but cannot split a file across tasks.
    """
    df.write.options(**_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})).csv(
        str(folder), mode=mode, header=True
    )
    reader = _build_reader(df.sparkSession).schema(df.schema)
    return reader.csv(str(folder), header=True, multiLine=True)


def _read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV records, using multiline mode only for files that have a line with unbalanced quotes."""
    lines = spark.read.text(path)
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    multiline_files = {
        row[0]
        for row in lines.filter(quote_count % 2 == 1)
        .select("_metadata.file_name")
        .distinct()
        .collect()
    }
    if not multiline_files:
        return _build_reader(spark).csv(path, schema)
    paths: dict[bool, list[str]] = {False: [], True: []}
    for uri in lines.inputFiles():
        paths[uri.rpartition("/")[2] in multiline_files].append(unquote(uri))
    single_line_df, multiline_df = (
        _build_reader(spark).csv(paths[multiline], schema, multiLine=multiline)
        for multiline in paths
    )
    return single_line_df.union(multiline_df)


def _build_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(mode="FAILFAST", nullValue=_NULL_MARKER, **_CSV_OPTIONS)


def _cast_and_validate(raw_value: Column, field: StructField, path: str) -> Column:
    error_message = F.format_string(
        "%s: column %s needs a %s but has '%s'",
        F.lit(path),
        F.lit(field.name),
        F.lit(field.dataType.simpleString()),
        F.coalesce(raw_value, F.lit("")),
    )
    value = F.coalesce(
        typed_export(raw_value, field.dataType), F.raise_error(error_message)
    )
    return (F.when(raw_value != "", value) if field.nullable else value).alias(
        field.name
    )
