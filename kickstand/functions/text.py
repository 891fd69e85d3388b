"""Parse raw text into typed values. Whitespace is not trimmed, and invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

# Possessive quantifiers keep the JVM regex engine from recursing on long quoted text.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'

_INTEGER = r"-?[0-9]+"
_FRACTION = r"(?:\.[0-9]+)?"
_EXPONENT = r"(?:[eE][-+]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = rf"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]{_FRACTION}"
_OFFSET = r"(?:Z|[-+][0-9]{2}(?::[0-9]{2})?)"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields.

    Fields may be double-quoted, with embedded quotes escaped by doubling. Backslashes are literal.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def typed(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values.

    Numbers are digits with an optional minus sign and, for doubles, an optional fractional part.
    Dates and timestamps must be a valid ``YYYY-MM-DD``, optionally followed by a space or ``T`` and
    a valid ``HH:MM:SS`` with optional fractional seconds. Dates drop the time. Timestamps are parsed
    as UTC and truncated to seconds.
    """
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return _if_matches(text, _INTEGER, text.try_cast(data_type))
        case DoubleType():
            return _if_matches(text, _INTEGER + _FRACTION, _parse_finite_number(text))
        case DateType():
            return _if_matches(text, f"{_DATE}(?:{_TIME})?", text.try_cast(data_type))
        case TimestampType():
            return _if_matches(
                text,
                f"{_DATE}(?:{_TIME})?",
                _parse_utc_timestamp(F.substring(text, 1, 19)),
            )
    raise TypeError(f"Text cannot be read as {data_type.simpleString()}")


def typed_export(text: Column, data_type: DataType) -> Column:
    """Parse like ``typed``, but also accept formats common in table exports.

    Integers may end in ``.0`` and doubles may use scientific notation. Timestamps keep fractional
    seconds and may end in a UTC offset.
    """
    match data_type:
        case IntegralType():
            integer_part = F.substring_index(text, ".", 1).try_cast(data_type)
            return _if_matches(text, rf"{_INTEGER}(?:\.0+)?", integer_part)
        case DoubleType():
            return _if_matches(
                text, _INTEGER + _FRACTION + _EXPONENT, _parse_finite_number(text)
            )
        case TimestampType():
            return F.coalesce(
                _if_matches(text, f"{_DATE}(?:{_TIME})?", _parse_utc_timestamp(text)),
                _if_matches(text, _DATE + _TIME + _OFFSET, text.try_cast(data_type)),
            )
    return typed(text, data_type)


def _if_matches(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), value)


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _parse_utc_timestamp(text: Column) -> Column:
    utc_suffix = F.when(
        F.octet_length(text) == len("YYYY-MM-DD"), " 00:00:00Z"
    ).otherwise("Z")
    return F.concat(text, utc_suffix).try_cast("timestamp")


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
