"""Sums and rounding that are deterministic regardless of partitioning.

Amounts are stored as doubles but represent the decimal values they print as. A plain floating-point
sum depends on summation order, and the error is enough to push a result across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_SCALE = 4

_DECIMAL = DecimalType(32, 8)
_ROUNDING_DECIMAL = DecimalType(38, 11)


def total(amount: Column | str, places: int = AMOUNT_SCALE) -> Column:
    """Sum an amount column, ignoring nulls and returning 0 if there are no values.

    Amounts are scaled by ``10**places`` and summed as integer-valued doubles, which is exact up to
    2^53 and much faster than high-precision decimals. Residuals beyond ``places`` are preserved:
    they are summed separately at ordinary double precision.
    """
    value = _to_column(amount)
    scale_factor = float(10**places)
    scaled = F.rint(value * scale_factor)
    return F.coalesce(
        F.sum(scaled) / scale_factor + F.sum(value - scaled / scale_factor), F.lit(0.0)
    )


def sum_as_double(count: Column | str) -> Column:
    """Sum an integer column as a double, which is exact up to 2^53 and avoids overflow."""
    return F.sum(_to_column(count).cast("double"))


def as_decimal(amount: Column | str) -> Column:
    """Cast an amount to decimal for exact arithmetic on aggregated rows."""
    return _to_column(amount).cast(_DECIMAL)


def round_half_even(value: Column | str, places: int) -> Column:
    """Round a double half-even, treating values within floating-point error of a tie as ties."""
    return F.bround(_to_column(value).cast(_ROUNDING_DECIMAL), places).cast("double")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Return a ratio of counts or amounts rounded half-even, or null if the denominator is 0.

    Both operands are scaled to integers first. A single division then yields the double nearest to
    the true quotient, which prints as a tie exactly when the true quotient is a tie.
    """
    dividend, divisor = (
        F.rint(_to_column(operand) * 10.0**AMOUNT_SCALE)
        for operand in (numerator, denominator)
    )
    return F.bround(F.try_divide(dividend, divisor), places)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals and round to the nearest integer, with ties to even.

    The divisor must be positive.
    """
    quotient = F.call_function("div", dividend, divisor)
    twice_remainder = F.abs(dividend % divisor) * 2
    round_away_from_zero = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 != 0)
    )
    return quotient + F.when(~round_away_from_zero, 0).when(dividend < 0, -1).otherwise(
        1
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
