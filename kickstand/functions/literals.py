"""Column expressions for large lists of literals.

``isin`` and ``lit`` make several JVM calls per value; these helpers make one for the entire list.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in(expression: str, values: Collection[int | date]) -> Column:
    """Build an ``IN`` predicate for a SQL expression, or ``false`` if ``values`` is empty."""
    return F.expr(f"{expression} IN ({_listed(values)})" if values else "false")


def long_array(values: Collection[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return F.expr(f"CAST(array({_listed(values)}) AS ARRAY<BIGINT>)")


def _listed(values: Collection[int | date]) -> str:
    return ", ".join(
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    )
