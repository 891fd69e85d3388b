"""Ad hoc Spark SQL over the fleet tables, with named and typed parameters."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kickstand import tables
from kickstand.dataset import Dataset, open_dataset
from kickstand.operators import rebalancing
from kickstand.parameters import (
    PINNED_PARAMETERS,
    ParameterError,
    Parameters,
    split_assignment,
)

PARAMETER_TYPES = {"text": str, "date": date, "integer": int}

TOP_SPENDERS_SQL = """
    WITH spending AS (
        SELECT user_id, count(*) AS rides, sum(CAST(fare_usd AS DECIMAL(18, 6))) AS revenue
        FROM fact_rides
        WHERE ride_date BETWEEN :date_from AND :date_to
          AND user_id IS NOT NULL
          AND market_id IN (SELECT market_id FROM dim_market WHERE city = :city)
        GROUP BY user_id
    )
    SELECT user_id, segment, rides, CAST(bround(coalesce(revenue, 0), 2) AS DOUBLE) AS revenue_usd
    FROM spending LEFT JOIN dim_user USING (user_id)
    ORDER BY revenue_usd DESC, user_id
    LIMIT :limit
"""
TOP_SPENDERS_TYPES = {
    "city": "text",
    "date_from": "date",
    "date_to": "date",
    "limit": "integer",
}


def register_views(dataset: Dataset, names: Container[str]) -> None:
    """Register the tables in ``names``, including ``rebalancing_score`` if listed, as temporary views."""
    for table in (*tables.STAR_SCHEMA, *tables.SIDE_TABLES):
        if table.name in names and dataset.has(table):
            dataset.read(table).createOrReplaceTempView(table.name)
    if "rebalancing_score" in names:
        activity = rebalancing.zone_activity(dataset.idle_hours(), dataset.zone_kpi())
        rebalancing.score_zones(
            activity, dataset.markets(), dataset.zones()
        ).createOrReplaceTempView("rebalancing_score")


def run(
    dataset: Dataset,
    statement: str,
    types: Mapping[str, str] | None = None,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a statement whose ``:name`` markers are declared in ``types`` and bound from ``values``.

    Spark binds each value as a literal, which prevents SQL injection.
    """
    types, values = types or {}, values or {}
    _validate_parameters(types, values)
    return execute_statement(dataset, statement, values)


def execute_statement(
    dataset: Dataset, statement: str, values: Mapping[str, object]
) -> DataFrame:
    """Run a statement with already typed values, registering only the tables it references."""
    register_views(dataset, set(re.findall(r"\w+", statement.lower())))
    try:
        return dataset.spark.sql(statement, args=dict(values))
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            name = error.getMessageParameters()["name"]
            raise ParameterError(f"The statement needs the parameter {name}") from error
        raise


def parse_typed_assignments(
    assignments: Iterable[str],
) -> tuple[dict[str, str], dict[str, object]]:
    """Parse ``name:type=value`` strings into the ``types`` and ``values`` for ``run``."""
    types, values = {}, {}
    for key, text in map(split_assignment, assignments):
        name, _, type_name = key.partition(":")
        if type_name not in PARAMETER_TYPES:
            raise ParameterError(
                f"Declare {name} as one of {', '.join(PARAMETER_TYPES)}"
            )
        convert = (
            date.fromisoformat if type_name == "date" else PARAMETER_TYPES[type_name]
        )
        try:
            types[name], values[name] = type_name, convert(text)
        except ValueError as error:
            raise ParameterError(
                f"The parameter {name} must be {type_name}, not {text!r}"
            ) from error
    return types, values


def top_spenders(
    spark: SparkSession,
    folder: str,
    params: Parameters = PINNED_PARAMETERS,
    city: str = "Irvelo d'Oss",
) -> DataFrame:
    """Return the highest-spending riders in a city, using a parameterized SQL query."""
    values = {
        "city": city,
        "date_from": params.date_from,
        "date_to": params.date_to,
        "limit": params.limit,
    }
    return run(
        open_dataset(spark, folder), TOP_SPENDERS_SQL, TOP_SPENDERS_TYPES, values
    )


def _validate_parameters(
    types: Mapping[str, str], values: Mapping[str, object]
) -> None:
    for name in sorted(types.keys() | values.keys()):
        if name not in values:
            raise ParameterError(f"The parameter {name} has no value")
        if types.get(name) not in PARAMETER_TYPES:
            raise ParameterError(
                f"Declare {name} as one of {', '.join(PARAMETER_TYPES)}"
            )
        if type(values[name]) is not PARAMETER_TYPES[types[name]]:
            raise ParameterError(
                f"The parameter {name} must be {types[name]}, not {values[name]!r}"
            )
