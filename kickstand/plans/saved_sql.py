"""Saved SQL queries: each ``NAME.sql`` file in a directory is a query, loaded at call time.

A statement can reference any standard parameter, such as ``:date_from``, with its usual default. Declare
custom parameters with a comment line such as ``-- param city:text=Lyon``; those without a default are required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from kickstand.dataset import Dataset
from kickstand.parameters import Parameters, split_assignment
from kickstand.periods import utc_today
from kickstand.plans import analyst_sql, catalog
from kickstand.sources import csv_files, files

_PARAM_DECLARATION_PATTERN = re.compile(
    r"^--[ \t]*param[ \t]+(\w+):(\w+)(?:=([^\r\n]*))?", re.MULTILINE
)


def run(
    data: Dataset,
    query_folder: files.Location,
    name: str,
    assignments: Sequence[str] = (),
    output: files.Location | None = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Run the SQL file matching ``name``, or else the first prefix match, with ``key=value`` overrides.

    If ``output`` is set, write the result there as CSV. The directory must not already exist.
    """
    fs = files.FileSystem(data.spark, query_folder)
    sql_files = fs.glob(files.join(query_folder, "*.sql"))
    paths_by_name = {
        path.rpartition("/")[2].removesuffix(".sql"): path for path in sql_files
    }
    statement = fs.read_text(
        paths_by_name[
            catalog.resolve_query_name(name.removesuffix(".sql"), paths_by_name)
        ]
    )

    overrides = dict(map(split_assignment, assignments))
    typed_assignments = []
    for declaration in _PARAM_DECLARATION_PATTERN.finditer(statement):
        key, type_name, default = declaration.groups()
        if (raw_value := overrides.pop(key, default)) is not None:
            typed_assignments.append(f"{key}:{type_name}={raw_value}")
    standard_params = asdict(
        Parameters.from_assignments(
            today or utc_today(), map("=".join, overrides.items())
        )
    )
    bindings = {
        key: value
        for key, value in standard_params.items()
        if not isinstance(value, tuple)
    }
    result = analyst_sql.execute_statement(
        data,
        statement,
        bindings | analyst_sql.parse_typed_assignments(typed_assignments)[1],
    )
    return result if output is None else csv_files.export(result, output)
