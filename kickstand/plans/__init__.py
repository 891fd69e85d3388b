"""Named queries: functions that take a SparkSession and a folder of tables and return a DataFrame.

The folder is a warehouse or a flat extract (see ``kickstand.dataset``) and is never modified.
Queries that run a write job use a new folder under ``spark.checkpoint.dir`` and return the data
written there. ``sql/`` contains equivalent DuckDB SQL for most of the queries.
"""

from __future__ import annotations

from importlib import resources


def get_sql_definition(name: str) -> str:
    """Return the DuckDB SQL for the named query, written against an extract's tables."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
