"""Every query with a SQL definition matches the result of running that SQL in DuckDB."""

import importlib
import pkgutil
from importlib import resources

import pytest

from kickstand import plans
from tests.compare import assert_matches_sql

PLAN_MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in resources.files(plans).joinpath("sql").iterdir()
)


def get_query_by_name(name):
    (query,) = {
        getattr(module, name)
        for module in PLAN_MODULES
        if callable(getattr(module, name, None))
    }
    return query


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(spark, request, name, extract):
    folder = request.getfixturevalue(extract)
    assert_matches_sql(
        get_query_by_name(name)(spark, folder), folder, plans.get_sql_definition(name)
    )
