"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from kickstand.session import build_session, local_settings
from kickstand.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import DataFrameFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "kickstand-tests",
        {
            **local_settings(),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use an unusual UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to an extract with twelve weeks of data for a small fleet."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Write an edge-case extract with ties, nulls, duplicates and boundary values, and return its path."""
    return awkward.write(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def frames(spark):
    return DataFrameFactory(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
