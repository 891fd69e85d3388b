"""Fixtures for the corpus preparation tests."""

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture
def no_python_in_tasks(monkeypatch):
    """Fail the test if it sends a Python function to the executors."""
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *_: pytest.fail("Python was sent to tasks"),
    )
