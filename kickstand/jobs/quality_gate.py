"""Data quality gate that runs after the fact tables are published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.dataset import Dataset
from kickstand.operators import quality
from kickstand.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when a quality check fails in strict mode."""


def run(data: Dataset, *, strict: bool = False) -> DataFrame:
    """Run the five fact table checks and return the results. Failures are logged, or raised if ``strict``."""
    return check(data.rides(), data.snapshots(), data.repairs(), strict=strict)


def check(
    rides_df: DataFrame,
    snapshots_df: DataFrame,
    repairs_df: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run the same checks as ``run`` on DataFrames that need not be stored as fact tables."""
    check_results_df = checkpoint_rows(
        quality.checks(rides_df, snapshots_df, repairs_df)
    )
    failures = "; ".join(
        f"{row.check_name} on {row.table_name} (observed {row.observed})"
        for row in check_results_df.filter(~F.col("passed")).collect()
    )
    if failures and strict:
        raise QualityError(f"Quality checks failed: {failures}")
    if failures:
        log.warning("Quality checks failed: %s", failures)
    return check_results_df
