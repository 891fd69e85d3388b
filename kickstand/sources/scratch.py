"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is stored there survives the loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kickstand-")
    if (
        active_dir is None
        or f"{urlsplit(checkpoint_dir).path.rstrip('/')}/" not in f"{active_dir}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so later actions see the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Unlike ``checkpoint_rows``, this gives downstream plans column pruning and accurate size
    statistics for broadcast decisions.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
