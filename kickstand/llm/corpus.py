"""Corpus table readers and the holdout fold excluded from each model's training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.sources import files


@dataclass(frozen=True)
class Fold:
    """One of ``folds`` deterministic document splits, assigned by the CRC-32 of ``doc_id`` cast to string."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether each row is in this fold. Rows with a null id belong to no fold."""
        remainder = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return remainder.eqNullSafe(self.remainder).alias("held_out")


LANGUAGE_FOLD = Fold(4, 2)
TOXICITY_FOLD = Fold(3, 1)
QUALITY_FOLD = Fold(5, 0)


def read_table(spark: SparkSession, corpus_dir: files.Location, name: str) -> DataFrame:
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def read_training_labels(
    spark: SparkSession, corpus_dir: files.Location, label_col: str, fold: Fold
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding the holdout fold."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~fold.held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )
