"""Salted join between a fact table with skewed keys and a large dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.literals import is_in
from kickstand.session import is_broadcastable

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_SALTED_KEYS = 1000


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that distributes hot and null keys across all tasks.

    Fact rows with these keys are salted by source partition id, and the matching dimension row is
    replicated once per salt value. A small dimension is broadcast instead.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), key, how)

    hot_key_counts = (
        facts.groupBy(F.xxhash64(key))
        .count()
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    is_hot_key = is_in(f"xxhash64({key})", [key_hash for key_hash, _ in hot_key_counts])
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot_key, num_partitions).otherwise(1)
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")
