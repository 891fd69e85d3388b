"""Pipeline from raw documents to packed training sequences, in five stages built on ``kickstand.llm``.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also
contains ``labels`` and ``benchmark``. Filter stages return the retained rows unchanged, including any
extra columns. Null text is treated as empty, duplicate rows are kept or dropped together until
deduplication retains one of them, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm import decontamination, language, packing, quality, simhash, tokens
from kickstand.llm.corpus import (
    LANGUAGE_FOLD,
    QUALITY_FOLD,
    read_table,
    read_training_labels,
)
from kickstand.llm.positional_index import PositionalIndex
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import stored

MIN_LANGUAGE_SCORE = 0.5
SEQUENCE_LENGTH = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, only blank documents are dropped."""
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality", QUALITY_FOLD)
    )
    scored_df = quality.score_quality(_nest_original_row(docs), model)
    return scored_df.filter(F.col("score") >= quality.QUALITY_THRESHOLD).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, match no corpus language, or have no dominant language.

    If no training document has a ``lang`` label, the model has no languages and all documents are kept.
    """
    model = language.fit_language_model(docs.filter(~LANGUAGE_FOLD.held_out()))
    if not model.languages:
        return docs
    predictions_df = language.identify_language(_nest_original_row(docs), model)
    return predictions_df.filter(
        F.col("lang_fits") & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster, linking SimHash fingerprints within Hamming distance 4."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    # IDs may be null or duplicated, so index rows by a hash of their ID and text.
    keyed_df = _nest_original_row(docs).withColumn(
        "doc_id", F.xxhash64("row.doc_id", "text")
    )
    report_df = decontamination.contamination(
        PositionalIndex.build(keyed_df), read_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids_df = stored(
        report_df.filter("contaminated").select("doc_id").distinct(), "contaminated"
    )
    return keyed_df.join(
        broadcast_if_small(contaminated_ids_df), "doc_id", "left_anti"
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk to a sequence; ``packing.assemble_sequences`` concatenates them."""
    chunks_df = tokens.tokenize_and_split(docs, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.pack(chunks_df, SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest the original row in a struct so its columns cannot collide with those added by operators."""
    return docs.select("text", F.struct("*").alias("row"))
