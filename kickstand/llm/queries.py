"""Named queries: each applies one operator, with production parameters, to a full table in a data folder."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm import (
    chat,
    decontamination,
    extraction,
    language,
    packing,
    quality,
    simhash,
    tokens,
    toxicity,
    urls,
)
from kickstand.llm.corpus import (
    LANGUAGE_FOLD,
    QUALITY_FOLD,
    TOXICITY_FOLD,
    read_table,
    read_training_labels,
)
from kickstand.llm.neighbours import find_nearest_neighbours
from kickstand.llm.positional_index import PositionalIndex

# Crawl policy: hosts and paths that are explicitly allowed or blocked.
URL_RULES = [
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on documents that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs.filter(~LANGUAGE_FOLD.held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", LANGUAGE_FOLD.held_out(), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest other embeddings for each one whose id is divisible by 50, at a measured recall."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    return decontamination.contamination(
        index, read_table(spark, folder, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labelled documents that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        TOXICITY_FOLD.held_out(),
        "score",
        _predict_label(toxicity.TOXICITY_THRESHOLD),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format logged conversations as ChatML, dropping snapshots and duplicates of other conversations."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate cluster (Hamming distance threshold 4)."""
    clusters = simhash.cluster_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, distance=4
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs that match a rule are the training data for the rest."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = urls.classify_urls(
        pages, URL_RULES, urls.fit_url_model(urls.apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = tokens.tokenize_and_split(
        read_table(spark, folder, "documents"), capacity=2048, end_id=0
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on labelled documents that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id",
        QUALITY_FOLD.held_out(),
        "score",
        _predict_label(quality.QUALITY_THRESHOLD),
    )


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the named query. Only available for queries expressible in SQL."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
