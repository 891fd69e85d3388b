"""Tests for the positional index and benchmark decontamination."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from kickstand.llm import decontamination, queries
from kickstand.llm.positional_index import PositionalIndex
from tests.compare import assert_rows
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_find_contamination(docs, items, ngram_size):
    item_ngrams = {
        (str(item_id), tuple(words[start : start + ngram_size]))
        for item_id, text in items
        if (words := split(text))
        for start in range(max(len(words) - ngram_size, 0) + 1)
    }
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = split(text), set(), set()
        for item_id, ngram in item_ngrams:
            for start in range(len(words)):
                if (
                    words[start] == ngram[0]
                    and tuple(words[start : start + len(ngram)]) == ngram
                ):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {"None"}
        ), bool(matched_positions)


def test_query_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            queries.get_reference_sql("benchmark_contamination")
        ).fetchall()
    assert sum(row[-1] for row in expected) > 10
    assert_rows(queries.benchmark_contamination(spark, sample_folder), expected)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_contamination_matches_brute_force_across_segments(
    frames, configured, batch_rows
):
    configured("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(1)

    def generate_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "A,", "b\n", "é_", "É ", "7-"], k=rng.randint(0, max_words)
            )
        )

    docs = [(doc_id, generate_text(40)) for doc_id in range(150)]
    items = [(item_id, generate_text(8)) for item_id in range(25)] + [
        (99, "a b unseen a b a b")
    ]
    index = PositionalIndex.build(frames.of(DOCS_SCHEMA, docs), segment_bytes=300)
    result_df = decontamination.contamination(
        index, frames.of(ITEMS_SCHEMA, items), window=4
    )
    assert_rows(result_df, reference_find_contamination(docs, items, 4))


@pytest.mark.parametrize(
    ("slop", "spans"),
    [
        (0, [(1, 1, 5)]),
        (1, [(1, 1, 5), (2, 0, 5)]),
        (2, [(1, 1, 5), (2, 0, 5), (3, 1, 7)]),
    ],
)
def test_slop_allows_gaps_in_ordered_matches_within_a_document(
    spark, frames, tmp_path, slop, spans
):
    texts = [
        "x a b c d",
        "a b x c d",
        "a a x b c x d",
        "a c b d",
        "a x x x b c d",
        "x a b",
        "c d",
    ]
    PositionalIndex.build(
        frames.of(DOCS_SCHEMA, enumerate(texts, 1)).coalesce(1), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    result_df = decontamination.find_contaminated_spans(
        index, frames.of(ITEMS_SCHEMA, [(7, "A b c d")]), slop=slop
    )
    assert_rows(result_df, [(doc_id, "7", start, end) for doc_id, start, end in spans])


def test_handles_edge_cases_in_documents_and_benchmark(frames):
    items = [
        (1, None),
        (2, ""),
        (10, "mipa kalo " * 6),
        (10, "mipa kalo " * 6),
        (9, "KALO"),
        (None, "lami"),
    ]
    colliding_columns = {
        name: F.lit("old") for name in ("segment", "term", "n_hit", "words")
    }
    index = PositionalIndex.build(
        frames.of(DOCS_SCHEMA, EDGE_CASE_DOCS).withColumns(colliding_columns)
    )
    result_df = decontamination.contamination(
        index, frames.of(ITEMS_SCHEMA, items).withColumns(colliding_columns)
    )
    assert_rows(result_df, reference_find_contamination(EDGE_CASE_DOCS, items, 10))


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(frames, docs, items):
    index = PositionalIndex.build(frames.of(DOCS_SCHEMA, docs))
    assert_rows(
        decontamination.contamination(index, frames.of(ITEMS_SCHEMA, items)),
        reference_find_contamination(docs, items, 10),
    )
