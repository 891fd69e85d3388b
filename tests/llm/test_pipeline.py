"""Tests for the corpus pipeline, using synthetic data with low-quality text, duplicates and benchmark contamination."""

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kickstand.llm.corpus import read_table
from kickstand.sources.scratch import stored
from tests.compare import column, values
from tests.llm.made_up import EDGE_CASE_DOCS, prose, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

CLEAN, JUNK = range(120), range(200, 240)
NO_LETTERS = 300
COPY = 301
NEAR_COPY = 302
LEAK = 303


@pytest.fixture(scope="module")
def folder(frames, tmp_path_factory):
    rng = random.Random(1)
    benchmark_text = prose(rng, 30)
    long_text = prose(rng, 6_000)
    languages = {doc_id: "aa" if doc_id % 3 else "bb" for doc_id in CLEAN}
    docs = [
        (doc_id, prose(rng, rng.randint(3, 300), lang), lang)
        for doc_id, lang in languages.items()
    ]
    docs[1] = (1, long_text, "aa")
    docs += [(doc_id, "!! ".join(words(rng, 80)).upper(), "aa") for doc_id in JUNK]
    docs += [
        (NO_LETTERS, " ".join(str(rng.randrange(10**5)) for _ in range(200)), None),
        (COPY, *docs[2][1:]),
        (NEAR_COPY, f"{long_text} Kalo.", "aa"),
        (LEAK, f"{prose(rng, 90)} {benchmark_text} {prose(rng, 90)}", "aa"),
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK)) for doc_id, *_ in docs if doc_id % 2 == 0
    ]
    path = tmp_path_factory.mktemp("corpus")
    frames.of(DOCUMENTS_SCHEMA, docs).write.parquet(str(path / "documents.parquet"))
    frames.of("doc_id long, quality int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    frames.of("item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_filter_drops_exactly_the_expected_documents(spark, folder):
    docs_df = read_table(spark, folder, "documents").withColumns(
        {"score": F.lit("mine"), "row": F.lit(1)}
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, [NO_LETTERS], [COPY, NEAR_COPY], [LEAK]]
    ):
        filtered_df = stored(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(values(filtered_df)) == sorted(
            row for row in values(docs_df) if row[0] not in dropped_ids
        ), name
        docs_df = filtered_df


def test_pipeline_packs_only_clean_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert set(column(packed_df.filter("sequence_id IS NOT NULL"), "doc_id")) == set(
        CLEAN
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, frames, folder, name, stage, rows
):
    docs_df = frames.of(DOCUMENTS_SCHEMA, [(*row, "aa") for row in rows])
    output_ids = column(stage(spark, docs_df, folder), "doc_id")
    dropped_ids_by_stage = {
        "quality_classifier": {1, 2, 3},
        "language_id": {1, 2, 3, 4},
        "simhash_near_dedup": {2, 3},
    }
    assert set(output_ids) == {doc_id for doc_id, _ in rows} - dropped_ids_by_stage.get(
        name, set()
    )


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_language_filter_drops_unknown_languages(spark, frames, folder, languages):
    rng = random.Random(2)
    clean_rows = [
        (prose(rng, rng.randint(1, 300), lang), lang) for lang in languages * 40
    ]
    # Synthetic words of random letters. Some of these rows still have a language label.
    noise_rows = [
        (
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
                for _ in range(250)
            ),
            lang,
        )
        for lang in [None, "aa"] * 4
    ]
    docs_df = frames.of(
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(clean_rows + noise_rows)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    assert sorted(column(filtered_df, "doc_id")) == list(range(len(clean_rows)))


def test_language_filter_keeps_all_documents_when_none_are_labelled(
    spark, frames, folder
):
    docs_df = frames.of(DOCUMENTS_SCHEMA, [(1, "Kalo mipa.", None)])
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    ) == values(docs_df)
