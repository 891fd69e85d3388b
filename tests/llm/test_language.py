"""Tests for language identification."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kickstand import session
from kickstand.llm import language, queries
from kickstand.llm.corpus import read_table
from tests.compare import assert_rows, column, values
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, SYLLABLES, prose

LABELLED_SCHEMA = "lang string, text string"

_rng = random.Random(1)
TRAINING_ROWS = [(lang, prose(_rng, 40, lang)) for lang in SYLLABLES for _ in range(8)]


@pytest.fixture(scope="module")
def model(frames):
    return language.fit_language_model(
        frames.of(LABELLED_SCHEMA, [*TRAINING_ROWS, (None, "qqq"), ("aa", None)])
    )


def features(word, n):
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_backoff(text):
    counts = defaultdict(Counter)
    for lang, example in TRAINING_ROWS:
        for n in range(6):
            for word in example[:-1].lower().split():
                counts[n, lang].update(features(word, n))

    def log_frequency(n, lang, feature):
        min_frequency = min(
            min(counts[n, other].values()) / counts[n, other].total()
            for other in SYLLABLES
        )
        return math.log(
            counts[n, lang][feature] / counts[n, lang].total() or min_frequency / 5
        )

    log_scores = Counter()
    words = text[:-1].lower().split()
    for word in words:
        for n in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, n)
                if any(counts[n, lang][f] for lang in SYLLABLES)
            ]
            if known_features:
                for lang in SYLLABLES:
                    log_scores[lang] += sum(
                        log_frequency(n, lang, f) for f in known_features
                    ) / len(known_features)
                break
    likelihoods = {
        lang: math.exp(log_scores[lang] / math.sqrt(len(words))) for lang in SYLLABLES
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


def test_scores_match_reference_implementation(frames, model):
    rng = random.Random(2)
    texts = [prose(rng, size, lang) for lang in SYLLABLES for size in (1, 2, 5)]
    texts += ["Kasch жиber.", "Zzzi.", "Qqq.", "Ka schung до."]
    predictions_df = language.identify_language(
        frames.of(DOCS_SCHEMA, enumerate(texts)), model
    )
    for text, lang, score in values(predictions_df, "text", "lang_pred", "score"):
        assert reference_backoff(text) == (lang, pytest.approx(score, rel=1e-5))


@pytest.mark.parametrize(
    ("vocabulary", "broadcast_bytes"), [(12, session.MAX_BROADCAST_BYTES), (0, -1)]
)
def test_looks_up_counts_missing_from_in_memory_vocabulary(
    frames, monkeypatch, model, vocabulary, broadcast_bytes
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    texts = [prose(rng, size, lang) for lang in SYLLABLES for size in (1, 1, 2, 5)]
    texts += ["Kasch жиber.", "Zzzi.", "Qqq.", "Ka schung до."]
    docs_df = frames.of(DOCS_SCHEMA, [*enumerate(texts), *EDGE_CASE_DOCS])
    small_model = language.fit_language_model(
        frames.of(LABELLED_SCHEMA, TRAINING_ROWS), vocabulary=vocabulary
    )
    actual, expected = (
        sorted(values(language.identify_language(docs_df, m)), key=str)
        for m in (small_model, model)
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-6), *row[4:]) for row in expected
    ]
    for _, text, lang, score, *_ in actual:
        assert text not in texts or reference_backoff(text) == (
            lang,
            pytest.approx(score, rel=1e-5),
        )


def test_out_of_vocabulary_words_back_off_to_ngrams(frames):
    small_model = language.fit_language_model(
        frames.of(LABELLED_SCHEMA, TRAINING_ROWS), vocabulary=12
    )
    assert all(
        len(table.feature) <= 3 * 12 for table in small_model.frequencies.values()
    )
    unseen_df = frames.of(
        DOCS_SCHEMA, enumerate(["KALOMINUPATA", "schungbereizuöl", "жирадонувест"])
    )
    assert column(language.identify_language(unseen_df, small_model), "lang_pred") == [
        "aa",
        "bb",
        "cc",
    ]


def test_held_out_documents_are_identified(spark, sample_folder):
    predictions_df = queries.document_languages(spark, sample_folder)
    rows = predictions_df.join(
        read_table(spark, sample_folder, "documents"), "doc_id"
    ).toPandas()
    assert len(rows) == 1000 and 0.2 < rows.held_out.mean() < 0.3
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.99


def test_scores_edge_case_rows_and_overwrites_output_columns(frames, model):
    docs_df = frames.of(DOCS_SCHEMA, EDGE_CASE_DOCS).withColumns(
        {"score": F.lit("old"), "lang_pred": F.lit(0), "lang": F.lit("bb")}
    )
    predictions = values(
        language.identify_language(docs_df, model), "lang_pred", "score"
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert [lang for lang, _ in predictions[7:]] == ["aa"] * 4
    assert (
        all(0 < score <= 1 for _, score in predictions[4:])
        and predictions[7] == predictions[8]
    )
    assert language.identify_language(frames.of(DOCS_SCHEMA, []), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(frames):
    def fit_and_predict(training_rows):
        model = language.fit_language_model(frames.of(LABELLED_SCHEMA, training_rows))
        return language.identify_language(
            frames.of(DOCS_SCHEMA, [(1, "word")]), model
        ).select("lang_pred", "score")

    assert_rows(fit_and_predict([("zz", "word"), ("yy", "word")]), [("yy", 0.5)])
    assert_rows(fit_and_predict([]), [("und", 0.0)])
