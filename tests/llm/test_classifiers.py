"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.llm import quality, queries, toxicity
from kickstand.llm.corpus import read_table
from kickstand.llm.learning import SampleLimits, sample_labelled_texts
from kickstand.llm.recurrent import AttentiveGru
from tests.compare import column
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, assert_gradient, prose, words

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["grumblewart", "grumblesnot", "grumblefink", "zorkbrain"]


def insulting(chance, count, insults=INSULTS):
    tokens = words(chance, count) + chance.choices(insults, k=2 + count // 50)
    chance.shuffle(tokens)
    return " ".join(tokens)


def partly_junk(chance, count):
    return f"{prose(chance, count)} {' $$$ '.join(words(chance, 60))} {prose(chance, count)}"


def make_labelled_examples(frames, make_negative, make_positive):
    rng = random.Random(3)
    docs = [
        (doc_id, (make_negative, make_positive)[doc_id % 2](rng, rng.randint(5, 200)))
        for doc_id in range(300)
    ]
    return frames.of(DOCS_SCHEMA, docs), frames.of(
        LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def quality_model(frames):
    return quality.fit_quality_model(
        *make_labelled_examples(frames, partly_junk, prose)
    )


@pytest.fixture(scope="module")
def toxicity_model(frames):
    return toxicity.fit_toxicity_model(
        *make_labelled_examples(frames, prose, insulting)
    )


def randomise_weights(weights):
    rng = np.random.default_rng(1)
    return {name: rng.normal(0, 0.7, value.shape) for name, value in weights.items()}


def test_gated_attention_gradients():
    rng = np.random.default_rng(0)
    weights = randomise_weights(quality.GatedAttention.initial_weights(rng, 5, 4))
    features = rng.normal(size=(8, 5))
    bag_sizes = np.array([1, 4, 3])
    logit_grads = rng.normal(size=3)
    build_network = partial(quality.GatedAttention, weights, features, bag_sizes)
    for name, gradient in build_network().gradients(logit_grads).items():
        assert_gradient(
            lambda: build_network().logits @ logit_grads, weights[name], gradient
        )


def test_gru_gradients_and_padding():
    rng = np.random.default_rng(0)
    weights = randomise_weights(AttentiveGru.initial_weights(rng, 5, 3))
    inputs = rng.normal(size=(6, 4, 5))
    logit_grads = rng.normal(size=4)
    mask = np.arange(6)[:, None] < [6, 4, 1, 6]

    def compute_loss():
        return AttentiveGru(weights, inputs, mask).logits @ logit_grads

    network = AttentiveGru(weights, inputs, mask, learning=True)
    weight_grads, input_grads = network.gradients(logit_grads)
    for name, gradient in weight_grads.items():
        assert_gradient(compute_loss, weights[name], gradient)
    assert_gradient(compute_loss, inputs, input_grads)
    assert AttentiveGru(weights, inputs[:4], mask[:4]).logits[1] == pytest.approx(
        network.logits[1]
    )


def test_attention_focuses_on_low_quality_passage(frames, quality_model):
    rng = random.Random(4)
    texts = [prose(rng, 1200), partly_junk(rng, 600)]
    clean_score, junk_score = column(
        quality.score_quality(frames.of(DOCS_SCHEMA, enumerate(texts)), quality_model),
        "score",
    )
    assert clean_score > 0.9 and junk_score < quality.QUALITY_THRESHOLD

    features, bag_sizes = quality.extract_passage_features(
        [texts[1].encode()], quality_model.passage_words
    )
    standardised = (features - quality_model.centre) / quality_model.scale
    attention = quality.GatedAttention(
        quality_model.weights, standardised, bag_sizes
    ).attention
    assert len(attention) == 21 and attention[9:12].sum() > 0.7


@pytest.mark.parametrize("before", [0, 47, 5_000, 10_000])
def test_detects_toxic_passage_at_any_position_in_long_text(toxicity_model, before):
    rng = random.Random(5)
    clean_words = words(rng, 10_000)
    texts = [
        clean_words,
        [*clean_words[:before], insulting(rng, 10), *clean_words[before:]],
    ]
    clean_score, toxic_score = toxicity_model.predict(
        [" ".join(text).encode() for text in texts]
    ).to_pylist()
    assert clean_score < 0.3 and toxic_score >= toxicity.TOXICITY_THRESHOLD


def test_detects_unseen_spellings_from_character_features(toxicity_model):
    text = insulting(random.Random(6), 10, ["Grumblewarts", "zorkbrained"])
    assert (
        toxicity_model.predict([text.encode()])[0].as_py()
        >= toxicity.TOXICITY_THRESHOLD
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recall", "least_precision"),
    [
        (queries.document_quality, "quality", 0.99, 0.99),
        (queries.document_toxicity, "toxic", 0.9, 0.9),
    ],
)
def test_held_out_recall_and_precision(
    spark, large_sample_folder, query, label, least_recall, least_precision
):
    scored_pdf = query(spark, large_sample_folder).toPandas()
    assert len(scored_pdf) == 10_000 and scored_pdf.score.between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_table(spark, large_sample_folder, "labels").toPandas()
    )
    assert held_out_pdf.predicted[held_out_pdf[label] == 1].mean() >= least_recall
    assert held_out_pdf[label][held_out_pdf.predicted == 1].mean() >= least_precision


@pytest.mark.parametrize(
    ("score", "model"),
    [
        (quality.score_quality, "quality_model"),
        (toxicity.score_toxicity, "toxicity_model"),
    ],
)
def test_scores_edge_case_rows_independently(frames, request, score, model):
    model = request.getfixturevalue(model)
    scores = column(
        score(
            frames.of(DOCS_SCHEMA, EDGE_CASE_DOCS)
            .coalesce(1)
            .withColumn("score", F.lit("old")),
            model,
        ),
        "score",
    )
    unbatched_scores = [
        model.predict([(text or "").encode()])[0].as_py() for _, text in EDGE_CASE_DOCS
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-5) and all(
        0 <= value <= 1 for value in scores
    )
    assert scores[:3] == [0, 0, 0]
    assert score(frames.of(DOCS_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize(
    "fit", [quality.fit_quality_model, toxicity.fit_toxicity_model]
)
def test_fit_handles_no_labels_or_single_class(frames, fit):
    def fit_and_score(docs, labels):
        model = fit(
            frames.of(DOCS_SCHEMA, docs).withColumn("label", F.lit("clash")),
            frames.of(LABELS_SCHEMA, labels),
            steps=20,
        )
        return model.predict([b"kalo mipa"])[0].as_py()

    assert fit_and_score([], []) == 0.5
    assert (
        fit_and_score(EDGE_CASE_DOCS, [(1, 1), (2, 1), (8, 1), (None, 0), (4, None)])
        > 0.5
    )


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(frames):
    docs_df, labels_df = make_labelled_examples(frames, prose, prose)
    limits = SampleLimits(texts=20, text_bytes=6_000)
    texts, targets = sample_labelled_texts(docs_df, labels_df, limits)
    assert texts == sample_labelled_texts(docs_df.repartition(7), labels_df, limits)[0]
    assert {text.decode() for text in texts} <= set(column(docs_df, "text"))
    for label in (0, 1):
        assert (
            5_000
            < sum(len(text) for text, target in zip(texts, targets) if target == label)
            <= 6_000
        )


def test_sample_deduplicates_texts_using_majority_label(frames):
    docs_df = frames.of(
        DOCS_SCHEMA, [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "b")]
    )
    labels_df = frames.of(
        LABELS_SCHEMA, [(1, 1), (2, 0), (3, 0), (4, 0), (5, 1), (6, 1)]
    )
    assert sorted(zip(*sample_labelled_texts(docs_df, labels_df, SampleLimits()))) == [
        (b"a", 0),
        (b"b", 1),
    ]
