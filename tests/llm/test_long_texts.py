"""Tests that chunking very long texts preserves results and bounds memory use. All text is synthetic."""

import random
import tracemalloc
from functools import partial

import numpy as np
import pytest

from kickstand.llm import language, quality, simhash, texts, toxicity
from kickstand.llm.learning import sigmoid
from tests.llm.made_up import SYLLABLES, prose

EDGE_CASE_TEXTS = [
    b"",
    b" " * 500,
    b"x" * 500,
    b"kalo" + b" " * 500 + b"mipa" + b"\n" * 500 + b"tanu",
    b"kalo " + b"!? " * 500 + b"mipa",
    b"kalo \xff\xc3 mipa \xe4\xb8 " * 100,
    "kalo \u2003mipa \u00a0 ".encode() * 100,
    " \u2003".encode() * 500,
]


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(1)
    multilingual_docs = [
        [prose(rng, rng.randint(1, 150), lang) for lang in SYLLABLES] for _ in range(8)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.sample(parts, 3)).encode() for parts in multilingual_docs),
    ]


@pytest.fixture(scope="module")
def labelled(frames):
    rng = random.Random(2)
    rows = [
        (doc_id, prose(rng, 40, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    docs_df = frames.of("doc_id long, text string, lang string", rows)
    return docs_df, docs_df.selectExpr("doc_id", "CAST(lang = 'bb' AS INT) AS label")


@pytest.fixture(scope="module")
def quality_model(labelled):
    return quality.fit_quality_model(*labelled, steps=10)


@pytest.fixture(scope="module")
def scorers(labelled, quality_model):
    language_model = language.fit_language_model(labelled[0])
    return {
        "language": lambda batch: language_model.predict(batch).field("score"),
        "toxicity": toxicity.fit_toxicity_model(*labelled, steps=10).predict,
        "fingerprint": partial(simhash._compute_fingerprints, 4),
        "quality": quality_model.predict,
    }


def test_chunking_is_lossless_and_preserves_word_boundaries(monkeypatch, samples):
    monkeypatch.setattr(texts, "BATCH_BYTES", 50)
    for text in samples:
        chunks = list(texts.stretches(text))
        assert b"".join(chunks) == text
        assert [word for chunk in chunks for word in chunk.split()] == text.split()
    assert len(chunks) > 5


@pytest.mark.parametrize("limit", [20, 200, 1_000])
@pytest.mark.parametrize(
    ("name", "tolerance"),
    [("language", 1e-9), ("toxicity", 1e-6), ("fingerprint", 0), ("quality", 1e-12)],
)
def test_results_are_independent_of_chunk_size(
    monkeypatch, samples, scorers, name, tolerance, limit
):
    expected = scorers[name](samples).to_pylist()
    monkeypatch.setattr(texts, "BATCH_BYTES", limit)
    assert scorers[name](samples).to_pylist() == pytest.approx(
        expected, rel=0, abs=tolerance
    )


def test_attention_pools_passages_across_all_chunks(
    monkeypatch, samples, quality_model
):
    monkeypatch.setattr(texts, "BATCH_BYTES", 2_000)
    text = b" ".join(samples)
    features, _ = quality.extract_passage_features([text], quality_model.passage_words)
    standardised = (features - quality_model.centre) / quality_model.scale
    attention = quality.GatedAttention(
        quality_model.weights, standardised, np.array([len(features)])
    )
    assert quality_model.predict([text]).to_pylist() == pytest.approx(
        sigmoid(attention.logits)
    )


@pytest.mark.parametrize("name", ["language", "toxicity", "fingerprint", "quality"])
def test_peak_memory_does_not_grow_with_text_length(monkeypatch, scorers, name):
    monkeypatch.setattr(texts, "BATCH_BYTES", 2**15)
    passage = f"{prose(random.Random(3), 20_000)} ".encode()
    peaks = []
    for text in (passage, 10 * passage):
        tracemalloc.start()
        scorers[name]([text])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]
