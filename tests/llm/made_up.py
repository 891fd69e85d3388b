"""Synthetic text generators for tests, and a numerical check for analytic gradients."""

import random

import numpy as np
import pytest

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ta", "la", "ko"],
    "bb": ["sch", "ung", "ber", "ei", "zu", "öl", "tz", "ach"],
    "cc": ["жи", "ра", "до", "ну", "ве", "ст", "ко", "мы"],
}

# Null, empty and very long texts, duplicate rows, a duplicate ID and a null ID.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 34 !?"),
    (5, "kalo mipa " * 60_000),
    (6, "x" * 300_000),
    (7, "Ǆ İstanbul ß 😀 \x00 中文"),
    (8, "kalo mipa"),
    (8, "kalo mipa"),
    (8, "tanu"),
    (None, "lami"),
]


def words(chance: random.Random, count, language="aa"):
    return [
        "".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count, language="aa"):
    return " ".join(words(chance, count, language)).capitalize() + "."


def assert_gradient(loss_fn, params, gradient):
    """Check a gradient against a central finite difference, perturbing ``params`` in a random direction."""
    step = np.random.default_rng(0).normal(0, 1e-6, params.shape)
    params += step
    loss_plus = loss_fn()
    params -= 2 * step
    loss_minus = loss_fn()
    params += step
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * step).sum(), rel=1e-5, abs=1e-13
    )
