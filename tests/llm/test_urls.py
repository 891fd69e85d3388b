"""Tests for URL rules and the fallback boosted-tree classifier. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kickstand.llm import boosting, queries, urls
from tests.compare import assert_rows, column, values
from tests.llm.made_up import words

LABELLED_SCHEMA = "url string, verdict string"

RULE_CASES = [
    (
        "HTTP://WWW.Example.COM/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://net/es/1://com/", "net", "/es/1://com/", "net/es/", "block"),
    ("https://É.com?to=/en/", "É.com", "", None, None),
    ("https://a.com:80/\n", "a.com:80", "/\n", None, None),
    ("a.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        name, *path = words(rng, rng.randint(2, 4))
        host = f"{name}.{rng.choice(['org', 'com'])}"
        path = "/".join(path)
        query = ""
        kind = rng.randrange(6)
        if kind == 0:
            host = f"{rng.getrandbits(96):x}.com"
        elif kind == 1:
            query = "?" + "&".join(f"{key}=1" for key in words(rng, 5))
        elif kind == 2:
            host = f"{name}.zzz"
        yield f"https://{host}/{path}{query}", "block" if kind < 3 else "allow"


def test_longest_matching_rule_takes_precedence(frames):
    assert_rows(
        urls.apply_rules(frames.of("url string", RULE_CASES), queries.URL_RULES),
        RULE_CASES,
    )
    tied_rules = [
        urls.Rule(urls.ALLOW, "test", "/"),
        urls.Rule(urls.BLOCK, "test", "/"),
    ]
    assert column(
        urls.apply_rules(frames.of("url string", [("x://a.test/",)]), tied_rules),
        "verdict",
    ) == ["block"]


def test_model_classifies_held_out_urls_unless_a_rule_matches(frames):
    model = urls.fit_url_model(
        frames.of(LABELLED_SCHEMA, make_labelled_urls(1_500, seed=1)), trees=4
    )
    held_out_df = frames.of("url string, truth string", make_labelled_urls(500, seed=2))
    classified_df = urls.classify_urls(held_out_df, [], model)
    assert classified_df.filter("verdict = truth").count() >= 490
    overridden_df = urls.classify_urls(
        held_out_df, [urls.Rule(urls.ALLOW, "zzz", "/")], model
    ).filter("rule = 'zzz/'")
    assert set(values(overridden_df, "verdict", F.col("block_score") > 0.5)) == {
        ("allow", True)
    }


def test_tree_takes_newton_step_on_each_side_of_best_split(frames):
    rows = [(int(x > 2), 7.0, float(x)) for x in (1, 2, 3) * 10] + [(1, 7.0, None)] * 10
    training_df = frames.of("label int, flat double, x double", rows)
    model = boosting.fit_boosted_trees(training_df, ["flat", "x"], trees=1, rate=1.0)
    assert model.trees[0].splits == {1: ("x", 2.0)}
    step = 20 * 0.5 / (20 * 0.25 + 1)
    expected = [(0, 1 / (1 + math.exp(step))), (1, 1 / (1 + math.exp(-step)))]
    assert_rows(training_df.select("label", model.probability()).distinct(), expected)


def test_query_learns_rules_without_python_in_tasks(
    spark, sample_folder, no_python_in_tasks
):
    rows = queries.url_verdicts(spark, sample_folder).collect()
    assert len(rows) == 250
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert all((row.block_score > 0.5) == (row.verdict == "block") for row in rows)


@pytest.mark.parametrize(
    "rows", [[], [*RULE_CASES, *RULE_CASES, ("http://a/" + "a.b" * 100_000,)]]
)
def test_model_trained_without_labels_allows_edge_case_urls(frames, rows):
    colliding_columns = {
        name: F.lit("old")
        for name in ("verdict", "host", "block_score", "row", "parameters")
    }
    urls_df = frames.of("url string", rows).withColumns(colliding_columns)
    classified_df = urls.classify_urls(urls_df, [], urls.fit_url_model(urls_df)).select(
        "verdict", "block_score", "row", "parameters"
    )
    assert_rows(classified_df, [("allow", 0.5, "old", "old")] * len(rows))
