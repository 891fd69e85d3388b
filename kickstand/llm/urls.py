"""URL filtering: allow and block rules, and boosted trees on lexical features where no rule fits.

Everything here is made of SQL functions; no Python runs in tasks.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.boosting import BoostedTrees, fit_boosted_trees
from kickstand.operators.skew import salted_join
from kickstand.sources.scratch import stored

ALLOW, BLOCK = "allow", "block"

# The parts of a URL that are described by how common they are, and how often they are blocked.
_AFFIX_COLUMNS = ("host_suffix", "file_suffix", "first_folder")

# An affix's block rate starts from the overall one, as if that had been seen on this many of its URLs.
_PRIOR_URL_COUNT = 20


class Rule(NamedTuple):
    """Fits a host and all its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The trees, a table of statistics for each kind of affix, and the block rate of an unseen one."""

    trees: BoostedTrees
    affixes: dict[str, DataFrame]
    block_rate: float


def extract_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest fitting ``rule`` with its ``verdict``.

    Both are null if no rule fits. Of equally long rules, one that blocks wins. The rules become part of
    the plan, which suits a policy of up to some hundreds of them.
    """
    host = F.concat(F.lit("."), F.col("host"))
    path = F.col("path")
    choice = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        choice = choice.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path), outcome
        )
    parsed = urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns({"rule": choice["rule"], "verdict": choice["verdict"]})


def fit_url_model(urls: DataFrame, trees: int = 12, depth: int = 3) -> UrlModel:
    """Learn from every ``url`` whose ``verdict`` is ``allow`` or ``block``.

    Rows with any other verdict, or none, count only towards how common their affixes are. Repeated rows
    count each time.
    """
    label = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK).cast(
        "int"
    )
    rows = stored(
        _with_lexical_features(urls.select("url", label.alias("label"))).drop("url"),
        "url-features",
    )
    total, labelled, blocked = rows.agg(
        F.count("*"), F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    block_rate = (blocked + 1) / (labelled + 2)
    smoothed = (F.count_if(F.col("label") == 1) + _PRIOR_URL_COUNT * block_rate) / (
        F.count("label") + _PRIOR_URL_COUNT
    )
    affixes = {}
    for affix in _AFFIX_COLUMNS:
        statistics = (F.count("*") / total).alias(f"{affix}_share"), smoothed.alias(
            f"{affix}_block_rate"
        )
        affixes[affix] = stored(rows.groupBy(affix).agg(*statistics), "url-affixes")
    training = _with_affix_statistics(
        rows.filter(F.col("label").isNotNull()), affixes, block_rate
    )
    features = [name for name in training.columns if name != "label"]
    return UrlModel(
        fit_boosted_trees(training, features, trees, depth), affixes, block_rate
    )


def classify_urls(
    urls: DataFrame, rules: Sequence[Rule], model: UrlModel, block_above: float = 0.5
) -> DataFrame:
    """As ``apply_rules``, but the model's ``block_score`` decides the ``verdict`` where no rule fits.

    A null ``url`` counts as empty. A model that saw no labels allows everything. Every row is kept,
    repeated ones too, and the five added columns replace any of their names.
    """
    ruled = apply_rules(urls, rules).select("url", F.struct("*").alias("row"))
    described = _with_affix_statistics(
        _with_lexical_features(ruled), model.affixes, model.block_rate
    )
    scored = described.select(
        F.col("row").withField("block_score", model.trees.probability()).alias("row")
    )
    learned = F.when(F.col("block_score") > block_above, BLOCK).otherwise(ALLOW)
    return scored.select("row.*").withColumn("verdict", F.coalesce("verdict", learned))


def _with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that are read off the ``url`` itself, and its affixes."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(
            _extract_url_part("url", r"^[^?#]*\?([^#]*)"), "[^&]+"
        ),
        "host_suffix": F.substring_index(F.substring_index(host, ".", -1), ":", 1),
        "file_suffix": F.regexp_extract(path, r"\.([^./]*+)\z", 1),
        "first_folder": F.regexp_extract(path, "^/([^/]*)/", 1),
    }
    parsed = urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns(features).drop("host", "path")


def _with_affix_statistics(
    rows: DataFrame, affixes: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    for affix, statistics in affixes.items():
        unseen = {f"{affix}_share": 0.0, f"{affix}_block_rate": block_rate}
        rows = salted_join(rows, statistics, affix, "left").drop(affix).fillna(unseen)
    return rows


def _entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters, in bits."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    shares = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.round(
        F.aggregate(
            shares, F.lit(0.0), lambda total, share: total - share * F.log2(share)
        ),
        9,
    )


def _extract_url_part(url: str, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
