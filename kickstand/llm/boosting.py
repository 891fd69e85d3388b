"""Gradient-boosted trees for binary classification, trained and scored using only SQL functions.

Rows are binned and counted once. Each tree level then takes one aggregation of gradients by node,
feature and bin, whose size is bounded by the hyperparameters. The model compiles to a single SQL
expression, so scoring stays inside Spark's generated code.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.sources.scratch import stored

# L2 regularization on leaf values, and the minimum loss reduction required to split a node.
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if feature <= threshold, else ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, render_leaf: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.sql(render_leaf, 2 * node)}, {self.sql(render_leaf, 2 * node + 1)})"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


@dataclass
class BoostedTrees:
    prior: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the probability of label 1. Null features are treated as greater than every threshold."""
        margin = " + ".join(
            [f"{self.prior!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    trees: int = 12,
    max_depth: int = 3,
    rate: float = 0.5,
    num_bins: int = 32,
) -> BoostedTrees:
    """Fit a model to the 0/1 ``label`` column of all rows, using Newton steps on the logistic loss.

    Boosting stops early when no split has enough gain. Ties are broken by feature order, then by the
    lowest threshold. Empty input yields a model that always predicts 0.5.
    """
    binned_df = _bin_and_count(
        stored(df.select("label", *features), "boosting-rows"), features, num_bins
    )
    positives, total = binned_df.agg(F.sum("ones"), F.sum("rows")).fillna(0).first()
    model = BoostedTrees(math.log((positives + 1) / (total - positives + 1)), [])
    while (
        len(model.trees) < trees
        and (tree := _grow_tree(binned_df, features, model, max_depth, rate)).splits
    ):
        model.trees.append(tree)
    return model


def _bin_and_count(df: DataFrame, features: Sequence[str], num_bins: int) -> DataFrame:
    """Bin features by rounding up to a quantile, then count ``rows`` and positives (``ones``) per bin combination."""
    percentiles = [i / num_bins for i in range(1, num_bins + 1)]
    quantiles = df.agg(
        *(
            F.percentile_approx(F.col(name).cast("double"), percentiles)
            for name in features
        )
    ).first()

    def bin_feature(name: str, edges: list[float] | None) -> Column:
        cases = " ".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        )
        return F.expr(f"CASE {cases} ELSE double('inf') END").alias(name)

    grouped = df.groupBy(*map(bin_feature, features, quantiles))
    return stored(
        grouped.agg(F.count("*").alias("rows"), F.sum("label").alias("ones")),
        "boosting-cells",
    )


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    max_depth: int,
    rate: float,
) -> Tree:
    expected_positives = F.col("rows") * F.col("probability")
    gradients_df = binned_df.withColumn("probability", model.probability()).withColumns(
        {
            "gradient": expected_positives - F.col("ones"),
            "hessian": expected_positives * (1 - F.col("probability")),
        }
    )
    tree = Tree()
    for level in range(max_depth):
        histogram_df = (
            gradients_df.withColumn("node", F.expr(tree.sql(str)))
            .filter(F.col("node") >= 2**level)
            .select(
                "node",
                "gradient",
                "hessian",
                F.posexplode(F.array(*features)).alias("feature", "cut"),
            )
            .groupBy("node", "feature", "cut")
            .agg(F.sum("gradient"), F.sum("hessian"))
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *bin_sums in sorted(histogram_df.collect()):
            histograms[node][features[feature]].append(bin_sums)
        splits = {
            node: split
            for node, bins in histograms.items()
            if (split := _find_best_split(bins))
        }
        for node, (feature, threshold, child_sums) in splits.items():
            tree.splits[node] = feature, threshold
            for child, (gradient, hessian) in enumerate(child_sums, 2 * node):
                tree.values[child] = -rate * gradient / (hessian + _L2_PENALTY)
        if not splits:
            break
    return tree


def _find_best_split(
    histograms: dict[str, list],
) -> tuple[str, float, list[tuple[float, float]]] | None:
    """Return the feature and threshold with the highest gain, plus each child's gradient and hessian sums."""
    best_split, best_gain = None, _MIN_SPLIT_GAIN
    for feature, bins in histograms.items():
        thresholds, gradients, hessians = zip(*bins)
        gradient, hessian = sum(gradients), sum(hessians)
        for threshold, *left_sums in zip(
            thresholds[:-1], accumulate(gradients), accumulate(hessians)
        ):
            child_sums = [
                tuple(left_sums),
                (gradient - left_sums[0], hessian - left_sums[1]),
            ]
            gain = sum(
                g * g / (h + _L2_PENALTY) for g, h in child_sums
            ) - gradient**2 / (hessian + _L2_PENALTY)
            # The tolerance prevents floating-point summation order from breaking ties.
            if gain > best_gain * (1 + 1e-9):
                best_split = (feature, threshold, child_sums)
                best_gain = gain
    return best_split
