"""Shared utilities for the neural classifiers: bounded training samples, an optimiser and numerical helpers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.texts import to_utf8_bytes
from kickstand.sources.scratch import stored

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled texts, and their total bytes, per class in a training sample."""

    texts: int = 2_000
    text_bytes: int = 3_000_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], np.ndarray]:
    """Sample untruncated texts and their labels from each class, up to ``limits``.

    ``labels`` has ``doc_id`` and ``label``; rows with a label other than 0 or 1 are ignored. Texts are
    deduplicated and labelled by majority vote, with ties going to 1. They are selected in hash order, so
    the sample does not depend on partitioning. Selection shuffles only the hashes, not the texts.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    votes = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("vote"))
    )
    candidates = stored(
        texts.select("doc_id", "digest", F.length("text").alias("size"))
        .distinct()
        .join(votes, "doc_id")
        .groupBy("digest", "size")
        .agg(
            (F.avg("vote") >= 0.5).cast("int").alias("label"),
            F.min("doc_id").alias("doc_id"),
        ),
        "labelled-texts",
    )
    selected = pa.concat_tables(
        _sample_within_limits(candidates.filter(F.col("label") == label), limits)
        for label in (0, 1)
    )
    selected_df = F.broadcast(
        docs.sparkSession.createDataFrame(selected, candidates.schema)
    )
    sample = (
        texts.join(selected_df, ["doc_id", "digest"])
        .select("digest", "text", "label")
        .distinct()
    )
    rows = sample.toArrow().sort_by("digest")
    return rows["text"].to_pylist(), rows["label"].to_numpy()


def _sample_within_limits(candidates: DataFrame, limits: SampleLimits) -> pa.Table:
    """Take the first candidates in digest order, skipping any that exceed the remaining byte budget."""
    first_rows = candidates.orderBy("digest").limit(limits.texts).toArrow()
    remaining_bytes, keep_mask = limits.text_bytes, []
    for size in first_rows["size"].to_pylist():
        keep_mask.append(size <= remaining_bytes)
        remaining_bytes -= size if keep_mask[-1] else 0
    return first_rows.filter(pa.array(keep_mask, pa.bool_()))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, weight in self._weights.items():
            self._mean[name] += 0.1 * (gradients[name] - self._mean[name])
            self._square[name] += 0.01 * (gradients[name] ** 2 - self._square[name])
            mean = self._mean[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._square[name] / (1 - 0.99**self._steps))
            weight -= self._rate * (mean / (rms + 1e-8) + self._decay * weight)


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return Glorot (Xavier) normal initial weights, scaled to preserve activation variance."""
    return rng.normal(0, np.sqrt(2 / sum(shape[-2:])), shape).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)
