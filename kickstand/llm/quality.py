"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag is labelled. Each passage is encoded, gated
attention assigns it a weight, and the weighted mean of the encodings is scored. Very long documents
are processed in chunks (see ``stretches``), with the same result as processing them whole.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from kickstand.llm.arrays import expand_ranges, offsets
from kickstand.llm.learning import (
    Adam,
    SampleLimits,
    Weights,
    sample_labelled_texts,
    init_weight_matrix,
    sigmoid,
)
from kickstand.llm.texts import (
    Characters,
    Words,
    per_text,
    mix_hash64,
    iter_chunk_batches,
    stretches,
)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

_PUNCTUATION_CHARS = "\n" + string.punctuation
_UNICODE_CATEGORIES = ("Ll", "Lu", "L", "M", "N", "P", "S", "Z", "C")
_NUM_CHARACTER_CLASSES = len(_PUNCTUATION_CHARS) + len(_UNICODE_CATEGORIES)
_WORD_LENGTH_BINS = np.array([2, 3, 4, 6, 9, 13, 20])
_WORD_BUCKETS = 32
_BAGS_PER_STEP = 64


@dataclass
class QualityModel:
    """Network weights, plus the centre and scale used to standardise passage features."""

    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def predict(self, texts: list[bytes]) -> pa.Array:
        outputs = [
            (text_idx, *self._judge(*bags))
            for text_idx, *bags in _iter_feature_batches(texts, self.passage_words)
        ]
        text_idx, attention_logits, logits = map(np.concatenate, zip(*outputs))
        # The logit is linear in the pooled passages, so attention over chunks equals attention over all passages.
        attention, _ = _compute_attention(attention_logits, np.bincount(text_idx))
        return pa.array(
            sigmoid(np.bincount(text_idx, attention * logits))
            * [bool(text.strip()) for text in texts]
        )

    def _judge(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        network = GatedAttention(
            self.weights, (features - self.centre) / self.scale, bag_sizes
        )
        return network.bag_relevance, network.logits


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    passage_words: int = 64,
    hidden: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is high quality).

    Training uses a sample of whole documents, limited by ``sample``; see ``sample_labelled_texts`` for nulls,
    duplicates and ties. With no labelled documents, the model scores every non-blank text 0.5.
    """
    rng = np.random.default_rng(seed)
    texts, targets = sample_labelled_texts(docs, labels, sample)
    # Add excerpts of positive texts as positives. Otherwise short texts would be out of distribution and score low.
    excerpts = [
        _sample_excerpt(rng, text, passage_words)
        for text, target in zip(texts, targets)
        if target
    ]
    texts, targets = texts + excerpts, np.append(targets, np.ones(len(excerpts)))

    batches = _iter_feature_batches(texts or [b""], passage_words)
    text_idx, features, chunk_sizes = map(np.concatenate, zip(*batches))
    bag_sizes = np.bincount(text_idx, chunk_sizes).astype(np.int64)
    centre = features.mean(0)
    scale = features.std(0) + 0.1
    features = (features - centre) / scale
    bag_offsets = offsets(bag_sizes)

    weights = GatedAttention.initial_weights(rng, features.shape[1], hidden)
    optimiser = Adam(weights, rate=0.01, decay=0.3)
    for _ in range(steps if texts else 0):
        bag_idx = rng.integers(len(texts), size=_BAGS_PER_STEP)
        _, passage_idx = expand_ranges(bag_offsets[bag_idx], bag_sizes[bag_idx])
        network = GatedAttention(weights, features[passage_idx], bag_sizes[bag_idx])
        optimiser.step(
            network.gradients(
                (sigmoid(network.logits) - targets[bag_idx]) / len(bag_idx)
            )
        )
    return QualityModel(passage_words, centre, scale, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 (higher is better), computed over all passages of ``text``.

    Null, empty or blank texts score 0. All rows are kept, including duplicates, and any existing
    ``score`` column is replaced. Requires no shuffle.
    """
    return docs.withColumn("score", per_text(model.predict, "double"))


class GatedAttention:
    """A forward pass of the network over bags of passages. ``attention`` sums to 1 within each bag."""

    @staticmethod
    def initial_weights(
        rng: np.random.Generator, n_features: int, hidden: int
    ) -> Weights:
        return {
            "encoder": init_weight_matrix(rng, n_features, hidden).astype(float),
            "encoder_bias": np.zeros(hidden),
            "content": init_weight_matrix(rng, hidden, hidden).astype(float),
            "gate": init_weight_matrix(rng, hidden, hidden).astype(float),
            "relevance": np.zeros(hidden),
            "output": np.zeros(hidden),
            "output_bias": np.zeros(1),
        }

    def __init__(
        self, weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self._weights, self._features = weights, features
        self._bag = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        self.attention, self.bag_relevance = _compute_attention(
            (self._content * self._gate) @ weights["relevance"], bag_sizes
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, offsets(bag_sizes)[:-1]
        )
        self.logits = self._pooled @ weights["output"] + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate the loss gradient from the logits and return the gradient for each weight."""
        weights = self._weights
        attention = self.attention[:, None]
        grad_pooled = np.outer(grad_logits, weights["output"])[self._bag]
        grad_attention_logits = self.attention * (
            grad_pooled * (self._encoded - self._pooled[self._bag])
        ).sum(1)
        grad_product = np.outer(grad_attention_logits, weights["relevance"])
        grad_content = grad_product * self._gate * (1 - self._content**2)
        grad_gate = grad_product * self._content * self._gate * (1 - self._gate)
        grad_encoded = (
            attention * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - self._encoded**2
        return {
            "encoder": self._features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "relevance": grad_attention_logits @ (self._content * self._gate),
            "output": grad_logits @ self._pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def extract_passage_features(
    texts: list[bytes], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the number of passages in each text.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. The features are
    the relative frequencies of character classes, word lengths, hashed words and three kinds of repetition.
    """
    characters = Characters(texts)
    words = Words(characters, _normalise_whitespace)
    bag_sizes = np.maximum(-(-words.per_text // passage_words), 1)
    positions = np.arange(len(words.text)) - offsets(words.per_text)[words.text]
    passage_idx = (
        offsets(bag_sizes)[words.text]
        + positions * bag_sizes[words.text] // words.per_text[words.text]
    )
    prev_hashes, trigrams = _compute_context_hashes(words.hashes, positions)
    is_repeat = pd.Index(trigrams + words.text.astype(np.uint64)).duplicated()
    return (
        _compute_features(
            characters,
            words,
            passage_idx,
            int(bag_sizes.sum()),
            passage_words,
            prev_hashes,
            is_repeat,
        ),
        bag_sizes,
    )


def _iter_feature_batches(
    texts: list[bytes], passage_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index per chunk, passage features, passage count per chunk), in input order."""
    for is_long, group in groupby(
        range(len(texts)), lambda i: len(next(stretches(texts[i]))) < len(texts[i])
    ):
        text_indices = np.array(list(group))
        if is_long:
            for text_idx in text_indices:
                for features in _iter_long_text_features(
                    texts[text_idx], passage_words
                ):
                    yield np.array([text_idx]), features, np.array([len(features)])
        else:
            for batch_indices, batch in iter_chunk_batches(
                [texts[text_idx] for text_idx in text_indices]
            ):
                yield text_indices[batch_indices], *extract_passage_features(
                    batch, passage_words
                )


def _iter_long_text_features(text: bytes, passage_words: int) -> Iterator[np.ndarray]:
    """Yield one text's passage features chunk by chunk. Only the distinct trigram hashes accumulate in memory."""
    total_words = sum(
        len(Words(Characters([chunk]), _normalise_whitespace).text)
        for chunk in stretches(text)
    )
    if not total_words:
        yield extract_passage_features([b""], passage_words)[0]
        return
    n_passages = -(-total_words // passage_words)
    word_offset = 0
    remainder = b""
    tail_hashes = np.zeros(2, np.uint64)
    seen = np.zeros(0, np.uint64)
    for chunk, next_chunk in pairwise(chain(stretches(text), [None])):
        characters = Characters([remainder + chunk])
        words = Words(characters, _normalise_whitespace)
        if not (n_words := len(words.text)):
            continue
        passage_idx = (
            word_offset + np.arange(n_words)
        ) * n_passages // total_words - word_offset * n_passages // total_words
        hashes = np.concatenate([tail_hashes, words.hashes])
        prev_hashes, trigrams = (
            values[2:]
            for values in _compute_context_hashes(hashes, np.arange(len(hashes)))
        )
        is_repeat = pd.Index(trigrams).duplicated() | (
            seen.searchsorted(trigrams) < seen.searchsorted(trigrams, "right")
        )
        features = _compute_features(
            characters,
            words,
            passage_idx,
            passage_idx[-1] + 1,
            passage_words,
            prev_hashes,
            is_repeat,
        )
        if next_chunk is not None:
            # The last passage may be incomplete, so carry it over and reprocess it with the next chunk.
            features = features[:-1]
            n_consumed = int(passage_idx.searchsorted(passage_idx[-1]))
            remainder = (
                characters.points[words.starts[n_consumed] : -1].astype("<u4").tobytes()
            )
            remainder = remainder.decode("utf-32-le").encode()
            new_trigrams = np.sort(trigrams[:n_consumed][~is_repeat[:n_consumed]])
            seen = np.insert(seen, seen.searchsorted(new_trigrams), new_trigrams)
            word_offset = word_offset + n_consumed
            tail_hashes = hashes[n_consumed : n_consumed + 2]
        if len(features):
            yield features


def _compute_features(
    characters: Characters,
    words: Words,
    passage_idx: np.ndarray,
    n_passages: int,
    passage_words: int,
    prev_hashes: np.ndarray,
    is_repeat: np.ndarray,
) -> np.ndarray:
    """Compute passage features from each word's passage index, previous-word hash and repeated-trigram flag."""
    repeat_masks = [
        words.hashes == prev_hashes,
        pd.Index(words.hashes + passage_idx.astype(np.uint64)).duplicated(),
        is_repeat,
    ]

    def compute_sqrt_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * n_bins + bin_idx, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    # Whitespace after a word counts towards that word's passage.
    span_ends = np.minimum(
        np.append(words.starts, len(characters.points))[1:],
        characters.bounds[words.text + 1],
    )
    word_idx, char_idx = expand_ranges(words.starts, span_ends - words.starts)
    char_classes = characters.mapped(_character_class, np.uint8)[char_idx]
    length_bins = np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts)
    columns = [
        compute_sqrt_frequencies(
            passage_idx[word_idx], char_classes, _NUM_CHARACTER_CLASSES
        ),
        compute_sqrt_frequencies(passage_idx, length_bins, len(_WORD_LENGTH_BINS) + 1),
        compute_sqrt_frequencies(
            passage_idx, (words.hashes % _WORD_BUCKETS).astype(np.intp), _WORD_BUCKETS
        )
        / 4,
        *(compute_sqrt_frequencies(passage_idx, mask, 2) for mask in repeat_masks),
        np.log1p(np.bincount(passage_idx, minlength=n_passages))[:, None]
        / np.log1p(passage_words),
    ]
    return np.hstack(columns)


def _compute_attention(
    attention_logits: np.ndarray, bag_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax of ``attention_logits`` within each bag, and each bag's log-sum-exp."""
    starts = offsets(bag_sizes)[:-1]
    max_logits = np.maximum.reduceat(attention_logits, starts)
    exp_logits = np.exp(attention_logits - np.repeat(max_logits, bag_sizes))
    exp_sums = np.add.reduceat(exp_logits, starts)
    return exp_logits / np.repeat(exp_sums, bag_sizes), max_logits + np.log(exp_sums)


def _sample_excerpt(rng: np.random.Generator, text: bytes, max_words: int) -> bytes:
    words = text.split(b" ")
    size = int(max_words ** rng.random())
    start = rng.integers(max(len(words) - size, 0) + 1)
    return b" ".join(words[start : start + size])


def _compute_context_hashes(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each word, return the hash of the previous word and the hash of the trigram ending at that word."""
    prev_hashes = np.where(positions > 0, np.roll(hashes, 1), 0)
    prev2_hashes = np.where(positions > 1, np.roll(hashes, 2), 0)
    return prev_hashes, mix_hash64(mix_hash64(prev2_hashes) + prev_hashes) + hashes


def _normalise_whitespace(character: str) -> int:
    return ord(" " if character.isspace() else character)


def _character_class(character: str) -> int:
    if character in _PUNCTUATION_CHARS:
        return _PUNCTUATION_CHARS.index(character)
    category = unicodedata.category(character)
    return len(_PUNCTUATION_CHARS) + _UNICODE_CATEGORIES.index(
        category if category in _UNICODE_CATEGORIES else category[0]
    )
