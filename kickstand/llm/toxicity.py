"""Toxicity scoring using a bidirectional GRU with attention over word and character inputs.

Each word's embedding is concatenated with the mean embedding of its character n-grams to handle
out-of-vocabulary spellings and inflections. A text's score is the maximum over overlapping sliding
windows, which detects short toxic passages in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from kickstand.llm.arrays import expand_ranges, offsets, slices
from kickstand.llm.learning import (
    Adam,
    SampleLimits,
    Weights,
    sample_labelled_texts,
    sigmoid,
)
from kickstand.llm.recurrent import AttentiveGru
from kickstand.llm.texts import (
    BATCH_BYTES,
    Characters,
    Words,
    fold_case,
    per_text,
    iter_chunk_batches,
    stretches,
)

# Minimum score for a document to be classified as toxic.
TOXICITY_THRESHOLD = 0.7

_NGRAM_LENGTH = 5
_WINDOW_BATCH_SIZE = 512
_EMBEDDING_LEARNING_RATE = 8.0

# (Clean, toxic) texts per step. Only clean examples can correct a benign word that co-occurs with toxic ones.
_TEXTS_PER_STEP = (36, 12)

# Fraction of training windows with word embeddings masked, forcing the model to rely on character n-grams.
_WORD_DROPOUT = 0.4

# A word or n-gram must occur in this many training texts to get an embedding; rarer ones encourage overfitting.
_MIN_DOCUMENT_FREQUENCY = 3

_fold_words = partial(fold_case, categories="LMN")


@dataclass
class Embeddings:
    """Embedding table keyed by hash. Out-of-vocabulary hashes map to the last row, which stays zero."""

    hashes: np.ndarray
    vectors: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(hashes)

    def descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        np.subtract.at(
            self.vectors,
            rows[rows >= 0],
            _EMBEDDING_LEARNING_RATE * gradients[rows >= 0],
        )


@dataclass
class ToxicityModel:
    window: int
    stride: int
    words: Embeddings
    ngrams: Embeddings
    weights: Weights

    def predict(self, texts: list[bytes]) -> pa.Array:
        scores = np.zeros(len(texts))
        for text_indices, batch in iter_chunk_batches(
            texts, self._overlapping_stretches
        ):
            output = _ForwardPass(self, batch)
            np.maximum.at(
                scores,
                text_indices,
                sigmoid(output.logits[output.worst].astype(float)) * output.has_words,
            )
        return pa.array(scores)

    def _overlapping_stretches(self, text: bytes) -> Iterator[bytes]:
        """Yield chunks that preserve the full text's windows by starting at the previous chunk's last window."""
        chunks = stretches(text)
        buffer = next(chunks)
        for next_chunk in chunks:
            words, decoded = Words(
                Characters([buffer]), _fold_words
            ), " " + buffer.decode("utf-8", "replace")
            last_start = (len(words.starts) - self.window) // self.stride * self.stride
            if last_start >= 0:
                yield decoded[: words.ends[last_start + self.window - 1]].encode()
            tail = slice(max(last_start, 0), None)
            overlap_words = [
                decoded[start:end].encode()
                for start, end in zip(words.starts[tail], words.ends[tail])
            ]
            buffer = b" ".join([*overlap_words, next_chunk])
        yield buffer


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    window: int = 64,
    stride: int = 48,
    width: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training uses a sample of whole documents limited by ``sample``; see ``sample_labelled_texts`` for how
    nulls, duplicates and ties are handled. ``window`` and ``stride`` are measured in words. ``width`` is the
    embedding dimension and the hidden size per direction. With no labelled documents, all words score 0.5.
    """
    if not 0 < stride <= window:
        raise ValueError(
            "The stride must be between 1 and the window's length, or words would be skipped"
        )
    return train(
        *sample_labelled_texts(docs, labels, sample), window, stride, width, steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the maximum toxicity (0 to 1) over all windows of ``text``.

    A text that is null or has no letters or digits scores 0. All rows are preserved, including duplicates,
    and an existing ``score`` column is overwritten. No shuffle is required.
    """
    return docs.withColumn("score", per_text(model.predict, "double"))


def train(
    texts: list[bytes],
    targets: np.ndarray,
    window: int,
    stride: int,
    width: int,
    steps: int,
    seed: int,
) -> ToxicityModel:
    """Train on mini-batches with a fixed class ratio, applying each text's label to its highest-scoring window."""
    rng = np.random.default_rng(seed)
    weights = AttentiveGru.initial_weights(rng, 2 * width, width)
    model = ToxicityModel(
        window, stride, *_init_embeddings(texts, targets, width), weights
    )
    optimiser = Adam(weights, rate=0.02, decay=0.05)
    strata = [
        (np.flatnonzero(targets == label), _TEXTS_PER_STEP[label])
        for label in np.unique(targets)
    ]
    for _ in range(steps if texts else 0):
        batch = np.concatenate(
            [rng.choice(class_indices, count) for class_indices, count in strata]
        )
        optimiser.step(
            _ForwardPass(model, [texts[index] for index in batch]).learn(
                targets[batch], rng
            )
        )
    return model


class _ForwardPass:
    """Forward pass over a batch: ``logits`` per window, with ``worst`` indexing each text's highest logit."""

    def __init__(self, model: ToxicityModel, texts: list[bytes]) -> None:
        self._model = model
        words = Words(Characters(texts), _fold_words)
        unique_indices, inverse_indices = words.distinct()
        self._word_rows = model.words.rows(words.hashes[unique_indices])
        self._ngram_word, hashes = words.ngrams(unique_indices, _NGRAM_LENGTH)
        self._ngram_rows = model.ngrams.rows(hashes)
        self._ngram_share = (
            1
            / np.maximum(
                np.bincount(self._ngram_word, minlength=len(unique_indices)), 1
            )[:, None]
        )
        self._vectors = self._embed()

        word_indices, window_counts = _windows(
            words.per_text, model.window, model.stride
        )
        self._windows = np.append(inverse_indices, -1)[word_indices]
        batches = np.array_split(
            self._windows, -(-window_counts.sum() // _WINDOW_BATCH_SIZE), axis=1
        )
        self.logits = np.concatenate([self._logits(batch) for batch in batches])
        sort_order = np.lexsort(
            (-self.logits, np.repeat(np.arange(len(texts)), window_counts))
        )
        self.worst = sort_order[offsets(window_counts)[:-1]]
        self.has_words = words.per_text > 0

    def learn(self, targets: np.ndarray, rng: np.random.Generator) -> Weights:
        """Backpropagate the loss, update the embeddings in place, and return the network's weight gradients."""
        windows = self._windows[:, self.worst]
        dropout_mask = np.ones((len(targets), self._vectors.shape[1]), np.float32)
        dropout_mask[
            rng.random(len(targets)) < _WORD_DROPOUT,
            : self._model.words.vectors.shape[1],
        ] = 0
        network = AttentiveGru(
            self._model.weights,
            self._vectors[windows] * dropout_mask,
            windows >= 0,
            learning=True,
        )
        weight_grads, input_grads = network.gradients(
            (sigmoid(network.logits) - targets) / len(targets)
        )

        embedding_grads = np.zeros(self._vectors.shape)
        np.add.at(embedding_grads, windows, input_grads * dropout_mask)
        word_grads, ngram_grads = np.split(embedding_grads[:-1], 2, axis=1)
        has_grad = ngram_grads.any(1)
        self._model.words.descend(self._word_rows[has_grad], word_grads[has_grad])
        has_grad = has_grad[self._ngram_word]
        self._model.ngrams.descend(
            self._ngram_rows[has_grad],
            (ngram_grads * self._ngram_share)[self._ngram_word[has_grad]],
        )
        return weight_grads

    def _embed(self) -> np.ndarray:
        """Return the input vector of each distinct word, followed by a zero row for padding."""
        ngrams = self._model.ngrams.vectors[self._ngram_rows]
        sums = np.stack(
            [
                np.bincount(self._ngram_word, column, len(self._word_rows))
                for column in ngrams.T
            ],
            1,
        )
        vectors = np.hstack(
            [self._model.words.vectors[self._word_rows], sums * self._ngram_share],
            dtype=np.float32,
        )
        return np.pad(vectors, [(0, 1), (0, 0)])

    def _logits(self, windows: np.ndarray) -> np.ndarray:
        return AttentiveGru(
            self._model.weights, self._vectors.take(windows, axis=0), windows >= 0
        ).logits


def _windows(
    word_counts: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index at each time step of each window (-1 for padding), and the window count per text.

    The last window is aligned to the end of the text, so only texts shorter than a window are padded.
    """
    last_start = np.maximum(word_counts - window, 0)
    window_counts = -(-last_start // stride) + 1
    text_index, window_index = expand_ranges(0, window_counts)
    position = (
        np.minimum(window_index * stride, last_start[text_index])
        + np.arange(window)[:, None]
    )
    return (
        np.where(
            position < word_counts[text_index],
            offsets(word_counts)[text_index] + position,
            -1,
        ),
        window_counts,
    )


def _init_embeddings(
    texts: list[bytes], targets: np.ndarray, width: int
) -> list[Embeddings]:
    """Initialize word and n-gram embeddings whose first component measures association with the toxic class.

    Only a few words in a toxic text are toxic. This initialization helps identify them from a small sample.
    """
    occurrences = {
        (kind, label): [np.empty(0, np.uint64)]
        for kind in range(2)
        for label in range(2)
    }
    for batch_slice in slices([len(text) + 1 for text in texts], BATCH_BYTES):
        words = Words(Characters(texts[batch_slice]), _fold_words)
        indices = np.arange(len(words.text))
        for kind, (word_index, hashes) in enumerate(
            [(indices, words.hashes), words.ngrams(indices, _NGRAM_LENGTH)]
        ):
            is_first = ~pd.Index(
                hashes + words.text[word_index].astype(np.uint64)
            ).duplicated()
            for label in range(2):
                occurrences[kind, label].append(
                    hashes[
                        is_first
                        & (targets[batch_slice][words.text[word_index]] == label)
                    ]
                )
    return [
        _build_embeddings_from_occurrences(
            np.concatenate(occurrences[kind, 0]),
            np.concatenate(occurrences[kind, 1]),
            width,
        )
        for kind in range(2)
    ]


def _build_embeddings_from_occurrences(
    clean_hashes: np.ndarray, toxic_hashes: np.ndarray, width: int
) -> Embeddings:
    codes, hashes = pd.factorize(np.concatenate([clean_hashes, toxic_hashes]))
    doc_freq = np.bincount(codes)
    toxic_doc_freq = np.bincount(codes[len(clean_hashes) :], minlength=len(hashes))
    in_vocab = doc_freq >= _MIN_DOCUMENT_FREQUENCY
    base_rate = (len(toxic_hashes) + 1) / (len(codes) + 2)
    toxic_rate = _wilson_lower_bound(
        toxic_doc_freq[in_vocab] / doc_freq[in_vocab], doc_freq[in_vocab]
    )
    vectors = np.zeros((in_vocab.sum() + 1, width), np.float32)
    vectors[:-1, 0] = np.log(
        np.maximum(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate, 1)
    )
    return Embeddings(hashes[in_vocab], vectors)


def _wilson_lower_bound(
    rate: np.ndarray, trials: np.ndarray, z_score: float = 3.0
) -> np.ndarray:
    weight = z_score**2 / trials
    return (
        rate + weight / 2 - np.sqrt(weight * rate * (1 - rate) + weight**2 / 4)
    ) / (1 + weight)
