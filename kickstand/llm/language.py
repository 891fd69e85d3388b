"""Language identification by word-first backoff (Jauhiainen et al., "HeLI", 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary
word backs off to the mean score of its known character n-grams, using the longest length that has a match.

All counts are materialised in a table. Tasks keep the most frequent features in memory and look up the
rest with joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.arrays import expand_ranges, find_run_starts, to_list_array
from kickstand.llm.learning import softmax
from kickstand.llm.texts import (
    Characters,
    Words,
    fold_case,
    per_text,
    iter_chunk_batches,
    slice_by_bytes,
    to_utf8_bytes,
)
from kickstand.operators.skew import salted_join
from kickstand.session import short_lived_shuffles
from kickstand.sources.scratch import stored

UNDETERMINED = "und"

# Maximum number of entries that tasks keep in memory, at 16 bytes each.
MAX_VOCABULARY_ENTRIES = 20_000_000

# In the feature count table, ``length`` is the character n-gram length, or this sentinel for a whole word.
_WHOLE_WORD = 0
_FEATURE_COUNT_SCHEMA = "lang string, length int, feature long, count long"
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_fits boolean"
_PARTIAL_SCORE_SCHEMA = (
    "totals array<double>, words long, has_letter boolean, rare array<string>"
)

# Smoothing: a feature unseen in a language is treated as this much rarer than the rarest known feature.
_UNSEEN_PENALTY = np.log(5)

# A text fits a language unless its share of familiar words is more than _FIT_ERRORS standard errors below
# _LEAST_FIT times the expected share. That factor allows for names, code and passages in other languages.
_LEAST_FIT, _FIT_ERRORS = 0.4, 3

_fold_letters = partial(fold_case, categories="LM")


@dataclass
class FeatureFrequencies:
    """Sparse frequency table with one entry per observed (feature, language) pair, sorted by feature.

    ``gain`` is the log frequency minus that of an unseen feature, so missing entries score zero.
    """

    feature: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        starts = find_run_starts(self.feature)
        return (
            pd.Index(self.feature[starts]),
            starts,
            np.diff(starts, append=len(self.feature)),
        )

    def holds(self, features: np.ndarray) -> np.ndarray:
        return self._index[0].get_indexer(features) >= 0

    def mean_gains(
        self, word_idx: np.ndarray, features: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain for each word and language, ignoring unknown features."""
        index, starts, sizes = self._index
        feature_idx = index.get_indexer(features)
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        match_idx, entry_idx = expand_ranges(starts[feature_idx], sizes[feature_idx])
        flat_idx = word_idx[match_idx] * shape[1] + self.language[entry_idx]
        sums = np.bincount(flat_idx, self.gain[entry_idx], shape[0] * shape[1]).reshape(
            shape
        )
        return sums / np.maximum(np.bincount(word_idx, minlength=shape[0]), 1)[:, None]


@dataclass
class LanguageModel:
    """Word and n-gram frequencies, keyed by length, for a sorted list of languages.

    If not all features fit in ``frequencies``, ``table`` contains every ``length`` and ``feature`` with
    its ``gains`` in language order.

    A word is familiar to a language if it occurs more than once in that language's training data, so that
    a training text does not fit merely by matching itself. For each language, familiar words have a gain
    above ``familiar_gain``, and ``usual_share`` is their expected share of an unseen text.
    """

    languages: list[str]
    frequencies: dict[int, FeatureFrequencies]
    familiar_gain: np.ndarray
    usual_share: np.ndarray
    table: DataFrame | None = None

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        if self.table is not None:
            raise ValueError(
                "Part of this model is in a stored table: use identify_language"
            )
        text_scores = self._read(texts, defer_rare=False)
        return self._decide(*map(text_scores.field, ("totals", "words", "has_letter")))

    def _decide(
        self, totals: pa.Array, num_words: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        labels = np.full(len(num_words), UNDETERMINED, object)
        scores = np.zeros(len(num_words))
        fits = np.zeros(len(num_words), bool)
        if self.languages:
            is_scorable = has_letter.to_numpy(zero_copy_only=False)
            sums = (
                totals.flatten()
                .to_numpy()
                .reshape(len(num_words), 2 * len(self.languages))
            )
            gains, familiar_counts = np.hsplit(sums[is_scorable], 2)
            word_counts = np.maximum(num_words.to_numpy(), 1)[is_scorable]
            # Words in a text are far from independent, so evidence scales with the square root of the word count.
            probs = softmax(gains / np.sqrt(word_counts)[:, None], axis=1)
            best = probs.argmax(1)
            labels[is_scorable], scores[is_scorable] = np.array(self.languages, object)[
                best
            ], probs.max(1)
            min_share = _LEAST_FIT * self.usual_share[best]
            margin = _FIT_ERRORS * np.sqrt(min_share * (1 - min_share) / word_counts)
            fits[is_scorable] = (
                familiar_counts[np.arange(len(best)), best] / word_counts
                >= min_share - margin
            )
        fields = [pa.array(labels, pa.string()), scores, fits]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_fits"])

    def _read(self, texts: list[bytes], defer_rare: bool) -> pa.StructArray:
        """Return each text's ``totals``, its word count, and whether it contains a letter.

        The totals are the summed gain per language, followed by the familiar word count per language.
        With ``defer_rare``, words missing from ``frequencies`` are returned unscored in ``rare``.
        """
        totals = np.zeros((len(texts), 2 * len(self.languages)))
        word_counts = np.zeros(len(texts), np.int64)
        has_letter = np.zeros(len(texts), bool)
        rare_counts = np.zeros(len(texts), np.int64)
        rare_words = [pa.array([], pa.string())]
        for text_idx, batch in iter_chunk_batches(texts if self.languages else []):
            chars = Characters(batch)
            words = Words(chars, _fold_letters)
            distinct_idx, inverse_idx = words.distinct()
            should_score = np.ones(len(distinct_idx), bool)
            if defer_rare:
                should_score = self.frequencies[_WHOLE_WORD].holds(
                    words.hashes[distinct_idx].view(np.int64)
                )
                rare_idx = np.flatnonzero(~should_score[inverse_idx])
                np.add.at(rare_counts, text_idx[words.text[rare_idx]], 1)
                rare_words.append(_extract_word_strings(chars, words, rare_idx))
            gains = np.zeros((len(distinct_idx), totals.shape[1]))
            gains[should_score] = self._word_gains(words, distinct_idx[should_score])
            sums = [
                np.bincount(words.text, gain[inverse_idx], len(batch))
                for gain in gains.T
            ]
            np.add.at(totals, text_idx, np.stack(sums, 1))
            np.add.at(word_counts, text_idx, words.per_text)
            chunk_has_letter = np.logical_or.reduceat(
                chars.mapped(str.isalpha, bool), chars.bounds[:-1]
            )
            has_letter[text_idx[chunk_has_letter]] = True
        totals_array = to_list_array(
            totals.ravel(), np.full(len(texts), totals.shape[1])
        )
        fields = [
            totals_array,
            word_counts,
            has_letter,
            to_list_array(pa.concat_arrays(rare_words), rare_counts),
        ]
        return pa.StructArray.from_arrays(
            fields, ["totals", "words", "has_letter", "rare"]
        )

    def _word_gains(self, words: Words, distinct_idx: np.ndarray) -> np.ndarray:
        gains, is_familiar = np.zeros((2, len(distinct_idx), len(self.languages)))
        pending_idx = np.arange(len(distinct_idx))
        for length in sorted(
            self.frequencies, key=lambda length: (length != _WHOLE_WORD, -length)
        ):
            features = _features(words, distinct_idx[pending_idx], length)
            mean_gains = self.frequencies[length].mean_gains(
                *features, (len(pending_idx), len(self.languages))
            )
            gains[pending_idx] = mean_gains
            if length == _WHOLE_WORD:
                is_familiar[pending_idx] = mean_gains > self.familiar_gain
            pending_idx = pending_idx[~mean_gains.any(1)]
        return np.hstack([gains, is_familiar])


def fit_language_model(
    docs: DataFrame, longest_ngram: int = 5, vocabulary: int = 50_000
) -> LanguageModel:
    """Fit a model by counting the words and character n-grams in ``text`` for each ``lang``.

    Words are case-insensitive runs of letters. No counts are pruned. ``vocabulary`` only sets how many words
    per language, and n-grams of each length, tasks keep in memory; it does not affect results.
    Duplicate rows are counted each time. Rows with a null ``text`` or ``lang`` are ignored.
    """
    word_counts = (
        docs.where(F.col("lang").isNotNull())
        .select("lang", F.explode(F.split("text", r"[^\p{L}\p{M}]+")).alias("word"))
        .groupBy(
            F.col("lang").cast("string").alias("lang"),
            F.col("word").cast("binary").alias("word"),
        )
        .count()
    )
    with short_lived_shuffles(docs.sparkSession):
        feature_counts = stored(
            word_counts.mapInArrow(
                partial(_count_features, longest_ngram), _FEATURE_COUNT_SCHEMA
            )
            .groupBy("lang", "length", "feature")
            .agg(F.sum("count").alias("count"))
            .groupBy("length", "feature")
            .agg(
                F.sum("count").alias("uses"),
                F.collect_list(F.struct("lang", "count")).alias("counts"),
            ),
            "language-counts",
        )
    entries = feature_counts.select("length", "feature", "uses", F.inline("counts"))
    count = F.col("count")
    # Leave-one-out estimate: an occurrence is still familiar if the word occurs at least twice more.
    num_familiar = F.sum(F.when(count > 2, count).otherwise(0)).alias("familiar")
    stats = entries.groupBy("lang", "length").agg(
        F.sum(count).alias("total"), F.min(count).alias("least"), num_familiar
    )
    stats = stats.toArrow().to_pandas()
    languages, base_gains = _compute_base_gains(stats, longest_ngram)
    if not languages:
        return LanguageModel([], {}, np.zeros(0), np.zeros(0))
    word_stats = stats[stats["length"] == _WHOLE_WORD].set_index("lang").loc[languages]
    usual_share = (word_stats["familiar"] / word_stats["total"]).to_numpy()

    # Rank the few distinct counts instead of the features, so that no single task has to sort a whole table.
    max_entries = min(
        vocabulary * len(languages), MAX_VOCABULARY_ENTRIES // len(base_gains)
    )
    cutoff_by_length = dict(
        feature_counts.groupBy("length", "uses")
        .agg(F.sum(F.size("counts")).alias("entries"))
        .withColumn(
            "rank",
            F.sum("entries").over(Window.partitionBy("length").orderBy(F.desc("uses"))),
        )
        .where(F.col("rank") > max_entries)
        .groupBy("length")
        .agg(F.max("uses"))
        .collect()
    )
    cutoffs = F.lit(
        [cutoff_by_length.get(length, 0) for length in range(len(base_gains))]
    )
    frequent_entries = entries.where(F.col("uses") > cutoffs[F.col("length")]).drop(
        "uses"
    )
    frequencies = _to_frequencies(
        frequent_entries.toArrow().to_pandas(), languages, base_gains
    )
    gain_table = (
        _build_gain_table(feature_counts, languages, base_gains)
        if cutoff_by_length
        else None
    )
    return LanguageModel(
        languages,
        frequencies,
        base_gains[_WHOLE_WORD] + np.log(1.5),
        usual_share,
        gain_table,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and ``lang_fits``, based only on the full ``text``.

    The score is relative to the training languages. ``lang_fits`` is false if the share of words familiar
    to the predicted language is far below that in its training texts. A text of only a few words is too
    short to fail this check.

    A text that is null or has no letters gets ``und`` with score 0 and does not fit, as does every text if
    the model has no languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with the three names are overwritten. There is no shuffle if the whole
    model is in memory. Otherwise the rare words are shuffled, as are the input rows if the predictions are
    too large to broadcast.
    """
    if model.table is None:
        scored_docs = docs.withColumn(
            "_prediction", per_text(model.predict, _PREDICTION_SCHEMA)
        )
    else:
        keyed_docs = docs.withColumn(
            "_text_key", F.unhex(F.substring(F.sha2(to_utf8_bytes("text"), 256), 1, 32))
        )
        with short_lived_shuffles(docs.sparkSession):
            predictions = stored(_predict_by_joins(keyed_docs, model), "languages")
        scored_docs = salted_join(keyed_docs, predictions, "_text_key", "left")
    output_cols = {
        name: F.col("_prediction")[name]
        for name in scored_docs.schema["_prediction"].dataType.names
    }
    return scored_docs.withColumns(output_cols).drop("_text_key", "_prediction")


def _predict_by_joins(keyed_docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one ``_prediction`` per ``_text_key``, scoring frequent words in memory and rare ones with joins."""
    in_memory_model = replace(model, table=None)
    width = 2 * len(model.languages)
    scores = per_text(
        partial(in_memory_model._read, defer_rare=True), _PARTIAL_SCORE_SCHEMA
    )
    indexed = keyed_docs.select("_text_key", scores.alias("reading")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = stored(
        indexed.select("row", "_text_key", "reading.*"), "language-readings"
    )
    rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
    gains = _lookup_word_gains(
        rare_words.select("word").distinct(), in_memory_model, model.table
    )
    totals = (
        salted_join(rare_words, gains, "word")
        .select("row", "gains")
        .unionByName(
            partial_scores.drop("rare").withColumnRenamed("totals", "gains"),
            allowMissingColumns=True,
        )
        .groupBy("row")
        .agg(
            _aggregate_gains(F.sum, width),
            *(F.max(name).alias(name) for name in ("words", "has_letter")),
        )
    )
    first_row_per_key = partial_scores.groupBy("_text_key").agg(
        F.min("row").alias("row")
    )
    lightweight_model = replace(in_memory_model, frequencies={})

    def classify(
        totals: pa.Array, num_words: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        return lightweight_model._decide(totals, num_words, has_letter)

    prediction = F.arrow_udf(classify, _PREDICTION_SCHEMA)(
        "gains", "words", "has_letter"
    )
    return totals.join(first_row_per_key, "row").select(
        "_text_key", prediction.alias("_prediction")
    )


def _lookup_word_gains(
    words: DataFrame, held: LanguageModel, gain_table: DataFrame
) -> DataFrame:
    """Look up the ``gains`` of each distinct ``word`` in the full table, backing off to its n-grams.

    The gains are followed by one flag per language: 1 if the word is familiar to it, otherwise 0.
    """
    hashed = words.withColumn("feature", per_text(_hash_words, "long", "word"))
    word_table = gain_table.where(F.col("length") == _WHOLE_WORD)
    joined = hashed.join(word_table, "feature", "left").select(
        F.monotonically_increasing_id().alias("id"), "word", "gains"
    )
    joined = stored(joined, "rare-words")
    unknown_words = joined.where(F.col("gains").isNull()).drop("gains")
    ngrams = unknown_words.withColumn("word", to_utf8_bytes("word")).mapInArrow(
        partial(_backoff_ngrams, held.frequencies), "id long, length int, feature long"
    )
    ngram_table = gain_table.where(F.col("length") != _WHOLE_WORD).withColumnRenamed(
        "length", "known_length"
    )
    ngram_gains = (
        salted_join(stored(ngrams, "rare-ngrams"), ngram_table, "feature")
        .where(F.col("length") == F.col("known_length"))
        .groupBy("id", "length")
        .agg(_aggregate_gains(F.avg, len(held.languages)))
        .groupBy("id")
        .agg(F.max_by("gains", "length").alias("gains"))
    )
    gains = F.col("gains")
    thresholds = F.lit(held.familiar_gain.tolist())
    is_familiar = F.zip_with(
        gains, thresholds, lambda gain, threshold: (gain > threshold).cast("float")
    )
    known_words = joined.where(gains.isNotNull()).withColumn(
        "gains", F.concat(gains, is_familiar)
    )
    ngram_gains = ngram_gains.withColumn(
        "gains", F.concat(gains, F.array_repeat(F.lit(0.0), len(held.languages)))
    )
    return known_words.unionByName(
        stored(unknown_words.join(ngram_gains, "id"), "unknown-words")
    ).drop("id")


def _aggregate_gains(agg_func: Callable[[Column], Column], width: int) -> Column:
    """Aggregate the ``gains`` arrays element-wise."""
    return F.array(*(agg_func(F.col("gains")[i]) for i in range(width))).alias("gains")


def _extract_word_strings(
    chars: Characters, words: Words, selected_idx: np.ndarray
) -> pa.Array:
    sizes = words.ends[selected_idx] - words.starts[selected_idx] + 1
    code_points = chars.points[
        expand_ranges(words.starts[selected_idx], sizes)[1]
    ].astype("<u4")
    code_points[np.cumsum(sizes) - 1] = ord(" ")
    return pa.array(code_points.tobytes().decode("utf-32-le").split(), pa.string())


def _hash_words(spellings: list[bytes]) -> pa.Array:
    return pa.array(Words(Characters(spellings), _fold_letters).hashes.view(np.int64))


def _backoff_ngrams(
    held: dict[int, FeatureFrequencies], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's n-grams, longest first, stopping after the first length with an in-memory match."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["word"]):
            rows = batch[row_slice]
            words = Words(Characters(rows["word"].to_pylist()), _fold_letters)
            pending_idx = np.arange(len(rows))
            for length in range(max(held), _WHOLE_WORD, -1):
                word_idx, features = _features(words, pending_idx, length)
                lengths = np.full(len(word_idx), length, np.int32)
                yield pa.record_batch(
                    {
                        "id": rows["id"].take(pending_idx[word_idx]),
                        "length": lengths,
                        "feature": features,
                    }
                )
                pending_idx = np.delete(
                    pending_idx, word_idx[held[length].holds(features)]
                )


def _features(
    words: Words, selected_idx: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of the selected words as (word positions in ``selected_idx``, signed hashes)."""
    if length == _WHOLE_WORD:
        return np.arange(len(selected_idx)), words.hashes[selected_idx].view(np.int64)
    word_idx, hashes = words.ngrams(selected_idx, length)
    return word_idx, hashes.view(np.int64)


def _count_features(
    longest_ngram: int, word_counts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in word_counts:
        for row_slice in slice_by_bytes(batch["word"]):
            rows = batch[row_slice]
            words = Words(Characters(rows["word"].to_pylist()), _fold_letters)
            languages = rows["lang"].dictionary_encode()
            for length in range(longest_ngram + 1):
                word_idx, features = _features(
                    words, np.arange(len(words.text)), length
                )
                row_idx = words.text[word_idx]
                group_idx, _ = pd.factorize(
                    features + languages.indices.to_numpy()[row_idx]
                )
                counts = np.bincount(
                    group_idx, rows["count"].to_numpy()[row_idx]
                ).astype(np.int64)
                representative_idx = np.empty(len(counts), np.intp)
                representative_idx[group_idx] = np.arange(len(group_idx))
                yield pa.record_batch(
                    {
                        "lang": rows["lang"].take(row_idx[representative_idx]),
                        "length": np.full(len(counts), length, np.int32),
                        "feature": features[representative_idx],
                        "count": counts,
                    }
                )


def _compute_base_gains(
    stats: pd.DataFrame, longest_ngram: int
) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and the gain of a feature seen once, indexed by length and language."""
    language_idx, languages = pd.factorize(stats["lang"], sort=True)
    min_frequency = (
        (stats["least"] / stats["total"]).groupby(stats["length"]).transform("min")
    )
    gains = np.zeros((longest_ngram + 1, len(languages)))
    gains[stats["length"], language_idx] = _UNSEEN_PENALTY - np.log(
        min_frequency * stats["total"]
    )
    return list(languages), gains


def _to_frequencies(
    entries: pd.DataFrame, languages: list[str], base_gains: np.ndarray
) -> dict[int, FeatureFrequencies]:
    entries["language"] = pd.Index(languages).get_indexer(entries.pop("lang"))
    frequencies = {}
    for length, base in enumerate(base_gains):
        rows = entries[entries["length"] == length].sort_values(["feature", "language"])
        gain = np.log(rows["count"]) + base[rows["language"]]
        frequencies[length] = FeatureFrequencies(
            rows["feature"].to_numpy(),
            rows["language"].to_numpy(np.int32),
            gain.to_numpy(np.float32),
        )
    return frequencies


def _build_gain_table(
    counts: DataFrame, languages: list[str], base_gains: np.ndarray
) -> DataFrame:
    count_cols = [F.try_element_at("counts", F.lit(lang)) for lang in languages]
    gains = [
        F.log(count) + F.lit(base.tolist())[F.col("length")]
        for count, base in zip(count_cols, base_gains.T)
    ]
    filled = F.array(*(F.coalesce(gain, F.lit(0.0)).cast("float") for gain in gains))
    return counts.withColumn("counts", F.map_from_entries("counts")).select(
        "length", "feature", filled.alias("gains")
    )
