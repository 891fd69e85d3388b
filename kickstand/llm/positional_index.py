"""A positional inverted index over a corpus, stored as a table and used for phrase search.

The index is partitioned by document: a task indexes a few megabytes of text at a time as one
*segment*, with one postings row per term. Building the index requires no shuffle, and no row or search
task holds more than one segment's postings, regardless of how frequent a term or passage is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.arrays import (
    expand_ranges,
    offsets,
    find_run_starts,
    slices,
    to_binary_array,
)
from kickstand.llm.texts import (
    rebatch_by_bytes,
    per_text,
    slice_by_bytes,
    to_utf8_bytes,
)
from kickstand.operators.skew import salted_join
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import new_scratch_path, stored

# Each row describes either a term or a document within a segment.
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "frequency": pa.int32(),
        "gaps": pa.binary(),
        "document": pa.int32(),
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
    }
)
_INDEX_SCHEMA = "segment long, term binary, frequency int, gaps binary, document int, doc_id long, n_words long"
_MATCH_SCHEMA = "segment long, document int, item_id string, start long, end long"

# Sentinel term prepended to every document, so its postings mark the document start positions.
_BOUNDARY_TOKEN = b"#"

# Lower-cases A-Z, keeps digits, a-z and non-ASCII bytes, and replaces everything else with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_CANDIDATE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class PositionalIndex:
    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 2**23
    ) -> PositionalIndex:
        """Index every word of ``text`` into a new directory, by default in the shared scratch space.

        A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null
        text has no words. Each row is a separate document, even if its ``doc_id`` is null or duplicated.
        """
        path = path or new_scratch_path(docs.sparkSession, "positional-index")
        texts = docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        segments = texts.mapInArrow(
            partial(_index_segments, segment_bytes), _INDEX_SCHEMA
        )
        segments.write.option("compression", "zstd").parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed row, keyed by ``segment`` and ``document``."""
        return self.rows.filter(F.col("document").isNotNull()).select(
            "segment", "document", "doc_id", "n_words"
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of an item (``item_id``, ``text``).

        An item with at least one word but fewer than ``window`` forms a single window. ``slop`` allows up
        to that many extra words between the words of a window, which must stay in order; the shortest such
        match around each occurrence of the window's rarest word is returned.

        Returns ``segment``, ``document``, ``item_id`` as a string, and the word positions ``start``
        (inclusive) and ``end`` (exclusive). An item's adjacent or overlapping matches are merged into one row.
        The number of items is unbounded: a task holds one segment's postings in memory and streams the windows.
        """
        windows = stored(_windows(items, window), "item-windows")
        search_terms = windows.select(
            F.explode(F.array_append("words", F.lit(_BOUNDARY_TOKEN))).alias("term")
        )
        search_terms = broadcast_if_small(
            stored(search_terms.distinct(), "search-terms")
        )
        postings = self.rows.select("segment", "term", "frequency", "gaps").join(
            search_terms, "term", "left_semi"
        )
        anchored_windows = broadcast_if_small(
            stored(_sort_terms_by_frequency(windows, postings), "anchored-windows")
        )
        # Route each window only to the segments that contain its rarest term.
        segment_windows = (
            self.rows.select("segment", "term")
            .join(anchored_windows, "term")
            .drop("term")
        )
        return (
            postings.unionByName(segment_windows, allowMissingColumns=True)
            .withColumn("is_window", F.col("term").isNull())
            .repartition("segment")
            .sortWithinPartitions("segment", "is_window")
            .mapInArrow(partial(_search_segments, slop), _MATCH_SCHEMA)
        )


def _split_words(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [text.translate(_NORMALISATION_TABLE).split() for text in texts],
        pa.list_(pa.binary()),
    )


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment, docs in enumerate(
        rebatch_by_bytes(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        yield from _index_segment(segment, docs)


def _tokenize_with_boundaries(texts: list[bytes]) -> pa.Array:
    """Tokenize texts into one flat array, with a boundary token before each text."""
    joined = b"".join(
        b" " + _BOUNDARY_TOKEN + b" " + text.translate(_NORMALISATION_TABLE)
        for text in texts
    )
    data = np.frombuffer(joined + b" ", np.uint8)
    in_token = data != ord(" ")
    token_bounds = np.flatnonzero(in_token[1:] != in_token[:-1])
    return to_binary_array(
        data[in_token], offsets(token_bounds[1::2] - token_bounds[0::2])
    )


def _index_segment(segment: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tokens = pa.chunked_array(
        _tokenize_with_boundaries(docs["text"][rows].to_pylist())
        for rows in slice_by_bytes(docs["text"])
    )
    tokens = tokens.dictionary_encode().chunks
    terms = tokens[0].dictionary
    term_ids = np.concatenate([chunk.indices for chunk in tokens], dtype=np.int64)

    frequency = np.bincount(term_ids)
    term_offsets = offsets(frequency)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    yield _build_index_batch(
        segment,
        term=terms,
        frequency=frequency,
        gaps=to_binary_array(gaps, 4 * term_offsets),
    )

    n_words = np.diff(positions[: len(docs)].astype(np.int64), append=len(term_ids)) - 1
    yield _build_index_batch(
        segment, document=np.arange(len(docs)), doc_id=docs["doc_id"], n_words=n_words
    )


def _build_index_batch(
    segment: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_ARROW_SCHEMA
        ],
        _INDEX_ARROW_SCHEMA,
    )


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding word windows of each item, as ``item_id`` and ``words``."""
    tokens = per_text(_split_words, "array<binary>").alias("split")
    starts = F.sequence(F.lit(1), F.greatest(F.size("split") - window + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string"), tokens)
        .select(
            "item_id",
            F.explode(
                F.transform(starts, lambda start: F.slice("split", start, window))
            ).alias("words"),
        )
        .filter(F.size("words") > 0)
        .distinct()
    )


def _sort_terms_by_frequency(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Sort each window's ``words`` and ``places`` by ascending corpus frequency; ``term`` is the rarest word.

    A word missing from the corpus sorts first, so its window is not routed to any segment.
    """
    term_frequencies = stored(
        postings.groupBy("term").agg(F.sum("frequency").alias("frequency")),
        "term-frequencies",
    )
    window_terms = windows.select(
        "item_id", "words", F.posexplode("words").alias("place", "term")
    )
    return (
        salted_join(window_terms, term_frequencies, "term", "left")
        .groupBy("item_id", "words")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "place", "term"))).alias(
                "ranked"
            )
        )
        .select(
            "item_id",
            F.col("ranked")[0].term.alias("term"),
            F.col("ranked.term").alias("words"),
            F.col("ranked.place").alias("places"),
        )
    )


class _Postings:
    """Postings for a subset of one segment's terms, packed into a sorted array of (term id, position) keys."""

    def __init__(self, rows: pa.Table) -> None:
        self.terms = rows["term"].combine_chunks()
        self.frequency = rows["frequency"].to_numpy()
        self.first = offsets(self.frequency)[:-1]
        cumulative_gaps = offsets(
            np.frombuffer(b"".join(rows["gaps"].to_pylist()), "<u4")
        )
        self.position = cumulative_gaps[1:] - np.repeat(
            cumulative_gaps[self.first], self.frequency
        )
        term_ids = np.repeat(np.arange(len(self.terms)), self.frequency)
        self._keys = np.concatenate(
            [[-(2**33)], (term_ids << 33) + self.position, [len(self.terms) << 33]]
        )
        self.boundaries = self.position[
            term_ids == pc.index(self.terms, _BOUNDARY_TOKEN).as_py()
        ]

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value past all positions if none."""
        return self._keys[
            np.searchsorted(self._keys[:-1], (term_ids << 33) + positions)
        ] - (term_ids << 33)

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position, or a large negative value if none."""
        return self._keys[
            np.searchsorted(self._keys[1:], (term_ids << 33) + positions)
        ] - (term_ids << 33)


def _search_segments(
    slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each segment in a partition. Rows must be grouped by segment, with postings before windows."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_run_starts(
                batch["segment"].to_numpy(),
                batch["is_window"].to_numpy(zero_copy_only=False),
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for (segment, is_window), runs in groupby(
        iter_runs(), lambda run: (run["segment"][0], run["is_window"][0])
    ):
        if not is_window.as_py():
            postings = _Postings(pa.Table.from_batches(runs))
            continue
        item_ids, start, end = zip(
            *(_search_windows(postings, windows, slop) for windows in runs)
        )
        items = pc.dictionary_encode(pa.concat_arrays(item_ids), null_encoding="encode")
        item_idx, start, end = _merge_spans(
            items.indices.to_numpy(), np.concatenate(start), np.concatenate(end)
        )
        doc_idx = np.searchsorted(postings.boundaries, start) - 1
        doc_start = postings.boundaries[doc_idx] + 1
        yield pa.record_batch(
            {
                "segment": pa.repeat(segment, len(item_idx)),
                "document": doc_idx.astype(np.int32),
                "item_id": items.dictionary.take(item_idx),
                "start": start - doc_start,
                "end": end - doc_start,
            }
        )


def _search_windows(
    postings: _Postings, windows: pa.RecordBatch, slop: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Match a batch of windows against one segment and return the item id, start and end of each span."""
    items = pc.dictionary_encode(windows["item_id"], null_encoding="encode")
    sizes = windows["words"].value_lengths().to_numpy()
    positions = windows["places"].flatten().to_numpy()
    term_ids = (
        pc.index_in(windows["words"].flatten(), postings.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )

    spans = [np.empty((3, 0), np.int64)]
    for size in np.unique(sizes):
        window_idx = np.flatnonzero(sizes == size)
        word_idx = offsets(sizes)[window_idx, None] + np.arange(size)
        has_all_terms = (term_ids[word_idx] >= 0).all(1)
        item_idx = items.indices.to_numpy()[window_idx[has_all_terms]]
        word_idx = word_idx[has_all_terms]
        for batch in slices(
            postings.frequency[term_ids[word_idx[:, 0]]], _CANDIDATE_BATCH_SIZE
        ):
            match_idx, start, end = _intersect_postings(
                postings, term_ids[word_idx[batch]], positions[word_idx[batch]], slop
            )
            spans.append(_merge_spans(item_idx[batch][match_idx], start, end))
    item_idx, start, end = np.hstack(spans)
    return items.dictionary.take(item_idx), start, end


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, positions: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each match of equal-length windows, with columns ordered rarest first."""
    size = term_ids.shape[1]
    row, posting_idx = expand_ranges(
        postings.first[term_ids[:, 0]], postings.frequency[term_ids[:, 0]]
    )
    start = postings.position[posting_idx] - positions[row, 0]
    for rank in range(1, size):
        expected = start + positions[row, rank]
        within_slop = (
            postings.next_from(term_ids[row, rank], expected - slop) <= expected + slop
        )
        row, start = row[within_slop], start[within_slop]
    end = start + size
    if slop:
        start, end = _find_shortest_spans(
            postings, term_ids[row], positions[row], start + positions[row, 0]
        )
    in_one_document = np.searchsorted(postings.boundaries, start) == np.searchsorted(
        postings.boundaries, end
    )
    is_match = in_one_document & (end - start <= size + slop)
    return row[is_match], start[is_match], end[is_match]


def _find_shortest_spans(
    postings: _Postings, term_ids: np.ndarray, positions: np.ndarray, anchor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span containing each window's words in order, with the rarest word at ``anchor``."""
    ordered_terms = np.take_along_axis(term_ids, np.argsort(positions, axis=1), axis=1)
    start, end = anchor, anchor + 1
    for position in range(term_ids.shape[1]):
        end = np.where(
            position > positions[:, 0],
            postings.next_from(ordered_terms[:, position], end) + 1,
            end,
        )
    for position in reversed(range(term_ids.shape[1])):
        start = np.where(
            position < positions[:, 0],
            postings.last_before(ordered_terms[:, position], start),
            start,
        )
    return start, end


def _merge_spans(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge each item's adjacent or overlapping spans. Returns the item, start and end arrays, stacked."""
    order = np.lexsort((start, item_idx))
    item_idx = item_idx[order].astype(np.int64)
    start = start[order]
    running_max_end = np.maximum.accumulate((item_idx << 32) + end[order])
    is_new_span = (item_idx << 32) + start > np.concatenate([[-1], running_max_end])[
        :-1
    ]
    first = find_run_starts(np.cumsum(is_new_span))
    last = np.append(first, len(item_idx))[1:] - 1
    return np.stack(
        [item_idx[first], start[first], running_max_end[last] - (item_idx[last] << 32)]
    )
