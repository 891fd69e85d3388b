"""Handing texts to tasks in bounded batches, and finding and hashing their words there."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.llm.arrays import expand_ranges, offsets, slices

# A batch needs some fifty times its size in working arrays, and is fastest while they fit the cache.
BATCH_BYTES = 2**19

_WHITESPACE_PATTERN = re.compile(rb"\s+")

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def to_utf8_bytes(column: str) -> Column:
    """A text column as bytes, in which null is the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> list[slice]:
    """Cut a batch into slices of about ``limit`` bytes. Texts stay whole."""
    return slices(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Batches of up to about ``limit`` bytes of ``text``, for work that pays off only in bulk.

    Python workers are reused, so the memory that a batch needed is handed back when it is done.
    """
    for batch in batches:
        size = batch["text"].nbytes
        for part in slice_by_bytes(batch["text"], size // (size // limit + 1) + 1):
            yield batch[part]
            pa.default_memory_pool().release_unused()


def stretches(text: bytes) -> Iterator[bytes]:
    """Cut a text after ASCII white space about every ``BATCH_BYTES``. A shorter text is one stretch."""
    start = 0
    while (
        gap := _WHITESPACE_PATTERN.search(text, start + BATCH_BYTES)
    ) and gap.end() < len(text):
        yield text[start : gap.end()]
        start = gap.end()
    yield text[start:]


def iter_chunk_batches(
    texts: Sequence[bytes], cut: Callable[[bytes], Iterator[bytes]] = stretches
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """All stretches of some texts in small batches: the index of each one's text, and the stretches.

    Working arrays then stay the size of a batch, however long a text is.
    """
    owners, batch, size = [], [], 0
    for owner, text in enumerate(texts):
        for stretch in cut(text):
            if size >= BATCH_BYTES:
                yield np.array(owners), batch
                owners, batch, size = [], [], 0
            owners.append(owner)
            batch.append(stretch)
            size += len(stretch) + 1
    if batch:
        yield np.array(owners), batch


def per_text(
    compute: Callable[[list[bytes]], pa.Array], result_type: str, column: str = "text"
) -> Column:
    """A column with one value for each text, computed a batch at a time."""

    def in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part].to_pylist()) for part in slice_by_bytes(texts)]
        )

    return F.arrow_udf(in_batches, result_type)(to_utf8_bytes(column))


def fold_case(character: str, categories: str) -> int:
    """The lower-case code point of a character in one of the Unicode categories, or else a space."""
    return ord(
        character.lower()[0]
        if unicodedata.category(character)[0] in categories
        else " "
    )


class Characters:
    """The code points of a batch of texts in one array, with a space before and after each text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        decoded = [text.decode("utf-8", "replace") for text in texts]
        self.points = np.frombuffer(
            f" {' '.join(decoded)} ".encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.bounds = offsets([len(text) + 1 for text in decoded])
        self._present = np.flatnonzero(np.bincount(self.points))

    def mapped(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply a function to every character, calling it once for each distinct one."""
        table = np.zeros(self._present[-1] + 1, dtype)
        table[self._present] = [function(chr(point)) for point in self._present]
        return table[self.points]


class Words:
    """The runs of characters that ``fold`` does not turn into spaces.

    Word ``i`` belongs to text ``text[i]`` and spans the characters ``starts[i]`` to ``ends[i]``.
    """

    def __init__(self, characters: Characters, fold: Callable[[str], int]) -> None:
        folded = characters.mapped(fold, np.uint64)
        inside = folded != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.per_text = np.diff(np.searchsorted(self.starts, characters.bounds))
        self.text = np.repeat(np.arange(len(self.per_text)), self.per_text)
        # A polynomial hash of every prefix gives the hash of any span in constant time.
        self._prefix_hashes = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(
            folded * _powers(_HASH_BASE, len(folded)), out=self._prefix_hashes[1:]
        )
        self._inverse_powers = _powers(_HASH_BASE_INVERSE, len(folded))
        self.hashes = self._hash(self.starts, self.ends)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of one occurrence of each distinct word, and each word's place in that list."""
        encoded = pa.array(self.hashes).dictionary_encode()
        place = encoded.indices.to_numpy().astype(np.intp)
        occurrence = np.empty(len(encoded.dictionary), np.intp)
        occurrence[place] = np.arange(len(place))
        return occurrence, place

    def ngrams(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each character n-gram of some space-padded words: its index in ``words``, and its hash."""
        padding = int(length > 1)
        starts = self.starts[words] - padding
        ends = self.ends[words] + padding
        owner, at = expand_ranges(starts, np.maximum(ends - starts - length + 1, 0))
        return owner, self._hash(at, at + length)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash64(
            (self._prefix_hashes[ends] - self._prefix_hashes[starts])
            * self._inverse_powers[starts]
        )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values, so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
