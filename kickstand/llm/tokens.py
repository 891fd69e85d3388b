"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kickstand.llm.arrays import (
    expand_ranges,
    offsets,
    slices,
    to_binary_array,
    to_list_array,
)
from kickstand.llm.texts import rebatch_by_bytes, slice_by_bytes, to_utf8_bytes

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Larger batches have a higher fraction of duplicate words, which are only encoded once.
_TOKENIZER_BATCH_BYTES = 2**24
_WORDS_PER_RUN = 256
_BYTES_PER_CALL = 2**13


def get_default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | Path | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, a zero-based ``piece``,
    the ``start`` offset in the document, ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    Null or empty text yields only ``end_id``. Every row is treated as a document, even if its ``doc_id`` is
    null or duplicated, and other columns are ignored. The tokenizer file is read on the driver and sent to
    the executors.
    """
    definition = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    texts = texts.withColumn("text", to_utf8_bytes("text"))
    return texts.mapInArrow(
        partial(_pieces, definition, capacity, end_id), _PIECE_SCHEMA
    )


class Encoder:
    """Batch encoder that matches the output of a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE never merges across word boundaries. For such tokenizers, each distinct word
    in a batch is encoded once, which is several times faster than encoding every text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _get_token_byte_lengths(json.loads(definition))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode UTF-8 texts in small slices, yielding (slice, flattened token ids, token count per text)."""
        batch_slices = slice_by_bytes(texts)
        if self._token_bytes is None:
            for batch_slice in batch_slices:
                encoded = [
                    self._ids([text.decode()])
                    for text in texts[batch_slice].to_pylist()
                ]
                yield batch_slice, np.concatenate(encoded), np.array(
                    [len(ids) for ids in encoded]
                )
            return

        words, offsets_by_slice = zip(
            *(
                _pretokenize(texts[batch_slice].to_pylist())
                for batch_slice in batch_slices
            )
        )
        words = pa.chunked_array(words).dictionary_encode().chunks
        ids_by_word = self._encode_words(words[0].dictionary)
        for batch_slice, slice_words, text_offsets in zip(
            batch_slices, words, offsets_by_slice, strict=True
        ):
            ids = ids_by_word.take(slice_words.indices[: text_offsets[-1]])
            yield batch_slice, ids.flatten().to_numpy(), np.diff(
                ids.offsets.to_numpy()[text_offsets]
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding adjacent words as one run where that preserves their boundary."""
        order = np.argsort(
            pc.starts_with(words, " ").to_numpy(zero_copy_only=False), kind="stable"
        )
        words = words.take(order)
        sizes = pc.binary_length(words).to_numpy()
        bounds = offsets(sizes)
        data = np.frombuffer(words.buffers()[2], np.uint8, bounds[-1])
        can_concat = (
            _find_word_boundaries(data)[bounds]
            & np.append(sizes > 1, False)
            & np.append(False, sizes > 1)
        )
        can_concat[::_WORDS_PER_RUN] = False
        runs = to_binary_array(data, bounds[~can_concat]).view(pa.string())
        id_batches = [
            self._ids(runs[s].to_pylist())
            for s in slices(np.diff(bounds[~can_concat]), _BYTES_PER_CALL)
        ]
        ids = np.concatenate(id_batches)
        tokens_per_word = np.diff(
            np.searchsorted(offsets(self._token_bytes[ids]), bounds)
        )
        return to_list_array(ids, tokens_per_word).take(np.argsort(order))

    def _ids(self, runs: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [runs], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            not re.fullmatch(r"<[\w|]+>", token["content"]) for token in added_tokens
        )
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's word offset, plus a final end offset.

    A space is appended as a sentinel word, because Arrow would drop an empty chunk.
    """
    data = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
    text_bounds = offsets([len(text) for text in texts])
    is_boundary = _find_word_boundaries(data)
    # The boundary rules may not hold one byte from the start or end of a text.
    is_boundary[text_bounds - 1] = is_boundary[text_bounds + 1] = False
    is_boundary[text_bounds] = is_boundary[-1] = True
    word_bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_bounds), np.searchsorted(word_bounds, text_bounds)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, 0 to ``len(data)``, where a split leaves tokenization unchanged.

    It is safe to split before a space adjacent to a word, after a word's last letter, and after a single
    newline. Other whitespace may be part of a run, which must be encoded as a whole.
    """
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]

    def in_range(values: np.ndarray, low: str, high: str) -> np.ndarray:
        return (values >= ord(low)) & (values <= ord(high))

    mask = np.zeros(len(data) + 1, bool)
    mask[1 : len(curr_byte) + 1] = (curr_byte == ord(" ")) & (
        in_range(prev_byte, "!", "~") | in_range(next_byte, "a", "z")
    )
    mask[1 : len(curr_byte) + 1] |= in_range(prev_byte, "a", "z") & in_range(
        curr_byte, "\t", "/"
    )
    mask[2 : len(curr_byte) + 2] |= (
        in_range(prev_byte, "!", "~")
        & (curr_byte == ord("\n"))
        & in_range(next_byte, "A", "Z")
    )
    return mask


def _pieces(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Encoder(definition)
    for docs in rebatch_by_bytes(batches, _TOKENIZER_BATCH_BYTES):
        for batch_slice, ids, doc_lengths in encoder.encode(docs["text"]):
            ids = np.insert(ids, np.cumsum(doc_lengths), end_id).astype(
                "<u4", copy=False
            )
            doc_lengths = doc_lengths + 1
            doc_indices, piece_indices = expand_ranges(0, -(-doc_lengths // capacity))
            first_piece_lengths = ((doc_lengths - 1) % capacity + 1)[
                doc_indices
            ].astype(np.int64)
            piece_lengths = np.where(piece_indices == 0, first_piece_lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"][batch_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": first_piece_lengths
                    + piece_indices * capacity
                    - piece_lengths,
                    "length": piece_lengths,
                    "ids": to_binary_array(ids, 4 * offsets(piece_lengths)),
                }
            )
