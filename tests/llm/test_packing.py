"""Tests for tokenization, chunking and sequence packing."""

import bisect
import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickstand.llm import packing, queries, tokens
from kickstand.llm.corpus import read_table
from tests.compare import assert_rows, values
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\u00a0\u2003abAZ1.,'!é中😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokens.get_default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.get_default_tokenizer_path().read_text())


def reference_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        values(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    ((_, ids, sizes),) = encoder.encode(pa.array(texts, pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = json.dumps(
        json.loads(tokens.get_default_tokenizer_path().read_text())
        | {"normalizer": {"type": "NFD"}}
    )
    ((_, ids, _),) = tokens.Encoder(tokenizer_json).encode(
        pa.array(["Café  au lait", ""], pa.binary())
    )
    assert (
        ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("Café  au lait").ids
    )


def test_query_packs_all_chunks_near_optimally(spark, sample_folder, tokenizer):
    packed_df = queries.packed_documents(spark, sample_folder)
    docs = values(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_pieces(tokenizer, docs, 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(chunk[3] for chunk in expected) / 2048
    )


@pytest.mark.parametrize(
    "sizes", [range(1, 101), [3], [34], [1, 2, 3, 51, 100], range(26, 51)]
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(frames, configured, sizes):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = random.Random(1).choices(sizes, k=3_000)
    packed_df = packing.pack(frames.of("length long", zip(lengths)), capacity=100)
    assert_rows(packed_df.select("length"), zip(lengths))
    assert validate_and_count_sequences(packed_df, 100) <= 1.02 * best_fit_decreasing(
        lengths, 100
    )


def test_assigns_chunk_to_best_fit_gap(frames):
    packed_df = packing.pack(
        frames.of("length long", zip([60, 70, 80, 90, 19, 18])), capacity=100
    )
    assert_rows(
        packed_df.filter("length < 50").select("length", "offset"), [(19, 80), (18, 70)]
    )


def test_single_tiny_chunk_does_not_inflate_gap_count(frames, monkeypatch):
    original_match, row_counts = packing._match, []
    monkeypatch.setattr(
        packing,
        "_match",
        lambda df: row_counts.append(df.count()) or original_match(df),
    )
    assert (
        validate_and_count_sequences(
            packing.pack(frames.of("length long", zip([1025] * 500 + [1]))), 2048
        )
        == 500
    )
    assert row_counts == [501]


def test_edge_case_documents_round_trip_through_packing(frames, tokenizer):
    docs_df = frames.of(DOCS_SCHEMA, EDGE_CASE_DOCS).withColumns(
        {"length": F.lit("old"), "ids": F.lit("old")}
    )
    packed_df = packing.pack(
        tokens.tokenize_and_split(docs_df, capacity=512), capacity=512
    )
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert sorted(unpacked_chunks, key=str) == sorted(
        reference_pieces(tokenizer, EDGE_CASE_DOCS, 512), key=str
    )


def test_handles_invalid_lengths_column_collisions_and_empty_input(frames):
    chunks_df = frames.of(
        "length long, id string, offset string",
        [(size, "mine", "old") for size in (None, 0, 11, 10)],
    )
    packed_df = packing.pack(chunks_df, capacity=10).drop("sequence_id")
    assert_rows(
        packed_df,
        [(None, "mine", None), (0, "mine", None), (11, "mine", None), (10, "mine", 0)],
    )
    assert (
        packing.pack(tokens.tokenize_and_split(frames.of(DOCS_SCHEMA, []))).collect()
        == []
    )
