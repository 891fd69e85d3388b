"""Tests for SimHash fingerprints, pigeonhole search and near-duplicate clustering."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kickstand.llm import pigeonhole, queries, simhash
from kickstand.llm.corpus import read_table
from kickstand.operators.components import find_connected_components
from tests.compare import assert_rows, values
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(fingerprints, max_distance):
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    components = {value: {value} for value in fingerprints}
    for left, right in itertools.combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_simhash_clusters(docs):
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = groups([value for _, value in doc_hashes], 4)
    for doc_id, value in doc_hashes:
        member_ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def test_query_matches_brute_force(spark, sample_folder):
    docs = values(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    assert_rows(
        queries.near_duplicate_documents(spark, sample_folder),
        reference_simhash_clusters(docs),
    )


@pytest.mark.parametrize(
    ("distance", "parts", "tile_rows"),
    [(4, None, 10), (4, 2, 1000), (3, 8, 50), (0, None, 10)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    frames, distance, parts, tile_rows
):
    rng, fingerprints = random.Random(1), set()
    for _ in range(60):
        # Half the chains start with the same 40-bit prefix, which produces skewed buckets.
        value = rng.getrandbits(rng.choice([24, 64]))
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value - 2**63)
    edges_df = simhash.build_hamming_edges(
        frames.of("fingerprint long", zip(fingerprints)), distance, parts, tile_rows
    )
    expected = [
        (value, min(members))
        for value, members in groups(fingerprints, distance).items()
        if value != min(members)
    ]
    assert_rows(find_connected_components(edges_df), expected)


def test_dense_cluster_has_bounded_edge_count(frames):
    near_zero = [(1 << i | 1 << j,) for i, j in itertools.combinations(range(63), 2)]
    edges_df = simhash.build_hamming_edges(frames.of("fingerprint long", near_zero), 4)
    assert len(near_zero) - 1 <= edges_df.count() < 20 * len(near_zero)


def test_threshold_allocation_minimizes_cost():
    costs = list(
        np.cumsum(np.random.default_rng(0).exponential(size=(4, 4, 30)) ** 3, axis=1)
    )
    options = [
        option
        for option in itertools.product(range(-1, 4), repeat=4)
        if sum(option) == 3 - 4 + 1
    ]
    for row, allocation in enumerate(
        pigeonhole.allocate_thresholds(costs, distance=3).tolist()
    ):
        totals = [
            sum(cost[limit, row] for cost, limit in zip(costs, option) if limit >= 0)
            for option in options
        ]
        assert tuple(allocation) == options[np.argmin(totals)]


def test_correlated_bits_share_an_unprobed_partition(frames):
    rng = random.Random(2)
    correlated_bits = range(0, 64, 4)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(6_000)
    ]
    plan = pigeonhole.plan_probes(
        frames.of("fingerprint long", zip(fingerprints)), distance=4, parts=4
    )
    thresholds = plan.thresholds(np.array(fingerprints))
    assert plan.part_masks()[0] == mask
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(1) == 4 - 4 + 1).all()


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []])
def test_handles_edge_cases_and_empty_input(frames, docs):
    docs_df = frames.of(DOCS_SCHEMA, docs).withColumns(
        {"fingerprint": F.lit("old"), "component_id": F.lit("old")}
    )
    clusters_df = simhash.cluster_near_duplicates(docs_df)
    assert_rows(
        clusters_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint")),
        reference_simhash_clusters(docs),
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(frames):
    long_text = prose(random.Random(3), 5_000)
    docs = [
        (3, long_text),
        (2, f"{long_text} more"),
        (None, long_text),
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (6, None),
        (7, ""),
        (None, "c"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        frames.of(DOCS_SCHEMA, docs).withColumn("row", F.lit(1))
    )
    assert_rows(
        deduplicated_df,
        [
            (2, f"{long_text} more", 1),
            (5, "a", 1),
            (5, "b", 1),
            (6, None, 1),
            (None, "c", 1),
        ],
    )
