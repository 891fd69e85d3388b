"""Tests for nearest-neighbour graph construction and search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.llm import neighbour_graph, neighbours, queries
from kickstand.llm.corpus import read_table
from kickstand.llm.neighbours import NeighbourIndex
from tests.compare import assert_rows, values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    matrix = np.array(vectors, float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_query_recalls_brute_force_neighbours_with_exact_scores(
    spark, large_sample_folder
):
    rows = sorted(
        values(
            read_table(spark, large_sample_folder, "embeddings"), "vec_id", "embedding"
        )
    )
    unit_vectors = normalize_vectors([vector for _, vector in rows])
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(rows))
    exact_pairs = {
        (query, row)
        for query in range(0, len(rows), 50)
        for row in np.argsort(-cosines[query])[:5]
    }

    results = sorted(values(queries.nearest_embeddings(spark, large_sample_folder)))
    assert [rank for _, rank, _, _ in results] == [1, 2, 3, 4, 5] * 40
    assert results == sorted(results, key=lambda row: (row[0], -row[3]))
    assert all(
        score == pytest.approx(cosines[query, row], abs=1e-12)
        for query, _, row, score in results
    )
    assert len(
        exact_pairs & {(query, row) for query, _, row, _ in results}
    ) >= 0.98 * len(exact_pairs)


def test_nn_descent_links_across_blocks_and_supports_unindexed_queries(frames):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9_050, 12))
    vectors[:3_000] = vectors[0] + rng.normal(0, 1e-3, (3_000, 12))
    vectors_df = frames.of(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(vectors_df.filter("vec_id < 9000"), degree=12)

    graph = dict(values(index.graph))
    unit_vectors = normalize_vectors(vectors[:9_000])
    hits = [
        np.argsort(-unit_vectors @ unit_vectors[node])[1] in graph[node]
        for node in range(0, 9_000, 30)
    ]
    assert (
        len(graph) == 9_000
        and max(map(len, graph.values())) <= 24
        and np.mean(hits) > 0.9
    )

    query_df = vectors_df.filter("vec_id >= 9000 OR vec_id % 100 = 0")
    assert (
        neighbours.recall(
            index.search(query_df, beam=48),
            neighbours.exact_neighbours(index, query_df),
        )
        > 0.95
    )


def test_beam_widens_until_target_recall_is_met(frames):
    vectors_df = frames.of(
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(1).normal(size=(300, 24)).tolist()),
    )
    index = NeighbourIndex.build(vectors_df, degree=8)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    beam = index.beam_for(query_df, least_recall=0.95, k=20, beam=24)
    assert beam > 24
    assert (
        neighbours.recall(
            index.search(query_df, 20, beam),
            neighbours.exact_neighbours(index, query_df, 20),
        )
        >= 0.95
    )


def test_unreachable_target_recall_raises(frames):
    two_clusters_df = frames.of(
        VECTORS_SCHEMA, enumerate([[1.0, 0.0], [1.0, 0.1], [-1.0, 0.0], [-1.0, 0.1]])
    )
    with pytest.raises(ValueError, match="recall of only 0.333"):
        NeighbourIndex.build(two_clusters_df, degree=1).beam_for(two_clusters_df)


def test_query_finds_neighbours_when_initial_graph_is_disconnected(
    spark, frames, monkeypatch, tmp_path
):
    build_graph = neighbours.build_graph
    # Use a small, sparse graph to simulate the default graph on a very large table.
    monkeypatch.setattr(
        neighbours,
        "build_graph",
        lambda nodes, degree, arg: build_graph(nodes, degree // 8, arg),
    )
    angles = [0.0, 0.01, 0.03, 1.0, 1.01, 1.03]
    vectors_df = frames.of(
        VECTORS_SCHEMA,
        enumerate([math.cos(angle), math.sin(angle)] for angle in angles),
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.nearest_embeddings(spark, str(tmp_path))
    assert sorted(values(result_df, "rank", "vec_id")) == [
        (rank, rank) for rank in range(1, 6)
    ]


def test_low_recall_search_retries_with_wider_beam(frames):
    vectors = np.random.default_rng(1).normal(size=(300, 24))
    vectors_df = frames.of(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    unit_vectors = normalize_vectors(vectors)
    exact_pairs = {
        (query, row)
        for query in range(0, 300, 10)
        for row in np.argsort(-unit_vectors @ unit_vectors[query])[1:21]
    }
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=20, beam=24, degree=8
    )
    assert len(
        exact_pairs & set(values(result_df, "query_id", "vec_id"))
    ) >= 0.95 * len(exact_pairs)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(frames):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [0.0, 1e300]),
        (10, [0.0, 1e300]),
        (11, [-1e-300]),
    ]
    rows += [(vec_id, [3.0, 4.0]) for vec_id in range(20, 320)]
    vectors_df = frames.of(VECTORS_SCHEMA, rows).withColumns(
        {name: F.lit("old") for name in ("id", "unit", "score")}
    )
    index = NeighbourIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id < 12 OR vec_id IN (21, 319)")
    expected = [(10, 1, 20, 0.8), (10, 2, 21, 0.8), (11, 1, 10, 0.0), (11, 2, 20, -0.6)]
    expected += [
        (21, 1, 20, 1.0),
        (21, 2, 22, 1.0),
        (319, 1, 20, 1.0),
        (319, 2, 21, 1.0),
    ]
    assert_rows(index.search(query_df, k=2), expected)
    assert_rows(neighbours.exact_neighbours(index, query_df, k=2), expected)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_on_tiny_table_returns_all_other_rows(frames, size):
    vectors_df = frames.of(
        VECTORS_SCHEMA, [(vec_id, [1.0, float(vec_id)]) for vec_id in range(size)]
    )
    assert len(
        NeighbourIndex.build(vectors_df).search(vectors_df).collect()
    ) == size * (size - 1)


def test_unclustered_vectors_link_to_nearest_neighbour_within_two_iterations(
    frames, monkeypatch
):
    calls = []
    original_proposals = neighbour_graph._proposals
    monkeypatch.setattr(
        neighbour_graph,
        "_proposals",
        lambda *args: calls.append(1) or original_proposals(*args),
    )
    unit_vectors = normalize_vectors(np.random.default_rng(2).normal(size=(8_000, 32)))
    nodes_df = frames.of(
        "id long, unit array<double>", enumerate(unit_vectors.tolist())
    )
    graph = dict(values(neighbour_graph.build_graph(nodes_df, degree=8, tolerance=0.1)))
    hits = [
        np.argsort(-unit_vectors @ unit_vectors[node])[1] in graph[node]
        for node in range(0, 8_000, 20)
    ]
    assert len(graph) == 8_000 and np.mean(hits) > 0.99 and len(calls) <= 2


def test_batched_search_handles_extreme_ids_and_mixed_dimensions(frames, monkeypatch):
    monkeypatch.setattr(neighbours, "_GROUP_BYTES", 100)
    ids = [-(2**63), -1_000_004, -1, 0, 16, 32, 1_000_003, 2**63 - 1]
    rng = np.random.default_rng(3)
    vectors_df = frames.of(
        VECTORS_SCHEMA,
        [(vec_id, rng.normal(size=2 + vec_id % 3).tolist()) for vec_id in ids],
    )
    index = NeighbourIndex.build(vectors_df)
    query_df = vectors_df.union(
        frames.of(VECTORS_SCHEMA, [(5, [1.0, 2.0, 3.0, 4.0, 5.0])])
    )
    assert_rows(index.search(query_df), neighbours.exact_neighbours(index, query_df))
