"""Approximate nearest-neighbour graph construction with NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour too, so each iteration self-joins the graph on the
shared node, the *hub*. The join is local to each hub: a task receives the vectors adjacent to a block of
hubs once, compares them by matrix multiplication, and emits only edges that would improve the graph. This
avoids a shuffle that is quadratic in the degree.

The graph is initialised with the nearest neighbours within small cells of similar vectors. Random
initialisation would need more iterations, and give a less accurate graph, as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.arrays import (
    flatten_list_array,
    rank_in_run,
    find_run_starts,
    to_list_array,
)
from kickstand.session import broadcast_if_small, short_lived_shuffles
from kickstand.sources.scratch import stored

_EDGE_SCHEMA = "id long, neighbour long, similarity double"
_ADJACENCY_SCHEMA = "id long, neighbour array<long>, similarity array<double>"

_NODES_PER_CELL = 4_000
_CELLS_PER_NODE = 12
_PIVOT_BYTES = 2**23
_NODE_BATCH_SIZE = 64
_BLOCK_BYTES = 2**26
_HUB_BATCH_SIZE = 32

# Candidate neighbours generated per node within one hub's neighbourhood. Each node has dozens of hubs.
_CANDIDATES_PER_HUB = 2


def build_graph(nodes: DataFrame, degree: int, tolerance: float) -> DataFrame:
    """Return the forward and reverse ``neighbours`` of each ``id``, based on its ``unit`` vector.

    Stops once the fraction of edges replaced in an iteration is at most ``tolerance``. An edge is only
    ever replaced by a better one, so this converges for any tolerance.
    """
    count, dimensions = nodes.agg(F.count("*"), F.max(F.size("unit"))).first()
    vectors = nodes.select("id", F.col("unit").cast("array<float>").alias("unit"))
    shuffle_partitions = int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = max(
        shuffle_partitions,
        count * 2 * degree * 4 * (dimensions or 0) // _BLOCK_BYTES + 1,
    )
    with short_lived_shuffles(nodes.sparkSession):
        initial_edges = _build_initial_edges(
            _assign_cells(vectors, count, dimensions), degree, blocks
        )
        edges = _materialize_top_edges(
            initial_edges.withColumn("is_new", F.lit(True)), degree, blocks
        )
        while (
            edges.agg(F.avg(F.col("is_new").cast("int"))).first()[0] or 0
        ) > tolerance:
            candidate_edges = _proposals(edges, vectors, degree, blocks).withColumn(
                "is_new", F.lit(True)
            )
            existing_edges = edges.drop("rank").withColumn("is_new", F.lit(False))
            edges = _materialize_top_edges(
                existing_edges.unionByName(candidate_edges), degree, blocks
            )
        adjacency = (
            _build_hub_neighbourhoods(edges, degree)
            .groupBy("hub")
            .agg(F.collect_set("id").alias("neighbours"))
        )
        return stored(adjacency.withColumnRenamed("hub", "id"), "neighbour-graph")


def to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width`` (by default, the longest vector's length)."""
    list_array = vectors.combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    width = width or sizes.max()
    if sizes.min() == width:
        return values.reshape(len(sizes), -1)
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _rank_by_similarity(partition_col: str, tiebreak_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(partition_col).orderBy(F.desc("similarity"), tiebreak_col)
    )


def _materialize_top_edges(edges: DataFrame, degree: int, blocks: int) -> DataFrame:
    """Deduplicate edges and materialise the top ``degree`` per node with their ``rank``."""
    # Keep an existing edge's original similarity so that rounding differences cannot reorder edges.
    deduped = (
        edges.repartition(blocks, "id")
        .groupBy("id", "neighbour")
        .agg(
            F.min_by("similarity", "is_new").alias("similarity"),
            F.min("is_new").alias("is_new"),
        )
    )
    return stored(
        deduped.withColumn("rank", _rank_by_similarity("id", "neighbour")).filter(
            F.col("rank") <= degree
        ),
        "edges",
    )


def _assign_cells(vectors: DataFrame, count: int, dimensions: int) -> DataFrame:
    """Assign each node to the ``cell`` of each of its nearest pivots, splitting oversized cells by ``part``.

    Pivots are sampled from the nodes by id hash, with their total size capped at ``_PIVOT_BYTES``.
    """
    if count <= _NODES_PER_CELL:
        return vectors.withColumns({"cell": F.lit(0), "part": F.lit(0)})
    num_pivots = min(
        count * _CELLS_PER_NODE // _NODES_PER_CELL, _PIVOT_BYTES // (4 * dimensions)
    )
    sample = vectors.orderBy(F.xxhash64("id")).limit(num_pivots).toArrow()
    pivots = vectors.sparkSession.sparkContext.broadcast(
        to_matrix(sample["unit"], dimensions)
    )

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        k = min(_CELLS_PER_NODE, num_pivots)
        for batch in batches:
            unit_vectors = to_matrix(pa.chunked_array([batch["unit"]]), dimensions)
            cells = np.concatenate(
                [
                    _top_k_indices(scores, k)
                    for _, scores in _iter_dot_products(unit_vectors, pivots.value)
                ]
            )
            yield batch.append_column(
                "cells", to_list_array(cells.ravel(), np.full(len(unit_vectors), k))
            )

    assigned = stored(
        vectors.mapInArrow(
            add_nearest_cells, "id long, unit array<float>, cells array<long>"
        ),
        "cells",
    )
    members = assigned.select("id", "unit", F.explode("cells").alias("cell"))
    part_counts = stored(
        members.groupBy("cell").agg(
            F.ceil(F.count("*") / (2 * _NODES_PER_CELL)).alias("parts")
        ),
        "cell-parts",
    )
    salt = F.pmod(F.xxhash64("id", "cell"), "parts").alias("part")
    return members.join(broadcast_if_small(part_counts), "cell").select(
        "id", "unit", "cell", salt
    )


def _build_initial_edges(members: DataFrame, degree: int, blocks: int) -> DataFrame:
    """Return each node's top edges, taking ``ceil(degree / 2)`` candidates from each of its cells."""
    return (
        members.repartition(blocks, "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(
            lambda cell: _find_nearest_in_cell(cell, -(-degree // 2)), _ADJACENCY_SCHEMA
        )
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .repartition(blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda candidates: _merge_candidate_edges(candidates, degree), _EDGE_SCHEMA
        )
    )


def _build_hub_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Pair each ``hub`` with the ``id`` of its forward neighbours and its top ``degree`` reverse neighbours."""
    incoming = edges.withColumn("rank", _rank_by_similarity("neighbour", "id")).filter(
        F.col("rank") <= degree
    )
    outgoing = edges.select(F.col("id").alias("hub"), F.col("neighbour").alias("id"))
    return outgoing.unionByName(incoming.select(F.col("neighbour").alias("hub"), "id"))


def _proposals(
    edges: DataFrame, vectors: DataFrame, degree: int, blocks: int
) -> DataFrame:
    """Generate candidate edges between nodes that share a hub.

    If a node already has ``degree`` edges, a candidate must exceed their lowest similarity.
    """
    thresholds = edges.filter(F.col("rank") == degree).select(
        "id", F.col("similarity").alias("to_beat")
    )
    return (
        _build_hub_neighbourhoods(edges, degree)
        .repartition(blocks, "id")
        .groupBy("id", F.pmod(F.xxhash64("hub"), F.lit(blocks)).alias("block"))
        .agg(F.collect_set("hub").alias("hubs"))
        .join(vectors.join(thresholds, "id", "left"), "id")
        .repartition(blocks, "block")
        .groupBy("block")
        .applyInArrow(_run_local_joins, _EDGE_SCHEMA)
    )


def _iter_dot_products(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice of each batch of ``queries`` and its dot products with all ``targets``."""
    targets_t = np.ascontiguousarray(targets.T)
    for start in range(0, len(queries), _NODE_BATCH_SIZE):
        row_slice = slice(start, start + _NODE_BATCH_SIZE)
        yield row_slice, queries[row_slice] @ targets_t


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` highest scores in each row, unsorted."""
    return np.argpartition(scores, -k)[:, scores.shape[1] - k :].copy()


def _find_nearest_in_cell(cell: pa.Table, k: int) -> pa.Table:
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    unit_vectors = _renormalise_vectors(to_matrix(cell["unit"]))
    k, results = min(k, len(ids) - 1), []
    for row_slice, scores in _iter_dot_products(unit_vectors, unit_vectors):
        np.fill_diagonal(scores[:, row_slice], -np.inf)
        nearest_idx = _top_k_indices(scores, k)
        # Unlike the matrix product, einsum gives an edge exactly the same similarity in every cell.
        results.append(
            (
                ids[nearest_idx],
                np.einsum(
                    "nd,nkd->nk", unit_vectors[row_slice], unit_vectors[nearest_idx]
                ),
            )
        )
    neighbours, similarities = (
        to_list_array(np.vstack(parts).ravel(), np.full(len(ids), k))
        for parts in zip(*results)
    )
    return pa.table({"id": ids, "neighbour": neighbours, "similarity": similarities})


def _merge_candidate_edges(candidates: pa.Table, degree: int) -> pa.Table:
    """Merge and deduplicate each node's candidate lists, keeping its top ``degree`` edges."""
    candidates = candidates.sort_by("id")
    (row, neighbours), (_, similarities) = flatten_list_array(
        candidates["neighbour"]
    ), flatten_list_array(candidates["similarity"])
    ids = candidates["id"].to_numpy()[row]
    keep_mask = np.zeros(len(row), bool)
    for start, end in pairwise([*find_run_starts(ids), len(ids)]):
        distinct_idx = start + np.unique(neighbours[start:end], return_index=True)[1]
        keep_mask[
            distinct_idx[
                np.argsort(-similarities[distinct_idx], kind="stable")[:degree]
            ]
        ] = True
    return pa.table(
        {
            "id": ids[keep_mask],
            "neighbour": neighbours[keep_mask],
            "similarity": similarities[keep_mask],
        }
    )


def _run_local_joins(block: pa.Table) -> pa.Table:
    ids = block["id"].to_numpy()
    vectors = to_matrix(block["unit"])
    thresholds = np.append(block["to_beat"].fill_null(-2.0).to_numpy(), np.inf)
    members = _build_member_matrix(ids, *flatten_list_array(block["hubs"]))
    candidates = []
    for start in range(0, len(members), _HUB_BATCH_SIZE):
        rows = members[start : start + _HUB_BATCH_SIZE]
        unit_vectors = _renormalise_vectors(vectors[rows])
        similarity = unit_vectors @ unit_vectors.mT
        similarity[(rows[:, None, :] < 0) | np.eye(rows.shape[1], dtype=bool)] = -np.inf
        hub_idx, member_idx = np.indices(rows.shape)
        for _ in range(_CANDIDATES_PER_HUB):
            nearest_idx = similarity.argmax(2)
            best_similarity = similarity[hub_idx, member_idx, nearest_idx]
            similarity[hub_idx, member_idx, nearest_idx] = -np.inf
            is_better = best_similarity > thresholds[rows]
            candidates.append(
                (
                    (rows * len(ids) + rows[hub_idx, nearest_idx])[is_better],
                    best_similarity[is_better],
                )
            )
    edge_keys, similarities = map(np.concatenate, zip(*candidates))
    edge_keys, first_idx = np.unique(edge_keys, return_index=True)
    node_idx, neighbour_idx = np.divmod(edge_keys, len(ids))
    return pa.table(
        {
            "id": ids[node_idx],
            "neighbour": ids[neighbour_idx],
            "similarity": similarities[first_idx],
        }
    )


def _build_member_matrix(
    ids: np.ndarray, row: np.ndarray, hub_ids: np.ndarray
) -> np.ndarray:
    """Return the row indices of each hub's neighbours, sorted by node id and padded with -1."""
    order = np.lexsort((ids[row], hub_ids))
    member_idx = rank_in_run(hub_ids[order])
    hub_idx = np.cumsum(member_idx == 0) - 1
    members = np.full((hub_idx[-1] + 1, member_idx.max() + 1), -1)
    members[hub_idx, member_idx] = row[order]
    return members


def _renormalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Renormalise in double precision so that rounding error does not obscure the ranking of near-duplicates."""
    vectors = vectors.astype(float)
    return vectors / np.sqrt(np.vecdot(vectors, vectors))[..., None]
