"""Approximate nearest neighbour search by cosine similarity, using beam search over a ``neighbour_graph``.

All queries traverse the same graph in parallel, one hop per round of joins, so neither the graph nor the
vectors have to fit on a single machine. Node vectors stay partitioned by block: each hop sends a block the
candidate node ids that the queries have reached in it, and the block returns those that improve a beam.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.literals import long_array
from kickstand.llm.arrays import flatten_list_array, find_run_starts, to_list_array
from kickstand.llm.neighbour_graph import build_graph, to_matrix
from kickstand.operators.skew import salted_join
from kickstand.session import broadcast_if_small, short_lived_shuffles
from kickstand.sources.scratch import stored

# Number of pseudo-random entry nodes for a query whose vector is not in the graph.
_ENTRY_NODES = 64

_EXACT_SEARCH_BLOCK_ROWS = 2_000

# Approximate per-task memory budget for vectors and candidate ids.
_GROUP_BYTES = 2**25
_PAIR_BATCH_SIZE = 1_024

# Ids are taken modulo this prime first, so that ids with a fixed stride spread across all blocks.
_HASH_PRIME = 1_000_003

_BEAM_TYPE = "array<struct<cost: double, id: long>>"

# Cosine similarities within this tolerance differ only by floating-point rounding.
_SCORE_TOLERANCE = 1e-14


class RecallError(ValueError):
    """Raised when no beam width reaches the target recall on a graph."""


@dataclass(frozen=True)
class _Tiling:
    """Partitioning of a hop: walks collect candidates in ``groups`` and score node ``blocks`` in ``waves``."""

    dimensions: int
    groups: int
    waves: int
    blocks: int


@dataclass(frozen=True)
class NeighbourIndex:
    """A search index holding the indexed ``rows``, one node per distinct vector, and the ``graph`` of those nodes."""

    rows: DataFrame
    nodes: DataFrame
    graph: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, degree: int = 32, tolerance: float = 0.1
    ) -> NeighbourIndex:
        """Build an index from ``vec_id`` and ``embedding``; see ``unit_vectors`` for which rows are dropped.

        Duplicate vectors share a node, so that they cannot fill each other's neighbour lists.
        """
        rows = stored(unit_vectors(embeddings), "unit-vectors")
        nodes = stored(
            rows.groupBy("unit").agg(F.min("id").alias("id")), "vector-nodes"
        )
        return cls(rows, nodes, build_graph(nodes, degree, tolerance))

    def search(self, queries: DataFrame, k: int = 5, beam: int = 192) -> DataFrame:
        """Return the approximate top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same two columns as the indexed table, and a query never matches its own id.
        The score is the exact cosine similarity, with ties broken by the lower ``vec_id``. Fewer than ``k``
        results are returned only if the index has too few rows.

        Each query keeps the ``beam`` best nodes seen so far and expands them until no new node enters the
        beam. A wider beam improves ``recall``, and is needed as tables of unclustered vectors grow;
        use ``beam_for`` to tune the width.
        """
        query_vectors = stored(
            unit_vectors(queries).withColumnRenamed("id", "query_id"), "queries"
        )
        walks = stored(
            query_vectors.groupBy("unit").agg(F.min("query_id").alias("walk")), "walks"
        )
        with short_lived_shuffles(queries.sparkSession):
            beams = self._walk(walks, max(beam, k + 1))

        vector_window = Window.partitionBy("unit").orderBy("id")
        node_members = (
            self.rows.withColumn("copy", F.row_number().over(vector_window))
            .filter(F.col("copy") <= k + 1)
            .select(
                F.col("id").alias("vec_id"),
                F.first("id").over(vector_window).alias("id"),
            )
        )
        neighbours = beams.select("walk", F.inline(F.slice("beam", 1, k + 1))).join(
            node_members, "id"
        )
        candidates = (
            salted_join(query_vectors, walks, "unit")
            .select("query_id", "walk")
            .join(neighbours, "walk")
        )
        return _select_top_k(candidates.withColumn("score", -F.col("cost")), k)

    def beam_for(
        self,
        queries: DataFrame,
        least_recall: float = 0.95,
        k: int = 5,
        beam: int = 192,
        sample_size: int = 200,
    ) -> int:
        """Double ``beam`` until recall reaches ``least_recall`` on up to ``sample_size`` queries, and return it.

        Queries are sampled by id hash, and their exact neighbours are computed once. Raises ``RecallError``
        if even a beam as wide as the graph misses the target, in which case the index needs a higher degree.
        """
        sample_queries, ground_truth = self._trial(queries, k, sample_size)
        max_beam = self.nodes.count()
        beam = max(beam, k + 1)
        while (
            measured_recall := recall(
                self.search(sample_queries, k, beam), ground_truth
            )
        ) < least_recall:
            if beam >= max_beam:
                raise RecallError(
                    f"The graph allows a recall of only {measured_recall:.3f}: build it with a higher degree"
                )
            beam *= 2
        return beam

    def _trial(
        self, queries: DataFrame, k: int, sample_size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return a sample of queries for measuring recall, along with their ``exact_neighbours``."""
        valid_queries = unit_vectors(queries).toDF("vec_id", "embedding")
        sample_queries = stored(
            valid_queries.orderBy(F.xxhash64("vec_id")).limit(sample_size),
            "trial-queries",
        )
        return sample_queries, stored(
            exact_neighbours(self, sample_queries, k), "exact-neighbours"
        )

    def _walk(self, walks: DataFrame, beam_width: int) -> DataFrame:
        """Run beam search and return each walk's final ``beam``, sorted by ascending ``cost`` (negated cosine)."""
        entry_ids = [
            row.id
            for row in self.nodes.select("id")
            .orderBy(F.xxhash64("id"))
            .take(_ENTRY_NODES)
        ]
        initial_frontier = F.when(
            F.col("id").isNull(), long_array(entry_ids)
        ).otherwise(F.array("id"))
        empty_beam = F.array().cast(_BEAM_TYPE)
        initial_state = walks.join(self.nodes, "unit", "left").withColumns(
            {"beam": empty_beam, "frontier": initial_frontier}
        )
        states = [stored(initial_state.drop("id"), "beams")]
        tiling = self._tiling(walks, beam_width)
        tiled = self.nodes.withColumn(
            "block", F.pmod("id", F.lit(_HASH_PRIME)) % tiling.blocks
        )
        tiled = tiled.withColumn("wave", F.explode(long_array(range(tiling.waves))))
        with _partition_and_sort(self.graph, "id") as graph, _partition_and_sort(
            tiled, "wave", "block"
        ) as nodes:
            while not (
                active_walks := states[-1].filter(F.size("frontier") > 0)
            ).isEmpty():
                states.append(
                    stored(
                        _expand_frontier(
                            active_walks, graph, nodes, beam_width, tiling
                        ),
                        "beams",
                    )
                )
        return reduce(DataFrame.unionByName, states).filter(F.size("frontier") == 0)

    def _tiling(self, walks: DataFrame, beam_width: int) -> _Tiling:
        """Choose partition counts for a hop. Beam width times graph degree bounds the candidates per walk."""
        (node_count, node_dims), (walk_count, walk_dims), (_, degree) = (
            df.agg(F.count("*"), F.coalesce(F.max(F.size(column)), F.lit(0))).first()
            for df, column in (
                (self.nodes, "unit"),
                (walks, "unit"),
                (self.graph, "neighbours"),
            )
        )
        dimensions = max(node_dims, walk_dims)
        cores = walks.sparkSession.sparkContext.defaultParallelism
        id_bytes = (
            8
            * walk_count
            * min(max(beam_width, _ENTRY_NODES) * (degree + 1), node_count)
        )
        num_waves = 8 * dimensions * walk_count // _GROUP_BYTES + 1
        num_blocks = (
            8 * dimensions * node_count + id_bytes // num_waves
        ) // _GROUP_BYTES + 1
        return _Tiling(
            dimensions,
            max(2 * cores, id_bytes // _GROUP_BYTES + 1),
            num_waves,
            max(2 * cores, num_blocks),
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    least_recall: float = 0.95,
    beam: int = 192,
    degree: int = 32,
    tolerance: float = 0.1,
    sample_size: int = 200,
) -> DataFrame:
    """Index ``embeddings`` and ``search`` them for all ``queries``, with measured recall of at least ``least_recall``.

    ``beam``, ``degree`` and ``tolerance`` are initial values. Recall is measured against exact search on
    up to ``sample_size`` queries. Until it meets the target, ``beam_for`` widens the beam, and if no
    width is sufficient, the graph is rebuilt with twice the degree and half the tolerance.
    """
    index = NeighbourIndex.build(embeddings, degree, tolerance)
    _, ground_truth = index._trial(queries, k, sample_size)
    while (
        recall(
            results := stored(index.search(queries, k, beam), "neighbours"),
            ground_truth,
        )
        < least_recall
    ):
        try:
            beam = index.beam_for(queries, least_recall, k, 2 * beam, sample_size)
        except RecallError:
            # A higher degree cannot improve a complete graph.
            if index.graph.filter(
                F.size("neighbours") < index.nodes.count() - 1
            ).isEmpty():
                raise
            degree, tolerance = 2 * degree, tolerance / 2
            index = replace(index, graph=build_graph(index.nodes, degree, tolerance))
    return results


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each ``vec_id`` as ``id``, with its L2-normalised ``embedding`` as ``unit``.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are
    treated as zero-padded. Other columns are not read.
    """
    vector = F.col("vector")
    is_valid = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(F.col("id").isNotNull() & is_valid)
        .groupBy("id")
        .agg(F.min(vector).alias("vector"))
        .withColumn("length", _evaluate_once(F.aggregate(vector, F.lit(0.0), F.hypot)))
        .select(
            "id",
            F.transform(vector, lambda value: value / F.col("length")).alias("unit"),
        )
    )


def exact_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Compute the ground truth for ``search`` by blockwise brute-force comparison of the queries with all rows."""
    query_vectors = stored(unit_vectors(queries), "queries")
    row_blocks, query_blocks = (
        df.count() // _EXACT_SEARCH_BLOCK_ROWS + 1 for df in (index.rows, query_vectors)
    )

    def assign_tiles(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = rows.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks))
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    candidates = assign_tiles(
        index.rows.withColumn("is_query", F.lit(False)),
        "down",
        row_blocks,
        "across",
        query_blocks,
    )
    tiled_queries = assign_tiles(
        query_vectors.withColumn("is_query", F.lit(True)),
        "across",
        query_blocks,
        "down",
        row_blocks,
    )
    top_per_tile = (
        candidates.unionByName(tiled_queries)
        .groupBy("down", "across")
        .applyInArrow(
            lambda tile: _top_k_in_tile(tile, k + 1),
            "query_id long, vec_id long, score double",
        )
    )
    return _select_top_k(top_per_tile, k)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``exact_neighbours`` retrieved, counting ties as hits, or 1 if there are none."""
    min_scores = ground_truth.groupBy("query_id").agg(F.min("score").alias("least"))
    is_hit = F.col("score") >= F.col("least") - _SCORE_TOLERANCE
    hits = (
        results.join(broadcast_if_small(min_scores), "query_id").filter(is_hit).count()
    )
    total = ground_truth.count()
    return hits / total if total else 1.0


def _repartition_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def _partition_and_sort(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition, sort and cache stored rows once, so that each hop shuffles only the walks' requests."""
    cached_df = _repartition_by(rows, *keys).sortWithinPartitions(*keys).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _expand_frontier(
    walks: DataFrame,
    graph: DataFrame,
    nodes: DataFrame,
    beam_width: int,
    tiling: _Tiling,
) -> DataFrame:
    """Score the frontier and its neighbours. Nodes that enter the beam form the next frontier."""
    with_neighbours = F.array_append(F.coalesce("neighbours", F.array()), F.col("id"))
    candidates = (
        walks.select("walk", F.explode("frontier").alias("id"))
        .join(graph, "id", "left")
        .select("walk", with_neighbours.alias("ids"))
    )
    cost_threshold = F.coalesce(
        F.get("beam", beam_width - 1).cost, F.lit(float("inf"))
    ).alias("to_beat")
    requests = (
        walks.select("walk", "unit", cost_threshold, F.col("beam.id").alias("known"))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("group", F.pmod(F.xxhash64("walk"), F.lit(tiling.groups)))
        .transform(_repartition_by, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _build_block_requests(group, tiling.blocks),
            "walk long, unit array<double>, to_beat double, block long, ids array<long>",
        )
        .withColumn("wave", F.pmod(F.xxhash64("walk"), F.lit(tiling.waves)))
    )
    updated_beams = (
        requests.groupBy("wave", "block")
        .cogroup(nodes.groupBy("wave", "block"))
        .applyInArrow(
            lambda block_requests, block: _score_candidates(
                block_requests, block, tiling.dimensions
            ),
            f"walk long, beam {_BEAM_TYPE}",
        )
        .unionByName(walks.select("walk", "beam"))
        .transform(_repartition_by, "walk")
        .groupBy("walk")
        .agg(
            F.slice(
                F.sort_array(F.flatten(F.collect_list("beam"))), 1, beam_width
            ).alias("best")
        )
    )
    frontier = F.array_except("best.id", "beam.id").alias("frontier")
    return walks.join(updated_beams, "walk").select(
        "walk", "unit", F.col("best").alias("beam"), frontier
    )


def _build_block_requests(group: pa.Table, num_blocks: int) -> pa.Table:
    """Return the distinct candidate ``ids`` for each walk and ``block``, excluding those already in the beam."""
    group = group.sort_by([("walk", "ascending"), ("to_beat", "ascending")])
    # The first row of each walk holds its state; the remaining rows hold its candidate ids.
    walk_starts = find_run_starts(group["walk"].to_numpy())
    candidate_ids = group["ids"].combine_chunks()
    beam_ids = group["known"].combine_chunks()
    requests = []
    for start, end in pairwise([*walk_starts, len(group)]):
        ids = np.sort(candidate_ids[start + 1 : end].flatten().to_numpy())
        ids = np.setdiff1d(
            ids[find_run_starts(ids)],
            beam_ids[start].values.to_numpy(),
            assume_unique=True,
        )
        block_ids = (ids % _HASH_PRIME % num_blocks).astype(
            np.min_scalar_type(num_blocks)
        )
        sizes = np.bincount(block_ids)
        target_blocks = np.flatnonzero(sizes)
        requests.append(
            (
                np.full(len(target_blocks), start),
                target_blocks,
                sizes[target_blocks],
                ids[np.argsort(block_ids, kind="stable")],
            )
        )
    row_idx, target_blocks, sizes, ids = map(np.concatenate, zip(*requests))
    walks = group.select(["walk", "unit", "to_beat"]).take(row_idx)
    return walks.append_column("block", pa.array(target_blocks)).append_column(
        "ids", to_list_array(ids, sizes)
    )


def _score_candidates(requests: pa.Table, block: pa.Table, dimensions: int) -> pa.Table:
    """Score the requested nodes in a block, keeping those that cost no more than each walk's beam cutoff."""
    request_idx, ids = flatten_list_array(requests["ids"])
    costs = np.empty(len(ids))
    if len(ids):
        node_vectors = to_matrix(block["unit"], dimensions)
        query_vectors = to_matrix(requests["unit"], dimensions)
        node_idx = pc.index_in(ids, block["id"].combine_chunks()).to_numpy()
        for start in range(0, len(ids), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            costs[batch] = -np.einsum(
                "pd,pd->p",
                node_vectors[node_idx[batch]],
                query_vectors[request_idx[batch]],
            )
    keep_mask = costs <= requests["to_beat"].to_numpy()[request_idx]
    matched_requests, sizes = np.unique(request_idx[keep_mask], return_counts=True)
    entries = pa.StructArray.from_arrays(
        [costs[keep_mask], ids[keep_mask]], ["cost", "id"]
    )
    return pa.table(
        {
            "walk": requests["walk"].to_numpy()[matched_requests],
            "beam": to_list_array(entries, sizes),
        }
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    vectors = to_matrix(tile["unit"])
    is_query = tile["is_query"].to_numpy()
    # Unlike a matrix product, einsum gives duplicate vectors exactly the same score.
    scores = np.einsum("qd,rd->qr", vectors[is_query], vectors[~is_query])
    row_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    query_idx = np.indices(row_idx.shape)[0].ravel()
    row_idx = row_idx.ravel()
    return pa.table(
        {
            "query_id": ids[is_query][query_idx],
            "vec_id": ids[~is_query][row_idx],
            "score": scores[query_idx, row_idx],
        }
    )


def _evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, so the optimiser cannot inline it into a filter or lambda."""
    return F.explode(F.array(value))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    non_self_matches = candidates.filter(F.col("vec_id") != F.col("query_id"))
    return non_self_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
