"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.sources.scratch import checkpoint_rows


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no output row.

    ``input_edges`` has two columns of the same orderable type. Large-star and small-star steps (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014) compress paths of any length in a
    logarithmic number of iterations, using only aggregations and joins. Each iteration is checkpointed.
    """
    edges = checkpoint_rows(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        edges = checkpoint_rows(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``node`` > ``root``, and deduplicate."""
    src, dst = edges.columns
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _canonicalize_edges(
        edges.join(min_neighbours, "node").select(
            relinked_node.alias("relinked"), "lowest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(((F.max("is_upper") == 1) & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
