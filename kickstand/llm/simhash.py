"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and an exact Hamming search.

Fingerprints are deduplicated first. Each distinct fingerprint is then assigned to one bucket per part
of its bits, and probes the buckets within its ``pigeonhole`` thresholds. Tasks verify candidates and
emit only a spanning forest of the matches, so a large cluster is never expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.literals import long_array
from kickstand.llm.arrays import expand_ranges, slices, to_list_array
from kickstand.llm.pigeonhole import FINGERPRINT_BITS, ProbePlan, plan_probes, to_bits
from kickstand.llm.texts import per_text, stretches
from kickstand.operators.components import find_connected_components
from kickstand.operators.skew import salted_join
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import stored

HASH_SEED = 42

_BUCKET_KEYS = ["part", "key"]
_SHINGLE_BATCH_SIZE = 2**16 - 1
_CANDIDATE_BATCH_SIZE = 2**20
_ROWS_PER_CELL = 20_000


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, parts: int | None = None
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint`` of ``text``, and ``component_id`` for each row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words`` forms
    a single shingle. A null text or one without words has fingerprint zero and is clustered like any other.
    A bit that is set in exactly half of the shingle hashes resolves to zero.

    Fingerprints are connected if their Hamming distance is at most ``distance``. ``component_id`` is the
    minimum ``doc_id`` in the row's connected component, or null if all of its ids are null. Duplicate rows
    are preserved, empty input produces empty output, and other columns are not read.
    """
    fingerprint = per_text(partial(_compute_fingerprints, shingle_words), "long").alias(
        "fingerprint"
    )
    fingerprints = stored(docs.select("doc_id", fingerprint), "fingerprints")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-fingerprints",
    )
    roots = find_connected_components(
        build_hamming_edges(distinct, distance, parts)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = stored(with_roots, "rooted-fingerprints")
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    components = stored(
        salted_join(with_roots, component_ids, "root").select(
            "fingerprint", "component_id"
        ),
        "components",
    )
    return salted_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster found by ``cluster_near_duplicates``.

    Null ids sort last. Ties are broken by a hash of the text, and exact duplicates are reduced to one
    row. All columns are preserved.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("digest"),
    )
    keyed = docs.select(row_key.alias("doc_id"), "text", F.struct("*").alias("row"))
    clusters = cluster_near_duplicates(keyed, shingle_words, distance)
    is_first = (F.col("doc_id") == F.col("component_id")).alias("is_first")
    duplicate_keys = (
        clusters.groupBy("doc_id", is_first)
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    duplicate_keys = stored(duplicate_keys, "near-duplicates")
    deduplicated = keyed.join(broadcast_if_small(duplicate_keys), "doc_id", "left_anti")
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        representatives = keyed.join(
            broadcast_if_small(tied_keys), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    parts: int | None = None,
    tile_rows: int = 1_000,
) -> DataFrame:
    """Build edges over distinct ``fingerprint`` values with the same connectivity as all pairs within ``distance``.

    To mitigate skew, a bucket with more than ``tile_rows`` members or probes is split across tasks into tiles,
    each pairing a slice of members with a slice of probes. Every probe is still compared with every member.
    """
    plan = plan_probes(fingerprints, distance, parts)
    members = _build_bucket_members(fingerprints, plan)
    bucket_rows = members.select(
        *_BUCKET_KEYS, "fingerprint", F.lit(False).alias("is_probe")
    ).unionByName(_build_probes(members, plan).withColumn("is_probe", F.lit(True)))

    slice_counts = bucket_rows.groupBy(_BUCKET_KEYS).agg(
        F.ceil(F.count_if(~F.col("is_probe")) / tile_rows).alias("member_slices"),
        F.ceil(F.count_if("is_probe") / tile_rows).alias("probe_slices"),
    )
    skewed_buckets = stored(
        slice_counts.filter(F.greatest("member_slices", "probe_slices") > 1),
        "crowded-buckets",
    )
    member_slices = F.coalesce("member_slices", F.lit(1))
    probe_slices = F.coalesce("probe_slices", F.lit(1))
    slice_idx = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(F.col("is_probe"), probe_slices).otherwise(member_slices),
    )
    tiles = F.when(
        F.col("is_probe"),
        F.sequence(slice_idx * member_slices, (slice_idx + 1) * member_slices - 1),
    ).otherwise(F.sequence(slice_idx, member_slices * probe_slices - 1, member_slices))
    # Group many small tiles into a cell, which is passed to Python in a single call.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_cells = max(bucket_rows.count() // _ROWS_PER_CELL, 8 * n_partitions)
    return (
        bucket_rows.join(broadcast_if_small(skewed_buckets), _BUCKET_KEYS, "left")
        .filter(member_slices * probe_slices > 0)
        .select(
            *_BUCKET_KEYS, "fingerprint", "is_probe", F.explode(tiles).alias("slices")
        )
        .select(
            F.xxhash64(*_BUCKET_KEYS, "slices").alias("tile"), "fingerprint", "is_probe"
        )
        .groupBy(F.pmod("tile", F.lit(n_cells)))
        .applyInArrow(
            lambda cell: _build_spanning_edges(cell, distance),
            "fingerprint long, linked_to long",
        )
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    bits = np.stack([_compute_simhash_bits(shingle_words, text) for text in texts])
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _compute_simhash_bits(shingle_words: int, text: bytes) -> np.ndarray:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(shingle_words, text):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        n_shingles += len(hashes)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bit_counts += to_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
                0, dtype=np.uint16
            )
    return 2 * bit_counts > n_shingles


def _iter_shingle_batches(shingle_words: int, text: bytes) -> Iterator[Iterable[bytes]]:
    """For each chunk of a text, yield the shingles that end in that chunk."""
    words, word_count = [], 0
    for chunk in stretches(text):
        new_words = chunk.lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield [b" ".join(words)]


def _build_bucket_members(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    """Return one row per fingerprint and ``part``, with its bucket ``key`` and probe ``threshold``."""

    def compute_thresholds(values: pa.Array) -> pa.Array:
        thresholds = plan.thresholds(values.to_numpy()).astype(np.int32)
        return to_list_array(thresholds.ravel(), np.full(len(values), len(plan.parts)))

    thresholds = F.arrow_udf(compute_thresholds, "array<int>")("fingerprint").alias(
        "thresholds"
    )
    return (
        stored(fingerprints.select("fingerprint", thresholds), "thresholds")
        .select("fingerprint", F.posexplode("thresholds").alias("part", "threshold"))
        .withColumn(
            "key",
            F.col("fingerprint").bitwiseAND(
                long_array(plan.part_masks())[F.col("part")]
            ),
        )
    )


def _build_probes(members: DataFrame, plan: ProbePlan) -> DataFrame:
    """Return one probe row for each fingerprint and each bucket within its threshold."""
    # Safe to collect to the driver: there are at most 64 parts with 66 thresholds each.
    part_thresholds = (
        members.filter(F.col("threshold") >= 0)
        .select("part", "threshold")
        .distinct()
        .toArrow()
    )
    flips = pa.array(
        [plan.flips(**row) for row in part_thresholds.to_pylist()], pa.list_(pa.int64())
    )
    masks = members.sparkSession.createDataFrame(
        part_thresholds.append_column("flips", flips)
    )
    return (
        members.join(F.broadcast(masks), ["part", "threshold"])
        .select("part", "key", "fingerprint", F.explode("flips").alias("flip"))
        .select(
            "part", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint"
        )
    )


def _build_spanning_edges(cell: pa.Table, distance: int) -> pa.Table:
    """Verify each probe against its tile's members and link each match to its component's minimum fingerprint."""
    tiles = cell["tile"].to_numpy()
    is_probe = cell["is_probe"].to_numpy()
    fingerprints, nodes = np.unique(cell["fingerprint"].to_numpy(), return_inverse=True)
    order = np.argsort(tiles[~is_probe])
    member_tiles = tiles[~is_probe][order]
    members = nodes[~is_probe][order]
    probes = nodes[is_probe]
    starts = np.searchsorted(member_tiles, tiles[is_probe], "left")
    candidate_counts = np.searchsorted(member_tiles, tiles[is_probe], "right") - starts

    roots = np.arange(len(fingerprints))
    unsigned = fingerprints.view(np.uint64)
    for batch in slices(candidate_counts, _CANDIDATE_BATCH_SIZE):
        probe_idx, member_idx = expand_ranges(starts[batch], candidate_counts[batch])
        src = probes[batch][probe_idx]
        dst = members[member_idx]
        is_match = np.bitwise_count(unsigned[src] ^ unsigned[dst]) <= distance
        roots = _merge_components(roots, src[is_match], dst[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "fingerprint": fingerprints[is_non_root],
            "linked_to": fingerprints[roots[is_non_root]],
        }
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along edges (union-find). ``roots`` maps each node directly to its component's minimum node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
