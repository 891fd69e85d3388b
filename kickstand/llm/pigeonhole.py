"""Hamming-distance search planning using the general pigeonhole principle (Qin et al., "GPH", 2018).

Split the 64 bits into ``m`` parts and assign each a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two fingerprints within ``distance`` bits are within the threshold on some part.
This holds for any split and any such thresholds, so both are chosen purely to minimise the candidate count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64

# Maximum bit width of an exact histogram; counts for a wider part are estimated from its pieces.
_PIECE_BITS = 12

# A probe has to be shuffled, and costs about as much as verifying this many candidates.
_PROBE_COST = 50


@dataclass
class ProbePlan:
    """A split of the fingerprint into parts. Each part is a list of pieces: bit positions with a value histogram."""

    distance: int
    parts: list[list[list[int]]]
    histograms: list[list[np.ndarray]]

    def part_masks(self) -> list[int]:
        return [
            _to_signed_int64(sum(1 << bit for piece in part for bit in piece))
            for part in self.parts
        ]

    def flips(self, part: int, threshold: int) -> list[int]:
        """Return all XOR masks that flip up to ``threshold`` bits of a part."""
        bit_masks = [1 << bit for piece in self.parts[part] for bit in piece]
        return [
            _to_signed_int64(sum(subset))
            for size in range(threshold + 1)
            for subset in combinations(bit_masks, size)
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the per-part thresholds that minimise the estimated cost for each fingerprint."""
        bits = to_bits(fingerprints)
        return allocate_thresholds(
            [self._costs(bits, part) for part in range(len(self.parts))], self.distance
        )

    def _costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate the cost of probing a part for each fingerprint, with one row per threshold starting at 0."""
        num_thresholds = self.distance + 1
        part_probs = np.zeros((num_thresholds, len(bits)))
        part_probs[0] = 1
        for piece, distribution in zip(self.parts[part], self._distance_shares[part]):
            piece_probs = distribution[:, _extract_piece_values(bits, piece)]
            part_probs = np.stack(
                [
                    (part_probs[: d + 1] * piece_probs[d::-1]).sum(0)
                    for d in range(num_thresholds)
                ]
            )
        expected_candidates = (
            np.cumsum(part_probs, axis=0) * self.histograms[part][0].sum()
        )
        width = sum(map(len, self.parts[part]))
        return expected_candidates + np.array(
            [
                [float(_PROBE_COST * _hamming_ball_size(width, d))]
                for d in range(num_thresholds)
            ]
        )

    @cached_property
    def _distance_shares(self) -> list[list[np.ndarray]]:
        return [
            [_compute_distance_distribution(counts, self.distance) for counts in part]
            for part in self.histograms
        ]


def plan_probes(
    fingerprints: DataFrame, distance: int, parts: int | None = None
) -> ProbePlan:
    """Build a probe plan from bit correlations and value histograms over the whole ``fingerprint`` column.

    Both statistics have a fixed size. If ``parts`` is not given, it is derived from the row count:
    larger datasets use fewer, wider parts to keep buckets small.
    """
    moments = _sum_bit_statistic(
        fingerprints, _count_bit_cooccurrences, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    groups = group_correlated_bits(
        moments,
        parts
        or _choose_part_count(
            int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS]), distance
        ),
    )
    pieces_by_part = [
        [piece.tolist() for piece in np.array_split(bits, -(-len(bits) // _PIECE_BITS))]
        for bits in groups
    ]
    pieces = [piece for part in pieces_by_part for piece in part]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(
                    _extract_piece_values(bits, piece), minlength=2**_PIECE_BITS
                )
                for piece in pieces
            ]
        )

    histograms = iter(
        _sum_bit_statistic(
            fingerprints, compute_histograms, len(pieces) << _PIECE_BITS
        ).reshape(len(pieces), -1)
    )
    return ProbePlan(
        distance,
        pieces_by_part,
        [
            [next(histograms)[: 2 ** len(piece)] for piece in part]
            for part in pieces_by_part
        ],
    )


def group_correlated_bits(moments: np.ndarray, parts: int) -> list[list[int]]:
    """Greedily fill each part by adding the unassigned bit most correlated with the bits already in it.

    This concentrates skew in a few parts, which threshold allocation can skip, and keeps the rest selective.
    """
    row_count = max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    mean = moments[FINGERPRINT_BITS, :FINGERPRINT_BITS] / row_count
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(
        moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / row_count - np.outer(mean, mean)
    ) / np.outer(stddev, stddev)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(np.arange(FINGERPRINT_BITS), parts)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)].sum(1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds for a batch of fingerprints by dynamic programming over the parts.

    ``costs[part][threshold, fingerprint]`` covers thresholds from 0; a threshold of -1 has zero cost.
    Each part uses ``threshold + 1`` units, and exactly ``distance + 1`` units are allocated in total.
    """
    total_units = distance + 1
    row_count = costs[0].shape[1]
    min_costs = np.full((total_units + 1, row_count), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        cost = np.vstack([np.zeros(row_count), cost])
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(total_units + 1)
        ]
        choices.append(np.stack([option.argmin(0) for option in options]))
        min_costs = np.stack([option.min(0) for option in options])
    remaining_units = np.full(row_count, total_units)
    thresholds = []
    for choice in reversed(choices):
        allocated_units = choice[remaining_units, np.arange(row_count)]
        thresholds.append(allocated_units - 1)
        remaining_units = remaining_units - allocated_units
    return np.stack(thresholds[::-1], axis=1)


def to_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _sum_bit_statistic(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``statistic`` to the bits of each batch and sum the resulting fixed-size count arrays."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            totals += statistic(to_bits(batch["fingerprint"].to_numpy())).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, total long"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return totals


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An appended column of ones yields the per-bit and row counts."""
    augmented = np.hstack([bits, np.ones((len(bits), 1))])
    return (augmented.T @ augmented).astype(np.int64)


def _choose_part_count(row_count: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost, assuming uniformly random bits."""

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(distance + 1), parts)
        )
        return num_probes * (_PROBE_COST + row_count / 2**width)

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def _compute_distance_distribution(counts: np.ndarray, distance: int) -> np.ndarray:
    """For each value of a piece, return the fraction of fingerprints at each Hamming distance up to ``distance``."""
    values = np.arange(len(counts))
    distribution = np.zeros((distance + 1, len(counts)))
    distribution[0] = counts / max(counts.sum(), 1)
    for bit in range(len(counts).bit_length() - 1):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution


def _extract_piece_values(bits: np.ndarray, piece: list[int]) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _to_signed_int64(value: int) -> int:
    return (
        value - 2**FINGERPRINT_BITS if value >= 2 ** (FINGERPRINT_BITS - 1) else value
    )
