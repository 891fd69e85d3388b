"""Best-fit bin packing of pieces into sequences, in bulk-synchronous passes.

Each pass range-partitions the pending pieces and the gaps (free space in open sequences) and sorts them
by descending size. In that order, gaps are pushed onto a stack and each piece pops the top one, which is
the smallest free gap that fits it. Stack depth is a prefix sum, so partitions are scanned in parallel,
each from its own starting offset, and a piece's gap is the previous event at the same depth. Pieces that
compete for a gap are assigned in rank order, with the next piece getting the next larger gap. Gap sizes
are then updated, and unmatched pieces carry over to the next pass. Five to ten passes are typical.

Packing uses only lengths; token ids are joined back at the end. The driver collects only
counts by size and by partition.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.arrays import offsets
from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import stored

# Row kinds in the packing state. For equal sizes, gaps sort before pieces.
_GAP, _WAITING, _PLACED = 0, 1, 2


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity``. Duplicate rows are
    packed separately, and equal lengths are packed in row order. Rows whose length is null or not between
    1 and ``capacity`` get nulls. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns are preserved. Empty input produces empty output.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows_with_id = stored(
        rows.withColumn("id", F.monotonically_increasing_id()), "pieces"
    )
    sizes = rows_with_id.select("id", F.col("row.length").alias("size")).filter(
        F.col("size").between(1, capacity)
    )
    placements = _compute_placements(sizes, capacity).select(
        "id", "sequence_id", "offset"
    )
    return rows_with_id.join(broadcast_if_small(placements), "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_and_split`` output into rows of ``sequence_id``, ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def min_additional_sequences(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts by size.

    For every size, pieces of at least that size must fit into gaps of at least that size or into new
    sequences, both by total length and by count.
    """
    capacity = len(pieces) - 1
    sizes = np.arange(len(pieces))
    lower_bound = 0
    for size in np.flatnonzero(pieces):
        surplus_length = (pieces[size:] - gaps[size:]) @ sizes[size:]
        surplus_pieces = pieces[size:].sum() - gaps @ (sizes // size)
        lower_bound = max(
            lower_bound,
            -(-surplus_length // capacity),
            -(-surplus_pieces // (capacity // size)),
        )
    return int(lower_bound)


def _compute_placements(sizes: DataFrame, capacity: int) -> DataFrame:
    """Run packing passes until all pieces are placed. Each pass places at least the longest pending piece."""
    # Two pieces over half the capacity cannot share a sequence, so each starts its own, with an even id.
    size = F.col("size")
    new_sequence_id = 2 * F.col("id")
    new_sequence_rows = F.array(
        _build_state_row(_PLACED, "id", size, new_sequence_id, F.lit(0)),
        _build_state_row(_GAP, new_sequence_id, capacity - size),
    )
    initial_rows = F.when(2 * size > capacity, new_sequence_rows).otherwise(
        F.array(_build_state_row(_WAITING, "id", size))
    )
    states = [stored(sizes.select(F.inline(initial_rows)), "packing")]
    num_opened = 0
    while True:
        counts = np.zeros((_PLACED, capacity + 1), np.int64)
        active_rows = states[-1].filter(F.col("kind") != _PLACED)
        for row in active_rows.groupBy("kind", "size").count().collect():
            counts[row["kind"], row["size"]] = row["count"]
        pending_sizes = np.flatnonzero(counts[_WAITING]).tolist()
        if not pending_sizes:
            return reduce(DataFrame.unionByName, states).filter(
                F.col("kind") == _PLACED
            )

        num_to_open = min_additional_sequences(counts[_WAITING], counts[_GAP])
        sequence_numbers = sizes.sparkSession.range(
            num_opened, num_opened + num_to_open
        )
        new_gaps = sequence_numbers.select(
            F.inline(
                F.array(_build_state_row(_GAP, 2 * F.col("id") + 1, F.lit(capacity)))
            )
        )
        num_opened += num_to_open
        counts[_GAP, capacity] += num_to_open
        candidates = active_rows.filter(size >= pending_sizes[0]).unionByName(new_gaps)
        matches = _match(
            _build_sorted_events(
                candidates, _count_gap_slots(counts[_WAITING], counts[_GAP])
            )
        )
        states.append(stored(_apply_matches(matches, capacity), "packing"))


def _build_state_row(
    kind: int,
    id_col: Column | str,
    size: Column,
    sequence_id: Column | None = None,
    offset: Column | None = None,
) -> Column:
    """Build a packing state struct. ``id`` is the piece id, or the sequence id for a gap."""
    fields = {"id": F.col(id_col) if isinstance(id_col, str) else id_col, "size": size}
    fields |= {"sequence_id": F.lit(sequence_id), "offset": F.lit(offset)}
    return F.struct(
        F.lit(kind).alias("kind"),
        *(value.cast("long").alias(name) for name, value in fields.items()),
    )


def _count_gap_slots(pieces: np.ndarray, gaps: np.ndarray) -> Column:
    """Return how many pieces a gap accepts per pass, based on how many times the longest piece fits in it.

    This lets several short pieces enter a sequence in one pass. Slots per gap are capped at the lowest
    limit that places every piece, so total slots never exceed the combined number of pieces and gaps.
    """
    max_length = int(np.flatnonzero(pieces)[-1])
    limits = range(1, len(gaps))
    slots_by_size = np.arange(len(gaps)) // max_length
    max_slots = next(
        (
            limit
            for limit in limits
            if gaps @ np.minimum(slots_by_size, limit) >= pieces.sum()
        ),
        len(gaps),
    )
    return F.greatest(
        F.least(F.floor(F.col("size") / max_length), F.lit(max_slots)), F.lit(1)
    )


def _build_sorted_events(state: DataFrame, gap_slots: Column) -> DataFrame:
    """Range-partition and sort the pieces and gap slots, then materialise them with their sort ``position``."""
    slots = F.when(F.col("kind") == _GAP, gap_slots).otherwise(1)
    sort_keys = [F.desc("size"), "kind", "id", "slot"]
    events = (
        state.select(
            "kind", "id", "size", F.explode(F.sequence(F.lit(1), slots)).alias("slot")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    return stored(events.drop("slot"), "packing-events")


def _match(events: DataFrame) -> DataFrame:
    """Add each piece's matched ``gap``, or null if unmatched. Gap rows reference themselves."""
    # Within a partition, events of the same size and kind form a run of only pushes or only pops.
    # Partition ranges do not overlap, so there are at most two runs per size plus one per partition.
    run_keys = ["range", "size", "kind"]
    runs = events.groupBy(run_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("events")
    )
    runs = runs.toArrow().sort_by("first")
    depth_deltas = (
        np.where(runs["kind"].to_numpy() == _GAP, 1, -1) * runs["events"].to_numpy()
    )
    run_offsets = events.sparkSession.createDataFrame(
        runs.append_column("carry", pa.array(offsets(depth_deltas)[:-1]))
    )

    is_gap = F.col("kind") == _GAP
    rank = F.col("position") - F.col("first")
    stack_depth = F.when(is_gap, F.col("carry") + rank + 1).otherwise(
        F.col("carry") - rank
    )
    # Gaps and pieces alternate at each stack depth, and each size occurs at most twice per depth.
    current_event = F.struct("id", "size")
    previous_event = F.lag(current_event).over(
        Window.partitionBy(stack_depth).orderBy("position")
    )
    gap = F.when(is_gap, current_event).otherwise(previous_event).alias("gap")
    return events.join(F.broadcast(run_offsets), run_keys).select(
        "kind", "id", "size", gap
    )


def _apply_matches(matches: DataFrame, capacity: int) -> DataFrame:
    """Build the next state: place matched pieces contiguously in their gaps and emit one row per remaining gap."""
    is_piece = F.col("kind") == _WAITING
    size = F.col("size")
    sequence_id = F.col("gap.id")
    unmatched_id = F.when(F.col("gap").isNull(), F.col("id"))
    gap_window = Window.partitionBy(sequence_id, unmatched_id).orderBy(
        "kind", F.desc("size"), "id"
    )
    used_space = F.sum(F.when(is_piece, size).otherwise(0)).over(gap_window)
    free_space = F.col("free")
    placed_row = _build_state_row(
        _PLACED, "id", size, sequence_id, capacity - free_space - size
    )
    rows = F.array(
        F.when(
            is_piece,
            F.when(
                sequence_id.isNull(), _build_state_row(_WAITING, "id", size)
            ).otherwise(placed_row),
        ),
        F.when(
            F.col("is_last") & (free_space > 0),
            _build_state_row(_GAP, sequence_id, free_space),
        ),
    )
    return (
        matches.withColumns(
            {
                "free": F.col("gap.size") - used_space,
                "is_last": F.lead("id").over(gap_window).isNull(),
            }
        )
        .select(F.inline(rows))
        .filter(F.col("kind").isNotNull())
    )
