"""NumPy helpers for the ragged data that tasks work on: texts of words, words of letters, and so on."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in the ranges ``[start, start + size)``: the index of its range, and itself."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - offsets(sizes)[:-1])[owner]


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a list into slices, each with a total size of at most ``limit`` plus that of its last item."""
    cuts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)])]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The indices at which any of some equally long arrays changes its value, and 0."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def rank_in_run(keys: np.ndarray) -> np.ndarray:
    """Number the items of every run of equal keys from 0."""
    return expand_ranges(0, np.diff(find_run_starts(keys), append=len(keys)))[1]


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), pa.array(values))


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """For every value in a column of lists: its row, and itself. A null list counts as empty."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The stretches of an array's bytes between consecutive bounds, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
