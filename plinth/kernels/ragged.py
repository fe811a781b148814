"""Index arithmetic for ragged arrays: variable-length lists stored contiguously."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

PAIRS_PER_CHUNK = 1 << 18

IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...`` with lengths given by ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal labels."""
    starts = np.flatnonzero(np.append(len(labels) > 0, labels[1:] != labels[:-1]))
    return starts, np.diff(starts, append=len(labels))


def reduce_lists(ufunc: np.ufunc, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Reduce each list with ``ufunc``, returning zero for empty lists."""
    result = np.zeros(len(counts), values.dtype)
    non_empty = counts > 0
    result[non_empty] = ufunc.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty]
    )
    return result


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to roughly ``target_size``. Items are never split."""
    starts, _ = runs(counts_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_range_chunks(starts: np.ndarray, counts: np.ndarray) -> IndexPairs:
    """Yield aligned ``parent_indices`` and ``concat_ranges`` arrays in chunks small enough to stay in cache."""
    offsets = counts_to_offsets(counts)
    chunk_starts = (
        np.searchsorted(offsets, np.arange(0, offsets[-1], PAIRS_PER_CHUNK), "right")
        - 1
    )
    for start, end in pairwise([*np.unique(chunk_starts), len(counts)]):
        yield start + parent_indices(counts[start:end]), concat_ranges(
            starts[start:end], counts[start:end]
        )


def overlapping_pairs(
    group_ids: np.ndarray, x1: np.ndarray, x2: np.ndarray
) -> IndexPairs:
    """Use a sweep line to yield index pairs of intervals that may overlap within a group, without duplicates."""
    low = np.minimum(x1, x2).astype(float)
    high = np.maximum(x1, x2).astype(float)
    n_groups = group_ids.max(initial=-1) + 1
    group_min = np.full(n_groups, np.inf)
    group_max = np.full(n_groups, -np.inf)
    np.minimum.at(group_min, group_ids, low)
    np.maximum.at(group_max, group_ids, high)
    group_min, scale = (
        group_min[group_ids],
        (2 * (group_max - group_min) + 1e-300)[group_ids],
    )
    start_keys = group_ids + (low - group_min) / scale
    end_keys = group_ids + (high - group_min) / scale
    order = np.argsort(start_keys)
    next_idx = np.arange(1, len(order) + 1)
    counts = np.searchsorted(start_keys[order], end_keys[order], "right") - next_idx
    for i, j in iter_range_chunks(next_idx, np.maximum(counts, 0)):
        yield order[i], order[j]
