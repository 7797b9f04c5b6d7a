"""Ragged arrays stored as flat values plus offsets. Segment ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def narrow(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    totals = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def iter_batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices of whole segments, each with fewer than ``batch_size`` elements excluding its last segment."""
    batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // batch_size)).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([*batch_starts, len(offsets) - 1])
    )


def from_arrow(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_arrow(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
