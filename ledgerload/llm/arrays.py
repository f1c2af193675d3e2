"""NumPy and Arrow helpers shared by executor-side functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def range_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each non-empty range. ``values`` should already be hashes."""
    powers = np.full(len(values), _GOLDEN, np.uint64).cumprod()
    inverses = np.full(len(values), pow(_GOLDEN, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.cumulative_sum(values * powers, include_initial=True)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute :func:`range_hashes` for each sliding window of ``width`` values."""
    return range_hashes(
        values, slice(max(len(values) - width + 1, 0)), slice(width, None)
    )


def sliding_argmin(scores: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` 32-bit scores."""
    minima = scores.astype(np.uint64) << 32 | np.arange(len(scores), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def columns_to_numpy(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert numeric columns to NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy() for name in names]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 18
) -> Batches:
    """Split batches to about ``target_bytes`` of ``column`` each, to keep intermediate arrays small."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Rebatch input sorted by ``column`` so that rows with the same value stay in one batch."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_group_start := run_offsets(pending[column].to_numpy())[-2]:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending
