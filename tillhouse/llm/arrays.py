"""NumPy helpers for executor tasks: hashing, run boundaries, ragged arrays and counting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# A task aggregates its buffered counts once they exceed this many rows.
_COUNTS_HELD = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the most significant bits of 64-bit hashes as int64 indexes."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum contiguous segments that cover the first axis; empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def segment_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's sorted distinct values, their counts, and the offsets into both.

    Together they form a CSR sparse matrix with one row per segment. Each segment of `values` is
    sorted in place.
    """
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    return (
        values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `max_size`; an oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_segment_blocks(
    values: np.ndarray, offsets: np.ndarray, block_size: int = 1 << 17
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (segment slice, values view, local offsets) for blocks of about `block_size` values.

    Processing in blocks keeps temporary arrays small regardless of the input size.
    """
    for segments in iter_bounded_slices(np.diff(offsets), block_size):
        bounds = offsets[segments.start : segments.stop + 1]
        yield segments, values[bounds[0] : bounds[-1]], bounds - bounds[0]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def combine_counts(partial_counts: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (keys, counts) pairs in bounded memory, yielding batches of `key` and `n`.

    A key may be emitted more than once, so Spark must do the final aggregation.
    """
    buffer: list[pa.Table] = []
    for keys, counts in partial_counts:
        buffer.append(pa.table({"key": keys, "n": counts}))
        if sum(map(len, buffer)) > _COUNTS_HELD:
            buffer = [_sum_by_key(buffer)]
            if len(buffer[0]) > _COUNTS_HELD // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_by_key(buffer).to_batches()


def _sum_by_key(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"key": sums["key"], "n": sums["n_sum"]})
