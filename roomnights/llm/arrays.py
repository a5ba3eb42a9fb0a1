"""NumPy and Arrow helpers used inside Spark tasks.

Ragged arrays are stored as flat values plus *offsets*: the start of each row, followed by the end of the last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Intermediate arrays use tens of bytes per byte of text, so a task processes this much text at a time.
SLICE_BYTES = 2 << 20

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(values, offsets[nonempty_rows])
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), sums.dtype)
    result[nonempty_rows] = sums
    return result


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(GOLDEN_RATIO_64)
    values = (values ^ (values >> 29)) * np.uint64(GOLDEN_RATIO_64)
    return values ^ (values >> 32)


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. ``starts`` must be sorted."""
    max_ends = np.maximum.accumulate(ends)
    is_span_start = is_run_start(find_row_indices(starts, offsets))
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, **fields: pa.Array
) -> pa.Array:
    """Group sorted spans into one list per row, with row-relative positions and any extra ``fields``."""
    row_starts = offsets[find_row_indices(starts, offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts, *fields.values()],
        ["start", "end", *fields],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def sum_span_lengths(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the total span length per row. Spans must be sorted."""
    return row_sums(ends - starts, np.searchsorted(starts, offsets))


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each row's bytes with the spans removed. Spans must be sorted and disjoint."""
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    return pack_binary(
        data[keep_mask],
        offsets - sizes_to_offsets(sum_span_lengths(starts, ends, offsets)),
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark can transfer without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array with no nulls. Inverse of ``pack_binary``."""
    if len(array) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, array.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``: return the distinct values in first-occurrence order and each value's index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``SLICE_BYTES`` of ``text`` each, without splitting any text."""
    for batch in batches:
        row_starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(row_starts // SLICE_BYTES)), len(batch)]
        ):
            yield batch.slice(start, end - start)
