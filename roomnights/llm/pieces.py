"""Split text into pieces by minimizers (Roberts et al., 2004), so that identical windows can be co-located.

A *window* is a fixed number of consecutive tokens (bytes or words) in one document. Its *anchor*, or minimizer, is the
minimum hash of the shorter n-grams inside it, so identical windows have the same anchor regardless of position.
A *piece* is a run of adjacent windows that share an anchor; every window belongs to exactly one piece.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roomnights.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    is_run_start,
    concat_ranges,
    find_row_indices,
    mix64,
)

# A piece's match results are stored as a 32-bit mask, one bit per window.
MAX_WINDOWS = 32

# A periodic piece contains its anchor more than once, so its own windows may be duplicates of each other.
PIECE_DTYPE = np.dtype(
    [("start", "i8"), ("windows", "i8"), ("anchor", "u8"), ("periodic", "?")],
    align=True,
)
DUPLICATE_DTYPE = np.dtype([("start", "u4"), ("original", "u4"), ("windows", "u1")])

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class TokenSequence(NamedTuple):
    """A batch of documents concatenated into one sequence of byte or word tokens."""

    symbols: np.ndarray  # one unsigned integer per token, equal for identical tokens
    bounds: np.ndarray  # document boundaries, as token offsets
    data: np.ndarray
    offsets: np.ndarray | None = (
        None  # token boundaries in ``data``, or None if each token is one byte
    )

    def content(self, pieces: np.ndarray, window_size: int) -> list[bytes]:
        """Return the bytes of each piece."""
        starts, ends = (
            pieces["start"],
            pieces["start"] + pieces["windows"] + window_size - 1,
        )
        if self.offsets is not None:
            starts, ends = self.offsets[starts], self.offsets[ends]
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def split_into_pieces(
    tokens: TokenSequence, window_size: int, ngram_size: int
) -> np.ndarray:
    """Split ``tokens`` into pieces, returned in order as ``PIECE_DTYPE`` records."""
    anchors, starts_with_anchor = _min_ngram_hashes(
        tokens.symbols, window_size, ngram_size
    )
    is_piece_start = is_run_start(anchors)
    is_piece_start[tokens.bounds[tokens.bounds < len(anchors)]] = True
    starts = np.flatnonzero(is_piece_start)
    document_end = tokens.bounds[find_row_indices(starts, tokens.bounds) + 1]
    pieces = np.zeros(len(starts), PIECE_DTYPE)
    pieces["start"] = starts
    pieces["windows"] = np.minimum(
        np.diff(starts, append=len(anchors)), document_end - window_size + 1 - starts
    )
    pieces["anchor"] = mix64(anchors[starts])
    pieces["periodic"][
        find_row_indices(
            np.flatnonzero(starts_with_anchor[:-1] & ~is_piece_start[1:]), starts
        )
    ] = True
    return subdivide_pieces(pieces[pieces["windows"] > 0], MAX_WINDOWS)


def subdivide_pieces(pieces: np.ndarray, max_windows: int) -> np.ndarray:
    """Split pieces so that each contains at most ``max_windows`` windows."""
    part_counts = -(-pieces["windows"] // max_windows)
    offsets = concat_ranges(0, part_counts) * max_windows
    parts = np.repeat(pieces, part_counts)
    parts["start"] += offsets
    parts["windows"] = np.minimum(parts["windows"] - offsets, max_windows)
    return parts


def deduplicate_pieces(
    tokens: TokenSequence, pieces: np.ndarray, window_size: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the first occurrence of each distinct piece, their bytes, and a ``DUPLICATE_DTYPE`` record per duplicate."""
    contents, content_indices = distinct(
        pa.array(tokens.content(pieces, window_size), pa.binary())
    )
    is_first = is_run_start(np.maximum.accumulate(content_indices))
    originals = pieces[is_first]
    duplicates = pieces[~is_first]
    duplicate_records = np.empty(len(duplicates), DUPLICATE_DTYPE)
    duplicate_records["start"], duplicate_records["windows"] = (
        duplicates["start"],
        duplicates["windows"],
    )
    duplicate_records["original"] = originals["start"][content_indices[~is_first]]
    return originals, contents, duplicate_records


def _min_ngram_hashes(
    symbols: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum n-gram hash, and whether its first n-gram has that hash."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        return left * np.uint64(pow(GOLDEN_RATIO_64, width, 1 << 64)) + right

    min_hashes = np.empty(max(len(symbols) - window_size + 1, 0), np.uint64)
    starts_with_min = np.empty(len(min_hashes), bool)
    for start in range(0, len(min_hashes), _CHUNK_SIZE):
        chunk = symbols[start : start + _CHUNK_SIZE + window_size - 1].astype(
            np.uint64
        ) * np.uint64(GOLDEN_RATIO_64)
        ngram_hashes = _sliding_reduce(chunk, ngram_size, combine_hashes)
        minima = _sliding_reduce(
            ngram_hashes,
            window_size - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        (
            min_hashes[start : start + _CHUNK_SIZE],
            starts_with_min[start : start + _CHUNK_SIZE],
        ) = (minima, minima == ngram_hashes[: len(minima)])
    return min_hashes, starts_with_min


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the width covered in each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values
