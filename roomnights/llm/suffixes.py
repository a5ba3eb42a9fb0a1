"""Suffix sorting for small per-task indexes."""

from __future__ import annotations

import numpy as np

from roomnights.llm.arrays import is_run_start


def sort_rotations(prefixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort a cyclic sequence's rotations lexicographically by prefix doubling and return their start positions.

    ``prefixes`` holds a numeric sort key for the ``depth`` symbols starting at each position. Each pass
    sorts only the rotations that are still tied. The order of identical rotations is unspecified.
    """
    size = len(prefixes)
    order = np.argsort(prefixes)
    keys = prefixes[order]
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while True:
        is_start = is_run_start(keys)
        rank[order[tied]] = np.maximum.accumulate(tied * is_start)
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        if len(tied) == 0 or depth >= size:
            return order
        starts = order[tied]
        keys = rank[starts] * size + rank[(starts + depth) % size]
        key_order = np.argsort(keys)
        order[tied], keys = starts[key_order], keys[key_order]
        depth *= 2
