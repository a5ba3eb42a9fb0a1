"""A bigram count table that scales with the corpus, and exchange clustering of the full vocabulary.

Vocabulary entries are integer ids, assigned round-robin to blocks. A block's row stores the left and right
neighbours of its entries, so a sweep reads the table without a shuffle. Only the class bigram counts and one
class id per entry are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomnights.llm.arrays import is_run_start
from roomnights.llm.exchange import best_classes, log_likelihood
from roomnights.llm.packed import checkpoint_blobs, deflate, iter_rows, inflate

BLOCK_SCHEMA = "block bigint, steps binary, counts binary"
TOKENS_PER_BLOCK = 1 << 20
# Number of entries assigned to classes at a time, which keeps the intermediate arrays in the CPU cache.
ENTRIES_PER_BATCH = 256
# Entries with at least this fraction of the tokens shift a class's statistics, so they are reassigned sequentially.
HEAVY_HITTER_FRACTION = 2**-14


class BigramKeyLayout(NamedTuple):
    """Bit layout of a bigram key, from high to low: the entry's index in its block, the direction, the neighbour."""

    n_entries: int
    n_blocks: int

    @property
    def bits(self) -> int:
        return self.n_entries.bit_length()

    def count(self, entries: np.ndarray) -> pa.RecordBatch:
        """Count the bigrams in ``entries`` as ``BLOCK_SCHEMA`` rows. Each text must be terminated by entry 0."""
        local_indices, blocks = np.divmod(entries, self.n_blocks)
        block_stride = (self.n_entries // self.n_blocks + 1) << (self.bits + 1)
        base_keys = blocks * block_stride + (local_indices << (self.bits + 1))
        keys_by_direction = base_keys | np.roll(
            entries, -1
        ), base_keys | 1 << self.bits | np.roll(entries, 1)
        keys, counts = np.unique(np.concatenate(keys_by_direction), return_counts=True)
        offsets = np.searchsorted(keys, np.arange(self.n_blocks + 1) * block_stride)
        block_slices = (
            (block, slice(*offsets[block : block + 2]))
            for block in np.flatnonzero(np.diff(offsets))
        )
        return pa.RecordBatch.from_pylist(
            [
                _row(block, keys[idx] - block * block_stride, counts[idx])
                for block, idx in block_slices
            ]
        )

    def read(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decode a block into per-bigram arrays: local entry index, left-neighbour flag, neighbour and count."""
        keys = np.cumsum(inflate(row["steps"]))
        return (
            keys >> (self.bits + 1),
            keys >> self.bits & 1,
            keys & (1 << self.bits) - 1,
            inflate(row["counts"]),
        )


def aggregate_blocks(partial_counts: DataFrame, layout: BigramKeyLayout) -> DataFrame:
    """Aggregate partial counts into one checkpointed row per block.

    Counts are summed incrementally, so a task holds each distinct bigram once.
    """

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(iter_rows(batches), itemgetter("block")):
            partials, n_buffered = [], 0
            for row in rows:
                partials.append(
                    (np.cumsum(inflate(row["steps"])), inflate(row["counts"]))
                )
                n_buffered += len(partials[-1][0])
                if n_buffered > max(2 * TOKENS_PER_BLOCK, len(partials[0][0])):
                    partials, n_buffered = [_sum_by_key(partials)], 0
            yield pa.RecordBatch.from_pylist([_row(block, *_sum_by_key(partials))])

    partitioned_df = partial_counts.repartition(
        layout.n_blocks, "block"
    ).sortWithinPartitions("block")
    return checkpoint_blobs(partitioned_df.mapInArrow(merge_counts, BLOCK_SCHEMA))


def count_pairs(
    blocks: DataFrame, layout: BigramKeyLayout, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Return the ``n_labels`` by ``n_labels`` matrix of label bigram counts, given each entry's label."""
    broadcast_labels = blocks.sparkSession.sparkContext.broadcast(labels)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_labels * n_labels, np.int64)
        for row in iter_rows(batches):
            local_indices, is_left, neighbours, counts = layout.read(row)
            block_labels = broadcast_labels.value[row["block"] :: layout.n_blocks]
            np.add.at(
                totals,
                broadcast_labels.value[neighbours].astype(np.int64) * n_labels
                + block_labels[local_indices],
                counts * is_left,
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices.astype(np.int32), "n": totals[nonzero_indices]}
        )

    sparse_counts = (
        blocks.mapInArrow(count_partition, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_labels.unpersist()
    pair_counts = np.zeros(n_labels * n_labels, np.int64)
    pair_counts[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return pair_counts.reshape(n_labels, n_labels)


def run_distributed_exchange(
    blocks: DataFrame,
    layout: BigramKeyLayout,
    classes: np.ndarray,
    n_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``classes`` by exchange clustering and return the assignments and class bigram counts.

    Each sweep finds the best class for every entry with all others held fixed, then re-evaluates heavy hitters
    sequentially. Simultaneous moves can still conflict, so every second move is deferred to the next sweep until
    the remaining ones increase the likelihood. The likelihood therefore never decreases, and the result does not
    depend on the number of blocks. Iteration stops early when no entry moves.
    """
    classes = classes.astype(np.min_scalar_type(n_classes))
    pair_counts = count_pairs(blocks, layout, classes, n_classes + 1)
    for _ in range(max_sweeps):
        proposed_classes = _choose_classes(blocks, layout, classes, pair_counts)
        entries_to_move = np.flatnonzero(proposed_classes != classes)
        while len(entries_to_move):
            trial_classes = classes.copy()
            trial_classes[entries_to_move] = proposed_classes[entries_to_move]
            trial_pair_counts = count_pairs(
                blocks, layout, trial_classes, n_classes + 1
            )
            if log_likelihood(trial_pair_counts) > log_likelihood(pair_counts):
                classes = trial_classes
                pair_counts = trial_pair_counts
                break
            entries_to_move = entries_to_move[1::2]
        if not len(entries_to_move):
            break
    return classes, pair_counts


def _choose_classes(
    blocks: DataFrame,
    layout: BigramKeyLayout,
    classes: np.ndarray,
    pair_counts: np.ndarray,
) -> np.ndarray:
    broadcast_classes = blocks.sparkSession.sparkContext.broadcast(classes)
    n_labels = len(pair_counts)
    heavy_threshold = HEAVY_HITTER_FRACTION * pair_counts.sum()

    def propose_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            local_indices, is_left, neighbours, counts = layout.read(row)
            block_classes = broadcast_classes.value[
                row["block"] :: layout.n_blocks
            ].copy()
            # Both ends of a self-loop change class together, so those bigrams get a separate column.
            columns = broadcast_classes.value[neighbours].astype(np.int32)
            columns[neighbours == local_indices * layout.n_blocks + row["block"]] = (
                n_labels
            )
            heavy_entries, heavy_context_counts = [], []
            for start, end in pairwise(
                [*range(0, len(block_classes), ENTRIES_PER_BATCH), len(block_classes)]
            ):
                batch_slice = slice(*np.searchsorted(local_indices, [start, end]))
                flat_indices = (
                    (local_indices[batch_slice] - start) * 2 + is_left[batch_slice]
                ) * (n_labels + 1) + columns[batch_slice]
                context_counts = np.bincount(
                    flat_indices,
                    counts[batch_slice],
                    (end - start) * 2 * (n_labels + 1),
                ).reshape(-1, 2, n_labels + 1)
                new_classes = _best(
                    pair_counts, block_classes[start:end], context_counts
                )
                heavy_indices = np.flatnonzero(
                    (new_classes != block_classes[start:end])
                    & (context_counts[:, 0].sum(axis=1) >= heavy_threshold)
                )
                heavy_entries.append(
                    (start + heavy_indices) * layout.n_blocks + row["block"]
                )
                heavy_context_counts.append(
                    context_counts[heavy_indices].astype(np.int64).ravel()
                )
                block_classes[start:end] = new_classes
            outputs = {
                "classes": block_classes,
                "heavy": np.concatenate(heavy_entries),
                "near": np.concatenate(heavy_context_counts),
            }
            yield pa.record_batch(
                {"block": [row["block"]]}
                | {name: [deflate(values)] for name, values in outputs.items()}
            )

    proposed_classes = classes.copy()
    heavy_hitters = []
    for row in blocks.mapInArrow(
        propose_classes, "block bigint, classes binary, heavy binary, near binary"
    ).collect():
        proposed_classes[row.block :: layout.n_blocks] = inflate(row.classes)
        heavy_hitters += zip(
            inflate(row.heavy), inflate(row.near).reshape(-1, 2, n_labels + 1)
        )
    broadcast_classes.unpersist()

    pair_counts = pair_counts.copy()
    for entry, context_counts in sorted(
        heavy_hitters, key=lambda item: (-item[1].sum(), item[0])
    ):
        (proposed_classes[entry],) = _best(
            pair_counts, classes[[entry]], context_counts[None]
        )
        for class_id, sign in ((classes[entry], -1), (proposed_classes[entry], +1)):
            pair_counts[class_id, :] += sign * context_counts[0, :-1]
            pair_counts[:, class_id] += sign * context_counts[1, :-1]
            pair_counts[class_id, class_id] += sign * context_counts[0, -1]
    return proposed_classes


def _best(
    pair_counts: np.ndarray, current_classes: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    return best_classes(
        pair_counts,
        current_classes,
        after=context_counts[:, 0, :-1],
        before=context_counts[:, 1, :-1],
        loops=context_counts[:, 0, -1],
    )


def _row(block: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "block": block,
        "steps": deflate(np.diff(keys, prepend=0)),
        "counts": deflate(counts),
    }


def _sum_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)
