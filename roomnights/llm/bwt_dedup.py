"""Suffix-array deduplication by merging Burrows-Wheeler transforms (Holt and McMillan, 2014).

Spark co-locates the pieces that may share a substring (see ``repeats``). They are split into shards, and
each shard's suffixes are sorted independently. The shards' transforms are then merged by refining their
interleave, which also yields the longest common prefix (LCP) of adjacent suffixes (Egidi and Manzini, 2017);
suffixes from different shards are never compared. Intervals with a long LCP are the duplicate substrings.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from roomnights.llm.arrays import (
    SPANS_TYPE,
    sizes_to_offsets,
    remove_spans,
    uint64_prefixes,
    is_run_start,
    concat_ranges,
    build_span_lists,
    sum_span_lengths,
    unpack_binary,
)
from roomnights.llm.pieces import TokenSequence
from roomnights.llm.repeats import (
    NULL_DOC_ID,
    Candidates,
    RepeatRule,
    TaskSizes,
    remove_repeats,
)
from roomnights.llm.suffixes import sort_rotations

SHARDS_PER_MERGE = 4


class ShardBWT(NamedTuple):
    """The Burrows-Wheeler transform of a shard, with multi-byte symbols and one row per suffix in sorted order."""

    preceding: np.ndarray  # the symbol before each row's suffix
    suffixes: np.ndarray  # the start offset of each row's suffix


def remove_seen_bytes(
    documents: DataFrame, min_bytes: int = 50, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Substrings are matched as UTF-8 bytes against the original input and never cross document boundaries. Each
    output row has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets, the
    remaining bytes as ``kept``, and their decoded ``text``, in which a partially removed character becomes U+FFFD.

    Null text is treated as empty. Rows sharing a ``doc_id``, including duplicate rows, are not deduplicated
    against each other; a null id sorts last. Other columns are ignored, and empty input gives an empty result.
    Texts of any length are searched in full, with memory proportional to the longest.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    rule = RepeatRule(
        window=min_bytes,
        gram=(min_bytes + 1) // 2,
        spare_first=True,
        read_units=_to_byte_sequence,
        judge=lambda candidates: _has_earlier_occurrence(candidates, min_bytes),
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    result = remove_repeats(documents, rule, _remove_byte_spans, schema, sizes)
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def transform(shard: np.ndarray, symbol_bytes: int) -> ShardBWT:
    """Compute the Burrows-Wheeler transform of ``shard``, treated as a cyclic string."""
    prefixes = uint64_prefixes(np.resize(shard, len(shard) + 7))[: len(shard)].astype(
        np.uint64
    )
    suffixes = sort_rotations(prefixes, depth=8)
    return ShardBWT(
        np.roll(prefixes, symbol_bytes)[suffixes] >> (64 - 8 * symbol_bytes), suffixes
    )


def merge(
    transforms: Sequence[ShardBWT], n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of ``transforms`` so that they are sorted by their first ``n_passes`` symbols.

    Returns the interleave as global row indices, and each row's LCP with the previous row, capped at
    ``n_passes`` symbols. Each pass stably sorts the rows by their preceding symbol and applies each shard's
    last-to-first (LF) mapping. Rows stay in the same interval only if they already shared one and have the
    same preceding symbol. A symbol and a row index must fit in 64 bits together.
    """
    shard_offsets = sizes_to_offsets([len(shard.suffixes) for shard in transforms])
    n_rows = int(shard_offsets[-1])
    row_indices = np.arange(n_rows, dtype=np.uint64)
    index_mask = np.uint64((1 << n_rows.bit_length()) - 1)
    symbols = (
        np.concatenate([shard.preceding for shard in transforms]) << n_rows.bit_length()
    )
    last_to_first = np.empty(n_rows, np.int64)
    for start, end in zip(shard_offsets, shard_offsets[1:]):
        last_to_first[
            np.sort(symbols[start:end] | row_indices[start:end]) & index_mask
        ] = np.arange(start, end)

    interleave = np.arange(n_rows)
    interval_ids = np.zeros(n_rows, np.uint64)
    lcp = np.zeros(n_rows, np.int32)
    for _ in range(n_passes):
        sorted_keys = np.sort(symbols[interleave] | row_indices)
        source_indices = (sorted_keys & index_mask).view(np.int64)
        interleave = last_to_first[interleave[source_indices]]
        is_interval_start = is_run_start(
            sorted_keys & ~index_mask | interval_ids[source_indices]
        )
        if is_interval_start.all():
            break
        lcp += ~is_interval_start
        interval_ids = np.cumsum(is_interval_start, dtype=np.uint64)
    return interleave, lcp


def _has_earlier_occurrence(candidates: Candidates, min_bytes: int) -> np.ndarray:
    """Return whether each window's LCP interval in the merged transform contains a window with a smaller doc id."""
    data, offsets = unpack_binary(candidates.content)
    max_symbol_bytes = (64 - len(data).bit_length()) // 8
    symbol_bytes = max(
        width for width in range(1, max_symbol_bytes + 1) if min_bytes % width == 0
    )
    n_passes = min_bytes // symbol_bytes
    shard_offsets = np.unique(
        offsets[
            np.arange(SHARDS_PER_MERGE + 1)
            * len(candidates.content)
            // SHARDS_PER_MERGE
        ]
    )
    transforms = [
        transform(data[start:end], symbol_bytes)
        for start, end in zip(shard_offsets, shard_offsets[1:])
    ]
    interleave, lcp = merge(transforms, n_passes)
    suffixes = np.concatenate(
        [shard.suffixes + start for shard, start in zip(transforms, shard_offsets)]
    )[interleave]

    # A suffix too close to the end of its piece crosses into another piece, so it is assigned no doc id.
    window_starts = concat_ranges(offsets[candidates.piece], candidates.windows)
    doc_ids = np.repeat(candidates.owners, candidates.windows)
    min_doc_ids = np.full(len(data), NULL_DOC_ID)
    np.minimum.at(min_doc_ids, window_starts, doc_ids)
    interval_starts = np.flatnonzero(lcp < n_passes)
    min_doc_ids[suffixes] = np.repeat(
        np.minimum.reduceat(min_doc_ids[suffixes], interval_starts),
        np.diff(interval_starts, append=len(data)),
    )
    return min_doc_ids[window_starts] < doc_ids


def _to_byte_sequence(texts: pa.ChunkedArray) -> TokenSequence:
    data, offsets = unpack_binary(texts)
    return TokenSequence(data, offsets, data)


def _remove_byte_spans(
    block: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    data, offsets = unpack_binary(block["text"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": sum_span_lengths(starts, ends, offsets),
            "spans": build_span_lists(starts, ends, offsets),
            "kept": remove_spans(data, offsets, starts, ends),
        }
    )
