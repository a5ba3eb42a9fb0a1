"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus is its own reference. Spark partitions it into reference blocks by content (see ``repeats``), so
each piece of a document is parsed against the only block that can contain a long factor of it; the other
blocks cannot match. Each block is indexed by a suffix array over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomnights.llm.arrays import (
    SPANS_TYPE,
    distinct,
    uint64_prefixes,
    concat_ranges,
    mix64,
    build_span_lists,
    sum_span_lengths,
)
from roomnights.llm.pieces import TokenSequence
from roomnights.llm.repeats import Candidates, RepeatRule, TaskSizes, remove_repeats
from roomnights.llm.suffixes import sort_rotations
from roomnights.llm.words import PRESERVE_CASE, split_words, remove_word_spans


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 35,
    sizes: TaskSizes = TaskSizes(index_bytes=1 << 20),
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Words
    are split on ASCII whitespace and compared exactly. Each output row has ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` as word offsets, and the remaining ``text`` with its
    original spacing.

    Null text is treated as empty. Every row is a separate document regardless of id, so duplicate rows match
    each other and all lose their text. Other columns are ignored, and empty input returns an empty result.
    Texts are never truncated; memory use is proportional to the longest text.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    rule = RepeatRule(
        window=min_words,
        gram=min(8, (min_words + 1) // 2),
        spare_first=False,
        read_units=_tokenize_words,
        judge=lambda candidates: _find_duplicate_windows(candidates, min_words),
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text binary"
    return remove_repeats(
        documents, rule, _remove_word_spans, schema, sizes
    ).withColumn("text", col("text").cast("string"))


class ReferenceBlock:
    """A suffix array over the concatenated word ids of pieces, each terminated by a unique sentinel."""

    def __init__(self, content: pa.Array, twinned: np.ndarray):
        words = split_words(content, PRESERVE_CASE)
        piece_ids = np.arange(len(content), dtype=np.int32)
        sequence = np.insert(
            distinct(words.cells())[1], words.bounds[1:], -1 - piece_ids
        )
        self.starts = words.bounds[:-1] + piece_ids
        self.ends = words.bounds[1:] + piece_ids
        self._twinned = twinned
        self._suffixes = sort_rotations(sequence, depth=1)
        self._rank = np.empty_like(self._suffixes)
        self._rank[self._suffixes] = np.arange(len(sequence))
        max_length = np.diff(words.bounds).max()
        self._onward = sliding_window_view(
            np.pad(sequence, (0, max_length)), max_length + 1
        )

    def longest_match(self, pieces: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest sequence starting at each position that also occurs elsewhere.

        The longest match is a neighbour in the suffix array, unless the piece has an exact duplicate
        (``twinned``), in which case the match extends to the end of the piece.
        """
        query_words = self._onward[positions]
        prev_lcp, next_lcp = (
            (
                query_words
                != self._onward[
                    self._suffixes.take(self._rank[positions] + step, mode="wrap")
                ]
            ).argmax(axis=1)
            for step in (-1, 1)
        )
        return np.where(
            self._twinned[pieces],
            self.ends[pieces] - positions,
            np.maximum(prev_lcp, next_lcp),
        )

    def factor(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece, start and length of each greedy factor; length 0 marks a word with no match.

        All pieces are parsed in lockstep, each until fewer than ``min_words`` of its words remain.
        """
        pieces = np.arange(len(self.starts))
        positions = self.starts
        factors = []
        while len(pieces):
            lengths = self.longest_match(pieces, positions)
            factors.append((pieces, positions, lengths))
            positions = positions + np.maximum(lengths, 1)
            is_active = positions + min_words <= self.ends[pieces]
            pieces = pieces[is_active]
            positions = positions[is_active]
        return tuple(map(np.concatenate, zip(*factors)))


def _find_duplicate_windows(candidates: Candidates, min_words: int) -> np.ndarray:
    """Flag each window that is contained in a factor, or crosses a factor boundary and still has a match."""
    block = ReferenceBlock(
        candidates.content, twinned=np.bincount(candidates.piece, candidates.places) > 1
    )
    pieces, starts, lengths = block.factor(min_words)
    is_duplicate = np.zeros(block.ends[-1], bool)
    n_contained = np.maximum(lengths - min_words + 1, 0)
    is_duplicate[concat_ranges(starts, n_contained)] = True

    # A greedy factor can overlap the start of a later match, so look up the windows that cross its end.
    first_crossing = starts + np.maximum(n_contained, 1)
    n_crossing = np.maximum(
        np.minimum(starts + lengths, block.ends[pieces] - min_words + 1)
        - first_crossing,
        0,
    )
    crossing_starts = concat_ranges(first_crossing, n_crossing)
    is_duplicate[crossing_starts] = (
        block.longest_match(np.repeat(pieces, n_crossing), crossing_starts) >= min_words
    )
    return is_duplicate[
        concat_ranges(block.starts[candidates.piece], candidates.windows)
    ]


def _tokenize_words(texts: pa.ChunkedArray) -> TokenSequence:
    """Tokenize texts into words.

    A word's symbol hashes its length and up to eight bytes from each end. It is only used to partition pieces.
    """
    words = split_words(texts, PRESERVE_CASE)
    lengths = np.diff(words.offsets)
    n_bytes = np.minimum(lengths, 8)
    shift = (64 - 8 * n_bytes).astype(np.uint64)
    prefixes = uint64_prefixes(words.data)
    heads = prefixes[words.offsets[:-1]] >> shift
    tails = prefixes[words.offsets[1:] - n_bytes] >> shift
    symbols = mix64(mix64(heads + lengths.astype(np.uint64)) ^ tails)
    return TokenSequence(symbols, words.bounds, words.data, words.offsets)


def _remove_word_spans(
    block: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    words = split_words(block["text"], PRESERVE_CASE)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": sum_span_lengths(starts, ends, words.bounds),
            "spans": build_span_lists(starts, ends, words.bounds),
            "text": remove_word_spans(block["text"], words, starts, ends),
        }
    )
