"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roomnights.llm.arrays import (
    sizes_to_offsets,
    remove_spans,
    pack_binary,
    find_row_indices,
    unpack_binary,
)

SPACE = ord(" ")


def _build_byte_map(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    all_bytes = bytes(range(256))
    return re.sub(
        separator_pattern, b" ", all_bytes.lower() if lower_case else all_bytes
    )


# Tokenization byte maps. Non-ASCII bytes are never separators, so multi-byte characters are never split.
PRESERVE_CASE = _build_byte_map(rb"[\x09-\x0D]", lower_case=False)
LOWER_CASE = _build_byte_map(rb"[\x09-\x0D]", lower_case=True)
LETTERS = _build_byte_map(rb"[^a-z\x80-\xFF]", lower_case=True)
LETTERS_AND_DIGITS = _build_byte_map(rb"[^0-9a-z\x80-\xFF]", lower_case=True)


class Words(NamedTuple):
    """A batch of tokenized texts. Each word keeps one trailing space, so consecutive words form a contiguous slice."""

    data: np.ndarray
    offsets: np.ndarray  # word offsets into ``data``
    bounds: np.ndarray  # text offsets, in words
    origins: np.ndarray  # byte offset of each word in the concatenated source texts

    def cells(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack_binary(self.data, self.offsets)


def split_words(texts: pa.Array | pa.ChunkedArray, byte_map: bytes) -> Words:
    """Tokenize ``texts``, which must not contain nulls, using one of this module's byte maps."""
    raw, text_offsets = unpack_binary(texts)
    # Append a space to each text so that words do not merge across text boundaries.
    normalized = np.frombuffer(
        np.insert(raw, text_offsets[1:], SPACE).tobytes().translate(byte_map), np.uint8
    )
    word_mask = normalized != SPACE
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    word_mask[ends] = True
    spaces_added = np.arange(len(text_offsets))
    bounds = np.searchsorted(starts, text_offsets + spaces_added)
    source_offsets = starts - np.repeat(spaces_added[:-1], np.diff(bounds))
    return Words(
        normalized[word_mask],
        sizes_to_offsets(ends - starts + 1),
        bounds,
        source_offsets,
    )


def remove_word_spans(
    texts: pa.Array | pa.ChunkedArray,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove sorted, disjoint spans of ``words`` from ``texts``, each up to the next retained word or end of text."""
    raw, text_offsets = unpack_binary(texts)
    next_word_start = np.append(words.origins, len(raw))[ends]
    text_end = text_offsets[find_row_indices(starts, words.bounds) + 1]
    return remove_spans(
        raw, text_offsets, words.origins[starts], np.minimum(next_word_start, text_end)
    )
