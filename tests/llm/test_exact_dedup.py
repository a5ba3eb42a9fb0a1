"""Test exact byte- and word-level deduplication against brute force, and test the underlying indexes."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomnights.llm.arrays import unpack_binary
from roomnights.llm.bwt_dedup import merge, remove_seen_bytes, transform
from roomnights.llm.pieces import TokenSequence, split_into_pieces
from roomnights.llm.repeats import RepeatRule, TaskSizes, remove_repeats
from roomnights.llm.rlz_dedup import ReferenceBlock, remove_repeated_words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    runs,
    split_words,
)
from tests.support import get_executed_plan

TASK_SIZES = [
    TaskSizes(),
    TaskSizes(block_bytes=20_000, blocks_per_bucket=1, index_bytes=600, crowd=3),
]


def make_overlapping_rows() -> list[tuple]:
    """Build rows from overlapping excerpts of a few passages, including exact duplicates and periodic texts."""
    rng = random.Random(4)
    passages = [generate_text(rng, 120, lang).split() for lang in ("en", "de", "el")]

    def sample_excerpt() -> str:
        start = rng.randrange(100)
        return rng.choice([" ", " ", " ", "\n\t"]).join(
            rng.choice(passages)[start : start + rng.randint(3, 60)]
        )

    texts = [
        " ".join(
            rng.choice([sample_excerpt(), generate_text(rng, 9)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(150)
    ]
    repeated_text = generate_text(rng, 40)
    texts += [
        *texts[:20],
        *[texts[0]] * 30,
        "la " * 400,
        "lo " * 36,
        "ha " * 35,
        "hi ho " * 19,
        f"{repeated_text} and {repeated_text}",
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *(row[:2] for row in make_edge_case_rows()),
    ]


def brute_force_byte_dedup(rows: list[tuple], window: int) -> Counter:
    first_seen = {}
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    for _, rank, data in texts:
        for pos in range(len(data) - window + 1):
            first_seen[data[pos : pos + window]] = min(
                rank, first_seen.get(data[pos : pos + window], math.inf)
            )
    expected = Counter()
    for doc_id, rank, data in texts:
        duplicate_starts = [
            pos
            for pos in range(len(data) - window + 1)
            if first_seen[data[pos : pos + window]] < rank
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        expected[
            doc_id,
            len(data),
            len(removed_positions),
            runs(removed_positions),
            remaining_bytes,
        ] += 1
    return expected


def brute_force_word_dedup(rows: list[tuple], window: int) -> Counter:
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        words[pos : pos + window]
        for _, words in texts
        for pos in range(len(words) - window + 1)
    )
    expected = Counter()
    for doc_id, words in texts:
        duplicate_starts = [
            pos
            for pos in range(len(words) - window + 1)
            if ngram_counts[words[pos : pos + window]] > 1
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            runs(removed_positions),
            remaining_words,
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("min_bytes", "sizes"),
    [
        (50, TASK_SIZES[0]),
        (50, TASK_SIZES[1]),
        (23, TASK_SIZES[1]),
        (120, TASK_SIZES[0]),
    ],
)
def test_byte_dedup_matches_brute_force(spark, min_bytes, sizes):
    rows = make_overlapping_rows()
    result = remove_seen_bytes(documents(spark, rows), min_bytes, sizes).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result
    )
    assert actual == brute_force_byte_dedup(rows, min_bytes)
    assert all(
        row.text.replace("�", "") == row.kept.decode(errors="ignore") for row in result
    )


@pytest.mark.parametrize(
    ("min_words", "sizes"),
    [(35, TASK_SIZES[0]), (35, TASK_SIZES[1]), (4, TASK_SIZES[1]), (1, TASK_SIZES[0])],
)
def test_word_dedup_matches_brute_force(spark, min_words, sizes):
    rows = make_overlapping_rows()
    result = remove_repeated_words(documents(spark, rows), min_words, sizes).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            tuple(split_words(r.text)),
        )
        for r in result
    )
    assert actual == brute_force_word_dedup(rows, min_words)


def make_skewed_rows() -> list[tuple]:
    """Duplicate two rows (one with a null ID) far beyond the block size, and add texts that overlap with them."""
    rng = random.Random(5)
    en_text = generate_text(rng, 100)
    el_text = generate_text(rng, 100, "el")
    other_rows = [
        (1, en_text[:400]),
        (7, generate_text(rng, 50)),
        (9, f"{en_text[200:]} {el_text[:300]}"),
        (None, en_text),
        *[(3, "few")] * 4,
    ]
    return [*[(7, en_text)] * 300, *[(None, el_text)] * 200, *other_rows]


def test_dedup_matches_brute_force_on_skewed_input(spark):
    rows = make_skewed_rows()
    result = remove_seen_bytes(documents(spark, rows), 50, TASK_SIZES[1]).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result
    )
    assert actual == brute_force_byte_dedup(rows, 50)
    result = remove_repeated_words(documents(spark, rows), 35, TASK_SIZES[1]).collect()
    actual = Counter(
        (*r[:3], tuple(map(tuple, r.spans)), tuple(split_words(r.text))) for r in result
    )
    assert actual == brute_force_word_dedup(rows, 35)


def test_block_size_is_bounded_on_skewed_input(spark):
    def tokenize_bytes(texts):
        data, offsets = unpack_binary(texts)
        return TokenSequence(data, offsets, data)

    def count_block_rows(block, starts, ends):
        return pa.table(
            {"doc_id": block["doc_id"], "block_rows": np.full(len(block), len(block))}
        )

    rule = RepeatRule(
        50,
        25,
        False,
        tokenize_bytes,
        lambda candidates: np.zeros(candidates.windows.sum(), bool),
    )
    rows = make_skewed_rows()
    result = remove_repeats(
        documents(spark, rows),
        rule,
        count_block_rows,
        "doc_id long, block_rows long",
        TASK_SIZES[1],
    ).collect()
    assert len(result) == len(rows) and max(row.block_rows for row in result) <= 12


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "title\n\na b c\tend  here"), (2, "a  b\nc")]
    result_df = remove_repeated_words(documents(spark, rows), 3)
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "title\n\nend  here",
        2: "",
    }


@pytest.mark.parametrize("remove", [remove_seen_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark)).count() == 0
    assert [
        row.n_removed for row in remove(documents(spark, [(1, None)])).collect()
    ] == [0]


def test_corpus_is_shuffled_once(spark, data_dir):
    plan = get_executed_plan(
        remove_seen_bytes(
            spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))
        )
    )
    final_plan = plan.split("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan"),
        final_plan.count("ReusedExchange"),
        final_plan.count("- Exchange"),
    ) == (1, 2, 5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_bwt_merge_sorts_rotations_across_shards(shards, symbol_bytes):
    passes = 4
    transforms = [
        transform(np.frombuffer(shard.encode(), np.uint8), symbol_bytes)
        for shard in shards
    ]
    interleave, lcp = merge(transforms, passes)
    depth = passes * symbol_bytes
    rotations = [
        (shard * 50)[pos : pos + depth]
        for shard, bwt in zip(shards, transforms)
        for pos in bwt.suffixes
    ]
    merged = [rotations[i] for i in interleave]
    assert merged == sorted(rotations)
    expected_lcp = [
        len(os.path.commonprefix(pair)) // symbol_bytes
        for pair in zip(merged, merged[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=4), st.integers(1, 12))
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(joined.encode(), np.uint8)
    pieces = split_into_pieces(
        TokenSequence(data, offsets, data), window, (window + 1) // 2
    )
    window_anchors = [
        (pos, anchor)
        for start, n_windows, anchor, _ in pieces.tolist()
        for pos in range(start, start + n_windows)
    ]
    assert [pos for pos, _ in window_anchors] == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window + 1)
    ]
    content_anchors = {
        (joined[pos : pos + window], anchor) for pos, anchor in window_anchors
    }
    assert len(content_anchors) == len(dict(content_anchors))


def test_rlz_factorisation_is_greedy():
    block = ReferenceBlock(
        pa.array([b"a b c d e x", b"a b c", b"b c d e"]), np.zeros(3, bool)
    )
    factors = [
        (start, length)
        for piece, start, length in zip(*block.factor(min_words=1))
        if piece == 0
    ]
    assert factors == [(0, 3), (3, 2), (5, 0)]
