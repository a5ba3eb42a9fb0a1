"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomnights.llm.decontamination import decontaminate, find_contamination
from roomnights.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    runs,
)
from tests.support import to_row_multiset, get_executed_plan, make_dataframe

ITEM_COLUMNS = {"item_id": "bigint", "text": "string"}


def tokenize_normalised(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def find_matching_spans(
    tokens: tuple, item: tuple, window: int
) -> list[tuple[int, int]]:
    size = min(window, len(item))
    ngrams = {item[pos : pos + size] for pos in range(len(item) - size + 1) if size}
    return [
        (pos, pos + size)
        for pos in range(len(tokens) - size + 1)
        if tokens[pos : pos + size] in ngrams
    ]


TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=12).map(tuple)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(TOKENS_STRATEGY, max_size=5),
    st.lists(st.integers(0, 3), max_size=40).map(tuple),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_ngrams_and_their_items(items, tokens, window):
    automaton = SuffixAutomaton(items, window)
    actual = {
        (item_index, end - key[1], end)
        for end, key in automaton.find(tokens)
        for item_index in automaton.items_of[key]
    }
    assert actual == {
        (item_index, *span)
        for item_index, item in enumerate(items)
        for span in find_matching_spans(tokens, item, window)
    }


@pytest.mark.parametrize("max_part_bytes", [1 << 20, 1200])
def test_find_contamination_matches_brute_force(spark, max_part_bytes):
    rng = random.Random(8)
    items = [
        (
            item_id,
            generate_text(
                rng, rng.choice([3, 9, 10, 11, 40]), rng.choice(["en", "de"])
            ),
        )
        for item_id in range(1, 21)
    ]
    items += [
        (21, None),
        (22, "?!"),
        (None, "ONE"),
        (3, "12345"),
        (23, items[4][1]),
        items[0],
    ]

    def sample_excerpt() -> str:
        words = rng.choice(items[:20])[1].split()
        return (
            rng.choice([" ", ", ", "_\n"])
            .join(words[rng.choice([0, 0, 1, 5]) :][: rng.randint(8, 30)])
            .title()
        )

    rows = [
        (
            doc_id,
            f"{sample_excerpt()} {generate_text(rng, rng.randint(0, 9))} {sample_excerpt()}",
        )
        for doc_id in range(80)
    ]
    rows += [rows[0], (None, rows[1][1]), *(row[:2] for row in make_edge_case_rows())]
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_normalised(text)
        matches = [
            (item_id, span)
            for item_id, item in items
            for span in find_matching_spans(words, tokenize_normalised(item), 10)
        ]
        matched_positions = {pos for _, span in matches for pos in range(*span)}
        item_ids = tuple(sorted({str(item_id or "") for item_id, _ in matches}))
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in matched_positions
        )
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            runs(matched_positions),
            item_ids,
            remaining_words,
        ] += 1

    result_df = find_contamination(
        documents(spark, rows),
        make_dataframe(spark, ITEM_COLUMNS, items),
        max_part_bytes=max_part_bytes,
    )
    assert expected == Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            tuple(map(tuple, r.spans)),
            tuple(r.item_ids),
            tokenize_normalised(r.text),
        )
        for r in result_df.collect()
    )


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark_df = make_dataframe(
        spark, ITEM_COLUMNS, [(1, "What is six times seven?")]
    )
    contaminated_rows = [
        (1, "A quiz: what IS six times seven? Nobody in class knew."),
        (2, "So what is six times seven"),
    ]
    corpus_df = documents(spark, [*contaminated_rows, *make_edge_case_rows()])
    clean_df = documents(spark, make_edge_case_rows())
    result_df = decontaminate(corpus_df, benchmark_df)
    assert result_df.dtypes == corpus_df.dtypes and "Exchange" not in get_executed_plan(
        result_df
    )
    assert to_row_multiset(result_df, "*") == to_row_multiset(
        clean_df.union(documents(spark, [(1, "A quiz: Nobody in class knew.")])), "*"
    )
    assert to_row_multiset(
        decontaminate(corpus_df, benchmark_df, max_coverage=0), "*"
    ) == to_row_multiset(clean_df, "*")


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            documents(spark), make_dataframe(spark, ITEM_COLUMNS, [(1, "a b")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_dataframe(spark, ITEM_COLUMNS)
    )
    assert to_row_multiset(result_df, "n_words", "n_hit") == {(2, 0): 1}
