"""Test the conditional random field against path enumeration, and language identification on held-out texts."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from roomnights.llm import crf
from roomnights.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import to_row_multiset, get_executed_plan


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]
    return fit_languages(documents(spark, [*rows, *make_edge_case_rows()]))


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 3, 0, 5, 1, 4])
    potentials = rng.random((offsets[-1], 3))
    transitions = rng.random((3, 3))
    expected_marginals = np.zeros_like(potentials)
    expected_transitions = np.zeros_like(transitions)
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start) if path]
        weights = [
            potentials[range(start, end), p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, weight in zip(paths, weights):
            expected_marginals[range(start, end), path] += weight / sum(weights)
            np.add.at(
                expected_transitions, (path[:-1], path[1:]), weight / sum(weights)
            )
    messages = crf.forward_backward(potentials, offsets, transitions)
    non_initial_positions = np.setdiff1d(np.arange(offsets[-1]), offsets)
    np.testing.assert_allclose(crf.marginals(messages), expected_marginals)
    np.testing.assert_allclose(
        crf.expected_transitions(messages, non_initial_positions, transitions),
        expected_transitions,
    )


def test_identifies_unseen_texts_regardless_of_input_label(spark, model):
    rng = random.Random(5)
    expected_langs = dict(enumerate([*SYLLABLES] * 20))
    rows = [
        (doc_id, generate_text(rng, rng.randint(4, 80), lang), "en")
        for doc_id, lang in expected_langs.items()
    ]
    result = identify_languages(documents(spark, rows), model).collect()
    assert {row.doc_id: row.lang_pred for row in result} == expected_langs
    assert all(0.8 < row.score <= 1 for row in result)


def test_detects_code_switching_and_labels_ambiguous_words_by_context(spark, model):
    rng = random.Random(6)
    text = f"{generate_text(rng, 9)} er thing schung er {generate_text(rng, 26, 'de')} pfung {generate_text(rng, 5, 'el')}"
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert list(map(tuple, row.spans)) == [
        (0, 11, "en"),
        (11, 40, "de"),
        (40, 45, "el"),
    ]
    assert (row.lang_pred, row.score) == ("de", pytest.approx(29 / 45, abs=0.02))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_lexicon_above_in_memory_limit_is_not_truncated(spark):
    rng = random.Random(8)
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    corpus_df = documents(
        spark, [*rows, (100, f"{'ung' * 30} " * 3, "de"), *make_edge_case_rows(300)]
    )
    in_memory_model = fit_languages(corpus_df)
    join_model = fit_languages(corpus_df, lexicon_words=5)
    expected, actual = (
        sorted(identify_languages(corpus_df, model).collect(), key=str)
        for model in (in_memory_model, join_model)
    )
    assert actual == expected
    assert b"ung" * 30 + b" " in {
        bytes(row.word) for row in join_model.lexicon.collect()
    }
    assert to_row_multiset(
        identify_languages(documents(spark, [(1, None)]), join_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert identify_languages(documents(spark), join_model).count() == 0


def test_large_lexicon_join_reuses_shuffle_without_writing_parquet(
    spark, model, written
):
    rng = random.Random(9)
    corpus_df = documents(
        spark,
        [
            (doc_id, generate_text(rng, 30, lang))
            for doc_id, lang in enumerate(SYLLABLES)
        ],
    )
    plan = get_executed_plan(
        identify_languages(corpus_df, replace(model, max_listed_words=5))
    )
    assert "ReusedExchange" in plan and not written


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(7)
    rows = [
        *make_edge_case_rows(),
        (1, "12 … € 😀"),
        (2, f"{generate_text(rng, 3000)} {generate_text(rng, 9000, 'de')}"),
    ]
    result = identify_languages(documents(spark, rows), model).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {
        1,
        9000,
        9001,
        9002,
    }
    assert {row.doc_id: row.lang_pred for row in result}.items() >= {
        2: "de",
        9004: "en",
    }.items()


def test_handles_empty_unlabelled_and_blank_input(spark, model):
    assert identify_languages(documents(spark), model).count() == 0
    assert to_row_multiset(
        identify_languages(documents(spark, [(1, None)]), model), "lang_pred", "score"
    ) == {("und", 0): 1}
    unlabelled_df = documents(spark, [(1, "some words")])
    labelled_df = documents(spark, [(1, "some words", "en")])
    assert to_row_multiset(
        identify_languages(unlabelled_df, fit_languages(unlabelled_df)),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert to_row_multiset(
        identify_languages(unlabelled_df, fit_languages(labelled_df)),
        "lang_pred",
        "score",
    ) == {("en", 1): 1}
    nearly_blank_df = documents(spark, [(1, "a" + " " * 100_000, "en")])
    assert to_row_multiset(
        identify_languages(unlabelled_df, fit_languages(nearly_blank_df)), "lang_pred"
    ) == {("en",): 1}
