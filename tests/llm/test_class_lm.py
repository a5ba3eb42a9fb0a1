"""Test the class-based language model against counts computed in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from roomnights.llm import class_lm
from roomnights.llm.class_lm import fit_class_model, score_documents
from roomnights.llm.exchange import (
    best_classes,
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
)
from tests.llm.corpus import documents, lower_ascii, make_edge_case_rows, split_words

PARTS_OF_SPEECH = (
    ("The", "a", "one"),
    ("cat", "dog", "bird", "fish"),
    ("runs", "sleeps", "eats"),
)


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def get_token_classes(model, tokens: list[str]) -> dict[str, int]:
    keys = [f"{token} ".encode() for token in tokens]
    vocab_classes = {
        bytes(row.word): row.word_class for row in model.vocabulary.collect()
    }
    suffix_classes = model.ending_classes[
        class_lm._endings(pa.array(keys), len(model.ending_classes))
    ]
    return {
        token: vocab_classes.get(key, int(fallback))
        for token, key, fallback in zip(tokens, keys, suffix_classes)
    }


@pytest.mark.parametrize("max_listed_words", [30, 100_000])
def test_scores_match_python_reference(spark, max_listed_words):
    rng = random.Random(1)
    train_rows = [
        *((doc_id, generate_sentences(rng, 20)) for doc_id in range(40)),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    rows = [*train_rows, (100, "never SEEN the cat"), (101, generate_sentences(rng, 5))]
    model = fit_class_model(
        documents(spark, train_rows),
        5,
        own_words=20,
        endings=16,
        max_listed_words=max_listed_words,
    )

    token_classes = get_token_classes(
        model, sorted({token for _, text in rows for token in tokenize(text)})
    )
    train_tokens = [token for _, text in train_rows for token in tokenize(text)]
    token_counts = Counter(train_tokens)
    class_counts = Counter(map(token_classes.get, train_tokens))
    type_counts = Counter(map(token_classes.get, token_counts))
    class_bigrams = Counter(pairwise([0, *map(token_classes.get, train_tokens)]))
    assert (model.n_tokens, model.n_types) == (len(train_tokens), len(token_counts))

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens, score = tokenize(text), 0.0
        for token, (prev_class, word_class) in zip(
            tokens, pairwise([0, *map(token_classes.get, tokens)])
        ):
            score += math.log10(
                (class_bigrams[prev_class, word_class] + 0.1)
                / (class_counts[prev_class] + 0.1 * 6)
            )
            score += math.log10(
                (token_counts[token] + 0.1)
                / (
                    class_counts[word_class]
                    + 0.1 * (type_counts[word_class] + (word_class > 0))
                )
            )
        unigram_score = sum(
            math.log10(
                (token_counts[t] + 0.1)
                / (len(train_tokens) + 0.1 * (len(token_counts) + 1))
            )
            for t in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(t in token_counts for t in tokens),
            score,
            10 ** (-score / len(tokens)),
            unigram_score,
        )

    actual = sorted(
        score_documents(documents(spark, rows), model).collect(),
        key=lambda row: str(row[:2]),
    )
    expected = sorted(
        (compute_expected_row(*row) for row in rows), key=lambda row: str(row[:2])
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


def test_classes_recover_grammar_and_reduce_held_out_perplexity(spark):
    rng = random.Random(2)
    model = fit_class_model(
        documents(
            spark, [(doc_id, generate_sentences(rng, 20)) for doc_id in range(40)]
        ),
        n_classes=4,
    )
    classes = [
        set(get_token_classes(model, [word.lower() for word in words]).values())
        for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))
    fluent_text = generate_sentences(rng, 30)
    rows = [(1, fluent_text), (2, " ".join(rng.sample(fluent_text.split(), 90)))]
    fluent, shuffled = (
        score_documents(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (
        fluent.score > fluent.unigram_score > shuffled.score and fluent.perplexity < 4
    )


def test_exchange_algorithm_converges_to_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14), np.int64)
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def compute_log_likelihood(classes: np.ndarray) -> float:
        class_bigrams = count_class_bigrams(bigrams, classes, 3)
        return sum(n * math.log(n) for n in class_bigrams.flat if n) - 2 * sum(
            n * math.log(n) for n in class_bigrams.sum(0) if n
        )

    sweep_scores = [
        compute_log_likelihood(exchange_classes(bigrams, 3, sweeps))
        for sweeps in (0, 1, 2, 50)
    ]
    assert sweep_scores == sorted(sweep_scores) and sweep_scores[0] < sweep_scores[-1]
    final_classes = exchange_classes(bigrams, 3, 50)
    candidates = (
        np.where(np.arange(14) == word_id, target_class, final_classes)
        for word_id in range(1, 14)
        for target_class in (1, 2, 3)
    )
    assert (
        max(map(compute_log_likelihood, candidates))
        <= compute_log_likelihood(final_classes) + 1e-6
    )


def test_rare_words_are_clustered_by_context(spark):
    rng = random.Random(3)
    # The synthetic nouns and verbs share a suffix, so only context can distinguish them.
    nouns, verbs = ([f"{i}{pos_tag}ing" for i in range(1500)] for pos_tag in "nv")
    clauses = [
        f"the {noun} will {verb}"
        for _ in range(8)
        for noun, verb in zip(nouns, rng.sample(verbs, 1500))
    ]
    model = fit_class_model(documents(spark, enumerate(clauses)), n_classes=6)
    rows = [
        (doc_id, f"the {noun} will {verb}")
        for doc_id, (noun, verb) in enumerate(zip(nouns + verbs, verbs + nouns))
    ]
    scores = [
        row.score
        for row in score_documents(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert min(scores[:1500]) > -8 and max(scores[1500:]) < -15


def test_joined_and_in_memory_vocabularies_produce_same_classes(spark):
    train_df = documents(spark, make_edge_case_rows(3000))
    in_memory_model, join_model = (
        fit_class_model(train_df, 5, 20, 16, max_sweeps=2, max_listed_words=n)
        for n in (100_000, 0)
    )
    assert sorted(in_memory_model.vocabulary.collect()) == sorted(
        join_model.vocabulary.collect()
    )


def test_best_classes_matches_brute_force():
    rng = np.random.default_rng(1)
    tokens = rng.zipf(1.3, 2000) % 60
    classes = np.append(0, rng.integers(1, 5, 59))
    bigrams = np.zeros((60, 60), np.int64)
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def score_move(word_id: int, target_class: int) -> float:
        return log_likelihood(
            count_class_bigrams(
                bigrams, np.where(np.arange(60) == word_id, target_class, classes), 4
            )
        )

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(5)[classes]
    class_bigrams = count_class_bigrams(bigrams, classes, 4)
    actual = best_classes(
        class_bigrams,
        classes,
        off_diagonal @ one_hot,
        off_diagonal.T @ one_hot,
        bigrams.diagonal(),
    )
    assert list(actual) == [
        0,
        *(
            1
            + np.argmax(
                [score_move(word_id, target_class) for target_class in range(1, 5)]
            )
            for word_id in range(1, 60)
        ),
    ]


def test_handles_empty_input(spark):
    model = fit_class_model(documents(spark))
    assert (
        model.n_tokens,
        model.n_types,
        score_documents(documents(spark), model).count(),
    ) == (0, 0, 0)
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and row.perplexity == pytest.approx(65)
