"""Test hierarchical token budget allocation and per-leaf document sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from roomnights.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_documents,
    select_mixture,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_row_multiset, make_dataframe

LEAF_COLUMNS = {
    "domain": "string",
    "lang": "string",
    "source": "string",
    "leaf_tokens": "bigint",
}
MIXTURE = MixtureConfig(
    {"web": ("a", "b")}, {("web",): 3, (WILDCARD, "en"): 2}, share=1.2, max_epochs=3
)


def compute_source_budgets(
    spark, leaves: list[tuple], config: MixtureConfig, total_budget: int
) -> dict[str, int]:
    return dict(
        allocate_leaf_budgets(
            make_dataframe(spark, LEAF_COLUMNS, leaves), config, total_budget
        )
        .select("source", "leaf_budget")
        .collect()
    )


@pytest.mark.parametrize(
    ("a", "b", "c", "expected"),
    [
        (900, 900, 900, {"a": 100, "b": 100, "c": 200, "d": 400}),
        (10, 900, 900, {"a": 10, "b": 190, "c": 200, "d": 400}),
        (10, 40, 900, {"a": 10, "b": 40, "c": 350, "d": 400}),
        (10, 40, 50, {"a": 10, "b": 40, "c": 50, "d": 700}),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, a, b, c, expected
):
    leaves = [
        ("web", "en", "a", a),
        ("web", "en", "b", b),
        ("web", None, "c", c),
        ("books", "en", "d", 900),
    ]
    assert compute_source_budgets(spark, leaves, MixtureConfig(), 800) == expected


def test_budgets_respect_weights_epoch_limit_and_rounding(spark):
    leaves = [
        ("web", "en", source, n_tokens)
        for source, n_tokens in zip("abcde", (5, 1000, 1000, 1000, 1000))
    ]
    config = MixtureConfig(
        weights={("web", WILDCARD, "b"): 0, (WILDCARD, WILDCARD, "c"): 2}, max_epochs=2
    )
    budgets = compute_source_budgets(spark, leaves, config, 413)
    assert sum(budgets.values()) == 413
    assert budgets == pytest.approx(
        {"a": 10, "c": 201.5, "d": 100.75, "e": 100.75}, abs=0.9
    )
    assert compute_source_budgets(spark, leaves, config, 10**15) == {
        "a": 10,
        "c": 2000,
        "d": 2000,
        "e": 2000,
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    leaves = [("en", "a")] * 6 + [
        ("en", "b"),
        ("de", "a"),
        ("en", "c"),
        (None, None),
        (None, None),
    ]
    return [
        (doc_id, generate_text(rng, rng.randint(1, 30)), *rng.choice(leaves))
        for doc_id in range(900)
    ]


def test_leaf_budgets_are_filled_one_epoch_at_a_time(spark, rows):
    samples_by_leaf = defaultdict(list)
    for sample in select_mixture(documents(spark, rows), MIXTURE).collect():
        samples_by_leaf[sample.lang, sample.source].append(sample)
    total_budget = round(1.2 * sum(len(split_words(row[1])) for row in rows))
    assert (
        sum(samples[0].leaf_budget for samples in samples_by_leaf.values())
        == total_budget
    )
    assert sum(
        samples[0].leaf_budget
        for samples in samples_by_leaf.values()
        if samples[0].domain == "web"
    ) in range(3 * total_budget // 4, 3 * total_budget // 4 + 2)
    for leaf, samples in samples_by_leaf.items():
        assert (
            0
            <= sum(sample.n_tokens for sample in samples) - samples[0].leaf_budget
            < 30
        )
        leaf_doc_ids = sorted(row[0] for row in rows if row[2:] == leaf)
        for epoch in range(max(sample.epoch for sample in samples)):
            assert (
                sorted(sample.doc_id for sample in samples if sample.epoch == epoch)
                == leaf_doc_ids
            )
    assert (
        max(sample.epoch for samples in samples_by_leaf.values() for sample in samples)
        == 2
    )


def test_samples_are_nested_and_sampling_order_depends_only_on_seed(spark, rows):
    def collect_samples(corpus_df, **overrides) -> set:
        return set(
            to_row_multiset(
                select_mixture(corpus_df, replace(MIXTURE, **overrides)),
                "doc_id",
                "epoch",
            )
        )

    smaller_sample = collect_samples(documents(spark, rows), share=0.3)
    assert smaller_sample < collect_samples(
        documents(spark, rows[::-1]).repartition(5), share=0.4
    )
    assert smaller_sample != collect_samples(documents(spark, rows), share=0.3, seed=1)


def test_edge_case_rows_are_sampled_once_per_epoch(spark):
    corpus_df = documents(spark, make_edge_case_rows())
    mixed_df = mix_documents(corpus_df, MixtureConfig(share=5, max_epochs=2))
    assert mixed_df.dtypes == corpus_df.dtypes
    assert to_row_multiset(mixed_df, "*") == Counter(
        {row: 2 for row in to_row_multiset(corpus_df, "*") if split_words(row[1])}
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert select_mixture(documents(spark), MIXTURE).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(weights={("web",): -1})
