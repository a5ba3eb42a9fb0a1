"""Test quality metrics against a Python reference, and the filter cascade's ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import aggregate, assert_true, lit, sequence, sha2

from roomnights.llm.quality import (
    RULES,
    QualityRule,
    RuleEstimate,
    assess_quality,
    drop_low_quality,
    plan_cascade,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_row_multiset

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_uniform_estimates(rules) -> list[RuleEstimate]:
    return [RuleEstimate(rule, 1.0, 1.0) for rule in rules]


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(words[pos : pos + 8] for pos in range(len(words) - 7))
    repeated_positions = {
        pos + offset
        for pos in range(len(words) - 7)
        if ngram_counts[words[pos : pos + 8]] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [generate_text(rng, n_words) for n_words in (1, 3, 7, 8, 9, 12)] + [
        "\n",
        "\n \n",
        "\r\n",
        "<a> #$",
        "😀",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for doc_id in range(200)
    ]
    rows += [
        (300, "a " * 8),
        (301, "a " * 9),
        (302, "spam\n" * 30_000),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    result_df = assess_quality(
        documents(spark, rows), make_uniform_estimates(RULES), METRIC_COLUMNS
    )
    assert to_row_multiset(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_rules_reject_expected_documents_regardless_of_order(spark):
    rng = random.Random(2)
    clean_text = generate_text(rng, 100)
    # Synthetic low-quality texts, keyed by the rule that should reject them.
    texts_by_rule = {
        "too_short": generate_text(rng, 19),
        "repetitive": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", " | ", 20),
        "repeated_lines": clean_text + "\nmenu" * 5,
        "odd_word_length": " ".join(word * 5 for word in clean_text.split()),
        "few_letters": " ".join(str(rng.randrange(10**6)) for _ in range(50)),
        "shouting": clean_text.upper(),
        "abusive": f"{clean_text} you stupid Idiot.",
    }
    corpus_df = documents(
        spark,
        [
            *enumerate(texts_by_rule.values()),
            (100, clean_text),
            (101, f"{clean_text} the circus clown"),
        ],
    )
    rejection_reasons = dict(
        assess_quality(corpus_df, make_uniform_estimates(RULES))
        .select("doc_id", "rejected_by")
        .collect()
    )
    assert rejection_reasons == {**dict(enumerate(texts_by_rule)), 100: None, 101: None}
    for cascade in (make_uniform_estimates(reversed(RULES)), plan_cascade(corpus_df)):
        assert to_row_multiset(
            drop_low_quality(corpus_df, cascade), "*"
        ) == to_row_multiset(corpus_df.filter("doc_id >= 100"), "*")


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(columns):
        digest = aggregate(
            sequence(lit(0), lit(4000)), columns["text"], lambda acc, _: sha2(acc, 256)
        )
        return digest.isNotNull()

    rules = [
        QualityRule("costly", expensive_predicate),
        QualityRule("useless", lambda columns: columns["text"].isNull()),
        QualityRule("sharp", lambda columns: columns["text"] != "0"),
    ]
    cascade = plan_cascade(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(500)]), rules
    )
    estimates = {estimate.rule.name: estimate for estimate in cascade}
    assert (
        cascade[0].rule.name == "sharp"
        and estimates["costly"].seconds > estimates["sharp"].seconds
    )
    assert (
        estimates["useless"].rejection_rate < 0.01
        and estimates["costly"].rejection_rate > 0.99
    )


def test_cascade_short_circuits_on_first_rejection(spark):
    asserting_rule = QualityRule(
        "trap", lambda columns: assert_true(columns["n_words"] >= 20).isNotNull()
    )
    corpus_df = documents(spark, make_edge_case_rows())
    cascade = make_uniform_estimates([RULES[0], asserting_rule])
    assert to_row_multiset(drop_low_quality(corpus_df, cascade), "doc_id") == {
        (9004,): 1,
        (9005,): 3,
        (None,): 2,
    }
    assert to_row_multiset(
        assess_quality(corpus_df, cascade, METRIC_COLUMNS), "kept"
    ) == {(True,): 6, (False,): 5}


def test_handles_empty_input(spark):
    assert (
        assess_quality(
            documents(spark), plan_cascade(documents(spark)), METRIC_COLUMNS
        ).count()
        == 0
    )
