"""Heuristic quality rules, run as a short-circuit cascade of built-in column expressions.

Each rule's cost and rejection rate are measured on a sample. Evaluating rules in descending order of rejections
per unit cost minimises the expected work per document (Hellerstein and Stonebraker, 1993). The order affects
only the cost and the reported rejection reason, never whether a document is kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roomnights.llm.documents import WORD_PATTERN, text_or_empty
from roomnights.session import cached

QualityMetrics = Mapping[str, Column]

REPEAT_WINDOW = 8

# Common English insults.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over the metrics from ``compute_quality_metrics``."""

    name: str
    rejects: Callable[[QualityMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime and rejection rate, estimated from a sample."""

    rule: QualityRule
    seconds: float
    rejection_rate: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 12),
    ),
    QualityRule(
        "few_letters", lambda m: 5 * m["n_non_letters"] > 2 * length(m["text"])
    ),
    QualityRule("shouting", lambda m: 4 * m["n_capitals"] > length(m["text"])),
    QualityRule(
        "abusive",
        lambda m: _eval_once(
            m["n_insults"], lambda n: (n >= 2) & (2000 * n > length(m["text"]))
        ),
    ),
)


def compute_quality_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the metric expressions shared by all rules, keyed by name, from a non-null ``text`` and its ``words``.

    Words are split on ASCII whitespace, and only lines containing a word are counted. ``n_repeat_words`` counts the
    words covered by any eight-word window that occurs more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_insults": regexp_count(
            text, lit(rf"(?i)\b(?:{'|'.join(map(re.escape, INSULTS))})s?\b")
        ),
        "n_lines": size(lines),
        "n_dup_lines": _eval_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _eval_once(words, _words_in_repeated_windows),
    }
    return {"text": text} | {
        name: count.cast("bigint") for name, count in counts.items()
    }


def plan_cascade(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Time each rule on a sample of about ``sample_rows`` documents, and order them by rejections per second."""
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = (
        documents.select(text_or_empty())
        .sample(fraction, seed=0)
        .repartition(1)
        .withColumn("words", _words())
    )
    metrics = compute_quality_metrics(col("text"), col("words"))

    def timed_count(condition: Column) -> tuple[int, float]:
        start_time = perf_counter()
        return sample.agg(count_if(condition)).first()[0], perf_counter() - start_time

    with cached(sample):
        n_sampled = sample.count()
        overhead = min(
            timed_count(size("words") > threshold)[1] for threshold in range(2)
        )
        measurements = [timed_count(rule.rejects(metrics)) for rule in rules]
    # Clamp costs that are within the noise of the job overhead, and smooth rejection rates so that none is zero.
    estimates = [
        RuleEstimate(
            rule,
            max(seconds - overhead, overhead / 10),
            (n_rejected + 0.5) / (n_sampled + 1),
        )
        for rule, (n_rejected, seconds) in zip(rules, measurements)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection_rate / estimate.seconds
    )


def first_rejection_reason(
    cascade: Sequence[RuleEstimate], metrics: QualityMetrics
) -> Column:
    """Return the name of the first rule that rejects, or null. Later rules are skipped, and a null predicate passes."""
    reasons = (
        when(estimate.rule.rejects(metrics), estimate.rule.name) for estimate in cascade
    )
    return coalesce(*reasons, lit(None).cast("string"))


def assess_quality(
    documents: DataFrame,
    cascade: Sequence[RuleEstimate],
    metric_names: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics in ``metric_names``, the ``rejected_by`` rule and the ``kept`` flag.

    Requested metrics are computed once for every row; the others only when the cascade reaches a rule that needs them.
    Metrics cover the full text. Null text is treated as empty, which the default rules reject as too short. Null and
    duplicate ids pass through, other columns are ignored, and empty input returns an empty result.
    """
    texts = documents.select("doc_id", text_or_empty(), _words().alias("words"))
    metrics = compute_quality_metrics(col("text"), col("words"))
    metrics_df = texts.withColumns({name: metrics[name] for name in metric_names})
    rejection_reason = first_rejection_reason(
        cascade, metrics | {name: col(name) for name in metric_names}
    )
    result_df = metrics_df.select(
        "doc_id", *metric_names, rejection_reason.alias("rejected_by")
    )
    return result_df.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    documents: DataFrame, cascade: Sequence[RuleEstimate]
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all their columns."""
    rejection_reason = _eval_once(
        _words(),
        lambda words: first_rejection_reason(
            cascade, compute_quality_metrics(text_or_empty(), words)
        ),
    )
    return documents.filter(rejection_reason.isNull())


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly or inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows. Window strings are built and compared only in the few texts with duplicate hashes."""
    n_windows = size(words) - REPEAT_WINDOW + 1

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("window"),
            start.alias("at"),
        )

    sorted_windows = sort_array(transform(sequence(lit(1), n_windows), build_window))
    all_distinct = (n_windows <= 1) | (
        size(array_distinct(_window_hashes(words))) == n_windows
    )
    return when(all_distinct, 0).otherwise(
        _eval_once(_eval_once(sorted_windows, _repeated_starts), _count_covered_words)
    )


def _window_hashes(words: Column) -> Column:
    """Hash each window by combining its word hashes, doubling the width covered in each pass."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        left, right = (
            F.slice(hashes, start, size(hashes) - step) for start in (1, 1 + step)
        )
        return zip_with(left, right, lambda x, y: x.bitwiseXOR(shiftleft(y, 4 * step)))

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = (
            _eval_once(hashes, partial(extend_hashes, step=step)),
            width + step,
        )
    return hashes


def _repeated_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate windows. The input must be sorted by window text."""

    def has_duplicate(entry: Column, i: Column) -> Column:
        return (entry.window == get(ordered, i - 1).window) | (
            entry.window == get(ordered, i + 1).window
        )

    return sort_array(F.filter(ordered, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
