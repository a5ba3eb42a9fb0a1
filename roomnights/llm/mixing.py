"""Sample a corpus to target weights over a hierarchy of domain, language and source.

A token budget is allocated top-down. A node's capacity is its token count times the maximum number of epochs. Any
shortfall is redistributed to its siblings by weight, and to the parent's siblings only once they are all exhausted.
Each leaf then samples its documents in a seeded order, reshuffled every epoch, until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from roomnights.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    lookup_documents,
    text_or_empty,
    with_document_key,
)
from roomnights.llm.running_totals import with_exclusive_running_total
from roomnights.operators.keyed import join_dimension_null_safe
from roomnights.session import checkpointed

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"
WILDCARD = "*"

_DOCUMENT_COLUMNS = (*DOCUMENT_KEY, "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a corpus mixture.

    ``domains`` maps each domain to its sources; unlisted sources belong to ``other``. ``weights`` maps a node's path
    to its weight relative to its siblings: ``("web",)``, ``("web", "en")`` or ``("web", "en", "crawl")``. ``WILDCARD``
    matches any name, the first matching path applies, and unlisted nodes get ``default_weight``. The budget
    is ``tokens`` if set, and otherwise the fraction ``share`` of the corpus.
    """

    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.default_weight,
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError(
                "weights and budget must not be negative, and max_epochs must be positive"
            )
        if not all(1 <= len(path) <= len(LEVELS) for path in self.weights):
            raise ValueError(f"a path names a node by one to three of {LEVELS}")


def select_mixture(
    documents: DataFrame, mixture: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch: ``doc_id``, its leaf, ``epoch``, ``n_tokens`` and ``leaf_budget``.

    ``token_count`` defaults to the word count of the full text. A leaf includes every document that starts
    within its budget, so it overshoots by less than one document. If the corpus cannot fill the budget,
    every document with a positive weight is sampled ``max_epochs`` times.

    A null language or source is treated as a regular node. Rows with no tokens, including null texts, are never
    sampled. Rows are deduplicated on id (null-safe), text, language and source. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _sample_document_epochs(documents, mixture, token_count).select(
        "doc_id", *LEVELS, "epoch", "n_tokens", "leaf_budget"
    )


def mix_documents(
    documents: DataFrame, mixture: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the full rows sampled by ``select_mixture``, repeated once per sampled epoch."""
    return lookup_documents(
        documents,
        _sample_document_epochs(documents, mixture, token_count),
        "lang",
        "source",
    )


def allocate_leaf_budgets(
    leaves: DataFrame, mixture: MixtureConfig, total_budget: int
) -> DataFrame:
    """Allocate ``total_budget`` across ``leaves`` sized by ``leaf_tokens``, adding an integer ``leaf_budget`` column."""
    # Zero-weight nodes are never sampled, so they must not count towards their ancestors' capacity.
    has_weight = reduce(
        and_, (_node_weight(mixture, depth) > 0 for depth in range(1, len(LEVELS) + 1))
    )
    leaves = leaves.filter(has_weight)
    budgets = None
    for depth in range(1, len(LEVELS) + 1):
        path_cols = LEVELS[:depth]
        parent_cols = LEVELS[: depth - 1]
        nodes = leaves.groupBy(*path_cols).agg(
            F.sum("leaf_tokens").alias("leaf_tokens")
        )
        if budgets is None:
            nodes = nodes.withColumn("to_share", lit(total_budget))
        else:
            nodes = join_dimension_null_safe(
                nodes,
                budgets.select(*parent_cols, col("budget").alias("to_share")),
                parent_cols,
            )
        capacity = col("leaf_tokens") * mixture.max_epochs
        budgets = _water_fill_budgets(
            nodes.withColumns(
                {"supply": capacity, "weight": _node_weight(mixture, depth)}
            ),
            parent_cols,
            path_cols[-1],
        )
    return budgets.select(*LEVELS, "leaf_tokens", col("budget").alias("leaf_budget"))


def _sample_document_epochs(
    documents: DataFrame, mixture: MixtureConfig, token_count: Column | None
) -> DataFrame:
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    doc_tokens = with_document_key(
        documents, "lang", "source", token_count.cast("bigint").alias("n_tokens")
    )
    doc_tokens = (
        doc_tokens.groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.max("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in mixture.domains.items()
    )
    doc_tokens = checkpointed(
        doc_tokens.withColumn("domain", coalesce(*domain_cases, lit(OTHER_DOMAIN)))
    )

    n_rows, corpus_tokens = doc_tokens.agg(count("*"), F.sum("n_tokens")).first()
    total_budget = (
        round(mixture.share * (corpus_tokens or 0))
        if mixture.tokens is None
        else mixture.tokens
    )
    leaves = doc_tokens.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("leaf_tokens"))
    df = join_dimension_null_safe(
        doc_tokens,
        checkpointed(allocate_leaf_budgets(leaves, mixture, total_budget)),
        LEVELS,
    )

    # Full epochs include every document regardless of order, so only the final partial epoch is ranked.
    df = df.withColumn("whole_epochs", expr("leaf_budget div leaf_tokens").cast("int"))
    df = df.withColumn(
        "draw", xxhash64(lit(mixture.seed), "whole_epochs", *DOCUMENT_KEY)
    )
    df = with_exclusive_running_total(
        df, "before", col("n_tokens"), LEVELS, ["draw", *DOCUMENT_KEY], n_rows
    )
    n_epochs = col("whole_epochs") + (
        col("before") < col("leaf_budget") % col("leaf_tokens")
    ).cast("int")
    return df.filter(n_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), n_epochs - 1))
    )


def _node_weight(mixture: MixtureConfig, depth: int) -> Column:
    """Return the weight of each row's node at ``depth``."""

    def matches_path(path: tuple[str | None, ...]) -> Column:
        conditions = (
            col(level).eqNullSafe(name)
            for level, name in zip(LEVELS, path)
            if name != WILDCARD
        )
        return reduce(and_, conditions, lit(True))

    weight_cases = (
        when(matches_path(path), float(weight))
        for path, weight in mixture.weights.items()
        if len(path) == depth
    )
    return coalesce(*weight_cases, lit(float(mixture.default_weight)))


def _water_fill_budgets(
    nodes: DataFrame, parent_cols: tuple[str, ...], node_col: str
) -> DataFrame:
    """Set each node's ``budget`` to its weight times a water level shared with its siblings, capped at its capacity.

    Nodes saturate in order of capacity (``supply``) per weight. Assuming all preceding nodes are saturated gives a lower
    bound on the level, and the level is the largest such bound. Rounding carries remainders forward to preserve the total.
    """
    # Domains have no parent, so they share one partition; the mixture config bounds its size.
    sibling_window = Window.partitionBy(*parent_cols or [col("weight") > 0])
    ordered_window = sibling_window.orderBy(col("supply") / col("weight"), node_col)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (col("supply") / col("weight")).desc(), desc(node_col)
    )
    remaining_budget = col("to_share") - (
        F.sum("supply").over(cumulative_window) - col("supply")
    )
    nodes = nodes.withColumn(
        "bound", remaining_budget / F.sum("weight").over(reverse_window)
    )
    nodes = nodes.withColumn(
        "exact", least("supply", col("weight") * F.max("bound").over(sibling_window))
    )
    nodes = nodes.withColumn(
        "carried",
        F.round(F.sum(col("exact") % 1).over(cumulative_window)).cast("bigint"),
    )
    return nodes.withColumn(
        "budget",
        floor("exact") + col("carried") - lag("carried", 1, 0).over(ordered_window),
    )
