"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes and inner n-grams of up to four bytes, and its entry in a
lexicon built from all labelled documents. Each document has a single label, so code-switched training
sequences are synthesised by concatenating excerpts; the transitions are learned from these sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    greatest,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from roomnights.llm import crf
from roomnights.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    uint64_prefixes,
    is_run_start,
    lookup_indices,
    concat_ranges,
    row_sums,
    build_span_lists,
    iter_text_slices,
    unpack_binary,
)
from roomnights.llm.documents import text_bytes, text_or_empty
from roomnights.llm.word_lookup import WordSlice, map_with_word_values
from roomnights.llm.words import LETTERS, split_words
from roomnights.session import checkpointed

UNDETERMINED = "und"

GRAM_BYTES = 4
HASH_BITS = 18
# Weight matrix rows after the hashed n-grams: padding, the bias, then the lexicon features.
_NO_FEATURE, _BIAS, _NOT_IN_LEXICON = range(1 << HASH_BITS, (1 << HASH_BITS) + 3)

MIN_LEXICON_COUNT = 3
# A word is typical of a language that accounts for at least this share of its summed relative frequencies.
TYPICAL_SHARE = 0.9

EXCERPTS_PER_SEQUENCE = 3
EXCERPTS_PER_BATCH = 48
EPOCHS = 4
LEARNING_RATE = 0.1
# Scores are clipped to within this range of each word's maximum so that no potential underflows to zero.
_SCORE_RANGE = 30.0


class Lexicon(NamedTuple):
    """Words and their feature ids, which encode the dominant language and whether the word is typical of it."""

    words: pa.Array
    features: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF; ``weights`` is indexed by (feature, language) and ``transitions`` by (language, next language)."""

    languages: list[str]
    lexicon: (
        DataFrame | None
    )  # each ``word`` with its ``feature``; None if there are no languages
    weights: np.ndarray
    transitions: np.ndarray
    max_listed_words: int


def fit_languages(
    labelled_df: DataFrame,
    max_excerpts: int = 6000,
    excerpt_chars: int = 300,
    lexicon_words: int = 30_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The lexicon contains every word that occurs at least ``MIN_LEXICON_COUNT`` times in one language across those
    rows. Lexicons of up to ``lexicon_words`` are sent to the tasks; larger ones are joined, with the same result.
    The weights are fitted on a bounded sample, roughly balanced by language: one excerpt of ``excerpt_chars`` at a
    seeded offset from each of at most ``max_excerpts`` documents. If no rows qualify, the model has no languages.
    """
    training_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    totals = training_df.groupBy("lang").agg(
        count("*").alias("rows"), F.sum(octet_length("text")).alias("size")
    )
    totals = sorted(totals.collect())
    languages = [total.lang for total in totals]
    if not languages:
        return LanguageModel([], None, np.empty(0), np.empty(0), lexicon_words)

    training_df = training_df.select(
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("label"),
        "text",
    )
    lexicon = checkpointed(
        _build_lexicon(training_df, [total.size for total in totals])
    )
    excerpts = _sample_excerpts(
        training_df, [total.rows for total in totals], max_excerpts, excerpt_chars, seed
    )
    weights, transitions = _fit_weights(
        excerpts, _lookup_lexicon_entries(excerpts, lexicon), len(languages), seed
    )
    return LanguageModel(languages, lexicon, weights, transitions, lexicon_words)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word of each full text and predict the language with the highest expected word count.

    Returns ``doc_id``, ``lang_pred``, its expected share of the words as ``score``, and ``spans``: runs of words
    with the same most probable ``lang``, as zero-based word offsets. Ties are broken by language name.
    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0
    and no spans. Only ``text`` is used; null and duplicate ids are preserved. Empty input gives an empty result.
    """
    has_letters = text_or_empty().rlike(r"\p{L}")
    texts = documents.select(
        col("doc_id").cast("bigint"), when(has_letters, col("text")).alias("text")
    )
    spans_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    if not model.languages:
        default_columns = lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        return texts.select(
            "doc_id", *default_columns, array().cast(spans_type).alias("spans")
        )

    return map_with_word_values(
        texts.select("doc_id", text_bytes()),
        LETTERS,
        model.lexicon.withColumnRenamed("feature", "value"),
        lambda _: _NOT_IN_LEXICON,
        partial(_label_texts, model.languages, model.weights, model.transitions),
        f"doc_id bigint, lang_pred string, score double, spans {spans_type}",
        model.max_listed_words,
        with_vocabulary=True,
        # Batch texts of similar length: forward-backward takes one step per word of a slice's longest text.
        by_length=True,
    )


def _label_texts(
    languages: list[str], weights: np.ndarray, transitions: np.ndarray, words: WordSlice
) -> pa.RecordBatch:
    potentials = _compute_potentials(
        weights, *_features(words.vocabulary, words.values)
    ).take(words.which, axis=0)
    marginals = crf.marginals(
        crf.forward_backward(potentials, words.bounds, np.exp(transitions))
    )

    label_names = pa.array([*languages, UNDETERMINED])
    n_words = np.diff(words.bounds)
    shares = row_sums(marginals, words.bounds) / np.maximum(n_words, 1)[:, None]
    labels = marginals.argmax(axis=1)
    is_start = is_run_start(labels)
    is_start[words.bounds[:-1][n_words > 0]] = True
    starts = np.flatnonzero(is_start)
    ends = starts + np.diff(starts, append=len(labels))
    return pa.record_batch(
        {
            "doc_id": words.doc_ids,
            "lang_pred": label_names.take(
                np.where(n_words > 0, shares.argmax(axis=1), len(languages))
            ),
            "score": shares.max(axis=1).round(9),
            "spans": build_span_lists(
                starts, ends, words.bounds, lang=label_names.take(labels[starts])
            ),
        }
    )


def _features(
    vocabulary: pa.Array, lexicon_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature ids (one row per n-gram length, one column per byte) and the word bounds.

    Each n-gram is hashed with word-start and word-end flags to distinguish affixes from inner n-grams.
    The column for a word's trailing space holds its word-level features.
    """
    data, bounds = unpack_binary(vocabulary)
    lengths = np.diff(bounds)
    offset = concat_ranges(0, lengths)
    remaining = np.repeat(lengths - 1, lengths) - offset
    byte_windows = uint64_prefixes(data).astype(np.uint64)
    start_flags = (offset == 0).astype(np.uint64) << 1
    features = np.empty((GRAM_BYTES, len(data)), np.int32)
    for size in range(1, GRAM_BYTES + 1):
        ngram = (
            (byte_windows >> (64 - 8 * size)) << 2 | start_flags | (remaining == size)
        )
        features[size - 1] = np.where(
            remaining >= size,
            ngram * np.uint64(GOLDEN_RATIO_64) >> (64 - HASH_BITS),
            _NO_FEATURE,
        )
    features[0, bounds[1:] - 1] = _BIAS
    features[1, bounds[1:] - 1] = lexicon_features
    return features, bounds


def _compute_potentials(
    weights: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the exponentiated score of each (word, language), one language at a time to limit memory use."""
    weights_by_language = np.ascontiguousarray(weights.T)
    scores = np.stack(
        [
            row_sums(sum(language_weights.take(row) for row in features), bounds)
            for language_weights in weights_by_language
        ]
    )
    return np.ascontiguousarray(
        np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE), dtype=float).T
    )


def _build_lexicon(training_df: DataFrame, bytes_per_language: list[int]) -> DataFrame:
    """Assign each ``word`` a ``feature`` based on its counts normalised by ``bytes_per_language``."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                for text_slice in iter_text_slices(
                    [batch.filter(pc.equal(batch["label"], label))]
                ):
                    words, counts = pc.value_counts(
                        split_words(text_slice["text"], LETTERS).cells()
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "word": words,
                            "label": pa.repeat(label, len(words)),
                            "n": counts,
                        }
                    )

    counts = training_df.select("label", text_bytes()).mapInArrow(
        count_batches, "word binary, label int, n bigint"
    )
    counts = (
        counts.groupBy("word", "label")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= MIN_LEXICON_COUNT)
    )
    rates = counts.withColumn("rate", col("n") / lit(bytes_per_language)[col("label")])
    words = rates.groupBy("word").agg(
        F.max(struct("rate", "label")).alias("top"), F.sum("rate").alias("rate")
    )
    is_typical = (col("top.rate") >= TYPICAL_SHARE * col("rate")).cast("int")
    feature = (_NOT_IN_LEXICON + 1 + 2 * col("top.label") + is_typical).alias("feature")
    return words.select("word", feature)


def _lookup_lexicon_entries(excerpts: pa.Table, lexicon: DataFrame) -> Lexicon:
    """Collect the lexicon entries for the words in ``excerpts``."""
    excerpt_words = pa.table(
        {"word": pc.unique(split_words(excerpts["text"], LETTERS).cells())}
    )
    entries = lexicon.join(
        broadcast(lexicon.sparkSession.createDataFrame(excerpt_words)),
        "word",
        "left_semi",
    ).toArrow()
    return Lexicon(entries["word"].combine_chunks(), entries["feature"].to_numpy())


def _sample_excerpts(
    training_df: DataFrame,
    rows_per_language: list[int],
    max_excerpts: int,
    excerpt_chars: int,
    seed: int,
) -> pa.Table:
    """Sample labelled excerpts, scaling priorities by row count so each language has the same expected share."""
    text_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
    start = 1 + text_hash % greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpt = (
        substring("text", start.cast("int"), lit(excerpt_chars))
        .cast("binary")
        .alias("text")
    )
    excerpts_df = training_df.select(
        (text_hash / 2.0**63 * lit(rows_per_language)[col("label")]).alias("priority"),
        "label",
        excerpt,
    )
    # Priority is a row's expected rank within its language, so only a few rows need sorting. Duplicates are dropped.
    candidates_df = excerpts_df.filter(col("priority") < 2 * max_excerpts).distinct()
    return (
        candidates_df.orderBy("priority", "label", "text").limit(max_excerpts).toArrow()
    )


class _MiniBatch:
    """A mini-batch of synthetic code-switched sequences, prepared for sparse gradient updates."""

    def __init__(self, excerpts: pa.Table, lexicon: Lexicon, n_labels: int):
        words = split_words(excerpts["text"], LETTERS)
        vocabulary, self._place = distinct(words.cells())
        lexicon_features = np.append(lexicon.features, _NOT_IN_LEXICON)[
            lookup_indices(vocabulary, lexicon.words)
        ]
        features, self._word_bounds = _features(vocabulary, lexicon_features)
        self.used, self._features = np.unique(features, return_inverse=True)
        self._bounds = np.append(
            words.bounds[:-1:EXCERPTS_PER_SEQUENCE], words.bounds[-1]
        )
        self._follows = np.setdiff1d(np.arange(words.bounds[-1]), self._bounds)
        self._truth = np.eye(n_labels)[
            np.repeat(excerpts["label"].to_numpy(), np.diff(words.bounds))
        ]

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed minus expected counts) for active weights and transitions."""
        potentials = _compute_potentials(
            weights[self.used], self._features, self._word_bounds
        )[self._place]
        messages = crf.forward_backward(potentials, self._bounds, np.exp(transitions))
        weight_grad = np.empty((len(self.used), len(transitions)))
        for label, error in enumerate((self._truth - crf.marginals(messages)).T):
            byte_errors = np.repeat(
                np.bincount(self._place, error), np.diff(self._word_bounds)
            )
            weight_grad[:, label] = np.bincount(
                self._features.ravel(), np.tile(byte_errors, GRAM_BYTES)
            )
        weight_grad[self.used == _NO_FEATURE] = 0
        observed = self._truth[self._follows - 1].T @ self._truth[self._follows]
        return weight_grad, observed - crf.expected_transitions(
            messages, self._follows, np.exp(transitions)
        )


def _fit_weights(
    excerpts: pa.Table, lexicon: Lexicon, n_labels: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the conditional likelihood with AdaGrad, limiting epochs in place of a regularisation penalty."""
    excerpts = excerpts.take(np.random.default_rng(seed).permutation(len(excerpts)))
    batch_starts = range(0, len(excerpts), EXCERPTS_PER_BATCH)
    batches = [
        _MiniBatch(excerpts.slice(start, EXCERPTS_PER_BATCH), lexicon, n_labels)
        for start in batch_starts
    ]
    weights = np.zeros((_NOT_IN_LEXICON + 1 + 2 * n_labels, n_labels), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    for batch in batches * EPOCHS:
        weight_grad, transition_grad = batch.gradients(weights, transitions)
        weight_grad_sq_sum[batch.used] += weight_grad**2
        weights[batch.used] += (
            LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[batch.used])
        )
        transition_grad_sq_sum += transition_grad**2
        # Use a higher learning rate: a word has about 20 features that update together, but only one transition.
        transitions += (
            10 * LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return weights, transitions
