"""Perplexity under a class-based bigram model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Spark counts every word and bigram in the
training texts. Both sets of counts grow with the corpus, so they are kept as DataFrames.

Clustering operates on *entries*. Every word that meets a minimum count gets its own entry, with no cap on the
vocabulary size. Rarer words have too little context to be clustered individually, so they share entries by suffix
bucket. Every word therefore has a class, even if unseen. Entry 0 is ``END``, followed by the suffix buckets and
then the words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from roomnights.llm.arrays import (
    distinct,
    uint64_prefixes,
    row_sums,
    mix64,
    iter_text_slices,
    unpack_binary,
)
from roomnights.llm.bigrams import (
    BLOCK_SCHEMA,
    TOKENS_PER_BLOCK,
    BigramKeyLayout,
    count_pairs,
    run_distributed_exchange,
    aggregate_blocks,
)
from roomnights.llm.documents import text_bytes
from roomnights.llm.exchange import exchange_classes
from roomnights.llm.word_lookup import WordSlice, map_with_word_values
from roomnights.llm.words import LOWER_CASE, split_words
from roomnights.session import checkpointed

# End-of-text token: an empty word, which cannot occur in any text.
END = b" "
SUFFIX_BYTES = 3
# Word ids are assigned within this many hash buckets to avoid a global sort in a single task.
WORD_ID_BUCKETS = 4096


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. Class 0 contains only ``END`` and is also the start-of-text context."""

    vocabulary: (
        DataFrame  # every training ``word`` with its count ``n`` and its ``word_class``
    )
    n_tokens: int
    n_types: int
    n_texts: int
    ending_classes: (
        np.ndarray
    )  # class of an out-of-vocabulary word, indexed by suffix bucket
    transitions: np.ndarray  # class-to-class transition probabilities
    class_mass: np.ndarray  # per-class denominator for smoothed word counts
    smoothing: float
    max_listed_words: int


def fit_class_model(
    training_df: DataFrame,
    n_classes: int = 64,
    own_words: int = 1536,
    endings: int = 512,
    smoothing: float = 0.1,
    max_sweeps: int = 6,
    max_listed_words: int = 250_000,
    min_count: int = 5,
) -> ClassModel:
    """Fit the model on each full ``text``, split on ASCII whitespace with A-Z lower-cased and ``END`` appended.

    Words seen at least ``min_count`` times are clustered individually. ``own_words`` affects only initialisation,
    which clusters that many of the most frequent words individually and the rest by suffix.
    ``smoothing`` is added to the count of each class pair, each word, and one unseen word per class.
    Vocabularies of up to ``max_listed_words`` are sent to the tasks; larger ones are joined, with the same result.
    Null texts are treated as empty and rows are not deduplicated. Empty input gives uniform class probabilities.
    """
    if min(n_classes, own_words, endings, min_count) < 1 or smoothing <= 0:
        raise ValueError(
            "n_classes, own_words, endings, min_count and smoothing must be positive"
        )
    texts = training_df.select(lit(None).cast("bigint").alias("doc_id"), text_bytes())
    word_counts = checkpointed(_count_words(texts, endings))
    is_end = col("word") == END
    is_frequent = ~is_end & (col("n") >= min_count)
    totals = word_counts.agg(
        F.sum("n"), count("*"), F.sum(when(is_end, col("n"))), count_if(is_frequent)
    ).first()
    n_tokens, n_types, n_texts, n_frequent = (total or 0 for total in totals)
    frequent_words = checkpointed(
        _assign_word_ids(word_counts.filter(is_frequent), 1 + endings)
    )
    n_blocks = max(
        training_df.sparkSession.sparkContext.defaultParallelism,
        n_tokens // TOKENS_PER_BLOCK,
    )
    layout = BigramKeyLayout(1 + endings + n_frequent, n_blocks)

    bigrams = map_with_word_values(
        texts,
        LOWER_CASE,
        frequent_words.withColumnRenamed("entry", "value"),
        lambda rare_words: 1 + _endings(rare_words, endings),
        lambda word_slice: layout.count(_token_values(word_slice, 0)),
        BLOCK_SCHEMA,
        max_listed_words,
    )
    blocks = aggregate_blocks(bigrams, layout)
    groups, n_groups = _build_initial_groups(frequent_words, own_words, endings)
    initial_classes = exchange_classes(
        count_pairs(blocks, layout, groups, n_groups), n_classes, max_sweeps
    )
    classes, class_bigrams = run_distributed_exchange(
        blocks, layout, initial_classes[groups], n_classes, max_sweeps
    )

    other_words = word_counts.filter(~is_frequent).withColumn(
        "entry", when(is_end, 0).otherwise(1 + col("ending"))
    )
    vocabulary = checkpointed(
        _with_classes(frequent_words.unionByName(other_words), classes)
    )
    types_per_class = np.zeros(n_classes + 1)
    for word_class, n_words in (
        vocabulary.filter(~is_end).groupBy("word_class").count().collect()
    ):
        types_per_class[word_class] = n_words
    # The + 1 accounts for ``END`` in class 0 and for one unseen word in every other class.
    class_mass = class_bigrams.sum(axis=0) + smoothing * (types_per_class + 1)
    transitions = (class_bigrams + smoothing) / (class_bigrams + smoothing).sum(
        axis=1, keepdims=True
    )
    suffix_classes = classes[1 : 1 + endings].copy()
    return ClassModel(
        vocabulary,
        n_tokens,
        n_types,
        n_texts,
        suffix_classes,
        transitions,
        class_mass,
        smoothing,
        max_listed_words,
    )


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log probability and perplexity of each document's full text.

    Returns ``doc_id``, ``n_tokens`` (including ``END``), ``n_known`` (tokens seen in training), ``score`` (the
    model's log10 probability), per-token ``perplexity``, and ``unigram_score`` (the log10 probability under a
    unigram model with the same smoothing). A null text is treated as empty and so has one token. Null and
    duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    suffix_classes = model.ending_classes
    smoothing = model.smoothing
    total_classes = len(model.transitions)
    class_scores = np.log10(model.transitions / model.class_mass)
    unigram_mass = model.n_tokens + smoothing * (model.n_types + 1)
    # Pack each word's count and class into a single integer.
    lookup_df = model.vocabulary.withColumn(
        "value", col("n") * total_classes + col("word_class")
    )
    end_value = model.n_texts * total_classes

    def score_slice(word_slice: WordSlice) -> pa.RecordBatch:
        counts, token_classes = np.divmod(
            _token_values(word_slice, end_value), total_classes
        )
        bounds = word_slice.bounds + np.arange(len(word_slice.bounds))
        count_score = row_sums(np.log10(counts + smoothing), bounds)
        log_prob = count_score + row_sums(
            class_scores[np.roll(token_classes, 1), token_classes], bounds
        )
        return pa.record_batch(
            {
                "doc_id": word_slice.doc_ids,
                "n_tokens": np.diff(bounds),
                "n_known": row_sums(counts > 0, bounds),
                "score": log_prob,
                "perplexity": 10.0 ** (-log_prob / np.diff(bounds)),
                "unigram_score": count_score - np.diff(bounds) * np.log10(unigram_mass),
            }
        )

    return map_with_word_values(
        documents.select(col("doc_id").cast("bigint"), text_bytes()),
        LOWER_CASE,
        lookup_df,
        lambda oov_words: suffix_classes[_endings(oov_words, len(suffix_classes))],
        score_slice,
        "doc_id bigint, n_tokens bigint, n_known bigint, score double, perplexity double, unigram_score double",
        model.max_listed_words,
    )


def _token_values(word_slice: WordSlice, end_value: int) -> np.ndarray:
    """Return the lookup value of each token in order, with ``end_value`` appended to each text."""
    return np.insert(
        word_slice.values[word_slice.which], word_slice.bounds[1:], end_value
    )


def _endings(words: pa.Array, n_suffix_buckets: int) -> np.ndarray:
    """Hash each word's suffix to a bucket from 0 to ``n_suffix_buckets`` - 1."""
    data, bounds = unpack_binary(words)
    suffix_lengths = np.minimum(np.diff(bounds), SUFFIX_BYTES + 1)
    suffixes = uint64_prefixes(data)[bounds[1:] - suffix_lengths] >> (
        64 - 8 * suffix_lengths
    ).astype(np.uint64)
    return (mix64(suffixes) % np.uint64(n_suffix_buckets)).astype(np.int32)


def _count_words(texts: DataFrame, n_suffix_buckets: int) -> DataFrame:
    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = [
                pc.value_counts(split_words(text_slice["text"], LOWER_CASE).cells())
                for text_slice in iter_text_slices([batch])
            ]
            words, counts = pa.concat_arrays(
                [*slice_counts, pc.value_counts(pa.repeat(END, len(batch)))]
            ).flatten()
            words, word_indices = distinct(words)
            totals = np.bincount(word_indices, counts.to_numpy()).astype(np.int64)
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": _endings(words, n_suffix_buckets),
                    "n": totals,
                }
            )

    counts = texts.mapInArrow(count_batches, "word binary, ending int, n bigint")
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _assign_word_ids(words: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive ``entry`` ids starting at ``first_id``, in an order that depends only on the words."""
    words = words.withColumn("range", pmod(xxhash64("word"), lit(WORD_ID_BUCKETS)))
    bucket_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        words.groupBy("range").count().select("range", bucket_offset.alias("offset"))
    )
    entry = (
        first_id
        - 1
        + col("offset")
        + row_number().over(Window.partitionBy("range").orderBy("word"))
    )
    return words.join(broadcast(offsets), "range").select(
        "word", "ending", "n", entry.alias("entry")
    )


def _build_initial_groups(
    frequent_words: DataFrame, own_words: int, n_suffix_buckets: int
) -> tuple[np.ndarray, int]:
    """Return each entry's initial group and the number of groups.

    ``END`` and the most frequent words get singleton groups; the rest are grouped by suffix bucket.
    """
    top_words = (
        frequent_words.orderBy(desc("n"), "word")
        .limit(own_words - 1)
        .select("entry")
        .collect()
    )
    singletons = [0, *(row.entry for row in top_words)]
    suffix_buckets = (
        frequent_words.orderBy("entry").select("ending").toArrow()["ending"].to_numpy()
    )
    groups = len(singletons) + np.concatenate(
        (np.arange(-1, n_suffix_buckets, dtype=np.int32), suffix_buckets)
    )
    groups[singletons] = np.arange(len(singletons))
    n_groups = len(singletons) + n_suffix_buckets
    return groups.astype(np.min_scalar_type(n_groups)), n_groups


def _with_classes(words: DataFrame, classes: np.ndarray) -> DataFrame:
    broadcast_classes = words.sparkSession.sparkContext.broadcast(classes)

    def add_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_classes = broadcast_classes.value[batch["entry"].to_numpy()].astype(
                np.int32
            )
            yield pa.record_batch(
                {"word": batch["word"], "n": batch["n"], "word_class": word_classes}
            )

    return words.mapInArrow(add_classes, "word binary, n bigint, word_class int")
