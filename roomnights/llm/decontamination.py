"""Benchmark decontamination: stream every document through a suffix automaton of the test items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roomnights.llm.arrays import (
    SPANS_TYPE,
    distinct,
    merge_spans,
    is_run_start,
    lookup_indices,
    find_row_indices,
    build_span_lists,
    sum_span_lengths,
    iter_text_slices,
)
from roomnights.llm.documents import DOCUMENT_KEY, text_bytes, with_document_key
from roomnights.llm.suffix_automaton import SuffixAutomaton
from roomnights.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    split_words,
    remove_word_spans,
)
from roomnights.operators.keyed import join_dimension_null_safe
from roomnights.session import checkpointed

# Bytes of benchmark text per automaton. The automaton needs about 100 times this much memory in a task.
MAX_PART_BYTES = 2 << 20

_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>, text binary"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Find spans that match a ``window``-word n-gram of a test item, or the whole item if it is shorter.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the maximal matched ``spans`` as word offsets, the sorted ``item_ids`` as strings, and
    ``text`` with the spans removed. A benchmark larger than ``max_part_bytes`` is split into partitions, each
    requiring one pass over the corpus.

    A null text has no words, and an item without words matches nothing. Items that share an ``item_id`` count
    as one, and a null id is reported as the empty string. Long texts are not truncated. Null and duplicate
    document ids are preserved; other columns are ignored. Either table may be empty.
    """
    return _scan(
        with_document_key(documents, text_bytes()), benchmark, window, max_part_bytes
    ).drop(DOCUMENT_KEY[1])


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Remove the benchmark overlap detected by ``find_contamination``, preserving all document columns.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``, so 0 drops it on any match.
    Otherwise the matched spans are removed from ``text``, and ``n_chars`` is recomputed if present.
    Rows without a match, including those with null text, are unchanged.
    """
    keyed_df = with_document_key(
        documents,
        struct("*").withField("text", col("text").isNull()).alias("_row"),
        text_bytes(),
    )
    retained_df = _scan(keyed_df, benchmark, window, max_part_bytes).filter(
        col("n_hit") <= max_coverage * col("n_words")
    )
    # ``_row.text`` holds only an is-null flag, so that the text is serialised to Python just once.
    row = col("_row").withField("text", when(~col("_row.text"), col("text")))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars",
            when(col("n_hit") > 0, F.length("text")).otherwise(col("_row.n_chars")),
        )
    return retained_df.select(row.alias("_row")).select("_row.*")


def _scan(
    keyed_df: DataFrame, benchmark: DataFrame, window: int, max_part_bytes: int
) -> DataFrame:
    """Add matches from all benchmark partitions to ``keyed_df``. With one partition, the corpus is not shuffled."""
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), text_bytes()
    )
    items = items.distinct()
    n_partitions = (
        1
        + (items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 0)
        // max_part_bytes
    )

    def collect_partition(partition_id: int) -> pa.Table:
        return items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
        ).toArrow()

    empty_matches = {
        "spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    if n_partitions == 1:
        return _match_benchmark_items(
            keyed_df.withColumns(empty_matches), collect_partition(0), window
        )
    texts = keyed_df.select(*DOCUMENT_KEY, "text").withColumns(empty_matches)
    match_dfs = [
        checkpointed(
            _match_benchmark_items(texts, collect_partition(partition_id), window)
            .filter("n_hit > 0")
            .select(*DOCUMENT_KEY, *empty_matches)
            .distinct()
        )
        for partition_id in range(1, n_partitions)
    ]
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in empty_matches)
    keyed_df = join_dimension_null_safe(
        keyed_df,
        reduce(DataFrame.unionByName, match_dfs).groupBy(*DOCUMENT_KEY).agg(*agg_exprs),
        DOCUMENT_KEY,
        "left",
    )
    return _match_benchmark_items(
        keyed_df.withColumns(
            {name: coalesce(name, empty) for name, empty in empty_matches.items()}
        ),
        collect_partition(0),
        window,
    )


def _match_benchmark_items(df: DataFrame, items: pa.Table, window: int) -> DataFrame:
    """Match ``items`` and merge the results into the existing ``spans`` and ``item_ids`` of ``df``."""
    passthrough_df = df.drop("text", "spans", "item_ids")
    passthrough_columns = passthrough_df.columns

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _BenchmarkMatcher(items, window)
        for text_slice in iter_text_slices(batches):
            yield pa.record_batch(
                {name: text_slice[name] for name in passthrough_columns}
                | matcher.findings(text_slice)
            )

    matched_df = df.mapInArrow(
        match_batches, f"{passthrough_df.schema.toDDL()}, {_CONTAMINATION_SCHEMA}"
    )
    return matched_df.withColumn("text", col("text").cast("string"))


class _BenchmarkMatcher:
    """Matches documents against benchmark items using a suffix automaton over token ids."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], LETTERS_AND_DIGITS)
        self._vocabulary, tokens = distinct(words.cells())
        self._automaton = SuffixAutomaton(
            [item.tolist() for item in np.split(tokens, words.bounds[1:-1])], window
        )
        self._shortest = min(
            (length for _, length in self._automaton.items_of), default=window
        )
        self._item_ids = items["item_id"].to_pylist()

    def findings(self, batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        words = split_words(batch["text"], LETTERS_AND_DIGITS)
        row_offsets = words.bounds[pc.list_parent_indices(batch["spans"]).to_numpy()]
        starts, ends = (
            (row_offsets + field.to_numpy()).tolist()
            for field in batch["spans"].flatten().flatten()
        )
        windows_by_row = [set() for _ in range(len(batch))]
        for row, run_start, tokens in self._known_runs(words):
            for end, window in self._automaton.find(tokens):
                starts.append(run_start + end - window[1])
                ends.append(run_start + end)
                windows_by_row[row].add(window)

        order = np.argsort(starts)
        starts, ends = merge_spans(
            np.array(starts, np.int64)[order],
            np.array(ends, np.int64)[order],
            words.bounds,
        )
        item_ids = [
            sorted(
                {
                    *existing_ids,
                    *(
                        self._item_ids[item]
                        for window in matched_windows
                        for item in self._automaton.items_of[window]
                    ),
                }
            )
            for existing_ids, matched_windows in zip(
                batch["item_ids"].to_pylist(), windows_by_row
            )
        ]
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": sum_span_lengths(starts, ends, words.bounds),
            "spans": build_span_lists(starts, ends, words.bounds),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "text": remove_word_spans(batch["text"], words, starts, ends),
        }

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row, start and tokens of each run of in-vocabulary words long enough to contain a match.

        An out-of-vocabulary word resets the automaton, so the words between runs can be skipped.
        """
        tokens = lookup_indices(words.cells(), self._vocabulary)
        is_start = is_run_start(tokens >= 0)
        is_start[words.bounds[words.bounds < len(tokens)]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(tokens))
        is_candidate = (tokens[starts] >= 0) & (lengths >= self._shortest)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        for row, start, length in zip(
            find_row_indices(starts, words.bounds).tolist(),
            starts.tolist(),
            lengths.tolist(),
        ):
            yield row, start, tokens[start : start + length].tolist()
