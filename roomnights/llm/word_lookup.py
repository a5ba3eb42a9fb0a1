"""Map over tokenized texts, with each word's value taken from a lookup table of any size.

A small table is shipped to every task. A larger one is hash-partitioned into buckets by word: each text slice's
distinct words are looked up by bucket, and the results are joined back to it. Both strategies give the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from roomnights.llm.arrays import (
    sizes_to_offsets,
    distinct,
    lookup_indices,
    concat_ranges,
    row_sums,
    mix64,
    iter_text_slices,
    unpack_binary,
)
from roomnights.llm.documents import shuffle_partitions
from roomnights.llm.packed import (
    checkpoint_blobs,
    deflate,
    compress_words,
    iter_rows,
    inflate,
    decompress_words,
)
from roomnights.llm.words import split_words

# Byte budget per word, so that the word-count limit for shipping a table to tasks also bounds its size in bytes.
LISTED_WORD_BYTES = 64
BUCKET_BYTES = 2 << 20
WORDS_PER_PROBE = 500_000

_POSITION_WEIGHTS = mix64(np.arange(1, 257, dtype=np.uint64))


class WordSlice(NamedTuple):
    """A batch of complete texts, tokenized and dictionary-encoded."""

    doc_ids: pa.Array
    bounds: np.ndarray  # text offsets, in words
    which: np.ndarray  # vocabulary index of each word
    values: np.ndarray  # lookup value of each distinct word
    vocabulary: pa.Array | None  # distinct words, if requested


def map_with_word_values(
    texts: DataFrame,
    byte_map: bytes,
    lookup_df: DataFrame,
    default_fn: Callable[[pa.Array], np.ndarray | int],
    map_fn: Callable[[WordSlice], pa.RecordBatch],
    schema: str,
    max_broadcast_words: int,
    with_vocabulary: bool = False,
    by_length: bool = False,
) -> DataFrame:
    """Apply ``map_fn`` to each slice of ``doc_id`` and binary ``text``, returning rows that match ``schema``.

    ``lookup_df`` has one non-negative ``value`` per ``word``; ``default_fn`` supplies values for missing words.
    A table of up to ``max_broadcast_words`` is shipped to the tasks, which avoids a shuffle. ``by_length`` groups
    texts of similar length into the same slice.

    With ``with_vocabulary``, slices are materialized only as shuffle output. If part of it is lost, ``texts`` must
    be recomputed in the same order, as file sources are; a slice whose lookup results are then missing fails the job.
    """
    lookup_df = lookup_df.select("word", col("value").cast("bigint"))
    n_words, n_bytes = lookup_df.agg(
        count("*"), coalesce(F.sum(length("word")), lit(0))
    ).first()
    sc = texts.sparkSession.sparkContext
    if max(n_words, n_bytes / LISTED_WORD_BYTES) <= max_broadcast_words:
        arrow_table = lookup_df.toArrow()
        table_words = arrow_table["word"].combine_chunks()
        table_values = arrow_table["value"].to_numpy()

        def map_with_local_lookup(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, offsets, vocabulary, word_ids in _tokenize_batches(
                batches, byte_map, by_length
            ):
                values = _lookup_values(
                    vocabulary, table_words, table_values, default_fn
                )
                yield map_fn(
                    WordSlice(
                        doc_ids,
                        offsets,
                        word_ids,
                        values,
                        vocabulary if with_vocabulary else None,
                    )
                )

        return texts.mapInArrow(map_with_local_lookup, schema)

    def encode_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, vocabulary, word_ids in _tokenize_batches(
            batches, byte_map, by_length
        ):
            # Word IDs are assigned in order of first occurrence, so a first occurrence can be encoded as zero.
            repeats = np.where(
                np.diff(np.maximum.accumulate(word_ids), prepend=-1), 0, word_ids + 1
            )
            columns = {
                "bounds": [deflate(offsets)],
                "repeats": [deflate(repeats)],
                "words": [compress_words(vocabulary)],
            }
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    **columns,
                }
            )

    def decode_and_map_slices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            repeats = inflate(row["repeats"])
            vocabulary = decompress_words(row["words"]) if with_vocabulary else None
            word_ids = np.where(repeats, repeats, np.cumsum(repeats == 0)) - 1
            values = np.full(word_ids.max(initial=-1) + 1, -1, np.int64)
            for result in row["answers"] or ():
                values[np.cumsum(inflate(result["steps"]))] = inflate(result["values"])
            if (values < 0).any():
                raise RuntimeError(
                    "The texts or their order changed while words were looked up; store them first."
                )
            yield map_fn(
                WordSlice(
                    pa.array(row["doc_ids"], "int64"),
                    inflate(row["bounds"]),
                    word_ids,
                    values,
                    vocabulary,
                )
            )

    slices = texts.mapInArrow(
        encode_slices,
        "doc_ids array<bigint>, bounds binary, repeats binary, words binary",
    )
    if with_vocabulary:
        # The lookup and the join reuse one shuffle exchange as long as both read all of its columns.
        # Hashing the words into the join key stops a recomputed slice from matching results for different words.
        join_key = shiftrightunsigned(
            xxhash64(monotonically_increasing_id(), "words"), 1
        )
        probe_df = slices = slices.withColumn("slice", join_key).repartition(
            shuffle_partitions(texts.sparkSession), "slice"
        )
    else:
        checkpoint_df = checkpoint_blobs(
            slices.withColumn("slice", monotonically_increasing_id())
        )
        probe_df = checkpoint_df.select("slice", "words")
        slices = checkpoint_df.drop("words")
    results = _lookup_by_bucket(
        probe_df,
        lookup_df,
        default_fn,
        max(sc.defaultParallelism, n_bytes // BUCKET_BYTES),
    )
    return slices.join(results.hint("shuffle_hash"), "slice", "left").mapInArrow(
        decode_and_map_slices, schema
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], byte_map: bytes, by_length: bool
) -> Iterator[tuple]:
    if by_length:
        batches = (
            batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            for batch in batches
        )
    for text_slice in iter_text_slices(batches):
        words = split_words(text_slice["text"], byte_map)
        yield text_slice["doc_id"], words.bounds, *distinct(words.cells())


def _lookup_values(
    words: pa.Array,
    table_words: pa.Array,
    table_values: np.ndarray,
    default_fn: Callable,
) -> np.ndarray:
    indices = lookup_indices(words, table_words)
    values = np.append(table_values, 0)[indices]
    values[indices < 0] = default_fn(words.filter(indices < 0))
    return values


def _group_by_bucket(
    words: pa.Array, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty hash bucket with the indices of its words in ascending order."""
    data, offsets = unpack_binary(words)
    hashes = mix64(
        row_sums(
            data * _POSITION_WEIGHTS[concat_ranges(0, np.diff(offsets)) & 255], offsets
        )
    )
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order, offsets = np.argsort(buckets, kind="stable"), sizes_to_offsets(
        np.bincount(buckets)
    )
    return (
        (bucket, order[offsets[bucket] : offsets[bucket + 1]])
        for bucket in np.flatnonzero(np.diff(offsets))
    )


def _lookup_by_bucket(
    slices: DataFrame, lookup_df: DataFrame, default_fn: Callable, n_buckets: int
) -> DataFrame:
    """Return per-bucket results for each non-empty slice: delta-encoded word IDs (``steps``) and their ``values``."""
    column_names = ["bucket", "slice", "words", "numbers"]

    def partition_build_side(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, values = batch["word"], batch["value"].to_numpy()
            groups = _group_by_bucket(words, n_buckets)
            if rows := [
                (
                    bucket,
                    -1,
                    compress_words(words.take(indices)),
                    deflate(values[indices]),
                )
                for bucket, indices in groups
            ]:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), column_names)

    def partition_probe_side(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words = decompress_words(row["words"])
            if rows := [
                (
                    bucket,
                    row["slice"],
                    compress_words(words.take(indices)),
                    deflate(np.diff(indices, prepend=0)),
                )
                for bucket, indices in _group_by_bucket(words, n_buckets)
            ]:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), column_names)

    def probe_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter("bucket")):
            table_words = pa.array([], pa.binary())
            table_values = np.empty(0, np.int64)
            for is_probe, side_rows in groupby(rows, lambda row: row["slice"] >= 0):
                for batch, words, offsets in _batch_rows(side_rows):
                    payloads = [row["numbers"] for row in batch]
                    if is_probe:
                        values = np.split(
                            _lookup_values(
                                words, table_words, table_values, default_fn
                            ),
                            offsets[1:-1],
                        )
                        slice_ids = [row["slice"] for row in batch]
                        yield pa.record_batch(
                            {
                                "slice": slice_ids,
                                "steps": payloads,
                                "values": list(map(deflate, values)),
                            }
                        )
                    else:
                        table_words = pa.concat_arrays([table_words, words])
                        table_values = np.concatenate(
                            [table_values, *map(inflate, payloads)]
                        )

    schema = "bucket bigint, slice bigint, words binary, numbers binary"
    bucketed_df = lookup_df.mapInArrow(partition_build_side, schema).union(
        slices.mapInArrow(partition_probe_side, schema)
    )
    # Lookup table rows have slice -1, so they sort before the probe rows in each bucket.
    bucketed_df = bucketed_df.repartition(n_buckets, "bucket").sortWithinPartitions(
        "bucket", "slice"
    )
    results = bucketed_df.mapInArrow(
        probe_buckets, "slice bigint, steps binary, values binary"
    )
    return results.groupBy("slice").agg(
        collect_list(struct("steps", "values")).alias("answers")
    )


def _batch_rows(
    rows: Iterable[dict],
) -> Iterator[tuple[list[dict], pa.Array, np.ndarray]]:
    """Yield row batches of about ``WORDS_PER_PROBE`` words, with the concatenated words and per-row offsets."""
    rows = iter(rows)
    while True:
        batch, words, n_words = [], [], 0
        while n_words < WORDS_PER_PROBE and (row := next(rows, None)):
            batch.append(row)
            words.append(decompress_words(row["words"]))
            n_words += len(words[-1])
        if not batch:
            return
        yield batch, pa.concat_arrays(words), sizes_to_offsets(list(map(len, words)))
