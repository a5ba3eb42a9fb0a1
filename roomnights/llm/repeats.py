"""Shared Spark plan for both exact deduplicators: co-locate all identical windows of a corpus in one index.

The corpus is too large to index in one task, and comparing all partitions pairwise is quadratic. Instead, text is
split into pieces (see the ``pieces`` module) and partitioned across the indexes by content:

1. Shuffle documents once into *blocks* of about two megabytes.
2. Count anchors globally. A piece with a unique anchor contains no duplicates and is not shuffled.
3. Shuffle the other pieces to their anchor's *bucket*, where the deduplicator's index checks each window.
4. Return the match results to the blocks and remove the duplicate spans from their documents.

Hashes are used only for partitioning; matching compares the text itself. Frequent passages do not cause skew:
each block deduplicates its pieces before sending them, and pieces with a *hot* anchor are partitioned by window.
Rows with the same id and text would share a block, so a duplicate group larger than a block is reduced to two rows.
Records are packed into one row (a *packet*) per sender and receiver. Every stage is a pure function of its group,
so Spark can recompute any of them after losing an executor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from roomnights.llm.arrays import (
    sizes_to_offsets,
    distinct,
    merge_spans,
    is_run_start,
    pack_binary,
    concat_ranges,
    find_row_indices,
    row_sums,
    unpack_binary,
)
from roomnights.llm.documents import (
    DOCUMENT_KEY,
    shuffle_partitions,
    text_bytes,
    with_document_key,
)
from roomnights.llm.pieces import (
    DUPLICATE_DTYPE,
    MAX_WINDOWS,
    TokenSequence,
    split_into_pieces,
    subdivide_pieces,
    deduplicate_pieces,
)
from roomnights.operators.keyed import (
    join_dimension_null_safe,
    top_n_per_group,
    anti_join_null_safe,
)
from roomnights.session import checkpointed

_ALONE, _SHARED, _CROWDED = range(3)
NULL_DOC_ID = np.iinfo(np.int64).max

_COUNTS_SCHEMA = "bucket int, block int, anchors binary, counts binary"
_ANCHOR_STATUS_SCHEMA = "bucket int, block int, standings binary"
_ROUTING_SCHEMA = "block int, starts binary, piece_copies binary, window_copies binary"
_PIECES_SCHEMA = (
    f"{_ROUTING_SCHEMA}, bucket int, content binary, sizes binary, windows binary, routes binary, "
    "owners binary, places binary"
)
_MATCH_RESULTS_SCHEMA = f"{_ROUTING_SCHEMA}, verdicts binary"

# Takes a block and the start and end token offsets of its duplicate spans; returns one row per input row, in order.
SpanRemover = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


class Candidates(NamedTuple):
    """Distinct pieces covering every occurrence of their windows in the corpus, with metadata from their source blocks."""

    content: pa.Array
    piece: (
        np.ndarray
    )  # index into ``content``; this and the following fields have one entry per received piece
    windows: np.ndarray
    owners: np.ndarray  # minimum doc_id containing the piece in the source block
    places: np.ndarray  # occurrences of the piece in that block, capped at 2


@dataclass(frozen=True)
class RepeatRule:
    """Duplicate matching criteria and the index used to find matches."""

    window: int
    gram: int  # tokens per anchor: longer n-grams give fewer chance matches but more pieces
    spare_first: bool  # whether to match only against occurrences with a smaller doc_id
    read_units: Callable[[pa.ChunkedArray], TokenSequence]
    judge: Callable[
        [Candidates], np.ndarray
    ]  # returns a duplicate flag for each window of each received piece


@dataclass(frozen=True)
class TaskSizes:
    """Partition and batch size settings. These do not affect results."""

    block_bytes: int = 2 << 20
    blocks_per_bucket: int = 4
    index_bytes: int = 1 << 15
    crowd: int = 4096  # occurrence count above which an anchor is treated as a hot key


def remove_repeats(
    documents: DataFrame,
    rule: RepeatRule,
    remove_spans: SpanRemover,
    schema: str,
    sizes: TaskSizes,
) -> DataFrame:
    """Find duplicate spans and apply ``remove_spans`` to every row's ``doc_id`` and ``text``. ``schema`` must include the id."""
    texts = with_document_key(
        documents.select(col("doc_id").cast("bigint"), "text"), text_bytes()
    )
    key_stats = texts.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("rows"), F.sum(length("text") + 8).alias("bytes")
    )
    is_skewed = (col("rows") > 2) & (col("bytes") > sizes.block_bytes)
    shuffle_bytes = when(is_skewed, 2 * expr("bytes div rows")).otherwise(col("bytes"))
    total_bytes, n_skewed_keys = key_stats.agg(
        zeroifnull(F.sum(shuffle_bytes)), count_if(is_skewed)
    ).first()
    if n_skewed_keys == 0:
        return _remove_repeats_by_block(
            texts, total_bytes, rule, remove_spans, schema, sizes
        ).drop(DOCUMENT_KEY[1])

    # A third identical row cannot change the result, so process two rows per skewed key and join the result back to all.
    skewed_keys = checkpointed(key_stats.filter(is_skewed).select(*DOCUMENT_KEY))
    skewed_df = join_dimension_null_safe(texts, skewed_keys, DOCUMENT_KEY, "left_semi")
    representatives = top_n_per_group(skewed_df, DOCUMENT_KEY, ["text"], 2).drop(
        "position"
    )
    reduced_df = checkpointed(
        anti_join_null_safe(texts, skewed_keys, DOCUMENT_KEY).unionByName(
            representatives
        )
    )
    results = top_n_per_group(
        _remove_repeats_by_block(
            reduced_df, total_bytes, rule, remove_spans, schema, sizes
        ),
        DOCUMENT_KEY,
        DOCUMENT_KEY,
        1,
    ).drop("position")
    return join_dimension_null_safe(
        texts.select(*DOCUMENT_KEY), results, DOCUMENT_KEY
    ).drop(DOCUMENT_KEY[1])


def _remove_repeats_by_block(
    texts: DataFrame,
    total_bytes: int,
    rule: RepeatRule,
    remove_spans: SpanRemover,
    schema: str,
    sizes: TaskSizes,
) -> DataFrame:
    """Run the four deduplication stages on keyed ``texts``, preserving the document keys in the result."""
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_blocks = max(n_partitions, total_bytes // sizes.block_bytes)
    stages = _DedupStages(
        rule, sizes, n_buckets=max(n_partitions, n_blocks // sizes.blocks_per_bucket)
    )

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        """Group by block or bucket id, assigning ids to partitions round-robin; hashing so few keys would cause skew."""
        # Fresh column ids avoid ambiguity between the two sides of a cogroup, which both derive from the blocks.
        return (
            df.toDF(*df.columns)
            .repartitionById(max(n_partitions, n_blocks // 64), key)
            .groupBy(key)
        )

    def deduplicate_block(block: pa.Table, match_results: pa.Table) -> pa.Table:
        block = _sort_block(block)
        return remove_spans(
            block, *stages.repeated_runs(block, match_results)
        ).append_column(DOCUMENT_KEY[1], block[DOCUMENT_KEY[1]])

    # All three consumers of the blocks reuse the same shuffle.
    blocks = texts.withColumn(
        "block", pmod(xxhash64(*DOCUMENT_KEY), lit(n_blocks)).cast("int")
    )
    counts = partition_and_group(blocks, "block").applyInArrow(
        lambda block: stages.count_anchors(block), _COUNTS_SCHEMA
    )
    anchor_statuses = partition_and_group(counts, "bucket").applyInArrow(
        lambda packets: stages.take_census(packets), _ANCHOR_STATUS_SCHEMA
    )
    pieces = partition_and_group(blocks, "block").cogroup(
        partition_and_group(anchor_statuses, "block")
    )
    pieces = pieces.applyInArrow(
        lambda block, status_packets: stages.send_pieces(block, status_packets),
        _PIECES_SCHEMA,
    )
    match_results = partition_and_group(pieces, "bucket").applyInArrow(
        lambda packets: stages.judge_pieces(packets), _MATCH_RESULTS_SCHEMA
    )
    blocks_with_matches = partition_and_group(blocks, "block").cogroup(
        partition_and_group(match_results, "block")
    )
    return blocks_with_matches.applyInArrow(
        deduplicate_block, f"{schema}, {DOCUMENT_KEY[1]} bigint"
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically, so that token offsets are consistent across stages."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_doc_ids_at(
    block: pa.Table, tokens: TokenSequence, positions: np.ndarray
) -> np.ndarray:
    return (
        block["doc_id"]
        .fill_null(NULL_DOC_ID)
        .to_numpy()[find_row_indices(positions, tokens.bounds)]
    )


def _compress(blobs: pa.Array) -> pa.Array:
    """Compress blobs with zstd. Overlapping pieces dominate shuffle size, and Spark's default codec barely shrinks text."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(map(compressor.compress, blobs.to_pylist()), pa.binary())


def _decompress(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())),
        np.uint8,
    )


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side deduplication stages, each processing one block or one bucket."""

    rule: RepeatRule
    sizes: TaskSizes
    n_buckets: int

    def count_anchors(self, block: pa.Table) -> pa.Table:
        tokens = self.rule.read_units(_sort_block(block)["text"])
        pieces = split_into_pieces(tokens, self.rule.window, self.rule.gram)
        occurrences = np.concatenate(
            (pieces["anchor"], pieces["anchor"][pieces["periodic"]])
        )
        anchors, counts = np.unique(occurrences, return_counts=True)
        routing, bounds = self._address(block, anchors)
        # The bucket represents an anchor's high bits, so send only the low 32; collisions only cause extra shuffle traffic.
        payload = {
            "anchors": pack_binary(anchors.astype(np.uint32), bounds),
            "counts": pack_binary(counts.astype(np.uint32), bounds),
        }
        return pa.table(routing | payload)

    def take_census(self, packets: pa.Table) -> pa.Table:
        anchors, bounds = unpack_binary(packets["anchors"], np.uint32)
        _, anchor_indices = np.unique(anchors, return_inverse=True)
        totals = np.bincount(
            anchor_indices, unpack_binary(packets["counts"], np.uint32)[0]
        )
        statuses = np.select(
            [totals == 1, totals <= self.sizes.crowd], [_ALONE, _SHARED], _CROWDED
        ).astype(np.uint8)
        return packets.select(["bucket", "block"]).append_column(
            "standings", pack_binary(statuses[anchor_indices], bounds)
        )

    def send_pieces(self, block: pa.Table, status_packets: pa.Table) -> pa.Table:
        block = _sort_block(block)
        window_size = self.rule.window
        tokens = self.rule.read_units(block["text"])
        pieces = split_into_pieces(tokens, window_size, self.rule.gram)
        # Statuses line up with the block's distinct anchors, in the order ``count_anchors`` emitted them.
        anchors, anchor_indices = np.unique(pieces["anchor"], return_inverse=True)
        statuses, _ = unpack_binary(status_packets.sort_by("bucket")["standings"])

        pieces, content, duplicate_pieces = deduplicate_pieces(
            tokens, pieces[statuses[anchor_indices] != _ALONE], window_size
        )
        is_hot = np.isin(pieces["anchor"], anchors[statuses == _CROWDED])
        hot_windows, hot_content, duplicate_windows = deduplicate_pieces(
            tokens, subdivide_pieces(pieces[is_hot], 1), window_size
        )
        hot_windows["anchor"] = np.fromiter(
            map(xxhash.xxh64_intdigest, hot_content.to_pylist()), np.uint64
        )

        pieces = np.concatenate((pieces[~is_hot], hot_windows))
        order = np.argsort(pieces["anchor"], kind="stable")
        pieces = pieces[order]
        data, data_bounds = unpack_binary(
            pa.concat_arrays([content.filter(~is_hot), hot_content]).take(order)
        )
        occurrence_counts = np.ones(len(tokens.symbols), np.uint8)
        for duplicates in (duplicate_pieces, duplicate_windows):
            occurrence_counts[
                concat_ranges(duplicates["original"], duplicates["windows"])
            ] = 2

        routing, bounds = self._address(block, pieces["anchor"])
        # Duplicates are resolved later from their originals' results. Attach them to one packet, which varies by block.
        is_after_target = np.arange(len(bounds)) > block["block"][0].as_py() % max(
            len(bounds) - 1, 1
        )
        payload = {
            "starts": pack_binary(pieces["start"].astype(np.uint32), bounds),
            "piece_copies": pack_binary(
                duplicate_pieces, is_after_target * len(duplicate_pieces)
            ),
            "window_copies": pack_binary(
                duplicate_windows, is_after_target * len(duplicate_windows)
            ),
            "content": _compress(pack_binary(data, data_bounds[bounds])),
            "sizes": pack_binary(np.diff(data_bounds).astype(np.uint32), bounds),
            "windows": pack_binary(pieces["windows"].astype(np.uint8), bounds),
            "routes": pack_binary(pieces["anchor"].astype(np.uint32), bounds),
            "owners": pack_binary(
                _get_doc_ids_at(block, tokens, pieces["start"]), bounds
            ),
            "places": pack_binary(occurrence_counts[pieces["start"]], bounds),
        }
        return pa.table(routing | payload)

    def judge_pieces(self, packets: pa.Table) -> pa.Table:
        sizes, bounds = unpack_binary(packets["sizes"], np.uint32)
        routing_keys, _ = unpack_binary(packets["routes"], np.uint32)
        min_doc_ids, _ = unpack_binary(packets["owners"], np.int64)
        occurrence_counts, _ = unpack_binary(packets["places"])
        window_counts = unpack_binary(packets["windows"])[0].astype(np.int64)
        content, piece_ids = distinct(
            pack_binary(_decompress(packets["content"]), sizes_to_offsets(sizes))
        )

        # Index about ``index_bytes`` of distinct pieces per batch, never splitting a routing key across batches.
        order = np.argsort(routing_keys, kind="stable")
        distinct_bytes = sizes * is_run_start(np.maximum.accumulate(piece_ids))
        key_offsets = np.maximum.accumulate(
            sizes_to_offsets(distinct_bytes[order])[:-1]
            * is_run_start(routing_keys[order])
        )
        match_masks = np.zeros(len(piece_ids), "<u4")
        for batch in np.split(
            order,
            np.flatnonzero(is_run_start(key_offsets // self.sizes.index_bytes))[1:],
        ):
            distinct_ids, piece_indices = np.unique(
                piece_ids[batch], return_inverse=True
            )
            candidates = Candidates(
                content.take(distinct_ids),
                piece_indices,
                window_counts[batch],
                min_doc_ids[batch],
                occurrence_counts[batch],
            )
            bits = self.rule.judge(candidates).astype(np.int64) << concat_ranges(
                0, candidates.windows
            )
            match_masks[batch] = row_sums(bits, sizes_to_offsets(candidates.windows))
        routing = packets.select(["block", "starts", "piece_copies", "window_copies"])
        return routing.append_column("verdicts", pack_binary(match_masks, bounds))

    def repeated_runs(
        self, block: pa.Table, match_results: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = self.rule.read_units(block["text"])
        starts, _ = unpack_binary(match_results["starts"], np.uint32)
        bits = np.unpackbits(
            unpack_binary(match_results["verdicts"])[0], bitorder="little"
        )
        piece_indices, window_offsets = np.divmod(np.flatnonzero(bits), MAX_WINDOWS)
        is_repeated = np.zeros(len(tokens.symbols), bool)
        is_repeated[starts[piece_indices] + window_offsets] = True
        for col_name in ("window_copies", "piece_copies"):
            duplicates, _ = unpack_binary(match_results[col_name], DUPLICATE_DTYPE)
            is_later_doc = _get_doc_ids_at(
                block, tokens, duplicates["start"]
            ) > _get_doc_ids_at(block, tokens, duplicates["original"])
            is_local_match = np.repeat(
                is_later_doc | (not self.rule.spare_first), duplicates["windows"]
            )
            is_original_repeated = is_repeated[
                concat_ranges(duplicates["original"], duplicates["windows"])
            ]
            is_repeated[concat_ranges(duplicates["start"], duplicates["windows"])] = (
                is_local_match | is_original_repeated
            )
        window_starts = np.flatnonzero(is_repeated)
        return merge_spans(
            window_starts, window_starts + self.rule.window, tokens.bounds
        )

    def _address(
        self, block: pa.Table, anchors: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Split sorted ``anchors`` into packets; return each packet's target bucket and source block, and the packet boundaries."""
        buckets = ((anchors >> 32) * np.uint64(self.n_buckets) >> 32).astype(np.int32)
        packet_starts = np.flatnonzero(is_run_start(buckets))
        routing = {
            "bucket": buckets[packet_starts],
            "block": np.full(len(packet_starts), block["block"][0].as_py(), np.int32),
        }
        return routing, np.append(packet_starts, len(anchors))
