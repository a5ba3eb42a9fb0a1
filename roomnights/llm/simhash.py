"""Near-duplicate detection by SimHash (Charikar, 2002), searched with BK-trees.

Fingerprints are deduplicated first, so a group of exact copies needs only one node. The distinct fingerprints
are assigned to overlapping *shards* such that any two within the Hamming radius share one (Manku et al., 2007).
Each shard gets a BK-tree, and the trees are sent to the tasks that hold the queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roomnights.llm import bk_trees
from roomnights.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    iter_text_slices,
)
from roomnights.llm.documents import (
    DOCUMENT_KEY,
    lookup_documents,
    shuffle_partitions,
    text_bytes,
    with_document_key,
)
from roomnights.llm.words import LOWER_CASE, split_words
from roomnights.operators.components import connected_components
from roomnights.operators.keyed import join_dimension
from roomnights.session import checkpointed

HASH_SEED = 42
MAX_TREE_NODES = 1 << 13
GROVE_NODES = 1 << 16
QUERY_BATCHES_PER_GROVE = 4
# 16 MB of trees. Larger indexes are never collected for a broadcast; trees reach their queries by a shuffle join.
MAX_BROADCAST_NODES = 1 << 19

_GROVES = "grove bigint, " + ", ".join(
    f"{name} binary" for name in bk_trees.BKForest._fields
)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Each output row has ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, the minimum id in its group.
    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is one shingle;
    a null or wordless text has fingerprint 0 and is matched like any other. Long texts are not truncated.

    Duplicate rows are preserved. Rows with a null id are grouped too, but ``component_id`` is null only if the
    group has no other id. Other columns are ignored, and empty input returns an empty result.
    """
    grouped_df = _with_representatives(documents, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the full row with the minimum ``doc_id`` from each of the ``near_duplicate_groups``.

    Ties on the id are broken by content, so the result does not depend on row order.
    """
    representatives = (
        _with_representatives(documents, shingle_words, max_distance)
        .select("leader.*")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return lookup_documents(documents, representatives)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key and ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = with_document_key(documents, text_bytes())

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield batch.select(DOCUMENT_KEY).append_column(
                "fingerprint", pa.array(_simhash(batch["text"], shingle_words))
            )

    return texts.mapInArrow(
        compute_fingerprints,
        texts.select(*DOCUMENT_KEY).schema.add("fingerprint", "long"),
    )


def find_spanning_edges(
    values: DataFrame, max_distance: int, max_tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span their near-duplicate components.

    The connected components are the same as if all pairs within ``max_distance`` bits were linked.
    Each task reduces the matches it finds to a spanning forest, so a dense cluster never yields all its pairs.
    """
    if not 0 <= max_distance < min(64, max_tree_nodes.bit_length()):
        raise ValueError(
            "max_distance must be at least 0, and 2 ** max_distance at most max_tree_nodes"
        )
    members = _shard_fingerprints(values, max_distance, max_tree_nodes)
    n_nodes = members.count()
    n_forests = max(shuffle_partitions(values.sparkSession), n_nodes // GROVE_NODES)
    members = members.withColumn("grove", pmod("shard", lit(n_forests)))

    forests = members.groupBy("grove").applyInArrow(_build_search_forest, _GROVES)
    batch_id = pmod(xxhash64("fingerprint"), lit(QUERY_BATCHES_PER_GROVE))
    queries = members.groupBy("grove", batch_id).agg(
        collect_list(struct("shard", "fingerprint")).alias("queries")
    )
    joined_df = queries.join(
        broadcast(forests) if n_nodes <= MAX_BROADCAST_NODES else forests, "grove"
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arrays = (
                    np.frombuffer(batch[name][row].as_py(), np.int64)
                    for name in bk_trees.BKForest._fields
                )
                shards, query_hashes = (
                    field.to_numpy() for field in batch["queries"][row].values.flatten()
                )
                yield _link_matches(
                    bk_trees.BKForest(*arrays), shards, query_hashes, max_distance
                )

    return joined_df.mapInArrow(find_edges, "one bigint, other bigint")


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its group's representative as ``leader``."""
    hashed_df = checkpointed(fingerprints(documents, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY)
    values = checkpointed(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_spanning_edges(values, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = checkpointed(values.join(components, "fingerprint"))
    representatives = join_dimension(
        members,
        members.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    lookup_df = values.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return join_dimension(
        hashed_df,
        lookup_df.select("fingerprint", coalesce("leader", "first").alias("leader")),
        "fingerprint",
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, LOWER_CASE)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = (
        words.offsets[
            first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    data = words.data.tobytes()
    digests = (
        xxh64_intdigest(data[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    bounds = sizes_to_offsets(n_shingles)
    result = np.zeros(len(texts), np.int64)
    for bit in range(64):
        result |= (2 * row_sums(hashes >> bit & 1, bounds) > n_shingles).astype(
            np.int64
        ) << bit
    return result


def _shard_fingerprints(
    values: DataFrame, max_distance: int, max_tree_nodes: int
) -> DataFrame:
    """Return (``shard``, ``fingerprint``) pairs, with two to ``max_tree_nodes`` fingerprints in every shard.

    A shard's members agree on the bits of a mask. If the remaining bits are split into ``max_distance`` + 1
    bands, any two members within that distance also agree on at least one band. Oversized shards are split
    this way until they fit, so tree size stays bounded as the corpus grows and no match is lost.
    """
    oversized_df, masks = values.select(
        "fingerprint", lit(0).cast("bigint").alias("mask")
    ), [0]
    final_shards = []
    while masks:
        members = oversized_df.select(
            "fingerprint", explode(_extend_masks(masks, max_distance + 1)).alias("mask")
        )
        members = members.withColumn(
            "shard", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        sizes = (
            members.groupBy("shard").agg(count("*").alias("size")).filter("size > 1")
        )
        members = checkpointed(join_dimension(members, sizes, "shard", "inner"))
        final_shards.append(
            members.filter(col("size") <= max_tree_nodes).select("shard", "fingerprint")
        )
        oversized_df = (
            members.filter(col("size") > max_tree_nodes)
            .select("fingerprint", "mask")
            .distinct()
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
    return reduce(DataFrame.unionByName, final_shards)


def _extend_masks(masks: Iterable[int], n_bands: int) -> Column:
    """Return an array of ``n_bands`` masks, each extending the row's ``mask`` with one band of its unset bits.

    The row's ``mask`` must be one of ``masks``.
    """
    entries = []
    for mask in masks:
        # The highest bit is the sign bit of a Spark bigint.
        unset_bits = [
            bit
            for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
            if not mask & bit
        ]
        extended_masks = ", ".join(
            f"{mask | sum(unset_bits[band::n_bands])}L" for band in range(n_bands)
        )
        entries.append(f"{mask}L, array({extended_masks})")
    return expr(f"map({', '.join(entries)})[mask]")


def _build_search_forest(members: pa.Table) -> pa.Table:
    forest = bk_trees.build_forest(
        members["shard"].to_numpy(), members["fingerprint"].to_numpy()
    )
    arrays = {name: [values.tobytes()] for name, values in forest._asdict().items()}
    return pa.table({"grove": members["grove"][:1], **arrays})


def _link_matches(
    grove: bk_trees.BKForest,
    shards: np.ndarray,
    query_hashes: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Search the forest and merge each query with its matches by union-find; queries are indexed after the nodes."""
    n_nodes = len(grove.fingerprints)
    root = np.arange(n_nodes + len(query_hashes))
    for queries, nodes in bk_trees.search_forest(
        grove, shards, query_hashes, max_distance
    ):
        while (is_disjoint := root[queries + n_nodes] != root[nodes]).any():
            queries = queries[is_disjoint]
            nodes = nodes[is_disjoint]
            query_roots = root[queries + n_nodes]
            node_roots = root[nodes]
            np.minimum.at(
                root,
                np.maximum(query_roots, node_roots),
                np.minimum(query_roots, node_roots),
            )
            while (root[root] != root).any():
                root = root[root]
    # Every query is also a node and matches itself, so only the edges between nodes are needed.
    non_roots = np.flatnonzero(root[:n_nodes] != np.arange(n_nodes))
    return pa.record_batch(
        {
            "one": grove.fingerprints[non_roots],
            "other": grove.fingerprints[root[non_roots]],
        }
    )
