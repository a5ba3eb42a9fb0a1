"""Test SimHash grouping and BK-tree search against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roomnights.llm import bk_trees, simhash
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_row_multiset, get_executed_plan, make_dataframe


def compute_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(one: int, other: int) -> int:
    return ((one ^ other) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: frozenset(members) for node, members in components.items()}


def find_components_within_radius(values, radius: int) -> dict[int, frozenset]:
    return find_connected_components(
        values, (pair for pair in combinations(values, 2) if distance(*pair) <= radius)
    )


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(900)
    )
    return sorted({to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = []
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].upper(), "two words", "Two\nWORDS", *[texts[-1]] * 40]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *(row[:2] for row in make_edge_case_rows(5000)),
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    components = find_components_within_radius({value for _, value in fingerprints}, 3)
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    corpus = documents(spark, rows)
    assert to_row_multiset(simhash.near_duplicate_groups(corpus)) == Counter(
        (*row, get_min_doc_id(row[1])) for row in fingerprints
    )
    deduplicated_df = simhash.drop_near_duplicates(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    actual = Counter(
        (row.doc_id, components[compute_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        {(get_min_doc_id(value), members) for value, members in components.items()}
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark)).count() == 0


@pytest.mark.parametrize(
    ("radius", "max_tree_nodes", "broadcast"), [(3, 100, True), (1, 4096, False)]
)
def test_spanning_edges_preserve_components_with_skewed_shards(
    spark, monkeypatch, radius, max_tree_nodes, broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", 10**6 * broadcast)
    values = make_clustered_fingerprints()
    fingerprints_df = make_dataframe(spark, {"fingerprint": "bigint"}, zip(values))
    edges_df = simhash.find_spanning_edges(fingerprints_df, radius, max_tree_nodes)
    assert find_connected_components(
        values, edges_df.collect()
    ) == find_components_within_radius(values, radius)
    assert not broadcast or "BroadcastHashJoin" in get_executed_plan(edges_df)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_search_returns_exactly_same_shard_nodes_within_radius(radius):
    values = np.array(make_clustered_fingerprints())
    forest = bk_trees.build_forest(values % 3, values)
    parents, edge_distances = np.divmod(forest.edges, 65)
    parent_values = forest.fingerprints[parents].tolist()
    child_values = forest.fingerprints[forest.children].tolist()
    assert edge_distances.tolist() == list(map(distance, parent_values, child_values))
    matches = Counter(
        pair
        for queries, nodes in bk_trees.search_forest(forest, values % 3, values, radius)
        for pair in zip(values[queries].tolist(), forest.fingerprints[nodes].tolist())
    )
    values = values.tolist()
    assert matches == Counter(
        (a, b)
        for a in values
        for b in values
        if a % 3 == b % 3 and distance(a, b) <= radius
    )
