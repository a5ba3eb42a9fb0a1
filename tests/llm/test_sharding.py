"""Test minimax sharding against a dynamic programming reference implementation."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from roomnights.llm.sharding import (
    SLOTS_PER_RUN,
    assign_shards,
    plan_shards,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def digest(text: str | None) -> bytes:
    return hashlib.sha256((text or "").encode()).digest()


def compute_min_shard_capacity(rows: list[tuple], n_shards: int) -> int:
    sizes = Counter()
    for _, text in rows:
        sizes[digest(text)] += len((text or "").encode()) + 1
    offsets = [0, *accumulate(size for _, size in sorted(sizes.items()))]
    best = offsets
    for _ in range(n_shards - 1):
        best = [
            min(max(best[split], end - offsets[split]) for split in range(i + 1))
            for i, end in enumerate(offsets)
        ]
    return best[-1]


def make_corpus_rows(kind: str) -> list[tuple]:
    rng = random.Random(kind)
    texts = [
        generate_text(rng, rng.randint(1, 90))
        for _ in range(3 if kind == "few" else 200)
    ]
    texts += rng.choices(texts, k=len(texts) // 3) + [generate_text(rng, 50)] * (
        150 if kind == "hot" else 0
    )
    return [
        *enumerate(texts),
        *(row[:2] for row in make_edge_case_rows() if kind == "odd"),
    ]


@pytest.mark.parametrize(
    ("kind", "n_shards"), [("even", 8), ("even", 1), ("hot", 8), ("odd", 5), ("few", 8)]
)
def test_shards_have_contiguous_ranges_consecutive_slots_and_minimal_capacity(
    spark, kind, n_shards
):
    rows = make_corpus_rows(kind)
    result = assign_shards(documents(spark, rows), n_shards).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in result) == Counter(
        (i, len(data) + 1, zlib.crc32(data)) for i, data in encoded
    )

    digests = {zlib.crc32(data): hashlib.sha256(data).digest() for _, data in encoded}
    assigned = sorted({(digests[row.text_crc32], row.shard) for row in result})
    assert len(assigned) == len(digests) and [shard for _, shard in assigned] == sorted(
        shard for _, shard in assigned
    )
    shards = defaultdict(list)
    for row in result:
        shards[row.shard].append(row)
    assert shards.keys() <= set(range(n_shards)) and (
        kind in ("few", "odd") or len(shards) == n_shards
    )
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert max(
        sum(row["size"] for row in shard_rows) for shard_rows in shards.values()
    ) == compute_min_shard_capacity(rows, n_shards)


def test_write_shards_writes_rows_in_slot_order(spark, tmp_path):
    rows = make_corpus_rows("even")
    corpus = documents(spark, rows)
    write_shards(corpus, 3, str(tmp_path / "shards"))
    written = [
        (int(path.parent.name.removeprefix("shard=")), row["doc_id"], row["text"])
        for path in sorted((tmp_path / "shards").glob("*/*.parquet"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assigned = assign_shards(corpus, 3).orderBy("shard", "slot").collect()
    assert written == [(row.shard, *rows[row.doc_id]) for row in assigned]
    assert plan_shards(corpus, 3).capacity == compute_min_shard_capacity(rows, 3)


def test_hot_key_slots_are_generated_across_multiple_tasks(spark):
    rows = [*make_corpus_rows("even"), *[(None, "again")] * (6 * SLOTS_PER_RUN + 5)]
    result = (
        assign_shards(documents(spark, rows), 2)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    shards = [[row for row in result if row.shard == shard] for shard in range(2)]
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    assert max(
        sum(row["size"] for row in shard_rows) for shard_rows in shards
    ) == compute_min_shard_capacity(rows, 2)
    assert len({row.task for row in result if row.doc_id is None}) > 2


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark), 8).count() == 0
