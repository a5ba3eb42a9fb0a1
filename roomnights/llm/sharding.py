"""Range-partition a corpus into shards, minimizing the largest shard for a fixed order of groups.

Identical texts form one group, which is never split across shards. Groups are sorted by their SHA-256, which
shuffles the corpus, and the leading bits of that hash bucket them into about sqrt(n) *pages*.
A binary search finds the minimum capacity at which a greedy pass fits the corpus into the requested shards.
That pass uses page totals to skip whole pages, and fetches from Spark only those that contain a split point.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    crc32,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from roomnights.llm.documents import shuffle_partitions, text_bytes
from roomnights.llm.running_totals import with_exclusive_running_total
from roomnights.session import checkpointed

PAGES_PER_FETCH = 16
# Maximum number of group boundaries cached on the Spark driver from earlier fetches.
MAX_CACHE_SIZE = 1 << 20
# Maximum number of slots that a task explodes at a time for one duplicated row.
SLOTS_PER_RUN = 1 << 12


@dataclass(frozen=True)
class ShardPlan:
    """The minimum size of the largest shard, and the split points: the last group hash of each non-final shard."""

    capacity: int
    cuts: list[bytes]


def assign_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, zero-based ``shard``, and ``slot`` within that shard.

    A row's size is the UTF-8 byte length of its full text plus one for a separator. Slots are consecutive
    from 0 and ordered by a hash of id and text, so duplicate texts are spread across their shard and across
    the tasks that number them. Rows with the same id and text are counted before any shuffle and get
    consecutive slots.

    Null text is treated as empty. Duplicate rows and null ids get their own slots. With fewer groups than
    shards, some shards stay empty. Other columns are ignored, and empty input returns an empty result.
    """
    df = documents.select(
        "doc_id", *_group_and_size_columns(), crc32(text_bytes()).alias("text_crc32")
    )
    df = checkpointed(df.groupBy(*df.columns).agg(count("*").alias("times")))
    n_rows = df.count()
    plan = _build_shard_plan(
        df.withColumn("size", col("size") * col("times")), n_rows, n_shards
    )
    df = df.withColumns(
        {"shard": _shard_index(plan.cuts), "draw": _shuffle_key(col("group"))}
    )
    df = with_exclusive_running_total(
        df, "first", col("times"), ["shard"], ["draw", "doc_id", "group"], n_rows
    )

    last_slot = col("first") + col("times") - 1
    runs = df.withColumn(
        "run", explode(sequence("first", last_slot, lit(SLOTS_PER_RUN)))
    )
    runs = runs.repartition(shuffle_partitions(documents.sparkSession), "shard", "run")
    slot = explode(
        sequence("run", least(col("run") + SLOTS_PER_RUN - 1, last_slot))
    ).alias("slot")
    return runs.select("doc_id", "size", "text_crc32", "shard", slot)


def plan_shards(documents: DataFrame, n_shards: int) -> ShardPlan:
    """Compute the shard plan that ``assign_shards`` uses."""
    return _build_shard_plan(
        documents.select(*_group_and_size_columns()), documents.count(), n_shards
    )


def write_shards(documents: DataFrame, n_shards: int, path: str) -> None:
    """Write full rows as Parquet to a new directory, partitioned by ``shard``. File name order follows slot order."""
    group, _ = _group_and_size_columns()
    df = documents.drop("shard").select(struct("*").alias("row"), "doc_id", group)
    df = df.withColumns(
        {
            "shard": _shard_index(plan_shards(documents, n_shards).cuts),
            "draw": _shuffle_key(col("group")),
        }
    )
    df.orderBy("shard", "draw", "doc_id", "group").select(
        "row.*", "shard"
    ).write.partitionBy("shard").parquet(path)


def _group_and_size_columns() -> tuple[Column, Column]:
    size = (length(text_bytes()) + 1).cast("bigint")
    return unhex(sha2(text_bytes(), 256)).alias("group"), size.alias("size")


def _shuffle_key(group: Column) -> Column:
    return xxhash64("doc_id", group)


def _shard_index(splits: list[bytes], first_shard: int = 0) -> Column:
    """Build a binary decision tree for ``first_shard`` plus the number of ``splits`` below the row's ``group``."""
    if not splits:
        return lit(first_shard)
    mid = len(splits) // 2
    left = _shard_index(splits[:mid], first_shard)
    right = _shard_index(splits[mid + 1 :], first_shard + mid + 1)
    return when(col("group") <= lit(splits[mid]), left).otherwise(right)


def _build_shard_plan(df: DataFrame, n_rows: int, n_shards: int) -> ShardPlan:
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    boundaries = _GroupBoundaries(
        df.groupBy("group").agg(F.sum("size").alias("size")), n_rows
    )
    total_size = boundaries.total

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.around(offset + capacity, stride=capacity)[0]
        return offset == total_size

    avg_size = -(-total_size // n_shards)
    capacities = range(
        max(avg_size, boundaries.largest), avg_size + boundaries.largest + 1
    )
    capacity = capacities[bisect_left(capacities, True, key=is_feasible)]

    # Greedy splitting leaves all spare capacity at the end, even whole shards if one group is huge. A backward
    # greedy pass gives each split's earliest offset, and the forward pass its latest. Within those bounds,
    # choose the boundary closest to an even split of the remaining bytes.
    min_offsets = [total_size]
    for _ in range(n_shards - 1):
        min_offsets.append(
            boundaries.around(min_offsets[-1] - capacity, stride=-capacity)[1]
        )
    offset, splits = 0, []
    for shards_left in range(n_shards, 1, -1):
        target_size = (total_size - offset) // shards_left
        max_offset = boundaries.around(offset + capacity)[0]
        nearest = min(
            boundaries.around(offset + target_size, stride=target_size),
            key=lambda x: abs(x - offset - target_size),
        )
        offset = min(
            max(
                nearest, min_offsets[shards_left - 1], boundaries.around(offset + 1)[1]
            ),
            max_offset,
        )
        splits.append(boundaries.group_ending_at(offset))
    return ShardPlan(capacity, splits)


class _GroupBoundaries:
    """Byte offsets of the valid split points, loaded lazily from the groups table a few pages at a time."""

    def __init__(self, groups: DataFrame, n_rows: int):
        page_bits = n_rows.bit_length() // 2
        hash_prefix = conv(F.hex(substring("group", 1, 4)), 16, 10).cast("bigint")
        paged_df = groups.withColumn("page", shiftright(hash_prefix, 32 - page_bits))
        self._groups = checkpointed(
            paged_df.repartition("page").sortWithinPartitions("page")
        )
        page_stats = sorted(
            self._groups.groupBy("page").agg(F.sum("size"), F.max("size")).collect()
        )
        self._pages = [page for page, _, _ in page_stats]
        self._starts = [0, *accumulate(size for _, size, _ in page_stats)]
        self._fetched: dict[int, tuple[list[int], list[bytes]]] = {}
        self.total = self._starts[-1]
        self.largest = max((max_size for _, _, max_size in page_stats), default=0)

    def around(self, offset: int, stride: int = 0) -> tuple[int, int]:
        """Return the nearest boundaries at or before and at or after ``offset``.

        ``stride`` is a prefetch hint: the expected distance between successive lookups.
        """
        if not 0 < offset < self.total:
            return (min(max(offset, 0), self.total),) * 2
        ends, _ = self._page_at(offset, stride)
        return ends[bisect_right(ends, offset) - 1], ends[bisect_left(ends, offset)]

    def group_ending_at(self, boundary: int) -> bytes:
        """Return the hash of the group ending at ``boundary``, or a value lower than any hash for boundary 0."""
        if boundary == 0:
            return b""
        ends, groups = self._page_at(boundary, 0)
        return groups[bisect_left(ends, boundary) - 1]

    def _page_at(self, offset: int, stride: int) -> tuple[list[int], list[bytes]]:
        """Return the boundaries and groups of the page that contains the byte before ``offset``."""
        index = bisect_left(self._starts, offset) - 1
        if index not in self._fetched:
            prefetch_offsets = (
                offset + step * stride for step in range(PAGES_PER_FETCH)
            )
            self._fetch(
                {
                    bisect_left(self._starts, pos) - 1
                    for pos in prefetch_offsets
                    if 0 < pos <= self.total
                }
            )
        return self._fetched[index]

    def _fetch(self, indexes: Iterable[int]) -> None:
        if sum(len(ends) for ends, _ in self._fetched.values()) > MAX_CACHE_SIZE:
            self._fetched.clear()
        page_to_index = {
            self._pages[index]: index for index in indexes if index not in self._fetched
        }
        uncached_groups = self._groups.filter(col("page").isin(*page_to_index)).select(
            "page", "group", "size"
        )
        for page, group, size in sorted(uncached_groups.collect()):
            ends, groups = self._fetched.setdefault(
                page_to_index[page], ([self._starts[page_to_index[page]]], [])
            )
            ends.append(ends[-1] + size)
            groups.append(bytes(group))
