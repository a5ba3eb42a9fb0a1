"""Deduplication, ranking, joins and upserts that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

# About 100 MB of listing features, the widest rows that are ever broadcast.
MAX_BROADCAST_ROWS = 500_000


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Keep the row with the highest ``order_by`` value for each key, with nulls sorting lowest.

    Ties are broken by the remaining columns, so the result is independent of row order. Using an
    aggregation instead of a window shuffles one row per key per task, regardless of the number of
    duplicates. ``extra_aggs`` are additional per-key aggregates, appended as columns.
    """
    value_cols = [name for name in rows.columns if name not in key]
    max_row = F.max(struct(struct(*order_by).alias("_order"), *value_cols)).alias(
        "_best"
    )
    aggregated_df = rows.groupBy(*key).agg(max_row, *extra_aggs)
    columns = [
        name if name in key else col("_best")[name].alias(name) for name in rows.columns
    ]
    return aggregated_df.select(*columns, *aggregated_df.columns[len(key) + 1 :])


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit in every task before the shuffle, so a large group stays cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn("position", row_number).filter(col("position") <= n)


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to an aggregated ``dimension`` without sending a hot key to a single task.

    Spark broadcasts the dimension if it is small enough, and otherwise splits skewed partitions
    of ``rows``. Splitting requires both sides to come directly from a shuffle, which is not true of an
    aggregate already partitioned by the join key; the rebalance hint adds that shuffle.
    """
    return rows.join(dimension.hint("rebalance"), on, how)


def join_dimension_by_size(
    rows: DataFrame, dimension: DataFrame, on: str | list[Column], how: str = "left"
) -> DataFrame:
    """Join using a strategy chosen from the dimension's row count; worth the extra count for the largest tables.

    Spark's broadcast threshold is conservative. Up to ``MAX_BROADCAST_ROWS``, a broadcast join avoids shuffling
    ``rows``. Above that, a shuffled hash join streams ``rows`` unsorted, so a hot key needs no extra memory.
    A sort-merge join, which can spill, is used only if the dimension's rows per partition also exceed the limit.
    """
    n_dimension_rows = dimension.count()
    if n_dimension_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(dimension), on, how)
    if n_dimension_rows <= MAX_BROADCAST_ROWS * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        dimension = dimension.hint("shuffle_hash")
    return join_dimension(rows, dimension, on, how)


def join_dimension_null_safe(
    rows: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``join_dimension`` with null-safe key equality, matching ``groupBy`` semantics."""
    key_aliases = {name: f"_group_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return join_dimension(
        rows, dimension.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def anti_join_null_safe(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality."""
    return join_dimension_null_safe(rows, other_df.select(*key), key, "left_anti")


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``existing_df``, replacing rows with matching keys and inserting the rest."""
    return anti_join_null_safe(existing_df, updates_df, key).unionByName(updates_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if within ``MAX_BROADCAST_ROWS``; otherwise return it unchanged."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows
