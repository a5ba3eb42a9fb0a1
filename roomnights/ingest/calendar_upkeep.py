"""Maintenance jobs for the calendar table, whose regular loads are append-only."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    when,
    zeroifnull,
)

from roomnights.plans.nights import is_occupied, get_latest_calendar_rows
from roomnights.schemas import CALENDAR, Table
from roomnights.session import cached
from roomnights.sources.warehouse import Warehouse, overwrite

logger = logging.getLogger(__name__)

COMPACT_CALENDAR = Table(
    "compact_calendar",
    {**CALENDAR.columns, "rows_dropped": "bigint"},
    required=CALENDAR.required,
    key=("listing_id", "date"),
    partition_by=CALENDAR.partition_by,
    cluster_by=CALENDAR.cluster_by,
)

# Each compaction task sorts once to deduplicate and again to write; this many rows take about 100 MB.
ROWS_PER_TASK = 400_000

# Counting by date and listing hash bucket detects skew without shuffling every (listing_id, date) key.
_LISTING_BUCKETS = 256


def replace_snapshot(warehouse: Warehouse, rows: DataFrame, snapshot: date) -> int:
    """Replace the stored rows of ``snapshot`` with those in ``rows`` and return the number loaded.

    Only date partitions present in the old or new version are rewritten. An empty batch is a no-op,
    because an empty export is far more likely to mean a failed crawl than an empty market.
    """
    in_snapshot = col("snapshot_date") == snapshot
    with cached(rows.filter(in_snapshot)) as batch_df:
        n_rows = batch_df.count()
        if n_rows:
            affected_df = (
                warehouse.read(CALENDAR).filter(in_snapshot).unionByName(batch_df)
            )
            warehouse.publish(
                warehouse.rewrite(
                    CALENDAR,
                    affected_df,
                    lambda existing_df: existing_df.filter(~in_snapshot).unionByName(
                        batch_df
                    ),
                )
            )
    logger.info("Calendar snapshot %s: %d rows swapped in", snapshot, n_rows)
    return n_rows


def compact_calendar(warehouse: Warehouse, in_place: bool = False) -> int:
    """Deduplicate the calendar to the latest row per listing and date, and return the output row count.

    Writes to a separate table by default. ``in_place`` overwrites the calendar, discarding its snapshot history.
    """
    deduplicated_df = _deduplicate_by_date_range(warehouse.read(CALENDAR))
    (n_rows,) = warehouse.publish(
        overwrite(
            CALENDAR if in_place else COMPACT_CALENDAR, deduplicated_df, gathered=True
        )
    )
    logger.info("Calendar compacted to %d rows", n_rows)
    return n_rows


def calendar_totals(calendar: DataFrame, *group: str) -> DataFrame:
    """Compute control totals for load reconciliation: row count, occupied count and price sum per group."""
    return calendar.groupBy(*group).agg(
        count("*").alias("n_rows"),
        F.sum(is_occupied()).alias("n_occupied"),
        coalesce(F.sum("price"), lit(0.0)).alias("price_sum"),
    )


def _deduplicate_by_date_range(calendar: DataFrame) -> DataFrame:
    """Return the latest row per listing and date, range-partitioned so the write needs no further shuffle.

    Range partitioning cannot split a hot key. Listing buckets that exceed ``ROWS_PER_TASK`` on any date
    are therefore pre-aggregated before the shuffle and rebalanced by date afterwards.
    """
    bucket = pmod(F.hash("listing_id"), lit(_LISTING_BUCKETS))
    bucket_counts_df = calendar.groupBy("date", bucket.alias("bucket")).count()
    hot_bucket = when(col("count") > ROWS_PER_TASK, col("bucket"))
    n_rows, hot_buckets = bucket_counts_df.agg(
        zeroifnull(F.sum("count")), collect_set(hot_bucket)
    ).first()
    n_partitions = max(
        calendar.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )

    is_hot = bucket.isin(hot_buckets)
    rows_dropped = (count("*") - 1).alias("rows_dropped")
    latest_df = get_latest_calendar_rows(
        calendar.filter(~is_hot).repartitionByRange(n_partitions, "date", "listing_id"),
        rows_dropped,
    )
    if hot_buckets:
        latest_df = latest_df.unionByName(
            get_latest_calendar_rows(calendar.filter(is_hot), rows_dropped).hint(
                "rebalance", "date"
            )
        )
    return latest_df
