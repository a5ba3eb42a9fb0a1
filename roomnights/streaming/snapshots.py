"""Stream writers for listing, calendar and review snapshots.

A snapshot can be redelivered months later and must still be processed, so there are no watermarks.
Instead, every update is commutative, which makes the results independent of arrival order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from roomnights.functions.dates import month_start, week_start
from roomnights.ingest import cleaning
from roomnights.ingest.snapshots import REJECTED_CALENDAR
from roomnights.market import SNAPSHOTS
from roomnights.plans.nights import NIGHT_KEY, is_occupied
from roomnights.plans.staging import current_listings
from roomnights.schemas import CALENDAR, LISTINGS, REVIEWS, Table
from roomnights.session import checkpointed
from roomnights.sources.warehouse import Warehouse, append
from roomnights.streaming.sink import create_upsert_writer, create_warehouse_writer

CURRENT_LISTINGS = Table(
    "current_listings",
    {
        "listing_id": "bigint",
        "first_seen": "date",
        "last_seen": "date",
        "n_snapshots": "bigint",
        **LISTINGS.pick("host_id", "neighbourhood_cleansed", "room_type"),
        "listing_price": "double",
    },
    key=("listing_id",),
    cluster_by=("listing_id",),
    revised_by=("listing_id",),
)

WEEKLY_OCCUPANCY = Table(
    "weekly_occupancy",
    {
        "snapshot_date": "date",
        "neighbourhood_cleansed": "string",
        "week_start": "date",
        "n_rows": "bigint",
        "n_occupied": "bigint",
        "occupancy_rate": "double",
    },
    key=("snapshot_date", "neighbourhood_cleansed", "week_start"),
    partition_by="snapshot_date",
)

AVAILABILITY_CHANGES = Table(
    "availability_changes",
    {
        **CALENDAR.pick(*NIGHT_KEY),
        "from_snapshot": "date",
        "to_snapshot": "date",
        "change": "string",
        "month_start": "date",
    },
    key=tuple(NIGHT_KEY),
    partition_by="month_start",
    cluster_by=tuple(NIGHT_KEY),
    revised_by=("listing_id", "month_start"),
)

MONTHLY_REVIEWS = Table(
    "monthly_reviews",
    {
        "listing_id": "bigint",
        "month_start": "date",
        "n_reviews": "bigint",
        "last_review": "date",
    },
    key=("listing_id", "month_start"),
    partition_by="month_start",
    cluster_by=("listing_id",),
    revised_by=("listing_id", "month_start"),
)


def calendar_writer(
    warehouse: Warehouse,
    raw_calendar: DataFrame,
    raw_listings: DataFrame,
    snapshots: Sequence[date] = SNAPSHOTS,
) -> DataStreamWriter:
    """Return a writer that cleans and appends raw calendar rows, quarantining those with a missing key."""
    consistent_ids = checkpointed(cleaning.get_consistent_ids(raw_listings, snapshots))

    def load_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        txn.publish(
            append(
                CALENDAR,
                cleaning.clean_rows(batch_df, CALENDAR, consistent_ids, snapshots),
            ),
            append(REJECTED_CALENDAR, cleaning.get_rejected_rows(batch_df, CALENDAR)),
        )

    return create_warehouse_writer(warehouse, CALENDAR.name, raw_calendar, load_batch)


def current_listings_writer(
    warehouse: Warehouse, listings: DataFrame
) -> DataStreamWriter:
    """Return a writer that upserts each listing's latest version, snapshot date range and snapshot count."""
    columns = list(LISTINGS.columns)
    # Ties are broken in column order, up to price, the last column used in the output.
    latest_version = F.max(
        struct("snapshot_date", *columns[1 : columns.index("price") + 1])
    )
    aggregated_df = listings.groupBy(col("id").alias("listing_id")).agg(
        F.min("snapshot_date").alias("first_seen"),
        size(collect_set("snapshot_date")).alias("n_snapshots"),
        latest_version.alias("newest"),
    )
    flattened_df = aggregated_df.select(
        "listing_id", "first_seen", "n_snapshots", "newest.*"
    )
    renamed_df = flattened_df.withColumnsRenamed(
        {"snapshot_date": "last_seen", "price": "listing_price"}
    )
    return create_upsert_writer(warehouse, CURRENT_LISTINGS, renamed_df)


def weekly_occupancy_writer(
    warehouse: Warehouse, calendar: DataFrame, listings: DataFrame
) -> DataStreamWriter:
    """Return a writer that maintains occupancy per snapshot, neighbourhood and week.

    Each batch is pre-aggregated by listing before the join to listings, which a stream-static join
    would not allow. Counts are additive, so no state is needed beyond the table itself.
    """
    neighbourhoods = checkpointed(current_listings(listings, "neighbourhood_cleansed"))
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_occupied")]

    def merge_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy("listing_id", "snapshot_date", "week_start").agg(
            *sum_exprs
        )
        enriched_df = counts_df.join(neighbourhoods, "listing_id", "left")

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            totals_df = (
                existing_df.unionByName(enriched_df, allowMissingColumns=True)
                .groupBy(*WEEKLY_OCCUPANCY.key)
                .agg(*sum_exprs)
            )
            return totals_df.withColumn(
                "occupancy_rate", col("n_occupied") / col("n_rows")
            )

        txn.publish(txn.rewrite(WEEKLY_OCCUPANCY, batch_df, merge_counts))

    occupancy_df = calendar.select(
        "listing_id",
        "snapshot_date",
        week_start("date").alias("week_start"),
        lit(1).alias("n_rows"),
        is_occupied().alias("n_occupied"),
    )
    return create_warehouse_writer(
        warehouse, WEEKLY_OCCUPANCY.name, occupancy_df, merge_batch
    )


def availability_changes_writer(
    warehouse: Warehouse, calendar: DataFrame
) -> DataStreamWriter:
    """Return a writer that tracks nights booked or released between their two latest snapshots.

    Each state row holds a listing's distinct observations for a month, at most two per night and
    snapshot; a row per night would need thirty times as many state lookups. A month's changes are
    recomputed on every update, so a change invalidated by later rows is removed.
    """
    observation = struct("date", "snapshot_date", is_occupied().alias("is_occupied"))
    monthly_observations = calendar.groupBy(
        "listing_id", month_start("date").alias("month_start")
    ).agg(sort_array(collect_set(observation)).alias("sightings"))
    return create_upsert_writer(
        warehouse,
        AVAILABILITY_CHANGES,
        monthly_observations,
        _detect_availability_changes,
    )


def _detect_availability_changes(months: DataFrame) -> DataFrame:
    """Return the nights whose occupancy differs between their two latest snapshots.

    ``sightings`` is sorted, so the last entry per night and snapshot shows whether any of its rows was occupied.
    """

    def is_last_in_snapshot(observation: Column, index: Column) -> Column:
        next_observation = get("sightings", index + 1)
        has_same_key = (next_observation["date"] == observation["date"]) & (
            next_observation["snapshot_date"] == observation["snapshot_date"]
        )
        return next_observation.isNull() | ~has_same_key

    deduplicated_df = months.select(
        "listing_id",
        "month_start",
        F.filter("sightings", is_last_in_snapshot).alias("observed"),
    )
    previous, current, following = (
        get("observed", col("index") + offset) for offset in (-1, 0, 1)
    )
    is_latest = ~following["date"].eqNullSafe(current["date"])
    return (
        deduplicated_df.select(
            "*", posexplode_outer("observed").alias("index", "observation")
        )
        .filter(
            is_latest
            & (previous["date"] == current["date"])
            & (previous["is_occupied"] != current["is_occupied"])
        )
        .withColumns(
            {
                "date": current["date"],
                "from_snapshot": previous["snapshot_date"],
                "to_snapshot": current["snapshot_date"],
                "change": when(current["is_occupied"] == 1, "booked").otherwise(
                    "released"
                ),
            }
        )
    )


def monthly_reviews_writer(
    warehouse: Warehouse, raw_reviews: DataFrame
) -> DataStreamWriter:
    """Return a writer that maintains exact distinct review counts per listing and month.

    Every snapshot repeats old reviews, so two kinds of row are deduplicated: review IDs within a month, for the
    count, and review dates, for the latest date. This keeps each state row's size independent of the review count.
    """
    null_col = lit(None)
    dedup_keys = array(
        struct("id", null_col.alias("day")),
        struct(null_col.alias("id"), col("date").alias("day")),
    )
    counts_df = (
        cleaning.get_valid_rows(raw_reviews, REVIEWS)
        .select(
            "listing_id", month_start("date").alias("month_start"), inline(dedup_keys)
        )
        .dropDuplicates()
        .groupBy(*MONTHLY_REVIEWS.key)
        .agg(count("id").alias("n_reviews"), F.max("day").alias("last_review"))
    )
    return create_upsert_writer(warehouse, MONTHLY_REVIEWS, counts_df)
