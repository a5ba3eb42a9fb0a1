"""Listing history: SCD Type 2 versions, snapshot diffs and point-in-time joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from roomnights.operators.keyed import join_dimension_by_size
from roomnights.operators.timeline import get_adjacent_dates
from roomnights.plans.nights import is_occupied
from roomnights.plans.staging import listings_by_snapshot

# A change in any of these starts a new version of a listing.
VERSIONED_COLUMNS = ("host_id", "room_type", "price", "minimum_nights")


def listing_versions(listings: DataFrame) -> DataFrame:
    """Build SCD Type 2 listing versions, each valid from its first snapshot until the next version."""
    window = _listing_history_window()
    tracked_values = struct(*VERSIONED_COLUMNS)
    version_starts = (
        listings_by_snapshot(listings, *VERSIONED_COLUMNS)
        .withColumn(
            "is_new", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("is_new")
    )
    return version_starts.select(
        "listing_id",
        row_number().over(window).alias("version"),
        *VERSIONED_COLUMNS,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
    )


def snapshot_changes(listings: DataFrame) -> DataFrame:
    """Return the listings added, removed or repriced between consecutive snapshots.

    Each row is exploded into two comparisons, one with the previous snapshot and one with the next,
    so a single aggregation replaces a full outer self-join.
    """
    snapshots = get_adjacent_dates(listings, "snapshot_date")
    comparisons = array(
        _snapshot_pair("previous_date", "snapshot_date", is_new=True),
        _snapshot_pair("snapshot_date", "next_date", is_new=False),
    )
    comparison_rows = (
        listings_by_snapshot(listings, "price")
        .join(broadcast(snapshots), "snapshot_date")
        .select("listing_id", "price", inline(comparisons))
        .dropna(subset=["from_snapshot", "to_snapshot"])
    )
    old_price = F.max(when(~col("is_new"), col("price")))
    new_price = F.max(when(col("is_new"), col("price")))
    change_type = (
        when(bool_and("is_new"), "added")
        .when(~bool_or("is_new"), "removed")
        .when(~old_price.eqNullSafe(new_price), "repriced")
    )
    return (
        comparison_rows.groupBy("listing_id", "from_snapshot", "to_snapshot")
        .agg(
            change_type.alias("change"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .filter(col("change").isNotNull())
    )


def join_listings_asof(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each calendar row to its listing as of the row's snapshot date to prevent data leakage."""
    listing_snapshots = listings_by_snapshot(
        listings, "price", "room_type", "number_of_reviews", "review_scores_rating"
    ).select(
        col("listing_id").alias("known_id"),
        lead("snapshot_date").over(_listing_history_window()).alias("superseded_on"),
        col("snapshot_date").alias("listing_snapshot"),
        col("price").alias("listing_price"),
        "room_type",
        "number_of_reviews",
        "review_scores_rating",
    )
    asof_conditions = [
        col("listing_id") == col("known_id"),
        col("listing_snapshot") <= col("snapshot_date"),
        col("superseded_on").isNull() | (col("snapshot_date") < col("superseded_on")),
    ]
    occupancy = calendar.select(
        "listing_id", "date", "snapshot_date", is_occupied().alias("is_occupied")
    )
    return join_dimension_by_size(occupancy, listing_snapshots, asof_conditions).drop(
        "known_id", "superseded_on"
    )


def _snapshot_pair(from_column: str, to_column: str, is_new: bool) -> Column:
    snapshots = col(from_column).alias("from_snapshot"), col(to_column).alias(
        "to_snapshot"
    )
    return struct(*snapshots, lit(is_new).alias("is_new"))


def _listing_history_window() -> WindowSpec:
    return Window.partitionBy("listing_id").orderBy("snapshot_date")
