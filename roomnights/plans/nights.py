"""Deduplicate overlapping calendar snapshots and repeated rows to one row per listing and night.

Each transformation starts with an aggregation that partially runs map-side, before the shuffle. This leaves
at most one row per listing and date (and snapshot), so duplicates cannot skew windows partitioned by listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    desc,
    get,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from roomnights.operators.keyed import deduplicate_by_key
from roomnights.operators.spans import (
    SPAN_KEY,
    SPAN_DAYS,
    slot_bitmask,
    holds,
    slot_of_date,
    span_of_date,
)

NIGHT_KEY = ["listing_id", "date"]


def is_occupied() -> Column:
    """Return 1 for calendar rows marked unavailable and 0 otherwise, including null availability."""
    return col("available").eqNullSafe(False).cast("int")


def nights(calendar: DataFrame) -> DataFrame:
    """Return one row per listing and date, from the latest snapshot containing that key.

    For duplicates within that snapshot, ``is_occupied`` is 1 if any row is occupied, and ``available``
    and ``price`` take their minimum non-null values. Spark prunes any unused aggregates.
    """
    # Encode snapshot date and occupancy as one bigint, which unlike a struct allows hash aggregation.
    encoded_occupancy = unix_date("snapshot_date").cast("bigint") * 2 + is_occupied()
    return calendar.groupBy(*NIGHT_KEY).agg(
        F.max(encoded_occupancy).bitwiseAND(1).cast("int").alias("is_occupied"),
        max_by("available", struct("snapshot_date", ~col("available"))).alias(
            "available"
        ),
        max_by("price", struct("snapshot_date", -col("price"))).alias("price"),
    )


def pack_nights(calendar: DataFrame) -> DataFrame:
    """Return the result of ``nights`` packed into spans, without sorting or shuffling per-night rows.

    Each snapshot is packed separately, then days present in a later snapshot are masked out.
    """
    day_bit = slot_bitmask(slot_of_date())
    available = col("available")
    day_masks = {
        "listed": day_bit,
        "taken": when(~available, day_bit),
        "free": when(available, day_bit),
    }

    def aggregate_spans(
        df: DataFrame, group_keys: list[str], prices: list[Column]
    ) -> DataFrame:
        merged_masks = (
            bit_or(col(name).bitwiseAND(col("listed"))).alias(name)
            for name in day_masks
        )
        min_prices = (
            F.min(when(holds("listed", slot), price))
            for slot, price in enumerate(prices)
        )
        return df.groupBy(*group_keys).agg(
            *merged_masks, array(*min_prices).alias("price_by_day")
        )

    with_masks = calendar.withColumns({"span": span_of_date(), **day_masks})
    snapshots = aggregate_spans(
        with_masks, [*SPAN_KEY, "snapshot_date"], [col("price")] * SPAN_DAYS
    )
    later_snapshots_window = (
        Window.partitionBy(*SPAN_KEY)
        .orderBy(desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = zeroifnull(bit_or("listed").over(later_snapshots_window))
    latest = snapshots.withColumn(
        "listed", col("listed").bitwiseAND(bitwise_not(superseded_mask))
    )

    slots = sequence(lit(0), lit(SPAN_DAYS - 1))
    occupancy = transform(
        slots, lambda slot: when(holds("taken", slot), 1).otherwise(0)
    )
    availability = transform(
        slots,
        lambda slot: when(holds("taken", slot), False).when(holds("free", slot), True),
    )
    return aggregate_spans(
        latest, SPAN_KEY, [get("price_by_day", slot) for slot in range(SPAN_DAYS)]
    ).select(
        *SPAN_KEY,
        "listed",
        occupancy.alias("is_occupied_by_day"),
        availability.alias("available_by_day"),
        "price_by_day",
    )


def aggregate_observations(calendar: DataFrame) -> DataFrame:
    """Aggregate by listing, date and snapshot, taking the maximum occupancy flag and the minimum price."""
    return calendar.groupBy(*NIGHT_KEY, "snapshot_date").agg(
        F.max(is_occupied()).alias("is_occupied"), F.min("price").alias("price")
    )


def get_latest_calendar_rows(calendar: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one full calendar row per listing and date, from the latest snapshot."""
    return deduplicate_by_key(calendar, NIGHT_KEY, ["snapshot_date"], *extra_columns)
