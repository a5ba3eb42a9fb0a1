"""Data profiles for raw values, stored tables and the exploration dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from roomnights.functions import cells
from roomnights.market import EXPLORATION_PERIOD, Period
from roomnights.operators.profiling import null_profile
from roomnights.plans.features import (
    EXPLORATION_COLUMNS,
    LISTING_FEATURES,
    stage_for_exploration,
    with_exploration_day_features,
)
from roomnights.plans.staging import MarketData
from roomnights.schemas import Table


def cell_quality(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count missing, parseable and unparseable raw values per snapshot and non-string column of ``table``.

    Cleaning silently converts unparseable values to null. Values repeat heavily,
    so they are aggregated first and each distinct value is parsed once.
    """
    columns_by_parser: dict = {}
    for name, dtype in table.without("snapshot_date").items():
        if dtype != "string":
            columns_by_parser.setdefault(cells.get_cell_parser(name, dtype), []).append(
                name
            )
    typed_columns = [name for names in columns_by_parser.values() for name in names]

    cell = col("cell")
    is_parseable = coalesce(
        *(
            when(col("column_name").isin(names), parse(cell).isNotNull())
            for parse, names in columns_by_parser.items()
        )
    )
    parse_status = (
        when(cells.is_missing(cell), "missing")
        .when(is_parseable, "readable")
        .otherwise("unreadable")
    )
    classified_df = (
        raw_df.unpivot("snapshot_date", typed_columns, "column_name", "cell")
        .groupBy("snapshot_date", "column_name", "cell")
        .count()
        .withColumn("verdict", parse_status)
    )
    return classified_df.groupBy("snapshot_date", "column_name").agg(
        *(
            F.sum(when(col("verdict") == status, col("count")).otherwise(0)).alias(
                f"n_{status}"
            )
            for status in ("missing", "readable", "unreadable")
        )
    )


def snapshot_sizes(listings: DataFrame) -> DataFrame:
    """Count distinct listings and total rows per snapshot, oldest first."""
    count_exprs = count_distinct("id").alias("n_listings"), count("*").alias("n_rows")
    return listings.groupBy("snapshot_date").agg(*count_exprs).orderBy("snapshot_date")


def calendar_profile(calendar: DataFrame) -> DataFrame:
    """Summarize the calendar in one row. Pre-aggregation keeps the two distinct counts from tripling the input rows."""
    count_exprs = {
        "n_rows": count("*"),
        "n_null_price": count_if(col("price").isNull()),
        "n_available": count_if(col("available")),
        "n_unavailable": count_if(~col("available")),
    }
    listing_snapshot_stats = calendar.groupBy("listing_id", "snapshot_date").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    return listing_snapshot_stats.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        count_distinct("listing_id").alias("n_listings"),
        count_distinct("snapshot_date").alias("n_snapshots"),
    )


def holiday_flag_counts(holidays: DataFrame) -> DataFrame:
    """Count holiday rows by ``applies_to_region`` (true, false or null)."""
    return holidays.groupBy("applies_to_region").agg(count("*").alias("n_rows"))


def exploration_nulls(
    stored: MarketData, period: Period = EXPLORATION_PERIOD
) -> DataFrame:
    """Compute the null profile of the exploration dataset without materializing it.

    Each column depends on either the listing or the date, so null counts can be derived
    from the row counts per listing and per date.
    """
    staged = stage_for_exploration(stored)
    calendar = staged.calendar.filter(period.contains()).select(
        "listing_id", "date", "is_occupied"
    )
    day_columns = [name for name in EXPLORATION_COLUMNS if name not in LISTING_FEATURES]
    counts_by_date = with_exploration_day_features(
        calendar.groupBy("date", "is_occupied").count(), staged, period
    )
    counts_by_listing = (
        with_exploration_day_features(calendar, staged, period)
        .groupBy(col("listing_id").alias("calendar_id"))
        .count()
        .join(staged.listings, col("calendar_id") == col("listing_id"), "left")
    )
    return null_profile(
        counts_by_date.select(*day_columns, "count"), "count"
    ).unionByName(
        null_profile(counts_by_listing.select(*LISTING_FEATURES, "count"), "count")
    )
