"""Occupancy reports by period, market segment and host.

Each report pre-aggregates by listing before joining the listings table, so the join shuffles a few
rows per listing rather than one per night.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    grouping,
    lit,
    try_divide,
    unix_date,
    when,
)

from roomnights.functions.dates import month_start
from roomnights.market import FEATURE_PERIOD, Period
from roomnights.operators.keyed import top_n_per_group
from roomnights.operators.profiling import label_correlations
from roomnights.plans.days import day_features
from roomnights.plans.features import NightlyFeatures, with_holiday_rows
from roomnights.plans.nights import NIGHT_KEY, nights, aggregate_observations
from roomnights.plans.staging import MarketData, current_listings
from roomnights.session import checkpointed
from roomnights.sources.literals import create_literal_df

CORRELATED_DAY_FEATURES = (
    "is_weekend",
    "days_to_next_holiday",
    "is_holiday",
    "temp_mean",
    "precipitation_mm",
    "num_events",
    "total_attendance",
)
CORRELATED_LISTING_FEATURES = (
    "accommodates",
    "listing_price",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
)


def monthly_rollup(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up monthly occupancy and price by city, neighbourhood, and room type within each neighbourhood."""
    group_cols = ("month_start", "neighbourhood_cleansed", "room_type")
    per_listing = (
        nights(calendar)
        .groupBy("listing_id", month_start("date").alias("month_start"))
        .agg(
            *_night_count_aggs(),
            F.sum("price").alias("price_sum"),
            count("price").alias("n_priced"),
        )
        .join(current_listings(listings, *group_cols[1:]), "listing_id", "left")
    )
    level = (
        when(grouping("neighbourhood_cleansed") == 1, "city")
        .when(grouping("room_type") == 1, "neighbourhood")
        .otherwise("room_type")
    )
    totals = per_listing.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        level.alias("level"),
        count("*").alias("n_listings"),
        F.sum("n_nights").alias("n_nights"),
        F.sum("n_occupied").alias("n_occupied"),
        (F.sum("n_occupied") / F.sum("n_nights")).alias("occupancy_rate"),
        try_divide(F.sum("price_sum"), F.sum("n_priced")).alias("avg_price"),
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def booking_curve(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute occupancy per snapshot, room type and lead time (whole weeks from the snapshot to the night)."""
    lead_week = floor(datediff("date", "snapshot_date") / 7).cast("int")
    return (
        aggregate_observations(calendar.filter(col("date") >= col("snapshot_date")))
        .groupBy("listing_id", "snapshot_date", lead_week.alias("lead_week"))
        .agg(*_night_count_aggs())
        .join(current_listings(listings, "room_type"), "listing_id", "left")
        .groupBy("snapshot_date", "room_type", "lead_week")
        .agg(
            F.sum("n_nights").alias("n_observed"),
            F.sum("n_occupied").alias("n_occupied"),
        )
        .withColumn("occupancy_rate", col("n_occupied") / col("n_observed"))
    )


def rolling_occupancy_rates(
    calendar: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each listing's night count and occupancy over trailing calendar days, excluding the current night.

    Each window is the difference of two running totals; a sliding frame would be re-aggregated for every row.
    """

    def running_total(agg: Column, days_before: int) -> Column:
        frame = (
            Window.partitionBy("listing_id")
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, -days_before)
        )
        return coalesce(agg.over(frame), lit(0))

    columns = []
    for size in window_sizes:
        n_nights, n_occupied = (
            running_total(agg, 1) - running_total(agg, size + 1)
            for agg in (count("*"), F.sum("is_occupied"))
        )
        columns += [
            n_nights.alias(f"nights_{size}d"),
            try_divide(n_occupied, n_nights).alias(f"rate_{size}d"),
        ]
    return (
        nights(calendar)
        .withColumn("day", unix_date("date"))
        .select(*NIGHT_KEY, "is_occupied", *columns)
    )


def top_hosts(calendar: DataFrame, listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top hosts by occupied nights in each neighbourhood, with their share of its total."""
    listing_hosts = current_listings(
        listings, "host_id", "neighbourhood_cleansed"
    ).dropna()
    host_totals = checkpointed(
        nights(calendar)
        .filter(col("is_occupied") == 1)
        .groupBy("listing_id")
        .count()
        .join(listing_hosts, "listing_id")
        .groupBy("neighbourhood_cleansed", "host_id")
        .agg(F.sum("count").alias("n_occupied"), count("*").alias("n_listings"))
    )
    neighbourhood_totals = host_totals.groupBy("neighbourhood_cleansed").agg(
        F.sum("n_occupied").alias("total")
    )
    ranked_hosts = top_n_per_group(
        host_totals, ["neighbourhood_cleansed"], [desc("n_occupied"), "host_id"], top_n
    )
    return ranked_hosts.join(neighbourhood_totals, "neighbourhood_cleansed").select(
        "neighbourhood_cleansed",
        "position",
        "host_id",
        "n_occupied",
        "n_listings",
        (col("n_occupied") / col("total")).alias("share"),
    )


def compare_day_conditions(features: NightlyFeatures) -> DataFrame:
    """Compare neighbourhood occupancy with and without each condition: weekend, holiday, rain and busy event day.

    A day is busy when its attendance exceeds the mean across dates present in the nightly data. Days with
    null precipitation are excluded from both groups of the rain comparison.
    """
    days = features.days.select(
        "date", "is_weekend", "is_holiday", "precipitation_mm", "total_attendance"
    )
    daily = checkpointed(
        features.nights.join(features.listings, "listing_id", "left")
        .groupBy("neighbourhood_cleansed", "date")
        .agg(*_night_count_aggs())
        .join(broadcast(days), "date")
    )
    avg_attendance = (
        daily.select("date", "total_attendance")
        .distinct()
        .agg(avg("total_attendance"))
        .scalar()
    )
    conditions = {
        "weekend": col("is_weekend") == 1,
        "holiday": col("is_holiday") == 1,
        "rain": col("precipitation_mm") > 0,
        "busy": col("total_attendance") > avg_attendance,
    }
    group_filters = {"with": col("holds"), "without": ~col("holds")}

    def sum_if(col_name: str, predicate: Column) -> Column:
        return F.sum(when(predicate, col(col_name)).otherwise(0))

    return (
        daily.withColumns(conditions)
        .unpivot(
            ["neighbourhood_cleansed", "n_nights", "n_occupied"],
            list(conditions),
            "condition",
            "holds",
        )
        .groupBy("neighbourhood_cleansed", "condition")
        .agg(
            *(
                sum_if("n_nights", predicate).alias(f"nights_{name}")
                for name, predicate in group_filters.items()
            ),
            *(
                try_divide(
                    sum_if("n_occupied", predicate), sum_if("n_nights", predicate)
                ).alias(f"rate_{name}")
                for name, predicate in group_filters.items()
            ),
        )
    )


def feature_correlations(
    staged: MarketData, period: Period = FEATURE_PERIOD
) -> DataFrame:
    """Compute summary statistics and correlation with occupancy for the main numeric features.

    Each feature depends on either the date or the listing, so rows are counted per date and per listing
    instead of building the full feature table.
    """
    rows = with_holiday_rows(
        staged.calendar.filter(period.contains()), staged.holidays, period
    )
    counts = [count("*").alias("n_rows"), F.sum("is_occupied").alias("n_positive")]
    by_date = (
        rows.groupBy("date", "is_holiday")
        .agg(*counts)
        .join(broadcast(day_features(staged, period)), "date")
    )
    by_listing = (
        rows.groupBy("listing_id").agg(*counts).join(staged.listings, "listing_id")
    )

    def unpivot(counts_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        as_doubles = counts_df.withColumns(
            {name: col(name).cast("double") for name in feature_cols}
        )
        return as_doubles.unpivot(
            ["n_rows", "n_positive"], list(feature_cols), "feature", "value"
        )

    summary = label_correlations(
        unpivot(by_date, CORRELATED_DAY_FEATURES).unionByName(
            unpivot(by_listing, CORRELATED_LISTING_FEATURES)
        )
    )
    feature_names = [
        (name,) for name in CORRELATED_DAY_FEATURES + CORRELATED_LISTING_FEATURES
    ]
    all_features = create_literal_df(
        rows.sparkSession, {"feature": "string"}, feature_names
    )
    return all_features.join(broadcast(summary), "feature", "left").fillna(
        0, ["n_rows"]
    )


def _night_count_aggs() -> list[Column]:
    return [count("*").alias("n_nights"), F.sum("is_occupied").alias("n_occupied")]
