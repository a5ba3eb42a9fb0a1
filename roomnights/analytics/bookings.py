"""Reports on bookings, availability and revenue derived from the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from roomnights.functions.dates import month_start
from roomnights.plans.nights import (
    NIGHT_KEY,
    get_latest_calendar_rows,
    nights,
    aggregate_observations,
)
from roomnights.plans.staging import current_listings


def booking_pickup_by_date(calendar: DataFrame) -> DataFrame:
    """Count nights booked, released and repriced per date since the previous snapshot that included them."""
    observation = struct(
        col("snapshot_date").alias("from_snapshot"), "is_occupied", "price"
    )
    return (
        aggregate_observations(calendar)
        .withColumn(
            "before",
            lag(observation).over(
                Window.partitionBy(*NIGHT_KEY).orderBy("snapshot_date")
            ),
        )
        .filter(col("before").isNotNull())
        .groupBy(
            "date", "before.from_snapshot", col("snapshot_date").alias("to_snapshot")
        )
        .agg(
            count("*").alias("n_compared"),
            count_if(col("is_occupied") > col("before.is_occupied")).alias("n_booked"),
            count_if(col("is_occupied") < col("before.is_occupied")).alias(
                "n_released"
            ),
            count_if(col("price") != col("before.price")).alias("n_repriced"),
        )
    )


def find_occupied_streaks(calendar: DataFrame) -> DataFrame:
    """Find each listing's streaks of consecutive occupied nights, with total price and days to the next streak."""
    listing_window = Window.partitionBy("listing_id")
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("date") - row_number().over(listing_window.orderBy("date"))
    next_start = lead("first_night").over(listing_window.orderBy("first_night"))
    return (
        nights(calendar)
        .filter(col("is_occupied") == 1)
        .withColumn("run", streak_id)
        .groupBy("listing_id", "run")
        .agg(
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            count("*").alias("n_nights"),
            F.sum("price").alias("price_sum"),
        )
        .withColumn("gap_days", datediff(next_start, "last_night") - 1)
        .drop("run")
    )


def monthly_revenue(calendar: DataFrame) -> DataFrame:
    """Compute monthly revenue per listing, assuming occupied nights were sold at their listed price."""
    monthly = (
        nights(calendar)
        .withColumn("sold_at", when(col("is_occupied") == 1, col("price")))
        .groupBy("listing_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("n_nights"),
            F.sum("is_occupied").alias("n_occupied"),
            coalesce(F.sum("sold_at"), lit(0.0)).alias("revenue"),
            avg("sold_at").alias("avg_daily_rate"),
        )
    )
    month_window = Window.partitionBy("listing_id").orderBy("month_start")
    has_previous_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return monthly.withColumns(
        {
            "revenue_per_night": col("revenue") / col("n_nights"),
            "previous_revenue": when(
                has_previous_month, lag("revenue").over(month_window)
            ),
        }
    )


def bookable_stays(
    calendar: DataFrame, listings: DataFrame, stay_length: int = 3
) -> DataFrame:
    """Summarise the listings bookable for ``stay_length`` nights, per neighbourhood and check-in date.

    Every night must be available and priced, and the stay must meet the check-in date's minimum and maximum nights.
    """
    date_window = Window.partitionBy("listing_id").orderBy("date")
    is_consecutive = lead("date", stay_length - 1).over(date_window) == date_add(
        "date", stay_length - 1
    )
    n_nights = lit(stay_length)
    within_limits = n_nights.between(
        coalesce("minimum_nights", n_nights), coalesce("maximum_nights", n_nights)
    )
    total_price = sum(
        (lead("price", offset).over(date_window) for offset in range(1, stay_length)),
        col("price"),
    )
    stays = (
        get_latest_calendar_rows(calendar)
        .filter(col("available") & col("price").isNotNull())
        .select(
            *NIGHT_KEY,
            total_price.alias("total"),
            (is_consecutive & within_limits).alias("bookable"),
        )
        .filter("bookable")
    )
    return (
        stays.join(
            current_listings(listings, "neighbourhood_cleansed"), "listing_id", "left"
        )
        .groupBy("neighbourhood_cleansed", col("date").alias("check_in"))
        .agg(
            count("*").alias("n_listings"),
            F.min("total").alias("min_total"),
            avg("total").alias("avg_total"),
        )
    )
