"""Reports on events relevant to rentals and on daily event activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from roomnights.functions.geo import haversine_m, max_latitude_delta
from roomnights.market import (
    CITY_CENTRE,
    EVENT_CATEGORIES,
    EVENT_RADIUS_KM,
    FEATURE_PERIOD,
    Period,
)
from roomnights.plans.staging import get_latest_events


def filter_events_in_scope(
    events: DataFrame,
    period: Period,
    categories: Sequence[str] = EVENT_CATEGORIES,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_km: float = EVENT_RADIUS_KM,
) -> DataFrame:
    """Return event rows in ``categories`` that overlap ``period`` within ``radius_km`` of ``centre``, in date order."""
    # Prefilter on a slightly padded latitude range, which unlike the distance filter can be pushed down to the scan.
    latitude_delta = 1.001 * max_latitude_delta(radius_km * 1000)
    distance_km = (
        haversine_m(*map(lit, centre), col("latitude"), col("longitude")) / 1000
    )
    return (
        events.filter(col("category").isin(list(categories)))
        .filter(
            (col("start_date") <= period.end)
            & (coalesce("end_date", "start_date") >= period.start)
        )
        .filter(
            col("latitude").between(
                centre[0] - latitude_delta, centre[0] + latitude_delta
            )
        )
        .withColumn("distance_km", distance_km)
        .filter(col("distance_km") <= radius_km)
        .select(
            "event_id",
            "title",
            "category",
            "start_date",
            "end_date",
            "phq_attendance",
            "distance_km",
        )
        .orderBy("start_date", "event_id")
    )


def daily_active_events(
    events: DataFrame, period: Period = FEATURE_PERIOD
) -> DataFrame:
    """Count active and starting events for each day of ``period``, prorating attendance over each event's days.

    Events are pre-aggregated by date range, and each range is exploded only to dates within the period.
    """
    date_ranges = (
        get_latest_events(events, "start_date", "end_date", "phq_attendance")
        .groupBy("start_date", greatest("start_date", "end_date").alias("last_date"))
        .agg(count("*").alias("n_events"), F.sum("phq_attendance").alias("attendance"))
        .filter((col("start_date") <= period.end) & (col("last_date") >= period.start))
    )
    days_in_period = sequence(
        greatest("start_date", lit(period.start)), least("last_date", lit(period.end))
    )
    daily_totals = (
        date_ranges.withColumn("date", explode(days_in_period))
        .groupBy("date")
        .agg(
            F.sum("n_events").alias("n_active"),
            F.sum(when(col("date") == col("start_date"), col("n_events"))).alias(
                "n_starting"
            ),
            F.sum(col("attendance") / (datediff("last_date", "start_date") + 1)).alias(
                "daily_attendance"
            ),
        )
    )
    return (
        period.days(events.sparkSession)
        .join(broadcast(daily_totals), "date", "left")
        .fillna(0)
    )
