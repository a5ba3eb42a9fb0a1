"""Date sequence operators. Collected and broadcast data is bounded by the distinct dates in the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    get,
    inline,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

_SPAN_DAYS = 64


def get_adjacent_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct date in ``date_col`` with its ``previous_date`` and ``next_date`` in sorted order."""
    sorted_dates = (
        df.select(date_col)
        .distinct()
        .agg(array_sort(collect_list(date_col)).alias("dates"))
    )
    adjacent_dates = transform(
        "dates",
        lambda day, index: struct(
            day.alias(date_col),
            get("dates", index - 1).alias("previous_date"),
            get("dates", index + 1).alias("next_date"),
        ),
    )
    return sorted_dates.select(inline(adjacent_dates))


def with_days_until(df: DataFrame, markers: DataFrame, output_col: str) -> DataFrame:
    """Add the number of days from each row's ``date`` to the first marker ``date`` on or after it, or null if none.

    To avoid a cross join, each marker is exploded into the 64-day buckets between it and the previous
    marker. ``df`` then needs one broadcast range join and no shuffle. The lookup table has one row per
    marker date plus fewer than 60,000 extra rows, regardless of how far apart the dates are.
    """

    def to_bucket(day: Column) -> Column:
        return floor(unix_date(day) / _SPAN_DAYS)

    day = col("date")
    previous_marker = col("_previous")
    marker = col("_marker")
    lookup_df = (
        get_adjacent_dates(markers, "date")
        .select("date", "previous_date")
        .toDF("_marker", "_previous")
    )
    lookup_df = lookup_df.withColumn(
        "_span", explode(sequence(to_bucket(previous_marker), to_bucket(marker)))
    )
    joined_df = df.join(
        broadcast(lookup_df),
        [to_bucket(day) == col("_span"), day > previous_marker, day <= marker],
        "left",
    )
    first_marker = markers.agg(F.min("date")).scalar()
    next_marker = coalesce(marker, when(day <= first_marker, first_marker))
    return joined_df.select(*df.columns, datediff(next_marker, day).alias(output_col))
