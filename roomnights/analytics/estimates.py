"""Approximate aggregations using mergeable sketches, which keep shuffles small regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    when,
    year,
)

from roomnights.functions import cells
from roomnights.functions.dates import month_start
from roomnights.operators.keyed import join_dimension_by_size
from roomnights.plans.staging import current_listings

# HyperLogLog with 2**14 registers: 0.8% standard error, and nearly exact at low cardinalities.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy within each group.
_QUANTILE_ACCURACY = 500


def estimate_distinct_listings(calendar: DataFrame) -> DataFrame:
    """Estimate distinct listings per snapshot and month, both overall and with at least one occupied night."""
    occupied_listing_id = when(~col("available"), col("listing_id"))
    return calendar.groupBy(
        "snapshot_date", month_start("date").alias("month_start")
    ).agg(
        count("*").alias("n_rows"),
        _estimate_cardinality(_hll_sketch("listing_id")).alias("listings_estimate"),
        _estimate_cardinality(_hll_sketch(occupied_listing_id)).alias(
            "occupied_estimate"
        ),
    )


def estimate_price_quantiles(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of calendar prices per neighbourhood and month."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    priced_rows = calendar.filter(col("price").isNotNull()).withColumn(
        "month_start", month_start("date")
    )
    return (
        join_dimension_by_size(
            priced_rows,
            current_listings(listings, "neighbourhood_cleansed"),
            "listing_id",
        )
        .groupBy("neighbourhood_cleansed", "month_start")
        .agg(
            count("*").alias("n_prices"),
            percentile_approx(
                "price", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )


def estimate_distinct_reviewers(raw_reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per month, over the trailing 12 months, and cumulatively.

    Reviews are scanned once to build one sketch per month; the longer windows merge those sketches.
    """
    reviewers = raw_reviews.select(
        cells.whole_number(col("reviewer_id")).alias("guest"),
        month_start(cells.iso_date(col("date"))).alias("month_start"),
    )
    monthly_sketches = (
        reviewers.dropna()
        .groupBy("month_start")
        .agg(_hll_sketch("guest").alias("guests"))
    )
    month_window = Window.orderBy(year("month_start") * 12 + month("month_start"))
    merged_sketch = hll_union_agg("guests")
    return monthly_sketches.select(
        "month_start",
        _estimate_cardinality("guests").alias("reviewers_month"),
        _estimate_cardinality(
            merged_sketch.over(month_window.rangeBetween(-11, 0))
        ).alias("reviewers_12m"),
        _estimate_cardinality(merged_sketch.over(month_window)).alias(
            "reviewers_to_date"
        ),
    )


def find_heavy_hitter_listings(
    calendar: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every listing with at least ``min_share`` of the calendar rows, and none with less than half of that.

    A frequent-items sketch of this size has an error below a tenth of ``min_share``, so a threshold
    midway between the two bounds satisfies both guarantees.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    top_k = call_function(
        "approx_top_k", col("listing_id"), lit(k), lit(max_items_tracked)
    )
    return (
        calendar.agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("listing_id", "rows_estimate"), "total_rows")
        .filter(col("rows_estimate") >= 0.75 * min_share * col("total_rows"))
    )


def _hll_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, _HLL_BITS)


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate cardinality after a self-union, since an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
