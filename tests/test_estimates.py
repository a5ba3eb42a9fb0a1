"""Check that sketch estimates stay within their error bounds on data with a hot key, duplicates and nulls."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import add_months, col, lit, pmod, when, xxhash64

from roomnights.analytics import estimates
from roomnights.schemas import LISTINGS, RAW_REVIEWS
from tests.support import to_row_multiset, make_dataframe


def close(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def calendar(spark):
    """Build a skewed calendar: listing 1 has a third of the rows, listing 2 exactly 1%, listing 3 just under 0.5%."""
    row_id = col("id")
    listing_id = (
        when(row_id < 100_000, 1)
        .when(row_id < 103_000, 2)
        .when(row_id < 104_499, 3)
        .otherwise(xxhash64(row_id % 70_001))
    )
    month_offset = (row_id % 3).cast("int")
    return spark.range(300_000, numPartitions=6).select(
        listing_id.alias("listing_id"),
        add_months(lit(date(2026, 1, 1)), month_offset).alias("date"),
        when(month_offset > 0, row_id % 7 > 1).alias("available"),
        when(row_id % 11 > 0, pmod(xxhash64(row_id), lit(50_000)) / 100).alias("price"),
        lit(date(2025, 12, 14)).alias("snapshot_date"),
    )


def test_distinct_listing_estimates_are_within_tolerance(calendar):
    calendar_pdf = calendar.toPandas()
    monthly_estimates = estimates.estimate_distinct_listings(calendar).collect()
    assert len(monthly_estimates) == 3
    for row in monthly_estimates:
        month_pdf = calendar_pdf[calendar_pdf.date == row.month_start]
        assert row.n_rows == len(month_pdf)
        assert row.listings_estimate == close(month_pdf.listing_id.nunique())
        assert row.occupied_estimate == close(
            month_pdf[month_pdf.available.eq(False)].listing_id.nunique()
        )


def test_distinct_estimates_ignore_row_order_and_duplicates(calendar):
    variants = (
        calendar.coalesce(1),
        calendar.orderBy("price").coalesce(1),
        calendar.union(calendar),
    )
    baseline, *others = (
        to_row_multiset(estimates.estimate_distinct_listings(df).drop("n_rows"))
        for df in variants
    )
    assert others == [baseline, baseline]


def test_price_quantiles_are_within_rank_error(spark, calendar):
    listings_df = make_dataframe(
        spark,
        LISTINGS,
        [
            {
                "id": 1,
                "neighbourhood_cleansed": "Port",
                "snapshot_date": date(2025, 1, 1),
            }
        ],
    )
    calendar_pdf = calendar.toPandas()
    groups = estimates.estimate_price_quantiles(calendar, listings_df).collect()
    assert len(groups) == 6
    for group in groups:
        in_neighbourhood = (calendar_pdf.listing_id == 1) == (
            group.neighbourhood_cleansed == "Port"
        )
        prices = calendar_pdf[
            in_neighbourhood & (calendar_pdf.date == group.month_start)
        ].price.dropna()
        assert group.n_prices == len(prices)
        for quantile, value in ((0.1, group.p10), (0.5, group.p50), (0.9, group.p90)):
            assert (prices == value).any()
            assert (prices < value).mean() <= quantile + 0.01 and (
                prices <= value
            ).mean() >= quantile - 0.01


def test_finds_heavy_hitter_listings(calendar):
    heavy_hitters = estimates.find_heavy_hitter_listings(calendar).collect()
    assert {
        row.listing_id: row.rows_estimate for row in heavy_hitters
    } == pytest.approx({1: 100_000, 2: 3_000}, abs=1_500)
    assert {row.total_rows for row in heavy_hitters} == {300_000}


def test_counts_each_reviewer_once_per_period(spark):
    reviewers_by_month = {
        date(2024, 1, 1): range(30_000),
        date(2024, 12, 1): range(29_000, 34_000),
        date(2025, 1, 1): range(3),
    }
    rows = [
        {"reviewer_id": id_format.format(reviewer_id), "date": str(month)}
        for month, ids in reviewers_by_month.items()
        for reviewer_id in ids
        for id_format in ("{}", "{}.0")
    ]
    malformed_rows = [
        {"reviewer_id": "NA", "date": "2025-02-01"},
        {"reviewer_id": "1", "date": "2025-02-30"},
    ]

    result = (
        estimates.estimate_distinct_reviewers(
            make_dataframe(spark, RAW_REVIEWS, rows + malformed_rows)
        )
        .orderBy("month_start")
        .collect()
    )

    exact = [(30_000, 30_000, 30_000), (5_000, 34_000, 34_000), (3, 5_003, 34_000)]
    assert [tuple(row)[1:] for row in result] == [
        tuple(map(close, counts)) for counts in exact
    ]
