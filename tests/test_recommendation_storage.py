"""Tests that price recommendation never materializes intermediate results with one row per night."""

from __future__ import annotations

from roomnights.models.recommendation import recommend_prices
from roomnights.plans.nights import NIGHT_KEY, nights
from roomnights.plans.staging import read_market
from tests.support import to_row_multiset


def test_nights_are_materialized_only_in_packed_form(spark, awkward_market, written):
    market = read_market(spark, str(awkward_market))
    recommendations_df = recommend_prices(market)

    assert to_row_multiset(recommendations_df, *NIGHT_KEY) == to_row_multiset(
        nights(market.calendar).filter("available"), *NIGHT_KEY
    )
    assert written and not any(set(NIGHT_KEY) <= set(df.columns) for df in written)
