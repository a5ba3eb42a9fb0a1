"""Check that valid but extreme dates and prices do not stall a job or corrupt results for other rows."""

from __future__ import annotations

from datetime import date

import pytest
from roomnights.plans.pricing_features import with_nearby_prices
from roomnights.schemas import CALENDAR
from tests.support import make_dataframe

NIGHT = date(2026, 1, 1)
NEXT_NIGHT = date(2026, 1, 2)


def test_nearby_average_keeps_precision_with_extreme_price(spark):
    prices = {1: 1e18, 2: 50.0, 3: 70.0}
    calendar_df = make_dataframe(
        spark,
        CALENDAR.pick("listing_id", "date", "price"),
        [(id, NIGHT, p) for id, p in prices.items()],
    )
    schema = {"listing_id": "bigint", "latitude": "double", "longitude": "double"}
    locations_df = make_dataframe(
        spark, schema, [(1, 41.4, 2.1), (2, 41.4, 2.1), (3, 41.4001, 2.1)]
    )
    nearby_prices = dict(
        with_nearby_prices(calendar_df, locations_df, 100.0)
        .select("listing_id", "avg_price_nearby")
        .collect()
    )
    assert nearby_prices == pytest.approx({1: 60.0, 2: 5e17, 3: 5e17})
