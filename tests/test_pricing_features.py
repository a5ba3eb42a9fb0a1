"""Tests that pricing features are computed on packed nights and exploded to one row per night only on write."""

from __future__ import annotations

from roomnights.ingest.cleaning import get_valid_rows
from roomnights.operators.spans import unpack_spans
from roomnights.plans.nights import nights, pack_nights
from roomnights.plans.pricing_features import build_pricing_features
from roomnights.schemas import CALENDAR, RAW_REVIEWS, REVIEWS
from roomnights.sources.tables import read_table
from roomnights.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_executed_plan


def test_pack_nights_round_trip(spark, awkward_market):
    stored_df = read_table(spark, str(awkward_market), CALENDAR)
    calendar_df = stored_df.union(stored_df.withColumn("date", stored_df.date - 20_455))
    expected_df = nights(calendar_df)
    assert_same_rows(
        unpack_spans(pack_nights(calendar_df)).select(expected_df.columns), expected_df
    )


def test_pricing_features_avoid_shuffle_by_date(
    spark, tmp_path, awkward_market, written
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(awkward_market))
    build_pricing_features(
        warehouse, get_valid_rows(warehouse.read(RAW_REVIEWS), REVIEWS)
    )

    shuffles = [
        line
        for df in written
        for line in get_executed_plan(df).splitlines()
        if "partitioning(" in line
    ]
    assert shuffles and not any(
        "(date#" in line or " date#" in line for line in shuffles if " id#" not in line
    )
