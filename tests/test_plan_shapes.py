"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from roomnights.catalogue import discover_queries
from roomnights.operators import keyed
from roomnights.plans.features import occupancy_features
from roomnights.plans.history import join_listings_asof
from roomnights.plans.nights import nights
from roomnights.plans.staging import current_listings, read_market, stage
from tests.support import assert_same_rows, get_executed_plan, settings

REPORT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if re.search("analytics|quality", query.__module__)
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def stored(spark, awkward_market):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield read_market(spark, str(awkward_market))


def get_final_plan(df) -> str:
    return get_executed_plan(df).split("\n+- == Initial Plan ==")[0]


def test_occupancy_features_prune_calendar_scan_and_avoid_shuffle(stored):
    plan = get_final_plan(occupancy_features(stage(stored)))

    (scan,) = [line for line in plan.splitlines() if "calendar_days" in line]
    assert "ReadSchema: struct<listing_id:bigint,date:date,available:boolean>" in scan
    assert "GreaterThanOrEqual(date,2025-06-12)" in scan
    assert "hashpartitioning(listing_id" not in plan


def test_listings_over_broadcast_limit_use_one_shuffled_hash_join(
    spark, stored, monkeypatch
):
    expected = occupancy_features(stage(stored)).toArrow()
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", stored.holidays.count())
    with settings(spark, NO_BROADCAST_CONF):
        features_df = occupancy_features(stage(stored))
        assert re.findall(
            "SortMergeJoin|ShuffledHashJoin", get_final_plan(features_df)
        ) == ["ShuffledHashJoin"]
        assert_same_rows(features_df, expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(40, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_asof_join_uses_sort_merge_only_when_listings_exceed_task_limit(
    spark, stored, monkeypatch, limit, join
):
    expected = join_listings_asof(stored.calendar, stored.listings).toArrow()
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", limit)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_listings_asof(stored.calendar, stored.listings)
        assert re.findall(
            "SortMergeJoin|ShuffledHashJoin", get_final_plan(joined_df)
        ) == [join]
        assert_same_rows(joined_df, expected)


def test_nightly_occupancy_uses_single_hash_aggregation(stored):
    plan = get_final_plan(
        nights(stored.calendar).select("listing_id", "date", "is_occupied")
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "price" not in plan


def test_current_listings_prunes_non_tiebreaker_columns(stored):
    assert "amenities" not in get_final_plan(
        current_listings(stored.listings, "room_type")
    )


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_market, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = (
            REPORT_QUERIES[name](spark, str(awkward_market))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
