"""Check that nearby events are aggregated per location without an extra shuffle or a subsequent sort."""

from __future__ import annotations

import re

from roomnights.analytics.duckdb_sql import LISTING_EVENT_EXPOSURE
from roomnights.analytics.queries import listing_event_exposure
from tests.support import assert_same_rows, get_executed_plan, run_sql, settings


def test_aggregates_are_not_shuffled_by_date_or_sorted_for_join(spark, awkward_market):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exposure_df = listing_event_exposure(spark, str(awkward_market))
        plan = get_executed_plan(exposure_df)
        assert_same_rows(exposure_df, run_sql(awkward_market, LISTING_EVENT_EXPOSURE))

    assert not re.search(r"Exchange hashpartitioning\(.*\bdate#", plan)
    assert set(re.findall(r"SortMergeJoin \[(\w+)", plan)) == {"cube", "listing_id"}
