"""Test deduplication, shuffle counts and partition sizes in calendar compaction."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from roomnights.ingest import calendar_upkeep
from roomnights.ingest.calendar_upkeep import COMPACT_CALENDAR, compact_calendar
from roomnights.schemas import CALENDAR
from roomnights.sources.warehouse import Warehouse
from tests.support import to_row_multiset, get_executed_plan, append_table_file

OLD, NEW = date(2025, 12, 14), date(2026, 3, 15)


def night(
    listing_id: int | None,
    day: int = 0,
    snapshot: date = NEW,
    price: float | None = None,
) -> dict:
    return {
        "listing_id": listing_id,
        "date": NEW + timedelta(day),
        "snapshot_date": snapshot,
        "price": price,
    }


def get_shuffle_partitionings(df) -> list[str]:
    return re.findall(
        r"Exchange (\w+)partitioning",
        get_executed_plan(df).split("\n+- == Initial Plan ==")[0],
    )


@pytest.fixture
def compact(spark, tmp_path):
    def run_compaction(rows: list[dict]):
        append_table_file(tmp_path / "tables", CALENDAR, rows)
        warehouse = Warehouse(
            spark, str(tmp_path / "warehouse"), str(tmp_path / "tables")
        )
        compact_calendar(warehouse)
        return warehouse.read(COMPACT_CALENDAR)

    return run_compaction


def test_compaction_uses_single_range_shuffle(compact, written):
    compact([night(listing_id, day) for listing_id in range(3) for day in range(3)])
    assert get_shuffle_partitionings(*written) == ["range"]


def test_partition_size_is_bounded_when_rows_share_one_date(
    spark, compact, written, monkeypatch
):
    monkeypatch.setattr(calendar_upkeep, "ROWS_PER_TASK", 50)
    compact(
        [
            night(listing_id)
            for listing_id in range(200 * spark.sparkContext.defaultParallelism)
        ]
    )
    assert (
        max(
            size
            for _, size in written[0].groupBy(spark_partition_id()).count().collect()
        )
        < 75
    )


@pytest.mark.parametrize(("limit", "n_shuffles"), [(10, 3), (1000, 1)])
def test_skew_handling_preserves_results_with_duplicates_ties_and_nulls(
    compact, written, monkeypatch, limit, n_shuffles
):
    monkeypatch.setattr(calendar_upkeep, "ROWS_PER_TASK", limit)
    hot_key_rows = [
        night(1, price=70.0),
        night(1),
        night(1, snapshot=OLD, price=90.0),
    ] * 20
    other_rows = [night(2), night(2), night(3, snapshot=OLD, price=50.0), night(3)]

    compacted_df = compact([*hot_key_rows, night(1, day=1, snapshot=OLD), *other_rows])

    expected = [
        (1, NEW, 70.0, 59),
        (1, OLD, None, 0),
        (2, NEW, None, 1),
        (3, NEW, None, 1),
    ]
    assert to_row_multiset(
        compacted_df, "listing_id", "snapshot_date", "price", "rows_dropped"
    ) == dict.fromkeys(expected, 1)
    assert len(get_shuffle_partitionings(*written)) == n_shuffles


def test_empty_input_returns_no_rows(compact):
    assert compact([]).count() == 0


def test_null_listing_id_raises_instead_of_being_dropped(compact, monkeypatch):
    monkeypatch.setattr(calendar_upkeep, "ROWS_PER_TASK", 2)
    with pytest.raises(Exception, match="listing_id is required"):
        compact([night(1), night(None)] * 3)
