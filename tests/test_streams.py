"""Tests that streaming output is independent of input order, micro-batch boundaries and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roomnights.cli import STREAMS
from roomnights.ingest.calendar_upkeep import calendar_totals
from roomnights.schemas import CALENDAR, LISTINGS, SIGNUPS, WEATHER
from roomnights.sources.revisions import get_revision_table
from roomnights.sources.tables import read_table, read_tables, stream_table
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming import duckdb_sql, feeds, sink, snapshots
from roomnights.streaming.sink import run_available_now
from tests.support import assert_same_rows, to_row_multiset, append_table_file, run_sql

STREAM_CASES = {
    "calendar": (CALENDAR, duckdb_sql.STREAM_CALENDAR_INGEST),
    "current-listings": (snapshots.CURRENT_LISTINGS, duckdb_sql.STREAM_LISTINGS_LATEST),
    "weekly-occupancy": (
        snapshots.WEEKLY_OCCUPANCY,
        duckdb_sql.STREAM_NEIGHBOURHOOD_OCCUPANCY,
    ),
    "availability-changes": (
        snapshots.AVAILABILITY_CHANGES,
        duckdb_sql.STREAM_AVAILABILITY_CHANGES,
    ),
    "monthly-reviews": (snapshots.MONTHLY_REVIEWS, duckdb_sql.STREAM_REVIEW_COUNTS),
    "weather": (WEATHER, duckdb_sql.STREAM_WEATHER_UPSERT),
    "daily-events": (feeds.DAILY_EVENTS, duckdb_sql.STREAM_EVENTS_DAILY),
    "accounts": (feeds.ACCOUNTS, duckdb_sql.STREAM_SIGNUP_ACCOUNTS),
}


class CrashAfterPublish(Warehouse):
    """Simulate the worst-case crash: after a batch is committed to the tables but before Spark checkpoints it."""

    def _commit(self, expected_state, new_state):
        super()._commit(expected_state, new_state)
        if not self._is_draft:
            raise InterruptedError


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_and_restart_do_not_change_result(
    spark, tmp_path, awkward_market, name
):
    (make_writer, source_table, static_tables), (target_table, reference_sql) = (
        STREAMS[name],
        STREAM_CASES[name],
    )
    rows = pq.read_table(awkward_market / f"{source_table.name}.parquet")
    permutation = Random(5).sample(range(rows.num_rows), rows.num_rows)
    root = str(tmp_path / "warehouse")
    seed_dir = str(awkward_market) if target_table is WEATHER else None

    def run_stream(warehouse_cls: type[Warehouse]) -> None:
        stream_df = stream_table(spark, str(tmp_path), source_table, files_per_batch=1)
        run_available_now(
            make_writer(
                warehouse_cls(spark, root, seed_dir),
                stream_df,
                *read_tables(spark, str(awkward_market), *static_tables),
            )
        )

    append_table_file(tmp_path, source_table, rows.take(permutation[0::3]))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_stream(CrashAfterPublish)
    append_table_file(tmp_path, source_table, rows.take(permutation[1::3]))
    append_table_file(tmp_path, source_table, rows.take(permutation[2::3]))
    run_stream(Warehouse)

    expected = run_sql(awkward_market, reference_sql)
    stored_df = read_table(spark, root, target_table)
    result_df = (
        calendar_totals(stored_df, "snapshot_date", "date")
        if target_table is CALENDAR
        else stored_df
    )
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_late_data_retracts_availability_change(spark, tmp_path, warehouse):
    def process_batch(*observations: tuple[int, bool]) -> Counter:
        night_key = {"listing_id": 1, "date": date(2026, 7, 1)}
        rows = [
            {**night_key, "snapshot_date": date(2026, month, 1), "available": available}
            for month, available in observations
        ]
        append_table_file(tmp_path, CALENDAR, rows)
        run_available_now(
            snapshots.availability_changes_writer(
                warehouse, stream_table(spark, str(tmp_path), CALENDAR)
            )
        )
        return to_row_multiset(warehouse.read(snapshots.AVAILABILITY_CHANGES), "change")

    assert process_batch((1, True), (3, False)) == {("booked",): 1}
    assert process_batch((2, False)) == {}
    assert process_batch((4, True)) == {("released",): 1}


def test_batches_write_only_changed_rows_until_compaction(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_REVISIONS", 2)
    table = snapshots.CURRENT_LISTINGS
    expected_prices = {}

    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.root).glob("current_*/*/*.parquet")
        )

    def process_batch(listing_ids: range, month: int) -> int:
        count_before = count_rows_on_disk()
        expected_prices.update(dict.fromkeys(listing_ids, month))
        append_table_file(
            tmp_path,
            LISTINGS,
            [
                {
                    "id": listing_id,
                    "price": month,
                    "snapshot_date": date(2026, month, 1),
                }
                for listing_id in listing_ids
            ],
        )
        run_available_now(
            snapshots.current_listings_writer(
                warehouse, stream_table(spark, str(tmp_path), LISTINGS)
            )
        )
        assert to_row_multiset(
            read_table(spark, warehouse.root, table), "listing_id", "listing_price"
        ) == Counter(expected_prices.items())
        return count_rows_on_disk() - count_before

    assert process_batch(range(5000), 1) == 5000
    assert process_batch(range(100), 2) == 100
    assert process_batch(range(50, 150), 3) == 100 + 150
    assert process_batch(range(140, 2140), 4) == 2000 + 5000 and not warehouse.folders(
        get_revision_table(table)
    )
    assert process_batch(range(4990, 5010), 5) == 20


def test_plaintext_passwords_are_not_persisted(spark, warehouse, awkward_market):
    run_available_now(
        feeds.accounts_writer(
            warehouse, stream_table(spark, str(awkward_market), SIGNUPS)
        )
    )

    state_df = spark.read.format("statestore").load(
        str(Path(warehouse.root, "streams", feeds.ACCOUNTS.name))
    )
    persisted_text = str(
        state_df.collect()
        + spark.read.parquet(*warehouse.folders(feeds.ACCOUNTS)).collect()
    )
    passwords = {
        row.password
        for row in read_table(spark, str(awkward_market), SIGNUPS).dropna().collect()
    }
    assert state_df.count() > 0 and not [
        password for password in passwords if password in persisted_text
    ]
