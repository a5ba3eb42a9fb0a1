"""Tests for listing and calendar snapshot ingestion and calendar maintenance. The corrupt files are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from roomnights.ingest import calendar_upkeep, snapshots
from roomnights.schemas import (
    CALENDAR,
    LISTINGS,
    RAW_CALENDAR,
    RAW_LISTINGS,
    RAW_REVIEWS,
    REVIEWS,
)
from roomnights.sources.tables import read_table, read_tables
from roomnights.sources.warehouse import Warehouse, append
from tests.support import to_row_multiset, make_dataframe, write_csv

AUTUMN = date(2025, 9, 14)
WINTER = date(2025, 12, 14)
SNAPSHOT_DATES = [AUTUMN, WINTER]
NIGHT = date(2026, 1, 1)
NEXT_NIGHT = date(2026, 1, 2)


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create a landing directory where listing 1 has a price in both snapshots and listing 2 only in the first."""
    landing_dir = tmp_path / "landing"
    for snapshot_date, second_price in ((AUTUMN, "$5"), (WINTER, "N/A")):
        write_csv(
            landing_dir / "raw_listings",
            snapshot_date,
            ["id", "price"],
            [("1.0", "$1,200.00"), ("2", second_price)],
        )
        rows = [
            ("1", NIGHT, "f"),
            ("1", NIGHT, "f"),
            ("1", "soon", "t"),
            ("2", NIGHT, "t"),
        ]
        write_csv(
            landing_dir / "raw_calendar",
            snapshot_date,
            ["listing_id", "date", "available"],
            rows,
        )
    return landing_dir


def load(
    warehouse: Warehouse, landing_dir: Path, snapshot_dates=SNAPSHOT_DATES, **options
) -> list[tuple]:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    results = snapshots.ingest_snapshots(
        reopened, str(landing_dir), snapshot_dates, **options
    )
    return [(result.status, result.rows_loaded) for result in results]


def test_loaded_snapshot_is_skipped_unless_forced(spark, warehouse, landing):
    all_loaded = [("loaded", 1), ("loaded", 1), ("loaded", 2), ("loaded", 2)]
    assert load(warehouse, landing) == all_loaded
    assert load(warehouse, landing) == [("skipped", 0)] * 4

    listings_df, calendar_df = read_tables(spark, warehouse.root, LISTINGS, CALENDAR)
    assert to_row_multiset(listings_df, "id", "price", "snapshot_date") == Counter(
        [(1, 1200.0, AUTUMN), (1, 1200.0, WINTER)]
    )
    assert to_row_multiset(calendar_df, "listing_id", "date", "available", "price") == {
        (1, NIGHT, False, None): 4
    }

    assert load(warehouse, landing, force=True) == all_loaded
    assert read_table(spark, warehouse.root, CALENDAR).count() == 8


def test_row_counts_reconcile_and_quarantine_is_idempotent(warehouse, landing):
    for force in (False, True):
        *_, calendar_result = snapshots.ingest_snapshots(
            warehouse, str(landing), SNAPSHOT_DATES, force
        )
        assert calendar_result == snapshots.FileLoadResult(
            "calendar_days",
            WINTER,
            "loaded",
            4,
            rows_quarantined=1,
            rows_filtered=1,
            rows_loaded=2,
            ids_loaded=1,
            ids_consistent=1,
        )
        quarantined = to_row_multiset(
            warehouse.read(snapshots.get_quarantine_table(CALENDAR)),
            "snapshot_date",
            "date",
            "reason",
        )
        assert quarantined == Counter(
            (snapshot_date, "soon", "bad_date") for snapshot_date in SNAPSHOT_DATES
        )


def test_truncated_file_loads_no_rows_and_succeeds_after_repair(
    spark, warehouse, landing
):
    rows = [("1", NEXT_NIGHT, f"t{index}") for index in range(200_000)]
    part_file = write_csv(
        landing / "raw_calendar", WINTER, ["listing_id", "date", "available"], rows
    )
    original_bytes = part_file.read_bytes()
    part_file.write_bytes(original_bytes[: len(original_bytes) * 3 // 4])

    assert load(warehouse, landing) == [
        ("loaded", 1),
        ("loaded", 1),
        ("loaded", 2),
        ("failed", 0),
    ]
    assert to_row_multiset(
        read_table(spark, warehouse.root, CALENDAR), "snapshot_date"
    ) == {(AUTUMN,): 2}

    part_file.write_bytes(original_bytes)
    assert load(warehouse, landing) == [("skipped", 0)] * 3 + [("loaded", 200_002)]


def test_load_is_refused_without_consistent_listings(warehouse, landing):
    spring = date(2026, 3, 15)
    assert load(warehouse, landing, [*SNAPSHOT_DATES, spring]) == [("refused", 0)] * 6

    write_csv(landing / "raw_listings", spring, ["id", "price"], [("3", "$9")])
    assert load(warehouse, landing, [*SNAPSHOT_DATES, spring]) == [("refused", 0)] * 6
    result, *_ = snapshots.ingest_snapshots(
        warehouse, str(landing), [*SNAPSHOT_DATES, spring]
    )
    assert (result.rows_read, result.rows_filtered, result.ids_consistent) == (2, 2, 0)
    assert not Path(warehouse.root).exists()


def test_loads_review_snapshots(warehouse, landing):
    write_csv(
        landing / "raw_reviews",
        AUTUMN,
        ["listing_id", "id", "date"],
        [("1", "7", NIGHT), ("1", "", NIGHT)],
    )
    assert load(warehouse, landing, tables=[REVIEWS]) == [("loaded", 1), ("failed", 0)]


def test_accepted_and_rejected_counts_sum_to_input_count(
    spark, warehouse, awkward_market
):
    raw_df = read_table(spark, str(awkward_market), RAW_CALENDAR)
    n_accepted, n_rejected = snapshots.validate_calendar(warehouse, raw_df)

    assert n_accepted and n_rejected and n_accepted + n_rejected == raw_df.count()
    assert dict(warehouse.read(snapshots.ACCEPTED_CALENDAR).dtypes) == CALENDAR.columns


def test_rebuild_reports_row_counts_before_and_after_id_filter(spark, warehouse):
    listings_df = make_dataframe(
        spark,
        RAW_LISTINGS,
        [
            {"id": "1", "price": "on request", "snapshot_date": day}
            for day in SNAPSHOT_DATES
        ],
    )
    id_pairs = [("1", "7"), (" 1 ", "7"), ("2", "8"), ("1", "x")]
    reviews = [
        {
            "listing_id": listing_id,
            "id": review_id,
            "date": "2025-01-01",
            "snapshot_date": AUTUMN,
        }
        for listing_id, review_id in id_pairs
    ]

    counts_df = snapshots.rebuild_table(
        warehouse,
        REVIEWS,
        make_dataframe(spark, RAW_REVIEWS, reviews),
        listings_df,
        SNAPSHOT_DATES,
    )

    assert to_row_multiset(
        counts_df, "snapshot_date", "rows_read", "rows_valid", "rows_kept"
    ) == Counter([(AUTUMN, 4, 3, 2), (WINTER, 0, 0, 0)])
    assert warehouse.read(REVIEWS).count() == 2


def test_replace_snapshot_preserves_other_snapshots_and_drops_empty_partitions(
    spark, warehouse
):
    def make_calendar(*rows):
        return make_dataframe(
            spark,
            CALENDAR,
            [dict(zip(("listing_id", "date", "snapshot_date"), row)) for row in rows],
        )

    unaffected_date = date(2026, 6, 1)
    warehouse.publish(
        append(
            CALENDAR,
            make_calendar(
                (1, NIGHT, AUTUMN),
                (1, NIGHT, WINTER),
                (1, NEXT_NIGHT, AUTUMN),
                (1, unaffected_date, WINTER),
            ),
        )
    )
    unaffected_dir = warehouse.folders(CALENDAR)[-1]
    assert calendar_upkeep.replace_snapshot(warehouse, make_calendar(), AUTUMN) == 0
    assert warehouse.read(CALENDAR).count() == 4

    for _ in range(2):
        calendar_upkeep.replace_snapshot(
            warehouse, make_calendar((2, NIGHT, AUTUMN)), AUTUMN
        )
        stored_rows = to_row_multiset(
            warehouse.read(CALENDAR), "listing_id", "date", "snapshot_date"
        )
        assert stored_rows == Counter(
            [(2, NIGHT, AUTUMN), (1, NIGHT, WINTER), (1, unaffected_date, WINTER)]
        )
        assert len(
            warehouse.folders(CALENDAR)
        ) == 2 and unaffected_dir in warehouse.folders(CALENDAR)
