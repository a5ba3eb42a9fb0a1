"""Tests that warehouse writes are atomic and modify only the affected partitions."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from roomnights.schemas import Table
from roomnights.sources.tables import read_table
from roomnights.sources.warehouse import (
    ConcurrentModificationError,
    Warehouse,
    append,
    overwrite,
)
from tests.support import (
    assert_same_rows,
    to_row_multiset,
    make_dataframe,
    append_table_file,
)

SALES = Table(
    "sales",
    {"day": "date", "item": "bigint"},
    ("day",),
    ("day", "item"),
    "day",
    ("item",),
)
NOTES = Table("notes", {"text": "string"}, key=("text",))
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (16, 17, 18))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_rows_are_partitioned_and_clustered(spark, warehouse):
    rows = [(day, item) for item in (3, 1, 2, 1) for day in (MONDAY, TUESDAY)]
    assert warehouse.publish(
        append(SALES, make_dataframe(spark, SALES, rows).repartition(4))
    ) == [8]

    assert to_row_multiset(reopen_warehouse(warehouse).read(SALES)) == Counter(rows)
    assert [Path(partition_dir).name for partition_dir in warehouse.folders(SALES)] == [
        "day=2026-03-16",
        "day=2026-03-17",
    ]
    for partition_dir in warehouse.folders(SALES):
        (file,) = Path(partition_dir).glob("*.parquet")
        assert pq.ParquetFile(file).read()["item"].to_pylist() == [1, 1, 2, 3]


def test_rewrite_preserves_unaffected_partitions_and_drops_empty_ones(spark, warehouse):
    warehouse.publish(
        append(
            SALES,
            make_dataframe(
                spark,
                SALES,
                [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 2), (WEDNESDAY, 3)],
            ),
        )
    )
    (monday_dir, *other_dirs), original_df = warehouse.folders(SALES), warehouse.read(
        SALES
    )

    warehouse.publish(
        warehouse.rewrite(
            SALES, original_df.filter("item = 2"), lambda df: df.filter("item != 2")
        )
    )

    assert to_row_multiset(warehouse.read(SALES)) == Counter(
        [(MONDAY, 1), (WEDNESDAY, 3)]
    )
    assert monday_dir in warehouse.folders(SALES) and len(warehouse.folders(SALES)) == 2
    assert warehouse.superseded_folders() == other_dirs
    assert original_df.count() == 4


def test_publish_commits_nothing_if_any_write_fails(spark, warehouse):
    warehouse.publish(append(SALES, make_dataframe(spark, SALES, [(MONDAY, 1)])))
    with pytest.raises(Exception, match="sales.day is required"):
        warehouse.publish(
            append(NOTES, make_dataframe(spark, NOTES, [("a",)])),
            overwrite(SALES, make_dataframe(spark, SALES, [(None, 2)])),
        )

    assert to_row_multiset(reopen_warehouse(warehouse).read(SALES)) == Counter(
        [(MONDAY, 1)]
    )
    assert reopen_warehouse(warehouse).read(NOTES).count() == 0


@pytest.mark.parametrize(
    "table", [SALES, replace(SALES, partition_by=None, cluster_by=())]
)
def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, table):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

    df = spark.range(60_000, numPartitions=2).select(
        lit(MONDAY).alias("day"), col("id").alias("item")
    )
    assert warehouse.publish(
        append(table, df.mapInArrow(fail_first_attempt, df.schema))
    ) == [60_000]
    assert_same_rows(warehouse.read(table), df)


def test_step_progress_and_writes_commit_atomically(spark, warehouse):
    note_df = make_dataframe(spark, NOTES, [("a",)])
    with pytest.raises(InterruptedError), warehouse.step("import", 4) as transaction:
        transaction.publish(append(NOTES, note_df))
        raise InterruptedError
    assert (
        not warehouse.has_finished("import", 4)
        and reopen_warehouse(warehouse).read(NOTES).count() == 0
    )

    with warehouse.step("import", 4) as transaction:
        transaction.publish(append(NOTES, note_df))
        transaction.publish(append(NOTES, transaction.read(NOTES)))
        assert reopen_warehouse(warehouse).read(NOTES).count() == 0
    reopened = reopen_warehouse(warehouse)
    assert reopened.read(NOTES).count() == 2
    assert [reopened.has_finished("import", position) for position in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    other_writer = reopen_warehouse(warehouse)
    warehouse.publish(append(NOTES, make_dataframe(spark, NOTES, [("first",)])))
    other_writer.publish(append(SALES, make_dataframe(spark, SALES, [(MONDAY, 1)])))
    with pytest.raises(ConcurrentModificationError):
        other_writer.publish(
            overwrite(NOTES, make_dataframe(spark, NOTES, [("second",)]))
        )

    assert to_row_multiset(reopen_warehouse(warehouse).read(NOTES)) == Counter(
        [("first",)]
    )
    assert reopen_warehouse(warehouse).read(SALES).count() == 1


def test_seed_data_is_copied_once_and_never_modified(spark, tmp_path):
    append_table_file(tmp_path / "opening", SALES, [(MONDAY, 1)])
    append_table_file(tmp_path / "opening", NOTES, [("kept",)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "opening"))
    for _ in range(2):
        warehouse.publish(
            warehouse.insert_new(
                SALES, make_dataframe(spark, SALES, [(MONDAY, 1), (MONDAY, None)])
            )
        )
    dry_run = Warehouse.scratch(spark, warehouse.root)
    dry_run.publish(append(SALES, make_dataframe(spark, SALES, [(TUESDAY, 2)])))

    assert dry_run.read(SALES).count() == 3
    assert to_row_multiset(read_table(spark, warehouse.root, SALES)) == Counter(
        [(MONDAY, 1), (MONDAY, None)]
    )
    assert to_row_multiset(read_table(spark, warehouse.root, NOTES)) == Counter(
        [("kept",)]
    )
    assert read_table(spark, str(tmp_path / "opening"), SALES).count() == 1


def test_emptied_table_does_not_fall_back_to_seed_data(spark, tmp_path):
    append_table_file(tmp_path, SALES, [(MONDAY, 1)])
    warehouse = Warehouse.scratch(spark, str(tmp_path))
    warehouse.publish(overwrite(SALES, warehouse.read(SALES).filter("item > 1")))
    assert reopen_warehouse(warehouse).read(SALES).count() == 0


def test_missing_seed_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.scratch(spark, str(tmp_path / "absent"))
