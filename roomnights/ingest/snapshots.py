"""Load listing, calendar and review snapshots into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from roomnights.ingest import cleaning
from roomnights.market import SNAPSHOTS
from roomnights.operators.keyed import MAX_BROADCAST_ROWS
from roomnights.schemas import (
    CALENDAR,
    LISTINGS,
    RAW_CALENDAR,
    RAW_LISTINGS,
    RAW_REVIEWS,
    REVIEWS,
    Table,
)
from roomnights.session import checkpointed, run_in_parallel
from roomnights.sources.csv_snapshots import read_snapshots
from roomnights.sources.literals import create_literal_df
from roomnights.sources.warehouse import TableChange, Warehouse, append, overwrite

logger = logging.getLogger(__name__)

# The raw source of each table. A raw table's name is also its subfolder in the landing folder.
RAW_TABLE_BY_NAME = {
    LISTINGS.name: RAW_LISTINGS,
    CALENDAR.name: RAW_CALENDAR,
    REVIEWS.name: RAW_REVIEWS,
}

ACCEPTED_CALENDAR = replace(
    CALENDAR, name="accepted_calendar_rows", partition_by=None, cluster_by=()
)
REJECTED_CALENDAR = Table(
    "rejected_calendar_rows", {**RAW_CALENDAR.columns, "reason": "string"}
)

_SPARK_FAILURES = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class FileLoadResult:
    """Result of loading one table's files for one snapshot: loaded, skipped, refused or failed.

    Each row read is quarantined (missing key), filtered out (listing not priced in every snapshot) or loaded.
    """

    table_name: str
    snapshot_date: date
    status: str
    rows_read: int = 0
    rows_quarantined: int = 0
    rows_filtered: int = 0
    rows_loaded: int = 0
    ids_loaded: int = 0
    ids_consistent: int = 0
    error: str | None = None


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for raw rows of ``table`` with a missing or unparseable key."""
    columns = {**RAW_TABLE_BY_NAME[table.name].columns, "reason": "string"}
    return Table(f"quarantined_{table.name}", columns, partition_by="snapshot_date")


def ingest_snapshots(
    warehouse: Warehouse,
    landing_folder: str,
    snapshots: Sequence[date] = SNAPSHOTS,
    force: bool = False,
    tables: Sequence[Table] = (LISTINGS, CALENDAR),
    single_line: Collection[str] = (),
) -> list[FileLoadResult]:
    """Append raw CSV snapshots to ``tables``, keeping only listings priced in every snapshot.

    Snapshots already loaded into a table are skipped unless ``force`` is set. Each (table, snapshot) pair is
    parsed once and published independently with its quarantined rows, so a corrupt file does not block the
    others and a rerun loads only what is missing. If no listing is consistent, rows are counted but the load
    is refused. ``single_line`` names the tables whose fields never contain a line break.
    """
    spark, snapshots = warehouse.spark, sorted(set(snapshots))
    files = [(table, snapshot) for table in tables for snapshot in snapshots]

    def read_raw(table: Table, snapshot_dates: Sequence[date]) -> DataFrame:
        raw_table = RAW_TABLE_BY_NAME[table.name]
        return read_snapshots(
            spark,
            f"{landing_folder}/{raw_table.name}",
            raw_table,
            snapshot_dates,
            table.name not in single_line,
        )

    try:
        raw_listings = checkpointed(read_raw(LISTINGS, snapshots))
    except _SPARK_FAILURES as error:
        error_message = (
            f"The listings of a snapshot cannot be read: {_summarise_error(error)}"
        )
        logger.error("Snapshot load refused. %s", error_message)
        return [
            FileLoadResult(table.name, snapshot, "refused", error=error_message)
            for table, snapshot in files
        ]
    consistent_ids = checkpointed(cleaning.get_consistent_ids(raw_listings, snapshots))
    n_ids = consistent_ids.count()
    consistent_ids = (
        broadcast(consistent_ids) if n_ids <= MAX_BROADCAST_ROWS else consistent_ids
    )

    def prepare_table(table: Table) -> set[date]:
        """Return the snapshots to skip, copying in the table's initial rows if any snapshot remains to load."""
        existing = (
            set()
            if force or not n_ids
            else _stored_snapshots(warehouse, table, snapshots)
        )
        if n_ids and len(existing) < len(snapshots):
            warehouse.adopt(table)
        return existing

    snapshots_to_skip = {
        table.name: existing
        for table, existing in zip(
            tables, run_in_parallel(spark, prepare_table, tables)
        )
    }

    def load_file(file: tuple[Table, date]) -> FileLoadResult:
        table, snapshot = file
        make_result = partial(
            FileLoadResult, table.name, snapshot, ids_consistent=n_ids
        )
        if snapshot in snapshots_to_skip[table.name]:
            return make_result("skipped")
        try:
            raw_df = (
                raw_listings
                if table.name == LISTINGS.name
                else read_raw(table, [snapshot])
            )
            validated_df = checkpointed(
                cleaning.validate_rows(
                    raw_df.filter(col("snapshot_date") == snapshot), table
                )
            )
            counts = _count_row_outcomes(validated_df, table, consistent_ids)
            if not n_ids:
                return make_result(
                    "refused", **counts, error="No listing is priced in every snapshot."
                )
            warehouse.publish(
                *_build_file_changes(validated_df, table, snapshot, consistent_ids)
            )
        except _SPARK_FAILURES as error:
            return make_result(
                "failed" if n_ids else "refused", error=_summarise_error(error)
            )
        return make_result("loaded", **counts)

    results = run_in_parallel(spark, load_file, files)
    for result in results:
        logger.log(logging.ERROR if result.error else logging.INFO, "%s", result)
    return results


def with_stored_totals(
    warehouse: Warehouse, results: Sequence[FileLoadResult]
) -> DataFrame:
    """Join listing and calendar load results to the stored row count and price sum per table and snapshot."""
    columns = {
        "table_name": "string",
        "snapshot_date": "date",
        "status": "string",
        "rows_loaded": "bigint",
    }
    report = create_literal_df(
        warehouse.spark,
        columns,
        [[getattr(result, name) for name in columns] for result in results],
    )
    listings, calendar = (
        warehouse.read(table).select(
            lit(table.name).alias("table_name"), "snapshot_date", "price"
        )
        for table in (LISTINGS, CALENDAR)
    )
    totals = (
        listings.unionByName(calendar)
        .filter(col("snapshot_date").isin({result.snapshot_date for result in results}))
        .groupBy("table_name", "snapshot_date")
        .agg(count("*").alias("rows_stored"), F.sum("price").alias("price_sum"))
    )
    return report.join(
        broadcast(totals), ["table_name", "snapshot_date"], "left"
    ).fillna(0)


def rebuild_table(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    raw_listings: DataFrame,
    snapshots: Sequence[date] = SNAPSHOTS,
) -> DataFrame:
    """Overwrite ``table`` with the cleaned rows of ``raw_df``.

    Row counts before and after each filter are written to an audit table, logged and returned.
    """
    audit_table = Table(f"{table.name}_load_audit", cleaning.AUDIT_COLUMNS)
    consistent_ids = checkpointed(cleaning.get_consistent_ids(raw_listings, snapshots))
    warehouse.publish(
        overwrite(table, cleaning.clean_rows(raw_df, table, consistent_ids, snapshots)),
        overwrite(
            audit_table,
            cleaning.build_load_audit(raw_df, table, consistent_ids, snapshots),
        ),
    )
    audit_df = warehouse.read(audit_table)
    if logger.isEnabledFor(logging.INFO):
        for row in audit_df.collect():
            logger.info("%s: %s", table.name, row.asDict())
    return audit_df


def validate_calendar(warehouse: Warehouse, raw_calendar: DataFrame) -> tuple[int, int]:
    """Split raw calendar rows into accepted and rejected tables and return both row counts."""
    n_accepted, n_rejected = warehouse.publish(
        overwrite(ACCEPTED_CALENDAR, cleaning.get_valid_rows(raw_calendar, CALENDAR)),
        overwrite(
            REJECTED_CALENDAR, cleaning.get_rejected_rows(raw_calendar, CALENDAR)
        ),
    )
    logger.info("Calendar rows accepted: %d, rejected: %d", n_accepted, n_rejected)
    return n_accepted, n_rejected


def _count_row_outcomes(
    validated_df: DataFrame, table: Table, consistent_ids: DataFrame
) -> dict[str, int]:
    listing_counts = validated_df.groupBy(
        col(cleaning.listing_id_column(table)).alias("listing_id")
    ).agg(count("*").alias("n_read"), count_if(col("cells").isNull()).alias("n_valid"))
    is_consistent = col("consistent").isNotNull()
    totals = listing_counts.join(
        consistent_ids.withColumn("consistent", lit(True)), "listing_id", "left"
    ).agg(
        F.sum("n_read").alias("rows_read"),
        F.sum(col("n_read") - col("n_valid")).alias("rows_quarantined"),
        F.sum(when(~is_consistent, col("n_valid"))).alias("rows_filtered"),
        F.sum(when(is_consistent, col("n_valid"))).alias("rows_loaded"),
        count_if(is_consistent & (col("n_valid") > 0)).alias("ids_loaded"),
    )
    return totals.fillna(0).first().asDict()


def _build_file_changes(
    validated_df: DataFrame, table: Table, snapshot: date, consistent_ids: DataFrame
) -> tuple[TableChange, TableChange]:
    """Build the changes that append a file's accepted rows and overwrite its quarantine partition."""
    join_key = cleaning.listing_id_column(table)
    accepted_df = validated_df.dropna(subset=list(table.required)).join(
        consistent_ids.toDF(join_key), join_key, "left_semi"
    )
    rejected_df = cleaning.get_rejected_rows(
        validated_df.filter(col("cells").isNotNull()).select("cells.*"), table
    )
    return append(table, accepted_df), TableChange(
        get_quarantine_table(table),
        rejected_df,
        frozenset({f"snapshot_date={snapshot}"}),
    )


def _stored_snapshots(
    warehouse: Warehouse, table: Table, snapshots: Sequence[date]
) -> set[date]:
    existing_df = (
        warehouse.read(table)
        .select("snapshot_date")
        .filter(col("snapshot_date").isin(list(snapshots)))
    )
    return {snapshot for (snapshot,) in existing_df.distinct().collect()}


def _summarise_error(error: Exception) -> str:
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or type(error).__name__).strip().splitlines()[0]
