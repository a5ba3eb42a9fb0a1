"""Write micro-batches to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from roomnights.schemas import Table
from roomnights.session import cached
from roomnights.sources.revisions import (
    build_revision,
    get_latest_revisions,
    get_revision_table,
)
from roomnights.sources.warehouse import Warehouse, append, overwrite

# Compaction threshold: the maximum number of revisions to merge on read.
MAX_REVISIONS = 16
# Rewrite the base table only when its revisions reach this fraction of its row count.
REWRITE_SHARE = 0.25


def create_warehouse_writer(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    apply_batch: Callable[[Warehouse, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that calls ``apply_batch`` on each micro-batch. The caller sets the trigger and starts it.

    Everything ``apply_batch`` publishes is committed atomically with the batch ID. Spark replays
    the last batch after a restart, and the ID shows whether it was already committed. The stream's
    checkpoint is stored in the warehouse, since neither is valid without the other.
    """
    step = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_finished(step, batch_id):
            # Spark saves an aggregation's state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.step(step, batch_id) as txn:
            apply_batch(txn, batch_df)

    return rows.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).foreachBatch(commit_batch)


def create_upsert_writer(
    warehouse: Warehouse,
    table: Table,
    aggregated_df: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation, grouped by ``table.revised_by``, into ``table``.

    The existing rows of each changed key are replaced by the zero or more rows that ``to_rows`` derives
    from its aggregate. The state store emits only changed keys, and each batch writes only those, as a revision.
    """
    revision_table = get_revision_table(table)

    def upsert_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        if not txn.has(table):
            txn.publish(overwrite(table, to_rows(batch_df)))
            return
        txn.adopt(table)
        revision_number = len(txn.folders(revision_table))
        with cached(batch_df):
            revision_df = build_revision(
                table, batch_df, to_rows(batch_df), revision_number
            )
            txn.publish(
                append(revision_table, revision_df)
                if revision_number
                else overwrite(revision_table, revision_df)
            )
        if len(txn.folders(revision_table)) >= MAX_REVISIONS:
            _compact(txn, table)

    return create_warehouse_writer(
        warehouse, table.name, aggregated_df, upsert_batch
    ).outputMode("update")


def _compact(warehouse: Warehouse, table: Table) -> None:
    """Merge revisions into the base table if they reach ``REWRITE_SHARE``, otherwise into a single revision."""
    revision_table = get_revision_table(table)
    revisions_df = warehouse.read(revision_table)
    current_df = warehouse.read(table)
    if revisions_df.count() >= REWRITE_SHARE * current_df.count():
        warehouse.publish(
            overwrite(table, current_df),
            overwrite(revision_table, revisions_df.limit(0)),
        )
    else:
        warehouse.publish(
            overwrite(
                revision_table,
                get_latest_revisions(table, revisions_df).withColumn(
                    "revision", lit(0)
                ),
            )
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
