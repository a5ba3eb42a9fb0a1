"""Merge-on-read upserts and deletes that change a few keys of a large table without rewriting it.

Replacement rows are appended to a revision table with an increasing ``revision`` number, and deleted
keys get a tombstone (``withdrawn``). Readers use the latest revision of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomnights.operators.keyed import anti_join_null_safe
from roomnights.schemas import Table


def get_revision_table(table: Table) -> Table:
    """Return the revision table definition for ``table``."""
    return Table(
        f"{table.name}_revisions",
        {**table.columns, "revision": "int", "withdrawn": "boolean"},
    )


def build_revision(
    table: Table, changed_keys: DataFrame, updates_df: DataFrame, revision_number: int
) -> DataFrame:
    """Build a revision replacing all rows of ``changed_keys`` with ``updates_df``. Absent keys get tombstones."""
    deleted_keys = anti_join_null_safe(
        changed_keys.select(*table.revised_by), updates_df, table.revised_by
    )
    upserts_df = table.conform(updates_df).withColumn("withdrawn", lit(False))
    changes_df = upserts_df.unionByName(
        deleted_keys.withColumn("withdrawn", lit(True)), allowMissingColumns=True
    )
    return changes_df.withColumn("revision", lit(revision_number))


def get_latest_revisions(table: Table, revisions: DataFrame) -> DataFrame:
    """Return the rows and tombstones from each key's latest revision."""
    max_revision = F.max("revision").over(Window.partitionBy(*table.revised_by))
    return (
        revisions.withColumn("_last", max_revision)
        .filter(col("revision") == col("_last"))
        .drop("_last")
    )


def apply_revisions(
    table: Table, base_df: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Merge the latest revisions into ``base_df`` and return the current rows of ``table``."""
    upserts_df = (
        get_latest_revisions(table, revisions)
        .filter(~col("withdrawn"))
        .select(*table.columns)
    )
    return anti_join_null_safe(base_df, revisions, table.revised_by).unionByName(
        upserts_df
    )
