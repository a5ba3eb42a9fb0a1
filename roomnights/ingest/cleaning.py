"""Parse and validate raw snapshot rows, keeping the listings that are priced in every requested snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from roomnights.functions import cells
from roomnights.operators.keyed import join_dimension_by_size
from roomnights.schemas import LISTINGS, Table
from roomnights.sources.literals import create_literal_df

AUDIT_COLUMNS = {
    "snapshot_date": "date",
    "rows_read": "bigint",
    "rows_valid": "bigint",
    "rows_kept": "bigint",
    "ids_valid": "bigint",
    "ids_kept": "bigint",
    "ids_consistent": "bigint",
    "ids_without_rows": "bigint",
}


def listing_consistency(
    raw_listings: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Count the requested snapshots that each listing appears in and is priced in.

    A listing is consistent if it is priced in every requested snapshot, not just those that have
    landed. Any non-missing price counts, even if it cannot be parsed.
    """
    listing_snapshots_df = (
        _filter_snapshots(raw_listings, snapshots)
        .groupBy(cells.whole_number(col("id")).alias("listing_id"), "snapshot_date")
        .agg(bool_or(~cells.is_missing(col("price"))).alias("priced"))
    )
    return (
        listing_snapshots_df.filter(col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            count("*").alias("snapshots_seen"),
            count_if("priced").alias("snapshots_priced"),
        )
        .withColumn("is_consistent", col("snapshots_priced") == len(set(snapshots)))
    )


def get_consistent_ids(raw_listings: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Return the ``listing_id`` of every listing that is priced in all ``snapshots``."""
    return (
        listing_consistency(raw_listings, snapshots)
        .filter("is_consistent")
        .select("listing_id")
    )


def validate_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast every raw row to ``table``'s schema.

    The ``cells`` column holds the raw values only for rows with a missing or malformed required value.
    """
    required_columns = _required_raw_columns(table)
    # Passing the keys through a generator parses them once; as plain expressions they would be
    # parsed again by each filter and join that Spark pushes down to the scan.
    parsed_keys = struct(
        *(_parse_column(table, name).alias(name) for name in required_columns)
    )
    keyed_df = raw_df.withColumn("_keys", explode(array(parsed_keys)))
    typed_columns = [
        col("_keys")[name] if name in required_columns else _parse_column(table, name)
        for name in table.columns
    ]
    is_invalid = reduce(or_, (col("_keys")[name].isNull() for name in required_columns))
    raw_values = when(is_invalid, struct(*table.columns)).alias("cells")
    return keyed_df.select(
        *(column.alias(name) for name, column in zip(table.columns, typed_columns)),
        raw_values,
    )


def get_valid_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with a valid value in every required column, cast to ``table``'s schema."""
    return (
        validate_rows(raw_df, table)
        .drop("cells")
        .dropna(subset=_required_raw_columns(table))
    )


def get_rejected_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the raw rows that ``get_valid_rows`` drops, each with its first rejection ``reason``."""
    rejection_reasons = [
        when(cells.is_missing(col(name)), f"missing_{name}").when(
            _parse_column(table, name).isNull(), f"bad_{name}"
        )
        for name in _required_raw_columns(table)
    ]
    return raw_df.withColumn("reason", coalesce(*rejection_reasons)).filter(
        col("reason").isNotNull()
    )


def clean_rows(
    raw_df: DataFrame, table: Table, ids_df: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Return the valid rows of ``snapshots`` for the listings in ``ids_df``."""
    id_column = listing_id_column(table)
    return join_dimension_by_size(
        get_valid_rows(_filter_snapshots(raw_df, snapshots), table),
        ids_df.toDF(id_column),
        id_column,
        "left_semi",
    )


def build_load_audit(
    raw_df: DataFrame, table: Table, ids_df: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Count the rows and listings remaining after each ``clean_rows`` filter, per requested snapshot.

    Rows are first aggregated by raw ID string, so IDs are parsed once per group instead of once per row.
    """
    id_column = listing_id_column(table)
    is_complete = lit(True)
    for name in _required_raw_columns(table):
        if name != id_column:
            is_complete &= _parse_column(table, name).isNotNull()
    listing_counts_df = (
        _filter_snapshots(raw_df, snapshots)
        .groupBy("snapshot_date", id_column)
        .agg(count("*").alias("n_read"), count_if(is_complete).alias("n_complete"))
        .groupBy("snapshot_date", _parse_column(table, id_column).alias("listing_id"))
        .agg(F.sum("n_read").alias("n_read"), F.sum("n_complete").alias("n_complete"))
        .join(ids_df.withColumn("consistent", lit(True)), "listing_id", "left")
    )
    is_valid = col("listing_id").isNotNull() & (col("n_complete") > 0)
    is_retained = is_valid & col("consistent")
    snapshot_counts_df = listing_counts_df.groupBy("snapshot_date").agg(
        F.sum("n_read").alias("rows_read"),
        F.sum(when(is_valid, col("n_complete"))).alias("rows_valid"),
        F.sum(when(is_retained, col("n_complete"))).alias("rows_kept"),
        count_if(is_valid).alias("ids_valid"),
        count_if(is_retained).alias("ids_kept"),
    )
    snapshot_dates_df = create_literal_df(
        raw_df.sparkSession,
        {"snapshot_date": "date"},
        [(day,) for day in sorted(set(snapshots))],
    )
    return (
        snapshot_dates_df.join(broadcast(snapshot_counts_df), "snapshot_date", "left")
        .fillna(0)
        .withColumn("ids_consistent", ids_df.agg(count("*")).scalar())
        .withColumn("ids_without_rows", col("ids_consistent") - col("ids_kept"))
    )


def _filter_snapshots(raw_df: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    return raw_df.filter(col("snapshot_date").isin(list(snapshots)))


def _parse_column(table: Table, name: str) -> Column:
    """Parse a raw column into its target type. ``snapshot_date`` is already typed and is passed through."""
    return (
        col(name)
        if name == "snapshot_date"
        else cells.get_cell_parser(name, table.columns[name])(col(name))
    )


def _required_raw_columns(table: Table) -> list[str]:
    return [name for name in table.required if name != "snapshot_date"]


def listing_id_column(table: Table) -> str:
    """Return the name of ``table``'s listing ID column."""
    return "id" if table.name == LISTINGS.name else "listing_id"
