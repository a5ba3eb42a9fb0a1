"""Entry points for running the profiles and audits on a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomnights.operators.profiling import key_audit, preview
from roomnights.plans.staging import read_market
from roomnights.quality import profiles
from roomnights.schemas import (
    CALENDAR,
    HOLIDAYS,
    LISTINGS,
    RAW_CALENDAR,
    RAW_LISTINGS,
    STORED_TABLES,
)
from roomnights.sources.tables import read_table


def raw_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parseable and unparseable values per raw table, snapshot and non-string column."""
    table_pairs = ((RAW_LISTINGS, LISTINGS), (RAW_CALENDAR, CALENDAR))
    return _union_with_table_name(
        {
            raw.name: profiles.cell_quality(read_table(spark, data_dir, raw), table)
            for raw, table in table_pairs
        }
    )


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting keys in each stored table, ignoring ``ingested_at`` when detecting conflicts."""
    return _union_with_table_name(
        {
            table.name: key_audit(
                read_table(spark, data_dir, table), table.key, ["ingested_at"]
            )
            for table in STORED_TABLES
        }
    )


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows from each stored table as JSON."""
    return _union_with_table_name(
        {
            table.name: preview(read_table(spark, data_dir, table))
            for table in STORED_TABLES
        }
    )


def profile_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings and rows in each stored snapshot."""
    return profiles.snapshot_sizes(read_table(spark, data_dir, LISTINGS))


def profile_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored calendar's row count, null prices, availability, date range, listings and snapshots."""
    return profiles.calendar_profile(read_table(spark, data_dir, CALENDAR))


def profile_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored holidays by whether they apply to the region."""
    return profiles.holiday_flag_counts(read_table(spark, data_dir, HOLIDAYS))


def exploration_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column types and null counts of the exploration dataset."""
    return profiles.exploration_nulls(read_market(spark, data_dir))


def _union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
