"""DuckDB reference queries for the data quality profiles and audits."""

from __future__ import annotations

from roomnights.duckdb_sql import cast_cell_sql, missing
from roomnights.plans.duckdb_sql import EXPLORATION_DATASET
from roomnights.plans.features import EXPLORATION_COLUMNS
from roomnights.schemas import CALENDAR, LISTINGS, STORED_TABLES

RAW_CELL_QUALITY = " UNION ALL ".join(
    f"""
    SELECT '{raw_name}' AS table_name, snapshot_date, '{name}' AS column_name,
           count(*) FILTER ({missing(name)}) AS n_missing, count({cast_cell_sql(name, dtype)}) AS n_readable,
           count(*) - n_missing - n_readable AS n_unreadable
    FROM {raw_name} GROUP BY snapshot_date"""
    for raw_name, table in (("raw_listings", LISTINGS), ("raw_calendar", CALENDAR))
    for name, dtype in table.without("snapshot_date").items()
    if dtype != "string"
)

STORED_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, coalesce(sum(size), 0)::BIGINT AS n_rows, count(*) AS n_keys,
           count(*) FILTER (size > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
           coalesce(max(size), 0) AS max_rows_per_key
    FROM (SELECT count(*) AS size, count(DISTINCT struct_pack({", ".join(table.without("ingested_at"))})) AS variants
          FROM {table.name} GROUP BY {", ".join(table.key)})"""
    for table in STORED_TABLES
)

PROFILE_SNAPSHOT_COUNTS = """
SELECT snapshot_date, count(DISTINCT id) AS n_listings, count(*) AS n_rows
FROM listings GROUP BY snapshot_date ORDER BY snapshot_date"""

PROFILE_CALENDAR = """
SELECT count(*) AS n_rows, count(*) - count(price) AS n_null_price, count(*) FILTER (available) AS n_available,
       count(*) FILTER (NOT available) AS n_unavailable, min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT listing_id) AS n_listings, count(DISTINCT snapshot_date) AS n_snapshots
FROM calendar_days"""

PROFILE_HOLIDAY_FLAGS = "SELECT applies_to_region, count(*) AS n_rows FROM holidays GROUP BY applies_to_region"

EXPLORATION_NULL_PROFILE = f"WITH dataset AS MATERIALIZED ({EXPLORATION_DATASET}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows, count(*) - count({name}) AS n_null
    FROM dataset""" for name, dtype in EXPLORATION_COLUMNS.items()
)
