"""Shared SQL fragments for each package's ``duckdb_sql`` module.

Those modules hold DuckDB reference implementations of the package's queries. They favour
readability over performance, and the tests compare the Spark results against them.
Each table must be registered as a view of the same name.
"""

from __future__ import annotations

from roomnights.functions.cells import MISSING_MARKERS
from roomnights.schemas import CALENDAR, EVENTS, LISTINGS, WEATHER, Table

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def missing(column: str) -> str:
    """Build a predicate that checks whether a raw value is null or a missing-value marker."""
    return f"({column} IS NULL OR {column} IN ({_MISSING_MARKERS_SQL}))"


def cast_cell_sql(column: str, sql_type: str) -> str:
    """Build SQL that casts a raw column to ``sql_type``, stripping currency formatting from price columns."""
    if column in ("price", "adjusted_price") and sql_type == "double":
        column = f"regexp_replace({column}, '[$,]', '', 'g')"
    as_decimal = f"TRY_CAST({column} AS DECIMAL(38, 18))"
    condition, value = {
        "string": (f"NOT {missing(column)}", column),
        "boolean": (f"{column} IN ('t', 'f')", f"{column} = 't'"),
        "date": (
            f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')",
            f"TRY_CAST({column} AS DATE)",
        ),
        "bigint": (
            f"regexp_full_match({column}, {_NUMBER_PATTERN}) AND {as_decimal} % 1 = 0",
            f"TRY_CAST({as_decimal} AS BIGINT)",
        ),
        "double": (
            f"regexp_full_match({column}, {_NUMBER_PATTERN}) AND isfinite(TRY_CAST({column} AS DOUBLE))",
            f"TRY_CAST({column} AS DOUBLE)",
        ),
    }[sql_type]
    return f"CASE WHEN {condition} THEN {value} END"


def typed_table_sql(raw_table_name: str, table: Table) -> str:
    """Build a subquery that casts every row of a raw table to ``table``'s schema."""
    casts = (
        f"{cast_cell_sql(name, sql_type)} AS {name}"
        for name, sql_type in table.without("snapshot_date").items()
    )
    return f"(SELECT {', '.join(casts)}, snapshot_date FROM {raw_table_name})"


def deduplicate_sql(
    table: Table, key: str, order_by: str, source: str | None = None
) -> str:
    """Build a subquery that keeps the first row per ``key``, sorted by ``order_by``.

    Ties are broken by all columns in schema order, descending with nulls last.
    """
    tiebreakers = ", ".join(f'"{name}" DESC NULLS LAST' for name in table.columns)
    window = f"PARTITION BY {key} ORDER BY {order_by}, {tiebreakers}"
    return f"(SELECT * FROM {source or table.name} QUALIFY row_number() OVER ({window}) = 1)"


def haversine_sql(left: str, right: str) -> str:
    """Build SQL for the haversine distance in metres between two relations' coordinates."""
    return f"""(2 * 6371000 * asin(sqrt(
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def utc_date_sql(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


MONTH_START = "date_trunc('month', date)::DATE"

CURRENT_LISTINGS = deduplicate_sql(LISTINGS, "id", "snapshot_date DESC")
LISTING_SNAPSHOTS = deduplicate_sql(LISTINGS, "id, snapshot_date", "snapshot_date")
CURRENT_EVENTS = deduplicate_sql(EVENTS, "event_id", "ingested_at DESC NULLS LAST")
LATEST_CALENDAR_ROWS = deduplicate_sql(
    CALENDAR, "listing_id, date", "snapshot_date DESC"
)
PREFERRED_WEATHER = deduplicate_sql(
    WEATHER, "date", "source = 'historical' DESC, ingested_at DESC NULLS LAST"
)

OBSERVATIONS = """(
    SELECT listing_id, date, snapshot_date, bool_or(available IS FALSE)::INT AS is_occupied,
           min(available) AS available, min(price) AS price
    FROM calendar_days GROUP BY ALL)"""

NIGHTS = f"""(
    SELECT * EXCLUDE snapshot_date FROM {OBSERVATIONS}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY listing_id, date))"""

ENRICHED_NIGHTS = f"""(
    SELECT n.*, l.neighbourhood_cleansed, l.room_type, l.host_id, l.price AS listing_price
    FROM {NIGHTS} n LEFT JOIN {CURRENT_LISTINGS} l ON l.id = n.listing_id)"""

CALENDAR_TOTALS = """count(*) AS n_rows, count(*) FILTER (available IS FALSE) AS n_occupied,
    coalesce(sum(price), 0) AS price_sum"""

EVENT_TOTALS = """count(*) AS num_events,
    count(*) FILTER (category = 'concerts') AS num_concerts,
    count(*) FILTER (category = 'sports') AS num_sports,
    count(*) FILTER (category = 'festivals') AS num_festivals,
    max(phq_attendance) AS max_attendance, coalesce(sum(phq_attendance), 0)::BIGINT AS total_attendance"""
