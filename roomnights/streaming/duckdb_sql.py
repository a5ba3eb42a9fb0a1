"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from __future__ import annotations

from roomnights.duckdb_sql import (
    CALENDAR_TOTALS,
    CURRENT_LISTINGS,
    EVENT_TOTALS,
    MONTH_START,
    OBSERVATIONS,
    typed_table_sql,
)
from roomnights.ingest.duckdb_sql import (
    CALENDAR_CLEAN,
    EVENTS_FLATTEN,
    VALID_SIGNUPS,
    WEATHER_RESPONSES_FLATTEN,
)
from roomnights.schemas import REVIEWS

STREAM_CALENDAR_INGEST = f"SELECT snapshot_date, date, {CALENDAR_TOTALS} FROM ({CALENDAR_CLEAN}) GROUP BY ALL"

STREAM_LISTINGS_LATEST = f"""
WITH seen AS (
    SELECT id AS listing_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           count(DISTINCT snapshot_date) AS n_snapshots
    FROM listings GROUP BY id)
SELECT seen.*, host_id, neighbourhood_cleansed, room_type, price AS listing_price
FROM seen JOIN {CURRENT_LISTINGS} ON id = listing_id"""

STREAM_NEIGHBOURHOOD_OCCUPANCY = f"""
SELECT c.snapshot_date, neighbourhood_cleansed, date - dayofweek(date)::INT AS week_start, count(*) AS n_rows,
       count(*) FILTER (available IS FALSE) AS n_occupied, avg((available IS FALSE)::INT) AS occupancy_rate
FROM calendar_days c LEFT JOIN {CURRENT_LISTINGS} ON id = listing_id GROUP BY ALL"""

STREAM_AVAILABILITY_CHANGES = f"""
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY snapshot_date DESC) AS age FROM {OBSERVATIONS})
SELECT listing_id, date, a.snapshot_date AS from_snapshot, b.snapshot_date AS to_snapshot,
       if(b.is_occupied = 1, 'booked', 'released') AS change
FROM aged a JOIN aged b USING (listing_id, date) WHERE a.age = 2 AND b.age = 1 AND a.is_occupied <> b.is_occupied"""

STREAM_REVIEW_COUNTS = f"""
SELECT listing_id, {MONTH_START} AS month_start, count(DISTINCT id) AS n_reviews, max(date) AS last_review
FROM {typed_table_sql("raw_reviews", REVIEWS)}
WHERE listing_id IS NOT NULL AND id IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

STREAM_WEATHER_UPSERT = f"""
WITH landed AS MATERIALIZED ({WEATHER_RESPONSES_FLATTEN})
SELECT * FROM weather w
WHERE NOT EXISTS (FROM landed l WHERE l.date = w.date AND (l.source = 'historical' OR w.source = 'forecast'))
UNION ALL
SELECT * EXCLUDE (response_id, position) FROM landed w
WHERE NOT EXISTS (
    FROM landed l
    WHERE l.date = w.date AND (l.source = 'historical' OR w.source = 'forecast')
      AND (l.ingested_at, l.response_id) > (w.ingested_at, w.response_id))"""

STREAM_EVENTS_DAILY = f"""
WITH latest AS (
    FROM ({EVENTS_FLATTEN})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, page_id DESC, position DESC) = 1)
SELECT start_date AS date, {EVENT_TOTALS} FROM latest GROUP BY start_date"""

STREAM_SIGNUP_ACCOUNTS = f"""
SELECT address AS email, request_id, name, sha256(password) AS password_hash,
       count(*) OVER (PARTITION BY address) - 1 AS n_refused
FROM {VALID_SIGNUPS} QUALIFY attempt = 1"""
