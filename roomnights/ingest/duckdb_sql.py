"""DuckDB SQL equivalents of the ingestion queries."""

from __future__ import annotations

from roomnights.duckdb_sql import (
    CALENDAR_TOTALS,
    CURRENT_EVENTS,
    LATEST_CALENDAR_ROWS,
    cast_cell_sql,
    deduplicate_sql,
    missing,
    typed_table_sql,
    utc_date_sql,
)
from roomnights.schemas import CALENDAR, EVENTS, LISTINGS, REVIEWS, WEATHER
from roomnights.sources.weather_responses import SERVICE_FIELDS

REQUESTED_SNAPSHOTS = "(SELECT unnest([DATE '2025-09-14', DATE '2025-12-14', DATE '2026-03-15']) AS snapshot_date)"

CONSISTENT_LISTING_IDS = f"""
SELECT {cast_cell_sql("id", "bigint")} AS listing_id, count(DISTINCT snapshot_date) AS snapshots_seen,
       count(DISTINCT snapshot_date) FILTER (NOT {missing("price")}) AS snapshots_priced,
       snapshots_priced = 3 AS is_consistent
FROM raw_listings WHERE snapshot_date IN {REQUESTED_SNAPSHOTS} AND listing_id IS NOT NULL GROUP BY listing_id"""

CONSISTENT_IDS = (
    f"(SELECT listing_id FROM ({CONSISTENT_LISTING_IDS}) WHERE is_consistent)"
)

LISTINGS_CLEAN = f"""
SELECT * FROM {typed_table_sql("raw_listings", LISTINGS)}
WHERE snapshot_date IN {REQUESTED_SNAPSHOTS} AND id IN {CONSISTENT_IDS}"""

CALENDAR_CLEAN = f"""
SELECT * FROM {typed_table_sql("raw_calendar", CALENDAR)}
WHERE snapshot_date IN {REQUESTED_SNAPSHOTS} AND listing_id IN {CONSISTENT_IDS} AND date IS NOT NULL"""

REVIEWS_CLEAN = f"""
SELECT * FROM {typed_table_sql("raw_reviews", REVIEWS)}
WHERE snapshot_date IN {REQUESTED_SNAPSHOTS} AND listing_id IN {CONSISTENT_IDS}
  AND id IS NOT NULL AND date IS NOT NULL"""

CALENDAR_REJECTS = f"""
SELECT *, CASE WHEN {missing("listing_id")} THEN 'missing_listing_id'
               WHEN {cast_cell_sql("listing_id", "bigint")} IS NULL THEN 'bad_listing_id'
               WHEN {missing("date")} THEN 'missing_date'
               WHEN {cast_cell_sql("date", "date")} IS NULL THEN 'bad_date' END AS reason
FROM raw_calendar WHERE reason IS NOT NULL"""

CALENDAR_LOAD_AUDIT = f"""
WITH staged AS (
    SELECT *, listing_id IS NOT NULL AND date IS NOT NULL AS valid, valid AND listing_id IN {CONSISTENT_IDS} AS kept
    FROM {typed_table_sql("raw_calendar", CALENDAR)}),
counted AS (
    SELECT snapshot_date, count(valid) AS rows_read, count(*) FILTER (valid) AS rows_valid,
           count(*) FILTER (kept) AS rows_kept, count(DISTINCT listing_id) FILTER (valid) AS ids_valid,
           count(DISTINCT listing_id) FILTER (kept) AS ids_kept,
           (SELECT count(*) FROM {CONSISTENT_IDS}) AS ids_consistent
    FROM {REQUESTED_SNAPSHOTS} LEFT JOIN staged USING (snapshot_date) GROUP BY snapshot_date)
SELECT *, ids_consistent - ids_kept AS ids_without_calendar FROM counted"""

CALENDAR_SNAPSHOT_REPLACE = f"""
WITH batch AS (SELECT * FROM ({CALENDAR_CLEAN}) WHERE snapshot_date = '2025-09-14')
SELECT date, snapshot_date, {CALENDAR_TOTALS}
FROM (FROM calendar_days WHERE snapshot_date <> '2025-09-14' OR NOT EXISTS (FROM batch) UNION ALL FROM batch)
GROUP BY ALL"""

CALENDAR_COMPACTION = f"""
SELECT * FROM {LATEST_CALENDAR_ROWS}
JOIN (SELECT listing_id, date, count(*) - 1 AS rows_dropped FROM calendar_days GROUP BY ALL) USING (listing_id, date)"""

_VALID_BODY = "CASE WHEN json_valid(body) THEN body END"
_WEATHER_COLUMNS = ", ".join(WEATHER.columns)
_ARRAY_TYPES = ", ".join(
    f'"{field}": ["{WEATHER.columns[name]}"]' for name, field in SERVICE_FIELDS.items()
)
_EQUAL_LENGTHS = " AND ".join(
    f"(len(d.{field}) = len(d.time)) IS NOT FALSE" for field in SERVICE_FIELDS.values()
)

_RESPONSES = f"""(
    SELECT *, from_json({_VALID_BODY}, '{{"daily": {{"time": ["varchar"], {_ARRAY_TYPES}}}}}').daily AS d
    FROM raw_weather)"""

WEATHER_REJECTS = f"""
SELECT response_id, if(mode = 'historical', 'historical', 'forecast') AS source, fetched_at AS ingested_at,
       CASE WHEN json_type({_VALID_BODY}) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN d.time IS NULL THEN 'no_days'
            WHEN len([day FOR day IN d.time IF {cast_cell_sql("day", "date")} IS NULL]) > 0 THEN 'bad_date'
            WHEN NOT ({_EQUAL_LENGTHS}) THEN 'unequal_arrays' END AS reason
FROM {_RESPONSES} WHERE reason IS NOT NULL"""

WEATHER_RESPONSES_FLATTEN = f"""
WITH days AS (SELECT *, unnest(range(len(d.time))) AS i, unnest(d.time) AS day FROM {_RESPONSES} WHERE {_EQUAL_LENGTHS})
SELECT response_id, i::INT AS position, {cast_cell_sql("day", "date")} AS date,
       {", ".join(f"d.{field}[i + 1] AS {name}" for name, field in SERVICE_FIELDS.items())},
       if(mode = 'historical', 'historical', 'forecast') AS source, fetched_at AS ingested_at
FROM days QUALIFY bool_and(date IS NOT NULL) OVER (PARTITION BY response_id)"""

_IS_LATEST_RESPONSE = (
    "rank() OVER (PARTITION BY date ORDER BY ingested_at DESC, response_id DESC) = 1"
)

WEATHER_FORECAST_INGEST = f"""
WITH batch AS (
    SELECT {_WEATHER_COLUMNS} FROM ({WEATHER_RESPONSES_FLATTEN}) WHERE source = 'forecast' QUALIFY {_IS_LATEST_RESPONSE})
SELECT * FROM weather ANTI JOIN batch USING (date, source) UNION ALL FROM batch"""


def weather_backfill_sql(run_date: str) -> str:
    """Build the SQL for the weather table after a historical backfill on ``run_date``."""
    return f"""
    WITH batch AS (
        SELECT {_WEATHER_COLUMNS} FROM ({WEATHER_RESPONSES_FLATTEN})
        WHERE source = 'historical' AND date < '{run_date}'
          AND date >= (SELECT min(date) FROM weather WHERE source = 'forecast')
        QUALIFY {_IS_LATEST_RESPONSE})
    SELECT * FROM weather ANTI JOIN batch USING (date) UNION ALL FROM batch"""


WEATHER_HISTORY_BACKFILL = weather_backfill_sql("2026-04-13")

_EVENT_COLUMNS = ", ".join(f'"{name}"' for name in EVENTS.columns)
_EVENT_TYPES = """{"results": [{"id": "varchar", "title": "varchar", "category": "varchar", "description": "varchar",
    "start": "varchar", "end": "varchar", "location": ["double"], "rank": "bigint", "local_rank": "bigint",
    "phq_attendance": "bigint", "labels": ["varchar"]}]}"""
_TIMEZONE_PATTERN = "'(Z|[+-][0-9]{2}:[0-9]{2})$'"


def _epoch_seconds_sql(ts_expr: str) -> str:
    return f"epoch(TRY_CAST({ts_expr} || if(regexp_matches({ts_expr}, {_TIMEZONE_PATTERN}), '', 'Z') AS TIMESTAMPTZ))"


_EXPLODED_EVENTS = f"""(
    SELECT page_id, run_at, unnest(range(len(results))) AS i, unnest(results) AS e
    FROM (SELECT *, from_json({_VALID_BODY}, '{_EVENT_TYPES}').results AS results FROM raw_event_pages))"""

EVENTS_FLATTEN = f"""
SELECT page_id, i::INT AS position, e.id AS event_id, e.title, e.category,
       {cast_cell_sql("e.start[:10]", "date")} AS start_date, {cast_cell_sql("e.end[:10]", "date")} AS end_date,
       greatest(1, CASE WHEN regexp_matches(e.start, {_TIMEZONE_PATTERN}) = regexp_matches(e.end, {_TIMEZONE_PATTERN})
                        THEN floor(({_epoch_seconds_sql("e.end")} - {_epoch_seconds_sql("e.start")}) / 86400) END)::BIGINT AS duration_days,
       e.location[2] AS latitude, e.location[1] AS longitude, e.rank, e.local_rank, e.phq_attendance,
       coalesce(array_to_string(e.labels, ', '), '') AS labels, coalesce(e.description, '') AS description,
       run_at AS ingested_at
FROM {_EXPLODED_EVENTS} WHERE event_id IS NOT NULL AND start_date IS NOT NULL"""

_PAGES = f"""(
    SELECT page_id, run_at, mode, coalesce(json_type({_VALID_BODY}) = 'OBJECT', false) AS readable,
           range_start IS NOT NULL AND range_end IS NOT NULL AS custom, {utc_date_sql("run_at")} AS run_date,
           if(custom, range_start, if(mode = 'historical', DATE '2025-06-01', run_date)) AS window_start,
           if(custom, range_end, if(mode = 'historical', run_date, run_date + 30)) AS window_end
    FROM raw_event_pages)"""

EVENTS_REJECTS = f"""
SELECT page_id, i::INT AS position, run_at, if(e.id IS NULL, 'missing_id', 'bad_start') AS reason
FROM {_EXPLODED_EVENTS} x WHERE NOT EXISTS (FROM ({EVENTS_FLATTEN}) f WHERE f.page_id = x.page_id AND f.position = x.i)
UNION ALL SELECT page_id, NULL, run_at, 'unreadable_page' FROM {_PAGES} WHERE NOT readable"""

EVENTS_RUN_STATUS = f"""
SELECT run_at, window_start, window_end, count(DISTINCT page_id) AS n_pages,
       count(*) FILTER (NOT readable) AS n_unreadable, count(event_id) AS n_events,
       CASE WHEN n_unreadable > 0 THEN 'failed' WHEN n_events = 0 THEN 'empty' ELSE 'applied' END AS status
FROM {_PAGES} LEFT JOIN ({EVENTS_FLATTEN}) USING (page_id) GROUP BY run_at, window_start, window_end"""

EVENTS_RUN_REPORT = f"""
WITH counted AS (
    SELECT run_at, window_start, window_end, category, count(*) AS n_events,
           (sum(count(*)) OVER (PARTITION BY run_at, window_start, window_end))::BIGINT AS total_events
    FROM {_PAGES} JOIN ({EVENTS_FLATTEN}) USING (page_id) GROUP BY run_at, window_start, window_end, category)
SELECT *, (row_number() OVER (
    PARTITION BY run_at, window_start, window_end ORDER BY n_events DESC, category))::INT AS position
FROM counted WHERE category IS NOT NULL"""


def _events_after_load_sql(page_filter: str) -> str:
    """Build the SQL for the events table after loading the pages that match ``page_filter``."""
    return f"""
    WITH pages AS (
        FROM {_PAGES} WHERE {page_filter} QUALIFY bool_and(readable) OVER (PARTITION BY run_at, window_start, window_end)),
    batch AS (FROM pages JOIN ({EVENTS_FLATTEN}) USING (page_id)),
    runs AS (SELECT DISTINCT run_at, window_start, window_end FROM batch)
    SELECT * FROM city_events WHERE NOT EXISTS (FROM runs WHERE start_date BETWEEN window_start AND window_end)
    UNION ALL
    SELECT {_EVENT_COLUMNS} FROM batch b
    WHERE NOT EXISTS (FROM runs r WHERE r.run_at > b.run_at AND b.start_date BETWEEN r.window_start AND r.window_end)"""


EVENTS_INGEST = _events_after_load_sql("mode IS DISTINCT FROM 'historical'")

_LANDED_PAGES = """
SELECT page_id FROM raw_event_pages LEFT JOIN page_arrivals USING (page_id) WHERE coalesce(landed_at, run_at)"""

EVENTS_LATE_PAGES = " UNION ALL ".join(
    f"""
    SELECT {load_no} AS load_no, start_date, ingested_at, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
           coalesce(sum(phq_attendance), 0)::BIGINT AS attendance
    FROM ({_events_after_load_sql(f"page_id IN ({_LANDED_PAGES} < TIMESTAMPTZ '{load_time}')")}) GROUP BY start_date, ingested_at"""
    for load_no, load_time in enumerate(
        ("2026-03-21 00:00:00Z", "2026-04-14 00:00:00Z", "infinity", "infinity"), 1
    )
)

EVENTS_HISTORY_INGEST = f"""
WITH pages AS (FROM {_PAGES} WHERE mode = 'historical' QUALIFY run_at = max(run_at) OVER ()),
batch AS (FROM pages JOIN ({EVENTS_FLATTEN}) USING (page_id) WHERE (SELECT bool_and(readable) FROM pages)),
fates AS (
    SELECT start_date, phq_attendance,
           if(start_date BETWEEN '2025-06-01' AND (SELECT max(run_date) FROM batch), 'deleted', 'kept') AS fate
    FROM city_events
    UNION ALL SELECT start_date, phq_attendance, 'added' FROM batch)
SELECT start_date, count(*) FILTER (fate <> 'added') AS rows_before, count(*) FILTER (fate = 'deleted') AS rows_deleted,
       count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate <> 'deleted') AS rows_after,
       coalesce(sum(phq_attendance) FILTER (fate <> 'deleted'), 0)::BIGINT AS attendance_after
FROM fates GROUP BY start_date"""

EVENTS_UPSERT_BY_ID = f"""
WITH flat AS (SELECT {_EVENT_COLUMNS} FROM ({EVENTS_FLATTEN})),
landed AS {deduplicate_sql(EVENTS, "event_id", "ingested_at DESC", "flat")},
stored AS {CURRENT_EVENTS},
actions AS (
    SELECT event_id, CASE WHEN s.event_id IS NULL THEN 'inserted'
                          WHEN l.event_id IS NULL OR s.ingested_at > l.ingested_at THEN 'kept'
                          ELSE 'updated' END AS action
    FROM stored s FULL JOIN landed l USING (event_id))
SELECT * FROM stored JOIN actions USING (event_id) WHERE action = 'kept'
UNION ALL SELECT * FROM landed JOIN actions USING (event_id) WHERE action <> 'kept'"""

_HOLIDAY_TYPES = """[{"date": "varchar", "localName": "varchar", "name": "varchar", "countryCode": "varchar",
    "fixed": "boolean", "counties": ["varchar"], "types": ["varchar"]}]"""
_HOLIDAY_RESPONSES = f"(SELECT *, from_json({_VALID_BODY}, '{_HOLIDAY_TYPES}') AS items FROM raw_holidays)"
_LANDED_HOLIDAYS = f"""(
    SELECT request_year, {cast_cell_sql("h.date", "date")} AS date, h.localName AS local_name, h.name,
           coalesce(h.countryCode, 'ES') AS country_code, h.counties IS NULL AS is_national,
           is_national OR list_contains(h.counties, 'ES-CT') AS applies_to_region,
           CASE WHEN len(h.counties) > 0 THEN array_to_string(h.counties, ', ') END AS counties,
           coalesce(array_to_string(h.types, ', '), '') AS holiday_type, coalesce(h.fixed, false) AS fixed,
           fetched_at AS ingested_at
    FROM (SELECT request_year, fetched_at, unnest(items) AS h FROM {_HOLIDAY_RESPONSES})
    QUALIFY bool_and(date IS NOT NULL) OVER (PARTITION BY request_year))"""

HOLIDAYS_INGEST = f"""
SELECT * FROM holidays UNION ALL
SELECT * EXCLUDE request_year FROM {_LANDED_HOLIDAYS}
WHERE request_year IN (2024, 2026, 2027, 2028, 2029, 2030, 2031)
  AND request_year NOT IN (SELECT year(date) FROM holidays)"""

HOLIDAYS_INGEST_FORCED = f"""
WITH batch AS (FROM {_LANDED_HOLIDAYS} WHERE request_year BETWEEN 2026 AND 2031)
SELECT y::INT AS year,
       CASE WHEN y IN (SELECT request_year FROM batch) THEN 'loaded'
            WHEN y IN (SELECT request_year FROM {_HOLIDAY_RESPONSES} WHERE len(items) = 0) THEN 'empty'
            ELSE 'error' END AS status,
       (SELECT count(*) FROM batch WHERE request_year = y) AS holidays_loaded,
       (SELECT count(*) FROM batch WHERE request_year = y AND applies_to_region) AS regional_loaded,
       (SELECT count(*) FROM (SELECT date FROM holidays UNION ALL SELECT date FROM batch)
        WHERE year(date) = y) AS rows_stored
FROM range(2026, 2032) years(y)"""

VALID_SIGNUPS = r"""(
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY received_at, request_id) AS attempt
    FROM (SELECT *, trim(email, ' ') AS bare,
                 split_part(bare, '@', 1) || '@' || lower(split_part(bare, '@', 2)) AS address
          FROM signups)
    WHERE name IS NOT NULL AND length(password) >= 8
      AND NOT regexp_matches(bare, '[ \t\n\v\f\r]') AND regexp_full_match(bare, '[^@]+@[^@.]+(\.[^@.]+)+'))"""

SIGNUP_REGISTER = f"""
SELECT request_id, CASE WHEN attempt = 1 THEN 'created' WHEN attempt > 1 THEN 'duplicate' ELSE 'invalid' END AS status,
       s.name, address AS email, CASE WHEN attempt = 1 THEN sha256(s.password) END AS password_hash,
       CASE WHEN attempt = 1 THEN sha256(address) END AS user_id
FROM signups s LEFT JOIN {VALID_SIGNUPS} USING (request_id)"""
