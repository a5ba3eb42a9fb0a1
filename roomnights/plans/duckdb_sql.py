"""DuckDB SQL reference queries defining the expected output of each model."""

from __future__ import annotations

from roomnights.duckdb_sql import (
    PREFERRED_WEATHER,
    CURRENT_EVENTS,
    CURRENT_LISTINGS,
    EVENT_TOTALS,
    LISTING_SNAPSHOTS,
    LATEST_CALENDAR_ROWS,
    NIGHTS,
    haversine_sql,
    typed_table_sql,
)
from roomnights.ingest.duckdb_sql import (
    EVENTS_INGEST,
    WEATHER_FORECAST_INGEST,
    weather_backfill_sql,
)
from roomnights.schemas import REVIEWS

LISTINGS_LATEST = f"""
SELECT * EXCLUDE (host_name, bathrooms_text, amenities) RENAME (id AS listing_id, price AS listing_price)
FROM {CURRENT_LISTINGS}"""

CALENDAR_STAGED = """
SELECT listing_id, date, snapshot_date, available, (available IS FALSE)::INT AS is_occupied,
       price, adjusted_price, minimum_nights, maximum_nights
FROM calendar_days"""

EVENTS_STAGED = "SELECT * EXCLUDE (labels, description, ingested_at) FROM city_events"

WEATHER_BEST_SOURCE = f"SELECT * EXCLUDE (ingested_at) RENAME (source AS weather_source) FROM {PREFERRED_WEATHER}"

EVENTS_DAILY = (
    f"SELECT start_date AS date, {EVENT_TOTALS} FROM city_events GROUP BY start_date"
)

_DATE_FEATURES = """(dayofweek(c.date) + 1)::INT AS day_of_week, month(c.date)::INT AS month, year(c.date)::INT AS year,
    strftime(c.date, '%U')::INT AS week_of_year, (dayofweek(c.date) IN (0, 6))::INT AS is_weekend,
    ((SELECT min(n.date) FROM holidays n WHERE n.applies_to_region AND n.date >= c.date) - c.date)::INT
        AS days_to_next_holiday"""

_LISTING_FEATURES = """neighbourhood_cleansed, room_type, accommodates, bedrooms, beds, l.price AS listing_price,
    l.minimum_nights, number_of_reviews, review_scores_rating, review_scores_cleanliness, review_scores_location,
    review_scores_value, instant_bookable, latitude, longitude"""

_WEATHER_COLUMNS = "temp_max, temp_min, temp_mean, precipitation_mm, rain_mm, wind_max_kmh, weather_code"
_EVENT_COLUMNS = "num_events, num_concerts, num_sports, num_festivals, max_attendance, total_attendance"

CALENDAR_FEATURES = f"""
SELECT listing_id, date, snapshot_date, is_occupied, price, minimum_nights, {_DATE_FEATURES}
FROM ({CALENDAR_STAGED}) c"""

OCCUPANCY_FEATURES = f"""
SELECT (available IS FALSE)::INT AS is_occupied, c.date, {_DATE_FEATURES}, listing_id, {_LISTING_FEATURES}, {_WEATHER_COLUMNS},
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in _EVENT_COLUMNS.split(", "))},
       (h.date IS NOT NULL)::INT AS is_holiday, h.local_name AS holiday_name
FROM calendar_days c
LEFT JOIN {CURRENT_LISTINGS} l ON l.id = c.listing_id
LEFT JOIN {PREFERRED_WEATHER} w ON w.date = c.date
LEFT JOIN ({EVENTS_DAILY}) e ON e.date = c.date
LEFT JOIN (FROM holidays WHERE applies_to_region) h ON h.date = c.date
WHERE c.date BETWEEN '2025-06-12' AND '2026-04-30'"""


def _substitute_tables(query: str, **tables: str) -> str:
    """Wrap ``query`` in CTEs that override the named tables with the given subqueries."""
    ctes = ", ".join(
        f"{name} AS MATERIALIZED ({subquery})" for name, subquery in tables.items()
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


OCCUPANCY_FEATURES_UNIQUE = _substitute_tables(
    OCCUPANCY_FEATURES,
    calendar_days=f"FROM {NIGHTS}",
    city_events=f"FROM {CURRENT_EVENTS}",
    holidays="SELECT date, applies_to_region, min(local_name) AS local_name FROM holidays GROUP BY ALL",
)

_CONDITIONS_BY_DATE = f"SELECT date, {_WEATHER_COLUMNS}, {_EVENT_COLUMNS}, count(*) AS n_rows FROM ({OCCUPANCY_FEATURES}) GROUP BY ALL"


def _any_column_differs(columns: str) -> str:
    return " OR ".join(
        f"(a.{name} IS DISTINCT FROM b.{name})" for name in columns.split(", ")
    )


OCCUPANCY_FEATURES_INCREMENTAL = f"""
WITH a AS MATERIALIZED ({_CONDITIONS_BY_DATE}),
b AS MATERIALIZED ({_substitute_tables(_CONDITIONS_BY_DATE, weather=WEATHER_FORECAST_INGEST, city_events=EVENTS_INGEST)})
SELECT date, {_any_column_differs(_WEATHER_COLUMNS)} AS weather_changed, {_any_column_differs(_EVENT_COLUMNS)} AS events_changed,
       b.n_rows AS rows_rewritten, b.temp_mean, b.num_events, b.total_attendance
FROM a JOIN b USING (date) WHERE weather_changed OR events_changed"""

_FEATURE_TOTALS = f"""
SELECT date, count(*) AS n_rows, sum(is_occupied)::BIGINT AS n_occupied,
       temp_mean, precipitation_mm, num_events, total_attendance, is_holiday
FROM ({OCCUPANCY_FEATURES}) GROUP BY ALL"""

NIGHTLY_REFRESH = _substitute_tables(
    _substitute_tables(
        _FEATURE_TOTALS,
        weather=_substitute_tables(
            weather_backfill_sql("2026-03-16"), weather=WEATHER_FORECAST_INGEST
        ),
        city_events=EVENTS_INGEST,
    ),
    raw_weather="FROM raw_weather WHERE fetched_at < TIMESTAMPTZ '2026-03-16 02:30:00Z'",
    raw_event_pages="FROM raw_event_pages WHERE run_at < TIMESTAMPTZ '2026-03-16 02:30:00Z'",
)

_DAILY_OVERVIEW = """
SELECT *, (SELECT count(*) FROM weather w WHERE w.date = c.date) AS weather_rows,
       (SELECT avg(temp_mean) FROM weather w WHERE w.date = c.date) AS temp_mean,
       (SELECT count(*) FROM city_events WHERE start_date = c.date) AS num_events,
       (c.date IN (SELECT date FROM holidays WHERE applies_to_region))::INT AS is_holiday
FROM (SELECT date, count(*) AS calendar_rows, count(*) FILTER (available IS FALSE) AS n_occupied,
             count(DISTINCT listing_id) FILTER (listing_id IN (SELECT id FROM listings)) AS n_listings
      FROM calendar_days GROUP BY date) c"""

_REWRITTEN_OVERVIEW = _substitute_tables(
    _DAILY_OVERVIEW,
    calendar_days=f"FROM {LATEST_CALENDAR_ROWS}",
    weather=weather_backfill_sql("2026-04-13"),
    city_events=EVENTS_INGEST,
)

WAREHOUSE_SQL = f"""
SELECT 'before' AS stage, * FROM ({_DAILY_OVERVIEW}) UNION ALL SELECT 'after', * FROM ({_REWRITTEN_OVERVIEW})"""

EXPLORATION_DATASET = f"""
SELECT * EXCLUDE (week_of_year, days_to_next_holiday) FROM (
    SELECT (available IS FALSE)::INT AS is_occupied, c.date, {_DATE_FEATURES}, l.id AS listing_id, {_LISTING_FEATURES},
           temp_max, temp_min, temp_mean, precipitation_mm, coalesce(num_events, 0) AS num_events,
           coalesce(max_attendance, 0) AS max_attendance, (h.date IS NOT NULL)::INT AS is_holiday
    FROM calendar_days c
    LEFT JOIN {CURRENT_LISTINGS} l ON l.id = c.listing_id
    LEFT JOIN weather w ON w.date = c.date
    LEFT JOIN ({EVENTS_DAILY}) e ON e.date = c.date
    LEFT JOIN (FROM holidays WHERE applies_to_region) h ON h.date = c.date
    WHERE c.date BETWEEN '2025-06-23' AND '2026-04-30')"""

DAILY_LISTING_FEATURES = f"""
WITH nights AS {NIGHTS}, homes AS {CURRENT_LISTINGS},
pairs AS MATERIALIZED (
    SELECT a.id AS listing_id, b.id AS other_id FROM homes a, homes b
    WHERE a.id <> b.id AND {haversine_sql("a", "b")} <= 100),
nearby AS (
    SELECT p.listing_id, date, avg(price) AS avg_price_nearby, count(price) AS n_priced
    FROM pairs p JOIN nights n ON n.listing_id = p.other_id GROUP BY ALL),
recent AS (
    SELECT n.listing_id, n.date, count(DISTINCT r.id) AS n_reviews
    FROM nights n JOIN {typed_table_sql("raw_reviews", REVIEWS)} r
      ON r.listing_id = n.listing_id AND n.date - r.date BETWEEN 1 AND 30
    GROUP BY ALL)
SELECT listing_id, neighbourhood_cleansed, room_type, accommodates, bedrooms, review_scores_rating,
       date, available, n.price, dayofweek(date) + 1 AS day_of_week, month(date) AS month,
       coalesce(n_reviews, 0) AS reviews_last_30d, avg_price_nearby, coalesce(n_priced, 0) AS count_nearby
FROM nights n LEFT JOIN homes ON id = listing_id
LEFT JOIN nearby USING (listing_id, date) LEFT JOIN recent USING (listing_id, date)"""

LISTING_HISTORY = f"""
WITH starts AS (
    SELECT *, struct_pack(host_id, room_type, price, minimum_nights) AS tracked FROM {LISTING_SNAPSHOTS}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY snapshot_date))
SELECT id AS listing_id, (row_number() OVER in_time)::INT AS version, host_id, room_type, price, minimum_nights,
       snapshot_date AS valid_from, lead(snapshot_date) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY snapshot_date)"""

LISTING_SNAPSHOT_CHANGES = f"""
WITH versions AS {LISTING_SNAPSHOTS},
steps AS (
    SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS from_snapshot, snapshot_date AS to_snapshot
    FROM (SELECT DISTINCT snapshot_date FROM listings) QUALIFY from_snapshot IS NOT NULL)
SELECT id AS listing_id, from_snapshot, to_snapshot,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
            WHEN a.price IS DISTINCT FROM b.price THEN 'repriced' END AS change,
       a.price AS old_price, b.price AS new_price
FROM (FROM versions JOIN steps ON snapshot_date = from_snapshot) a
FULL JOIN (FROM versions JOIN steps ON snapshot_date = to_snapshot) b USING (id, from_snapshot, to_snapshot)
WHERE change IS NOT NULL"""

CALENDAR_LISTING_ASOF = f"""
SELECT listing_id, date, c.snapshot_date, (available IS FALSE)::INT AS is_occupied, l.snapshot_date AS listing_snapshot,
       l.price AS listing_price, room_type, number_of_reviews, review_scores_rating
FROM calendar_days c
ASOF LEFT JOIN {LISTING_SNAPSHOTS} l ON l.id = c.listing_id AND c.snapshot_date >= l.snapshot_date"""
