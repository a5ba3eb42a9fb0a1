"""DuckDB SQL reference queries for the market reports."""

from __future__ import annotations

from roomnights.duckdb_sql import (
    CURRENT_EVENTS,
    CURRENT_LISTINGS,
    ENRICHED_NIGHTS,
    MONTH_START,
    LATEST_CALENDAR_ROWS,
    NIGHTS,
    OBSERVATIONS,
    haversine_sql,
    utc_date_sql,
)
from roomnights.ingest.duckdb_sql import WEATHER_RESPONSES_FLATTEN
from roomnights.plans.duckdb_sql import OCCUPANCY_FEATURES, OCCUPANCY_FEATURES_UNIQUE

OCCUPANCY_ROLLUP = f"""
SELECT CASE grouping(neighbourhood_cleansed, room_type)
            WHEN 0 THEN 'room_type' WHEN 1 THEN 'neighbourhood' ELSE 'city' END AS level,
       {MONTH_START} AS month_start, neighbourhood_cleansed, room_type, count(DISTINCT listing_id) AS n_listings,
       count(*) AS n_nights, sum(is_occupied)::BIGINT AS n_occupied, avg(is_occupied) AS occupancy_rate,
       avg(price) AS avg_price
FROM {ENRICHED_NIGHTS} GROUP BY month_start, ROLLUP (neighbourhood_cleansed, room_type)"""

OCCUPANCY_BY_LEAD_TIME = f"""
SELECT o.snapshot_date, room_type, ((date - o.snapshot_date) // 7)::INT AS lead_week, count(*) AS n_observed,
       sum(is_occupied)::BIGINT AS n_occupied, avg(is_occupied) AS occupancy_rate
FROM {OBSERVATIONS} o LEFT JOIN {CURRENT_LISTINGS} ON id = listing_id WHERE date >= o.snapshot_date GROUP BY ALL"""

ROLLING_OCCUPANCY = f"""
SELECT listing_id, date, is_occupied, count(*) OVER short AS nights_7d, avg(is_occupied) OVER short AS rate_7d,
       count(*) OVER long AS nights_28d, avg(is_occupied) OVER long AS rate_28d
FROM {NIGHTS}
WINDOW short AS (PARTITION BY listing_id ORDER BY date - DATE '1970-01-01' RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       long AS (PARTITION BY listing_id ORDER BY date - DATE '1970-01-01' RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

TOP_HOSTS_BY_NEIGHBOURHOOD = f"""
WITH hosts AS (
    SELECT neighbourhood_cleansed, host_id, count(*) AS n_occupied, count(DISTINCT listing_id) AS n_listings
    FROM {ENRICHED_NIGHTS}
    WHERE is_occupied = 1 AND host_id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL GROUP BY ALL)
SELECT neighbourhood_cleansed,
       (row_number() OVER (PARTITION BY neighbourhood_cleansed ORDER BY n_occupied DESC, host_id))::INT AS position,
       host_id, n_occupied, n_listings, n_occupied / sum(n_occupied) OVER (PARTITION BY neighbourhood_cleansed) AS share
FROM hosts QUALIFY position <= 5"""

OCCUPANCY_BY_DAY_CONDITIONS = f"""
WITH features AS MATERIALIZED ({OCCUPANCY_FEATURES_UNIQUE}),
days AS (SELECT DISTINCT date, total_attendance FROM features),
assessed AS (
    SELECT neighbourhood_cleansed, is_occupied, unnest(['weekend', 'holiday', 'rain', 'busy']) AS condition,
           unnest([is_weekend = 1, is_holiday = 1, precipitation_mm > 0,
                   total_attendance > (SELECT avg(total_attendance) FROM days)]) AS holds
    FROM features)
SELECT neighbourhood_cleansed, condition, count(*) FILTER (holds) AS nights_with,
       count(*) FILTER (NOT holds) AS nights_without, avg(is_occupied) FILTER (holds) AS rate_with,
       avg(is_occupied) FILTER (NOT holds) AS rate_without
FROM assessed GROUP BY ALL"""

FEATURE_CORRELATIONS = f"WITH features AS MATERIALIZED ({OCCUPANCY_FEATURES}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count({name}) AS n_rows, avg({name}) AS mean, stddev_samp({name}) AS std_dev,
           nullif(corr({name}, is_occupied), 'NaN'::DOUBLE) AS correlation
    FROM features"""
    for name in """is_weekend days_to_next_holiday is_holiday accommodates listing_price minimum_nights
        number_of_reviews review_scores_rating temp_mean precipitation_mm num_events total_attendance""".split()
)

BOOKING_PICKUP = f"""
WITH seen AS {OBSERVATIONS}
SELECT b.date, a.snapshot_date AS from_snapshot, b.snapshot_date AS to_snapshot, count(*) AS n_compared,
       count(*) FILTER (a.is_occupied = 0 AND b.is_occupied = 1) AS n_booked,
       count(*) FILTER (a.is_occupied = 1 AND b.is_occupied = 0) AS n_released,
       count(*) FILTER (a.price <> b.price) AS n_repriced
FROM seen b ASOF JOIN seen a ON a.listing_id = b.listing_id AND a.date = b.date AND b.snapshot_date > a.snapshot_date
GROUP BY ALL"""

OCCUPIED_STRETCHES = f"""
WITH marked AS (
    SELECT *, (lag(date) OVER (PARTITION BY listing_id ORDER BY date) IS DISTINCT FROM date - 1)::INT AS starts
    FROM {NIGHTS} WHERE is_occupied = 1),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY date) AS run FROM marked),
runs AS (
    SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS n_nights, sum(price) AS price_sum
    FROM numbered GROUP BY listing_id, run)
SELECT *, (lead(first_night) OVER (PARTITION BY listing_id ORDER BY first_night) - last_night - 1)::INT AS gap_days
FROM runs"""

LISTING_MONTHLY_REVENUE = f"""
WITH months AS (
    SELECT listing_id, {MONTH_START} AS month_start, count(*) AS n_nights, sum(is_occupied)::BIGINT AS n_occupied,
           coalesce(sum(price) FILTER (is_occupied = 1), 0) AS revenue,
           avg(price) FILTER (is_occupied = 1) AS avg_daily_rate
    FROM {NIGHTS} GROUP BY ALL)
SELECT m.*, m.revenue / m.n_nights AS revenue_per_night, p.revenue AS previous_revenue
FROM months m LEFT JOIN months p ON p.listing_id = m.listing_id AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

BOOKABLE_STAYS = f"""
WITH free AS (FROM {LATEST_CALENDAR_ROWS} WHERE available AND price IS NOT NULL)
SELECT neighbourhood_cleansed, a.date AS check_in, count(*) AS n_listings,
       min(a.price + b.price + c.price) AS min_total, avg(a.price + b.price + c.price) AS avg_total
FROM free a
JOIN free b ON b.listing_id = a.listing_id AND b.date = a.date + 1
JOIN free c ON c.listing_id = a.listing_id AND c.date = a.date + 2
LEFT JOIN {CURRENT_LISTINGS} ON id = a.listing_id
WHERE coalesce(a.minimum_nights <= 3, true) AND coalesce(a.maximum_nights >= 3, true) GROUP BY ALL"""

NIGHTLY_PRICE_FILL = f"""
WITH nights AS {ENRICHED_NIGHTS}
SELECT n.listing_id, n.date, coalesce(n.price, p.price, n.listing_price) AS price,
       CASE WHEN n.price IS NOT NULL THEN 'own' WHEN p.price IS NOT NULL THEN 'carried'
            WHEN n.listing_price IS NOT NULL THEN 'listing' ELSE 'none' END AS price_source
FROM nights n
ASOF LEFT JOIN (FROM nights WHERE price IS NOT NULL) p ON p.listing_id = n.listing_id AND n.date > p.date"""

PRICE_OUTLIERS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (peers ORDER BY price) AS place, count(*) OVER peers AS n
    FROM {ENRICHED_NIGHTS} WHERE price IS NOT NULL WINDOW peers AS (PARTITION BY neighbourhood_cleansed, room_type))
SELECT listing_id, date, neighbourhood_cleansed, room_type, price,
       min(price) FILTER (place = (n + 3) // 4) OVER peers AS q1,
       min(price) FILTER (place = (3 * n + 3) // 4) OVER peers AS q3
FROM ranked WINDOW peers AS (PARTITION BY neighbourhood_cleansed, room_type)
QUALIFY price < q1 - 3 * (q3 - q1) OR price > q3 + 3 * (q3 - q1)"""

_ITERATION_CTES = ", ".join(
    f"""
    listings_{step} AS MATERIALIZED (
        SELECT listing_id, avg(y - effect) AS effect FROM priced JOIN dates_{step} USING (date) GROUP BY listing_id),
    dates_{step + 1} AS MATERIALIZED (
        SELECT date, count(*) AS n_listings, avg(y - effect) AS effect
        FROM priced JOIN listings_{step} USING (listing_id) GROUP BY date)"""
    for step in range(10)
)

NIGHTLY_PRICE_INDEX = f"""
WITH priced AS MATERIALIZED (SELECT listing_id, date, ln(price) AS y FROM {NIGHTS} WHERE price > 0),
dates_0 AS (SELECT DISTINCT date, 0 AS effect FROM priced), {_ITERATION_CTES}
SELECT date, n_listings, 100 * exp(effect - avg(effect) OVER ()) AS price_index FROM dates_10"""

AMENITY_PRICE_PREMIUM = f"""
WITH parsed AS (
    SELECT room_type, price, CASE WHEN json_valid(amenities) THEN amenities END AS body
    FROM {CURRENT_LISTINGS} WHERE price IS NOT NULL),
used AS MATERIALIZED (
    SELECT room_type, price, json_extract_string(body, '$[*]') AS items FROM parsed
    WHERE json_type(body) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(body, '$[*]'))),
offered AS (SELECT DISTINCT room_type, unnest(items) AS amenity FROM used),
compared AS (
    SELECT o.room_type, amenity, price, list_contains(items, amenity) AS has
    FROM offered o JOIN used u ON u.room_type IS NOT DISTINCT FROM o.room_type)
SELECT room_type, amenity, count(*) FILTER (has) AS n_with, count(*) FILTER (NOT has) AS n_without,
       avg(price) FILTER (has) AS avg_price_with, avg(price) FILTER (NOT has) AS avg_price_without
FROM compared GROUP BY ALL"""

NEAREST_COMPARABLES = f"""
WITH homes AS {CURRENT_LISTINGS},
pairs AS (
    SELECT a.id AS listing_id, b.id AS other_id, round({haversine_sql("a", "b")}, 3) AS distance_m, b.price AS other_price
    FROM homes a JOIN homes b ON a.room_type = b.room_type
    WHERE a.id <> b.id AND b.price IS NOT NULL AND {haversine_sql("a", "b")} <= 250)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, other_id))::INT AS position,
       other_id, distance_m, other_price
FROM pairs QUALIFY position <= 5"""

LISTING_HOTSPOTS = f"""
WITH RECURSIVE homes AS (FROM {CURRENT_LISTINGS} WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS MATERIALIZED (SELECT a.id, b.id AS other FROM homes a, homes b WHERE {haversine_sql("a", "b")} <= 20),
counted AS (SELECT id, count(*) - 1 AS n_neighbours FROM pairs GROUP BY id),
cores AS (SELECT id FROM counted WHERE n_neighbours >= 5),
links AS MATERIALIZED (FROM pairs WHERE other IN (FROM cores)),
reached(id, core) AS (SELECT id, id FROM cores UNION SELECT l.id, r.core FROM links l JOIN reached r ON r.id = l.other)
SELECT id AS listing_id, n_neighbours,
       CASE WHEN n_neighbours >= 5 THEN 'core' WHEN count(core) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(core) AS hotspot_id
FROM counted LEFT JOIN reached USING (id) GROUP BY id, n_neighbours"""

LISTING_EVENT_EXPOSURE = f"""
WITH near AS MATERIALIZED (
    SELECT l.id AS listing_id, start_date AS date, event_id, phq_attendance
    FROM {CURRENT_LISTINGS} l, {CURRENT_EVENTS} e WHERE {haversine_sql("l", "e")} <= 250)
SELECT listing_id, date, count(*) AS n_events, coalesce(sum(phq_attendance), 0)::BIGINT AS total_attendance,
       first(event_id ORDER BY phq_attendance DESC NULLS LAST, event_id) AS top_event_id
FROM near SEMI JOIN calendar_days USING (listing_id, date) GROUP BY ALL"""

HOST_NETWORKS = """
WITH RECURSIVE tenures AS (SELECT DISTINCT id, host_id FROM listings WHERE host_id IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT a.host_id, b.host_id AS other FROM tenures a JOIN tenures b USING (id)),
reached(host_id, other) AS (
    FROM links UNION SELECT r.host_id, l.other FROM reached r JOIN links l ON l.host_id = r.other),
networks AS (SELECT host_id, min(other) AS network_id FROM reached GROUP BY host_id),
sizes AS (
    SELECT network_id, count(DISTINCT host_id) AS n_hosts, count(DISTINCT id) AS n_listings
    FROM networks JOIN tenures USING (host_id) GROUP BY network_id)
SELECT * FROM networks JOIN sizes USING (network_id)"""

EVENTS_SCOPE_FILTER = f"""
SELECT event_id, title, category, start_date, end_date, phq_attendance, {haversine_sql("centre", "e")} / 1000 AS distance_km
FROM city_events e, (SELECT 41.3874::DOUBLE AS latitude, 2.1686::DOUBLE AS longitude) centre
WHERE category IN ('concerts', 'sports', 'festivals', 'conferences', 'expos', 'performing-arts', 'community')
  AND start_date <= '2026-03-16' AND coalesce(end_date, start_date) >= '2025-06-01' AND distance_km <= 25
ORDER BY start_date, event_id"""

EVENTS_ACTIVE_DAILY = f"""
WITH spans AS (SELECT *, if(end_date >= start_date, end_date, start_date) AS last_date FROM {CURRENT_EVENTS}),
days AS (SELECT unnest(generate_series(DATE '2025-06-12', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS date)
SELECT date, count(event_id) AS n_active, count(*) FILTER (start_date = date) AS n_starting,
       coalesce(sum(phq_attendance / (last_date - start_date + 1)), 0) AS daily_attendance
FROM days LEFT JOIN spans ON date BETWEEN start_date AND last_date GROUP BY date"""

FORECAST_ACCURACY = f"""
WITH known AS (FROM ({WEATHER_RESPONSES_FLATTEN}) WHERE temp_mean IS NOT NULL),
observed AS (
    SELECT date, first(temp_mean ORDER BY ingested_at DESC, response_id DESC, position DESC) AS truth
    FROM known WHERE source = 'historical' GROUP BY date)
SELECT (date - {utc_date_sql("ingested_at")})::INT AS lead_days, count(*) AS n_compared,
       avg(abs(temp_mean - truth)) AS mean_abs_error, sqrt(avg(pow(temp_mean - truth, 2))) AS rms_error
FROM known JOIN observed USING (date) WHERE source = 'forecast' AND lead_days >= 0 GROUP BY lead_days"""
