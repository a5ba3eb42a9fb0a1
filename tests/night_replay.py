"""One scheduled night in DuckDB, statement by statement, for comparison with the real job."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from duckdb import DuckDBPyConnection

from roomnights.ingest import duckdb_sql as loads

_FEED_TIMESTAMP_COLUMNS = {"raw_weather": "fetched_at", "raw_event_pages": "run_at"}


def replay_night(database: DuckDBPyConnection, night: date) -> pa.Table:
    """Apply what no earlier call has seen to the tables of ``database``, and return the night's account."""

    def replace(name: str, statement: str) -> None:
        rows = database.sql(statement).to_arrow_table()
        database.sql(f"DROP VIEW IF EXISTS {name}")
        database.register(name, rows)

    def value(statement: str):
        return database.sql(statement).fetchall()[0][0]

    if not value("SELECT count(*) FROM duckdb_views() WHERE view_name = 'all_weather'"):
        replace("all_weather", "FROM raw_weather")
        for feed in _FEED_TIMESTAMP_COLUMNS:
            replace(
                f"unseen_{feed}",
                f"FROM {feed} WHERE mode IS DISTINCT FROM 'historical'",
            )
    cutoff = f"TIMESTAMPTZ '{night} 02:30:00Z'"
    for feed, moment in _FEED_TIMESTAMP_COLUMNS.items():
        replace(feed, f"FROM unseen_{feed} WHERE {moment} < {cutoff}")
        replace(f"unseen_{feed}", f"FROM unseen_{feed} WHERE {moment} >= {cutoff}")

    n_forecasts = value(
        f"SELECT count(*) FROM raw_weather ANTI JOIN ({loads.WEATHER_REJECTS}) USING (response_id)"
    )
    n_failed = value(
        f"SELECT count(*) FROM ({loads.EVENTS_RUN_STATUS}) WHERE status = 'failed'"
    )
    replace("weather", loads.WEATHER_FORECAST_INGEST)
    replace("city_events", loads.EVENTS_INGEST)
    start = None
    if night.isoweekday() == 1:
        start = value(
            f"SELECT min(date) FROM weather WHERE source = 'forecast' AND date < '{night}'"
        )
        replace("raw_weather", f"FROM all_weather WHERE fetched_at < {cutoff}")
        replace("weather", loads.weather_backfill_sql(str(night)))

    account = """
    SELECT ?::DATE AS run_date, ?::BIGINT AS forecasts_applied, ?::DATE AS backfill_start, ?::BIGINT AS runs_failed,
           count(*) AS weather_rows, count(*) FILTER (source = 'forecast') AS forecast_rows,
           (SELECT count(*) FROM city_events) AS event_rows, coalesce(sum(temp_mean), 0) AS temp_mean_sum,
           (SELECT coalesce(sum(phq_attendance), 0)::BIGINT FROM city_events) AS attendance_sum
    FROM weather"""
    return database.sql(
        account, params=[night, n_forecasts, start, n_failed]
    ).to_arrow_table()
