"""Parse paginated event API responses, each a JSON object with a list of events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    get,
    lit,
    posexplode_outer,
    to_json,
    when,
    xxhash64,
)

from roomnights.functions.dates import duration_days, utc_date, parse_local_date
from roomnights.market import EVENT_HISTORY_START, EVENT_LOOKAHEAD_DAYS
from roomnights.schemas import HISTORICAL, Table
from roomnights.sources.json_bodies import parse_json

BODY_SCHEMA = """struct<results array<struct<
    id string, title string, category string, description string, start string, end string,
    location array<double>, rank bigint, local_rank bigint, phq_attendance bigint, labels array<string>
>>>"""

# Pages with the same run timestamp and date window belong to the same fetch run.
RUN_KEY = ("run_at", "window_start", "window_end")

REJECTED_EVENTS = Table(
    "rejected_events",
    {
        "page_id": "bigint",
        "position": "int",
        "run_at": "timestamp",
        "reason": "string",
        "event_json": "string",
    },
    key=("page_id", "position"),
)


def with_fetch_window(pages: DataFrame) -> DataFrame:
    """Add each page's requested date range as ``window_start`` and ``window_end``.

    The caller's range is used if both bounds are set. Otherwise, historical mode covers all history
    up to the run date, and other modes cover the lookahead period starting on that date.
    """
    run_date = utc_date("run_at")
    has_custom_range = col("range_start").isNotNull() & col("range_end").isNotNull()
    is_historical = col("mode") == HISTORICAL
    start = when(has_custom_range, col("range_start")).when(
        is_historical, EVENT_HISTORY_START
    )
    end = when(has_custom_range, col("range_end")).when(is_historical, run_date)
    return pages.withColumns(
        {
            "window_start": start.otherwise(run_date),
            "window_end": end.otherwise(date_add(run_date, EVENT_LOOKAHEAD_DAYS)),
        }
    )


def filter_landed_before(
    pages: DataFrame, arrivals: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return pages that first arrived before ``cutoff``, falling back to ``run_at`` if no arrival was recorded."""
    first_arrivals = arrivals.groupBy("page_id").agg(
        F.min("landed_at").alias("landed_at")
    )
    return (
        pages.join(first_arrivals, "page_id", "left")
        .filter(coalesce("landed_at", "run_at") < cutoff)
        .drop("landed_at")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into one row with its run key, ``body_hash``, ``readable`` flag and ``results``."""
    return parse_json(
        with_fetch_window(pages).withColumn("body_hash", xxhash64("body")),
        "body",
        BODY_SCHEMA,
    ).select(
        "page_id",
        *RUN_KEY,
        "body_hash",
        col("body").isNotNull().alias("readable"),
        "body.results",
    )


def is_loadable(event: Column) -> Column:
    """Check whether a ``results`` element has the ID and valid start date required by the events table."""
    return event["id"].isNotNull() & parse_local_date(event["start"]).isNotNull()


def extract_events(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per valid event, with its run key, page ID and position in the page."""
    event = col("event")
    return (
        _explode_results(parsed_pages)
        .filter(is_loadable(event))
        .select(
            *RUN_KEY,
            "page_id",
            "position",
            event["id"].alias("event_id"),
            "event.title",
            "event.category",
            parse_local_date(event["start"]).alias("start_date"),
            parse_local_date(event["end"]).alias("end_date"),
            duration_days(event["start"], event["end"]).alias("duration_days"),
            get(event["location"], 1).alias("latitude"),
            get(event["location"], 0).alias("longitude"),
            "event.rank",
            "event.local_rank",
            "event.phq_attendance",
            concat_ws(", ", event["labels"]).alias("labels"),
            coalesce(event["description"], lit("")).alias("description"),
            col("run_at").alias("ingested_at"),
        )
    )


def rejected_events(parsed_pages: DataFrame) -> DataFrame:
    """Return malformed pages and invalid events with a rejection reason. Malformed pages have a null position."""
    event = col("event")
    reason = (
        when(~col("readable"), "unreadable_page")
        .when(col("position").isNull(), None)
        .when(event["id"].isNull(), "missing_id")
        .when(~is_loadable(event), "bad_start")
    )
    classified_df = _explode_results(parsed_pages).withColumns(
        {"reason": reason, "event_json": to_json(event)}
    )
    return classified_df.filter(col("reason").isNotNull()).select(
        *REJECTED_EVENTS.columns
    )


def _explode_results(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.select(
        "page_id",
        *RUN_KEY,
        "readable",
        posexplode_outer("results").alias("position", "event"),
    )
