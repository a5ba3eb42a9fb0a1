"""Stream writers for weather, events and sign-ups. Results are independent of arrival order and batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode
from pyspark.sql.streaming import DataStreamWriter

from roomnights.functions.dates import month_start
from roomnights.ingest.signups import USERS, deduplicate_requests
from roomnights.ingest.weather import WEATHER_WITH_LINEAGE, drop_superseded_rows
from roomnights.operators.keyed import deduplicate_by_key
from roomnights.plans.days import EVENT_MEASURES, daily_events
from roomnights.schemas import EVENTS, WEATHER, Table
from roomnights.session import cached
from roomnights.sources.event_pages import extract_events, parse_pages
from roomnights.sources.warehouse import TableChange, Warehouse, append
from roomnights.sources.weather_responses import (
    REJECTED_RESPONSES,
    parse_responses,
    get_rejected_responses,
    explode_daily_weather,
)
from roomnights.streaming.sink import create_upsert_writer, create_warehouse_writer

EVENT_VERSIONS = Table(
    "event_versions",
    {
        **EVENTS.pick(
            "event_id", "start_date", "category", "phq_attendance", "ingested_at"
        ),
        "page_id": "bigint",
        "position": "int",
        "month_start": "date",
    },
    key=("event_id",),
    partition_by="month_start",
    cluster_by=("event_id",),
)

DAILY_EVENTS = Table(
    "daily_events",
    {"date": "date", **EVENT_MEASURES, "month_start": "date"},
    key=("date",),
    partition_by="month_start",
)

ACCOUNTS = Table(
    "accounts",
    {**USERS.without("user_id"), "n_refused": "bigint"},
    key=("email",),
    cluster_by=("email",),
    revised_by=("email",),
)


def weather_writer(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts responses into the weather table as if they were applied in fetch order."""

    def merge_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        with cached(parse_responses(batch_df)) as parsed_df:
            incoming_df = explode_daily_weather(parsed_df).drop("position")
            txn.publish(
                txn.rewrite(
                    WEATHER_WITH_LINEAGE,
                    incoming_df,
                    lambda existing_df: drop_superseded_rows(
                        existing_df.unionByName(incoming_df)
                    ),
                ),
                append(REJECTED_RESPONSES, get_rejected_responses(parsed_df)),
            )

    return create_warehouse_writer(warehouse, WEATHER.name, responses, merge_batch)


def daily_events_writer(warehouse: Warehouse, pages: DataFrame) -> DataStreamWriter:
    """Return a writer that maintains daily totals over the latest version of each event.

    A max aggregate cannot be retracted when an event's attendance drops or its date changes, so the latest
    versions are stored, partitioned by month. The streaming state tracks every start month seen for each
    event, so a batch reads and re-aggregates only the partitions affected by its own events.
    """

    def merge_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        with cached(batch_df):
            affected_months = batch_df.select(explode("months").alias("month_start"))
            incoming_df = batch_df.drop("months")
            versions_change = txn.rewrite(
                EVENT_VERSIONS,
                affected_months,
                lambda existing_df: _get_latest_versions(
                    existing_df.unionByName(incoming_df)
                ),
            )
            totals_df = daily_events(versions_change.rows).withColumn(
                "month_start", month_start("date")
            )
            txn.publish(
                versions_change,
                TableChange(DAILY_EVENTS, totals_df, versions_change.replaces),
            )

    events = extract_events(parse_pages(pages)).withColumn(
        "month_start", month_start("start_date")
    )
    latest_events = _get_latest_versions(
        events.select(*EVENT_VERSIONS.columns),
        collect_set("month_start").alias("months"),
    )
    return create_warehouse_writer(
        warehouse, DAILY_EVENTS.name, latest_events, merge_batch
    ).outputMode("update")


def accounts_writer(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts one account per email. Passwords are hashed before any shuffle or write."""
    return create_upsert_writer(warehouse, ACCOUNTS, deduplicate_requests(requests))


def _get_latest_versions(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    return deduplicate_by_key(
        events, EVENT_VERSIONS.key, ["ingested_at", "page_id", "position"], *extra_aggs
    )
