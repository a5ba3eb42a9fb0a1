"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Jobs print their report as JSON lines. The exit status is 1 if any part of a load failed.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from roomnights.catalogue import discover_queries
from roomnights.ingest import (
    calendar_upkeep,
    cleaning,
    events,
    holidays,
    signups,
    snapshots,
    weather,
)
from roomnights.market import FEATURE_PERIOD, SNAPSHOTS, Period
from roomnights.plans import build, nightly, pricing_features, pricing_warehouse
from roomnights.schemas import (
    CALENDAR,
    FORECAST,
    HISTORICAL,
    LISTINGS,
    RAW_CALENDAR,
    RAW_EVENT_PAGES,
    RAW_HOLIDAYS,
    RAW_LISTINGS,
    RAW_REVIEWS,
    RAW_WEATHER,
    REVIEWS,
    SIGNUPS,
    Table,
)
from roomnights.session import checkpointed, open_session
from roomnights.sources.csv_snapshots import read_snapshots
from roomnights.sources.tables import stream_table
from roomnights.sources.views import run_sql
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming import feeds
from roomnights.streaming import snapshots as snapshot_streams
from roomnights.streaming.sink import run_available_now

Report = Iterable[dict]
Job = Callable[[Warehouse, argparse.Namespace], Report]

# Stream name -> (writer factory, streaming source table, static tables).
STREAMS = {
    "calendar": (snapshot_streams.calendar_writer, RAW_CALENDAR, [RAW_LISTINGS]),
    "current-listings": (snapshot_streams.current_listings_writer, LISTINGS, []),
    "weekly-occupancy": (
        snapshot_streams.weekly_occupancy_writer,
        CALENDAR,
        [LISTINGS],
    ),
    "availability-changes": (
        snapshot_streams.availability_changes_writer,
        CALENDAR,
        [],
    ),
    "monthly-reviews": (snapshot_streams.monthly_reviews_writer, RAW_REVIEWS, []),
    "weather": (feeds.weather_writer, RAW_WEATHER, []),
    "daily-events": (feeds.daily_events_writer, RAW_EVENT_PAGES, []),
    "accounts": (feeds.accounts_writer, SIGNUPS, []),
}

_FAILED_STATUSES = ("failed", "refused", "error")


def load_snapshots(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Append raw CSV snapshots to the listings and calendar tables."""
    tables = (LISTINGS, CALENDAR, REVIEWS) if options.reviews else (LISTINGS, CALENDAR)
    results = snapshots.ingest_snapshots(
        warehouse,
        options.landing,
        options.snapshots,
        options.force,
        tables,
        options.single_line,
    )
    return map(asdict, results)


def load_weather(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Load forecasts, or replace past forecasts with observed weather."""
    responses = warehouse.require(RAW_WEATHER)
    result = weather.ingest_weather(
        warehouse, responses, options.mode, options.run_date, options.start, options.end
    )
    return [asdict(result)]


def load_events(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Load fetched events, overwriting the date range that each fetch covers."""
    return [
        asdict(
            events.ingest_events(
                warehouse,
                warehouse.require(RAW_EVENT_PAGES),
                options.mode,
                options.period,
            )
        )
    ]


def merge_events(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Upsert all raw events into the events table by ID."""
    return _collect_records(
        events.upsert_events(warehouse, warehouse.require(RAW_EVENT_PAGES))
        .groupBy("action")
        .count()
    )


def load_holidays(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Load public holidays for the requested years."""
    responses = warehouse.require(RAW_HOLIDAYS)
    return _collect_records(
        holidays.ingest_holidays(
            warehouse, responses, options.years, options.force, options.run_date
        )
    )


def register_users(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Create a user for each new address in the sign-up log."""
    return _collect_records(
        signups.register_users(warehouse, warehouse.require(SIGNUPS))
        .groupBy("status")
        .count()
    )


def replace_snapshot(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Replace one stored calendar snapshot with its newly landed version."""

    def read_raw(table: Table, snapshot_dates: Sequence[date]) -> DataFrame:
        if options.landing:
            return read_snapshots(
                warehouse.spark,
                f"{options.landing}/{table.name}",
                table,
                snapshot_dates,
            )
        return warehouse.require(table)

    ids_df = checkpointed(
        cleaning.get_consistent_ids(
            read_raw(RAW_LISTINGS, options.snapshots), options.snapshots
        )
    )
    batch_df = cleaning.clean_rows(
        read_raw(RAW_CALENDAR, [options.snapshot]), CALENDAR, ids_df, [options.snapshot]
    )
    return [
        {
            "rows_loaded": calendar_upkeep.replace_snapshot(
                warehouse, batch_df, options.snapshot
            )
        }
    ]


def compact_calendar(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Deduplicate the calendar, keeping the latest row per listing and date."""
    return [{"rows": calendar_upkeep.compact_calendar(warehouse, options.in_place)}]


def build_features(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Rebuild the staging tables and the occupancy feature table."""
    if options.by_date:
        return [
            {
                build.FEATURES_BY_DATE.name: build.build_features_by_date(
                    warehouse, options.period
                )
            }
        ]
    return [build.build_models(warehouse, options.period)]


def refresh_features(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Rewrite the feature table's date partitions whose weather or events have changed."""
    return _collect_records(build.refresh_changed_dates(warehouse).orderBy("date"))


def build_pricing_features(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Rebuild the pricing feature table, falling back to raw reviews if none have been loaded."""
    if warehouse.has(REVIEWS):
        reviews = warehouse.read(REVIEWS)
    else:
        reviews = cleaning.get_valid_rows(warehouse.require(RAW_REVIEWS), REVIEWS)
    return [{"rows": pricing_features.build_pricing_features(warehouse, reviews)}]


def build_pricing_warehouse(
    warehouse: Warehouse, options: argparse.Namespace
) -> Report:
    """Load raw listing, calendar and review files, and build the pricing feature table from them."""
    return _collect_records(
        pricing_warehouse.build_pricing_warehouse(
            warehouse, options.landing, options.snapshots
        )
    )


def run_night(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Load weather and events and rebuild the feature table, resuming the nightly run if it was interrupted."""
    responses = warehouse.require(RAW_WEATHER)
    pages = warehouse.require(RAW_EVENT_PAGES)
    return map(
        asdict,
        nightly.run_night(
            warehouse, responses, pages, options.run_date, options.period
        ),
    )


def catch_up(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Backfill all incomplete nightly loads up to the run date, then rebuild the feature table once."""
    responses = warehouse.require(RAW_WEATHER)
    pages = warehouse.require(RAW_EVENT_PAGES)
    return map(
        asdict,
        nightly.run_nightly_loads(
            warehouse, responses, pages, options.since, options.run_date, options.period
        ),
    )


def run_stream(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """Run a streaming query that updates a table as new files land."""
    make_writer, source_table, static_tables = STREAMS[options.name]
    stream_df = stream_table(
        warehouse.spark, warehouse.opening_folder, source_table, options.files_per_batch
    )
    writer = make_writer(
        warehouse, stream_df, *(warehouse.require(table) for table in static_tables)
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    return [{"stream": options.name, "status": "caught_up"}]


def list_superseded(warehouse: Warehouse, options: argparse.Namespace) -> Report:
    """List the directories that no current table references, for a retention job to remove."""
    return [{"folder": folder} for folder in warehouse.superseded_folders()]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomnights").setLevel(logging.INFO)

    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    spark = open_session(f"roomnights {options.command}")
    if options.command == "query":
        return _output_result(
            discover_queries()[options.name](spark, options.tables), options
        )
    if options.command == "sql":
        return _output_result(
            run_sql(Warehouse(spark, options.tables), options.text), options
        )

    report = list(
        options.job(Warehouse(spark, options.warehouse, options.tables), options)
    )
    for line in report:
        print(json.dumps(line, default=str))
    return int(any(map(_reports_failure, report)))


def _reports_failure(line: dict) -> bool:
    return line.get("status") in _FAILED_STATUSES or bool(
        line.get("runs_failed") or line.get("runs_withdrawn")
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomnights", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    parse_date = date.fromisoformat
    today = datetime.now(timezone.utc).date()
    shared_options = {
        "--run-date": {
            "type": parse_date,
            "default": today,
            "help": "the day that the job runs for (default: today in UTC)",
        },
        "--snapshots": {
            "type": _dates,
            "default": SNAPSHOTS,
            "help": "the snapshots a listing must be priced in",
        },
        "--force": {
            "action": "store_true",
            "help": "append even what is stored already",
        },
        "--period": {
            "type": _period,
            "default": FEATURE_PERIOD,
            "help": "the nights to cover, as FIRST,LAST",
        },
    }

    def add_job(job: Job, *options: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--warehouse", required=True, help="the folder that the job writes to"
        )
        command.add_argument(
            "--tables",
            help="the folder of landed and opening tables (default: as last time)",
        )
        for option in options:
            command.add_argument(option, **shared_options[option])
        return command

    command = add_job(load_snapshots, "--snapshots", "--force")
    command.add_argument(
        "--landing",
        required=True,
        help="the folder that holds raw_listings/ and raw_calendar/",
    )
    command.add_argument(
        "--reviews", action="store_true", help="load raw_reviews/ as well"
    )
    command.add_argument(
        "--single-line",
        nargs="+",
        default=(),
        choices=snapshots.RAW_TABLE_BY_NAME,
        help="tables whose cells hold no line break, so that tasks can share an uncompressed file",
    )

    command = add_job(build_pricing_warehouse, "--snapshots")
    command.add_argument(
        "--landing",
        required=True,
        help="the folder of raw_listings/, raw_calendar/ and raw_reviews/",
    )

    command = add_job(replace_snapshot, "--snapshots")
    command.add_argument("snapshot", type=parse_date)
    command.add_argument(
        "--landing",
        help="the folder of CSV files (default: the landed cells in --tables)",
    )

    command = add_job(load_weather, "--run-date")
    command.add_argument("--mode", choices=(FORECAST, HISTORICAL), default=FORECAST)
    command.add_argument(
        "--start",
        type=parse_date,
        help="first day of history (default: the earliest stored forecast)",
    )
    command.add_argument(
        "--end",
        type=parse_date,
        help="last day of history (default: the day before the run date)",
    )

    command = add_job(load_events)
    command.add_argument("--mode", choices=events.MODES, default=events.UPCOMING)
    command.add_argument(
        "--period", type=_period, help="apply only the fetches of the range FIRST,LAST"
    )

    command = add_job(load_holidays, "--run-date", "--force")
    command.add_argument(
        "--years",
        type=holidays.parse_years,
        help="such as 2026,2027 (default: next year)",
    )

    add_job(merge_events)
    add_job(register_users)
    add_job(compact_calendar).add_argument(
        "--in-place", action="store_true", help="replace the calendar itself"
    )
    add_job(build_features, "--period").add_argument(
        "--by-date", action="store_true", help="write day partitions"
    )
    add_job(refresh_features)
    add_job(build_pricing_features)
    add_job(run_night, "--run-date", "--period")
    add_job(catch_up, "--run-date", "--period").add_argument(
        "--since", type=parse_date, required=True, help="the first night"
    )
    add_job(list_superseded)

    command = add_job(run_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: catch up once)",
    )
    command.add_argument("--files-per-batch", type=int)

    query_command = subparsers.add_parser(
        "query", help="Run a report, a model or the dry run of a job."
    )
    query_command.add_argument("name", choices=discover_queries(), metavar="NAME")
    sql_command = subparsers.add_parser(
        "sql",
        help="Run Spark SQL over the current rows of the tables, each under its name.",
    )
    sql_command.add_argument("text", metavar="SQL")
    for command in (query_command, sql_command):
        command.add_argument(
            "--tables", required=True, help="a folder of tables, or a warehouse"
        )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show the first rows)",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    subparsers.add_parser("list", help="List the queries.")
    return parser


def _dates(text: str) -> list[date]:
    return [date.fromisoformat(part.strip()) for part in text.split(",")]


def _period(text: str) -> Period:
    return Period(*_dates(text))


def _collect_records(summary_df: DataFrame) -> Report:
    return [row.asDict() for row in summary_df.collect()]
