"""Load fetched events by overwriting each run's date window or by upserting on the event id."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from roomnights.market import Period
from roomnights.operators.keyed import (
    deduplicate_by_key,
    join_dimension,
    upsert,
    anti_join_null_safe,
)
from roomnights.schemas import EVENTS, HISTORICAL, Table
from roomnights.session import cached, checkpointed
from roomnights.sources.event_pages import (
    REJECTED_EVENTS,
    RUN_KEY,
    is_loadable,
    extract_events,
    parse_pages,
    rejected_events,
)
from roomnights.sources.warehouse import TableChange, Warehouse, append, overwrite

logger = logging.getLogger(__name__)

UPCOMING = "upcoming"
ALL_RUNS = "all"
MODES = (UPCOMING, HISTORICAL, ALL_RUNS)

_RUN_COLUMNS = {"run_at": "timestamp", "window_start": "date", "window_end": "date"}

# The events table plus lineage columns, which other readers ignore: the row's source run, if any,
# and whether the row has been archived.
EVENTS_WITH_LINEAGE = replace(
    EVENTS, columns={**EVENTS.columns, **_RUN_COLUMNS, "archived": "boolean"}
)

# Append-only archive of all fetched rows and any other rows deleted by a run. Read only when a
# page arrives late, so that its run can be completed or rolled back.
EVENT_ARCHIVE = Table("event_archive", EVENTS_WITH_LINEAGE.columns)

SEEN_PAGES = Table(
    "seen_event_pages",
    {
        "page_id": "bigint",
        **_RUN_COLUMNS,
        "body_hash": "bigint",
        "readable": "boolean",
        "n_events": "bigint",
    },
    key=("page_id",),
)

# One row per processed run, with status 'applied', 'empty', 'failed' or 'withdrawn' (rolled back).
EVENT_RUNS = Table(
    "event_runs",
    {
        **_RUN_COLUMNS,
        "status": "string",
        "n_pages": "bigint",
        "n_unreadable": "bigint",
        "n_events": "bigint",
    },
    key=RUN_KEY,
)

RUN_CATEGORIES = Table(
    "event_run_categories",
    {
        **_RUN_COLUMNS,
        "category": "string",
        "n_events": "bigint",
        "total_events": "bigint",
        "position": "int",
    },
    key=(*RUN_KEY, "category"),
)


@dataclass(frozen=True)
class EventLoadResult:
    """Summary of the runs that received new pages in a load. See ``event_runs`` for per-run details."""

    runs_applied: int = 0
    runs_empty: int = 0
    runs_failed: int = 0
    rows_loaded: int = 0
    period: Period | None = None
    runs_withdrawn: int = 0


def ingest_events(
    warehouse: Warehouse,
    pages: DataFrame,
    mode: str = UPCOMING,
    period: Period | None = None,
) -> EventLoadResult:
    """Apply fetch runs in order, each replacing the stored events that start in its date window.

    ``mode`` or ``period`` selects the runs; see ``select_pages_to_load``. A run with no events
    or with an unreadable page is skipped, since overwriting its window would lose data.

    The result does not depend on how pages are split across loads: a late-arriving page is merged into
    its run, or rolls the run back if it is unreadable. Pages are marked as seen in the same commit
    as their rows. Each is parsed once, unless an unreadable page is redelivered with a different body.
    """
    seen_pages = warehouse.read(SEEN_PAGES)
    existing_runs = warehouse.read(EVENT_RUNS)
    with cached(
        parse_pages(
            _filter_unseen_pages(select_pages_to_load(pages, mode, period), seen_pages)
        )
    ) as parsed:
        if not parsed.count():
            return EventLoadResult()
        page_records = _page_records(parsed)
        runs = checkpointed(_merge_runs(existing_runs, seen_pages, page_records))
        result, has_late_pages, applied_period = _summarise_load(runs)

        incoming = EVENTS_WITH_LINEAGE.conform(
            extract_events(parsed).withColumn("archived", lit(True))
        )
        changes = [
            overwrite(SEEN_PAGES, upsert(seen_pages, page_records, SEEN_PAGES.key)),
            overwrite(EVENT_RUNS, runs),
            append(EVENT_ARCHIVE, incoming),
            warehouse.insert_new(REJECTED_EVENTS, rejected_events(parsed)),
        ]
        if result.runs_applied or result.runs_withdrawn:
            candidates = fetched = incoming
            if has_late_pages:
                archive = warehouse.read(EVENT_ARCHIVE)
                inactive = _with_current_flag(
                    archive, existing_runs, get_overwritten_dates(existing_runs)
                ).filter(~col("stands"))
                candidates, fetched = incoming.unionByName(
                    inactive.drop("stands")
                ), incoming.unionByName(archive)
            changes += _replace_windows(
                warehouse,
                candidates,
                runs,
                None if result.runs_withdrawn else applied_period,
            )
            changes.append(
                _recount_categories(warehouse, fetched, runs.filter("changed"))
            )
        warehouse.publish(*changes)
    logger.log(
        (
            logging.WARNING
            if result.runs_failed or result.runs_withdrawn
            else logging.INFO
        ),
        "%s",
        result,
    )
    return result


def select_pages_to_load(
    pages: DataFrame, mode: str = UPCOMING, period: Period | None = None
) -> DataFrame:
    """Return the pages of the runs selected by ``mode`` or ``period``.

    A ``period`` selects the pages fetched for exactly that range. Otherwise, 'historical' selects the latest
    historical run, which supersedes earlier ones, 'upcoming' all non-historical runs, and 'all' every run.
    """
    if period is not None:
        return pages.filter(
            (col("range_start") == period.start) & (col("range_end") == period.end)
        )
    is_historical = col("mode").eqNullSafe(HISTORICAL)
    if mode == ALL_RUNS:
        return pages
    if mode == UPCOMING:
        return pages.filter(~is_historical)
    if mode != HISTORICAL:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
    history = pages.filter(is_historical)
    latest = history.filter(col("run_at") == history.agg(F.max("run_at")).scalar())
    return latest.withColumns(
        dict.fromkeys(("range_start", "range_end"), lit(None).cast("date"))
    )


def compute_run_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per run with its page counts, event count and status."""
    return _aggregate_page_records(_page_records(parsed))


def get_applied_events(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the event rows that belong to applied runs."""
    return extract_events(
        join_dimension(parsed, _filter_applied_runs(runs), list(RUN_KEY), "left_semi")
    )


def get_overwritten_dates(runs: DataFrame) -> DataFrame:
    """Return each ``start_date`` covered by an applied run, with the timestamp of the latest such run."""
    windows = (
        _filter_applied_runs(runs)
        .filter(col("window_start") <= col("window_end"))
        .groupBy("window_start", "window_end")
        .agg(F.max("run_at").alias("run_at"))
    )
    days = windows.select(
        explode(sequence("window_start", "window_end")).alias("start_date"), "run_at"
    )
    return days.groupBy("start_date").agg(F.max("run_at").alias("cleared_at"))


def category_counts(events: DataFrame) -> DataFrame:
    """Count events per run and category, ranked by descending count. Null categories count only in the total."""
    run_window = Window.partitionBy(*RUN_KEY)
    return (
        events.groupBy(*RUN_KEY, "category")
        .agg(count("*").alias("n_events"))
        .withColumn("total_events", F.sum("n_events").over(run_window))
        .filter(col("category").isNotNull())
        .withColumn(
            "position",
            row_number().over(run_window.orderBy(desc("n_events"), "category")),
        )
    )


def reconcile_load(
    before: DataFrame, pages: DataFrame, runs: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the before, deleted, added and after row counts per start date for a load of ``pages``.

    The deleted and added counts are derived from ``pages`` and ``runs``, while the after count comes from
    the written table, so an incorrect load shows up as counts that do not reconcile.
    """

    def aggregate_by_date(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("start_date").agg(
            count("*").alias(count_col), F.sum("phq_attendance").alias("attendance")
        )

    counts = (
        aggregate_by_date(before, "rows_before")
        .join(
            aggregate_by_date(
                get_applied_events(parse_pages(pages), runs), "rows_added"
            ),
            "start_date",
            "full",
        )
        .drop("attendance")
        .join(aggregate_by_date(after, "rows_after"), "start_date", "full")
        .join(broadcast(get_overwritten_dates(runs)), "start_date", "left")
    )
    return counts.select(
        "start_date",
        "rows_before",
        when(col("cleared_at").isNotNull(), col("rows_before")).alias("rows_deleted"),
        "rows_added",
        "rows_after",
        col("attendance").alias("attendance_after"),
    ).fillna(0)


def event_totals(events: DataFrame) -> DataFrame:
    """Compute control totals per start date and ingestion time: rows, distinct events and expected attendance."""
    return events.groupBy("start_date", "ingested_at").agg(
        count("*").alias("n_rows"),
        count_distinct("event_id").alias("n_events"),
        coalesce(F.sum("phq_attendance"), lit(0)).alias("attendance"),
    )


def merge_by_id(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge events into one row per id, with its merge ``action`` and input row count (``n_versions``).

    Keeps the most recently ingested version, preferring the incoming row on ties.
    """
    sources = ((existing, False), (incoming, True))
    old, new = (
        df.select(lit(is_landed).alias("is_landed"), *EVENTS.columns)
        for df, is_landed in sources
    )
    latest = deduplicate_by_key(
        old.unionByName(new),
        EVENTS.key,
        ["ingested_at", "is_landed"],
        bool_and("is_landed").alias("is_new"),
        count("*").alias("n_versions"),
    )
    action = (
        when(col("is_new"), "inserted")
        .when(col("is_landed"), "updated")
        .otherwise("kept")
    )
    return latest.select(*EVENTS.columns, action.alias("action"), "n_versions")


def upsert_events(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert incoming events by id, so that ongoing and rescheduled events are not duplicated.

    Only date partitions containing a version of a changed event are rewritten. Returns every event in
    the merged table with its ``action``: inserted, updated or kept.
    """
    existing = warehouse.read(EVENTS)
    with cached(parse_pages(pages)) as parsed:
        merged = checkpointed(merge_by_id(existing, extract_events(parsed)))
        changed = merged.filter(
            (col("action") != "kept") | (col("n_versions") > 1)
        ).select(*EVENTS.columns)
        affected = join_dimension(
            existing, changed.select("event_id"), "event_id", "left_semi"
        ).unionByName(changed)

        def merge(df: DataFrame) -> DataFrame:
            return anti_join_null_safe(df, changed, EVENTS.key).unionByName(
                changed, allowMissingColumns=True
            )

        warehouse.publish(
            warehouse.rewrite(EVENTS_WITH_LINEAGE, affected, merge),
            warehouse.insert_new(REJECTED_EVENTS, rejected_events(parsed)),
        )
    return merged.drop("n_versions")


def _filter_unseen_pages(pages: DataFrame, seen_pages: DataFrame) -> DataFrame:
    seen_lookup = seen_pages.select(
        col("page_id").alias("seen_id"), "readable", "body_hash"
    )
    is_processed = col("readable") | (col("body_hash") == xxhash64("body"))
    return pages.join(
        seen_lookup, (col("page_id") == col("seen_id")) & is_processed, "left_anti"
    )


def _page_records(parsed: DataFrame) -> DataFrame:
    n_events = coalesce(array_size(F.filter("results", is_loadable)), lit(0))
    return SEEN_PAGES.conform(parsed.withColumn("n_events", n_events))


def _aggregate_page_records(page_records: DataFrame, *extra_aggs: Column) -> DataFrame:
    status = (
        when(col("n_unreadable") > 0, "failed")
        .when(col("n_events") == 0, "empty")
        .otherwise("applied")
    )
    counts = page_records.groupBy(*RUN_KEY).agg(
        count("*").alias("n_pages"),
        count_if(~col("readable")).alias("n_unreadable"),
        F.sum("n_events").alias("n_events"),
        *extra_aggs,
    )
    return counts.withColumn("status", status)


def _merge_runs(
    existing_runs: DataFrame, seen_pages: DataFrame, page_records: DataFrame
) -> DataFrame:
    """Recompute all run statuses with the new ``page_records``, flagging the affected runs as ``changed``."""
    pages = upsert(
        seen_pages.withColumn("is_new", lit(False)),
        page_records.withColumn("is_new", lit(True)),
        SEEN_PAGES.key,
    )
    runs = _aggregate_page_records(
        pages,
        bool_or("is_new").alias("changed"),
        F.sum(when(col("is_new"), col("n_events"))).alias("n_new_events"),
    )
    runs = runs.join(
        existing_runs.select(*RUN_KEY, col("status").alias("old_status")),
        list(RUN_KEY),
        "left",
    )
    is_withdrawn = (col("status") == "failed") & col("old_status").isin(
        "applied", "withdrawn"
    )
    return runs.withColumn(
        "status", when(is_withdrawn, "withdrawn").otherwise(col("status"))
    )


def _with_current_flag(
    events: DataFrame, runs: DataFrame, overwritten_dates: DataFrame
) -> DataFrame:
    """Add a ``stands`` column that flags current rows, based on their lineage columns.

    A row is current if its source run, if any, is applied and no later run overwrites its start date.
    """
    source_run_applied = col("run_at").isNull() | col("status").isNotNull()
    not_overwritten = col("cleared_at").isNull() | (col("run_at") >= col("cleared_at"))
    return (
        events.join(
            _filter_applied_runs(runs).select(*RUN_KEY, "status"), list(RUN_KEY), "left"
        )
        .join(broadcast(overwritten_dates), "start_date", "left")
        .select(
            *events.columns,
            (source_run_applied & not_overwritten).eqNullSafe(True).alias("stands"),
        )
    )


def _replace_windows(
    warehouse: Warehouse,
    candidates: DataFrame,
    runs: DataFrame,
    scan_period: Period | None,
) -> list[TableChange]:
    """Build the changes that apply all ``runs`` at once: delete stale rows and insert current ``candidates``.

    Only ``scan_period`` is scanned for stale rows. ``None`` scans the whole table, which a rollback
    requires because a withdrawn run's rows may fall on any date.
    """
    overwritten_dates = checkpointed(get_overwritten_dates(runs))
    inserts = _with_current_flag(candidates, runs, overwritten_dates).filter("stands")

    def get_stale_rows(existing: DataFrame) -> DataFrame:
        return _with_current_flag(existing, runs, overwritten_dates).filter(
            ~col("stands")
        )

    def merge(existing: DataFrame) -> DataFrame:
        return (
            _with_current_flag(existing, runs, overwritten_dates)
            .filter("stands")
            .unionByName(inserts)
        )

    scanned = warehouse.read(EVENTS_WITH_LINEAGE)
    if scan_period:
        scanned = scanned.filter(scan_period.contains("start_date"))
    rewrite = warehouse.rewrite(
        EVENTS_WITH_LINEAGE, get_stale_rows(scanned).unionByName(inserts), merge
    )
    if rewrite.replaces is not None:
        scanned = warehouse.read_partitions(EVENTS_WITH_LINEAGE, rewrite.replaces)
    unarchived = get_stale_rows(scanned).filter(col("archived").isNull())
    return [
        rewrite,
        append(EVENT_ARCHIVE, unarchived.withColumn("archived", lit(True))),
    ]


def _recount_categories(
    warehouse: Warehouse, fetched: DataFrame, changed_runs: DataFrame
) -> TableChange:
    counts = category_counts(
        fetched.join(_filter_applied_runs(changed_runs), list(RUN_KEY), "left_semi")
    )
    unchanged_counts = anti_join_null_safe(
        warehouse.read(RUN_CATEGORIES), changed_runs, RUN_KEY
    )
    return overwrite(RUN_CATEGORIES, unchanged_counts.unionByName(counts))


def _filter_applied_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("status") == "applied")


def _summarise_load(runs: DataFrame) -> tuple[EventLoadResult, bool, Period]:
    """Return the load result, whether any known run received late pages, and the span of all applied windows."""
    is_changed = col("changed")
    is_applied = col("status") == "applied"
    n_loaded = when(col("old_status") == "applied", col("n_new_events")).otherwise(
        col("n_events")
    )

    def get_date_bounds(condition: Column) -> Column:
        return struct(
            F.min(when(condition, col("window_start"))),
            F.max(when(condition, col("window_end"))),
        )

    *run_counts, n_withdrawn, n_rows, n_reprocessed, loaded_bounds, applied_bounds = (
        runs.agg(
            *(
                count_if(is_changed & (col("status") == status))
                for status in ("applied", "empty", "failed", "withdrawn")
            ),
            F.sum(when(is_changed & is_applied, n_loaded)),
            count_if(is_changed & col("old_status").isNotNull()),
            get_date_bounds(is_changed & is_applied),
            get_date_bounds(is_applied),
        ).first()
    )
    result = EventLoadResult(
        *run_counts,
        n_rows or 0,
        Period(*loaded_bounds) if n_rows else None,
        n_withdrawn,
    )
    return result, n_reprocessed > 0, Period(*applied_bounds)
