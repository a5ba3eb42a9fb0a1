"""Nightly pipeline: load weather and events, then rebuild the feature table."""

from __future__ import annotations

import logging
from calendar import MONDAY
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, greatest, lit, max_by, struct

from roomnights.functions.dates import utc_date
from roomnights.ingest.events import ingest_events, select_pages_to_load
from roomnights.ingest.weather import ingest_weather
from roomnights.market import FEATURE_PERIOD, Period
from roomnights.plans.build import build_models
from roomnights.plans.features import FEATURES
from roomnights.quality.control_totals import ControlTotals
from roomnights.schemas import EVENTS, FORECAST, HISTORICAL, WEATHER, Table
from roomnights.session import run_in_parallel, scratch_folder
from roomnights.sources.files import FileSystemClient
from roomnights.sources.literals import create_literal_df
from roomnights.sources.warehouse import Warehouse, append

logger = logging.getLogger(__name__)

# A nightly run only reads data fetched before this time, so late runs and reruns see the same input.
CUTOFF = time(2, 30, tzinfo=timezone.utc)

# Each file is parsed by one task, so split large batches of responses or pages across several files.
_FETCHES_PER_FILE = 1000

# Audit logs with one row per run date and load: load metrics and the table's post-load control totals.
WEATHER_LOG = Table(
    "weather_load_log",
    {
        "run_date": "date",
        "mode": "string",
        "forecasts_applied": "bigint",
        "backfill_start": "date",
        "weather_rows": "bigint",
        "forecast_rows": "bigint",
        "temp_mean_sum": "double",
    },
    key=("run_date", "mode"),
)
EVENT_LOG = Table(
    "event_load_log",
    {
        "run_date": "date",
        "runs_failed": "bigint",
        "event_rows": "bigint",
        "attendance_sum": "bigint",
    },
    key=("run_date",),
)


@dataclass(frozen=True)
class StageOutcome:
    """Stage status ('done', 'already_done' or 'not_due'), with this call's counts of rows and failed event runs."""

    run_date: date
    stage: str
    status: str
    rows: int = 0
    runs_failed: int = 0


def run_night(
    warehouse: Warehouse,
    weather_responses: DataFrame,
    event_pages: DataFrame,
    run_date: date,
    period: Period = FEATURE_PERIOD,
) -> list[StageOutcome]:
    """Run the loads for ``run_date`` and rebuild the feature table."""
    return run_nightly_loads(
        warehouse, weather_responses, event_pages, run_date, run_date, period
    )


def run_nightly_loads(
    warehouse: Warehouse,
    weather_responses: DataFrame,
    event_pages: DataFrame,
    start_date: date,
    end_date: date,
    period: Period = FEATURE_PERIOD,
) -> list[StageOutcome]:
    """Run the loads from ``start_date`` through ``end_date`` in order, then rebuild the feature table once.

    Weather and events load in parallel; historical weather is loaded on Mondays only. A stage's changes are
    published together with a completion marker, so a rerun resumes from the unfinished stages.
    """
    if end_date < start_date:
        raise ValueError("The last night lies before the first.")
    run_dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    pipelines = (
        _run_weather_stages(warehouse, weather_responses, run_dates),
        _run_event_stages(warehouse, event_pages, run_dates),
    )
    outcomes = sorted(
        chain(*run_in_parallel(warehouse.spark, list, pipelines)),
        key=lambda outcome: outcome.run_date,
    )

    def build_features(draft: Warehouse) -> dict[str, int]:
        return {"rows": build_models(draft, period)[FEATURES.name]}

    return [*outcomes, _run_stage_once(warehouse, end_date, "features", build_features)]


def summarise_nightly_runs(warehouse: Warehouse) -> DataFrame:
    """Return one row per logged run date with load metrics and the weather and event control totals."""
    # On Mondays the backfill runs after the forecast load, so its weather totals take precedence.
    totals = max_by(
        struct("weather_rows", "forecast_rows", "temp_mean_sum"),
        col("mode") == HISTORICAL,
    )
    weather = (
        warehouse.read(WEATHER_LOG)
        .groupBy("run_date")
        .agg(
            F.sum("forecasts_applied").alias("forecasts_applied"),
            F.max("backfill_start").alias("backfill_start"),
            totals.alias("totals"),
        )
    )
    return weather.join(warehouse.read(EVENT_LOG), "run_date").select(
        "run_date",
        "forecasts_applied",
        "backfill_start",
        "runs_failed",
        "totals.weather_rows",
        "totals.forecast_rows",
        "event_rows",
        "totals.temp_mean_sum",
        "attendance_sum",
    )


class _NightlyInputBatches:
    """Assigns each input row to the first nightly run whose cutoff is after its fetch time.

    The input is partitioned by run date in one pass, so each run reads only the partitions it needs.
    """

    def __init__(
        self, rows: DataFrame, fetched_at: str, run_dates: Sequence[date]
    ) -> None:
        self._rows = rows.filter(_before_cutoff(fetched_at, run_dates[-1]))
        self._fetched_at = fetched_at
        self._nights = run_dates
        self._taken_until = date.min

    def take(self, run_date: date) -> DataFrame:
        """Return the unconsumed rows fetched before the ``run_date`` cutoff and advance the high-water mark."""
        previous_run_date, self._taken_until = self._taken_until, run_date
        return self.seen_by(run_date, previous_run_date)

    def seen_by(self, run_date: date, previous_run_date: date = date.min) -> DataFrame:
        """Return the rows fetched between the ``previous_run_date`` and ``run_date`` cutoffs, consumed or not."""
        if len(self._nights) == 1:
            return self._rows
        paths = [
            path
            for partition_date, path in self._folders.items()
            if previous_run_date < partition_date <= run_date
        ]
        return (
            self._rows.sparkSession.read.schema(self._rows.schema).parquet(*paths)
            if paths
            else self._rows.limit(0)
        )

    @cached_property
    def _folders(self) -> dict[date, str]:
        spark = self._rows.sparkSession
        path = scratch_folder(spark, "inbox")
        last_cutoff = utc_date(
            col(self._fetched_at) - expr(f"INTERVAL '{CUTOFF:%H:%M:%S}' HOUR TO SECOND")
        )
        batched = self._rows.withColumn(
            "night", greatest(date_add(last_cutoff, 1), lit(self._nights[0]))
        )
        batched.hint("rebalance", "night").write.option(
            "maxRecordsPerFile", _FETCHES_PER_FILE
        ).parquet(path, partitionBy="night")
        partition_names = FileSystemClient(spark).names_in(path)
        return {
            date.fromisoformat(name.removeprefix("night=")): f"{path}/{name}"
            for name in partition_names
        }


def _run_weather_stages(
    warehouse: Warehouse, weather_responses: DataFrame, run_dates: Sequence[date]
) -> Iterator[StageOutcome]:
    is_forecast = (col("source") == FORECAST).cast("int")
    totals = ControlTotals(
        WEATHER,
        weather_rows=lit(1),
        forecast_rows=is_forecast,
        temp_mean_sum=col("temp_mean"),
    )
    is_historical = col("mode").eqNullSafe(HISTORICAL)
    forecast_batches, historical_batches = (
        _NightlyInputBatches(
            weather_responses.filter(condition), "fetched_at", run_dates
        )
        for condition in (~is_historical, is_historical)
    )

    def load_weather(run_date: date, mode: str, draft: Warehouse) -> dict[str, int]:
        batch = (
            forecast_batches.take(run_date)
            if mode == FORECAST
            else historical_batches.seen_by(run_date)
        )
        result = ingest_weather(draft, batch, mode, run_date)
        backfill_start = (
            result.period.start if mode == HISTORICAL and result.period else None
        )
        _append_log_entry(
            draft,
            WEATHER_LOG,
            run_date,
            mode,
            result.forecasts_applied,
            backfill_start,
            *totals.of(draft).values(),
        )
        return {"rows": result.rows_loaded}

    for run_date in run_dates:
        yield _run_stage_once(
            warehouse,
            run_date,
            "weather_forecast",
            partial(load_weather, run_date, FORECAST),
        )
        if run_date.weekday() == MONDAY:
            yield _run_stage_once(
                warehouse,
                run_date,
                "weather_history",
                partial(load_weather, run_date, HISTORICAL),
            )
        else:
            yield StageOutcome(run_date, "weather_history", "not_due")


def _run_event_stages(
    warehouse: Warehouse, event_pages: DataFrame, run_dates: Sequence[date]
) -> Iterator[StageOutcome]:
    totals = ControlTotals(
        EVENTS, event_rows=lit(1), attendance_sum=col("phq_attendance")
    )
    batches = _NightlyInputBatches(
        select_pages_to_load(event_pages), "run_at", run_dates
    )

    def load_events(run_date: date, draft: Warehouse) -> dict[str, int]:
        result = ingest_events(draft, batches.take(run_date))
        n_failed = result.runs_failed + result.runs_withdrawn
        _append_log_entry(
            draft, EVENT_LOG, run_date, n_failed, *totals.of(draft).values()
        )
        return {"rows": result.rows_loaded, "runs_failed": n_failed}

    return (
        _run_stage_once(warehouse, run_date, "events", partial(load_events, run_date))
        for run_date in run_dates
    )


def _run_stage_once(
    warehouse: Warehouse,
    run_date: date,
    stage: str,
    run_stage: Callable[[Warehouse], dict[str, int]],
) -> StageOutcome:
    step_id = f"night/{run_date}/{stage}"
    if warehouse.has_finished(step_id):
        outcome = StageOutcome(run_date, stage, "already_done")
    else:
        with warehouse.step(step_id) as draft:
            outcome = StageOutcome(run_date, stage, "done", **run_stage(draft))
    logger.info("%s", outcome)
    return outcome


def _before_cutoff(column: str, run_date: date) -> Column:
    return col(column) < datetime.combine(run_date, CUTOFF)


def _append_log_entry(warehouse: Warehouse, log_table: Table, *values: object) -> None:
    warehouse.publish(
        append(
            log_table, create_literal_df(warehouse.spark, log_table.columns, [values])
        )
    )
