"""Load forecasts and observed weather. Observations replace forecasts; forecasts only replace forecasts."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rank, struct, when

from roomnights.market import Period
from roomnights.operators.keyed import anti_join_null_safe
from roomnights.schemas import FORECAST, HISTORICAL, WEATHER, Table
from roomnights.session import cached, checkpointed
from roomnights.sources.warehouse import Warehouse, append
from roomnights.sources.weather_responses import (
    REJECTED_RESPONSES,
    parse_responses,
    get_rejected_responses,
    explode_daily_weather,
)

logger = logging.getLogger(__name__)

# The weather table plus a lineage column, which other readers ignore. It is used to check whether a
# late-arriving response is older than the stored row.
WEATHER_WITH_LINEAGE = replace(
    WEATHER, columns={**WEATHER.columns, "response_id": "bigint"}
)

# Forecast responses that have already been processed, whether valid or rejected.
SEEN_FORECASTS = Table(
    "seen_forecasts", {"response_id": "bigint"}, key=("response_id",)
)


@dataclass(frozen=True)
class WeatherLoadResult:
    """Result of a load: loaded, empty or nothing_pending. Rejected responses are counted only when first seen."""

    mode: str
    status: str
    period: Period | None = None
    rows_loaded: int = 0
    responses_rejected: int = 0
    forecasts_applied: int = 0


def ingest_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    mode: str = FORECAST,
    run_date: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> WeatherLoadResult:
    """Upsert the raw responses for ``mode`` into the weather table. The load is idempotent.

    Each forecast is applied once, so a stale one is never reinserted after observations have replaced it.
    A historical load covers ``start`` to ``end``: by default from the earliest forecast still
    stored until the day before ``run_date``. Invalid responses go to a quarantine table.
    """
    is_historical = col("mode").eqNullSafe(HISTORICAL)
    if mode == FORECAST:
        new_forecasts = anti_join_null_safe(
            responses.filter(~is_historical),
            warehouse.read(SEEN_FORECASTS),
            SEEN_FORECASTS.key,
        )
        result = _load_responses(warehouse, new_forecasts, mode, None)
    elif mode == HISTORICAL:
        if end is None and run_date is None:
            raise ValueError("A historical load needs a run date or an end date.")
        end = end or run_date - timedelta(days=1)
        start = start or earliest_pending_forecast_date(warehouse.read(WEATHER), end)
        if start is None:
            result = WeatherLoadResult(mode, "nothing_pending")
        else:
            result = _load_responses(
                warehouse, responses.filter(is_historical), mode, Period(start, end)
            )
    else:
        raise ValueError(
            f"The mode must be {FORECAST!r} or {HISTORICAL!r}, not {mode!r}."
        )
    logger.info("%s", result)
    return result


def earliest_pending_forecast_date(weather: DataFrame, end: date) -> date | None:
    """Return the earliest date up to ``end`` whose forecast has not yet been replaced by an observation."""
    return (
        weather.filter((col("source") == FORECAST) & (col("date") <= end))
        .agg(F.min("date"))
        .first()[0]
    )


def drop_superseded_rows(df: DataFrame) -> DataFrame:
    """Return the weather rows that would remain after applying their responses sequentially, oldest first.

    A forecast row is superseded by any later response for its date; other rows only by a later historical
    response. Rows without a ``response_id`` predate all responses. This rule takes a single pass and does not
    depend on arrival order. Only the latest rows per date and source can be retained, and Spark drops the
    others before the shuffle, so frequently fetched dates stay cheap.
    """
    version = when(col("response_id").isNotNull(), struct("ingested_at", "response_id"))
    recency_rank = rank().over(
        Window.partitionBy("date", "source").orderBy(version.desc())
    )
    latest_df = (
        df.filter(col("date").isNotNull())
        .withColumn("recency", recency_rank)
        .filter(col("recency") == 1)
    )

    date_window = Window.partitionBy("date")
    latest_historical_version = F.max(when(col("source") == HISTORICAL, version)).over(
        date_window
    )
    current_version = when(
        col("source") == FORECAST, F.max(version).over(date_window)
    ).otherwise(latest_historical_version)
    return (
        latest_df.withColumn("survives", version.eqNullSafe(current_version))
        .filter("survives")
        .select(*df.columns)
    )


def _load_responses(
    warehouse: Warehouse, responses: DataFrame, mode: str, period: Period | None
) -> WeatherLoadResult:
    with cached(parse_responses(responses)) as parsed_df:
        n_responses, n_valid = parsed_df.agg(
            count("*"), count_if(col("reason").isNull())
        ).first()
        if not n_responses:
            return WeatherLoadResult(mode, "empty", period)
        daily_df = explode_daily_weather(parsed_df).drop("position")
        latest_df = drop_superseded_rows(
            daily_df.filter(period.contains()) if period else daily_df
        )
        batch_stats = Observation()
        metrics = (
            count("*").alias("n_rows"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
        batch_df = checkpointed(latest_df.observe(batch_stats, *metrics))
        n_rows, min_date, max_date = (
            batch_stats.get[name] for name in ("n_rows", "first", "last")
        )

        def upsert_batch(existing_df: DataFrame) -> DataFrame:
            if mode == HISTORICAL:
                return anti_join_null_safe(existing_df, batch_df, ["date"]).unionByName(
                    batch_df
                )
            return drop_superseded_rows(existing_df.unionByName(batch_df))

        # The first load creates the quarantine table even if it is empty, so that it can be queried.
        should_write_quarantine = n_valid < n_responses or not warehouse.has(
            REJECTED_RESPONSES
        )
        changes = (
            [
                warehouse.insert_new(
                    REJECTED_RESPONSES, get_rejected_responses(parsed_df)
                )
            ]
            if should_write_quarantine
            else []
        )
        if mode == FORECAST:
            changes.append(append(SEEN_FORECASTS, parsed_df))
        if n_rows:
            changes.append(
                warehouse.rewrite(WEATHER_WITH_LINEAGE, batch_df, upsert_batch)
            )
        row_counts = warehouse.publish(*changes)
    n_rejected = row_counts[0] if should_write_quarantine else 0
    n_applied = n_valid if mode == FORECAST else 0
    if not n_rows:
        return WeatherLoadResult(mode, "empty", period, 0, n_rejected, n_applied)
    return WeatherLoadResult(
        mode,
        "loaded",
        period or Period(min_date, max_date),
        n_rows,
        n_rejected,
        n_applied,
    )
