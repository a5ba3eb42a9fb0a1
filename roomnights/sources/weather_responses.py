"""Parse weather API responses, which contain one JSON array per measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    col,
    exists,
    get,
    posexplode,
    when,
)

from roomnights.functions.cells import iso_date
from roomnights.schemas import FORECAST, HISTORICAL, WEATHER_MEASURES, Table
from roomnights.sources.json_bodies import parse_json

# Maps each measure column to its API field name.
SERVICE_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_mean": "temperature_2m_mean",
    "precipitation_mm": "precipitation_sum",
    "rain_mm": "rain_sum",
    "wind_max_kmh": "windspeed_10m_max",
    "weather_code": "weathercode",
}

_DAILY_ARRAY_FIELDS_DDL = ", ".join(
    f"{field} array<{WEATHER_MEASURES[measure]}>"
    for measure, field in SERVICE_FIELDS.items()
)
BODY_SCHEMA = f"struct<daily struct<time array<string>, {_DAILY_ARRAY_FIELDS_DDL}>>"

REJECTED_RESPONSES = Table(
    "rejected_weather_responses",
    {
        "response_id": "bigint",
        "source": "string",
        "ingested_at": "timestamp",
        "reason": "string",
    },
    key=("response_id",),
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, with its ``daily`` arrays and a rejection ``reason`` (null if valid)."""
    daily = col("body.daily")
    lengths = array(
        *(array_size(daily[field]) for field in ("time", *SERVICE_FIELDS.values()))
    )
    rejection_reason = (
        when(col("body").isNull(), "invalid_json")
        .when(daily["time"].isNull(), "no_days")
        .when(exists(daily["time"], lambda day: iso_date(day).isNull()), "bad_date")
        .when(array_min(lengths) != array_max(lengths), "unequal_arrays")
    )
    return parse_json(responses, "body", BODY_SCHEMA).select(
        "response_id",
        when(col("mode") == HISTORICAL, HISTORICAL).otherwise(FORECAST).alias("source"),
        col("fetched_at").alias("ingested_at"),
        daily.alias("daily"),
        rejection_reason.alias("reason"),
    )


def explode_daily_weather(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid response into one weather row per array position."""
    exploded_df = parsed_df.filter(col("reason").isNull()).select(
        "*", posexplode("daily.time").alias("position", "day")
    )
    return exploded_df.select(
        "response_id",
        "position",
        col("day").try_cast("date").alias("date"),
        *(
            get(f"daily.{field}", "position").alias(measure)
            for measure, field in SERVICE_FIELDS.items()
        ),
        "source",
        "ingested_at",
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid responses, which are skipped entirely, with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        *REJECTED_RESPONSES.columns
    )
