"""Parse holiday API responses, each a JSON array of one year's holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    forall,
    inline,
    lit,
    size,
    when,
)

from roomnights.functions.cells import iso_date
from roomnights.market import COUNTRY_CODE, REGION_CODE
from roomnights.sources.json_bodies import parse_json

BODY_SCHEMA = """array<struct<
    date string, localName string, name string, countryCode string,
    fixed boolean, counties array<string>, types array<string>
>>"""


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, keeping only well-formed arrays in which every holiday has a valid date."""
    parsed_df = parse_json(responses, "body", BODY_SCHEMA)
    return parsed_df.filter(
        forall("body", lambda holiday: iso_date(holiday["date"]).isNotNull())
    ).select(
        col("request_year").alias("year"), "fetched_at", col("body").alias("holidays")
    )


def extract_holidays(
    parsed_responses: DataFrame, region: str = REGION_CODE, country: str = COUNTRY_CODE
) -> DataFrame:
    """Flatten responses into one row per holiday, including the requested ``year``.

    A holiday with null ``counties`` is national and therefore also applies to ``region``.
    """
    is_national = col("counties").isNull()
    return parsed_responses.select("year", "fetched_at", inline("holidays")).select(
        "year",
        iso_date(col("date")).alias("date"),
        col("localName").alias("local_name"),
        "name",
        coalesce("countryCode", lit(country)).alias("country_code"),
        is_national.alias("is_national"),
        (is_national | array_contains("counties", region).eqNullSafe(True)).alias(
            "applies_to_region"
        ),
        when(size("counties") > 0, array_join("counties", ", ")).alias("counties"),
        concat_ws(", ", "types").alias("holiday_type"),
        coalesce("fixed", lit(False)).alias("fixed"),
        col("fetched_at").alias("ingested_at"),
    )
