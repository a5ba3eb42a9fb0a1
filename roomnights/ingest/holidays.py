"""Load public holidays by year."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, size, when

from roomnights.market import COUNTRY_CODE, REGION_CODE
from roomnights.schemas import HOLIDAYS
from roomnights.session import checkpointed
from roomnights.sources.holiday_answers import extract_holidays, parse_valid_responses
from roomnights.sources.literals import create_literal_df
from roomnights.sources.warehouse import Warehouse, append

logger = logging.getLogger(__name__)


def parse_years(text: str) -> list[int]:
    """Parse a comma-separated list of years, such as ``'2026, 2027'``."""
    return [int(year) for year in text.split(",")]


def ingest_holidays(
    warehouse: Warehouse,
    responses: DataFrame,
    years: Sequence[int] | None = None,
    force: bool = False,
    run_date: date | None = None,
    region: str = REGION_CODE,
    country: str = COUNTRY_CODE,
) -> DataFrame:
    """Append the holidays for ``years``, defaulting to the year after ``run_date`` (today if omitted).

    Years already in the table are skipped unless ``force`` is set, which appends them again. A year with a
    missing or invalid response adds no rows and does not affect other years. Returns one row per year with
    its status (loaded, skipped, empty or error), the number of holidays loaded and the stored row count.
    """
    if years is None:
        years = [(run_date or date.today()).year + 1]
    requested = create_literal_df(
        warehouse.spark, {"year": "int"}, [(year,) for year in sorted(set(years))]
    )
    status = (
        when(col("rows_stored").isNotNull() & (not force), "skipped")
        .when(col("holidays").isNull(), "error")
        .when(size("holidays") == 0, "empty")
        .otherwise("loaded")
    )
    year_statuses = checkpointed(
        requested.join(
            parse_valid_responses(
                responses.filter(col("request_year").isin(list(years)))
            ),
            "year",
            "left",
        )
        .join(_rows_per_year(warehouse), "year", "left")
        .select("year", "fetched_at", "holidays", status.alias("status"))
    )
    holidays = extract_holidays(
        year_statuses.filter(col("status") == "loaded"), region, country
    )
    (n_rows,) = warehouse.publish(append(HOLIDAYS, holidays))
    logger.info("Holidays of %s: %d rows loaded", list(years), n_rows)

    loaded_counts = holidays.groupBy("year").agg(
        count("*").alias("holidays_loaded"),
        count_if("applies_to_region").alias("regional_loaded"),
    )
    report = year_statuses.select("year", "status").join(
        broadcast(loaded_counts), "year", "left"
    )
    return report.join(_rows_per_year(warehouse), "year", "left").fillna(0)


def _rows_per_year(warehouse: Warehouse) -> DataFrame:
    per_year = warehouse.read(HOLIDAYS).groupBy(F.year("date").alias("year"))
    return broadcast(per_year.agg(count("*").alias("rows_stored")))
