"""Default market configuration for jobs: location, holidays and date ranges."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date

    def contains(self, column: str = "date") -> Column:
        """Return a range predicate that Spark can push down to prune partitions and row groups."""
        return col(column).between(self.start, self.end)

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day in the range, in a column named ``date``."""
        offsets = spark.range(max((self.end - self.start).days + 1, 0), numPartitions=1)
        return offsets.select(
            date_add(lit(self.start), col("id").cast("int")).alias("date")
        )


# City centre (latitude, longitude), and the country and region codes used to look up public holidays.
CITY_CENTRE = (41.3874, 2.1686)
COUNTRY_CODE = "ES"
REGION_CODE = "ES-CT"

# Filters for events that drive demand: categories and maximum distance from the city centre.
EVENT_CATEGORIES = (
    "concerts",
    "sports",
    "festivals",
    "conferences",
    "expos",
    "performing-arts",
    "community",
)
EVENT_RADIUS_KM = 25.0

# Lookahead window for fetching upcoming events, and start date for historical backfills.
EVENT_LOOKAHEAD_DAYS = 30
EVENT_HISTORY_START = date(2025, 6, 1)

# Dates of the listing snapshots that are loaded together.
SNAPSHOTS = (date(2025, 9, 14), date(2025, 12, 14), date(2026, 3, 15))

# Date ranges covered by the feature table and the exploratory analysis dataset.
FEATURE_PERIOD = Period(date(2025, 6, 12), date(2026, 4, 30))
EXPLORATION_PERIOD = Period(date(2025, 6, 23), date(2026, 4, 30))
