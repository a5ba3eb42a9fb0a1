"""Pack a listing's nightly rows into one row per span of days to reduce join and shuffle volume.

A packed row has ``listing_id``, ``span`` and ``listed``, a bitmask of the days present in the input. Every
other value column becomes an array ``<column>_by_day`` with one slot per day of the span.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    explode,
    floor,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

SPAN_KEY = ["listing_id", "span"]

# At this span length, two aggregates per day still fit within Spark's code generation limits.
SPAN_DAYS = 32

# Target values per write task for spans of SPAN_DAYS, about 400 MB. Each task sorts the rows it writes.
VALUES_PER_TASK = 36_000_000

_BY_DAY_SUFFIX = "_by_day"


def span_of_date(days: int = SPAN_DAYS) -> Column:
    """Return the index of the span containing a row's ``date``."""
    return floor(unix_date("date") / days)


def slot_of_date(days: int = SPAN_DAYS) -> Column:
    """Return the zero-based offset of a row's ``date`` within its span."""
    return pmod(unix_date("date"), lit(days))


def slot_bitmask(slot: Column) -> Column:
    """Return a bitmask with only the bit for ``slot`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), slot)


def holds(bitmask_col: str, slot: Column | int) -> Column:
    """Check whether the bit for ``slot`` is set in a bitmask column such as ``listed``."""
    return getbit(bitmask_col, lit(slot)) == 1


def pack_spans(
    df: DataFrame, agg_func: Callable[[Column], Column] = F.max, days: int = SPAN_DAYS
) -> DataFrame:
    """Pack rows into spans, using ``agg_func`` to combine values with the same ``listing_id`` and ``date``.

    Rows are partially aggregated before the shuffle, so listings with many rows do not cause skew.
    """
    slot = col("_slot")
    daily_arrays = (
        array(*(agg_func(when(slot == day, col(name))) for day in range(days))).alias(
            name + _BY_DAY_SUFFIX
        )
        for name in df.drop("listing_id", "date").columns
    )
    indexed_df = df.withColumns(
        {"span": span_of_date(days), "_slot": slot_of_date(days)}
    )
    return indexed_df.groupBy(*SPAN_KEY).agg(
        bit_or(slot_bitmask(slot)).alias("listed"), *daily_arrays
    )


def unpack_spans(spans: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """Explode spans into one row per listed night, with its ``date``, daily values and span-level columns."""
    slot = col("_slot")
    columns = (
        (
            get(name, slot).alias(name.removesuffix(_BY_DAY_SUFFIX))
            if name.endswith(_BY_DAY_SUFFIX)
            else name
        )
        for name in spans.drop("span", "listed").columns
    )
    date = date_from_unix_date((col("span") * days + slot).cast("int"))
    listed_slots = F.filter(
        sequence(lit(0), lit(days - 1)), lambda day: holds("listed", day)
    )
    return spans.withColumn("_slot", explode(listed_slots)).select(
        date.alias("date"), *columns
    )


def repartition_by_date(
    spans: DataFrame, n_values: int, *sort_cols: str, days: int = SPAN_DAYS
) -> DataFrame:
    """Range-partition packed rows for a date-partitioned write of about ``n_values`` (rows times columns).

    Each task gets a few spans and just enough data to fill one file per day, so shorter spans mean less to
    sort in memory. Pre-sorting by ``sort_cols`` while the rows are still packed makes the write-time sort cheap.
    """
    values_per_task = VALUES_PER_TASK * days / SPAN_DAYS
    n_partitions = max(
        spans.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_values / values_per_task),
    )
    return spans.repartitionByRange(
        n_partitions, "span", *sort_cols
    ).sortWithinPartitions("span", *sort_cols)
