"""Build small DataFrames from literal values such as job parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals without starting Python workers."""
    row_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    row_structs = [
        struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    ]
    seed_df = spark.range(1, numPartitions=1).filter(lit(bool(row_structs)))
    return seed_df.select(inline(array(*row_structs).cast(f"array<struct<{row_ddl}>>")))
