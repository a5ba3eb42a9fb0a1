"""Profile any DataFrame: null counts, key uniqueness, sample rows and feature-label correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from roomnights.sources.literals import create_literal_df

_ISO_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def null_profile(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return one row per column with its data type, row count and null count, computed in a single pass.

    If ``df`` is pre-aggregated, ``weight_col`` holds the number of source rows that each row represents.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            _sum_or_zero(row_weight).alias("n_rows"),
            _sum_or_zero(when(col(name).isNull(), row_weight)).alias("n_null"),
        )
        for name, dtype in df.dtypes
        if name != weight_col
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def key_audit(
    df: DataFrame, key: Sequence[str], ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row summary counting distinct keys, duplicate keys and keys with conflicting values.

    A column conflicts if its min and max differ or it is null in only some of the key's rows. This takes one
    shuffle, whereas counting distinct rows would take two. ``ignore_cols`` are not checked for conflicts.
    """
    conflict_checks = [
        (F.min(name) < F.max(name)) | count(name).between(1, count("*") - 1)
        for name in df.columns
        if name not in (*key, *ignore_cols)
    ]
    key_stats = df.groupBy(*key).agg(
        count("*").alias("size"),
        array_contains(array(lit(False), *conflict_checks), True).alias("conflicts"),
    )
    return key_stats.agg(
        _sum_or_zero(col("size")).alias("n_rows"),
        count("*").alias("n_keys"),
        count_if(col("size") > 1).alias("repeated_keys"),
        count_if("conflicts").alias("conflicting_keys"),
        coalesce(F.max("size"), lit(0)).alias("max_rows_per_key"),
    )


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows as numbered JSON objects.

    ``take`` opens only as many files as it needs, whereas a limit inside a query plan starts a task per file.
    """
    sample = df.select(to_json(struct("*"), _ISO_TIMESTAMPS)).take(n_rows)
    numbered_rows = [
        (position, row_json) for position, (row_json,) in enumerate(sample, 1)
    ]
    return create_literal_df(
        df.sparkSession, {"position": "int", "row_json": "string"}, numbered_rows
    )


def label_correlations(frequencies: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation and Pearson correlation with a 0/1 label.

    Each input row gives the frequency ``n_rows`` of a ``feature`` and ``value`` pair, of which ``n_positive`` are
    labelled 1. Deviations from the mean are computed in a second pass to avoid losing precision on large values.
    """
    value_counts = (
        frequencies.filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.sum("n_rows").alias("n"), F.sum("n_positive").alias("k"))
    )
    means = value_counts.groupBy("feature").agg(
        (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean"),
        (F.sum("k") / F.sum("n")).alias("rate"),
    )
    deviation = col("value") - col("mean")
    n_rows = F.sum("n")
    value_sum_squares = when(
        count("*") > 1, F.sum(deviation * deviation * col("n"))
    ).otherwise(0.0)
    label_sum_squares = n_rows * col("rate") * (1 - col("rate"))
    sum_products = F.sum(deviation * (col("k") - col("n") * col("rate")))
    return (
        value_counts.join(broadcast(means), "feature")
        .groupBy("feature", "mean", "rate")
        .agg(
            n_rows.alias("n_rows"),
            sqrt(try_divide(value_sum_squares, n_rows - 1)).alias("std_dev"),
            try_divide(sum_products, sqrt(value_sum_squares * label_sum_squares)).alias(
                "correlation"
            ),
        )
        .select("feature", "n_rows", "mean", "std_dev", "correlation")
    )


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))
