"""Running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from roomnights.operators.keyed import join_dimension_null_safe

ROWS_PER_RANGE = 1 << 18
MIN_RANGE_BITS = 8


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the preceding rows of each group, ordered by ``order_cols``.

    The first of ``order_cols`` must be a 64-bit hash. Its leading bits split each group into ranges that stay
    small even if one group has all ``n_rows``. One window runs within each range, another over the range totals.
    """
    range_bits = max(MIN_RANGE_BITS, (n_rows // ROWS_PER_RANGE).bit_length())
    range_keys = [*group_cols, "_range"]
    ranged_df = df.withColumns(
        {"_range": shiftright(order_cols[0], 64 - range_bits), "_amount": amount}
    )

    def exclusive_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_amount").over(window) - col("_amount")

    totals = ranged_df.groupBy(*range_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        *range_keys, exclusive_sum(group_cols, ["_range"]).alias("_offset")
    )
    joined_df = join_dimension_null_safe(
        ranged_df.withColumn("_within", exclusive_sum(range_keys, order_cols)),
        offsets,
        range_keys,
    )
    return joined_df.select(
        *df.columns, (col("_offset") + col("_within")).alias(output_col)
    )
