"""Analyse the price experiment, in which guests saw the host's price multiplied by a random factor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, ln

from roomnights.operators.keyed import join_dimension_by_size, join_dimension_null_safe
from roomnights.operators.logistic import fit_logistic
from roomnights.plans.staging import current_listings
from roomnights.session import checkpointed

SEGMENT_KEY = ("neighbourhood_cleansed", "room_type")


def estimate_price_sensitivities(trials: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate the drop in booking log-odds per unit of log price ratio, by neighbourhood and room type.

    Only trials with an outcome and two positive prices are used; unmatched listings form a segment with null keys.
    ``intercept``, ``sensitivity`` and its ``std_error`` are null where the ratio separates booked from
    unbooked trials, because no finite estimate exists under separation.
    """
    valid_trials = trials.filter(
        col("booked").isNotNull() & (col("host_price") > 0) & (col("offered_price") > 0)
    )
    outcome_counts = checkpointed(
        join_dimension_by_size(
            valid_trials, current_listings(listings, *SEGMENT_KEY), "listing_id"
        )
        .groupBy(*SEGMENT_KEY, ln(col("offered_price") / col("host_price")).alias("x"))
        .agg(
            count_if("booked").alias("successes"),
            count_if(~col("booked")).alias("failures"),
        )
    )
    segment_counts = outcome_counts.groupBy(*SEGMENT_KEY).agg(
        F.sum(col("successes") + col("failures")).alias("n_trials"),
        F.sum("successes").alias("n_booked"),
    )
    # Exclude ratios outside the range of a double, which have no finite logarithm to regress on.
    coefficients = fit_logistic(
        outcome_counts.filter(F.abs("x") < float("inf")), SEGMENT_KEY
    )
    return join_dimension_null_safe(
        segment_counts, coefficients, SEGMENT_KEY, "left"
    ).select(
        *SEGMENT_KEY,
        "n_trials",
        "n_booked",
        "intercept",
        (-col("slope")).alias("sensitivity"),
        "std_error",
    )
