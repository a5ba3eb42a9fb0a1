"""Recommend the price that maximises expected revenue for each available night."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    regr_slope,
    transform,
    try_divide,
    when,
)

from roomnights.models.experiment import SEGMENT_KEY, estimate_price_sensitivities
from roomnights.models.occupancy import fit_occupancy
from roomnights.operators.keyed import join_dimension_null_safe
from roomnights.operators.logistic import logistic
from roomnights.operators.spans import unpack_spans
from roomnights.operators.spatial import POSITION_COLUMNS
from roomnights.plans.features import NightlyFeatures
from roomnights.plans.nights import NIGHT_KEY, pack_nights
from roomnights.plans.pricing_features import with_nearby_prices
from roomnights.plans.staging import MarketData
from roomnights.session import checkpointed, run_in_parallel

# Competitors are listings within this radius that match on these columns.
COMPETITOR_RADIUS_M = 250.0
COMPETITOR_MATCH_COLUMNS = ("room_type", "accommodates")

# Prior standard deviation of segment sensitivities around the market-wide value; noisier estimates are shrunk more.
_SEGMENT_PRIOR_STDDEV = 0.5

# Iterations needed for Newton's method to converge to double precision from the initial guess.
_NEWTON_STEPS = 5

# Maximum weight of competitor prices in the fair price, and the competitor count that gives half that weight.
_MARKET_WEIGHT = 0.5
_SHRINKAGE_COMPETITORS = 3

# Prices more than this factor above or below the reference price are outliers (blocked dates or typos).
_IMPLAUSIBLE_RATIO = 5.0


def recommend_prices(
    stored: MarketData,
    trials: DataFrame | None = None,
    min_sensitivity: float = 1.5,
    max_change: float | None = None,
) -> DataFrame:
    """Return one row per available calendar night, with its optimal price and expected revenue.

    The occupancy model gives the night's booking odds at its fair price, a blend of its own price and
    its competitors'. Charging a premium lowers the log-odds by the premium times ``price_sensitivity``.
    ``sensitivity_source`` records how that was obtained. Price ``trials`` measure it per segment, as the slope
    at the host's price. Without them it is estimated from observational data, which understates it because
    hosts raise prices where demand is high, so the estimate is floored at ``min_sensitivity``.
    """
    tasks = partial(_estimate_demand, stored), partial(
        _trial_estimates, trials, stored.listings
    )
    demand, estimates = run_in_parallel(stored.calendar.sparkSession, call, tasks)
    available_nights = demand.filter("available")
    if estimates:
        return optimise_prices(
            _with_measured_sensitivity(available_nights, *estimates), max_change
        )
    observed_sensitivity = estimate_observed_sensitivity(demand)
    sensitivity, source = max(
        (observed_sensitivity, "observed"), (min_sensitivity, "assumed")
    )
    fallback_cols = {
        "price_sensitivity": lit(sensitivity),
        "sensitivity_source": lit(source),
    }
    return optimise_prices(available_nights.withColumns(fallback_cols), max_change)


def estimate_observed_sensitivity(demand: DataFrame) -> float:
    """Estimate the drop in booking log-odds per unit of price premium over competitors, or 0 if undefined.

    The listing history effect is excluded from expected occupancy, since it already reflects the listing's price.
    """
    expected_prob = logistic(col("log_odds") - col("listing_history"))
    premium = try_divide("current_price", "nearby_price") - 1
    slope = regr_slope(col("is_occupied") - expected_prob, premium)
    comparable_nights = demand.filter(F.abs(premium) < 1)
    return (
        comparable_nights.agg(
            try_divide(-slope, avg(expected_prob * (1 - expected_prob)))
        ).first()[0]
        or 0.0
    )


def optimise_prices(demand: DataFrame, max_change: float | None = None) -> DataFrame:
    """Solve for the price that maximises each night's expected revenue (price times booking probability).

    A missing or implausible price falls back to the competitor price; if both are missing, the recommendation is null.
    ``max_change`` optionally clips the recommendation to within that fraction of the starting price, and ``is_capped``
    flags the nights whose optimal price lies outside that range.
    """
    current_price = col("current_price")
    nearby_price = col("nearby_price")
    start_price = when(
        current_price.isNull() | _is_implausible_ratio(current_price, nearby_price),
        nearby_price,
    ).otherwise(current_price)
    market_weight = (
        _MARKET_WEIGHT * col("n_nearby") / (col("n_nearby") + _SHRINKAGE_COMPETITORS)
    )
    fair_price = col("start") * coalesce(
        F.pow(try_divide(nearby_price, "start"), market_weight), lit(1.0)
    )
    sensitivity = col("price_sensitivity")

    def predict_probability(price: Column) -> Column:
        return logistic(
            col("log_odds") - sensitivity * (try_divide(price, "fair_price") - 1)
        )

    # Revenue peaks at (1 + w) / sensitivity times the fair price, where the odds w solve w + ln w = target.
    target = col("log_odds") + sensitivity - 1
    log_odds = col("best_log_odds")
    df = demand.withColumn("start", start_price).withColumn("fair_price", fair_price)
    df = df.withColumn("best_log_odds", when(target > 1, ln(target)).otherwise(target))
    for _ in range(_NEWTON_STEPS):
        residual = exp(log_odds) + log_odds - target
        df = df.withColumn("best_log_odds", log_odds - residual / (exp(log_odds) + 1))
    df = df.withColumn(
        "best", col("fair_price") * try_divide(1 + exp(log_odds), sensitivity)
    )

    recommended_price = col("best")
    if max_change is not None:
        recommended_price = least(
            greatest(recommended_price, col("start") * (1 - max_change)),
            col("start") * (1 + max_change),
        )
    return df.select(
        *NIGHT_KEY,
        "current_price",
        "nearby_price",
        "n_nearby",
        recommended_price.alias("recommended_price"),
        (~recommended_price.eqNullSafe(col("best"))).alias("is_capped"),
        predict_probability(recommended_price).alias("booking_probability"),
        (recommended_price * predict_probability(recommended_price)).alias(
            "expected_revenue"
        ),
        (current_price * predict_probability(current_price)).alias(
            "current_expected_revenue"
        ),
        "price_sensitivity",
        "sensitivity_source",
    )


def _estimate_demand(stored: MarketData) -> DataFrame:
    """Return each night with its booking log-odds and competitor prices, which are computed in parallel.

    Nights stay packed into spans through all shuffles and checkpoints.
    """
    spark = stored.calendar.sparkSession
    features = NightlyFeatures.build(stored, period=None)
    input_dfs = (
        _with_offered_prices(stored.calendar, features.listings),
        features.listings,
        features.days,
    )
    priced_spans, listings, days = run_in_parallel(spark, checkpointed, input_dfs)

    locations = listings.select(
        "listing_id",
        *POSITION_COLUMNS,
        *dict.fromkeys(COMPETITOR_MATCH_COLUMNS + SEGMENT_KEY),
    )
    tasks = (
        partial(
            fit_occupancy,
            NightlyFeatures(
                unpack_spans(priced_spans).select(*NIGHT_KEY, "is_occupied"),
                listings,
                days,
            ),
        ),
        partial(
            with_nearby_prices,
            priced_spans,
            locations,
            COMPETITOR_RADIUS_M,
            COMPETITOR_MATCH_COLUMNS,
        ),
    )
    model, enriched_spans = run_in_parallel(spark, call, tasks)
    return model.score(
        enriched_spans.drop(*POSITION_COLUMNS),
        lambda spans: unpack_spans(checkpointed(spans)),
    ).select(
        *NIGHT_KEY,
        *SEGMENT_KEY,
        "is_occupied",
        "available",
        "log_odds",
        "listing_history",
        "current_price",
        col("avg_price_nearby").alias("nearby_price"),
        col("count_nearby").alias("n_nearby"),
    )


def _trial_estimates(
    trials: DataFrame | None, listings: DataFrame
) -> tuple[DataFrame, float] | None:
    """Return per-segment and pooled market-wide sensitivities, or None without trials or a positive pooled estimate."""
    if trials is None:
        return None
    segment_estimates = checkpointed(
        estimate_price_sensitivities(trials, listings).dropna(subset="sensitivity")
    )
    precision = F.pow("std_error", -2)
    pooled_estimate = segment_estimates.agg(
        try_divide(F.sum(precision * col("sensitivity")), F.sum(precision))
    ).first()[0]
    return (
        (segment_estimates, pooled_estimate)
        if pooled_estimate and pooled_estimate > 0
        else None
    )


def _with_measured_sensitivity(
    available_nights: DataFrame, segment_estimates: DataFrame, pooled_estimate: float
) -> DataFrame:
    """Add segment sensitivities shrunk towards ``pooled_estimate``, which also replaces missing or non-positive ones."""
    segment_weight = _SEGMENT_PRIOR_STDDEV**2 / (
        _SEGMENT_PRIOR_STDDEV**2 + col("std_error") ** 2
    )
    shrunk_estimates = segment_estimates.select(
        *SEGMENT_KEY,
        (
            pooled_estimate + segment_weight * (col("sensitivity") - pooled_estimate)
        ).alias("price_sensitivity"),
    )
    joined_df = join_dimension_null_safe(
        available_nights,
        shrunk_estimates.filter(col("price_sensitivity") > 0),
        SEGMENT_KEY,
        "left",
    )
    return joined_df.fillna(pooled_estimate, ["price_sensitivity"]).withColumn(
        "sensitivity_source", lit("experiment")
    )


def _with_offered_prices(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Return packed nights with implausible ``price`` values nulled; ``current_price`` falls back to the listing price."""
    listing_price = when(col("listing_price") > 0, col("listing_price"))
    valid_prices = transform(
        "price_by_day",
        lambda price: when(
            (price > 0) & ~_is_implausible_ratio(price, listing_price), price
        ),
    )
    return (
        pack_nights(calendar)
        .join(listings.select("listing_id", "listing_price"), "listing_id", "left")
        .withColumn("price_by_day", valid_prices)
        .withColumn(
            "current_price_by_day",
            transform("price_by_day", lambda price: coalesce(price, listing_price)),
        )
        .drop("listing_price")
    )


def _is_implausible_ratio(price: Column, reference_price: Column) -> Column:
    """Return whether both prices are non-null and differ by more than a factor of ``_IMPLAUSIBLE_RATIO``."""
    return (
        try_divide(price, reference_price)
        .between(1 / _IMPLAUSIBLE_RATIO, _IMPLAUSIBLE_RATIO)
        .eqNullSafe(False)
    )
