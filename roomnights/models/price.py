"""Predict a listing's nightly price from its attributes and the date, without using any of its own prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, ln, log1p

from roomnights.functions.dates import is_weekend_night, encode_day_of_year
from roomnights.models.linear import fit_linear, with_group_effect
from roomnights.plans.nights import NIGHT_KEY, nights
from roomnights.plans.staging import current_listings
from roomnights.session import cached, checkpointed

_LISTING_ATTRIBUTES = (
    "neighbourhood_cleansed",
    "room_type",
    "accommodates",
    "bedrooms",
    "beds",
    "review_scores_rating",
)

# Nights further than this from their listing's mean log price are outliers (typos or blocked dates).
_MAX_LOG_PRICE_DEVIATION = 1.0
# Number of nights at which a listing's mean price gets half weight.
_SHRINKAGE_NIGHTS = 7


def predict_prices(
    calendar: DataFrame, listings: DataFrame, held_out: Column
) -> DataFrame:
    """Predict a price for each priced night of the ``held_out`` listings, training on the other listings.

    The log price is a base level, regressed on attributes with one row per listing, plus a daily deviation
    from that level, regressed on the weekday and season with one row per date.
    """
    # Drop the price first so that it cannot leak, even through tie-breaking when listings are deduplicated.
    attributes = current_listings(listings.drop("price"), *_LISTING_ATTRIBUTES)
    priced_nights = (
        nights(calendar).filter(col("price") > 0).select(*NIGHT_KEY, "price")
    )

    with cached(
        priced_nights.filter(~held_out).select(
            *NIGHT_KEY, ln("price").alias("log_price")
        )
    ) as train_df:
        price_levels = train_df.groupBy("listing_id").agg(
            avg("log_price").alias("label"),
            (count("*") / (count("*") + _SHRINKAGE_NIGHTS)).alias("weight"),
        )
        listing_features = checkpointed(
            attributes.join(price_levels, "listing_id", "left")
        )
        deviation = col("log_price") - col("label")
        daily_deviations = (
            train_df.join(listing_features, "listing_id")
            .filter(F.abs(deviation) <= _MAX_LOG_PRICE_DEVIATION)
            .groupBy("date")
            .agg(avg(deviation).alias("label"), count("*").alias("weight"))
        )
        day_fit = fit_linear(
            daily_deviations,
            {"weekend_night": is_weekend_night("date"), **encode_day_of_year("date")},
        )

    listing_features = checkpointed(
        reduce(
            with_group_effect, ("room_type", "neighbourhood_cleansed"), listing_features
        )
    )
    level_fit = fit_linear(
        listing_features,
        {
            "room_type": col("room_type_effect"),
            "neighbourhood": col("neighbourhood_cleansed_effect"),
            "guests": ln("accommodates"),
            "bedrooms": log1p("bedrooms"),
            "beds": log1p("beds"),
            "rating": col("review_scores_rating"),
        },
    )
    predicted_levels = listing_features.select(
        "listing_id", (level_fit.mean + level_fit.effect()).alias("level")
    )
    predicted_price = exp(col("level") + day_fit.mean + day_fit.effect()).alias(
        "predicted_price"
    )
    return (
        priced_nights.filter(held_out)
        .join(predicted_levels, "listing_id")
        .select(*NIGHT_KEY, "price", predicted_price)
    )
