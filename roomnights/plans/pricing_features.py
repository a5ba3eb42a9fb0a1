"""The pricing feature table: recent review counts and nearby prices per listing and night."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    dayofweek,
    explode,
    get,
    lead,
    least,
    lit,
    log2,
    month,
    sequence,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from roomnights.operators.spans import (
    SPAN_KEY,
    SPAN_DAYS,
    repartition_by_date,
    pack_spans,
    unpack_spans,
)
from roomnights.operators.spatial import POSITION_COLUMNS, aggregate_within
from roomnights.plans.nights import NIGHT_KEY, pack_nights
from roomnights.plans.staging import current_listings
from roomnights.schemas import CALENDAR, LISTINGS, Table
from roomnights.session import checkpointed
from roomnights.sources.warehouse import Warehouse, overwrite

NEARBY_RADIUS_M = 100.0
REVIEW_LOOKBACK_DAYS = 30

_LISTING_ATTRIBUTES = LISTINGS.pick(
    "neighbourhood_cleansed",
    "room_type",
    "accommodates",
    "bedrooms",
    "review_scores_rating",
)

PRICING_FEATURES = Table(
    "daily_listing_features",
    {
        "listing_id": "bigint",
        **_LISTING_ATTRIBUTES,
        **CALENDAR.pick("date", "available", "price"),
        "day_of_week": "bigint",
        "month": "bigint",
        "reviews_last_30d": "bigint",
        "avg_price_nearby": "double",
        "count_nearby": "bigint",
    },
    required=tuple(NIGHT_KEY),
    key=tuple(NIGHT_KEY),
    partition_by="date",
    cluster_by=("neighbourhood_cleansed", "room_type"),
)


def build_pricing_features(
    warehouse: Warehouse, reviews: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> int:
    """Write the pricing feature table from the stored tables and typed ``reviews``; return the row count."""
    listings = current_listings(
        warehouse.read(LISTINGS), *_LISTING_ATTRIBUTES, *POSITION_COLUMNS
    )
    calendar = warehouse.read(CALENDAR)
    with_review_counts = (
        pack_nights(calendar)
        .drop("is_occupied_by_day")
        .join(recent_review_counts(reviews), SPAN_KEY, "left")
    )
    spans = with_nearby_prices(with_review_counts, listings, radius_m)
    n_values = calendar.count() * len(PRICING_FEATURES.columns)
    features = (
        unpack_spans(
            repartition_by_date(
                spans, n_values, *PRICING_FEATURES.cluster_by, "listing_id"
            )
        )
        .fillna(0, ["reviews_last_30d"])
        .withColumns({"day_of_week": dayofweek("date"), "month": month("date")})
    )
    (n_rows,) = warehouse.publish(overwrite(PRICING_FEATURES, features, gathered=True))
    return n_rows


def recent_review_counts(reviews: DataFrame) -> DataFrame:
    """Count distinct reviews dated 1 to 30 days earlier per listing and date, packed into spans (null if none).

    A review's date can differ between snapshots, so each date's interval is capped at the review's next date
    to avoid double counting. Identical intervals are aggregated before being exploded into days.
    """
    next_date = lead("date").over(
        Window.partitionBy("listing_id", "id").orderBy("date")
    )
    intervals = (
        reviews.select("listing_id", "id", "date")
        .distinct()
        .withColumn(
            "last_day", least(date_add("date", REVIEW_LOOKBACK_DAYS), next_date)
        )
        .groupBy("listing_id", date_add("date", 1).alias("first_day"), "last_day")
        .count()
    )
    daily_counts = intervals.withColumn(
        "date", explode(sequence("first_day", "last_day"))
    )
    return pack_spans(
        daily_counts.select(*NIGHT_KEY, col("count").alias("reviews_last_30d")), F.sum
    ).drop("listed")


def with_nearby_prices(
    night_rows: DataFrame,
    listings: DataFrame,
    radius_m: float,
    kind: Sequence[str] = (),
) -> DataFrame:
    """Add the listing columns, neighbour count and mean neighbour price to each night.

    Neighbours are other listings within ``radius_m`` that match on the ``kind`` columns and have a price for
    the date. The spatial search and both joins run on packed spans, roughly one row per listing and month.
    If the input is already packed, the output is packed too.
    """
    if "span" not in night_rows.columns:
        return unpack_spans(
            with_nearby_prices(pack_spans(night_rows), listings, radius_m, kind)
        )
    spans = checkpointed(night_rows.join(listings, "listing_id", "left"))

    # A listing's own price is subtracted from the nearby total. Sum each magnitude bucket separately so that an
    # extreme outlier cannot cause catastrophic cancellation; realistic prices all fall in one bucket.
    buckets = (
        spans.select(explode("price_by_day").alias("price"))
        .select(_magnitude_bucket(col("price")))
        .distinct()
    )
    buckets = sorted(bucket for (bucket,) in buckets.collect()) or [0]
    prices = [get("price_by_day", slot) for slot in range(SPAN_DAYS)]
    sums = {
        f"sum_{bucket}_{slot}": (
            price
            if len(buckets) == 1
            else when(_magnitude_bucket(price) == bucket, price)
        )
        for bucket in buckets
        for slot, price in enumerate(prices)
    }
    counts = {
        f"count_{slot}": price.isNotNull().cast("int")
        for slot, price in enumerate(prices)
    }
    points = spans.withColumns(sums | counts)
    match_keys = [*kind, "span"]
    nearby_totals = aggregate_within(
        spans, points, radius_m, dict.fromkeys(sums | counts, F.sum), kind=match_keys
    )
    nearby_totals = nearby_totals.select(
        *POSITION_COLUMNS,
        *match_keys,
        array(*sums).alias("sums"),
        array(*counts).alias("counts"),
    )

    def count_neighbours(own_price: Column, total_count: Column) -> Column:
        return zeroifnull(total_count - own_price.isNotNull().cast("bigint"))

    def average_neighbour_prices(own_price: Column, slot: Column) -> Column:
        neighbour_sum = sum(
            zeroifnull(get("sums", slot + index * SPAN_DAYS))
            - zeroifnull(when(_magnitude_bucket(own_price) == bucket, own_price))
            for index, bucket in enumerate(buckets)
        )
        n_neighbours = count_neighbours(own_price, get("counts", slot))
        return when(n_neighbours > 0, neighbour_sum / n_neighbours)

    return (
        spans.join(nearby_totals, [*POSITION_COLUMNS, *match_keys], "left")
        .withColumn(
            "count_nearby_by_day",
            zip_with("price_by_day", coalesce("counts", array()), count_neighbours),
        )
        .withColumn(
            "avg_price_nearby_by_day",
            transform("price_by_day", average_neighbour_prices),
        )
        .drop("sums", "counts")
    )


def _magnitude_bucket(price: Column) -> Column:
    """Bucket a price by magnitude in factors of 2 ** 20; finite doubles span at most 52 buckets."""
    return when(
        F.abs(price) >= 2**20, least(log2(F.abs(price)) / 20, lit(52)).cast("int")
    ).otherwise(0)
