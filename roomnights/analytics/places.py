"""Spatial reports on listings: nearest competitors, density clusters and nearby events.

Each report is computed once per distinct location and then joined back to all listings at that location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    when,
)

from roomnights.operators.components import connected_components
from roomnights.operators.keyed import join_dimension, top_n_per_group
from roomnights.operators.spans import holds, pack_spans, slot_of_date, span_of_date
from roomnights.operators.spatial import (
    POSITION_COLUMNS,
    aggregate_within,
    matches_within,
    find_nearest,
)
from roomnights.plans.nights import NIGHT_KEY
from roomnights.plans.staging import get_latest_events, current_listings
from roomnights.session import checkpointed

# Events can only be pre-aggregated within the same date, so skew handling needs more rows to pay off.
_EVENT_SKEW_THRESHOLD = 8192


def nearest_comparables(
    listings: DataFrame, radius_m: float = 250.0, k: int = 5
) -> DataFrame:
    """Find each listing's ``k`` nearest priced competitors of the same room type, breaking ties by lowest id."""
    join_keys = [*POSITION_COLUMNS, "room_type"]
    points = checkpointed(current_listings(listings, *join_keys, "price"))
    candidates = points.dropna().withColumnsRenamed(
        {"listing_id": "other_id", "price": "other_price"}
    )
    # Fetch one extra neighbour, since a listing may match itself.
    neighbours = find_nearest(
        points, candidates, radius_m, k + 1, tie_break="other_id", kind=["room_type"]
    )
    pairs = join_dimension(points, neighbours, join_keys, "inner").filter(
        col("listing_id") != col("other_id")
    )
    ranked = top_n_per_group(pairs, ["listing_id"], ["distance_m", "other_id"], k)
    return ranked.select(
        "listing_id", "position", "other_id", "distance_m", "other_price"
    )


def find_hotspots(
    listings: DataFrame, radius_m: float = 20.0, min_neighbours: int = 5
) -> DataFrame:
    """Cluster listings by density (DBSCAN), labelling each as 'core', 'border' or 'noise'.

    Core listings have at least ``min_neighbours`` within ``radius_m``. Connected core listings form a hotspot
    identified by their lowest listing id. A border listing is assigned to the adjacent hotspot with the lowest id.
    """
    points = checkpointed(current_listings(listings, *POSITION_COLUMNS).dropna())
    sites = points.groupBy(*POSITION_COLUMNS).agg(F.min("listing_id").alias("site"))
    counts_in_radius = aggregate_within(
        points, points.withColumn("n", lit(1)), radius_m, {"n": F.sum}
    )
    sites = checkpointed(
        sites.join(counts_in_radius, POSITION_COLUMNS).withColumn(
            "n_neighbours", col("n") - 1
        )
    )
    is_core = col("n_neighbours") >= min_neighbours

    # Core points matched as a group are mutual neighbours, so the lowest id can represent the group.
    cores = sites.filter(is_core).withColumnRenamed("site", "core")
    edges = checkpointed(
        matches_within(sites, cores, radius_m, {"core": F.min}).join(
            sites, POSITION_COLUMNS
        )
    )
    components = connected_components(
        edges.filter(is_core).select("site", "core")
    ).toDF("core", "component")
    labels = (
        join_dimension(edges, components, "core")
        .groupBy("site")
        .agg(F.min(coalesce("component", "core")).alias("hotspot_id"))
    )

    role = (
        when(is_core, "core")
        .when(col("hotspot_id").isNotNull(), "border")
        .otherwise("noise")
    )
    labelled = join_dimension(
        points, sites.join(labels, "site", "left"), POSITION_COLUMNS, "inner"
    )
    return labelled.select(
        "listing_id", "n_neighbours", role.alias("role"), "hotspot_id"
    )


def event_exposure(
    calendar: DataFrame, listings: DataFrame, events: DataFrame, radius_m: float = 250.0
) -> DataFrame:
    """Summarise events starting within ``radius_m`` per listing and night: count, total attendance and top event."""
    points = checkpointed(current_listings(listings, *POSITION_COLUMNS))
    # Assigning increasing ids to the sorted events turns the highest-attendance lookup into an integer min,
    # which Spark can hash-aggregate. The checkpoint keeps the ids consistent across both uses.
    ranked_events = checkpointed(
        get_latest_events(events, "start_date", *POSITION_COLUMNS, "phq_attendance")
        .orderBy(desc_nulls_last("phq_attendance"), "event_id")
        .select(
            *POSITION_COLUMNS,
            col("start_date").alias("date"),
            lit(1).alias("n_events"),
            coalesce("phq_attendance", lit(0)).alias("total_attendance"),
            monotonically_increasing_id().alias("standing"),
            col("event_id").alias("top_event_id"),
        )
    )
    aggs = {"n_events": F.sum, "total_attendance": F.sum, "standing": F.min}
    event_totals = aggregate_within(
        points, ranked_events, radius_m, aggs, by=["date"], crowd=_EVENT_SKEW_THRESHOLD
    )
    listing_spans = pack_spans(calendar.select(*NIGHT_KEY)).join(
        points.dropna(subset=POSITION_COLUMNS), "listing_id"
    )
    # event_totals has a row for most locations and dates. Shuffle hash joins on the two smaller sides avoid sorting it.
    return (
        event_totals.withColumn("span", span_of_date())
        .join(listing_spans.hint("shuffle_hash"), [*POSITION_COLUMNS, "span"])
        .filter(holds("listed", slot_of_date()))
        .join(
            ranked_events.select("standing", "top_event_id").hint("shuffle_hash"),
            "standing",
        )
        .select(*NIGHT_KEY, "n_events", "total_attendance", "top_event_id")
    )
