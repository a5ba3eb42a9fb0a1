"""Tests that compare the generic operators with brute-force reference results."""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter
from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roomnights.functions.geo import EARTH_RADIUS_M
from roomnights.operators import keyed, profiling, spatial
from roomnights.operators.components import connected_components
from roomnights.operators.timeline import with_days_until
from tests.support import to_row_multiset, get_executed_plan, make_dataframe, settings

SITE_COLUMNS = {"site": "bigint", "latitude": "double", "longitude": "double"}
EDGE_COLUMNS = {"one": "bigint", "other": "bigint"}


def haversine_distance_m(site_a: tuple, site_b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*site_a[1:], *site_b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def scattered_sites() -> list[tuple]:
    """Generate a cluster with a dense core, clusters at the antimeridian and North Pole, and one isolated point."""
    rng = Random(1)
    coordinates = [
        (41.4 + rng.gauss(0, sigma), 2.2 + rng.gauss(0, sigma))
        for sigma in (1e-3, 2e-6)
        for _ in range(120)
    ]
    coordinates += [
        (rng.gauss(0, 3e-4), (rng.gauss(0, 3e-4) % 360) - 180) for _ in range(20)
    ]
    coordinates += [
        (90 - rng.uniform(0, 8e-4), rng.uniform(-180, 180)) for _ in range(20)
    ]
    return [
        (site_id, *position)
        for site_id, position in enumerate([*coordinates, (-30.0, 100.0)])
    ]


def test_deduplication_keeps_entire_max_row_regardless_of_input_order(spark):
    columns = {"key": "string", "version": "int", "a": "string", "b": "int"}
    rows = [
        ("k", 1, "z", 9),
        ("k", 2, None, 9),
        ("k", 2, "a", None),
        ("k", None, "z", 9),
        (None, None, None, None),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = keyed.deduplicate_by_key(
            make_dataframe(spark, columns, input_rows),
            ["key"],
            ["version"],
            count("*").alias("n"),
        )
        assert to_row_multiset(deduplicated_df) == Counter(
            [("k", 2, "a", None, 4), (None, None, None, None, 1)]
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_dimension_join_splits_skewed_partition_when_broadcast_is_disabled(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    fact_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
    )
    dimension_df = spark.range(2000).groupBy((col("id") % 999).alias("key")).count()
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            keyed.join_dimension(fact_df, dimension_df, "key", how).agg(
                F.max(F.hash("*"))
            )
        )


def test_days_until_next_marker(spark):
    days = make_dataframe(
        spark, {"date": "date"}, [(date(2026, 1, day),) for day in (1, 5, 6, 9, 10)]
    )
    markers = make_dataframe(
        spark, {"date": "date"}, [(date(2026, 1, day),) for day in (5, 9, 9)]
    )
    assert [
        n for _, n in with_days_until(days, markers, "n").orderBy("date").collect()
    ] == [4, 0, 3, 0, None]
    assert to_row_multiset(with_days_until(days, markers.limit(0), "n"), "n") == {
        (None,): 5
    }


def test_days_until_handles_sparse_markers(spark):
    marker_dates = [date(1900, 1, 1), date(2026, 1, 5), date(2026, 4, 9), date.max]
    dates = [
        date(1800, 1, 1),
        date(1969, 12, 31),
        *marker_dates,
        *(date(2026, month, 6) for month in range(1, 7)),
    ]
    result_df = with_days_until(
        *(
            make_dataframe(spark, {"date": "date"}, zip(days))
            for days in (dates, marker_dates)
        ),
        "n",
    )
    assert dict(result_df.collect()) == {
        day: (min(m for m in marker_dates if m >= day) - day).days for day in dates
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(-200, 200)] + [
        (1000, node) for node in range(900, 1100)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ] + [(5000, 5000)]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))

    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        to_row_multiset(
            connected_components(make_dataframe(spark, EDGE_COLUMNS, edges * 2))
        )
        == expected
    )
    assert connected_components(make_dataframe(spark, EDGE_COLUMNS)).count() == 0


def test_long_chain_forms_single_component(spark):
    chain = spark.range(200_000).select("id", col("id") + 1)
    assert to_row_multiset(
        connected_components(chain).groupBy("component").count()
    ) == {(0, 200_001): 1}


@pytest.mark.parametrize("crowd", [10_000, 12])
def test_aggregates_each_point_within_radius_exactly_once(
    spark, scattered_sites, crowd
):
    groups: dict[tuple, list[int]] = {}
    for centre, point in itertools.product(scattered_sites, repeat=2):
        if centre[0] % 2 == point[0] % 2 and haversine_distance_m(centre, point) <= 60:
            groups.setdefault((*centre[1:], centre[0] % 2, point[0] % 3), []).append(
                point[0]
            )

    duplicated_df = make_dataframe(
        spark, SITE_COLUMNS, [*scattered_sites, (-1, None, 2.2)] * 2
    )
    sites = duplicated_df.selectExpr(
        "*", "site % 2 AS kind", "site % 3 AS day", "1 AS n", "site AS least"
    )
    aggregations = {"n": F.sum, "site": F.sum, "least": F.min}
    result_df = spatial.aggregate_within(
        sites, sites, 60.0, aggregations, by=["day"], kind=["kind"], crowd=crowd
    )
    assert to_row_multiset(result_df) == Counter(
        (*key, 2 * len(ids), 2 * sum(ids), min(ids)) for key, ids in groups.items()
    )


@pytest.mark.parametrize("crowd", [10_000, 60])
def test_aggregates_points_with_many_value_columns_exactly_once(
    spark, scattered_sites, crowd
):
    expected = {
        (
            *centre[1:],
            *[
                sum(
                    point[0]
                    for point in scattered_sites
                    if haversine_distance_m(centre, point) <= 60
                )
            ]
            * 20,
        )
        for centre in scattered_sites
    }
    value_columns = {f"value_{index}": col("site") for index in range(20)}
    sites = make_dataframe(spark, SITE_COLUMNS, scattered_sites).withColumns(
        value_columns
    )
    result_df = spatial.aggregate_within(
        sites, sites, 60.0, dict.fromkeys(value_columns, F.sum), crowd=crowd
    )
    assert to_row_multiset(result_df) == Counter(expected)


def test_dense_cluster_does_not_produce_cartesian_product(spark):
    rng = Random(4)
    dense_sites = make_dataframe(
        spark,
        SITE_COLUMNS,
        [
            (site_id, 41.4 + rng.gauss(0, 1e-5), 2.2 + rng.gauss(0, 1e-5))
            for site_id in range(30_000)
        ],
    )
    assert (
        spatial.matches_within(dense_sites, dense_sites, 100.0, {"site": F.min}).count()
        == 30_000
    )


@pytest.mark.parametrize("crowd", [10_000, 60])
def test_nearest_neighbours_match_brute_force(spark, scattered_sites, crowd):
    candidates = scattered_sites + [
        (1000 + index, *scattered_sites[0][1:]) for index in range(9)
    ]
    expected = Counter()
    for centre in scattered_sites:
        neighbours = sorted(
            (round(haversine_distance_m(centre, site), 3), site[0])
            for site in candidates
            if haversine_distance_m(centre, site) <= 90
        )
        expected.update((*centre[1:], *neighbour) for neighbour in neighbours[:4])

    sites = make_dataframe(spark, SITE_COLUMNS, candidates)
    result_df = spatial.find_nearest(sites, sites, 90.0, 4, "site", crowd=crowd)
    assert (
        to_row_multiset(result_df, *spatial.POSITION_COLUMNS, "distance_m", "site")
        == expected
    )


def test_preview_returns_rows_as_json(spark):
    timestamp = datetime(2026, 3, 16, 2, 0, 0, 123456, tzinfo=timezone.utc)
    df = make_dataframe(
        spark,
        {"id": "bigint", "at": "timestamp", "note": "string"},
        [(2**62 + n, timestamp, None) for n in range(9)],
    )

    preview_rows = {
        position: json.loads(text)
        for position, text in profiling.preview(df.repartition(3)).collect()
    }

    assert sorted(preview_rows) == [1, 2, 3, 4, 5]
    assert (
        len(
            {row["id"] for row in preview_rows.values()} & {2**62 + n for n in range(9)}
        )
        == 5
    )
    assert {datetime.fromisoformat(row["at"]) for row in preview_rows.values()} == {
        timestamp
    }
    assert profiling.preview(df.limit(2)).count() == 2


def test_correlation_is_null_for_constant_feature_or_label(spark):
    columns = {
        "feature": "string",
        "value": "double",
        "n_rows": "bigint",
        "n_positive": "bigint",
    }
    rows = [
        ("flat", 0.1, 3, 1),
        ("lone", 5.0, 1, 1),
        ("unsold", 1.0, 1, 0),
        ("unsold", 3.0, 1, 0),
    ]
    rows += [("huge", 1e12, 1, 0), ("huge", 1e12 + 2, 1, 1), ("huge", None, 9, 9)]
    summary = profiling.label_correlations(make_dataframe(spark, columns, rows))
    assert to_row_multiset(
        summary, "feature", "n_rows", "std_dev", "correlation"
    ) == Counter(
        [
            ("flat", 3, 0.0, None),
            ("lone", 1, None, None),
            ("unsold", 2, 2**0.5, None),
            ("huge", 2, 2**0.5, 1.0),
        ]
    )
