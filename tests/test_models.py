"""Tests that the models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from roomnights.duckdb_sql import CURRENT_LISTINGS, ENRICHED_NIGHTS, NIGHTS
from roomnights.models import (
    experiment,
    forecast,
    occupancy,
    price,
    queries,
    recommendation,
    segments,
)
from roomnights.plans.features import NightlyFeatures
from roomnights.plans.staging import read_market
from roomnights.schemas import (
    CALENDAR,
    EVENTS,
    HOLIDAYS,
    LISTINGS,
    PRICE_TRIALS,
    WEATHER,
)
from tests.support import assert_same_rows, make_dataframe, append_table_file, run_sql

HOLDOUT_PREDICATE = "listing_id % 5 = 0"


@pytest.fixture(scope="module")
def planted_market(tmp_path_factory) -> Path:
    """Synthetic market: demand rises with ratings, weekends and dry days, decays over time and ignores events."""
    rng = Random(6)
    market_dir = tmp_path_factory.mktemp("planted")
    snapshot_date = date(2025, 8, 1)
    days = [snapshot_date + timedelta(days=offset) for offset in range(200)]
    rain_mm = {day: rng.choice([0, 0, 12]) for day in days}
    listings, calendar = [], []
    for listing_id in range(300):
        rating = rng.uniform(3.5, 5)
        guests = rng.randint(1, 6)
        room_type = rng.choice(["home", "room", None])
        base_price = (
            40
            * guests**0.5
            * (2 if room_type == "home" else 1)
            * rng.lognormvariate(0, 0.1)
        )
        listings.append(
            {
                "id": listing_id,
                "neighbourhood_cleansed": rng.choice(["Port", "Hill"]),
                "room_type": room_type,
                "accommodates": guests,
                "price": base_price,
                "minimum_nights": rng.choice([1, 1, 30]),
                "number_of_reviews": rng.choice([0, 2, 150]),
                "review_scores_rating": rng.choice([rating] * 9 + [None]),
                "snapshot_date": snapshot_date,
            }
        )
        for day_offset, day in enumerate(days):
            log_odds = (
                2 * (rating - 4)
                + 0.6 * (day.weekday() in (4, 5))
                - rain_mm[day] / 12
                - day_offset / 100
            )
            is_available = rng.random() > 1 / (1 + math.exp(-log_odds))
            calendar.append(
                {
                    "listing_id": listing_id,
                    "date": day,
                    "available": is_available,
                    "price": base_price,
                    "snapshot_date": snapshot_date,
                }
            )
    append_table_file(market_dir, LISTINGS, listings)
    append_table_file(market_dir, CALENDAR, calendar + calendar[:500])
    append_table_file(
        market_dir,
        WEATHER,
        [
            {"date": day, "precipitation_mm": rain_mm[day], "source": "historical"}
            for day in days
        ],
    )
    events = [
        {"event_id": str(n), "start_date": rng.choice(days), "phq_attendance": n}
        for n in range(300)
    ]
    append_table_file(market_dir, EVENTS, events)
    append_table_file(market_dir, HOLIDAYS, [])
    return market_dir


@pytest.fixture(params=["planted", "sample"])
def folder(request, planted_market, data_dir) -> str:
    return str(planted_market if request.param == "planted" else data_dir / "sf0.01")


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    n_positive = predictions.is_occupied.sum()
    ranks = predictions.probability.rank()[predictions.is_occupied == 1]
    return (ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(predictions) - n_positive)
    )


def test_occupancy_classifier_exceeds_auc_threshold(spark, folder):
    assert (
        compute_roc_auc(queries.occupancy_classifier(spark, folder).toPandas()) > 0.68
    )


def test_backtest_beats_constant_baseline_and_matches_recomputed_metrics(
    spark, warehouse, folder
):
    features = NightlyFeatures.build(read_market(spark, folder))
    report = occupancy.backtest(warehouse, features, queries.BACKTEST_MONTHS).collect()

    nights = features.nights.toPandas()
    predictions = warehouse.read(occupancy.BACKTEST_SCORES).toPandas()
    assert len(report) == 3
    for month in report:
        train_df = nights[nights.date < month.month_start]
        test_df = predictions[predictions.month_start == month.month_start]
        assert (month.n_train, month.n_test) == (len(train_df), len(test_df))
        assert month.baseline_brier == pytest.approx(
            ((test_df.is_occupied - train_df.is_occupied.mean()) ** 2).mean()
        )
        assert month.model_brier == pytest.approx(
            ((test_df.is_occupied - test_df.probability) ** 2).mean()
        )
        assert month.model_brier < month.baseline_brier


def test_month_without_training_or_test_data_has_null_scores(spark, awkward_market):
    report = queries.occupancy_backtest(
        spark, str(awkward_market), [date(2025, 6, 1), date(2025, 8, 1)]
    )
    june, august = report.orderBy("month_start").collect()
    assert june.n_train == august.n_test == 0 and june.n_test == august.n_train > 0
    assert {
        june.baseline_brier,
        june.model_brier,
        august.baseline_brier,
        august.model_brier,
    } == {None}


def test_occupancy_drivers_recover_simulated_effects(spark, planted_market):
    factors = {
        row.factor: row
        for row in queries.occupancy_drivers(spark, str(planted_market)).collect()
    }

    assert sum(row.share for row in factors.values()) == pytest.approx(1)
    assert factors["holidays"].mean_abs_effect == 0
    for factor in ("weather", "listing_traits"):
        assert factors[factor].brier_gain > 10 * abs(factors["events"].brier_gain)


def test_scores_all_nights_from_cutoff_without_label_leakage(spark, awkward_market):
    market = read_market(spark, str(awkward_market))
    cutoff = queries.TRAINING_CUTOFF
    flipped_calendar = market.calendar.withColumn(
        "available", col("available") == (col("date") < cutoff)
    )
    predictions, flipped_predictions = (
        occupancy.predict_occupancy(
            NightlyFeatures.build(market._replace(calendar=calendar)), cutoff
        )
        for calendar in (market.calendar, flipped_calendar)
    )

    expected_sql = f"SELECT listing_id, date, is_occupied FROM {NIGHTS} WHERE date BETWEEN '2026-01-01' AND '2026-04-30'"
    assert_same_rows(
        predictions.select("listing_id", "date", "is_occupied"),
        run_sql(awkward_market, expected_sql),
    )
    assert predictions.toPandas().probability.between(0, 1).all()
    assert_same_rows(
        *(
            df.select("listing_id", "date", "probability")
            for df in (predictions, flipped_predictions)
        )
    )


def test_price_model_beats_median_baseline_on_holdout_listings(spark, folder):
    predictions = queries.nightly_price_model(spark, folder).toPandas()
    median = run_sql(
        folder,
        f"SELECT median(price) FROM {NIGHTS} WHERE price > 0 AND NOT {HOLDOUT_PREDICATE}",
    )[0][0].as_py()
    model_error, median_error = (
        np.log(estimate / predictions.price).abs().mean()
        for estimate in (predictions.predicted_price, median)
    )
    assert model_error < 0.75 * median_error


def test_prices_all_holdout_nights_without_target_leakage(spark, awkward_market):
    market = read_market(spark, str(awkward_market))
    is_holdout = expr(HOLDOUT_PREDICATE)
    calendar = market.calendar.withColumn(
        "price", expr(f"if({HOLDOUT_PREDICATE}, 3 * price, price)")
    )
    listings = market.listings.withColumn(
        "price", expr("if(id % 5 = 0, -price, price)")
    )
    predictions = price.predict_prices(market.calendar, market.listings, is_holdout)

    expected_sql = f"""
        SELECT listing_id, date, price FROM {NIGHTS} SEMI JOIN listings ON id = listing_id
        WHERE price > 0 AND {HOLDOUT_PREDICATE}"""
    assert_same_rows(
        predictions.drop("predicted_price"), run_sql(awkward_market, expected_sql)
    )
    assert predictions.toPandas().predicted_price.between(1, 1e6).all()
    assert_same_rows(
        predictions.drop("price"),
        price.predict_prices(calendar, listings, is_holdout).drop("price"),
    )


def test_forecast_beats_historical_mean(spark, folder):
    actuals_sql = f"""
        SELECT neighbourhood_cleansed, date, avg(is_occupied) AS rate, count(*) AS n
        FROM {ENRICHED_NIGHTS} GROUP BY ALL"""
    daily_rates = (
        queries.neighbourhood_occupancy_forecast(spark, folder)
        .toPandas()
        .merge(run_sql(folder, actuals_sql).to_pandas())
    )
    model_error, baseline_error = (
        ((daily_rates[column] - daily_rates.rate).abs() * daily_rates.n).sum()
        for column in ("forecast_rate", "baseline_rate")
    )
    assert model_error < baseline_error


def test_forecast_covers_known_neighbourhoods_without_lookahead(spark, awkward_market):
    market = read_market(spark, str(awkward_market))
    start = queries.FORECAST_START
    forecasts = forecast.forecast_occupancy(market.calendar, market.listings, start)

    baseline_sql = f"""
        SELECT neighbourhood_cleansed, DATE '{start}' + unnest(range(14))::INT AS date,
               avg(is_occupied) AS baseline_rate
        FROM {ENRICHED_NIGHTS} n WHERE n.date < '{start}' AND neighbourhood_cleansed IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        forecasts.drop("forecast_rate"), run_sql(awkward_market, baseline_sql)
    )
    assert forecasts.toPandas().forecast_rate.between(0, 1).all()
    history_df = market.calendar.where(col("date") < start)
    assert_same_rows(
        forecasts, forecast.forecast_occupancy(history_df, market.listings, start)
    )


def test_segments_have_low_within_cluster_variance(spark, folder):
    features_sql = f"""
        SELECT id, accommodates, ln(price), ln(minimum_nights), ln(1 + number_of_reviews) FROM {CURRENT_LISTINGS}
        WHERE price > 0 AND accommodates > 0 AND minimum_nights > 0 AND number_of_reviews >= 0 ORDER BY id"""
    points = run_sql(folder, features_sql).to_pandas().set_index("id")
    points = (points - points.mean()) / points.std()
    labels = (
        queries.listing_segments(spark, folder)
        .toPandas()
        .set_index("listing_id")
        .segment.sort_index()
    )

    assert list(labels.index) == list(points.index) and set(labels) == set(range(6))
    distances = (
        (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[range(len(points)), labels].sum()
        <= 0.5 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("prices", [[], [50], [50, 50], [50, 50, 900, 0, None]])
def test_segmentation_handles_small_inputs(spark, prices):
    attributes = {
        "accommodates": 2,
        "minimum_nights": 1,
        "number_of_reviews": 0,
        "snapshot_date": date(2025, 6, 12),
    }
    listings = make_dataframe(
        spark,
        LISTINGS,
        [
            {"id": index, "price": value, **attributes}
            for index, value in enumerate(prices)
        ],
    )
    labels = [row.segment for row in segments.segment_listings(listings).collect()]
    valid_prices = [value for value in prices if value]
    assert len(labels) == len(valid_prices) and len(set(labels)) == len(
        set(valid_prices)
    )


def test_recommended_price_reflects_demand_and_competitor_prices(spark):
    columns = {
        "listing_id": "bigint",
        "log_odds": "double",
        "current_price": "double",
        "nearby_price": "double",
    }
    scenarios = {
        "usual": (-0.5, 100, 100),
        "in demand": (2, 100, 100),
        "undercut": (-0.5, 100, 60),
        "unpriced": (-0.5, None, 100),
        "mistyped": (-0.5, 25_000, 100),
        "unknown": (-0.5, None, None),
    }
    demand = make_dataframe(
        spark,
        columns,
        [(index, *scenario) for index, scenario in enumerate(scenarios.values())],
    )
    constant_columns = {
        "date": date(2026, 1, 1),
        "n_nearby": 9,
        "price_sensitivity": 1.6,
        "sensitivity_source": "assumed",
    }
    demand = demand.withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )
    uncapped, capped = (
        dict(
            zip(
                scenarios,
                recommendation.optimise_prices(demand, max_change)
                .orderBy("listing_id")
                .collect(),
            )
        )
        for max_change in (None, 0.3)
    )

    assert (
        uncapped["undercut"].recommended_price
        < uncapped["usual"].recommended_price
        < uncapped["in demand"].recommended_price
    )
    assert (
        uncapped["unpriced"].recommended_price
        == uncapped["mistyped"].recommended_price
        == uncapped["usual"].recommended_price
    )
    assert uncapped["unknown"].recommended_price is None
    prices = np.arange(1, 1000, 0.001)
    for name in ("usual", "in demand"):
        revenues = prices / (1 + np.exp(1.6 * (prices / 100 - 1) - scenarios[name][0]))
        assert uncapped[name].recommended_price == pytest.approx(
            prices[revenues.argmax()], abs=0.002
        )
        assert uncapped[name].expected_revenue == pytest.approx(revenues.max())
    assert uncapped["in demand"].recommended_price > 180 and not any(
        row.is_capped for row in uncapped.values()
    )
    assert (capped["in demand"].recommended_price, capped["in demand"].is_capped) == (
        130,
        True,
    )
    assert (capped["usual"], capped["unknown"]) == (
        uncapped["usual"],
        uncapped["unknown"],
    )


def test_recovers_simulated_price_sensitivity(spark):
    rng = Random(7)
    prices = [rng.uniform(80, 120) for _ in range(60_000)]
    nights = [
        (value, int(rng.random() < 1 / (1 + math.exp(2.5 * (value / 100 - 1)))))
        for value in prices
    ]
    demand = make_dataframe(
        spark,
        {"current_price": "double", "is_occupied": "int"},
        [*nights, (None, 1), (25_000, 1)],
    )
    demand = demand.selectExpr(
        "*", "100D AS nearby_price", "0.4D AS log_odds", "0.4D AS listing_history"
    )
    assert recommendation.estimate_observed_sensitivity(demand) == pytest.approx(
        2.5, rel=0.1
    )


def test_recommends_prices_for_all_available_nights(spark, awkward_market):
    recommendations = queries.price_recommendation(spark, str(awkward_market))

    available_nights_sql = f"SELECT listing_id, date FROM {NIGHTS} WHERE available"
    assert_same_rows(
        recommendations.select("listing_id", "date"),
        run_sql(awkward_market, available_nights_sql),
    )
    priced_df = recommendations.where(col("current_price").isNotNull()).toPandas()
    assert (
        priced_df.recommended_price > 0
    ).all() and priced_df.booking_probability.between(0, 1).all()
    assert set(priced_df.sensitivity_source) == {"experiment"}
    assert (priced_df.expected_revenue >= priced_df.current_expected_revenue).all()


def test_recommends_prices_outside_feature_period(spark, planted_market):
    days = [date(2024, 1, 1), date(2026, 5, 1), date.max]
    base_row = {"listing_id": 1, "available": True, "snapshot_date": date(2025, 8, 1)}
    market = read_market(spark, str(planted_market))
    calendar = market.calendar.union(
        make_dataframe(spark, CALENDAR, [{**base_row, "date": day} for day in days])
    )
    recommendations = recommendation.recommend_prices(
        market._replace(calendar=calendar)
    ).where(col("date").isin(days))
    assert [
        (row.recommended_price > 0, row.sensitivity_source)
        for row in recommendations.collect()
    ] == [(True, "assumed")] * 3


def test_estimated_sensitivities_solve_likelihood_equations(
    spark, data_dir, awkward_market
):
    trials_sql = f"""
    SELECT neighbourhood_cleansed, room_type, list(ln(offered_price / host_price)) AS x, list(booked) AS booked
    FROM price_trials LEFT JOIN {CURRENT_LISTINGS} ON id = listing_id
    WHERE booked IS NOT NULL AND host_price > 0 AND offered_price > 0 GROUP BY ALL"""
    for market_dir in (awkward_market, data_dir / "sf0.01"):
        estimates = {
            row[:2]: row
            for row in queries.price_sensitivity(spark, str(market_dir)).collect()
        }
        segments = run_sql(market_dir, trials_sql).to_pylist()
        assert len(estimates) == len(segments)
        for segment in segments:
            row = estimates[segment["neighbourhood_cleansed"], segment["room_type"]]
            x, booked = np.array(segment["x"]), np.array(segment["booked"])
            assert (row.n_trials, row.n_booked) == (len(x), booked.sum())
            has_overlap = all(
                x[mask].max(initial=-np.inf) > x[~mask].min(initial=np.inf)
                for mask in (booked, ~booked)
            )
            assert has_overlap == (row.sensitivity is not None)
            if has_overlap:
                design = np.column_stack((np.ones_like(x), -x))
                probability = 1 / (
                    1 + np.exp(-design @ (row.intercept, row.sensitivity))
                )
                covariance = np.linalg.inv(
                    design.T * (probability * (1 - probability)) @ design
                )
                np.testing.assert_allclose(
                    covariance @ design.T @ (booked - probability), 0, atol=1e-8
                )
                assert row.std_error == pytest.approx(covariance[1, 1] ** 0.5, rel=1e-8)


def test_sensitivity_estimation_handles_separation_and_near_separation(spark):
    outcomes = {
        "all booked": [(50, True), (150, True)],
        "separated": [(50, True), (100, True), (100, False), (150, False)],
        "barely": [*[(50, True), (150, False)] * 200, (101, True), (100, False)],
    }
    listings = [
        {"id": listing_id, "room_type": name, "snapshot_date": date(2026, 1, 1)}
        for listing_id, name in enumerate(outcomes)
    ]
    trials = [
        {
            "listing_id": listing_id,
            "host_price": 100,
            "offered_price": offered_price,
            "booked": booked,
        }
        for listing_id, rows in enumerate(outcomes.values())
        for offered_price, booked in rows
    ]
    result_df = experiment.estimate_price_sensitivities(
        make_dataframe(spark, PRICE_TRIALS, trials),
        make_dataframe(spark, LISTINGS, listings),
    )
    sensitivity = dict(result_df.select("room_type", "sensitivity").collect())
    assert (
        sensitivity["all booked"] is sensitivity["separated"] is None
        and 10 < sensitivity["barely"] < 40
    )
