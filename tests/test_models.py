"""Tests for the models: holdout accuracy, target leakage and robustness to edge-case input."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_couriers,
    make_fact,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from waybill.plans.models import queries
from waybill.plans.period import FORECAST_START, SCORING_START

HOUR = timedelta(hours=1)

MODELS = [
    queries.courier_adjusted_ratings,
    queries.courier_segments,
    queries.flag_unusual_payouts,
    queries.predict_delivery_minutes,
    queries.predict_low_rating,
    queries.forecast_restaurant_orders,
]


def test_predicted_minutes_beat_median_baseline(spark, medium_folder):
    sql = "SELECT order_ts, epoch(delivery_ts - order_ts) / 60 AS m FROM fct_deliveries WHERE m > 0 AND m <= 240"
    durations = run_sql(sql, medium_folder).to_pandas()
    is_holdout = durations.order_ts >= SCORING_START
    predictions = queries.predict_delivery_minutes(spark, medium_folder).toPandas()

    assert sorted(predictions.actual_minutes) == pytest.approx(
        sorted(durations.m[is_holdout])
    )
    mae = (predictions.actual_minutes - predictions.predicted_minutes).abs().mean()
    assert (
        mae
        <= 0.8
        * (predictions.actual_minutes - durations.m[~is_holdout].median()).abs().mean()
    )


def test_low_rating_model_meets_auc_and_calibration_thresholds(spark, medium_folder):
    predictions = queries.predict_low_rating(spark, medium_folder).toPandas()
    n_positive = predictions.is_low.sum()
    n_negative = (~predictions.is_low).sum()
    mann_whitney_u = (
        predictions.low_probability.rank()[predictions.is_low].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * n_negative) >= 0.72
    assert predictions.low_probability.mean() == pytest.approx(
        predictions.is_low.mean(), abs=0.03
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_folder):
    sql = """SELECT restaurant_id, order_date, count(*) FROM dm_orders JOIN dm_timestamps t ON t.id = timestamp_id
             WHERE order_status = 'CLOSED' AND restaurant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    order_counts = {
        (restaurant_id, day): count
        for restaurant_id, day, count in map(
            dict.values, run_sql(sql, medium_folder).to_pylist()
        )
    }
    rows = collect_sorted_tuples(
        queries.forecast_restaurant_orders(spark, medium_folder)
    )

    restaurant_ids = sorted(
        {restaurant_id for restaurant_id, day in order_counts if day < FORECAST_START}
    )
    days = [FORECAST_START + timedelta(days=offset) for offset in range(14)]
    assert [row[:3] for row in rows] == [
        (restaurant_id, day, order_counts.get((restaurant_id, day), 0))
        for restaurant_id in restaurant_ids
        for day in days
    ]

    def get_baseline_date(day: date) -> date:
        return FORECAST_START + timedelta(days=(day - FORECAST_START).days % 7 - 7)

    naive_error = sum(
        abs(actual - order_counts.get((restaurant_id, get_baseline_date(day)), 0))
        for restaurant_id, day, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        <= 0.9 * naive_error
    )


def test_forecast_is_robust_to_one_off_spike(spark, tmp_path):
    days = [FORECAST_START - timedelta(days=offset) for offset in range(1, 57)]
    orders_by_weekday = {weekday: 20 if weekday >= 5 else 10 for weekday in range(7)}
    regular_orders = [
        (restaurant_id, timestamp_id)
        for restaurant_id in (1, 2)
        for timestamp_id, day in enumerate(days)
        for _ in range(orders_by_weekday[day.weekday()])
    ]
    orders = [
        {
            "id": order_id,
            "restaurant_id": restaurant_id,
            "timestamp_id": timestamp_id,
            "order_status": "CLOSED",
        }
        for order_id, (restaurant_id, timestamp_id) in enumerate(
            regular_orders + [(1, 11)] * 5000
        )
    ]
    timestamps = [
        {"id": timestamp_id, "order_date": day} for timestamp_id, day in enumerate(days)
    ]
    forecast_df = queries.forecast_restaurant_orders(
        spark, write_tables(tmp_path, dm_orders=orders, dm_timestamps=timestamps)
    )
    for row in forecast_df.collect():
        assert row.predicted_orders == pytest.approx(
            orders_by_weekday[row.forecast_date.weekday()], abs=5
        )


def test_segments_are_compact_and_stable(spark, medium_folder):
    rows = (
        queries.courier_segments(spark, medium_folder)
        .toPandas()
        .sort_values("courier_id")
    )
    sql = """SELECT count(*), avg(rate), avg((tip_sum > 0)::INTEGER),
                    avg((delivery_ts > order_ts + INTERVAL 60 MINUTE)::INTEGER)
             FROM fct_deliveries GROUP BY courier_id HAVING count(*) >= 10 ORDER BY courier_id"""
    features = run_sql(sql, medium_folder).to_pandas().to_numpy(float)
    assert rows[
        ["deliveries", "rate_avg", "tipped_share", "slow_share"]
    ].to_numpy() == pytest.approx(features)

    features[:, 0] = np.log(features[:, 0])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = rows.segment.to_numpy() - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()


def test_adjusted_rating_controls_for_order_time(spark, tmp_path):
    off_peak_ts = datetime(2024, 6, 3, 10)
    peak_ts = datetime(2024, 6, 7, 19)
    deliveries = [("days", off_peak_ts)] * 200 + [("evenings", peak_ts)] * 200
    deliveries += [
        (f"both{i % 40}", order_ts)
        for i in range(2000)
        for order_ts in (off_peak_ts, peak_ts)
    ]
    facts = [
        make_fact(i, courier_id, order_ts, rate=5 if order_ts == off_peak_ts else 3)
        for i, (courier_id, order_ts) in enumerate(deliveries)
    ]
    ratings_df = queries.courier_adjusted_ratings(
        spark, write_tables(tmp_path, fct_deliveries=facts)
    )
    day_courier, evening_courier = collect_sorted_tuples(
        ratings_df.where("courier_id NOT LIKE 'both%'")
    )
    assert (day_courier[2], evening_courier[2]) == (5, 3)
    assert day_courier[3] == pytest.approx(evening_courier[3], abs=0.05)


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = Random(0)
    anomalies = {"c3": {"tip_sum": 900}, "c4": {"order_sum": 9000}, "c5": {"rate": 1}}
    facts = []
    for i in range(6000):
        courier_id = f"c{i % 40}"
        month = rng.randint(1, 6)
        baseline = {
            "rate": rng.randint(3, 5),
            "order_sum": rng.randint(500, 3000),
            "tip_sum": rng.randint(0, 99),
        }
        anomaly = anomalies.get(courier_id, {}) if month == 2 else {}
        facts.append(
            make_fact(i, courier_id, datetime(2024, month, 9), **baseline) | anomaly
        )
    folder = write_tables(
        tmp_path, fct_deliveries=facts, dm_couriers=make_couriers("c3")
    )

    ranked = collect_sorted_tuples(
        queries.flag_unusual_payouts(spark, folder),
        "place",
        "is_flagged",
        "courier_id",
        "settlement_month",
        "reason",
    )
    assert [row[0] for row in ranked] == list(range(1, 241))
    top_three = {row[2:] for row in ranked[:3]}
    assert {row[2:] for row in ranked if row[1]} == top_three
    assert top_three == {
        ("c3", 2, "high_tips"),
        ("c4", 2, "high_amounts"),
        ("c5", 2, "low_rating"),
    }


@pytest.mark.parametrize(
    ("model", "hidden"),
    [
        (
            queries.predict_delivery_minutes,
            lambda row: {"rate": 1, "delivery_ts": row["order_ts"] + HOUR},
        ),
        (queries.predict_low_rating, lambda row: {"rate": 1, "tip_sum": 77}),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_folder, tmp_path, model, hidden
):
    facts = generate_edge_case_tables(seed=1)["fct_deliveries"]
    altered_facts = [
        row | hidden(row) if row["order_ts"] >= SCORING_START else row for row in facts
    ]
    before = {row[0]: row[2] for row in model(spark, awkward_folder).collect()}
    after = {
        row[0]: row[2]
        for row in model(
            spark, write_tables(tmp_path, fct_deliveries=altered_facts)
        ).collect()
    }
    assert before and {key: after[key] for key in before} == pytest.approx(before)


@pytest.mark.parametrize("model", MODELS)
def test_scores_are_finite_on_edge_case_tables(
    spark, awkward_folder, no_broadcasts, model
):
    scores = model(spark, awkward_folder).toPandas()
    assert len(scores) and np.isfinite(scores.select_dtypes("float").to_numpy()).all()


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert model(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("model", MODELS[:5])
def test_scores_are_finite_with_zero_variance_input(spark, tmp_path, model):
    facts = [make_fact(i, order_ts=datetime(2024, 3 if i else 5, 4)) for i in range(12)]
    scores = model(spark, write_tables(tmp_path, fct_deliveries=facts)).toPandas()
    assert len(scores) and np.isfinite(scores.select_dtypes("float").to_numpy()).all()


@pytest.mark.parametrize(
    "model", [queries.predict_delivery_minutes, queries.predict_low_rating]
)
def test_prediction_is_null_without_training_data(spark, tmp_path, model):
    assert [
        row[2]
        for row in model(
            spark, write_tables(tmp_path, fct_deliveries=[make_fact(1)])
        ).collect()
    ] == [None]
