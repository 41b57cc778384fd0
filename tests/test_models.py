"""Model tests using holdout flights, exact solutions and synthetic data with known ground truth."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerotally.models import outcomes
from aerotally.models.airline_effects import adjusted_airline_delay
from aerotally.models.airport_profiles import cluster_airport_delay_profiles
from aerotally.models.traffic_forecast import forecast_airport_traffic
from aerotally.models.unusual_records import (
    score_flight_records,
    unusual_flight_records,
)
from aerotally.reports.causes import CAUSE_SHARES
from aerotally.sources.tables import read_flights
from tests.support import multiset, flights, frame, rows, sample_dir

EDGE_CASE_FUTURE_FLIGHTS = [
    {
        "year": 2016,
        "airline": None,
        "origin_airport": "NEW",
        "month": 13,
        "distance": -1,
    },
    {
        "year": 2017,
        "scheduled_departure": 9999,
        "scheduled_time": None,
        "taxi_out": 2**31 - 1,
    },
]


@pytest.fixture(scope="module")
def large_sample(spark):
    return read_flights(spark, sample_dir("sf0.1"))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_late_arrival_model_meets_auc_and_calibration_thresholds(large_sample):
    predictions = outcomes.predict_late_arrival(large_sample).toPandas()
    holdout_df = large_sample.where(
        "year >= 2016 AND cancelled = 0 AND arrival_delay IS NOT NULL"
    )
    assert len(predictions) == holdout_df.count()
    assert area_under_roc(predictions.late, predictions.probability) >= 0.63
    assert predictions.probability.mean() == pytest.approx(
        predictions.late.mean(), abs=0.06
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(large_sample):
    predictions = outcomes.predict_cancellation(large_sample).toPandas()
    assert (
        len(predictions)
        == large_sample.where("year >= 2016 AND cancelled IN (0, 1)").count()
    )
    assert area_under_roc(predictions.cancelled, predictions.probability) >= 0.59
    assert 0.5 <= predictions.probability.mean() / predictions.cancelled.mean() <= 2


def test_arrival_delay_model_beats_departure_delay_baseline(spark, sample):
    predictions = outcomes.predict_arrival_delay(read_flights(spark, sample)).toPandas()
    mae = (
        (predictions.predicted_delay - predictions.arrival_delay)
        .abs()
        .mean(skipna=False)
    )
    assert (
        mae
        <= 0.9 * (predictions.departure_delay - predictions.arrival_delay).abs().mean()
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "changed"),
    [
        (outcomes.predict_late_arrival, "arrival_delay", "arrival_delay + 40"),
        (outcomes.predict_arrival_delay, "arrival_delay", "arrival_delay + 40"),
        (outcomes.predict_cancellation, "cancelled", "1 - cancelled"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    awkward_inputs, predict, outcome, changed
):
    def collect_predictions(df):
        return sorted(row[-1] for row in predict(df).collect())

    flights_df = awkward_inputs.flights
    altered_df = flights_df.withColumn(
        outcome, F.expr(f"IF(year >= 2016, {changed}, {outcome})")
    )
    assert collect_predictions(altered_df) == pytest.approx(
        collect_predictions(flights_df), abs=1e-9
    )


@pytest.mark.parametrize(
    "history", [[], [{}, {}]], ids=["no history", "uniform history"]
)
def test_predicts_edge_case_flights_with_minimal_training_data(spark, history):
    flights_df = flights(spark, *history, *EDGE_CASE_FUTURE_FLIGHTS)
    for predict in (outcomes.predict_late_arrival, outcomes.predict_cancellation):
        assert [0 < row.probability < 1 for row in predict(flights_df).collect()] == [
            True,
            True,
        ]
    delays = outcomes.predict_arrival_delay(flights_df).collect()
    assert [math.isfinite(row.predicted_delay) for row in delays] == [True, True]


def test_delay_model_extrapolates_taxi_time_and_is_robust_to_outliers(spark):
    training = [
        {"taxi_out": 5 + n % 30, "arrival_delay": n % 30 + n % 3 - 1}
        for n in range(300)
    ]
    outliers = [
        {"taxi_out": 10, "arrival_delay": 99_999},
        {"taxi_out": 9_999_999, "arrival_delay": 5},
    ]
    holdout = [
        {"year": 2016, "flight_number": minutes, "taxi_out": minutes}
        for minutes in (15, 600, 601)
    ]
    result_df = outcomes.predict_arrival_delay(
        flights(spark, *training, *outliers * 3, *holdout)
    )
    typical, long, longer = (
        row.predicted_delay for row in result_df.orderBy("flight_number").collect()
    )
    assert [typical, long, longer - long] == pytest.approx([10, 595, 1], rel=0.03)


def test_airline_effects_stay_within_tolerance_with_thousands_of_carriers(spark):
    flights_df = spark.range(60_000).selectExpr(
        "0 AS cancelled",
        "string(10000 + id % 5000) AS airline",
        "string(pmod(hash(id), 3) + id % 5000 DIV 100) AS origin_airport",
        "pmod(hash(id, 1), 90) + id % 5000 DIV 20 + id % 5000 % 7 * 30 AS arrival_delay",
    )
    arrivals = flights_df.toPandas()
    counts = pd.crosstab(arrivals.airline, arrivals.origin_airport).to_numpy()
    centred = arrivals.arrival_delay - arrivals.arrival_delay.mean()
    by_carrier, by_airport = (
        centred.groupby(arrivals[c]).sum() for c in ("airline", "origin_airport")
    )
    # Solve exactly, eliminating the carrier effects rather than the airport effects.
    weights = counts.sum(axis=1) + 100
    schur_complement = np.diag(counts.sum(axis=0) + 100) - counts.T / weights @ counts
    airport_effects = np.linalg.solve(
        schur_complement, by_airport - counts.T / weights @ by_carrier
    )
    expected = (by_carrier - counts @ airport_effects) / weights
    actual = [
        row.airline_effect
        for row in sorted(adjusted_airline_delay(flights_df).collect())
    ]
    assert actual == pytest.approx(list(expected), abs=0.02)


def test_airline_effects_match_closed_form_ridge_solution(spark, data_dir):
    flights_df = read_flights(spark, data_dir)
    columns = ["airline", "origin_airport", "arrival_delay"]
    arrivals = flights_df.where("cancelled = 0").select(columns).dropna().toPandas()
    actual = sorted(adjusted_airline_delay(flights_df, tolerance=1e-6).collect())
    assert [row.airline for row in actual] == sorted(set(arrivals.airline))
    if actual:
        design_matrix = pd.get_dummies(arrivals[columns[:2]], dtype=float).to_numpy()
        centred = arrivals.arrival_delay - arrivals.arrival_delay.mean()
        normal_matrix = design_matrix.T @ design_matrix + 100 * np.eye(
            design_matrix.shape[1]
        )
        expected = np.linalg.solve(normal_matrix, design_matrix.T @ centred)[
            : len(actual)
        ]
        by_airline = arrivals.groupby("airline").arrival_delay
        assert [row.airline_effect for row in actual] == pytest.approx(
            expected, abs=1e-6
        )
        assert [row.arrivals for row in actual] == list(by_airline.size())
        assert [row.mean_arrival_delay for row in actual] == pytest.approx(
            list(by_airline.mean())
        )


def test_single_carrier_with_constant_delay_has_zero_effect(spark):
    flights_df = flights(
        spark, {"arrival_delay": 9}, {"arrival_delay": 9, "origin_airport": "CCC"}
    )
    assert rows(adjusted_airline_delay(flights_df)) == multiset(("A1", 2, 9.0, 0.0))


def test_clusters_are_compact_and_converged(spark, sample):
    clusters = cluster_airport_delay_profiles(read_flights(spark, sample)).toPandas()
    profiles = clusters[list(CAUSE_SHARES)]
    centroids = profiles.groupby(clusters.cluster_id).mean()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(clusters)), clusters.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, distinct):
    weather_delays = ([0] * 30 + [1000, 1001, 1002])[: distinct and 29 + distinct]
    airports = [
        {"origin_airport": f"P{n}", "airline_delay": 10, "weather_delay": minutes}
        for n, minutes in enumerate(weather_delays)
    ]
    clusters_df = cluster_airport_delay_profiles(
        flights(spark, {"weather_delay": -5}, *airports)
    )
    pairs = rows(clusters_df, "weather_share", "cluster_id")
    assert len(pairs) == len({cluster for _, cluster in pairs}) == distinct


def squared_error_ratio_to_baseline(flights_df):
    result = forecast_airport_traffic(flights_df).toPandas()
    valid_df = flights_df.where(
        "try_make_timestamp_ntz(year, month, day, 0, 0, 0) IS NOT NULL"
    )
    last_year_df = valid_df.where("year = 2015 AND origin_airport IS NOT NULL")
    annual_counts = dict(last_year_df.groupBy("origin_airport").count().collect())
    assert result.groupby("origin_airport").size().to_dict() == dict.fromkeys(
        annual_counts, 91
    )
    assert (result.forecast >= 0).all()
    baseline = result.origin_airport.map(annual_counts) / 365
    return ((result.forecast - result.flights) ** 2).sum() / (
        (baseline - result.flights) ** 2
    ).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_does_not_overfit_sparse_traffic(spark, scale):
    assert (
        squared_error_ratio_to_baseline(read_flights(spark, sample_dir(scale))) <= 1.05
    )


def test_forecast_learns_seasonality_and_trend_without_leakage(spark):
    rng = np.random.default_rng(6)
    days = [date(2014, 1, 1) + timedelta(n) for n in range(821)]
    counts = [("HUB", 2009, 5, 5, 1), ("HUB", 2015, 2, 30, 50), (None, 2015, 5, 5, 50)]
    for code, base_rate in {"HUB": 300, "SPOKE": 20}.items():
        for day in days:
            mean = (
                base_rate
                * (0.7 if day.weekday() == 5 else 1)
                * (0.8 if day.month < 3 else 1)
            )
            mean *= 1.1 ** ((day - days[0]).days / 365)
            counts.append((code, day.year, day.month, day.day, int(rng.poisson(mean))))
    daily_df = frame(
        spark, "origin_airport string, year int, month int, day int, n int", counts
    )
    flights_df = daily_df.selectExpr("*", "explode(array_repeat(0, n))")

    assert squared_error_ratio_to_baseline(flights_df) <= 0.25
    forecasts = [
        sorted(row.forecast for row in forecast_airport_traffic(input_df).collect())
        for input_df in (flights_df, flights_df.where("year < 2016"))
    ]
    assert forecasts[0] == pytest.approx(forecasts[1], rel=1e-12)


def test_forecast_includes_arbitrarily_old_flights(spark):
    recent = [{"origin_airport": code} for code in ("NEW", "OLD")]
    flights_df = flights(
        spark, *recent, {"origin_airport": "OLD", "year": 2003}, {"year": 1}
    )
    totals = dict(
        forecast_airport_traffic(flights_df)
        .groupBy("origin_airport")
        .sum("forecast")
        .collect()
    )
    assert math.inf > totals["OLD"] > totals["NEW"] > 0


@pytest.mark.parametrize("others", [0, 1, 3, 4])
def test_flags_extreme_outlier_on_low_volume_route(spark, others):
    other_routes = [
        {"destination_airport": f"P{n}", "distance": 200 + 40 * n} for n in range(20)
    ]
    outlier = {"flight_number": 7, "distance": 90_000, "air_time": -500}
    flights_df = flights(spark, *other_routes, *[{}] * others, outlier)
    assert rows(
        unusual_flight_records(flights_df), "flight_number", "measure"
    ) == multiset((7, "distance"))


def test_flags_injected_anomalies_and_reports_affected_measure(spark):
    typical = [{"air_time": 45 + n % 10, "arrival_delay": n} for n in range(40)]
    long_haul = [{"destination_airport": "FAR", "distance": 3000}] * 10
    reverse_route = {"origin_airport": "BBB", "destination_airport": "AAA"}
    anomalies = [
        {"flight_number": 7, "distance": 3000, **reverse_route},
        {"flight_number": 8, "air_time": 450},
        {"flight_number": 9, "arrival_delay": 900, "origin_airport": None},
    ]
    flights_df = flights(spark, *typical, *long_haul, *anomalies)
    flagged_df = unusual_flight_records(flights_df)
    assert rows(
        flagged_df, "flight_number", "measure", "value", "usual_value"
    ) == multiset(
        (7, "distance", 3000, 300),
        (8, "air_time", 450, 50),
        (9, "arrival_delay", 900, 14),
    )


def test_scores_every_edge_case_record(awkward_inputs):
    scores = rows(score_flight_records(awkward_inputs.flights), "score")
    assert scores.total() == awkward_inputs.flights.count()
    assert all(score >= 0 for (score,) in scores)
