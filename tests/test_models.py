"""Tests that check models against brute-force NumPy implementations and holdout data."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from farehouse import Month
from farehouse.errors import ConvergenceError
from farehouse.models.additive import (
    Factor,
    Regression,
    fit_additive,
    global_factor,
    compute_sufficient_stats,
)
from farehouse.models.fare_ranges import clip_fares
from farehouse.models.forecast import forecast_revenue
from farehouse.models.predictions import predict_durations, predict_tips
from farehouse.models.tariffs import fit_tariffs
from farehouse.models.unusual import MAX_SCORE, score_trips
from farehouse.models.zone_kinds import cluster_zones
from farehouse.models.zone_rank import rank_zones
from farehouse.schema import DROPOFF, PICKUP
from farehouse.sources.snapshot import read_table
from tests.builders import (
    APR,
    DEC,
    FEB,
    JAN,
    MAR,
    at,
    collect_sorted_column,
    make_df,
    trip,
)
from tests.comparing import assert_same_rows, open_duckdb

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -1.0, 0.0)


def list_month_dates(month: Month) -> list:
    num_days = (month.plus(1).start - month.start).days
    return [month.start + timedelta(days=offset) for offset in range(num_days)]


def compute_clipped_fare_stats(fares: list[float], max_passes: int) -> tuple:
    inliers, passes = np.array(fares), 0
    while (
        passes < max_passes
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any()
    ):
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        len(fares),
        len(inliers),
        passes,
        *map(float, (inliers.mean(), inliers.min(), inliers.max())),
    )


@pytest.mark.parametrize("max_passes", [20, 3])
def test_fare_ranges_match_reference_sigma_clipping(spark, max_passes):
    rng = random.Random(6)
    zone_fares = {
        1: [round(rng.lognormvariate(2.5, 0.6), 1) + 0.1 for _ in range(900)]
        + [1e4, 1e7],
        2: [10.0] * 400 + [3.0**power for power in range(3, 60)],
        3: [12.5] * 30,
        4: [7.0],
        5: [5.0] * 9 + [15.0],
    }
    rows = [
        trip(pu_location_id=zone, fare_amount=f)
        for zone in zone_fares
        for f in zone_fares[zone]
    ]
    rows += [
        trip(pu_location_id=None),
        *(trip(fare_amount=fare) for fare in EDGE_CASE_NUMBERS),
    ]
    result_df = clip_fares(make_df(spark, rows), 3.0, max_passes)
    assert max(collect_sorted_column(result_df, "rounds")) == max_passes
    assert_same_rows(
        result_df,
        [
            (zone, *compute_clipped_fare_stats(fares, max_passes))
            for zone, fares in zone_fares.items()
        ],
    )


def compute_stationary_distribution(
    routes: list[tuple[int, int]], damping: float
) -> list[tuple]:
    zones = sorted({zone for route in routes for zone in route})
    counts = np.array([[routes.count((src, dst)) for dst in zones] for src in zones])
    teleport = np.full(len(zones), 1 / len(zones))
    transitions = [
        damping * row / row.sum() + (1 - damping) * teleport if row.any() else teleport
        for row in counts
    ]
    scores = np.linalg.matrix_power(np.array(transitions), 1000)[0]
    return list(
        zip(zones, scores.tolist(), counts.sum(1).tolist(), counts.sum(0).tolist())
    )


def test_zone_pagerank_matches_stationary_distribution(spark):
    rng = random.Random(7)
    batches = {
        JAN: [(rng.choice((1, 1, 2, 3, -4)), rng.randrange(1, 8)) for _ in range(60)],
        FEB: [(9, 9)],
        MAR: [(1, 2), (2, 1), (1, 2)],
        DEC: [(1, dst) for dst in range(2, 40)],
    }
    rows = [
        trip(m, pu_location_id=a, do_location_id=b)
        for m in batches
        for a, b in batches[m]
    ]
    rows.append(trip(APR, do_location_id=None))
    assert_same_rows(
        rank_zones(make_df(spark, rows)),
        [
            (m.start, *zone)
            for m in batches
            for zone in compute_stationary_distribution(batches[m], 0.85)
        ],
    )


def test_tariff_fit_minimizes_rmse_even_with_collinear_features(spark):
    rng = random.Random(8)
    samples = [
        (rng.uniform(0.2, 20), rng.randrange(2, 90), rng.gauss(0, 1))
        for _ in range(200)
    ]
    tariffs = {
        1: [
            (miles, minutes, 9 + 2.5 * miles + 0.5 * minutes + noise)
            for miles, minutes, noise in samples
        ],
        2: [(miles, minutes, 70.0) for miles, minutes, _ in samples],
        3: [
            (0.1 * minutes, minutes, 8 + minutes + noise)
            for _, minutes, noise in samples
        ],
        4: [(17.3, minutes, 8 + minutes + noise) for _, minutes, noise in samples],
        5: [(1.0, 5, 6.0)],
    }
    rows = [
        trip(minutes=minutes, ratecode_id=code, trip_distance=miles, fare_amount=fare)
        for code, trips in tariffs.items()
        for miles, minutes, fare in trips
    ]
    rows += [
        trip(ratecode_id=None),
        trip(minutes=181),
        *(trip(fare_amount=f) for f in EDGE_CASE_NUMBERS),
    ]
    fitted = fit_tariffs(make_df(spark, rows)).collect()
    assert {row.ratecode_id: row.trips for row in fitted} == {
        c: len(t) for c, t in tariffs.items()
    }
    for row in fitted:
        data = np.array(tariffs[row.ratecode_id])
        design_matrix, fares = (
            np.column_stack([np.ones(len(data)), data[:, :2]]),
            data[:, 2],
        )
        actual_rmse, min_rmse = (
            math.sqrt(np.mean((design_matrix @ coefficients - fares) ** 2))
            for coefficients in (row[2:5], np.linalg.lstsq(design_matrix, fares)[0])
        )
        assert (row.rmse, actual_rmse) == pytest.approx((min_rmse, min_rmse), abs=1e-6)


def test_forecast_matches_least_squares_fit_over_loaded_months(spark):
    rng, months = random.Random(9), (DEC, JAN, MAR)
    train_dates = [day for month in months for day in list_month_dates(month)]
    amounts = [
        (v, day, rng.randrange(-900, 9000) / 100) for v in (1, 2) for day in train_dates
    ]
    amounts = rng.sample(amounts, 120)
    rows = [
        trip(Month.of(day), f"{day}", vendor_id=v, total_amount=a)
        for v, day, a in amounts
    ]
    rows += [
        trip(JAN, "2026-02-10"),
        trip(JAN, "2009-01-01", vendor_id=3),
        trip(vendor_id=None),
    ]
    rows += [trip(total_amount=math.nan), trip(total_amount=None)]

    def build_design_matrix(days: list) -> np.ndarray:
        return np.array(
            [[*np.eye(7)[day.weekday()], (day - DEC.start).days] for day in days]
        )

    expected = []
    for vendor in (1, 2):
        revenue = defaultdict(float, {day: a for v, day, a in amounts if v == vendor})
        coefficients = np.linalg.lstsq(
            build_design_matrix(train_dates), [revenue[day] for day in train_dates]
        )[0]
        forecasts = zip(
            list_month_dates(APR),
            (build_design_matrix(list_month_dates(APR)) @ coefficients).tolist(),
        )
        expected += [(vendor, day, value, len(train_dates)) for day, value in forecasts]
    assert_same_rows(forecast_revenue(make_df(spark, rows)), expected)


def make_zone_trips(hours_by_zone: dict[int, list[int]]) -> list[dict]:
    return [
        trip(pickup=f"2026-03-08 {hour:02d}:30", pu_location_id=zone)
        for zone, hours in hours_by_zone.items()
        for hour in hours
    ]


def test_zone_clustering_converges_to_global_minimum(spark):
    rng = random.Random(10)
    hours_by_zone = {
        zone: [round(rng.gauss(peak, 2)) % 24 for _ in range(rng.choice((3, 20, 90)))]
        for zone, peak in enumerate((2, 18, 8, 8, 13, 18, 2, 22), start=1)
    }
    weights = np.array([len(hours) for hours in hours_by_zone.values()])
    profiles = np.array(
        [np.bincount(h, minlength=24) / len(h) for h in hours_by_zone.values()]
    )

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        member_weights = np.eye(4)[labels].T * weights
        centroids = (
            member_weights @ profiles / member_weights.sum(1, keepdims=True).clip(1)
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_cost(labels: np.ndarray) -> float:
        return weights @ compute_distances(labels)[np.arange(len(labels)), labels] ** 2

    trips_df = make_df(
        spark, [*make_zone_trips(hours_by_zone), trip(pu_location_id=None)]
    )
    assignments = sorted(cluster_zones(trips_df).collect())
    labels = np.array([row.cluster_id - 1 for row in assignments])
    assert [row[:2] for row in assignments] == list(zip(hours_by_zone, weights))
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert [row.distance for row in assignments] == pytest.approx(
        compute_distances(labels).min(1)
    )
    candidates = (
        np.array((0, *rest))
        for rest in product(range(4), repeat=len(hours_by_zone) - 1)
    )
    assert compute_cost(labels) == pytest.approx(min(map(compute_cost, candidates)))
    with pytest.raises(ConvergenceError):
        cluster_zones(trips_df, max_steps=1)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips_df = make_df(spark, make_zone_trips({1: [8], 2: [2, 9], 3: [8, 8]}))
    assert_same_rows(
        cluster_zones(trips_df), [(1, 1, 1, 0.0), (2, 2, 2, 0.0), (3, 2, 1, 0.0)]
    )


def test_ridge_fit_from_sufficient_stats_matches_row_level_fit(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice((0, 1, 2, None)), rng.randrange(-2, 2), rng.random(), rng.random())
        for _ in range(300)
    ]
    a, b, x, y = (np.array(values) for values in zip(*rows))
    terms = {"1": x**0, "x": x, "x * x": x * x}
    codes = {"true": x**0, "a": a, "b": b}
    factors = [
        global_factor({"x": 0.5}),
        Factor("a", "a", {"1": 1, "x": 2, "x * x": 0.1}),
        Factor("b", "b", {"1": 3}),
    ]
    fitted = np.zeros(len(rows))
    for factor in factors:
        for code in set(codes[factor.code]):
            mask = codes[factor.code] == code
            design_matrix = np.column_stack(
                [terms[term] * mask for term in factor.priors]
            )
            ridge_matrix = design_matrix.T @ design_matrix + np.diag(
                list(factor.priors.values())
            )
            fitted += design_matrix @ np.linalg.solve(
                ridge_matrix, design_matrix.T @ (y - fitted)
            )

    df = make_df(spark, rows, {"a": "int", "b": "int", "x": "double", "y": "double"})
    regression = Regression("test", "y", factors)
    predictions_df = fit_additive(
        compute_sufficient_stats(df, regression), regression
    ).predict(df, "fitted")
    assert collect_sorted_column(predictions_df, "fitted") == pytest.approx(
        sorted(fitted), abs=1e-6
    )


@pytest.mark.parametrize(
    "predict, name, code, values",
    [
        (predict_tips, "predicted_tip", "payment_type", (1, 102, 203)),
        (predict_durations, "predicted_minutes", "pu_location_id", (1, 522, 1043)),
    ],
)
def test_effects_are_per_category_and_zero_for_unseen(
    spark, predict, name, code, values
):
    category_targets = zip(values, (4.0, 16.0))
    train_rows = [
        trip(JAN, minutes=n, tip_amount=n, **{code: v}) for v, n in category_targets
    ]
    holdout_rows = [trip(FEB, **{code: value}) for value in values]
    predictions = dict(
        predict(make_df(spark, train_rows * 6000 + holdout_rows))
        .select(code, name)
        .collect()
    )
    baseline = 10 if predict is predict_tips else 8
    assert [predictions[value] for value in values] == pytest.approx(
        [4, 16, baseline], rel=0.01
    )


def compute_training_aggregate(snapshot: str, agg_expr: str, condition: str) -> float:
    """Evaluate a SQL aggregate over the matching trips in all batches before the latest."""
    with open_duckdb(snapshot) as connection:
        return connection.sql(f"""
            SELECT {agg_expr}
            FROM (SELECT *, epoch({DROPOFF} - {PICKUP}) / 60 AS minutes FROM fact_trips)
            WHERE partition_date < (SELECT max(partition_date) FROM fact_trips) AND {condition}
        """).fetchall()[0][0]


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_duration_model_beats_median_pace_baseline_on_holdout(spark, test_data, sample):
    snapshot = str(test_data / sample)
    median_pace = compute_training_aggregate(
        snapshot,
        "median(minutes / trip_distance)",
        """pu_location_id + do_location_id IS NOT NULL AND minutes > 0 AND minutes <= 180
           AND trip_distance > 0 AND trip_distance <= 100""",
    )
    holdout = (
        predict_durations(read_table(spark, snapshot, "fact_trips"))
        .toArrow()
        .to_pandas()
    )
    assert holdout.predicted_minutes.between(0, 180, inclusive="right").all()
    mae = (holdout.predicted_minutes - holdout.minutes).abs().mean()
    assert (
        mae
        <= 0.55 * (holdout.trip_distance * median_pace - holdout.minutes).abs().mean()
    )


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_tip_model_beats_mean_baseline_on_holdout(spark, test_data, sample):
    snapshot = str(test_data / sample)
    valid_tip_filter = (
        "fare_amount > 0 AND fare_amount <= 500 AND tip_amount BETWEEN 0 AND 200"
    )
    mean_tip = compute_training_aggregate(snapshot, "avg(tip_amount)", valid_tip_filter)
    holdout = (
        predict_tips(read_table(spark, snapshot, "fact_trips")).toArrow().to_pandas()
    )
    assert holdout.predicted_tip.between(0, 200).all()
    labeled = holdout[holdout.tip_amount.between(0, 200)]
    mse = ((labeled.predicted_tip - labeled.tip_amount) ** 2).mean()
    assert math.sqrt(mse / ((mean_tip - labeled.tip_amount) ** 2).mean()) <= 0.8


@pytest.mark.parametrize(
    "predict, name",
    [(predict_durations, "predicted_minutes"), (predict_tips, "predicted_tip")],
)
def test_no_target_leakage_from_latest_batch(spark, predict, name):
    train_rows = [trip(JAN, minutes=10, tip_amount=2.0)] * 50
    unseen = {"pu_location_id": 2**31 - 1, "payment_type": None}
    holdout_rows = [
        trip(FEB, minutes=minutes, tip_amount=minutes, **unseen)
        for minutes in (1.0, 170.0)
    ]
    low, high = collect_sorted_column(
        predict(make_df(spark, train_rows + holdout_rows)), name
    )
    assert low == high and 0 < low < 15
    assert collect_sorted_column(predict(make_df(spark, holdout_rows)), name) == [
        None,
        None,
    ]


def generate_trip(rng: random.Random, **anomalies: float) -> dict:
    """Generate a realistic trip, optionally injecting anomalies into the named measurements.

    Each anomaly is a multiplier, except `tip`, which adds 100 times its value to the tip.
    """
    src = rng.randrange(1, 6)
    dst = rng.randrange(1, 6)
    miles = (1 + 2 * abs(src - dst)) * rng.lognormvariate(0, 0.1)
    minutes = 4 * miles * rng.lognormvariate(0, 0.15)
    fare = round(3 + 2.5 * miles + 0.3 * minutes, 2) * anomalies.get("fare", 1)
    tip = round(fare * rng.choice((0, 0.15, 0.2)), 2) + 100 * anomalies.get("tip", 0)
    return trip(
        pickup=at("2026-01-01") + timedelta(minutes=rng.randrange(40_000)),
        minutes=minutes * anomalies.get("duration", 1),
        pu_location_id=src,
        do_location_id=dst,
        trip_distance=miles * anomalies.get("distance", 1),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=(fare + tip) * anomalies.get("total", 1),
        store_and_fwd_flag="".join(anomalies),
    )


def test_only_injected_anomalies_are_flagged_with_matching_reason(spark):
    rng = random.Random(12)
    anomalies = {"distance": 900, "duration": 70, "fare": 90, "tip": 3, "total": 3}
    rows = [generate_trip(rng) for _ in range(3000)]
    rows += [
        generate_trip(rng, **{name: anomalies[name]})
        for name in anomalies
        for _ in range(4)
    ]
    base_trip = generate_trip(rng)
    reversal = {
        name: -base_trip[name] for name in ("fare_amount", "tip_amount", "total_amount")
    }
    rows += [
        base_trip | reversal,
        base_trip | dict.fromkeys(("trip_distance", "pu_location_id")),
    ]
    rows.append(base_trip | {"tip_amount": math.nan, "store_and_fwd_flag": "tip"})

    scored = score_trips(make_df(spark, rows)).collect()
    assert len(scored) == len(rows)
    assert all(row.unusual == bool(row.store_and_fwd_flag) for row in scored)
    assert all(row.reason == row.store_and_fwd_flag for row in scored if row.unusual)
    assert max(row.score for row in scored) == MAX_SCORE


def test_trip_with_unique_route_and_tariff_is_scored_against_other_trips(spark):
    rng = random.Random(13)
    rows = [generate_trip(rng) for _ in range(1000)]
    rows.append(
        rows[0] | {"do_location_id": 9, "ratecode_id": 9, "trip_distance": 95.0}
    )
    (outlier,) = score_trips(make_df(spark, rows)).where("do_location_id = 9").collect()
    assert outlier.unusual
