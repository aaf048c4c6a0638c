"""Anomaly scoring for trips, so the most extreme outliers can be reviewed first."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from farehouse.concurrency import run_concurrently
from farehouse.functions.clock import trip_duration_minutes
from farehouse.functions.money import is_finite
from farehouse.models import plausible
from farehouse.models.additive import (
    Factor,
    Regression,
    fit_additive,
    global_factor,
    compute_sufficient_stats,
)
from farehouse.models.predictions import DURATION_REGRESSION, with_predicted_minutes
from farehouse.operators.lookup import lookup
from farehouse.quality.trips import total_amount_discrepancy
from farehouse.schema import TRIP_CONTENT
from farehouse.sources.scratch import materialize

MAX_SCORE = 1000.0

_SIGNALS = ("distance", "duration", "fare", "tip", "total")
_TARIFF_COLUMN = "ratecode_id"

# Weight of the prior, in trips, when shrinking a tariff's spread toward the pooled spread.
_PRIOR_TRIP_COUNT = 100
# Added to the fare in denominators, so small amounts on very low fares are not flagged.
_SMALL_FARE = 10
# Lower bound on the spread, so deviations of a few percent are not flagged in low-variance data.
_MIN_SPREAD = 0.05
# Histogram bins for spreads are log-spaced, 5% apart.
_BIN_RATIO = 1.05
# 95% of a normal distribution lies within 1.96 standard deviations.
_ORDINARY_SHARE, _ORDINARY_DEVIATIONS = 0.95, 1.96

# Regularization shrinks rare routes toward their zone effects, and rare tariffs to the global fit.
_DISTANCE_REGRESSION = Regression(
    "distance",
    "ln(trip_distance)",
    (
        global_factor(),
        Factor("start", "pu_location_id", {"1": 5}),
        Factor("end", "do_location_id", {"1": 5}),
        Factor("route", "array(pu_location_id, do_location_id)", {"1": 0.5}),
    ),
    DURATION_REGRESSION.condition,
)
_FARE_REGRESSION = Regression(
    "fare",
    "fare_amount",
    (
        global_factor({"trip_distance": 1e-6, "minutes": 1e-6}),
        Factor("tariff", _TARIFF_COLUMN, {"1": 1, "trip_distance": 10, "minutes": 200}),
    ),
    plausible.FARE_FILTER,
)


def score_trips(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return every trip with an anomaly `score`, the `reason` for it, and an `unusual` flag.

    Five signals are scored: `distance` against the route's typical distance; `duration` against
    the prediction from distance, hour and zones; `fare` against the tariff; `tip` against the
    fare; and `total` against the sum of the charges. Each deviation is divided by an
    outlier-robust estimate of its spread within the tariff, and the score is the maximum.
    Nulls do not contribute to the score, while NaN and infinity get `MAX_SCORE`.
    Reversals are scored by absolute value, like the charges they cancel.
    """
    deviations_df = _add_codegen_barrier(_with_deviations(trips))
    reason_cases = " ".join(f"WHEN {signal} THEN '{signal}'" for signal in _SIGNALS)
    return (
        lookup(
            deviations_df,
            materialize(_smoothed_tariff_spreads(deviations_df)),
            [_TARIFF_COLUMN],
            nulls_match=True,
        )
        .withColumns(
            {signal: col(signal) / col(f"{signal}_spread") for signal in _SIGNALS}
        )
        .withColumn("worst", greatest(*_SIGNALS, lit(0.0)))
        .select(
            *TRIP_CONTENT,
            least("worst", lit(MAX_SCORE)).alias("score"),
            expr(f"CASE worst WHEN 0 THEN NULL {reason_cases} END").alias("reason"),
            (col("worst") >= threshold).alias("unusual"),
        )
    )


def _add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Break whole-stage codegen here, since the JVM does not JIT-compile oversized methods.

    Coalescing to more partitions than exist ends the codegen stage without moving any data.
    """
    return rows.coalesce(2**30)


def _with_deviations(trips: DataFrame) -> DataFrame:
    """Add a log-scale or relative deviation per signal. All models are fitted from one scan."""
    regressions = _DISTANCE_REGRESSION, DURATION_REGRESSION, _FARE_REGRESSION
    stats = compute_sufficient_stats(
        plausible.filter_plausible_trips(trips), *regressions
    )
    distance_model, duration_model, fare_model = run_concurrently(
        trips.sparkSession,
        (partial(fit_additive, stats, regression) for regression in regressions),
    )
    # An invalid distance or duration distorts the predicted fare and would flag the wrong signal.
    valid_inputs_sql = f"{plausible.DISTANCE_FILTER} AND {plausible.DURATION_FILTER}"
    expected = {
        "route_miles": when(expr(_DISTANCE_REGRESSION.condition), exp("route_miles")),
        "usual_fare": when(expr(valid_inputs_sql), col("usual_fare")),
    }
    fare = F.abs("fare_amount")
    deviations = {
        "distance": _log_ratio(
            col("trip_distance"), "route_miles", plausible.MAX_MILES
        ),
        "duration": _log_ratio(
            col("minutes"), "predicted_minutes", plausible.MAX_MINUTES
        ),
        "fare": _log_ratio(fare, "usual_fare", plausible.MAX_FARE),
        "tip": F.abs("tip_amount") / (fare + _SMALL_FARE),
        "total": F.abs(total_amount_discrepancy()) / (fare + _SMALL_FARE),
    }
    return (
        distance_model.predict(
            trips.withColumn("minutes", trip_duration_minutes()), "route_miles"
        )
        .transform(_add_codegen_barrier)
        .transform(with_predicted_minutes, duration_model)
        .transform(_add_codegen_barrier)
        .transform(fare_model.predict, "usual_fare")
        .withColumns(expected)
        .withColumns(deviations)
    )


def _smoothed_tariff_spreads(deviations_df: DataFrame) -> DataFrame:
    """Return each tariff's spreads, one column per signal, shrunk toward the pooled spread."""
    tariff_spreads_df = materialize(_estimate_robust_spreads(deviations_df))
    weighted_log_spread = zeroifnull(col("trips") * log("spread"))
    pooled_log_spread = coalesce(
        try_divide(F.sum(weighted_log_spread), F.sum("trips")), log(lit(_MIN_SPREAD))
    )
    smoothed_log_spread = (weighted_log_spread + _PRIOR_TRIP_COUNT * col("common")) / (
        col("trips") + _PRIOR_TRIP_COUNT
    )
    spread_cols = (
        exp(F.max(when(col("signal") == signal, smoothed_log_spread))).alias(
            f"{signal}_spread"
        )
        for signal in _SIGNALS
    )
    pooled_df = tariff_spreads_df.groupBy("signal").agg(
        pooled_log_spread.alias("common")
    )
    return (
        tariff_spreads_df.join(pooled_df, "signal")
        .groupBy(_TARIFF_COLUMN)
        .agg(*spread_cols)
    )


def _estimate_robust_spreads(deviations_df: DataFrame) -> DataFrame:
    """Estimate the standard deviation per tariff and signal from the 95th percentile deviation.

    The percentile comes from a histogram, which unlike a quantile sketch is row-order independent.
    """
    implied_spread = greatest(col("deviation") / _ORDINARY_DEVIATIONS, lit(_MIN_SPREAD))
    bin_position = (log(implied_spread) - math.log(_MIN_SPREAD)) / math.log(_BIN_RATIO)
    window = Window.partitionBy(_TARIFF_COLUMN, "signal")
    return (
        deviations_df.unpivot(_TARIFF_COLUMN, list(_SIGNALS), "signal", "deviation")
        .withColumn("bin", when(is_finite("deviation"), rint(bin_position).cast("int")))
        .groupBy(_TARIFF_COLUMN, "signal", "bin")
        .agg(count("bin").alias("count"))
        .withColumn("trips", F.sum("count").over(window))
        .withColumn("so_far", F.sum("count").over(window.orderBy("bin")))
        .filter(col("so_far") >= col("trips") * _ORDINARY_SHARE)
        .groupBy(_TARIFF_COLUMN, "signal", "trips")
        .agg((_MIN_SPREAD * F.pow(_BIN_RATIO, F.min("bin"))).alias("spread"))
    )


def _log_ratio(observed: Column, expected_col: str, max_value: float) -> Column:
    """Approximate the absolute log ratio with asinh, which also handles zero and negative values.

    A null expected value falls back to the observed value clamped to [0, max_value].
    """
    clamped = greatest(lit(0), least(observed, lit(max_value)))
    return F.abs(asinh(observed) - asinh(coalesce(expected_col, clamped)))
