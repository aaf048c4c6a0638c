"""Estimate each rate code's tariff from its trips using linear regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from farehouse.models import plausible

# A variance below this fraction of a column's mean square is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-14


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit the base fare, price per mile and price per minute for each rate code by least squares.

    Coefficients are derived from means and covariances computed in a single pass. A coefficient
    that is unidentifiable, because all trips have the same distance or speed, is set to 0.
    """
    stats = _compute_moments(trips)

    # Regress both minutes and fare on miles, then regress fare residuals on minute residuals.
    min_miles_variance = _NOISE_TOLERANCE * (stats.var_miles + stats.miles**2)
    minutes_by_miles = _slope(
        stats.cov_miles_minutes, stats.var_miles, min_miles_variance
    )
    fare_by_miles = _slope(stats.cov_miles_fare, stats.var_miles, min_miles_variance)
    residual_cov = stats.cov_minutes_fare - minutes_by_miles * stats.cov_miles_fare
    per_minute = _slope(
        residual_cov,
        stats.var_minutes - minutes_by_miles * stats.cov_miles_minutes,
        _NOISE_TOLERANCE * (stats.var_minutes + stats.minutes**2),
    )
    per_mile = fare_by_miles - per_minute * minutes_by_miles
    residual_var = (
        stats.var_fare
        - fare_by_miles * stats.cov_miles_fare
        - per_minute * residual_cov
    )
    return stats.select(
        "ratecode_id",
        "trips",
        (stats.fare - per_mile * stats.miles - per_minute * stats.minutes).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(greatest(residual_var, lit(0.0))).alias("rmse"),
    )


def _compute_moments(trips: DataFrame) -> DataFrame:
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    return (
        plausible.filter_plausible_trips(trips)
        .filter(f"ratecode_id IS NOT NULL AND {plausible.FARE_FILTER}")
        .groupBy("ratecode_id")
        .agg(
            count("*").alias("trips"),
            avg(miles).alias("miles"),
            avg(minutes).alias("minutes"),
            avg(fare).alias("fare"),
            var_pop(miles).alias("var_miles"),
            var_pop(minutes).alias("var_minutes"),
            var_pop(fare).alias("var_fare"),
            covar_pop(miles, minutes).alias("cov_miles_minutes"),
            covar_pop(miles, fare).alias("cov_miles_fare"),
            covar_pop(minutes, fare).alias("cov_minutes_fare"),
        )
    )


def _slope(covariance: Column, variance: Column, min_variance: Column) -> Column:
    return when(variance > min_variance, try_divide(covariance, variance)).otherwise(
        0.0
    )
