"""Estimate the typical fare range of each pickup zone using sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.functions.money import is_finite
from farehouse.sources.scratch import ScratchSpace, materialize

_ZONE_COLUMN = "pu_location_id"
_RESULT_COLUMNS = (
    _ZONE_COLUMN,
    "trips",
    "kept_trips",
    "rounds",
    "mean_fare",
    "min_fare",
    "max_fare",
)

# Prevents rounding error from dropping a fare that lies exactly on the threshold.
_TOLERANCE = 0.000001


def clip_fares(
    trips: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Return per-zone fare statistics after iteratively removing outliers by sigma clipping.

    Trips are scanned once and aggregated to counts per zone and fare. The retained fares always
    form a range, so an iteration only updates its bounds, and only for zones not yet converged.
    """
    if num_stddevs < 1:
        raise ValueError("below one deviation, a pass could discard every fare")
    is_inlier = (
        F.abs(col("fare") - col("mean_fare"))
        <= num_stddevs * col("deviation") + _TOLERANCE
    )
    with ScratchSpace(trips.sparkSession) as scratch:
        fare_counts = scratch.keep(
            trips.filter(f"{_ZONE_COLUMN} IS NOT NULL AND fare_amount > 0")
            .filter(is_finite("fare_amount"))
            .groupBy(_ZONE_COLUMN, col("fare_amount").alias("fare"))
            .count()
        )
        unclipped = _compute_fare_stats(fare_counts).selectExpr(
            "*", "kept_trips AS trips", "0 AS rounds"
        )
        zone_stats = scratch.keep(unclipped)
        for iteration in range(max_iterations):
            is_active = col("rounds") == iteration
            if zone_stats.filter(is_active).isEmpty():
                break
            inliers = (
                fare_counts.join(zone_stats.filter(is_active), _ZONE_COLUMN)
                .filter(
                    col("fare").between(col("min_fare"), col("max_fare")) & is_inlier
                )
                .selectExpr(
                    _ZONE_COLUMN, "fare", "count", "trips", "kept_trips AS before"
                )
            )
            rounds = expr(f"{iteration} + int(kept_trips < before)")
            clipped = _compute_fare_stats(inliers, "trips", "before").withColumn(
                "rounds", rounds
            )
            zone_stats = scratch.keep(
                zone_stats.filter(~is_active).unionByName(clipped.drop("before")),
                replacing=zone_stats,
            )
        return materialize(zone_stats.select(*_RESULT_COLUMNS))


def _compute_fare_stats(fare_counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute per-zone fare stats, using two-pass variance to avoid cancellation on huge fares."""
    means = fare_counts.groupBy(_ZONE_COLUMN).agg(
        expr("sum(fare * count) / sum(count) AS mean_fare")
    )
    return (
        fare_counts.join(means, _ZONE_COLUMN)
        .groupBy(_ZONE_COLUMN, "mean_fare", *passthrough_cols)
        .agg(
            F.sum("count").alias("kept_trips"),
            expr(
                "sqrt(sum(count * pow(fare - mean_fare, 2)) / sum(count)) AS deviation"
            ),
            F.min("fare").alias("min_fare"),
            F.max("fare").alias("max_fare"),
        )
    )
