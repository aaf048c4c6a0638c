"""Plausible value ranges for filtering training data. The filters also reject null and NaN."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.clock import trip_duration_minutes

MAX_MILES = 100
MAX_MINUTES = 180
MAX_FARE = 500
MAX_TIP = 200

DISTANCE_FILTER = f"trip_distance > 0 AND trip_distance <= {MAX_MILES}"
DURATION_FILTER = f"minutes > 0 AND minutes <= {MAX_MINUTES}"
FARE_FILTER = f"fare_amount > 0 AND fare_amount <= {MAX_FARE}"
TIP_FILTER = f"tip_amount >= 0 AND tip_amount <= {MAX_TIP}"


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add the duration as `minutes` and keep trips with a plausible distance and duration."""
    return trips.withColumn("minutes", trip_duration_minutes()).filter(
        f"{DISTANCE_FILTER} AND {DURATION_FILTER}"
    )
