"""Gap and anomaly detection for daily trip volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    explode,
    lag,
    last_day,
    sequence,
    when,
)

from farehouse.functions.calendar import day_of
from farehouse.schema import PICKUP


def build_date_spine(trips: DataFrame) -> DataFrame:
    """Return one `pickup_date` row per day, from the first batch month through the last."""
    days = sequence(F.min("partition_date"), last_day(F.max("partition_date")))
    return trips.agg(days.alias("days")).select(explode("days").alias("pickup_date"))


def find_vendor_gaps(trips: DataFrame) -> DataFrame:
    """Find date ranges with no trips between each vendor's first and last active days."""
    active_days = (
        trips.select("vendor_id", day_of(PICKUP).alias("pickup_date"))
        .dropna()
        .distinct()
        .join(build_date_spine(trips), "pickup_date")
    )
    prev_date = lag("pickup_date").over(
        Window.partitionBy("vendor_id").orderBy("pickup_date")
    )
    return active_days.select(
        "vendor_id",
        date_add(prev_date, 1).alias("gap_start"),
        date_sub("pickup_date", 1).alias("gap_end"),
        (datediff("pickup_date", prev_date) - 1).alias("gap_days"),
    ).filter("gap_days > 0")


def detect_volume_anomalies(
    trips: DataFrame, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare daily trip counts with the same weekday's median over the previous four weeks.

    A count below `low` times that baseline suggests a missing load; a count above `high` times
    the baseline suggests a duplicate load.
    """
    counts = trips.groupBy(day_of(PICKUP).alias("pickup_date")).agg(
        count("*").alias("trips")
    )
    weekday_window = Window.partitionBy(dayofweek("pickup_date")).orderBy("pickup_date")
    num_days, total_trips, min_trips, max_trips = (
        agg_func("trips").over(weekday_window.rowsBetween(-4, -1))
        for agg_func in (count, F.sum, F.min, F.max)
    )
    alert = (
        when(col("trips") < col("baseline") * low, "low")
        .when(col("trips") > col("baseline") * high, "high")
        .otherwise("none")
    )
    return (
        build_date_spine(trips)
        .join(counts, "pickup_date", "left")
        .fillna(0)
        .withColumn(
            "baseline", when(num_days == 4, (total_trips - min_trips - max_trips) / 2)
        )
        .withColumn("alert", alert)
    )
