"""Traffic reports: zone flows, demand and trip concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window, zeroifnull

from farehouse.functions.calendar import day_of
from farehouse.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    floor_to_interval,
    to_micros,
)
from farehouse.functions.money import finite_sum, revenue
from farehouse.schema import DROPOFF, PICKUP


def compute_hourly_flows(trips_df: DataFrame) -> DataFrame:
    """Compute hourly pickups and dropoffs per zone, attributing revenue to the pickup."""
    pickups_df = trips_df.select("pu_location_id", PICKUP, lit(True), "total_amount")
    dropoffs_df = trips_df.select("do_location_id", DROPOFF, lit(False), lit(0.0))
    return (
        pickups_df.union(dropoffs_df)
        .toDF("location_id", "at", "is_pickup", "amount")
        .filter("location_id IS NOT NULL")
        .groupBy(
            "location_id",
            floor_to_interval(to_micros("at"), MICROS_PER_HOUR).alias("hour"),
        )
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
            revenue("amount").alias("revenue"),
        )
        .select(
            "location_id",
            from_micros(col("hour")).alias("hour_start"),
            "pickups",
            "dropoffs",
            (col("dropoffs") - col("pickups")).alias("net_arrivals"),
            "revenue",
        )
    )


def compute_sliding_demand(
    trips_df: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> DataFrame:
    """Compute pickups and revenue per zone over sliding windows.

    Revenue is left unrounded so that partial results can be summed.
    """
    return (
        trips_df.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", window(PICKUP, window_duration, slide_duration))
        .agg(count("*").alias("trips"), finite_sum("total_amount").alias("revenue"))
        .selectExpr(
            "pu_location_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "trips",
            "revenue",
        )
    )


def compute_peak_concurrency(trips_df: DataFrame) -> DataFrame:
    """Compute each vendor's daily peak of concurrent trips and when it was first reached.

    Concurrency is measured at pickup times. A single running sum over all of a vendor's pickups
    and dropoffs would run in one task, so it is computed hierarchically: over timestamps within
    each minute, then minutes within each day, then days. Each interval is reduced to its net
    `change` and its local peak `level`.
    """
    events_expr = f"stack(2, {PICKUP}, 1, {DROPOFF}, -1) AS (time, change)"
    events_df = (
        trips_df.filter(col(DROPOFF) > col(PICKUP))
        .selectExpr("vendor_id", events_expr)
        .groupBy("vendor_id", to_micros("time").alias("start"))
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("has_pickup"))
        .selectExpr("*", "IF(has_pickup, change, NULL) AS level", "start AS reached_at")
    )
    daily_df = _merge_intervals(
        _merge_intervals(events_df, MICROS_PER_MINUTE), MICROS_PER_DAY
    )
    peak_at = from_micros(col("reached_at"))
    return (
        _with_cumulative_offset(daily_df, "vendor_id")
        .filter("level IS NOT NULL")
        .select("vendor_id", day_of(peak_at), "level", peak_at)
        .toDF("vendor_id", "pickup_date", "peak_trips", "peak_at")
    )


def _merge_intervals(intervals_df: DataFrame, period_micros: int) -> DataFrame:
    """Aggregate intervals into fixed-length periods, each with its net change and earliest peak."""
    bucketed_df = intervals_df.withColumn(
        "period", floor_to_interval(col("start"), period_micros)
    )
    peak_level = F.max("level").over(Window.partitionBy("vendor_id", "period"))
    return (
        _with_cumulative_offset(bucketed_df, "vendor_id", "period")
        .withColumn("reached_at", when(col("level") == peak_level, col("reached_at")))
        .groupBy("vendor_id", "period")
        .agg(F.sum("change"), F.max("level"), F.min("reached_at"))
        .toDF("vendor_id", "start", "change", "level", "reached_at")
    )


def _with_cumulative_offset(
    intervals_df: DataFrame, *partition_columns: str
) -> DataFrame:
    """Offset each interval's `level` by the net `change` of earlier intervals in its partition."""
    ordered_window = Window.partitionBy(*partition_columns).orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return intervals_df.withColumn(
        "level", col("level") + zeroifnull(F.sum("change").over(preceding_window))
    )
