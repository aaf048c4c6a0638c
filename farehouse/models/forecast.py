"""Forecast next month's daily revenue per vendor from weekday levels and a linear trend."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, expr, lit, sequence

from farehouse.functions.calendar import month_start
from farehouse.months import Month
from farehouse.operators.batches import get_distinct_months
from farehouse.reports.revenue import compute_vendor_daily_totals
from farehouse.session import create_empty_df

_WEEKDAYS = range(7)
_RESULT_SCHEMA = {
    "vendor_id": "int",
    "forecast_date": "date",
    "forecast_revenue": "double",
    "history_days": "int",
}


def forecast_revenue(trips: DataFrame) -> DataFrame:
    """Return a least-squares forecast per vendor and day for the month after the latest batch.

    The history covers every day of the loaded months; days without trips count as zero revenue.
    Centring time on each weekday's mean makes it orthogonal to the weekday levels, so each level
    is a simple mean, the slope is a single sum, and days without trips need no rows.
    """
    months = get_distinct_months(trips)
    if not months:
        return create_empty_df(trips.sparkSession, _RESULT_SCHEMA)
    start_date = months[0].start
    history = [day for month in months for day in _dates_in_month(month)]
    day_offsets = [
        [(day - start_date).days for day in history if day.weekday() == w]
        for w in _WEEKDAYS
    ]
    mean_offsets = [fmean(days) for days in day_offsets]
    sum_squares = sum(
        (offset - mean) ** 2
        for days, mean in zip(day_offsets, mean_offsets)
        for offset in days
    )

    def centre_date(date_col: str) -> Column:
        return (
            datediff(date_col, lit(start_date)) - lit(mean_offsets)[F.weekday(date_col)]
        )

    levels = [
        expr(f"sum(IF(weekday(pickup_date) = {weekday}, revenue, 0)) / {len(days)}")
        for weekday, days in enumerate(day_offsets)
    ]
    horizon = _dates_in_month(months[-1].plus(1))
    level = col("levels")[F.weekday("forecast_date")]
    return (
        compute_vendor_daily_totals(trips.filter("vendor_id IS NOT NULL"))
        .filter(month_start("pickup_date").isin([month.start for month in months]))
        .groupBy("vendor_id")
        .agg(
            array(*levels).alias("levels"),
            (F.sum(col("revenue") * centre_date("pickup_date")) / sum_squares).alias(
                "slope"
            ),
        )
        .withColumn(
            "forecast_date", explode(sequence(lit(horizon[0]), lit(horizon[-1])))
        )
        .withColumn(
            "forecast_revenue", level + col("slope") * centre_date("forecast_date")
        )
        .withColumn("history_days", lit(len(history)))
        .select(*_RESULT_SCHEMA)
    )


def _dates_in_month(month: Month) -> list[date]:
    num_days = (month.plus(1).start - month.start).days
    return [month.start + timedelta(days=offset) for offset in range(num_days)]
