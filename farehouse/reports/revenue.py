"""Revenue over time, by vendor and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, rank, unix_date, when

from farehouse.functions.calendar import day_of, month_id, month_index
from farehouse.functions.money import finite_sum, revenue
from farehouse.operators.revenue import (
    build_subtotal_aggregates,
    fill_missing_labels,
    label_subtotals,
    aggregate_subtotals_by_code,
    with_measures,
)
from farehouse.schema import LABELS, MART_MEASURES, PICKUP


def revenue_rollup(
    trips_df: DataFrame, vendors_df: DataFrame, payment_types_df: DataFrame
) -> DataFrame:
    """Roll up mart measures by pickup month, vendor and payment type, including all subtotals.

    `grain` identifies each row's grouping level. The average tip is per trip at every level.
    """
    group_keys = ("pickup_month", *LABELS)
    subtotals_df = fill_missing_labels(
        label_subtotals(
            aggregate_subtotals_by_code(trips_df), vendors_df, payment_types_df
        )
    )
    # A zero-trip placeholder row ensures a grand total even when the input is empty.
    placeholder_df = trips_df.sparkSession.sql("VALUES (0L) AS nothing(trips)")
    grain = (
        when(grouping("pickup_month") == 1, "all")
        .when(grouping("vendor_name") == 1, "month")
        .when(grouping("payment_type_desc") == 1, "vendor")
        .otherwise("payment")
    )
    totals_df = (
        subtotals_df.withColumn("pickup_month", month_id("pickup_date"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(grain.alias("grain"), *build_subtotal_aggregates())
        .filter("trips > 0 OR grain = 'all'")
    )
    return with_measures(totals_df).select("grain", *group_keys, *MART_MEASURES)


def compute_vendor_daily_totals(trips_df: DataFrame) -> DataFrame:
    """Compute trip count and revenue per vendor and pickup date."""
    return trips_df.groupBy("vendor_id", day_of(PICKUP).alias("pickup_date")).agg(
        count("*").alias("trips"), revenue().alias("revenue")
    )


def compute_rolling_totals(trips_df: DataFrame) -> DataFrame:
    """Compute daily revenue per vendor with rolling seven-calendar-day and month-to-date totals."""
    epoch_day = unix_date("pickup_date")
    seven_day_window = (
        Window.partitionBy("vendor_id").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "vendor_id", month_id("pickup_date")
    ).orderBy(epoch_day)
    return compute_vendor_daily_totals(trips_df).withColumns(
        {
            "revenue_7_days": F.round(F.sum("revenue").over(seven_day_window), 2),
            "revenue_month_to_date": F.round(
                F.sum("revenue").over(month_to_date_window), 2
            ),
        }
    )


def compute_vendor_shares(trips_df: DataFrame) -> DataFrame:
    """Compute revenue, share, rank and previous month's revenue per vendor and pickup month."""
    month_window = Window.partitionBy("pickup_month")
    month_total = F.round(F.sum("revenue").over(month_window), 2)
    prev_month_window = (
        Window.partitionBy("vendor_id").orderBy("month_index").rangeBetween(-1, -1)
    )
    return (
        trips_df.groupBy("vendor_id", day_of(PICKUP).alias("day"))
        .agg(count("*").alias("trips"), finite_sum("total_amount").alias("amount"))
        .withColumns(
            {"pickup_month": month_id("day"), "month_index": month_index("day")}
        )
        .groupBy("pickup_month", "month_index", "vendor_id")
        .agg(F.sum("trips").alias("trips"), revenue("amount").alias("revenue"))
        .withColumns(
            {
                "revenue_share": when(month_total > 0, col("revenue") / month_total),
                "revenue_rank": rank().over(month_window.orderBy(desc("revenue"))),
                "previous_revenue": F.max("revenue").over(prev_month_window),
            }
        )
        .drop("month_index")
    )
