"""Preview the impact of corrected versions of monthly files before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag, least, when

from farehouse import schema
from farehouse.functions.calendar import day_of
from farehouse.functions.identity import DIGEST_COLUMNS, digest
from farehouse.functions.money import finite_sum, revenue
from farehouse.operators.batches import get_distinct_months, filter_batches
from farehouse.operators.lookup import lookup
from farehouse.operators.validation import filter_valid_trips
from farehouse.sources.scratch import materialize

_VERSION_KEYS = ("file_month", "delivered_at")


def diff_deliveries(raw: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Count the rows each delivery keeps, adds and removes versus its month's previous version.

    Each version is used in at most two comparisons: with its predecessor and with its successor.
    All comparisons share one shuffle of row digests, and months with no redelivery are not read.
    """
    delivery_window = Window.partitionBy("file_month").orderBy("delivered_at")
    comparisons = materialize(
        redeliveries.select(*_VERSION_KEYS)
        .distinct()
        .withColumn("previous", lag("delivered_at").over(delivery_window))
        .selectExpr(
            "file_month",
            "delivered_at AS comparison",
            "stack(2, delivered_at, true, previous, false) AS (delivered_at, is_new)",
        )
    )
    versions = _union_versions(
        filter_batches(
            raw, get_distinct_months(comparisons, "file_month"), "file_month"
        ),
        redeliveries,
    )
    digests = versions.select(*_VERSION_KEYS, *digest(schema.RAW))
    return (
        lookup(digests, comparisons, _VERSION_KEYS, "inner", nulls_match=True)
        .groupBy("file_month", "comparison", *DIGEST_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy("file_month", col("comparison").alias("delivered_at"))
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(least("before", "after")).alias("kept_rows"),
        )
        .selectExpr(
            "*",
            "rows_after - kept_rows AS added_rows",
            "rows_before - kept_rows AS removed_rows",
        )
    )


def find_restated_days(raw: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Find the daily vendor totals changed by applying each month's latest usable version."""
    keys = [
        day_of(schema.PICKUP).alias("pickup_date"),
        col("vendorid").alias("vendor_id"),
    ]
    subtotals = (
        filter_valid_trips(_union_versions(raw, redeliveries))
        .groupBy(*_VERSION_KEYS, *keys)
        .agg(count("*").alias("trips"), finite_sum("total_amount").alias("amount"))
        .withColumn(
            "latest", F.max("delivered_at").over(Window.partitionBy("file_month"))
        )
    )
    is_original = isnull("delivered_at")
    is_latest = col("delivered_at").eqNullSafe(col("latest"))
    return (
        subtotals.withColumns(
            {
                "old": when(is_original, col("amount")),
                "new": when(is_latest, col("amount")),
            }
        )
        .groupBy("pickup_date", "vendor_id")
        .agg(
            F.sum(when(is_original, col("trips")).otherwise(0)).alias("trips_before"),
            F.sum(when(is_latest, col("trips")).otherwise(0)).alias("trips_after"),
            revenue("old").alias("revenue_before"),
            revenue("new").alias("revenue_after"),
        )
        .filter("trips_before <> trips_after OR revenue_before <> revenue_after")
    )


def _union_versions(raw: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Union the original files, which get a null `delivered_at`, with their redeliveries."""
    return raw.unionByName(redeliveries, allowMissingColumns=True)
