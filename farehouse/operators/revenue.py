"""Aggregate trips, revenue, average tip and passengers by day, vendor and payment type.

Trips are pre-aggregated by their numeric codes before joining the dimension tables. Individual
trips are never joined or shuffled, so skew toward one vendor adds no cost. The result is the same
as joining first: a code with two dimension rows counts its trips twice, and codes with the same
label are merged into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from farehouse.functions.calendar import day_of
from farehouse.functions.money import money_sum
from farehouse.operators.lookup import lookup
from farehouse.schema import LABELS, MART_KEYS, MART_MEASURES, PICKUP, Columns

UNKNOWN_LABEL = "Unknown"

# The mart's measures in additive form. An average is not additive, so it is kept as sum and count.
SUBTOTALS_SCHEMA: Columns = {
    "trips": "bigint",
    "revenue": "double",
    "tips": "double",
    "tipped_trips": "bigint",
    "passengers": "bigint",
}


def with_labels(
    trips: DataFrame, vendors: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Add `vendor_name` and `payment_type_desc`, which are null for null or unknown codes."""
    with_vendor_df = lookup(
        trips, vendors.select("vendor_id", "vendor_name"), ["vendor_id"]
    )
    payment_labels_df = payment_types.select("payment_type", "payment_type_desc")
    return lookup(with_vendor_df, payment_labels_df, ["payment_type"])


def aggregate_subtotals_by_code(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Compute subtotals by `group_cols`, pickup date, vendor and payment type. Supports streams."""
    pickup_date = day_of(PICKUP).alias("pickup_date")
    return trips.groupBy(*group_cols, pickup_date, "vendor_id", "payment_type").agg(
        count("*").alias("trips"),
        money_sum("total_amount").alias("revenue"),
        money_sum("tip_amount").alias("tips"),
        count("tip_amount").alias("tipped_trips"),
        F.sum("passenger_count").alias("passengers"),
    )


def label_subtotals(
    subtotals: DataFrame, vendors: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Join both dimensions. No side grows with trip volume, so Spark chooses the join strategy."""
    return subtotals.join(vendors, "vendor_id", "left").join(
        payment_types, "payment_type", "left"
    )


def build_subtotal_aggregates() -> list[Column]:
    """Build the aggregates that roll up `SUBTOTALS_SCHEMA` columns to a coarser grain."""
    return [
        (money_sum(name) if sql_type == "double" else F.sum(name)).alias(name)
        for name, sql_type in SUBTOTALS_SCHEMA.items()
    ]


def with_measures(subtotals: DataFrame) -> DataFrame:
    """Derive the mart's four measures from the subtotals, replacing null and NaN with 0."""
    measures = {
        "total_trips": col("trips"),
        "total_revenue": col("revenue"),
        "avg_tip": try_divide("tips", "tipped_trips"),
        "total_passengers": col("passengers"),
    }
    return subtotals.withColumns(measures).fillna(0, list(measures))


def fill_missing_labels(df: DataFrame) -> DataFrame:
    """Replace null labels with 'Unknown'."""
    return df.fillna(UNKNOWN_LABEL, list(LABELS))


def build_mart_rows(labelled_subtotals: DataFrame, *group_cols: str) -> DataFrame:
    """Build mart rows, filling null labels after grouping so a literal 'Unknown' stays separate."""
    totals = labelled_subtotals.groupBy(*group_cols, *MART_KEYS).agg(
        *build_subtotal_aggregates()
    )
    return fill_missing_labels(with_measures(totals)).select(
        *group_cols, *MART_KEYS, *MART_MEASURES
    )


def compute_daily_revenue(
    trips: DataFrame,
    vendors: DataFrame,
    payment_types: DataFrame,
    group_cols: Sequence[str] = ("partition_date",),
) -> DataFrame:
    """Aggregate trips to one row per batch, pickup date, vendor name and payment description.

    Trips are attributed to their pickup date, even when it falls outside the batch's month.
    """
    return build_mart_rows(
        label_subtotals(
            aggregate_subtotals_by_code(trips, *group_cols), vendors, payment_types
        ),
        *group_cols,
    )
