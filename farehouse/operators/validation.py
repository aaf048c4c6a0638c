"""Trip validation: both timestamps must be non-null, and dropoff must not precede pickup.

This is the only rule applied at ingestion. Zero-length trips, negative amounts, duplicates and
pickups outside the file's month are all loaded, and `farehouse.quality` reports on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from farehouse.functions.calendar import month_from_file_name
from farehouse.schema import DROPOFF, PICKUP


def is_valid() -> Column:
    """Return a boolean column that is true for valid trips and never null."""
    return expr(
        f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL AND {DROPOFF} >= {PICKUP}"
    )


def filter_valid_trips(df: DataFrame) -> DataFrame:
    return df.filter(is_valid())


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    pickup_is_null = isnull(PICKUP)
    dropoff_is_null = isnull(DROPOFF)
    return (
        when(pickup_is_null & dropoff_is_null, "both_times_null")
        .when(pickup_is_null, "pickup_null")
        .when(dropoff_is_null, "dropoff_null")
        .when(col(DROPOFF) < col(PICKUP), "dropoff_before_pickup")
    )


def filter_rejected_trips(df: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_trips` excludes, with a `reason` column."""
    return df.filter(~is_valid()).withColumn("reason", rejection_reason())


def count_valid(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count `total_rows` and `valid_rows` per group in one pass over the two timestamp columns."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("total_rows"), count_if(is_valid()).alias("valid_rows")
    )


def filter_monthly_files(listing: DataFrame) -> DataFrame:
    """Filter a directory listing to monthly files by `object_key`, and add `file_month`."""
    files_df = listing.withColumn("file_month", month_from_file_name("object_key"))
    return files_df.filter(col("file_month").isNotNull())


def compute_validation_stats(raw_df: DataFrame, listing: DataFrame) -> DataFrame:
    """Return row counts and a `passed` flag for each monthly file.

    A file fails only if it has rows and none are valid. Empty files do not appear in `raw_df`, so
    the listing is needed to report them.
    """
    listed_months_df = filter_monthly_files(listing).select("file_month")
    counts_df = (
        count_valid(raw_df, "file_month")
        .join(listed_months_df, "file_month", "full")
        .fillna(0)
    )
    return counts_df.withColumn(
        "passed", (col("valid_rows") > 0) | (col("total_rows") == 0)
    )
