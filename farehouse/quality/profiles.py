"""Column profiles of raw files and distribution drift between consecutive files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
)

from farehouse import schema
from farehouse.functions.money import finite_or_null, is_finite, revenue
from farehouse.operators.validation import rejection_reason, filter_valid_trips
from farehouse.sources.scratch import materialize

CODE_COLUMNS = tuple(
    name for name, dtype in schema.RAW.items() if dtype in ("int", "bigint")
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `file_month`, `column_name` and `value`. The columns must share a type."""
    column_name = lit(list(columns))[col("position")].alias("column_name")
    return (
        raw.select("file_month", posexplode(array(*columns)).alias("position", "value"))
        .groupBy("file_month", "position", "value")
        .count()
        .select("file_month", column_name, "value", "count")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and the finite min/max per file and raw column.

    Columns are grouped by type, so values are compared without casting to string and each column
    is read once.
    """
    numeric_exprs = {
        ("int", "bigint"): col("value"),
        ("double",): finite_or_null("value"),
        ("timestamp_ntz",): lit(None),
        ("string",): lit(None),
    }
    profiles = [
        value_counts(
            raw, [name for name, dtype in schema.RAW.items() if dtype in dtypes]
        )
        .groupBy("file_month", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            expr("sum(IF(value IS NULL, count, 0))").alias("null_rows"),
            count("value").alias("distinct_values"),
            F.min(numeric_expr.cast("double")).alias("min_value"),
            F.max(numeric_expr.cast("double")).alias("max_value"),
        )
        for dtypes, numeric_expr in numeric_exprs.items()
    ]
    return reduce(DataFrame.union, profiles)


def file_drift(raw: DataFrame, columns: Sequence[str] = CODE_COLUMNS) -> DataFrame:
    """Measure each code column's distribution drift from the previous file.

    `distance` is the total variation distance, from 0 to 1. Null is treated as its own category.
    """
    counts = materialize(value_counts(raw, columns))
    month_window = Window.partitionBy("column_name").orderBy("file_month")
    file_totals = (
        counts.groupBy("file_month", "column_name")
        .agg(F.sum("count").alias("file_rows"))
        .withColumn("earlier", lag("file_month").over(month_window))
        .withColumn("later", lead("file_month").over(month_window))
    )
    # Emit each file's shares twice: for its own comparison and as the next file's baseline.
    shares = counts.join(file_totals, ["file_month", "column_name"]).selectExpr(
        "column_name",
        "value",
        """stack(2, file_month, earlier, count / file_rows, 0D,
                    later, file_month, 0D, count / file_rows)
           AS (file_month, previous_month, share, previous_share)""",
    )
    comparison_keys = ("file_month", "column_name", "previous_month")
    return (
        shares.dropna(subset=["file_month", "previous_month"])
        .groupBy(*comparison_keys, "value")
        .agg(
            F.sum("share").alias("share"),
            F.sum("previous_share").alias("previous_share"),
        )
        .groupBy(*comparison_keys)
        .agg(
            expr("sum(abs(share - previous_share)) / 2 AS distance"),
            expr("count_if(previous_share = 0) AS new_values"),
            expr("count_if(share = 0) AS lost_values"),
        )
    )


def compute_rejected_revenue(raw: DataFrame) -> DataFrame:
    """Aggregate the rows and revenue rejected by validation, per file, vendor and reason.

    `vendor_share` is their fraction of the vendor's rows in the file, which helps identify vendors
    with faulty meters.
    """
    vendor = col("vendorid").alias("vendor_id")
    reason = rejection_reason().alias("reason")
    vendor_rows = F.sum("rejected_rows").over(
        Window.partitionBy("file_month", "vendor_id")
    )
    return (
        raw.groupBy("file_month", vendor, reason)
        .agg(count("*").alias("rejected_rows"), revenue().alias("rejected_revenue"))
        .withColumn("vendor_share", col("rejected_rows") / vendor_rows)
        .filter("reason IS NOT NULL")
    )


def compute_amount_quantiles(raw: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of `total_amount` for valid trips, per file and payment type.

    Quantiles are approximated with mergeable sketches. Each is an observed amount with a rank
    error of at most 0.05%.
    """
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        filter_valid_trips(raw)
        .filter(is_finite("total_amount"))
        .groupBy("file_month", "payment_type")
        .agg(count("*").alias("trips"), quantiles.alias("at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )
