"""Data quality checks for issues in loaded trips that validation does not catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from farehouse.functions.calendar import day_of, month_id, month_index
from farehouse.functions.money import finite_sum, is_finite, revenue
from farehouse.schema import CHARGES, DROPOFF, PICKUP, ROUTE


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by batch and pickup month, with the arrival lag in months."""
    months_late = month_index("partition_date") - month_index("day")
    batch_rows = F.sum("trips").over(Window.partitionBy("partition_date"))
    return (
        trips.groupBy("partition_date", day_of(PICKUP).alias("day"))
        .agg(count("*").alias("trips"), finite_sum("total_amount").alias("amount"))
        .withColumns({"pickup_month": month_id("day"), "months_late": months_late})
        .groupBy("partition_date", "pickup_month", "months_late")
        .agg(F.sum("trips").alias("trips"), revenue("amount").alias("revenue"))
        .withColumn("batch_share", col("trips") / batch_rows)
    )


def check_dimension_codes(
    trips: DataFrame, vendors: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Return the referential integrity status of every code in the trips or the dimensions.

    `extra_rows` is the number of trips the mart overcounts due to duplicate dimension keys.
    """
    trip_codes = (
        trips.groupBy(col("vendor_id").alias("vendor"), "payment_type")
        .agg(count("*").alias("trips"))
        .unpivot("trips", ["vendor", "payment_type"], "dimension", "code")
    )
    vendor_codes = vendors.select(lit("vendor"), "vendor_id", "vendor_name")
    payment_codes = payment_types.select(
        lit("payment_type"), "payment_type", "payment_type_desc"
    )
    dimension_codes = vendor_codes.union(payment_codes).toDF(
        "dimension", "code", "label"
    )
    status = (
        when(isnull("code"), "null_code")
        .when(col("dimension_rows") == 0, "unmatched")
        .when(col("dimension_rows") > 1, "repeated")
        .when(col("trips") == 0, "unused")
        .when(col("labels") == 0, "unlabelled")
        .otherwise("ok")
    )
    extra_rows = expr("IF(status = 'repeated', trips * (dimension_rows - 1), 0)")
    return (
        trip_codes.unionByName(dimension_codes, allowMissingColumns=True)
        .groupBy("dimension", "code")
        .agg(
            zeroifnull(F.sum("trips")).alias("trips"),
            count_if(isnull("trips")).alias("dimension_rows"),
            count("label").alias("labels"),
        )
        .withColumn("status", status)
        .withColumn("extra_rows", extra_rows)
        .drop("labels")
    )


def total_amount_discrepancy() -> Column:
    """Return the billed total minus the sum of the trip's finite charges."""
    charges_sql = " + ".join(
        f"IF(abs({name}) < double('infinity'), {name}, 0)" for name in CHARGES
    )
    return expr(f"total_amount - ({charges_sql})")


def check_fare_totals(trips: DataFrame) -> DataFrame:
    """Count trips billed at least a cent above or below their charges, per batch and vendor."""
    # Rounding a double is slow, so skip it for the majority of trips, whose gap rounds to 0.
    rounded_gap = expr("IF(abs(gap) < 0.004, 0D, round(gap, 2))")
    return (
        trips.withColumn(
            "gap", when(is_finite("total_amount"), total_amount_discrepancy())
        )
        .withColumn("gap", rounded_gap)
        .withColumn("size", F.abs("gap"))
        .groupBy("partition_date", "vendor_id")
        .agg(
            count("*").alias("trips"),
            count_if(isnull("gap")).alias("unchecked_trips"),
            count_if(col("gap") > 0).alias("over_trips"),
            count_if(col("gap") < 0).alias("under_trips"),
            revenue("size").alias("gap_total"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match reversals to charges for the same trip with the opposite amount.

    Charges and reversals are counted rather than paired, so duplicates add no output rows.
    """
    total = col("total_amount")
    return (
        trips.filter(is_finite("total_amount") & (total != 0))
        .groupBy("vendor_id", PICKUP, DROPOFF, *ROUTE, F.abs(total).alias("amount"))
        .agg(
            count_if(total > 0).alias("charges"), count_if(total < 0).alias("reversals")
        )
        .filter("reversals > 0")
        .withColumn("unmatched_reversals", expr("greatest(reversals - charges, 0)"))
    )
