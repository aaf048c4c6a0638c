"""The labels that a new warehouse starts with unless it is given others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse import schema
from farehouse.session import create_local_df

# Meter vendors and payment types from the trip record data dictionary.
STANDARD_VENDORS = (
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
)
STANDARD_PAYMENT_TYPES = (
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
)


def standard_vendors(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, STANDARD_VENDORS, schema.VENDORS)


def standard_payment_types(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, STANDARD_PAYMENT_TYPES, schema.PAYMENT_TYPES)
