"""Filter and count batches. A batch is all the rows from one monthly source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from farehouse.functions.calendar import month_start
from farehouse.months import Month, Months, normalize_months
from farehouse.session import create_local_df


def filter_batches(
    df: DataFrame, months: Months, column: str = "partition_date"
) -> DataFrame:
    """Filter to the given batches with a predicate that allows partition and row group pruning."""
    return df.filter(
        col(column).isin([month.start for month in normalize_months(months)])
    )


def get_distinct_months(df: DataFrame, column: str = "partition_date") -> list[Month]:
    """Return a column's distinct months, oldest first. Cardinality is low enough to collect."""
    return normalize_months(row[0] for row in df.select(column).distinct().collect())


def create_batches_df(spark: SparkSession, months: Months) -> DataFrame:
    """Create a DataFrame with one row per month, with its first day as `partition_date`."""
    rows = [(month.start,) for month in normalize_months(months)]
    return create_local_df(spark, rows, {"partition_date": "date"})


def count_rows_per_batch(df: DataFrame, count_col: str) -> DataFrame:
    """Count the rows per `partition_date` into the column `count_col`."""
    return df.groupBy("partition_date").agg(count("*").alias(count_col))


def with_batch_counts(batches_df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add each table's row count for the matching `partition_date`, defaulting to 0."""
    for name, df in tables.items():
        batches_df = batches_df.join(
            count_rows_per_batch(df, name), "partition_date", "left"
        )
    return batches_df.fillna(0, list(tables))


def with_partition_date(runs: DataFrame) -> DataFrame:
    """Add the `partition_date` each run loads: its `logical_date` truncated to the month."""
    return runs.withColumn("partition_date", month_start("logical_date"))
