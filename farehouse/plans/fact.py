"""Load monthly partitions from staging into the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farehouse.functions.calendar import file_name, month_id, next_month, partition_name
from farehouse.months import Month, Months, normalize_months
from farehouse.operators.batches import (
    get_distinct_months,
    with_batch_counts,
    with_partition_date,
)
from farehouse.plans.audit import log_batch_counts, log_loads, unlogged_runs
from farehouse.plans.staging import Scope
from farehouse.quality.layers import count_differences
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse


def load_fact(
    warehouse: Warehouse, months: Months, run_id: str, *, audit: Scope = "batch"
) -> None:
    """Overwrite the given fact partitions from staging and record each load in the audit log.

    Rows are copied unchanged except for a new `load_date`. Missing partitions are created, and
    months with no staged rows are emptied. With `audit="table"`, audit entries count the entire
    staging table.
    """
    if months := normalize_months(months):
        overwrite_fact_partitions(
            warehouse,
            _read_staging(warehouse, months),
            dict.fromkeys(months, run_id),
            audit,
        )


def overwrite_fact_partitions(
    warehouse: Warehouse,
    trips: DataFrame,
    run_ids: Mapping[Month, str],
    audit: Scope = "batch",
) -> None:
    """Overwrite each month in `run_ids` with its `trips`, then log the run unless it is a retry."""
    new_runs = unlogged_runs(warehouse, run_ids, trips, audit)
    warehouse.fact.replace(trips, run_ids)
    log_loads(warehouse, new_runs, audit)


def load_requested_runs(warehouse: Warehouse, requests: DataFrame) -> None:
    """Process fact load requests, each with a `run_id` and a `logical_date` in the target month.

    Each month is copied once, even if several runs request it. Every run gets an audit entry.
    """
    runs_df = with_partition_date(requests)
    if months := get_distinct_months(runs_df):
        warehouse.fact.replace(_read_staging(warehouse, months), months)
        log_batch_counts(warehouse, runs_df, warehouse.fact.read(months))


def plan_runs(
    requests: DataFrame, staging_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Preview each run's month, file and partition names, and staging and fact row counts."""
    runs_df = with_batch_counts(
        with_partition_date(requests), staged_rows=staging_df, fact_rows=fact_df
    )
    month = col("partition_date")
    return runs_df.select(
        "run_id",
        month.alias("batch_month"),
        next_month(month).alias("next_month"),
        month_id(month).alias("month_id"),
        file_name(month).alias("file_name"),
        partition_name(month).alias("partition_name"),
        month.cast("string").alias("job_argument"),
        "staged_rows",
        "fact_rows",
    )


def repair_fact(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Reconcile the fact table with staging, reloading only the staged months that differ.

    Returns the difference counts, a `repaired` flag and the final row count per staged month.
    """
    staged_months = warehouse.staging.partitions()
    diff_df = count_differences(
        warehouse.staging.read(), warehouse.fact.read(staged_months)
    )
    report_df = materialize(
        diff_df.withColumn("repaired", expr("missing_rows + surplus_rows > 0"))
    )
    load_fact(warehouse, get_distinct_months(report_df.filter("repaired")), run_id)
    return with_batch_counts(report_df, rows_after=warehouse.fact.read(staged_months))


def _read_staging(warehouse: Warehouse, months: list[Month]) -> DataFrame:
    return warehouse.staging.read(months).drop("load_date")
