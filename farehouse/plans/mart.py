"""Refresh the daily revenue mart.

A batch's month comes from its file name, while a trip's date comes from its pickup time, so the two
can differ. The warehouse's `mart_by` setting selects one of two refresh strategies:

* By batch: overwrite exactly the rows that the batch wrote previously. Reruns are idempotent.
* By pickup month: delete the batch's calendar month, then append the batch. A rerun duplicates the
  batch's out-of-month rows and deletes late-arriving trips that other batches added to its month.
  This strategy exists for compatibility with an existing mart that was maintained this way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from farehouse import schema
from farehouse.functions.calendar import month_id
from farehouse.months import Months, normalize_months
from farehouse.operators.batches import (
    get_distinct_months,
    create_batches_df,
    filter_batches,
    with_partition_date,
)
from farehouse.operators.revenue import compute_daily_revenue
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import MonthlyTable
from farehouse.sources.warehouse import Warehouse


def refresh_mart(
    warehouse: Warehouse, months: Months, trips: DataFrame | None = None
) -> None:
    """Read and recompute only the given batches, oldest first, from the fact table or `trips`."""
    months = normalize_months(months)
    if not months:
        return
    revenue_df = compute_batch_revenue(warehouse, months, trips)
    batches_df = create_batches_df(warehouse.spark, months)
    if warehouse.mart_by == "batch":
        warehouse.mart.replace(revenue_df, months)
    else:
        retained_df = materialize(filter_surviving_rows(revenue_df, batches_df))
        warehouse.mart.drop(months)
        warehouse.mart.append(retained_df)
    warehouse.mart_log.append(batches_df.coalesce(1))


def finish_loads(warehouse: Warehouse, months: Months) -> None:
    """Refresh the mart for months that were just loaded into the fact table.

    In a versioned warehouse, the release has already updated the mart, so only the log is written.
    """
    if not warehouse.has_editions:
        refresh_mart(warehouse, months)
    elif months := normalize_months(months):
        warehouse.mart_log.append(
            create_batches_df(warehouse.spark, months).coalesce(1)
        )


def replay_runs(
    warehouse: Warehouse, requests: DataFrame, trips: DataFrame | None = None
) -> MonthlyTable:
    """Replay a history of pickup-month refreshes into a separate mart table.

    `requests` has `run_id`, `logical_date` and `started_at` columns. Each output row includes the
    `run_id` that produced it.
    """
    columns = {**schema.MART, "run_id": "string", "pickup_month": "int"}
    mart = warehouse.table(
        MonthlyTable,
        "mart",
        "daily_revenue_replayed",
        columns,
        sort_by=schema.MART_KEYS,
    )
    runs_df = with_partition_date(requests)
    revenue_df = compute_batch_revenue(warehouse, get_distinct_months(runs_df), trips)
    mart.replace_all(
        filter_surviving_rows(revenue_df, runs_df, order=("started_at", "run_id"))
    )
    return mart


def compute_batch_revenue(
    warehouse: Warehouse, months: Months, trips: DataFrame | None = None
) -> DataFrame:
    """Compute the batches' daily revenue from the fact table or `trips`, with the stored labels."""
    batch_trips_df = filter_batches(
        warehouse.fact.read() if trips is None else trips, months
    )
    return compute_daily_revenue(
        batch_trips_df, warehouse.vendors.read(), warehouse.payment_types.read()
    )


def filter_surviving_rows(
    revenue_df: DataFrame,
    runs_df: DataFrame,
    order: Sequence[str] = ("partition_date",),
) -> DataFrame:
    """Return the mart rows left after each run, in order, deletes its month and appends its batch.

    A row is retained if and only if no later run deletes its pickup month, so any run history can
    be replayed with one pass over its batches and one write.
    """
    runs_df = runs_df.withColumn("turn", struct(*order))
    last_deletes_df = runs_df.groupBy(
        month_id("partition_date").alias("pickup_month")
    ).agg(F.max("turn").alias("cleared_in"))
    return (
        revenue_df.withColumn("pickup_month", month_id("pickup_date"))
        .join(runs_df, "partition_date")
        .join(last_deletes_df, "pickup_month", "left")
        .filter("cleared_in IS NULL OR turn >= cleared_in")
        .drop("turn", "cleared_in")
    )
