"""Streaming jobs, each run with out-of-order input and a restart partway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from farehouse.functions.money import revenue
from farehouse.operators.batches import count_rows_per_batch
from farehouse.plans.deliveries import get_current_deliveries
from farehouse.plans.loads import LoadLayers
from farehouse.plans.maintenance import compact_months
from farehouse.queries import sql_parts as sql
from farehouse.queries.sandbox import DIMENSIONS, Sandbox
from farehouse.streaming.live_reports import LiveRevenue, LiveZoneDemand
from farehouse.streaming.loads import apply_corrections, ingest_files, stage_trips
from farehouse.streaming.repeat_monitor import DuplicateMonitor


def ingest_arriving_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest raw files as they arrive in the landing folder and return the resulting mart."""
    sandbox = Sandbox(spark, snapshot).restore(*DIMENSIONS)
    sandbox.stream_monthly_files(
        partial(ingest_files, sandbox.warehouse, sandbox.landing)
    )
    return sandbox.mart_by_batch()


INGEST_ARRIVING_FILES_SQL = sql.mart(sql.VALID_TRIPS)


def stream_trips_to_staging(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream raw trips in chunks and return staged and quarantined totals for each month."""
    sandbox = Sandbox(spark, snapshot)
    warehouse = sandbox.warehouse
    sandbox.stream_pieces(partial(stage_trips, warehouse))
    rejected_df = warehouse.quarantine.read().withColumnRenamed(
        "file_month", "partition_date"
    )
    return (
        warehouse.staging.read()
        .groupBy("partition_date")
        .agg(count("*").alias("staged_rows"), revenue().alias("staged_revenue"))
        .join(
            count_rows_per_batch(rejected_df, "rejected_rows"), "partition_date", "full"
        )
        .fillna(0)
        .select("partition_date", "staged_rows", "rejected_rows", "staged_revenue")
    )


STREAM_TRIPS_TO_STAGING_SQL = f"""
    SELECT file_month AS partition_date, count(*) FILTER ({sql.IS_VALID}) AS staged_rows,
           count(*) FILTER (NOT {sql.IS_VALID}) AS rejected_rows, {sql.REVENUE} AS staged_revenue
    FROM (SELECT * REPLACE (CASE WHEN {sql.IS_VALID} THEN total_amount END AS total_amount)
          FROM trips_raw)
    GROUP BY file_month"""


def compact_streamed_months(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream trips to staging; return monthly file and row counts before and after compaction."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.stream_pieces(partial(stage_trips, sandbox.warehouse))
    return compact_months(sandbox.warehouse.staging)


def stream_daily_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream raw trips in chunks and return the live revenue report."""
    sandbox = Sandbox(spark, snapshot).restore(*DIMENSIONS)
    report = LiveRevenue(sandbox.warehouse)
    sandbox.stream_pieces(report.follow)
    return report.read()


STREAM_DAILY_REVENUE_SQL = sql.mart(sql.VALID_TRIPS, by="")


def stream_apply_resent_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream re-deliveries to the fact table; return each month's totals and current delivery."""
    sandbox = Sandbox(spark, snapshot).restore("fact_trips")
    warehouse = sandbox.warehouse
    sandbox.stream_deliveries(
        partial(apply_corrections, warehouse, layers=LoadLayers.FACT)
    )
    return (
        warehouse.fact.read()
        .groupBy("partition_date")
        .agg(count("*").alias("fact_rows"), revenue().alias("revenue"))
        .join(get_current_deliveries(warehouse), "partition_date", "left")
        .select("partition_date", "delivered_at", "fact_rows", "revenue")
    )


STREAM_APPLY_RESENT_FILES_SQL = f"""
    SELECT partition_date, delivered_at, count(*) AS fact_rows, {sql.REVENUE} AS revenue
    FROM (SELECT file_month AS partition_date, delivered_at, total_amount
          FROM {sql.LATEST_DELIVERIES}
          UNION ALL
          SELECT partition_date, NULL, total_amount FROM fact_trips
          WHERE partition_date NOT IN (SELECT file_month FROM {sql.LATEST_DELIVERIES}))
    GROUP BY ALL"""


def stream_repeat_monitor(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream raw trips in chunks and return duplicate counts per pickup date and vendor."""
    sandbox = Sandbox(spark, snapshot)
    monitor = DuplicateMonitor(sandbox.warehouse)
    sandbox.stream_pieces(monitor.follow)
    return monitor.read()


STREAM_REPEAT_MONITOR_SQL = f"""
    SELECT {sql.PICKUP_DATE} AS pickup_date, vendorid AS vendor_id,
           CAST(sum(copies) AS BIGINT) AS received_rows, count(*) AS distinct_trips,
           received_rows - distinct_trips AS repeated_rows
    FROM (SELECT {sql.RAW_COLUMNS}, count(*) AS copies
          FROM trips_raw WHERE {sql.IS_VALID} GROUP BY ALL)
    GROUP BY 1, 2"""


def stream_sliding_zone_demand(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream raw trips in chunks and return demand per zone over one-hour sliding windows."""
    sandbox = Sandbox(spark, snapshot)
    report = LiveZoneDemand(sandbox.warehouse)
    sandbox.stream_pieces(report.follow)
    return report.read()


STREAM_SLIDING_ZONE_DEMAND_SQL = f"""
    SELECT pulocationid AS pu_location_id, window_start,
           window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips, {sql.REVENUE} AS revenue
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime)
                    - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
          FROM trips_raw WHERE {sql.IS_VALID} AND pulocationid IS NOT NULL)
    GROUP BY 1, 2"""
