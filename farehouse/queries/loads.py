"""End-to-end loads from the landing directory to the mart."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from farehouse.months import Month
from farehouse.operators.batches import get_distinct_months
from farehouse.operators.validation import filter_valid_trips
from farehouse.plans import audit, loads
from farehouse.plans.deliveries import apply_deliveries
from farehouse.plans.loads import LoadLayers
from farehouse.plans.publish import validate_files
from farehouse.queries import sql_parts as sql
from farehouse.queries.sandbox import DIMENSIONS, Sandbox
from farehouse.session import create_local_df

# The earliest month the warehouse should contain.
START_MONTH = Month(2025, 12)


def run_month_end_to_end(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load each raw file in its own run and return the mart. Rejected files have no effect."""
    sandbox = Sandbox(spark, snapshot).restore(
        "trips_raw", "stg_trips", "fact_trips", *DIMENSIONS
    )
    run_ids = {month: f"monthly_{month}" for month in sandbox.landing.months()}
    loads.run_months(sandbox.warehouse, sandbox.landing, run_ids)
    return sandbox.mart_by_batch()


RUN_MONTH_END_TO_END_SQL = sql.mart(sql.VALID_TRIPS)


def catch_up_months(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load monthly files in order until one is missing or fails, and return each month's status."""
    sandbox = Sandbox(spark, snapshot).restore("landing_files", *DIMENSIONS)
    statuses = loads.catch_up(
        sandbox.warehouse, sandbox.landing, START_MONTH, "catch_up"
    )
    status_df = create_local_df(
        spark,
        [(month.start, status.value) for month, status in statuses.items()],
        {"partition_date": "date", "status": "string"},
    )
    counts = audit.stored_counts(sandbox.warehouse, status_df)
    return counts.withColumnRenamed("partition_date", "batch_month")


CATCH_UP_MONTHS_SQL = f"""
    WITH due AS (
        SELECT CAST(unnest(generate_series(DATE '{START_MONTH.start}', max(file_month),
                                           INTERVAL 1 MONTH)) AS DATE) AS batch_month
        FROM {sql.LISTED_FILES}),
    counted AS (
        SELECT batch_month, count(file_month) AS total, count(*) FILTER ({sql.IS_VALID}) AS valid
        FROM due LEFT JOIN trips_raw ON file_month = batch_month GROUP BY batch_month),
    judged AS (
        SELECT *, CASE WHEN batch_month NOT IN (SELECT file_month FROM {sql.LISTED_FILES})
                            THEN 'waiting'
                       WHEN (total > 0 AND valid = 0) OR sum(valid) OVER (ORDER BY batch_month) = 0
                            THEN 'failed'
                       ELSE 'loaded' END AS own
        FROM counted)
    SELECT batch_month, status, CASE WHEN status = 'loaded' THEN valid ELSE 0 END AS staged_rows,
           staged_rows AS fact_rows, CAST(status = 'loaded' AS BIGINT) AS log_rows
    FROM (SELECT *,
                 CASE WHEN batch_month > (SELECT min(batch_month) FROM judged WHERE own <> 'loaded')
                      THEN 'blocked' ELSE own END AS status
          FROM judged)"""


def backfill_months(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill the full range of raw files in one run and return the fact table."""
    sandbox = Sandbox(spark, snapshot).restore(
        "trips_raw", "stg_trips", "fact_trips", *DIMENSIONS
    )
    if months := sandbox.landing.months():
        loads.backfill(
            sandbox.warehouse, sandbox.landing, months[0], months[-1], "backfill"
        )
    return sandbox.warehouse.fact.read().drop("load_date")


BACKFILL_MONTHS_SQL = sql.trips_after_load_sql("fact_trips")


def backfill_mixed_layouts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the fact table from a mix of legacy and current files; current files take precedence."""
    sandbox = Sandbox(spark, snapshot).restore_both_layouts()
    landing = sandbox.landing
    loads.load_files(
        sandbox.warehouse, landing, landing.months(), "backfill", layers=LoadLayers.FACT
    )
    return sandbox.warehouse.fact.read().drop("load_date")


BACKFILL_MIXED_LAYOUTS_SQL = f"""
    SELECT * FROM {sql.VALID_TRIPS}
    UNION ALL
    SELECT * FROM {sql.warehouse_rows_sql(sql.CONFORMED_LEGACY)}
    WHERE partition_date NOT IN (SELECT file_month FROM trips_raw)"""


def reload_corrected_months(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the raw files, apply all redeliveries oldest first, and return the mart."""
    sandbox = Sandbox(spark, snapshot).restore(*DIMENSIONS)
    warehouse = sandbox.warehouse
    raw = sandbox.table("trips_raw")
    valid_months = get_distinct_months(filter_valid_trips(raw), "file_month")
    loads.load_batches(
        warehouse, raw, dict.fromkeys(valid_months, "first_edition"), LoadLayers.ALL
    )
    apply_deliveries(warehouse, sandbox.table("trips_resent"))
    return sandbox.mart_by_batch()


RELOAD_CORRECTED_MONTHS_SQL = sql.mart(sql.warehouse_rows_sql(sql.CURRENT_VERSIONS))


def resume_after_stop(spark: SparkSession, snapshot: str) -> DataFrame:
    """Interrupt a load before the last month's mart write, resume it, and return row counts.

    `finished_in` is the attempt (1 or 2) that wrote a month's mart rows, based on load timestamp.
    """
    sandbox = Sandbox(spark, snapshot).restore("trips_raw", *DIMENSIONS)
    raw = sandbox.landing.read_declared()
    valid_months = [
        check.month
        for check in validate_files(raw, sandbox.landing.months())
        if check.passed
    ]
    for months, layers in (
        (valid_months[:-1], LoadLayers.TABLES),
        (valid_months[-1:], LoadLayers.STAGING | LoadLayers.FACT),
    ):
        loads.load_batches(
            sandbox.warehouse, raw, dict.fromkeys(months, "first_start"), layers
        )

    restarted_at = datetime.now(UTC)
    warehouse = sandbox.open_warehouse()
    loads.resume(warehouse, sandbox.landing, "second_start")

    log_by_batch = audit.entries_by_batch(warehouse).groupBy("partition_date")
    mart_by_batch = warehouse.mart.read().groupBy("partition_date")
    finished_in = when(F.max("load_timestamp") >= restarted_at, 2).otherwise(1)
    months = log_by_batch.agg(F.sum("rows_loaded").alias("rows_loaded")).join(
        mart_by_batch.agg(
            F.sum("total_trips").alias("mart_trips"), finished_in.alias("finished_in")
        ),
        "partition_date",
        "full",
    )
    return audit.stored_counts(warehouse, months).select(
        "partition_date",
        "staged_rows",
        "fact_rows",
        "rows_loaded",
        "log_rows",
        "mart_trips",
        "finished_in",
    )


RESUME_AFTER_STOP_SQL = f"""
    SELECT partition_date, trips AS staged_rows, trips AS fact_rows, trips AS rows_loaded,
           CAST(1 AS BIGINT) AS log_rows, mart_trips,
           CASE WHEN partition_date = max(partition_date) OVER () THEN 2 ELSE 1 END AS finished_in
    FROM (SELECT partition_date, count(*) AS trips FROM {sql.VALID_TRIPS} GROUP BY ALL)
    JOIN (SELECT partition_date, count(*) AS mart_trips
          FROM {sql.VALID_TRIPS} {sql.LABEL_JOINS} GROUP BY ALL) USING (partition_date)"""


def load_changed_files_only(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally load the fact table from listed files newer than their last audit entry."""
    sandbox = Sandbox(spark, snapshot).restore(
        "landing_files", "fact_trips", "load_log"
    )
    listing = sandbox.table("landing_files")
    return loads.load_changed_files(
        sandbox.warehouse,
        sandbox.landing,
        "changed_files",
        listing=listing,
        layers=LoadLayers.FACT,
    )


LOAD_CHANGED_FILES_ONLY_SQL = f"""
    WITH files AS (
        SELECT object_key AS file_name, modified_at,
               (SELECT max(load_ts) FROM load_log WHERE file_name = object_key) AS last_loaded_at,
               (SELECT count(*) FROM trips_raw r WHERE r.file_month = f.file_month) AS total,
               (SELECT count(*) FROM trips_raw r
                WHERE r.file_month = f.file_month AND {sql.IS_VALID}) AS valid,
               (SELECT count(*) FROM fact_trips WHERE partition_date = file_month) AS rows_before
        FROM {sql.LISTED_FILES} f)
    SELECT file_name, last_loaded_at,
           CASE WHEN last_loaded_at >= modified_at THEN 'skipped'
                WHEN total > 0 AND valid = 0 THEN 'refused' ELSE 'loaded' END AS outcome,
           rows_before, CASE WHEN outcome = 'loaded' THEN valid ELSE rows_before END AS rows_after
    FROM files"""
