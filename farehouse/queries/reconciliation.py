"""Reconciliation between warehouse layers and between versions of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.quality import editions, layers, timeliness
from farehouse.queries import sql_parts as sql
from farehouse.sources.snapshot import read_tables


def staging_gate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check that the staging table is non-empty, overall and for each requested month."""
    return layers.staging_gate(*read_tables(spark, snapshot, "stg_trips", "load_runs"))


STAGING_GATE_SQL = f"""
    SELECT *, table_rows > 0 AS table_passed, batch_rows > 0 AS batch_passed
    FROM (SELECT batch_month, (SELECT count(*) FROM stg_trips) AS table_rows,
                 (SELECT count(*) FROM stg_trips WHERE partition_date = batch_month) AS batch_rows
          FROM (SELECT DISTINCT {sql.RUN_MONTH} AS batch_month FROM load_runs))"""


def reconcile_layers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile row counts and revenue per batch between the staging and fact tables."""
    return layers.reconcile_layers(
        *read_tables(spark, snapshot, "stg_trips", "fact_trips")
    )


RECONCILE_LAYERS_SQL = f"""
    WITH staged AS (
        SELECT partition_date, count(*) AS trips, {sql.REVENUE} AS revenue
        FROM stg_trips GROUP BY ALL),
    fact AS (
        SELECT partition_date, count(*) AS trips, {sql.REVENUE} AS revenue
        FROM fact_trips GROUP BY ALL)
    SELECT partition_date,
           coalesce(staged.trips, 0) AS staged_rows, coalesce(fact.trips, 0) AS fact_rows,
           coalesce(staged.revenue, 0) AS staged_revenue, coalesce(fact.revenue, 0) AS fact_revenue,
           CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN fact_rows = 0 THEN 'not_loaded'
                WHEN staged_rows <> fact_rows THEN 'rows_differ'
                WHEN staged_revenue <> fact_revenue THEN 'revenue_differs' ELSE 'ok' END AS status
    FROM staged FULL JOIN fact USING (partition_date)"""


def diff_staging_and_fact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the row-level differences between the staging and fact tables."""
    return layers.diff_layers(*read_tables(spark, snapshot, "stg_trips", "fact_trips"))


DIFF_STAGING_AND_FACT_SQL = f"""
    SELECT * FROM {sql.LAYER_COPY_COUNTS}
    WHERE staged_copies <> fact_copies
      AND partition_date IN (SELECT partition_date FROM stg_trips
                             INTERSECT SELECT partition_date FROM fact_trips)"""


def reconcile_audit_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile per-file row counts from the cumulative audit log against the fact table."""
    return layers.reconcile_audit_log(
        *read_tables(spark, snapshot, "load_log", "fact_trips")
    )


RECONCILE_AUDIT_LOG_SQL = """
    WITH gains AS (
        SELECT *, rows_loaded - lag(rows_loaded, 1, 0)
                      OVER (ORDER BY load_ts, rows_loaded, file_name) AS gain
        FROM load_log),
    logged AS (
        SELECT file_name, count(*) AS entries, CAST(sum(gain) AS BIGINT) AS logged_rows,
               max(load_ts) AS last_loaded_at
        FROM gains GROUP BY ALL),
    loaded AS (SELECT source_file AS file_name, count(*) AS trips FROM fact_trips GROUP BY ALL)
    SELECT file_name, coalesce(entries, 0) AS log_rows, logged_rows, last_loaded_at,
           coalesce(trips, 0) AS fact_rows,
           CASE WHEN log_rows = 0 THEN 'unlogged' WHEN logged_rows = fact_rows THEN 'ok'
                ELSE 'mismatch' END AS status
    FROM logged FULL JOIN loaded USING (file_name)"""


def load_status(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each month's file, last load and fact row count, and whether it needs reloading."""
    tables = read_tables(spark, snapshot, "landing_files", "load_log", "fact_trips")
    return timeliness.get_load_status(*tables)


LOAD_STATUS_SQL = f"""
    WITH files AS (SELECT file_month, modified_at FROM {sql.LISTED_FILES}),
    loads AS (
        SELECT file_month, max(load_ts) AS last_loaded_at,
               last(rows_loaded ORDER BY load_ts, rows_loaded) AS logged_rows
        FROM {sql.monthly_files_sql("load_log", "file_name")} GROUP BY ALL),
    fact AS (SELECT partition_date AS file_month, count(*) AS trips FROM fact_trips GROUP BY ALL)
    SELECT file_month AS batch_month, modified_at,
           CAST(CAST(modified_at AS DATE) - last_day(file_month) - 1 AS INTEGER) AS days_to_arrive,
           last_loaded_at, coalesce(trips, 0) AS fact_rows,
           CASE WHEN last_loaded_at IS NULL THEN IF(fact_rows > 0, 'unlogged', 'not_loaded')
                WHEN modified_at IS NULL THEN 'file_gone'
                WHEN modified_at > last_loaded_at THEN 'outdated'
                WHEN fact_rows = 0 AND logged_rows > 0 THEN 'rows_gone' ELSE 'current' END AS status
    FROM files FULL JOIN loads USING (file_month) FULL JOIN fact USING (file_month)"""


def diff_resent_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the unchanged, added and removed rows in each redelivered file."""
    return editions.diff_deliveries(
        *read_tables(spark, snapshot, "trips_raw", "trips_resent")
    )


DIFF_RESENT_FILES_SQL = f"""
    WITH deliveries AS (
        SELECT *, lag(delivered_at) OVER (PARTITION BY file_month ORDER BY delivered_at) AS previous
        FROM (SELECT DISTINCT file_month, delivered_at FROM trips_resent)),
    compared AS (
        SELECT *, true AS is_new FROM trips_resent
        UNION ALL
        SELECT edition.* REPLACE (d.delivered_at AS delivered_at), false
        FROM (SELECT * FROM trips_resent UNION ALL SELECT *, NULL FROM trips_raw) edition
        JOIN deliveries d
          ON edition.file_month = d.file_month
         AND edition.delivered_at IS NOT DISTINCT FROM d.previous)
    SELECT file_month, delivered_at, CAST(sum(old_copies) AS BIGINT) AS rows_before,
           CAST(sum(new_copies) AS BIGINT) AS rows_after,
           CAST(sum(least(old_copies, new_copies)) AS BIGINT) AS kept_rows,
           rows_after - kept_rows AS added_rows, rows_before - kept_rows AS removed_rows
    FROM (SELECT file_month, delivered_at, {sql.RAW_COLUMNS},
                 count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
          FROM compared GROUP BY ALL)
    GROUP BY file_month, delivered_at"""


def mart_restatement(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the days and vendors whose trip counts or revenue are restated by corrected files."""
    return editions.find_restated_days(
        *read_tables(spark, snapshot, "trips_raw", "trips_resent")
    )


MART_RESTATEMENT_SQL = f"""
    SELECT pickup_date, vendor_id,
           coalesce(max(trips) FILTER (NOT restated), 0) AS trips_before,
           coalesce(max(trips) FILTER (restated), 0) AS trips_after,
           coalesce(max(revenue) FILTER (NOT restated), 0) AS revenue_before,
           coalesce(max(revenue) FILTER (restated), 0) AS revenue_after
    FROM (SELECT restated, {sql.PICKUP_DATE} AS pickup_date, vendorid AS vendor_id,
                 count(*) AS trips, {sql.REVENUE} AS revenue
          FROM (SELECT *, false AS restated FROM trips_raw WHERE {sql.IS_VALID}
                UNION ALL SELECT *, true FROM {sql.CURRENT_VERSIONS})
          GROUP BY ALL)
    GROUP BY pickup_date, vendor_id
    HAVING trips_before <> trips_after OR revenue_before <> revenue_after"""
