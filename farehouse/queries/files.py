"""Queries that read, validate and publish monthly files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farehouse import schema
from farehouse.functions.calendar import file_name
from farehouse.operators import validation
from farehouse.operators.batches import get_distinct_months
from farehouse.operators.conform import with_ntz_timestamps
from farehouse.plans.maintenance import describe_exports, export_months
from farehouse.plans.publish import publish_months
from farehouse.plans.staging import stage_with_quarantine
from farehouse.quality.layouts import check_file_schemas
from farehouse.queries import sql_parts as sql
from farehouse.queries.sandbox import Sandbox
from farehouse.sources.snapshot import read_tables


def validation_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return total and valid row counts for each raw file, and whether it passes validation."""
    return validation.compute_validation_stats(
        *read_tables(spark, snapshot, "trips_raw", "landing_files")
    )


VALIDATION_STATS_SQL = f"""
    SELECT file_month, count(is_valid) AS total_rows, count(*) FILTER (is_valid) AS valid_rows,
           total_rows = 0 OR valid_rows > 0 AS passed
    FROM (SELECT file_month, {sql.IS_VALID} AS is_valid FROM trips_raw
          UNION ALL SELECT file_month, NULL FROM {sql.LISTED_FILES})
    GROUP BY file_month"""


def validate_and_recompress(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the valid trips from each raw file and read them back with their file name."""
    sandbox = Sandbox(spark, snapshot).restore("trips_raw")
    published = sandbox.warehouse.published
    publish_months(sandbox.landing, published)
    trips = published.read_declared()
    return trips.withColumn("file_name", file_name("file_month")).drop("file_month")


VALIDATE_AND_RECOMPRESS_SQL = f"""
    SELECT {sql.RAW_COLUMNS}, {sql.file_name("file_month")} AS file_name
    FROM trips_raw WHERE {sql.IS_VALID}"""


def recompress_text_times(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish legacy files with string timestamps and read them back using their own schema."""
    sandbox = Sandbox(spark, snapshot).restore("trips_legacy")
    published = sandbox.warehouse.published
    publish_months(sandbox.landing, published)
    empty_df = with_ntz_timestamps(sandbox.table("trips_legacy")).filter("false")
    return reduce(
        DataFrame.unionByName, (s.rows for s in published.read_by_layout()), empty_df
    )


RECOMPRESS_TEXT_TIMES_SQL = f"""
    SELECT * FROM (
        SELECT * REPLACE ({sql.parse_timestamp_sql(schema.PICKUP)} AS {schema.PICKUP},
                          {sql.parse_timestamp_sql(schema.DROPOFF)} AS {schema.DROPOFF})
        FROM trips_legacy)
    WHERE {sql.IS_VALID}"""


def read_declared_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read all legacy rows through a view that conforms them to the current raw schema."""
    return (
        Sandbox(spark, snapshot)
        .restore("trips_legacy")
        .landing.expose("ext_yellow_tripdata")
    )


READ_DECLARED_SCHEMA_SQL = f"SELECT * FROM {sql.CONFORMED_LEGACY}"


def check_file_layouts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report schema mismatches in legacy and current raw files, with counts of lost values."""
    return check_file_schemas(Sandbox(spark, snapshot).restore_both_layouts().landing)


CHECK_FILE_LAYOUTS_SQL = f"""
    WITH stored AS (
        UNPIVOT (SELECT file_month, count(COLUMNS(* EXCLUDE (file_month)))
                 FROM trips_legacy GROUP BY file_month)
        ON COLUMNS(* EXCLUDE (file_month)) INTO NAME column_name VALUE filled),
    loaded AS (
        UNPIVOT (SELECT file_month, count(COLUMNS(* EXCLUDE (file_month)))
                 FROM {sql.CONFORMED_LEGACY} GROUP BY file_month)
        ON COLUMNS(* EXCLUDE (file_month)) INTO NAME column_name VALUE kept),
    stored_types AS (
        SELECT column_name, {sql.SPARK_TYPE} AS stored_type FROM (DESCRIBE trips_legacy)),
    declared_types(column_name, declared_type) AS {sql.values(schema.RAW.items())}
    SELECT file_month, column_name, stored_type, declared_type,
           coalesce(filled, 0) AS stored_values, stored_values - coalesce(kept, 0) AS lost_values
    FROM stored FULL JOIN loaded USING (file_month, column_name)
    LEFT JOIN stored_types USING (column_name) LEFT JOIN declared_types USING (column_name)
    WHERE stored_type IS DISTINCT FROM declared_type
      AND file_month NOT IN (SELECT file_month FROM trips_raw)"""


def quarantine_invalid_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stage the valid raw trips and return the quarantined rows with their rejection reasons."""
    sandbox = Sandbox(spark, snapshot)
    raw = sandbox.table("trips_raw")
    stage_with_quarantine(
        sandbox.warehouse, raw, get_distinct_months(raw, "file_month")
    )
    return sandbox.warehouse.quarantine.read().select(*schema.RAW_WITH_MONTH, "reason")


QUARANTINE_INVALID_TRIPS_SQL = f"""
    SELECT *, {sql.REJECTION_REASON} AS reason FROM trips_raw WHERE NOT {sql.IS_VALID}"""


def export_single_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export one file per fact table month, re-export the latest, and return file metadata."""
    sandbox = Sandbox(spark, snapshot)
    fact = sandbox.table("fact_trips")
    export_dir = sandbox.folder("exports")
    months = get_distinct_months(fact)
    export_months(fact, export_dir, months)
    export_months(fact, export_dir, months[-1:])
    return describe_exports(export_dir)


EXPORT_SINGLE_FILES_SQL = f"""
    SELECT {sql.file_name("partition_date")} AS file_name, 'snappy' AS codec, count(*) AS file_rows,
           min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
    FROM fact_trips GROUP BY partition_date"""
