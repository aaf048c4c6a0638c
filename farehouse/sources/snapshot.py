"""Readers for snapshots: a deployment's tables, exported to one directory as `NAME.parquet`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farehouse import schema

# Archived files have no fixed schema, so it is inferred on read.
SNAPSHOT_TABLES: Mapping[str, schema.Columns | None] = {
    "trips_raw": schema.RAW_WITH_MONTH,
    "trips_resent": schema.DELIVERY,
    "trips_legacy": None,
    "stg_trips": schema.TRIPS,
    "fact_trips": schema.TRIPS,
    "dim_vendor": schema.VENDORS,
    "dim_payment_type": schema.PAYMENT_TYPES,
    "landing_files": schema.LISTING,
    "load_runs": schema.RUN_REQUESTS,
    "load_log": schema.LOAD_LOG,
}


def read_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read one table from the snapshot in `snapshot_dir`."""
    columns = SNAPSHOT_TABLES[name]
    reader = spark.read.schema(schema.to_ddl(columns)) if columns else spark.read
    return reader.parquet(f"{snapshot_dir}/{name}.parquet")


def read_tables(spark: SparkSession, snapshot_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the snapshot in `snapshot_dir`, in the given order."""
    return [read_table(spark, snapshot_dir, name) for name in names]
