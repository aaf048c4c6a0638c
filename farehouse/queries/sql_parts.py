"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from collections.abc import Iterable

from farehouse import schema

RAW_COLUMNS = ", ".join(schema.RAW)
TRIP_COLUMNS = ", ".join(schema.TRIP_CONTENT)

IS_VALID = "coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, false)"
REJECTION_REASON = """
    CASE WHEN tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL THEN 'both_times_null'
         WHEN tpep_pickup_datetime IS NULL THEN 'pickup_null'
         WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_null'
         ELSE 'dropoff_before_pickup' END"""
PICKUP_DATE = "CAST(tpep_pickup_datetime AS DATE)"
RUN_MONTH = "CAST(date_trunc('month', logical_date) AS DATE)"

# Sum as decimals so the result is independent of row order. NaN and infinity are excluded.
REVENUE = "CAST(round(coalesce(sum(TRY_CAST(total_amount AS DECIMAL(38, 9))), 0), 2) AS DOUBLE)"

# Maps a column type in DESCRIBE output to its Spark type name.
SPARK_TYPE = """
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                     WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                     WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END"""

LABEL_JOINS = """
    LEFT JOIN dim_vendor USING (vendor_id) LEFT JOIN dim_payment_type USING (payment_type)"""

MEASURES = """
    count(*) AS total_trips,
    coalesce(nullif(sum(total_amount), 'NaN'), 0) AS total_revenue,
    coalesce(nullif(avg(tip_amount), 'NaN'), 0) AS avg_tip,
    CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers"""

REQUESTED_RUNS = f"""(
    SELECT run_id, {RUN_MONTH} AS partition_date,
           row_number() OVER (ORDER BY started_at, run_id) AS turn
    FROM load_runs)"""


def monthly_files_sql(table: str, name_column: str) -> str:
    """Build a subquery for rows whose `name_column` is a monthly file name, adding `file_month`."""
    return rf"""(
        SELECT *, TRY_CAST({name_column}[17:23] || '-01' AS DATE) AS file_month FROM {table}
        WHERE regexp_full_match({name_column}, 'yellow_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])\.parquet'))"""


def file_name(month: str) -> str:
    return f"'yellow_tripdata_' || strftime({month}, '%Y-%m') || '.parquet'"


def month_id_sql(date_expr: str) -> str:
    return f"CAST(year({date_expr}) * 100 + month({date_expr}) AS INTEGER)"


def days_in_month_sql(month: str) -> str:
    """Build an expression that generates one row per day of `month`, given as its first day."""
    return f"CAST(unnest(generate_series({month}, last_day({month}), INTERVAL 1 DAY)) AS DATE)"


def warehouse_rows_sql(raw_relation: str) -> str:
    """Build a subquery for valid raw trips, with warehouse column names and lineage columns."""
    select_list = ", ".join(
        f"{c} AS {schema.WAREHOUSE_NAMES.get(c, c)}" for c in schema.RAW
    )
    return f"""(
        SELECT {select_list}, {file_name("file_month")} AS source_file, file_month AS partition_date
        FROM {raw_relation} WHERE {IS_VALID})"""


def trips_after_load_sql(table: str) -> str:
    """Build a query for `table` after each raw file with valid trips has overwritten its batch."""
    return f"""
        SELECT * FROM {VALID_TRIPS}
        UNION ALL
        SELECT {TRIP_COLUMNS} FROM {table}
        WHERE partition_date NOT IN (SELECT file_month FROM trips_raw WHERE {IS_VALID})"""


def mart(trips_relation: str, by: str = "partition_date,") -> str:
    """Build a query that aggregates trips into mart rows, filling null labels after grouping."""
    return f"""
        SELECT {by} pickup_date, coalesce(vendor, 'Unknown') AS vendor_name,
               coalesce(payment, 'Unknown') AS payment_type_desc, {MEASURES}
        FROM (SELECT *, {PICKUP_DATE} AS pickup_date,
                     vendor_name AS vendor, payment_type_desc AS payment
              FROM {trips_relation} {LABEL_JOINS})
        GROUP BY {by} pickup_date, vendor, payment"""


def surviving_rows_sql(trips_relation: str) -> str:
    """Build a query for the mart rows that remain after all loads in the `runs` relation.

    Runs execute in `turn` order, and each first deletes the rows with a pickup date in its month.
    """
    return f"""
        SELECT * FROM ({mart(trips_relation)}) mart JOIN runs run USING (partition_date)
        WHERE NOT EXISTS (
            SELECT * FROM runs later
            WHERE later.turn > run.turn
              AND later.partition_date = date_trunc('month', mart.pickup_date))"""


def values(rows: Iterable[tuple]) -> str:
    return f"(VALUES {', '.join(map(repr, rows))})"


def parse_timestamp_sql(column: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?"
    trimmed = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
                    THEN TRY_CAST({trimmed} AS TIMESTAMP) END"""


def _cast_column_sql(column: str, sql_type: str) -> str:
    if column == "cbd_congestion_fee":
        return "CAST(NULL AS DOUBLE)"
    if sql_type == "timestamp_ntz":
        return parse_timestamp_sql(column)
    if sql_type in ("int", "bigint"):
        return f"CASE WHEN {column} = floor({column}) THEN TRY_CAST({column} AS {sql_type}) END"
    return column


VALID_TRIPS = warehouse_rows_sql("trips_raw")
LISTED_FILES = monthly_files_sql("landing_files", "object_key")

CONFORMED_LEGACY = f"""(
    SELECT {", ".join(f"{_cast_column_sql(c, sql_type)} AS {c}" for c, sql_type in schema.RAW.items())}, file_month
    FROM trips_legacy)"""

# Valid rows from each month's latest usable delivery, and from each month's current version.
LATEST_DELIVERIES = f"""(
    SELECT * FROM trips_resent WHERE {IS_VALID}
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_month))"""
CURRENT_VERSIONS = f"""(
    SELECT * EXCLUDE (delivered_at) FROM {LATEST_DELIVERIES}
    UNION ALL
    SELECT * FROM trips_raw
    WHERE {IS_VALID} AND file_month NOT IN (SELECT file_month FROM {LATEST_DELIVERIES}))"""

# Each distinct trip in the staging or fact table, with its row count in each.
LAYER_COPY_COUNTS = f"""(
    SELECT {TRIP_COLUMNS},
           count(*) FILTER (staged) AS staged_copies, count(*) FILTER (NOT staged) AS fact_copies
    FROM (SELECT *, true AS staged FROM stg_trips UNION ALL SELECT *, false FROM fact_trips)
    GROUP BY ALL)"""

FINITE_DOUBLES = ", ".join(
    f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
    for column, sql_type in schema.TRIPS.items()
    if sql_type == "double"
)
FINITE_FACT = f"(SELECT * REPLACE ({FINITE_DOUBLES}) FROM fact_trips)"
