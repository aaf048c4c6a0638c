"""Data quality checks for raw files and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse import schema
from farehouse.quality import (
    profiles,
    repeats,
    resends,
    sampling,
    timeliness,
    trips,
    volumes,
)
from farehouse.queries import sql_parts as sql
from farehouse.queries.sandbox import DIMENSIONS, Sandbox
from farehouse.sources.snapshot import read_table, read_tables


def out_of_month_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize each fact table batch by pickup month to show late-arriving and misdated trips."""
    return trips.out_of_month_trips(read_table(spark, snapshot, "fact_trips"))


OUT_OF_MONTH_TRIPS_SQL = f"""
    SELECT partition_date, {sql.month_id_sql(schema.PICKUP)} AS pickup_month,
           CAST(date_diff('month', {sql.PICKUP_DATE}, partition_date) AS INTEGER) AS months_late,
           count(*) AS trips, {sql.REVENUE} AS revenue,
           trips / sum(trips) OVER (PARTITION BY partition_date) AS batch_share
    FROM fact_trips GROUP BY 1, 2, 3"""


def month_completeness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate how many trips for each loaded month are still to arrive in pending files."""
    return timeliness.estimate_month_completeness(
        read_table(spark, snapshot, "fact_trips")
    )


MONTH_COMPLETENESS_SQL = f"""
    WITH dated AS (
        SELECT partition_date, date_trunc('month', {sql.PICKUP_DATE}) AS start FROM fact_trips),
    months AS (
        SELECT start, count(*) AS trips, count(*) FILTER (partition_date = start) AS on_time_trips
        FROM dated GROUP BY start HAVING on_time_trips > 0),
    delays AS (
        SELECT generate_series(1, greatest(max(date_diff('month', start, partition_date)), 1))
        FROM dated SEMI JOIN months USING (start)),
    due AS (
        SELECT *, start + to_months(ahead) IN (SELECT partition_date FROM dated) AS loaded,
               (SELECT count(*) FROM dated d
                WHERE d.start = m.start AND partition_date = m.start + to_months(ahead)) AS brought
        FROM (SELECT *, CAST(unnest((FROM delays)) AS INTEGER) AS ahead FROM months) m),
    shares AS (
        SELECT ahead, sum(brought) / sum(on_time_trips) AS share FROM due WHERE loaded GROUP BY ALL)
    SELECT {sql.month_id_sql("start")} AS pickup_month, trips, on_time_trips,
           count(*) FILTER (NOT loaded) AS batches_awaited,
           coalesce(sum(share * on_time_trips) FILTER (NOT loaded), 0) AS trips_to_come,
           trips / (trips + trips_to_come) AS completeness
    FROM due LEFT JOIN shares USING (ahead) GROUP BY 1, 2, 3"""


def check_dimension_codes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag null, unmatched, unused and duplicate dimension codes, with affected trip counts."""
    return trips.check_dimension_codes(
        *read_tables(spark, snapshot, "fact_trips", *DIMENSIONS)
    )


CHECK_DIMENSION_CODES_SQL = """
    SELECT dimension, code, count(*) FILTER (is_trip) AS trips,
           count(*) FILTER (NOT is_trip) AS dimension_rows,
           CASE WHEN code IS NULL THEN 'null_code' WHEN dimension_rows = 0 THEN 'unmatched'
                WHEN dimension_rows > 1 THEN 'repeated' WHEN trips = 0 THEN 'unused'
                WHEN count(label) = 0 THEN 'unlabelled' ELSE 'ok' END AS status,
           CASE WHEN status = 'repeated' THEN trips * (dimension_rows - 1) ELSE 0 END AS extra_rows
    FROM (SELECT 'vendor', vendor_id, vendor_name, false FROM dim_vendor
          UNION ALL SELECT 'vendor', vendor_id, NULL, true FROM fact_trips
          UNION ALL SELECT 'payment_type', *, false FROM dim_payment_type
          UNION ALL SELECT 'payment_type', payment_type, NULL, true FROM fact_trips
         ) codes(dimension, code, label, is_trip)
    GROUP BY dimension, code"""


def check_fare_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per batch and vendor."""
    return trips.check_fare_totals(read_table(spark, snapshot, "fact_trips"))


CHECK_FARE_TOTALS_SQL = f"""
    SELECT partition_date, vendor_id, count(*) AS trips,
           count(*) FILTER (gap IS NULL) AS unchecked_trips,
           count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips,
           coalesce(sum(abs(gap)), 0) AS gap_total
    FROM (SELECT *, [c FOR c IN [{", ".join(schema.CHARGES)}, 0] IF isfinite(c)] AS charges,
                 CASE WHEN isfinite(total_amount)
                      THEN round(total_amount - list_sum(charges), 2) END AS gap
          FROM fact_trips)
    GROUP BY ALL"""


def match_refunds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match each reversal in the fact table to the charges it cancels, if any."""
    return trips.match_refunds(read_table(spark, snapshot, "fact_trips"))


MATCH_REFUNDS_SQL = """
    SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
           abs(total_amount) AS amount, count(*) FILTER (total_amount > 0) AS charges,
           count(*) FILTER (total_amount < 0) AS reversals,
           greatest(reversals - charges, 0) AS unmatched_reversals
    FROM fact_trips WHERE isfinite(total_amount) GROUP BY 1, 2, 3, 4, 5, 6 HAVING reversals > 0"""


def vendor_reporting_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find date ranges in which a vendor has no trips in the fact table."""
    return volumes.find_vendor_gaps(read_table(spark, snapshot, "fact_trips"))


VENDOR_REPORTING_GAPS_SQL = f"""
    SELECT vendor_id, lag(day) OVER (PARTITION BY vendor_id ORDER BY day) + 1 AS gap_start,
           day - 1 AS gap_end, CAST(day - gap_start AS INTEGER) AS gap_days
    FROM (SELECT DISTINCT vendor_id, {sql.PICKUP_DATE} AS day FROM fact_trips)
    WHERE vendor_id IS NOT NULL
      AND day BETWEEN (SELECT min(partition_date) FROM fact_trips)
                  AND (SELECT last_day(max(partition_date)) FROM fact_trips)
    QUALIFY gap_days > 0"""


def daily_volume_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily trip counts, flagging anomalies against the same weekday in recent weeks."""
    return volumes.detect_volume_anomalies(read_table(spark, snapshot, "fact_trips"))


DAILY_VOLUME_ALERTS_SQL = f"""
    WITH days AS (
        SELECT CAST(unnest(generate_series(min(partition_date), last_day(max(partition_date)),
                                           INTERVAL 1 DAY)) AS DATE) AS pickup_date
        FROM fact_trips),
    counted AS (
        SELECT pickup_date, count(partition_date) AS trips
        FROM days LEFT JOIN fact_trips ON pickup_date = {sql.PICKUP_DATE} GROUP BY ALL)
    SELECT *, CASE WHEN trips < baseline / 2 THEN 'low' WHEN trips > baseline * 1.5 THEN 'high'
                   ELSE 'none' END AS alert
    FROM (SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(earlier.trips) END
                     FROM counted earlier
                     WHERE counted.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)) AS baseline
          FROM counted)"""


def profile_raw_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the null count, distinct count and numeric range of each column per raw file."""
    return profiles.profile_columns(read_table(spark, snapshot, "trips_raw"))


PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT file_month, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
           min(number) FILTER (isfinite(number)) AS min_value,
           max(number) FILTER (isfinite(number)) AS max_value
    FROM (SELECT *, CAST({"NULL" if dtype in ("string", "timestamp_ntz") else column} AS DOUBLE)
                    AS number FROM trips_raw)
    GROUP BY file_month""" for column, dtype in schema.RAW.items())


def file_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure distribution drift in the code columns between consecutive raw files."""
    return profiles.file_drift(read_table(spark, snapshot, "trips_raw"))


FILE_DRIFT_SQL = f"""
    WITH shares AS (
        SELECT file_month, column_name, code,
               count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS share
        FROM trips_raw
             UNPIVOT INCLUDE NULLS (code FOR column_name IN ({", ".join(profiles.CODE_COLUMNS)}))
        GROUP BY 1, 2, 3),
    files AS (
        SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
        FROM trips_raw GROUP BY file_month QUALIFY previous_month IS NOT NULL)
    SELECT file_month, column_name, previous_month, sum(abs(present - past)) / 2 AS distance,
           count(*) FILTER (past = 0) AS new_values, count(*) FILTER (present = 0) AS lost_values
    FROM (SELECT files.*, column_name, code,
                 coalesce(sum(share) FILTER (shares.file_month = files.file_month), 0) AS present,
                 coalesce(sum(share) FILTER (shares.file_month = previous_month), 0) AS past
          FROM files JOIN shares ON shares.file_month IN (files.file_month, previous_month)
          GROUP BY ALL)
    GROUP BY ALL"""


def rejected_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize the rows and revenue rejected by validation, per raw file, vendor and reason."""
    return profiles.compute_rejected_revenue(read_table(spark, snapshot, "trips_raw"))


REJECTED_REVENUE_SQL = f"""
    SELECT file_month, vendorid AS vendor_id, {sql.REJECTION_REASON} AS reason,
           count(*) AS rejected_rows, {sql.REVENUE} AS rejected_revenue,
           rejected_rows / max(vendor_rows) AS vendor_share
    FROM (SELECT *, count(*) OVER (PARTITION BY file_month, vendorid) AS vendor_rows FROM trips_raw)
    WHERE NOT {sql.IS_VALID} GROUP BY 1, 2, 3"""


def approx_amount_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 of billed totals per raw file and payment type."""
    return profiles.compute_amount_quantiles(read_table(spark, snapshot, "trips_raw"))


def drop_repeated_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate valid raw trips, adding each trip's occurrence and source file counts."""
    return repeats.deduplicate_trips(read_table(spark, snapshot, "trips_raw"))


DROP_REPEATED_TRIPS_SQL = f"""
    SELECT {sql.RAW_COLUMNS}, min(file_month) AS first_file_month, count(*) AS copies,
           count(DISTINCT file_month) AS files
    FROM trips_raw WHERE {sql.IS_VALID} GROUP BY ALL"""


def revenue_without_repeats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each vendor's daily trips and revenue, before and after deduplicating fact rows."""
    return repeats.compute_deduplicated_revenue(
        read_table(spark, snapshot, "fact_trips")
    )


REVENUE_WITHOUT_REPEATS_SQL = f"""
    WITH counted AS (
        SELECT {sql.PICKUP_DATE} AS pickup_date, vendor_id, once, count(*) AS n,
               {sql.REVENUE} AS amount
        FROM (SELECT {", ".join(schema.TRIP_VALUES)}, false AS once FROM fact_trips
              UNION ALL SELECT DISTINCT {", ".join(schema.TRIP_VALUES)}, true FROM fact_trips)
        GROUP BY 1, 2, 3)
    SELECT pickup_date, vendor_id,
           max(n) FILTER (NOT once) AS trips, max(n) FILTER (once) AS distinct_trips,
           max(amount) FILTER (NOT once) AS revenue, max(amount) FILTER (once) AS distinct_revenue
    FROM counted GROUP BY ALL"""


def approx_distinct_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate per-file and cumulative distinct trips from a stored sketch of each raw file."""
    sandbox = Sandbox(spark, snapshot)
    sketches = repeats.TripSketches(sandbox.warehouse)
    sketches.add(sandbox.table("trips_raw"))
    return sketches.estimates()


def link_resent_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group near-duplicate fact records: the same trip resent with timestamps seconds apart."""
    return resends.link_resent_trips(read_table(spark, snapshot, "fact_trips"))


LINK_RESENT_TRIPS_SQL = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT {", ".join(resends.TRIP_MATCH_KEYS)}, tpep_pickup_datetime AS pickup,
               tpep_dropoff_datetime AS dropoff, count(*) AS copies, row_number() OVER () AS id
        FROM fact_trips WHERE isfinite(trip_distance) AND isfinite(total_amount)
        GROUP BY 1, 2, 3, 4, 5, 6, 7),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other
        FROM points a JOIN points b USING ({", ".join(resends.TRIP_MATCH_KEYS)})
        WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 30000000
          AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 30000000),
    reached AS (
        SELECT * FROM links
        UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)
    SELECT {", ".join(resends.TRIP_MATCH_KEYS)}, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
           min(dropoff) AS first_dropoff, CAST(sum(copies) AS BIGINT) AS records
    FROM points JOIN (SELECT id, min(other) AS root FROM reached GROUP BY id) USING (id)
    GROUP BY 1, 2, 3, 4, 5, root HAVING records > 1"""


def stratified_audit_sample(spark: SparkSession, snapshot: str) -> DataFrame:
    """Draw a deterministic sample of up to 100 fact rows per batch and vendor, with weights."""
    return sampling.audit_sample(read_table(spark, snapshot, "fact_trips"))
