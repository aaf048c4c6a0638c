"""Reports on revenue, routes and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.conform import to_warehouse_schema
from farehouse.operators.validation import filter_valid_trips
from farehouse.queries import sql_parts as sql
from farehouse.queries.sandbox import DIMENSIONS
from farehouse.reports import revenue, routes, traffic
from farehouse.schema import PICKUP
from farehouse.sources.snapshot import read_table, read_tables


def revenue_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up mart measures by month, vendor and payment type, with subtotals and a grand total."""
    return revenue.revenue_rollup(
        *read_tables(spark, snapshot, "fact_trips", *DIMENSIONS)
    )


REVENUE_ROLLUP_SQL = f"""
    SELECT CASE grouping(pickup_month, vendor_name, payment_type_desc)
                WHEN 0 THEN 'payment' WHEN 1 THEN 'vendor' WHEN 3 THEN 'month' ELSE 'all'
           END AS grain, pickup_month, vendor_name, payment_type_desc, {sql.MEASURES}
    FROM (SELECT * REPLACE (coalesce(vendor_name, 'Unknown') AS vendor_name,
                            coalesce(payment_type_desc, 'Unknown') AS payment_type_desc),
                 {sql.month_id_sql(PICKUP)} AS pickup_month
          FROM fact_trips {sql.LABEL_JOINS})
    GROUP BY ROLLUP (pickup_month, vendor_name, payment_type_desc)"""


def revenue_moving_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily revenue per vendor with rolling seven-day and month-to-date totals."""
    return revenue.compute_rolling_totals(read_table(spark, snapshot, "fact_trips"))


REVENUE_MOVING_TOTALS_SQL = f"""
    SELECT *,
           round(sum(revenue) OVER (PARTITION BY vendor_id ORDER BY pickup_date
                                    RANGE INTERVAL 6 DAY PRECEDING), 2) AS revenue_7_days,
           round(sum(revenue) OVER (PARTITION BY vendor_id, date_trunc('month', pickup_date)
                                    ORDER BY pickup_date), 2) AS revenue_month_to_date
    FROM (SELECT vendor_id, {sql.PICKUP_DATE} AS pickup_date, count(*) AS trips,
                 {sql.REVENUE} AS revenue
          FROM fact_trips GROUP BY ALL)"""


def vendor_share_by_month(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank vendors by monthly revenue, including their share and previous month's revenue."""
    return revenue.compute_vendor_shares(read_table(spark, snapshot, "fact_trips"))


VENDOR_SHARE_BY_MONTH_SQL = f"""
    WITH monthly AS (
        SELECT *, round(sum(revenue) OVER (PARTITION BY start), 2) AS month_total
        FROM (SELECT date_trunc('month', {PICKUP}) AS start, vendor_id, count(*) AS trips,
                     {sql.REVENUE} AS revenue
              FROM fact_trips GROUP BY ALL))
    SELECT {sql.month_id_sql("start")} AS pickup_month, vendor_id, trips, revenue,
           CASE WHEN month_total > 0 THEN revenue / month_total END AS revenue_share,
           CAST(rank() OVER (PARTITION BY start ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
           (SELECT earlier.revenue FROM monthly earlier
            WHERE earlier.start + INTERVAL 1 MONTH = monthly.start
              AND earlier.vendor_id IS NOT DISTINCT FROM monthly.vendor_id) AS previous_revenue
    FROM monthly"""


def top_routes_by_month(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top ten routes by revenue for each pickup month."""
    return routes.find_top_routes(read_table(spark, snapshot, "fact_trips"))


TOP_ROUTES_BY_MONTH_SQL = f"""
    SELECT pickup_month,
           CAST(row_number() OVER (PARTITION BY pickup_month
                                   ORDER BY revenue DESC, pu_location_id, do_location_id)
                AS INTEGER) AS route_rank, pu_location_id, do_location_id, trips, revenue
    FROM (SELECT {sql.month_id_sql(PICKUP)} AS pickup_month, pu_location_id, do_location_id,
                 count(*) AS trips, {sql.REVENUE} AS revenue
          FROM fact_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
          GROUP BY ALL)
    QUALIFY route_rank <= 10"""


def approx_frequent_routes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return routes that account for at least 0.1% of the valid raw trips with a known route."""
    raw_df = read_table(spark, snapshot, "trips_raw")
    return routes.find_frequent_routes(to_warehouse_schema(filter_valid_trips(raw_df)))


APPROX_FREQUENT_ROUTES_SQL = f"""
    SELECT pu_location_id, do_location_id, count(*) AS estimated_trips,
           CAST(sum(count(*)) OVER () AS BIGINT) AS all_trips
    FROM {sql.VALID_TRIPS} WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY 1, 2 QUALIFY estimated_trips * 1000 >= all_trips"""


def route_duration_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentile trip duration for each route."""
    return routes.compute_duration_percentiles(
        read_table(spark, snapshot, "fact_trips")
    )


ROUTE_DURATION_PERCENTILES_SQL = """
    SELECT pu_location_id, do_location_id, trips,
           seconds[(trips * 50 + 99) // 100] AS p50_seconds,
           seconds[(trips * 90 + 99) // 100] AS p90_seconds,
           seconds[(trips * 99 + 99) // 100] AS p99_seconds
    FROM (SELECT pu_location_id, do_location_id, count(*) AS trips,
                 list_sort(list((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
                                / 1e6)) AS seconds
          FROM fact_trips
          WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
            AND tpep_dropoff_datetime > tpep_pickup_datetime
          GROUP BY ALL)"""


def zone_hourly_flows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return hourly pickups, dropoffs and revenue for each zone."""
    return traffic.compute_hourly_flows(read_table(spark, snapshot, "fact_trips"))


ZONE_HOURLY_FLOWS_SQL = f"""
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
           dropoffs - pickups AS net_arrivals, {sql.REVENUE} AS revenue
    FROM (SELECT pu_location_id, tpep_pickup_datetime, true, total_amount FROM fact_trips
          UNION ALL SELECT do_location_id, tpep_dropoff_datetime, false, NULL FROM fact_trips
         ) ends(location_id, moment, is_pickup, total_amount)
    WHERE location_id IS NOT NULL GROUP BY 1, 2"""


def peak_concurrent_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the peak number of concurrent trips per vendor and day, and when it occurred."""
    return traffic.compute_peak_concurrency(read_table(spark, snapshot, "fact_trips"))


PEAK_CONCURRENT_TRIPS_SQL = """
    WITH events AS (
        SELECT vendor_id, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
               unnest([1, -1]) AS change
        FROM fact_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
    SELECT vendor_id, CAST(moment AS DATE) AS pickup_date,
           CAST(max(under_way) AS BIGINT) AS peak_trips,
           first(moment ORDER BY under_way DESC, moment) AS peak_at
    FROM (SELECT *, sum(change) OVER (PARTITION BY vendor_id ORDER BY moment) AS under_way
          FROM events)
    WHERE change = 1 GROUP BY 1, 2"""
