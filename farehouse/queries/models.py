"""Queries that fit models to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.fare_ranges import clip_fares
from farehouse.models.forecast import forecast_revenue
from farehouse.models.predictions import predict_durations, predict_tips
from farehouse.models.tariffs import fit_tariffs
from farehouse.models.unusual import score_trips
from farehouse.models.zone_kinds import cluster_zones
from farehouse.models.zone_rank import rank_zones
from farehouse.queries import sql_parts as sql
from farehouse.sources.snapshot import read_table


def clip_fare_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize fares per pickup zone after removing outliers by iterative 3-sigma clipping."""
    return clip_fares(read_table(spark, snapshot, "fact_trips"))


CLIP_FARE_OUTLIERS_SQL = """
    WITH RECURSIVE passes AS (
        SELECT pu_location_id, count(*) AS trips, 0 AS rounds, list(fare_amount) AS kept
        FROM fact_trips
        WHERE pu_location_id IS NOT NULL AND fare_amount > 0 AND isfinite(fare_amount) GROUP BY 1
        UNION ALL
        SELECT pu_location_id, trips, rounds + 1,
               [fare FOR fare IN kept IF abs(fare - mean) <= 3 * deviation + 0.000001] AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
        WHERE rounds < 20 AND len(near) < len(kept))
    SELECT pu_location_id, trips, len(kept) AS kept_trips, rounds, list_avg(kept) AS mean_fare,
           list_min(kept) AS min_fare, list_max(kept) AS max_fare
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY pu_location_id)"""


def zone_flow_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each zone's PageRank per batch, with routes weighted by trip count."""
    return rank_zones(read_table(spark, snapshot, "fact_trips"))


ZONE_FLOW_RANK_SQL = """
    WITH RECURSIVE routes AS MATERIALIZED (
        SELECT partition_date, pu_location_id AS location_id, do_location_id, count(*) AS trips
        FROM fact_trips WHERE location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL),
    zones AS MATERIALIZED (
        SELECT partition_date, zone AS location_id, CAST(sum(leaving) AS BIGINT) AS trips_out,
               CAST(sum(trips - leaving) AS BIGINT) AS trips_in,
               1 / count(*) OVER (PARTITION BY partition_date) AS even_share
        FROM (SELECT partition_date, trips, unnest([location_id, do_location_id]) AS zone,
                     unnest([trips, 0]) AS leaving FROM routes)
        GROUP BY 1, 2),
    walk AS (
        SELECT *, even_share AS score, 0 AS step FROM zones
        UNION ALL
        SELECT zones.*, coalesce(inflow, 0) + even_share * (1 - sum(inflow) OVER batch),
               max(step) OVER batch + 1
        FROM zones LEFT JOIN (
            SELECT partition_date, do_location_id AS location_id, step,
                   0.85 * sum(score * trips / trips_out) AS inflow
            FROM walk JOIN routes USING (partition_date, location_id) GROUP BY ALL
        ) USING (partition_date, location_id)
        WINDOW batch AS (PARTITION BY partition_date) QUALIFY max(step) OVER batch < 170)
    SELECT partition_date, location_id, score, trips_out, trips_in FROM walk WHERE step = 170"""


def fit_fare_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute for each rate code."""
    return fit_tariffs(read_table(spark, snapshot, "fact_trips"))


def predict_trip_duration(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict trip durations for the latest batch with a model trained on earlier batches."""
    return predict_durations(read_table(spark, snapshot, "fact_trips"))


def predict_tip_amount(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict tip amounts for the latest batch with a model trained on earlier batches."""
    return predict_tips(read_table(spark, snapshot, "fact_trips"))


def forecast_daily_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Forecast each vendor's daily revenue for the month after the latest batch."""
    return forecast_revenue(read_table(spark, snapshot, "fact_trips"))


FORECAST_DAILY_REVENUE_SQL = f"""
    WITH history AS (
        SELECT {sql.days_in_month_sql("partition_date")} AS day
        FROM (SELECT DISTINCT partition_date FROM fact_trips)),
    coming AS (
        SELECT {sql.days_in_month_sql("max(partition_date) + INTERVAL 1 MONTH")} AS day FROM fact_trips),
    earned AS (
        SELECT vendor_id, {sql.PICKUP_DATE} AS day, {sql.REVENUE} AS revenue FROM fact_trips
        WHERE vendor_id IS NOT NULL AND {sql.PICKUP_DATE} IN (FROM history) GROUP BY ALL),
    every_day AS (
        SELECT vendor_id, day, coalesce(revenue, 0) AS amount, epoch(day) AS time
        FROM (SELECT day, unnest((SELECT list(DISTINCT vendor_id) FROM earned)) AS vendor_id
              FROM history)
        LEFT JOIN earned USING (vendor_id, day)),
    fits AS (
        SELECT vendor_id, dayofweek(day) AS weekday, avg(amount) AS level, avg(time) AS middle,
               sum(regr_sxy(amount, time)) OVER vendor / sum(regr_sxx(amount, time)) OVER vendor
                   AS slope
        FROM every_day GROUP BY 1, 2 WINDOW vendor AS (PARTITION BY vendor_id))
    SELECT vendor_id, day AS forecast_date,
           level + slope * (epoch(day) - middle) AS forecast_revenue,
           (SELECT CAST(count(*) AS INTEGER) FROM history) AS history_days
    FROM fits JOIN coming ON weekday = dayofweek(day)"""


def cluster_zone_profiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return cluster_zones(read_table(spark, snapshot, "fact_trips"))


def score_unusual_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each trip in the fact table with its anomaly score and the feature driving it."""
    return score_trips(read_table(spark, snapshot, "fact_trips"))
