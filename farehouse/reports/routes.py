"""Reports on routes. A route is an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from farehouse.functions.calendar import month_id
from farehouse.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    trip_duration_micros,
)
from farehouse.functions.money import revenue
from farehouse.operators.ranks import select_by_rank
from farehouse.schema import DROPOFF, PICKUP, ROUTE


def filter_known_routes(trips_df: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zones."""
    return trips_df.filter(" AND ".join(f"{column} IS NOT NULL" for column in ROUTE))


def find_top_routes(trips_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by revenue per pickup month, breaking ties by lowest zone IDs."""
    rank_window = Window.partitionBy("pickup_month").orderBy(desc("revenue"), *ROUTE)
    return (
        filter_known_routes(trips_df)
        .groupBy(month_id(PICKUP).alias("pickup_month"), *ROUTE)
        .agg(count("*").alias("trips"), revenue().alias("revenue"))
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .select("pickup_month", "route_rank", *ROUTE, "trips", "revenue")
    )


def find_frequent_routes(
    trips_df: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return routes with at least `1 / support_denominator` of all trips that have a known route.

    The counts are exact: each task holds one counter per route, which takes no more memory than a
    sufficiently accurate sketch would.
    """
    route_counts_df = (
        filter_known_routes(trips_df)
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    total_trips = route_counts_df.select(F.sum("estimated_trips")).scalar()
    return route_counts_df.withColumn("all_trips", total_trips).filter(
        col("estimated_trips") * support_denominator >= col("all_trips")
    )


def compute_duration_percentiles(
    trips_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact trip duration percentiles per route by nearest rank, without interpolation."""
    percentiles = sorted(set(percentiles))
    if not percentiles or not all(0 < percentile <= 100 for percentile in percentiles):
        raise ValueError("give at least one percent, each above 0 and at most 100")

    def count_percentiles_reached(rank: Column, row_count: Column) -> Column:
        reached_flags = (
            (row_count * percentile <= rank * 100).cast("int")
            for percentile in percentiles
        )
        return reduce(operator.add, reached_flags)

    positive_duration_df = filter_known_routes(trips_df).filter(
        col(DROPOFF) > col(PICKUP)
    )
    percentiles_df = select_by_rank(
        positive_duration_df.withColumn("micros", trip_duration_micros()),
        keys=ROUTE,
        order=["micros"],
        picks_through=count_percentiles_reached,
        bucket_bits=MICROS_PER_MINUTE.bit_length(),
    )
    seconds = col("micros") / MICROS_PER_SECOND
    return percentiles_df.groupBy(*ROUTE, col("group_rows").alias("trips")).agg(
        *(
            F.max(when(col("pick") == index, seconds)).alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles, start=1)
        )
    )
