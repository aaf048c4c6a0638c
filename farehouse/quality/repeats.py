"""Detect and measure exact duplicate trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from farehouse import schema
from farehouse.functions.calendar import day_of, month_index
from farehouse.functions.identity import digest, fingerprint
from farehouse.functions.money import revenue
from farehouse.months import Month
from farehouse.operators.batches import get_distinct_months
from farehouse.operators.validation import filter_valid_trips
from farehouse.sources.tables import MonthlyTable
from farehouse.sources.warehouse import Warehouse

# 2**16 registers: at most 64 KiB per file, for a standard error of 0.4%.
_HLL_PRECISION = 16


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Return one row per distinct valid trip, with its first file month and copy and file counts."""
    return (
        filter_valid_trips(raw)
        .withColumn("month_index", month_index("file_month"))
        .groupBy(*schema.RAW)
        .agg(
            F.min("file_month").alias("first_file_month"),
            count("*").alias("copies"),
            _count_distinct_months(get_distinct_months(raw, "file_month")).alias(
                "files"
            ),
        )
    )


def compute_deduplicated_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily trip counts and revenue per vendor, before and after deduplication.

    Loads keep duplicates within and across batches, so the mart is overstated by the difference.
    """
    keys = day_of(schema.PICKUP).alias("pickup_date"), "vendor_id"
    return (
        trips.groupBy(*keys, "total_amount", *digest(schema.TRIP_VALUES))
        .count()
        .withColumn("as_loaded", col("total_amount") * col("count"))
        .groupBy("pickup_date", "vendor_id")
        .agg(
            F.sum("count").alias("trips"),
            count("*").alias("distinct_trips"),
            revenue("as_loaded").alias("revenue"),
            revenue().alias("distinct_revenue"),
        )
    )


def _count_distinct_months(months: list[Month]) -> Column:
    """Count distinct `month_index` values with a bitmap, as `count_distinct` would shuffle twice."""
    word_indices = sorted({(month.year * 12 + month.number) // 64 for month in months})
    bit_counts = [
        f"bit_count(bit_or(IF(month_index DIV 64 = {index}, shiftleft(1L, month_index % 64), 0L)))"
        for index in word_indices
    ]
    return expr(" + ".join(["0L", *bit_counts]))


class TripSketches:
    """Persisted per-file HyperLogLog sketches of trips, for cheap duplicate delivery detection."""

    def __init__(self, warehouse: Warehouse) -> None:
        columns = {"total_rows": "bigint", "sketch": "binary", "file_month": "date"}
        self.table = warehouse.table(MonthlyTable, "etl", "trip_sketches", columns)

    def add(self, raw: DataFrame) -> None:
        """Create or overwrite the sketch of each file in `raw`, without reading other files."""
        sketch = hll_sketch_agg("trip", _HLL_PRECISION)
        self.table.overwrite(
            raw.select("file_month", fingerprint(schema.RAW).alias("trip"))
            .groupBy("file_month")
            .agg(count("*").alias("total_rows"), sketch.alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate per-file and cumulative distinct trip counts using only the stored sketches."""
        running_window = Window.orderBy("file_month").rowsBetween(
            Window.unboundedPreceding, 0
        )
        file_estimate = hll_sketch_estimate("sketch")
        running_estimate = hll_sketch_estimate(
            hll_union_agg("sketch").over(running_window)
        )
        return self.table.read().select(
            "file_month",
            "total_rows",
            least(file_estimate, "total_rows").alias("distinct_trips"),
            least(running_estimate, F.sum("total_rows").over(running_window)).alias(
                "distinct_trips_to_date"
            ),
        )
