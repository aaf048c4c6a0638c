"""Load freshness checks and completeness estimates for late-arriving trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from farehouse.functions.calendar import (
    month_id,
    month_index,
    month_from_file_name,
    month_start,
    next_month,
)
from farehouse.operators.batches import count_rows_per_batch
from farehouse.operators.validation import filter_monthly_files
from farehouse.schema import PICKUP
from farehouse.sources.scratch import materialize


def get_load_status(
    listing: DataFrame, load_log: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return the load status of every month that has a file, an audit entry or fact rows.

    `days_to_arrive` is measured from month end to the file's last modification. A month is
    `outdated` if its file was modified after the last load, `unlogged` if it has fact rows but no
    audit entry, and `rows_gone` if its last load had rows but the fact table now has none (after
    a reset or expiry).
    """
    files = filter_monthly_files(listing).selectExpr(
        "file_month AS partition_date", "modified_at"
    )
    latest_loads = (
        load_log.groupBy(month_from_file_name("file_name").alias("partition_date"))
        .agg(
            F.max("load_ts").alias("last_loaded_at"),
            F.max(struct("load_ts", "rows_loaded"))["rows_loaded"].alias("logged_rows"),
        )
        .filter("partition_date IS NOT NULL")
    )
    status = (
        when(isnull("last_loaded_at") & (col("fact_rows") > 0), "unlogged")
        .when(isnull("last_loaded_at"), "not_loaded")
        .when(isnull("modified_at"), "file_gone")
        .when(col("modified_at") > col("last_loaded_at"), "outdated")
        .when((col("fact_rows") == 0) & (col("logged_rows") > 0), "rows_gone")
        .otherwise("current")
    )
    return (
        files.join(latest_loads, "partition_date", "full")
        .join(count_rows_per_batch(fact, "fact_rows"), "partition_date", "full")
        .fillna(0, "fact_rows")
        .select(
            col("partition_date").alias("batch_month"),
            "modified_at",
            datediff("modified_at", next_month("partition_date")).alias(
                "days_to_arrive"
            ),
            "last_loaded_at",
            "fact_rows",
            status.alias("status"),
        )
    )


def estimate_month_completeness(trips: DataFrame) -> DataFrame:
    """Estimate the completeness of each loaded month, accounting for late-arriving trips.

    A month's pending batches are the later ones not yet loaded, up to the maximum delay observed
    for any loaded month. The ratio of late to on-time trips at each delay is estimated from the
    months whose batch at that delay is loaded. `completeness` is the fraction of expected trips
    already present in `trips`.
    """
    pickup_month = month_start(PICKUP).alias("month")
    counts = materialize(trips.groupBy("partition_date", pickup_month).count())
    loaded_batches = counts.selectExpr("partition_date", "true AS loaded").distinct()
    month_totals = (
        counts.groupBy("month")
        .agg(
            F.sum("count").alias("trips"),
            expr("sum(count) FILTER (WHERE partition_date = month) AS on_time_trips"),
        )
        .filter("on_time_trips > 0")
    )
    delay = month_index("partition_date") - month_index("month")
    max_delay = (
        counts.join(month_totals, "month")
        .agg(greatest(F.max(delay), lit(1)))
        .first()[0]
    )
    later_months = expr(
        f"transform(sequence(1, {max_delay}), ahead -> add_months(month, ahead))"
    )
    delay_window = Window.partitionBy(delay)
    late_ratio = try_divide(
        F.sum("count").over(delay_window),
        F.sum(when(col("loaded"), col("on_time_trips"))).over(delay_window),
    )
    return (
        month_totals.withColumn("partition_date", explode(later_months))
        .join(loaded_batches, "partition_date", "left")
        .join(counts, ["partition_date", "month"], "left")
        .withColumn(
            "to_come", when(isnull("loaded"), late_ratio * col("on_time_trips"))
        )
        .groupBy(month_id("month").alias("pickup_month"), "trips", "on_time_trips")
        .agg(
            count_if(isnull("loaded")).alias("batches_awaited"),
            zeroifnull(F.sum("to_come")).alias("trips_to_come"),
        )
        .withColumn("completeness", expr("trips / (trips + trips_to_come)"))
    )
