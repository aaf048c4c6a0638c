"""Reconciliation checks across staging, the fact table, the mart and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    struct,
    when,
)

from farehouse.functions.calendar import day_of, month_id
from farehouse.functions.identity import fingerprint
from farehouse.functions.money import finite_sum, revenue
from farehouse.months import Month, Months, normalize_months
from farehouse.operators.batches import (
    get_distinct_months,
    count_rows_per_batch,
    filter_batches,
    with_batch_counts,
    with_partition_date,
)
from farehouse.schema import MART_KEYS, TRIP_CONTENT


def staging_gate(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Check, for each requested month, that staging is non-empty and has rows for that month."""
    months = with_partition_date(requests).select("partition_date").distinct()
    table_rows = staging.select(count("*")).scalar()
    counts = with_batch_counts(months, batch_rows=staging).select(
        col("partition_date").alias("batch_month"),
        table_rows.alias("table_rows"),
        "batch_rows",
    )
    return counts.withColumns(
        {"table_passed": col("table_rows") > 0, "batch_passed": col("batch_rows") > 0}
    )


def reconcile_layers(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare each batch's row count and revenue across layers, reporting the first mismatch."""

    def compute_totals(trips: DataFrame, layer: str) -> DataFrame:
        return trips.groupBy("partition_date").agg(
            count("*").alias(f"{layer}_rows"), revenue().alias(f"{layer}_revenue")
        )

    status = (
        when(col("staged_rows") == 0, "not_staged")
        .when(col("fact_rows") == 0, "not_loaded")
        .when(col("staged_rows") != col("fact_rows"), "rows_differ")
        .when(col("staged_revenue") != col("fact_revenue"), "revenue_differs")
        .otherwise("ok")
    )
    return (
        compute_totals(staging, "staged")
        .join(compute_totals(fact, "fact"), "partition_date", "full")
        .fillna(0)
        .select(
            "partition_date",
            "staged_rows",
            "fact_rows",
            "staged_revenue",
            "fact_revenue",
        )
        .withColumn("status", status)
    )


def diff_layers(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return trips whose occurrence counts differ between layers, for batches present in both.

    Most batches match and are ruled out by a scan, so only mismatched batches are shuffled.
    """
    combined = _union_layers(staging, fact)
    return (
        filter_batches(combined, _find_mismatched_batches(combined))
        .groupBy(*TRIP_CONTENT)
        .agg(
            count_if("staged").alias("staged_copies"),
            count_if(~col("staged")).alias("fact_copies"),
        )
        .filter("staged_copies <> fact_copies")
    )


def count_differences(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Count staging-only (`missing_rows`) and fact-only (`surplus_rows`) rows per staged batch."""
    differences = (
        diff_layers(staging, fact)
        .groupBy("partition_date")
        .agg(
            expr("sum(greatest(staged_copies - fact_copies, 0)) AS missing_rows"),
            expr("sum(greatest(fact_copies - staged_copies, 0)) AS surplus_rows"),
        )
    )
    return (
        with_batch_counts(count_rows_per_batch(staging, "staged_rows"), fact_rows=fact)
        .join(differences, "partition_date", "left")
        .fillna(0)
        .selectExpr(
            "partition_date",
            "IF(fact_rows = 0, staged_rows, missing_rows) AS missing_rows",
            "surplus_rows",
        )
    )


def reconcile_mart(stored: DataFrame, expected: DataFrame, built: Months) -> DataFrame:
    """Reconcile the stored mart with rows recomputed from the fact table, per pickup month.

    Trip counts are compared at the mart's grain, so `lost_trips` and `surplus_trips` are reported
    even when they cancel out over the month. Trips from batches not listed in `built` are counted
    as `unbuilt_trips` rather than as lost.
    """

    def prefix_measures(mart: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        measures = (
            f"total_trips AS {prefix}_trips",
            f"total_revenue AS {prefix}_revenue",
        )
        return mart.selectExpr(*MART_KEYS, *measures, *extra_columns)

    is_built = col("partition_date").isin(
        [month.start for month in normalize_months(built)]
    )
    expected = expected.withColumn("unbuilt_trips", when(~is_built, col("total_trips")))
    count_columns = ["mart_trips", "fact_trips", "unbuilt_trips"]
    status = (
        when(col("lost_trips") + col("surplus_trips") > 0, "trips_differ")
        .when(col("unbuilt_trips") > 0, "not_built")
        .when(col("mart_revenue") != col("fact_revenue"), "revenue_differs")
        .otherwise("ok")
    )
    return (
        prefix_measures(stored, "mart")
        .unionByName(
            prefix_measures(expected, "fact", "unbuilt_trips"), allowMissingColumns=True
        )
        .fillna(0, count_columns)
        .groupBy(*MART_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            *(
                finite_sum(name).alias(name)
                for name in ("mart_revenue", "fact_revenue")
            ),
        )
        .groupBy(month_id("pickup_date").alias("pickup_month"))
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            expr(
                "sum(greatest(fact_trips - unbuilt_trips - mart_trips, 0)) AS lost_trips"
            ),
            expr(
                "sum(greatest(mart_trips + unbuilt_trips - fact_trips, 0)) AS surplus_trips"
            ),
            *(revenue(name).alias(name) for name in ("mart_revenue", "fact_revenue")),
        )
        .withColumn("status", status)
    )


def reconcile_audit_log(load_log: DataFrame, fact: DataFrame) -> DataFrame:
    """Derive per-file row counts from a cumulative log and compare them with the fact table."""
    logged_counts = (
        _with_row_count_delta(load_log)
        .groupBy("file_name")
        .agg(
            count("*").alias("log_rows"),
            F.sum("gain").alias("logged_rows"),
            F.max("load_ts").alias("last_loaded_at"),
        )
    )
    fact_counts = fact.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("fact_rows")
    )
    status = (
        when(col("log_rows") == 0, "unlogged")
        .when(col("logged_rows") == col("fact_rows"), "ok")
        .otherwise("mismatch")
    )
    files = logged_counts.join(fact_counts, "file_name", "full").fillna(
        0, ["log_rows", "fact_rows"]
    )
    return files.withColumn("status", status)


def _union_layers(staging: DataFrame, fact: DataFrame) -> DataFrame:
    staged = staging.selectExpr(*TRIP_CONTENT, "true AS staged")
    return staged.union(fact.selectExpr(*TRIP_CONTENT, "false AS staged"))


def _find_mismatched_batches(combined: DataFrame) -> list[Month]:
    """Find batches present in both layers whose row counts or, if those match, checksums differ.

    The checksum is a sum of row hashes, with a collision probability of about 2**-64. The high and
    low halves are summed separately to fit in a bigint; an overflow is treated as a mismatch.
    """
    batch_counts = (
        combined.groupBy("partition_date")
        .agg(
            count_if("staged").alias("staged"), count_if(~col("staged")).alias("loaded")
        )
        .filter("staged > 0 AND loaded > 0")
        .collect()
    )
    count_matches = [
        row.partition_date for row in batch_counts if row.staged == row.loaded
    ]
    count_mismatches = [
        row.partition_date for row in batch_counts if row.staged != row.loaded
    ]
    checksum_mismatches = (
        filter_batches(combined, count_matches)
        .withColumns(
            {"hash": fingerprint(TRIP_CONTENT), "sign": expr("IF(staged, 1, -1)")}
        )
        .groupBy("partition_date")
        .agg(
            expr("try_sum(sign * shiftright(hash, 32)) AS high"),
            expr("try_sum(sign * shiftright(shiftleft(hash, 32), 32)) AS low"),
        )
        .filter("NOT (high <=> 0 AND low <=> 0)")
    )
    return normalize_months(
        [*count_mismatches, *get_distinct_months(checksum_mismatches)]
    )


def _with_row_count_delta(load_log: DataFrame) -> DataFrame:
    """Add each entry's row count delta from the previous entry, partitioning the sort by day."""
    sort_keys = ("load_ts", "rows_loaded", "file_name")
    entries = load_log.withColumn("day", day_of("load_ts"))
    opening_counts = (
        entries.groupBy("day")
        .agg(F.max(struct(*sort_keys))["rows_loaded"].alias("closing"))
        .select(
            "day", lag("closing", 1, 0).over(Window.orderBy("day")).alias("opening")
        )
    )
    previous_count = lag("rows_loaded").over(
        Window.partitionBy("day").orderBy(*sort_keys)
    )
    return entries.join(opening_counts, "day").withColumn(
        "gain", col("rows_loaded") - coalesce(previous_count, "opening")
    )
