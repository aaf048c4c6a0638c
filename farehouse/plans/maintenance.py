"""Table maintenance: partition preparation, retention, compaction, exports and reclustering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farehouse import schema
from farehouse.functions.calendar import day_of, month_id, next_month, partition_name
from farehouse.months import Month, Months, normalize_months
from farehouse.session import create_local_df
from farehouse.sources.filesystem import DiskUsage
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.tables import MonthlyTable
from farehouse.sources.warehouse import Warehouse

_PICKUP_SORT_KEYS = ("pickup_month", "pickup_date", "vendor_id", "payment_type")


def prepare_partitions(table: MonthlyTable, months: Months) -> DataFrame:
    """Create or truncate the given partitions, to prepare a reload or permanently remove data.

    Returns every partition with its bounds, a `created` flag and its row counts before and after.
    """
    rows_before = table.row_counts()
    table.clear(normalize_months(months))
    created = {month: month not in rows_before for month in table.partitions()}
    return _build_change_report(table, rows_before, "created", created).select(
        partition_name("partition_date").alias("partition_name"),
        col("partition_date").alias("start_date"),
        next_month("partition_date").alias("end_date"),
        "created",
        "rows_before",
        "rows_after",
    )


def expire_months(table: MonthlyTable, keep: int = 6) -> DataFrame:
    """Drop partitions older than the latest `keep` calendar months, and report on every partition.

    The retention window is measured from the latest non-empty partition, so that an empty
    partition created far in the future cannot cause historical data to expire.
    """
    if keep < 1:
        raise ValueError("at least the latest month must be kept")
    rows_before = table.row_counts()
    latest_month = max(
        (month for month, row_count in rows_before.items() if row_count), default=None
    )
    dropped = {
        month: latest_month is not None and month.plus(keep) <= latest_month
        for month in rows_before
    }
    table.drop(month for month in rows_before if dropped[month])
    return _build_change_report(table, rows_before, "dropped", dropped)


def compact_months(table: MonthlyTable, min_file_bytes: int = 8 << 20) -> DataFrame:
    """Compact multi-file partitions whose average file size is below `min_file_bytes`.

    Streaming writes typically produce such small files. Rows are unchanged, including their load
    time. Spark sizes the output files and splits large partitions across tasks. Stop all writers
    to the table first. Returns every partition with its file and row counts before and after.
    """

    def get_disk_usage() -> dict[Month, DiskUsage]:
        return {
            month: table.files.usage(table.folder(month))
            for month in table.partitions()
        }

    rows_before = table.row_counts()
    usage_before = get_disk_usage()
    months_to_compact = [
        month
        for month, usage in usage_before.items()
        if usage.files > 1 and usage.size < usage.files * min_file_bytes
    ]
    if months_to_compact:
        table.overwrite(
            table.read(months_to_compact).hint("rebalance", table.partition_by)
        )
    report_rows = [
        (
            month.start,
            month in months_to_compact,
            usage_before[month].files,
            usage.files,
            rows_before[month],
        )
        for month, usage in get_disk_usage().items()
    ]
    columns = {
        "partition_date": "date",
        "compacted": "boolean",
        **dict.fromkeys(("files_before", "files_after", "rows_before"), "bigint"),
    }
    return _with_rows_after(table, create_local_df(table.spark, report_rows, columns))


def export_months(trips: DataFrame, target: MonthlyFiles, months: Months) -> None:
    """Export each given batch, with all its columns, as a single file with its standard name."""
    target.write_plain_files(
        trips.withColumn("file_month", col("partition_date")), months
    )


def describe_exports(target: MonthlyFiles) -> DataFrame:
    """Read each exported file and return its codec, row count, and first and last pickup times."""
    file_metadata = [
        (month.start, month.file_name, ",".join(sorted(target.codecs(month))) or None)
        for month in target.months()
    ]
    columns = {"file_month": "date", "file_name": "string", "codec": "string"}
    stats_df = (
        target.read_declared()
        .groupBy("file_month")
        .agg(
            count("*").alias("file_rows"),
            F.min(schema.PICKUP).alias("first_pickup"),
            F.max(schema.PICKUP).alias("last_pickup"),
        )
    )
    report_df = create_local_df(target.spark, file_metadata, columns).join(
        stats_df, "file_month", "left"
    )
    return report_df.fillna(0, "file_rows").drop("file_month")


def recluster_by_pickup(
    warehouse: Warehouse, trips: DataFrame | None = None
) -> MonthlyTable:
    """Rebuild a copy of the fact table, or of `trips`, partitioned by pickup month.

    Date queries on the copy find late-arriving trips without scanning other batches. Files are
    sorted by day, vendor and payment type so that Parquet statistics enable data skipping. Spark
    colocates each day's trips and splits large days across tasks as needed.
    """
    columns = {**schema.TRIPS, "pickup_date": "date", "pickup_month": "int"}
    clustered_table = warehouse.table(
        MonthlyTable, "dds", "trips_by_pickup_month", columns
    )
    df = (warehouse.fact.read() if trips is None else trips).withColumns(
        {"pickup_date": day_of(schema.PICKUP), "pickup_month": month_id(schema.PICKUP)}
    )
    rebalanced_df = df.hint("rebalance", "pickup_date")
    clustered_table.replace_all(rebalanced_df.sortWithinPartitions(*_PICKUP_SORT_KEYS))
    return clustered_table


def _build_change_report(
    table: MonthlyTable,
    rows_before: Mapping[Month, int],
    flag_col: str,
    flags: Mapping[Month, bool],
) -> DataFrame:
    report_rows = [
        (month.start, flag, rows_before.get(month, 0)) for month, flag in flags.items()
    ]
    columns = {"partition_date": "date", flag_col: "boolean", "rows_before": "bigint"}
    return _with_rows_after(table, create_local_df(table.spark, report_rows, columns))


def _with_rows_after(table: MonthlyTable, report_df: DataFrame) -> DataFrame:
    counts = [
        (month.start, row_count) for month, row_count in table.row_counts().items()
    ]
    counts_df = create_local_df(
        table.spark, counts, {"partition_date": "date", "rows_after": "bigint"}
    )
    return report_df.join(counts_df, "partition_date", "left").fillna(0, "rows_after")
