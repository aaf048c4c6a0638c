"""A mart with one row per day, vendor and payment type, aggregated across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, inline, sort_array, struct

from farehouse import schema
from farehouse.functions.calendar import month_id
from farehouse.months import Month, Months, normalize_months
from farehouse.operators import revenue
from farehouse.operators.batches import get_distinct_months, filter_batches
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import MonthlyTable, Table
from farehouse.sources.warehouse import Warehouse

_MERGE_KEYS = ("pickup_month", *schema.MART_KEYS)
_CONTRIBUTION_SCHEMA: schema.Columns = {
    "partition_date": "date",
    **revenue.SUBTOTALS_SCHEMA,
}
_MERGED_MART_SCHEMA: schema.Columns = {
    **schema.MART,
    "batches": "bigint",
    "shares": f"array<struct<{schema.to_ddl(_CONTRIBUTION_SCHEMA)}>>",
    "pickup_month": "int",
}
_MERGE_LOG_SCHEMA: schema.Columns = {
    "partition_date": "date",
    "pickup_month": "int",
    "load_ts": "timestamp_ntz",
}


class MergedMart:
    """An incremental mart whose rows store one partial aggregate per contributing monthly batch.

    These contributions allow late-arriving trips to be merged without rereading earlier batches,
    keep the average tip weighted by trip, and make merges idempotent.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.table = warehouse.table(
            MonthlyTable,
            "mart",
            "daily_revenue_merged",
            _MERGED_MART_SCHEMA,
            sort_by=schema.MART_KEYS,
        )
        self.log = warehouse.table(Table, "etl", "merged_batches", _MERGE_LOG_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *schema.MART_KEYS, *schema.MART_MEASURES, "batches"
        )

    def merge(self, months: Months, trips: DataFrame | None = None) -> list[Month]:
        """Merge the given batches that have not been merged yet, and return their months."""
        merged_months = set(get_distinct_months(self.log.read()))
        new_months = [
            month for month in normalize_months(months) if month not in merged_months
        ]
        if new_months:
            self.restate(new_months, trips)
        return new_months

    def restate(self, months: Months, trips: DataFrame | None = None) -> None:
        """Recompute the given batches' contributions from the fact table or `trips`.

        Only the pickup-month partitions they contribute to, now or previously, are read and written.
        """
        months = normalize_months(months)
        contributions_df = materialize(self._shares(months, trips))
        partitions_df = contributions_df.select(
            "partition_date", "pickup_month"
        ).distinct()
        previous_partitions_df = filter_batches(self.log.read(), months).select(
            *partitions_df.columns
        )
        affected_partitions = self.table.keys_in(
            partitions_df.union(previous_partitions_df)
        )
        other_contributions_df = (
            self.table.read(affected_partitions)
            .select(*_MERGE_KEYS, inline("shares"))
            .filter(~col("partition_date").isin([month.start for month in months]))
        )
        totals_df = (
            other_contributions_df.unionByName(contributions_df)
            .groupBy(*_MERGE_KEYS)
            .agg(
                *revenue.build_subtotal_aggregates(),
                count("*").alias("batches"),
                sort_array(collect_list(struct(*_CONTRIBUTION_SCHEMA))).alias("shares"),
            )
        )
        self.table.replace(revenue.with_measures(totals_df), affected_partitions)
        self.log.append(partitions_df)

    def _shares(self, months: list[Month], trips: DataFrame | None) -> DataFrame:
        warehouse = self.warehouse
        batch_trips_df = filter_batches(
            warehouse.fact.read() if trips is None else trips, months
        )
        labelled_df = revenue.label_subtotals(
            revenue.aggregate_subtotals_by_code(batch_trips_df, "partition_date"),
            warehouse.vendors.read(),
            warehouse.payment_types.read(),
        )
        return (
            revenue.fill_missing_labels(labelled_df)
            .withColumn("pickup_month", month_id("pickup_date"))
            .groupBy(*_MERGE_KEYS, "partition_date")
            .agg(*revenue.build_subtotal_aggregates())
        )
