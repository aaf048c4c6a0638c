"""Report tables that are updated incrementally from a stream of raw trips.

No watermark is used: trips can arrive months late, and a single pickup dated years ahead would
advance the watermark past all of them. No state store is used either, since it would grow without
bound. Instead, each micro-batch is aggregated independently and added to the stored totals.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from farehouse import schema
from farehouse.functions.calendar import day_of, month_id
from farehouse.operators import revenue
from farehouse.operators.conform import to_warehouse_schema
from farehouse.operators.validation import filter_valid_trips
from farehouse.reports.traffic import compute_sliding_demand
from farehouse.sources.tables import DailyTable, MonthlyTable, PartitionedTable
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.runner import start_stream
from farehouse.streaming.sinks import upsert_totals

_CODE_SCHEMA: schema.Columns = {"vendor_id": "int", "payment_type": "bigint"}
_WINDOW_SCHEMA: schema.Columns = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
}


class LiveReport(ABC):
    """Running totals updated by each micro-batch. The last of `keys` is the partition column."""

    name: str
    kind: type[PartitionedTable]
    reads: Sequence[str]
    keys: schema.Columns
    measures: schema.Columns

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.table = warehouse.table(
            self.kind, "mart", self.name, {**self.measures, **self.keys}
        )

    @abstractmethod
    def aggregate(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate valid trips into the report's `measures`, grouped by its `keys`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the report as of the last completed micro-batch."""

    def follow(self, raw_df: DataFrame, *, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that updates the report."""
        work_dir = f"{self.warehouse.stream_folder(self.name)}/pending"

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            upsert_totals(
                self.table, self.aggregate(batch_df), self.measures, work_dir, batch_id
            )

        trips_df = to_warehouse_schema(filter_valid_trips(raw_df)).select(*self.reads)
        return start_stream(
            self.warehouse, self.name, trips_df, upsert_batch, every=every
        )


class LiveRevenue(LiveReport):
    """Daily revenue by vendor and payment type, with late trips counted on their pickup date.

    Totals are stored by code and joined to the dimensions on read, so a label can be corrected
    without replaying the stream.
    """

    name = "live_revenue"
    kind = MonthlyTable
    reads = (
        schema.PICKUP,
        *_CODE_SCHEMA,
        "total_amount",
        "tip_amount",
        "passenger_count",
    )
    keys = {"pickup_date": "date", **_CODE_SCHEMA, "pickup_month": "int"}
    measures = revenue.SUBTOTALS_SCHEMA

    def aggregate(self, trips_df: DataFrame) -> DataFrame:
        return revenue.aggregate_subtotals_by_code(trips_df).withColumn(
            "pickup_month", month_id("pickup_date")
        )

    def read(self) -> DataFrame:
        dimensions = self.warehouse.vendors.read(), self.warehouse.payment_types.read()
        return revenue.build_mart_rows(
            revenue.label_subtotals(self.table.read(), *dimensions)
        )


class LiveZoneDemand(LiveReport):
    """Pickups and revenue per zone, in one-hour windows that slide every 30 minutes."""

    name = "live_zone_demand"
    kind = DailyTable
    reads = (schema.PICKUP, "pu_location_id", "total_amount")
    keys = {"pu_location_id": "int", **_WINDOW_SCHEMA, "window_date": "date"}
    measures = {"trips": "bigint", "revenue": "double"}

    def aggregate(self, trips_df: DataFrame) -> DataFrame:
        return compute_sliding_demand(trips_df).withColumn(
            "window_date", day_of("window_start")
        )

    def read(self) -> DataFrame:
        rounded_revenue = F.round(zeroifnull("revenue"), 2).alias("revenue")
        return self.table.read().select(
            "pu_location_id", *_WINDOW_SCHEMA, "trips", rounded_revenue
        )
