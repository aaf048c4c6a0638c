"""Count duplicate trips in a stream, with no limit on how far apart the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from farehouse import schema
from farehouse.functions.calendar import day_of
from farehouse.functions.identity import DIGEST_COLUMNS, digest
from farehouse.operators.validation import filter_valid_trips
from farehouse.sources.tables import DailyTable
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.runner import start_stream
from farehouse.streaming.sinks import (
    upsert_totals,
    computed_once,
    commit_pending_files,
    write_ahead,
)

_MONITOR_NAME = "repeated_trips"
_SEEN_TRIPS_SCHEMA: schema.Columns = {**DIGEST_COLUMNS, "pickup_date": "date"}
_COUNTS_SCHEMA: schema.Columns = {"received_rows": "bigint", "distinct_trips": "bigint"}
_REPORT_SCHEMA: schema.Columns = {
    "vendor_id": "int",
    **_COUNTS_SCHEMA,
    "pickup_date": "date",
}


class DuplicateMonitor:
    """Track received row counts and exact distinct trip counts per pickup date and vendor.

    This requires the full history of trips, which is too large for a state store, so their digests
    are stored in a ledger table. Duplicates share a pickup time, so each micro-batch is joined only
    to the ledger partitions for its pickup dates, and its counts are added to those dates' totals.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.ledger = warehouse.table(
            DailyTable, "etl", "seen_trips", _SEEN_TRIPS_SCHEMA
        )
        self.table = warehouse.table(DailyTable, "mart", _MONITOR_NAME, _REPORT_SCHEMA)

    def follow(self, raw_df: DataFrame, *, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that updates the report."""
        trips_df = filter_valid_trips(raw_df).select(
            day_of(schema.PICKUP).alias("pickup_date"),
            col("vendorid").alias("vendor_id"),
            *digest(schema.RAW),
        )
        return start_stream(
            self.warehouse, _MONITOR_NAME, trips_df, self._take_in, every=every
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed micro-batch."""
        duplicates_expr = "received_rows - distinct_trips AS repeated_rows"
        return self.table.read().selectExpr(
            "pickup_date", "vendor_id", *_COUNTS_SCHEMA, duplicates_expr
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The ledger commits last, so retries count against its prior state."""
        work_dir = self.warehouse.stream_folder(_MONITOR_NAME)
        num_partitions = int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        seen_df = self.ledger.read(self.ledger.keys_in(batch_df)).selectExpr(
            *DIGEST_COLUMNS, "true AS seen"
        )
        joined_df = (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .join(seen_df, list(DIGEST_COLUMNS), "left")
        )
        with computed_once(joined_df) as trips_df:
            new_trips_df = trips_df.filter(isnull("seen")).repartitionByRange(
                num_partitions, "pickup_date", *DIGEST_COLUMNS
            )
            counts_df = trips_df.groupBy("pickup_date", "vendor_id").agg(
                F.sum("count").alias("received_rows"),
                count_if(isnull("seen")).alias("distinct_trips"),
            )
            write_ahead(self.ledger, new_trips_df, f"{work_dir}/entries", batch_id)
            upsert_totals(
                self.table, counts_df, _COUNTS_SCHEMA, f"{work_dir}/counts", batch_id
            )
        commit_pending_files(self.ledger, f"{work_dir}/entries")
