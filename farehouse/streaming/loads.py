"""Streaming ingestion of monthly files, trip micro-batches and corrections into the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.concurrency import run_concurrently
from farehouse.months import Month
from farehouse.operators.conform import to_warehouse_schema
from farehouse.operators.validation import filter_rejected_trips, filter_valid_trips
from farehouse.plans.audit import read_progress
from farehouse.plans.deliveries import apply_deliveries, filter_deliveries
from farehouse.plans.loads import LoadLayers, LoadOutcome, load_files
from farehouse.schema import DELIVERY
from farehouse.sources.file_streams import read_file_stream, read_folder
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.arrivals import watch_folder
from farehouse.streaming.runner import start_stream
from farehouse.streaming.sinks import append_once


def ingest_files(
    warehouse: Warehouse,
    landing: MonthlyFiles,
    *,
    layers: LoadLayers = LoadLayers.TABLES,
    every: str | None = None,
) -> StreamingQuery:
    """Watch the landing directory and load each monthly file once it is complete.

    Each month is loaded in full, regardless of its schema or when its part files arrived. Files
    with no valid trips are reported and skipped; unreadable files are retried on every trigger.
    The run ID is derived from the file's completion time, so a reprocessed file is logged once.
    """

    def load_arrivals(arrivals: Mapping[str, datetime]) -> Iterable[str]:
        arrival_times = {
            Month.from_file_name(name): ts for name, ts in arrivals.items()
        }
        run_ids = {
            month: f"arrival_{ts.isoformat()}"
            for month, ts in arrival_times.items()
            if month
        }
        outcomes = load_files(warehouse, landing, run_ids, run_ids, layers=layers)
        return arrivals.keys() - {
            m.file_name for m in outcomes if outcomes[m] == LoadOutcome.UNREADABLE
        }

    source_df = landing.read_stream()
    return watch_folder(
        warehouse, "monthly_files", landing.root, source_df, load_arrivals, every=every
    )


def find_unloaded_months(warehouse: Warehouse, landing: MonthlyFiles) -> list[Month]:
    """Return months with a file but no audit entry: the file is empty, rejected or unreadable."""
    return sorted(set(landing.months()) - read_progress(warehouse).logged)


def stage_trips(
    warehouse: Warehouse, raw: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream's valid trips to staging and rejected rows to quarantine, exactly once."""
    stream_name = "staged_trips"
    work_dir = warehouse.stream_folder(stream_name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = to_warehouse_schema(filter_valid_trips(batch_df))
        rejected_df = filter_rejected_trips(batch_df)
        appends = (
            partial(
                append_once, warehouse.staging, valid_df, f"{work_dir}/valid", batch_id
            ),
            partial(
                append_once,
                warehouse.quarantine,
                rejected_df,
                f"{work_dir}/rejected",
                batch_id,
            ),
        )
        run_concurrently(batch_df.sparkSession, appends)

    return start_stream(warehouse, stream_name, raw, append_batch, every=every)


def apply_corrections(
    warehouse: Warehouse,
    inbox: str,
    *,
    layers: LoadLayers = LoadLayers.ALL,
    every: str | None = None,
) -> StreamingQuery:
    """Watch `inbox` and apply each month's latest usable delivery, regardless of arrival order.

    A delivery is a single file or a directory of part files. A directory is skipped until it has a
    success marker, so the fact table never contains a partial month.
    """
    spark = warehouse.spark

    def apply_arrivals(arrivals: Mapping[str, datetime]) -> Iterable[str]:
        keys_df = read_folder(spark, inbox, DELIVERY, arrivals).select(
            "file_month", "delivered_at"
        )
        deliveries_df = filter_deliveries(
            read_folder(spark, inbox, DELIVERY), keys_df.distinct().collect()
        )
        apply_deliveries(warehouse, deliveries_df, layers=layers, latest_only=True)
        return arrivals

    source_df = read_file_stream(spark, inbox, DELIVERY, skip_unreadable=True)
    return watch_folder(
        warehouse, "deliveries", inbox, source_df, apply_arrivals, every=every
    )
