"""Watch a directory for newly completed files and directories of part files."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from farehouse.sources.filesystem import FileSystem
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.runner import start_stream

# Takes entry names mapped to completion times and returns the names that need no retry.
ArrivalHandler = Callable[[Mapping[str, datetime]], Iterable[str]]


def watch_folder(
    warehouse: Warehouse,
    stream_name: str,
    source_dir: str,
    source_df: DataFrame,
    handler: ArrivalHandler,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each completed entry in `source_dir` to `handler` on every trigger until processed.

    `source_df` streams the directory's files and supplies the row counts for progress reports.
    Spark emits each file only once and ignores success markers, so a rate source triggers batches
    even when no file has arrived. A marker file records each processed entry; all others stay
    pending, even across restarts. An entry with a new completion time is treated as new.
    """
    spark = warehouse.spark
    marker_dir = f"{warehouse.stream_folder(stream_name)}/receipts"
    source_fs = FileSystem(spark, source_dir)
    marker_fs = FileSystem(spark, marker_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.count()
        processed = {entry.name for entry in marker_fs.entries(marker_dir)}
        completed = source_fs.complete_entries(source_dir)
        pending = {
            entry: ts
            for entry, ts in completed.items()
            if _hash_arrival(entry, ts) not in processed
        }
        for entry in handler(pending) if pending else ():
            marker_fs.touch(f"{marker_dir}/{_hash_arrival(entry, pending[entry])}")

    heartbeat_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    events_df = source_df.select(lit(1)).union(heartbeat_df.select(lit(1)))
    return start_stream(warehouse, stream_name, events_df, process_batch, every=every)


def _hash_arrival(entry: str, completed_at: datetime) -> str:
    return hashlib.sha256(f"{entry} {completed_at}".encode()).hexdigest()
