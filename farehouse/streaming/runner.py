"""Start checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    source_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Call `handler` on each micro-batch of `source_df`, resuming from the stream's checkpoint.

    After a crash, the last micro-batch is replayed with the same batch ID. If `every` sets a trigger
    interval, such as "1 minute", the query keeps running; otherwise it stops once it has processed
    all available data.
    """
    checkpoint_dir = f"{warehouse.stream_folder(stream_name)}/checkpoint"
    writer = source_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start()
