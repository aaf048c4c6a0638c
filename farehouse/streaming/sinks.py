"""Idempotent micro-batch writes that are safe to retry after a crash.

A micro-batch's output is first written to a `work` directory, followed by a marker file with its
batch ID. The data files are then moved into the table. A retry finds the marker and moves only the
remaining files. The next micro-batch reuses the directory, so temporary files do not accumulate.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.concurrency import run_concurrently
from farehouse.functions.money import money_sum
from farehouse.schema import Columns
from farehouse.session import writing_without_sort
from farehouse.sources.parquet import get_writer_options
from farehouse.sources.tables import PartitionedTable

# Object stores implement rename as a copy, so moves benefit from running concurrently.
_MAX_CONCURRENT_MOVES = 16
_TOTALS_FILE = "totals.parquet"


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse. Lost blocks are recomputed from its source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_once(
    table: PartitionedTable, rows: DataFrame, work: str, batch_id: int
) -> None:
    """Append a micro-batch to a regular table exactly once."""
    write_ahead(table, rows, work, batch_id)
    commit_pending_files(table, work)


def upsert_totals(
    table: PartitionedTable,
    totals_df: DataFrame,
    measures: Columns,
    work: str,
    batch_id: int,
) -> None:
    """Add a micro-batch's `measures` to the stored totals exactly once, keyed by all other columns.

    Only the affected partitions are read and rewritten. Each consists of a single file, which is
    replaced on commit.
    """
    if not table.files.exists(_get_batch_marker_path(work, batch_id)):
        key_columns = [name for name in table.columns if name not in measures]
        sum_exprs = [
            (money_sum(name) if sql_type == "double" else F.sum(name)).alias(name)
            for name, sql_type in measures.items()
        ]
        with computed_once(totals_df.select(*table.columns)) as incoming_df:
            affected_keys = table.keys_in(incoming_df)
            # Opening files costs more than aggregating, so spread the writes across all cores.
            num_partitions = min(
                len(affected_keys) + 1, table.spark.sparkContext.defaultParallelism
            )
            combined_df = (
                table.read(affected_keys)
                .unionByName(incoming_df)
                .repartition(num_partitions, table.partition_by)
            )
            write_ahead(
                table, combined_df.groupBy(*key_columns).agg(*sum_exprs), work, batch_id
            )
    commit_pending_files(table, work, _TOTALS_FILE)


def write_ahead(
    table: PartitionedTable, rows: DataFrame, work: str, batch_id: int
) -> None:
    """Write a micro-batch to `work` in the table's layout, unless its batch marker exists."""
    if not table.files.exists(_get_batch_marker_path(work, batch_id)):
        options = {
            **get_writer_options(),
            "partitionOverwriteMode": "static",
            "maxRecordsPerFile": 0,
        }
        writer = table.arrange(rows).write.options(**options)
        with writing_without_sort(rows.sparkSession):
            writer.parquet(work, "overwrite", partitionBy=table.partition_by)
        table.files.touch(_get_batch_marker_path(work, batch_id))


def commit_pending_files(
    table: PartitionedTable, work: str, file_name: str | None = None
) -> None:
    """Move pending files into the table. `file_name` renames each partition's single file."""
    fs = table.files
    pending_dirs = {table.key_of(entry.name): entry.path for entry in fs.entries(work)}
    table.ensure(pending_dirs)
    moves = [
        partial(
            fs.put_in_place,
            part_file.path,
            f"{table.folder(key)}/{file_name or part_file.name}",
        )
        for key, source_dir in pending_dirs.items()
        for part_file in fs.entries(source_dir)
    ]
    run_concurrently(table.spark, moves, _MAX_CONCURRENT_MOVES)


def _get_batch_marker_path(work: str, batch_id: int) -> str:
    return f"{work}/_batch-{batch_id}"
