"""Batch and streaming readers for Parquet landing directories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farehouse import schema
from farehouse.session import create_empty_df
from farehouse.sources.filesystem import FileSystem


def read_folder(
    spark: SparkSession,
    path: str,
    columns: schema.Columns,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Read the named entries of a directory with an explicit schema.

    Defaults to all of its files, plus subdirectories that contain a success marker.
    """
    names = FileSystem(spark, path).complete_entries(path) if names is None else names
    if paths := [f"{path}/{name}" for name in names]:
        return spark.read.schema(schema.to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )
    return create_empty_df(spark, columns)


def read_file_stream(
    spark: SparkSession,
    path: str,
    columns: schema.Columns = schema.RAW_WITH_MONTH,
    max_files_per_trigger: int | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern with an explicit schema.

    Files must appear atomically. Each is read once, regardless of its modification time.
    """
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.schema(schema.to_ddl(columns)).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if skip_unreadable:
        reader = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    return reader.option("recursiveFileLookup", True).parquet(path)
