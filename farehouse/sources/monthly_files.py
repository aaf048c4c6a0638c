"""Read and write monthly Parquet files that follow the publisher's naming convention.

Each month is either a single file or, to allow parallel writes, a directory of part files with the
same name. A directory is considered complete only once it contains a success marker.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse import schema
from farehouse.errors import MissingFileError, StorageError
from farehouse.functions.calendar import input_file_month
from farehouse.months import FILE_NAME_GLOB, Month, MonthLike, Months, normalize_months
from farehouse.operators.batches import filter_batches
from farehouse.operators.conform import conform_to_raw_schema
from farehouse.session import create_empty_df, create_local_df, writing_without_sort
from farehouse.sources.file_streams import read_file_stream
from farehouse.sources.filesystem import SUCCESS_MARKER, FileSystem
from farehouse.sources.parquet import (
    quote_sql_string,
    build_table_clauses,
    get_writer_options,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scan:
    """A scan of monthly files that share a schema, with a `file_month` column added."""

    months: list[Month]
    rows: DataFrame


class MonthlyFiles:
    """Monthly files at a local path or any Spark-supported URI, such as `s3a://`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, month: MonthLike) -> str:
        return f"{self.root}/{Month.of(month).file_name}"

    def has(self, month: MonthLike) -> bool:
        path = self.path(month)
        return self.files.is_file(path) or self.files.is_finished(path)

    def months(self) -> list[Month]:
        """Return the months with a complete file, oldest first, ignoring all other entries."""
        parsed_months = (
            Month.from_file_name(entry.name) for entry in self.files.entries(self.root)
        )
        return sorted(month for month in parsed_months if month and self.has(month))

    def listing(self, months: Months | None = None) -> DataFrame:
        """List complete files and their UTC modification times for `months` (default: all)."""
        available_months = (
            self.months()
            if months is None
            else filter(self.has, normalize_months(months))
        )
        rows = [
            (month.file_name, self.files.completed_at(self.path(month)))
            for month in available_months
        ]
        return create_local_df(self.spark, rows, schema.LISTING)

    def codecs(self, month: MonthLike) -> set[str]:
        """Return the compression codecs recorded in the month's Parquet footers."""
        path = self.path(month)
        parts = (
            [path]
            if self.files.is_file(path)
            else [e.path for e in self.files.entries(path)]
        )
        return set().union(*map(self.files.parquet_codecs, parts))

    def read(self, month: MonthLike) -> DataFrame:
        """Read one month using the file's own schema."""
        return self.spark.read.schema(self._schema_of(month)).parquet(self.path(month))

    def read_by_layout(self, months: Months | None = None) -> list[Scan]:
        """Return one scan per distinct file schema in `months` (default: all)."""
        months_by_schema = defaultdict(list)
        for month in self.months() if months is None else normalize_months(months):
            months_by_schema[self._schema_of(month)].append(month)
        scans = []
        for file_schema, group in months_by_schema.items():
            df = self.spark.read.schema(file_schema).parquet(*map(self.path, group))
            scans.append(Scan(group, self._with_file_month(df)))
        return scans

    def read_declared(self, months: Months | None = None) -> DataFrame:
        """Read `months` (default: all), conformed to the raw schema with `file_month` added."""
        scans = self.read_by_layout(months)
        if not scans:
            return create_empty_df(self.spark, schema.RAW_WITH_MONTH)
        conformed_dfs = (
            conform_to_raw_schema(scan.rows, "file_month") for scan in scans
        )
        return reduce(DataFrame.unionByName, conformed_dfs)

    def expose(self, view_name: str, months: Months | None = None) -> DataFrame:
        """Create or replace a temporary view over the files, conformed to the raw schema."""
        self.read_declared(months).createOrReplaceTempView(view_name)
        return self.spark.table(view_name)

    def read_stream(self) -> DataFrame:
        """Stream files with the raw schema plus `file_month`, skipping unreadable files."""
        pattern = f"{self.root}/{FILE_NAME_GLOB}"
        df = read_file_stream(self.spark, pattern, schema.RAW, skip_unreadable=True)
        return self._with_file_month(df)

    def add_months(self, df: DataFrame) -> None:
        """Write a new directory for each `file_month`, in a single pass without a shuffle."""
        with self.files.temporary_folder(self.root) as staging_dir:
            for month, directory in self._write_by_month(
                df, staging_dir, "snappy"
            ).items():
                self.files.touch(f"{directory}/{SUCCESS_MARKER}")
                self.files.move(directory, self.path(month))

    def write(self, df: DataFrame, months: Months, codec: str = "snappy") -> None:
        """Write each given month as a directory of part files, splitting rows by `file_month`.

        Runs in a single pass without a shuffle. Months with no rows get an empty file. Existing
        data is replaced only after all new part files are written.
        """
        months = normalize_months(months)
        if not months:
            return
        df = filter_batches(df, months, "file_month")
        directories = list(map(self.path, months))
        overwrite = partial(self._overwrite_as_partitions, df, months, codec)
        for directory in self.files.left_unwritten(directories, overwrite):
            _write_empty(df, directory, codec)
        for directory in directories:
            self.files.touch(f"{directory}/{SUCCESS_MARKER}")
            log.info("wrote %s", directory)

    def write_plain_files(
        self, df: DataFrame, months: Months, codec: str = "snappy"
    ) -> None:
        """Like `write`, but write each month as a single file.

        One task writes an entire month, so use this only for readers that cannot read directories.
        """
        months = normalize_months(months)
        for path in map(self.path, months):
            if self.files.exists(path) and not self.files.is_file(path):
                raise StorageError(
                    f"{path} is a folder of parts, which a file cannot replace"
                )
        df = filter_batches(df, months, "file_month")
        with self.files.temporary_folder(self.root) as staging_dir:
            # Extra partitions reduce the chance of two months hashing to the same task.
            repartitioned_df = df.repartition(4 * len(months) + 1, "file_month")
            # Always skip the sort, which would buffer a whole month rather than one input split.
            with writing_without_sort(df.sparkSession, always=True):
                directories = self._write_by_month(repartitioned_df, staging_dir, codec)
            for month in set(months) - set(directories):
                directories[month] = f"{staging_dir}/empty-{month}"
                _write_empty(df, directories[month], codec)
            parts = {
                month: self._only_part(directory)
                for month, directory in directories.items()
            }
            for month, part in parts.items():
                self.files.put_in_place(part, self.path(month))
                log.info("wrote %s", self.path(month))

    def _with_file_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn("file_month", input_file_month(self.files.uri(self.root)))

    def _schema_of(self, month: MonthLike) -> StructType:
        """Infer the month's schema, cached by footer schema since inference runs a Spark job."""
        sample_file = self.files.any_file(self.path(month)) if self.has(month) else None
        if sample_file is None:
            raise MissingFileError(f"{self.path(month)} has not arrived")
        footer_schema = self.files.parquet_layout(sample_file)
        if footer_schema not in self._schemas:
            self._schemas[footer_schema] = self.spark.read.parquet(sample_file).schema
        return self._schemas[footer_schema]

    def _overwrite_as_partitions(
        self, df: DataFrame, months: list[Month], codec: str
    ) -> None:
        """Overwrite the monthly directories as partitions of a temporary external table.

        A directory overwrite deletes existing data before writing, whereas a dynamic partition
        overwrite replaces it only after the write completes.
        """
        table = f"farehouse_write_{uuid.uuid4().hex}"
        data_df = df.drop("file_month")
        partition_specs = " ".join(
            f"PARTITION (file_month = '{month.start}') LOCATION {quote_sql_string(self.path(month))}"
            for month in months
        )
        with self.files.temporary_folder(self.root) as staging_dir:
            self.spark.sql(
                f"CREATE TABLE {table} ({data_df.schema.toDDL()}) {build_table_clauses(staging_dir, codec)}"
                " PARTITIONED BY (file_month date)"
            )
            try:
                self.spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
                insert_df = df.selectExpr("* EXCEPT (file_month)", "file_month")
                with writing_without_sort(df.sparkSession):
                    insert_df.write.insertInto(table, overwrite=True)
            finally:
                self.spark.sql(f"DROP TABLE {table}")

    def _write_by_month(
        self, df: DataFrame, staging_dir: str, codec: str
    ) -> dict[Month, str]:
        writer = df.write.options(**get_writer_options(codec), maxRecordsPerFile=0)
        with writing_without_sort(df.sparkSession):
            writer.parquet(f"{staging_dir}/months", partitionBy="file_month")
        return {
            Month.of(entry.name.removeprefix("file_month=")): entry.path
            for entry in self.files.entries(f"{staging_dir}/months")
        }

    def _only_part(self, directory: str) -> str:
        parts = list(self.files.entries(directory))
        if len(parts) != 1:
            raise StorageError(f"expected one file in {directory}, found {len(parts)}")
        return parts[0].path


def _write_empty(df: DataFrame, directory: str, codec: str) -> None:
    """Write an empty Parquet dataset with the schema of `df`, excluding `file_month`."""
    df.drop("file_month").limit(0).write.parquet(
        directory, "overwrite", compression=codec
    )
