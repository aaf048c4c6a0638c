"""A temporary, isolated environment for running jobs against a snapshot."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable
from dataclasses import astuple
from functools import partial
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.streaming import StreamingQuery

from farehouse import schema
from farehouse.concurrency import run_concurrently
from farehouse.errors import ConfigurationError
from farehouse.functions.clock import to_micros
from farehouse.operators.batches import get_distinct_months, filter_batches
from farehouse.operators.validation import filter_monthly_files
from farehouse.plans.transfer import TableNames
from farehouse.session import session_settings, writing_without_sort
from farehouse.sources.database import (
    SETTINGS_PREFIX,
    Database,
    nullify_non_finite_doubles,
)
from farehouse.sources.dialects import TableDefinition
from farehouse.sources.file_streams import read_file_stream
from farehouse.sources.filesystem import SUCCESS_MARKER, FileSystem
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.parquet import get_writer_options
from farehouse.sources.scratch import create_scratch_dir
from farehouse.sources.snapshot import read_table
from farehouse.sources.warehouse import MartLayout, Warehouse

DIMENSIONS = ("dim_vendor", "dim_payment_type")

_MIN_CHUNKS = 8

# Prefix shared by all sandbox namespaces created by this process.
_NAMESPACE_PREFIX = f"sandbox_{uuid.uuid4().hex[:12]}_"


def drop_sandbox_namespaces(spark: SparkSession) -> None:
    """Drop this process's sandbox namespaces so they do not persist in a shared metastore."""
    for namespace in spark.catalog.listDatabases(f"{_NAMESPACE_PREFIX}*"):
        spark.sql(f"DROP DATABASE {namespace.name} CASCADE")


class Sandbox:
    """An empty warehouse and landing folder in shared scratch space, deleted on application exit."""

    def __init__(
        self, spark: SparkSession, snapshot: str, mart_by: MartLayout = "batch"
    ) -> None:
        self.spark = spark
        self.snapshot = snapshot
        self.root = create_scratch_dir(spark, "sandbox")
        self.files = FileSystem(spark, self.root)
        self.landing = self.folder("landing")
        self.warehouse = self.open_warehouse(mart_by)

    def table(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return read_table(self.spark, self.snapshot, name)

    def folder(self, name: str) -> MonthlyFiles:
        return MonthlyFiles(self.spark, f"{self.root}/{name}")

    def open_warehouse(self, mart_by: MartLayout = "batch") -> Warehouse:
        """Open the stored warehouse under new namespaces, simulating a fresh process."""
        prefix = f"{_NAMESPACE_PREFIX}{uuid.uuid4().hex[:8]}_"
        return Warehouse(
            self.spark, f"{self.root}/warehouse", prefix=prefix, mart_by=mart_by
        )

    def mart_by_batch(self) -> DataFrame:
        """Read the mart without its load timestamps, which differ between runs."""
        columns = "partition_date", *schema.MART_KEYS, *schema.MART_MEASURES
        return self.warehouse.mart.read().select(*columns)

    def restore(self, *names: str) -> Self:
        """Copy the given snapshot tables, unchanged, to their standard locations in the sandbox.

        Raw and legacy trips are written to the landing folder as monthly files. `landing_files`
        restores only the files in the listing, including empty ones.
        """
        run_concurrently(self.spark, (partial(self._restore, name) for name in names))
        return self

    def restore_both_layouts(self) -> Self:
        """Restore raw files to the landing folder, using legacy files for any missing months."""
        raw_df, legacy_df = map(self.table, ("trips_raw", "trips_legacy"))
        legacy_only_months = {*get_distinct_months(legacy_df, "file_month")} - {
            *get_distinct_months(raw_df, "file_month")
        }
        source_dfs = raw_df, filter_batches(legacy_df, legacy_only_months, "file_month")
        run_concurrently(
            self.spark, (partial(self.landing.add_months, df) for df in source_dfs)
        )
        return self

    def restore_database(self, *names: str) -> tuple[Database, TableNames]:
        """Load the given fact or dimension tables into new tables in a SQL database.

        Connects to `spark.farehouse.sandbox.url` if set. Otherwise falls back to an embedded
        database, which is only reachable when Spark runs in local mode.
        """
        url_key = f"{SETTINGS_PREFIX}.sandbox.url"
        url = self.spark.conf.get(url_key, None) or self._embedded_database()
        with session_settings(self.spark, {url_key: url}):
            database = Database.from_settings(
                self.spark, "sandbox"
            ).with_default_login()
        tables = TableNames(
            *(self.warehouse.prefix + name for name in astuple(TableNames()))
        )
        definitions = {
            "fact_trips": tables.fact_table,
            "dim_vendor": TableDefinition(tables.vendors, schema.VENDORS),
            "dim_payment_type": TableDefinition(
                tables.payment_types, schema.PAYMENT_TYPES
            ),
        }
        for name in names:
            table, df = definitions[name], self.table(name)
            database.create(table)
            if table.month_column:
                database.add_months(table, get_distinct_months(df))
            database.append(nullify_non_finite_doubles(df), table.name)
        return database, tables

    def stream_monthly_files(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Feed the raw monthly files to a streaming query that watches the landing folder."""
        pending_files = self.folder("waiting")
        pending_files.add_months(self.table("trips_raw"))
        self._deliver(pending_files.root, self.landing.root, start_query)

    def stream_pieces(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Stream the raw trips in chunks that are not aligned to month boundaries."""
        raw_df = self.table("trips_raw")
        pending_dir = f"{self.root}/waiting"
        input_dir = f"{self.root}/inbox"
        chunk_size = math.ceil(raw_df.count() / _MIN_CHUNKS)
        raw_df.write.options(
            **get_writer_options(), maxRecordsPerFile=chunk_size
        ).parquet(pending_dir)
        self._deliver(
            pending_dir,
            input_dir,
            lambda: start_query(read_file_stream(self.spark, input_dir)),
        )

    def stream_deliveries(self, start_query: Callable[[str], StreamingQuery]) -> None:
        """Stream the re-delivered files through an input directory passed to `start_query`."""
        pending_dir = f"{self.root}/waiting"
        input_dir = f"{self.root}/inbox"
        delivery_id = concat_ws("_", "file_month", to_micros("delivered_at"))
        deliveries_df = self.table("trips_resent").withColumn("delivery", delivery_id)
        with writing_without_sort(self.spark):
            deliveries_df.write.options(**get_writer_options()).parquet(
                pending_dir, partitionBy="delivery"
            )
        for delivery in self.files.entries(pending_dir):
            self.files.touch(f"{delivery.path}/{SUCCESS_MARKER}")
        self._deliver(pending_dir, input_dir, partial(start_query, input_dir))

    def _deliver(
        self,
        pending_dir: str,
        input_dir: str,
        start_query: Callable[[], StreamingQuery],
    ) -> None:
        """Deliver pending files in two interleaved batches, restarting the query between them."""
        entries = sorted(self.files.entries(pending_dir), key=lambda entry: entry.name)
        self.files.make_folder(input_dir)
        for batch in (entries[1::2], entries[0::2]):
            for entry in batch:
                self.files.move(entry.path, f"{input_dir}/{entry.name}")
            start_query().awaitTermination()

    def _restore(self, name: str) -> None:
        df = self.table(name)
        match name:
            case "trips_raw" | "trips_legacy":
                self.landing.add_months(df)
            case "landing_files":
                listed_months = get_distinct_months(
                    filter_monthly_files(df), "file_month"
                )
                self.landing.write(self.table("trips_raw"), listed_months)
            case "stg_trips":
                self.warehouse.staging.append(df)
            case "fact_trips":
                self.warehouse.fact.append(df)
            case "dim_vendor":
                self.warehouse.vendors.append(df)
            case "dim_payment_type":
                self.warehouse.payment_types.append(df)
            case "load_log":
                self.warehouse.load_log.append(df)
            case _:
                raise ValueError(f"an installation does not store {name}")

    def _embedded_database(self) -> str:
        location = urlparse(self.root)
        is_local_mode = re.fullmatch(r"local(\[.*\])?", self.spark.sparkContext.master)
        if not is_local_mode or location.scheme != "file":
            raise ConfigurationError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}.sandbox.url"
            )
        # Derby would otherwise write its log to the working directory.
        system_properties = self.spark._jvm.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.file", f"{location.path}/derby.log"
        )
        return f"jdbc:derby:{location.path}/database;create=true"
