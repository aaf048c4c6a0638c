"""The warehouse: four layers of tables under one storage root."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from threading import Lock
from typing import Literal, TypeVar

from pyspark.sql import SparkSession

from farehouse import schema
from farehouse.errors import ConfigurationError
from farehouse.sources.filesystem import FileSystem
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.releases import FACT, MART, VersionedTable, ReleaseStore
from farehouse.sources.tables import MonthlyTable, Table, quote_sql_string

MartLayout = Literal["batch", "pickup_month"]
AnyTable = TypeVar("AnyTable", bound=Table)

_FACT_NAME = "yellow_tripdata"
_MART_NAME = "daily_revenue_by_vendor"
_MART_PARTITIONS = {
    "batch": {"partition_date": "date"},
    "pickup_month": {"pickup_month": "int"},
}


class Warehouse:
    """Staging (`stg`), detail (`dds`), audit (`etl`) and mart (`mart`) tables under `root`.

    Each table is created, or attached to its existing files, on first use. `prefix` is prepended
    to the namespaces so that several warehouses can share a catalog.

    `mart_by` sets how the mart is partitioned, and therefore what a refresh overwrites. With
    "batch" it overwrites only that batch's previous output. With "pickup_month" it clears the whole
    calendar month, including rows from other batches; see `farehouse.plans.mart` before using it.

    `keep_editions` enables versioning, which publishes every change to the fact table or mart as
    an atomic release. The setting is persisted and applies to all later sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        mart_by: MartLayout = "batch",
    ) -> None:
        if mart_by not in _MART_PARTITIONS:
            raise ValueError(
                f"mart_by must be one of {list(_MART_PARTITIONS)}, not {mart_by!r}"
            )
        if prefix and not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(f"{prefix!r} cannot start the name of a namespace")
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        self.prefix = prefix
        self.mart_by = mart_by
        self._catalog_lock = Lock()

    def table(
        self,
        table_class: Callable[..., AnyTable],
        layer: str,
        name: str,
        columns: schema.Columns,
        **options,
    ) -> AnyTable:
        """Create or attach to a table. Jobs also use this for their own tables."""
        namespace = f"{self.prefix}{layer}"
        layer_dir = f"{self.root}/{layer}"
        with self._catalog_lock:
            if not self.spark.catalog.databaseExists(namespace):
                location = quote_sql_string(layer_dir)
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
                )
            return table_class(
                self.spark,
                f"{namespace}.{name}",
                f"{layer_dir}/{name}",
                columns,
                **options,
            )

    @property
    def has_editions(self) -> bool:
        return self.files.exists(f"{self.root}/_EDITIONS")

    def keep_editions(self) -> None:
        """Enable versioning for the fact table and mart. Must be called before either exists."""
        unversioned_paths = (
            f"{self.root}/{FACT}/{_FACT_NAME}",
            f"{self.root}/{MART}/{_MART_NAME}",
        )
        if any(map(self.files.exists, unversioned_paths)) or self.mart_by != "batch":
            raise ConfigurationError(
                "editions need a new warehouse whose mart is kept by batch"
            )
        self.files.touch(f"{self.root}/_EDITIONS")

    @cached_property
    def releases(self) -> ReleaseStore:
        """The release store, for consistent reads and rollbacks of the fact table and mart."""
        if not self.has_editions or self.mart_by != "batch":
            raise ConfigurationError(
                "releases need a warehouse with editions and a mart by batch"
            )
        return ReleaseStore(self)

    @cached_property
    def published(self) -> MonthlyFiles:
        """The validated version of each monthly file."""
        return MonthlyFiles(self.spark, f"{self.root}/published")

    @cached_property
    def staging(self) -> MonthlyTable:
        return self.table(MonthlyTable, "stg", "yellow_tripdata", schema.TRIPS)

    @cached_property
    def quarantine(self) -> MonthlyTable:
        """Raw rows that failed validation, with the rejection reason."""
        columns = {**schema.RAW, "reason": "string", "file_month": "date"}
        return self.table(MonthlyTable, "stg", "rejected_trips", columns)

    @cached_property
    def fact(self) -> MonthlyTable | VersionedTable:
        if self.has_editions:
            return VersionedTable(self.releases, FACT, _FACT_NAME)
        return self.table(MonthlyTable, FACT, _FACT_NAME, schema.TRIPS)

    @cached_property
    def vendors(self) -> Table:
        return self.table(Table, "dds", "dim_vendor", schema.VENDORS)

    @cached_property
    def payment_types(self) -> Table:
        return self.table(Table, "dds", "dim_payment_type", schema.PAYMENT_TYPES)

    @cached_property
    def load_log(self) -> Table:
        """Append-only audit log with one entry per fact table load."""
        return self.table(Table, "etl", "load_log", schema.LOAD_LOG)

    @cached_property
    def mart_log(self) -> Table:
        """Log of when each batch was written to the mart, the final step of its load."""
        columns = {"partition_date": "date", "load_ts": "timestamp_ntz"}
        return self.table(Table, "etl", "mart_log", columns)

    @cached_property
    def reset_log(self) -> Table:
        """Log of resets, which remove a batch from the fact table and invalidate its prior loads."""
        columns = {"partition_date": "date", "load_ts": "timestamp_ntz"}
        return self.table(Table, "etl", "reset_log", columns)

    @property
    def was_reset(self) -> bool:
        return self.files.exists(f"{self.root}/etl/reset_log")

    @cached_property
    def mart(self) -> MonthlyTable | VersionedTable:
        if self.has_editions:
            return VersionedTable(self.releases, MART, _MART_NAME)
        columns = {**schema.MART, **_MART_PARTITIONS[self.mart_by]}
        return self.table(
            MonthlyTable, MART, _MART_NAME, columns, sort_by=schema.MART_KEYS
        )

    def stream_folder(self, stream_name: str) -> str:
        """Return a stream's state directory, which must be retained as long as its target tables."""
        return f"{self.root}/streams/{stream_name}"
