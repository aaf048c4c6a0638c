"""Atomic partition swaps across the fact and mart tables, with snapshot isolation for readers.

Overwriting a partition deletes files that concurrent readers may be using, and two tables cannot be
overwritten atomically. Instead, a new version (`edition`) of each month is staged alongside the old
one, invisible to readers. A single small file in the release log then commits it for both tables.
A crash before the commit leaves the old version current; a crash after it leaves the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from farehouse import schema
from farehouse.errors import ConfigurationError, StorageError
from farehouse.functions.calendar import month_text
from farehouse.months import Month, Months, normalize_months
from farehouse.operators.batches import get_distinct_months, filter_batches
from farehouse.operators.revenue import compute_daily_revenue
from farehouse.session import create_empty_df, create_local_df
from farehouse.sources.tables import PartitionedTable, Table

if TYPE_CHECKING:
    from farehouse.sources.warehouse import Warehouse

FACT, MART = "dds", "mart"

_LAYER_SCHEMAS = {FACT: schema.TRIPS, MART: {**schema.MART, "partition_date": "date"}}
_VERSION_TABLES = {FACT: "trip_editions", MART: "daily_revenue_editions"}
_SORT_KEYS = {FACT: (), MART: schema.MART_KEYS}
_RELEASE_LOG_SCHEMA = {
    "layer": "string",
    "partition_date": "date",
    "edition": "string",
    "release": "bigint",
}
# Concurrent writers may get the same release number, so break ties deterministically.
_LATEST_VERSION_SQL = "max(struct(release, load_ts, edition)).edition"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"

# Maps (layer, month) to its version, or to None if the month was dropped.
PartitionVersions = Mapping[tuple[str, Month], str | None]


@dataclass(frozen=True)
class Release:
    """A snapshot that pins one version of each month and is unaffected by later swaps."""

    store: ReleaseStore
    editions: PartitionVersions

    def fact(self, months: Months | None = None) -> DataFrame:
        return self.read(FACT, months)

    def mart(self, months: Months | None = None) -> DataFrame:
        return self.read(MART, months)

    def folders(self, layer: str) -> dict[Month, str]:
        return {
            month: self.store.tables[layer].folder(version)
            for (version_layer, month), version in self.editions.items()
            if version_layer == layer and version
        }

    def read(self, layer: str, months: Months | None = None) -> DataFrame:
        """Read a layer by explicit paths, so a deleted version raises instead of being skipped."""
        spark = self.store.warehouse.spark
        paths_by_month = self.folders(layer)
        selected_months = paths_by_month if months is None else normalize_months(months)
        if paths := [
            paths_by_month[month]
            for month in selected_months
            if month in paths_by_month
        ]:
            return spark.read.schema(schema.to_ddl(_LAYER_SCHEMAS[layer])).parquet(
                *paths
            )
        return create_empty_df(spark, _LAYER_SCHEMAS[layer])


class ReleaseStore:
    """Versioned fact and mart partitions, with a release log that tracks the current versions."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.tables: dict[str, PartitionedTable[str]] = {}
        for layer, name in _VERSION_TABLES.items():
            columns = {**_LAYER_SCHEMAS[layer], "edition": "string"}
            self.tables[layer] = warehouse.table(
                PartitionedTable, layer, name, columns, sort_by=_SORT_KEYS[layer]
            )
        self.log = warehouse.table(
            Table,
            "etl",
            "release_log",
            {**_RELEASE_LOG_SCHEMA, "load_ts": "timestamp_ntz"},
        )

    def current(self) -> Release:
        """Return the current snapshot. Reuse it for consistent reads across fact and mart."""
        return Release(self, _get_latest_versions(self._entries()))

    def latest_number(self) -> int:
        return self._entries().agg(F.max("release")).first()[0] or 0

    def numbered(self, release_number: int) -> Release:
        """Return the snapshot as of the given release."""
        log_df = self._entries()
        if log_df.filter(col("release") == release_number).isEmpty():
            raise ConfigurationError(f"there is no release {release_number}")
        return Release(
            self, _get_latest_versions(log_df.filter(col("release") <= release_number))
        )

    def swap(self, trips_df: DataFrame, months: Months) -> int:
        """Atomically replace the given months with their batches in `trips_df` as a new release."""
        return self.commit(self.prepare(trips_df, months))

    def prepare(self, trips_df: DataFrame, months: Months) -> Release:
        """Stage uncommitted fact and mart versions. The result can be read to validate them."""
        months = normalize_months(months)
        staged_fact = self.write(FACT, trips_df, months)
        dimension_dfs = (
            self.warehouse.vendors.read(),
            self.warehouse.payment_types.read(),
        )
        staged_mart = self.write(
            MART, compute_daily_revenue(staged_fact.fact(), *dimension_dfs), months
        )
        return Release(self, {**staged_fact.editions, **staged_mart.editions})

    def write(self, layer: str, rows: DataFrame, months: Months) -> Release:
        """Stage uncommitted versions for a single layer."""
        months = normalize_months(months)
        prefix = f"{datetime.now(UTC):{_TIMESTAMP_FORMAT}}_{uuid.uuid4().hex[:12]}_"
        versions = {(layer, month): f"{prefix}{month}" for month in months}
        version_col = concat(lit(prefix), month_text("partition_date"))
        versioned_df = filter_batches(rows, months).withColumn("edition", version_col)
        self.tables[layer].replace(versioned_df, versions.values())
        return Release(self, versions)

    def commit(self, release: Release) -> int:
        """Make the release's versions current and return the new release number.

        Committing an earlier release rolls back its months, provided their versions still exist.
        """
        for layer, table in self.tables.items():
            for path in release.folders(layer).values():
                if not table.files.exists(path):
                    raise StorageError(f"{path} is no longer stored")
        release_number = self.latest_number() + 1
        rows = [
            (layer, m.start, version, release_number)
            for (layer, m), version in release.editions.items()
        ]
        self.log.append_atomically(
            create_local_df(self.warehouse.spark, rows, _RELEASE_LOG_SCHEMA)
        )
        self.warehouse.spark.catalog.refreshTable(self.log.name)
        return release_number

    def unused_folders(self, grace: timedelta = timedelta(days=1)) -> list[str]:
        """Return the directories of versions superseded or abandoned more than `grace` ago.

        They are safe to archive or delete if no reader holds a snapshot and no swap runs for longer
        than `grace`. Cleanup is left to the caller, who decides how much to retain for rollbacks.
        """
        cutoff = datetime.now(UTC).replace(tzinfo=None) - grace
        log_df = self._entries()
        is_recent = col("load_ts") > expr(f"TIMESTAMP_NTZ'{cutoff}'")
        retained_versions = {
            *_get_latest_versions(log_df.filter(~is_recent)).values(),
            *(
                row.edition
                for row in log_df.filter(is_recent).select("edition").collect()
            ),
        }
        return [
            table.folder(version)
            for table in self.tables.values()
            for version in table.partitions()
            if version not in retained_versions
            and version < f"{cutoff:{_TIMESTAMP_FORMAT}}"
        ]

    def _entries(self) -> DataFrame:
        """Read the log by path, as another thread may be refreshing the catalog's file listing."""
        reader = self.warehouse.spark.read.schema(schema.to_ddl(self.log.columns))
        return reader.parquet(self.log.location)


class VersionedTable:
    """Monthly table interface to the fact or mart that commits every change as a new release.

    Replacing fact partitions also rebuilds the matching mart partitions. In SQL, `name` is a view
    of the current release.
    """

    partition_by = "partition_date"

    def __init__(self, store: ReleaseStore, layer: str, name: str) -> None:
        self._releases, self._layer = store, layer
        version_table = store.tables[layer]
        self.spark = version_table.spark
        self.files = version_table.files
        self.columns = _LAYER_SCHEMAS[layer]
        self.name = f"{store.warehouse.prefix}{layer}.{name}"
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.name} AS
            SELECT * EXCEPT (edition) FROM {version_table.name} WHERE edition IN (
                SELECT {_LATEST_VERSION_SQL} FROM {store.log.name}
                WHERE layer = '{layer}' GROUP BY partition_date)""")

    def read(self, keys: Iterable[Month] | None = None) -> DataFrame:
        return self._releases.current().read(self._layer, keys)

    def partitions(self) -> list[Month]:
        return sorted(self._releases.current().folders(self._layer))

    def folder(self, key: Month) -> str:
        return self._releases.current().folders(self._layer)[key]

    def row_counts(self, keys: Iterable[Month] | None = None) -> dict[Month, int]:
        keys = self.partitions() if keys is None else list(keys)
        counts = self.read(keys).groupBy(self.partition_by).count().collect()
        return dict.fromkeys(keys, 0) | {
            Month.of(batch): row_count for batch, row_count in counts
        }

    def replace(self, rows: DataFrame, keys: Iterable[Month]) -> None:
        if not (keys := list(keys)):
            return
        if self._layer == FACT:
            self._releases.swap(rows, keys)
        else:
            self._releases.commit(self._releases.write(MART, rows, keys))

    def overwrite(self, rows: DataFrame) -> None:
        self.replace(rows, get_distinct_months(rows))

    def clear(self, keys: Iterable[Month]) -> None:
        self.replace(create_empty_df(self.spark, self.columns), keys)

    def drop(self, keys: Iterable[Month]) -> None:
        if tombstones := {(self._layer, month): None for month in keys}:
            self._releases.commit(Release(self._releases, tombstones))

    def recreate(self) -> None:
        self.drop(self.partitions())


def _get_latest_versions(log_df: DataFrame) -> PartitionVersions:
    latest_df = log_df.groupBy("layer", "partition_date").agg(expr(_LATEST_VERSION_SQL))
    return {
        (layer, Month.of(batch)): version
        for layer, batch, version in latest_df.collect()
    }
