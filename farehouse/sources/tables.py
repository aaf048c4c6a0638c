"""Parquet tables in the Spark catalog that support partition-level overwrites.

The data files are the source of truth. A table missing from the catalog is registered at its
existing location, so the same warehouse works with or without a shared metastore.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Generic, TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.errors import ConfigurationError
from farehouse.functions.clock import UTC_NOW_SQL
from farehouse.months import Month
from farehouse.schema import Columns
from farehouse.session import create_empty_df, writing_without_sort
from farehouse.sources.filesystem import FileSystem
from farehouse.sources.parquet import quote_sql_string, build_table_clauses

log = logging.getLogger(__name__)

Key = TypeVar("Key")

# Audit columns that default to the write time when no value is supplied.
LOAD_TIME_DEFAULTS = {
    "load_date": UTC_NOW_SQL,
    "load_ts": UTC_NOW_SQL,
    "load_timestamp": "current_timestamp()",
}


class Table:
    """An unpartitioned table. The constructor creates it or attaches to existing data."""

    partition_by: str | None = None

    def __init__(
        self, spark: SparkSession, name: str, location: str, columns: Columns
    ) -> None:
        self.spark = spark
        self.name = name
        self.columns = columns
        self.files = FileSystem(spark, location)
        self.location = self.files.qualify(location)
        if spark.catalog.tableExists(name):
            self._require_same_definition()
        else:
            self._register()

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up files rewritten by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=False)

    def append_atomically(self, rows: DataFrame) -> None:
        """Append a small DataFrame as a single file, so readers see all of its rows or none."""
        with self.files.temporary_folder(self.location) as temp_dir:
            writer = self.arrange(rows).coalesce(1).write.option("maxRecordsPerFile", 0)
            writer.parquet(f"{temp_dir}/rows")
            (part_file,) = self.files.entries(f"{temp_dir}/rows")
            self.files.move(part_file.path, f"{self.location}/{part_file.name}")

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._insert(rows, overwrite=True)

    def recreate(self) -> None:
        """Drop the table and its data, then recreate it empty."""
        self.replace_all(create_empty_df(self.spark, self.columns))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._register()

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns in schema order, adding any missing load timestamp columns."""
        defaulted_columns = LOAD_TIME_DEFAULTS.keys() - set(rows.columns)
        return rows.selectExpr(
            *(
                (
                    f"{LOAD_TIME_DEFAULTS[name]} AS {name}"
                    if name in defaulted_columns
                    else name
                )
                for name in self.columns
            )
        )

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        self.arrange(rows).write.insertInto(self.name, overwrite)

    def _register(self) -> None:
        column_definitions = ", ".join(
            (
                f"{name} {sql_type} DEFAULT {LOAD_TIME_DEFAULTS[name]}"
                if name in LOAD_TIME_DEFAULTS
                else f"{name} {sql_type}"
            )
            for name, sql_type in self.columns.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.files.make_folder(self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_definitions})"
            f" {build_table_clauses(self.location)} {partition_clause}"
        )

    def _require_same_definition(self) -> None:
        """Raise if the catalog definition differs, as an overwrite could delete the wrong rows."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        options = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        if (
            self.location
            not in (metadata.get("location"), unquote(metadata.get("location", "")))
            or [column["name"] for column in metadata["columns"]] != list(self.columns)
            or metadata.get("partition_columns", [None]) != [self.partition_by]
            or options.get("partitionoverwritemode") != "dynamic"
        ):
            raise ConfigurationError(
                f"the catalog already has a different table {self.name} at {metadata.get('location')}"
            )


class PartitionedTable(Table, Generic[Key]):
    """A table partitioned by its last column, with string partition keys.

    With `sort_by`, each write produces one sorted file per partition, which suits the small
    partitions of aggregate tables. Trip tables are written by all tasks in parallel, with no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Columns,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.partition_by = list(columns)[-1]
        self.sort_by = sort_by
        super().__init__(spark, name, location, columns)

    def partitions(self) -> list[Key]:
        """Return the keys of all partitions in the catalog, including empty ones."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(self.key_of(row[0]) for row in partition_rows)

    def keys_in(self, rows: DataFrame) -> list[Key]:
        """Return the distinct partition keys in `rows`."""
        values = rows.select(self.partition_by).distinct().collect()
        return sorted(self._key(str(row[0])) for row in values)

    def key_of(self, dir_name: str) -> Key:
        return self._key(dir_name.removeprefix(f"{self.partition_by}="))

    def folder(self, key: Key) -> str:
        return f"{self.location}/{self.partition_by}={self._value(key)}"

    def read(self, keys: Iterable[Key] | None = None) -> DataFrame:
        """Read the table. With `keys`, other partitions are pruned and never listed or opened."""
        df = super().read()
        if keys is None:
            return df
        return df.filter(
            col(self.partition_by).isin([self._value(key) for key in keys])
        )

    def row_counts(self, keys: Iterable[Key] | None = None) -> dict[Key, int]:
        """Count rows per partition (0 if empty or missing) without reading column data."""
        keys = self.partitions() if keys is None else list(keys)
        counts = self.read(keys).groupBy(self.partition_by).count().collect()
        return dict.fromkeys(keys, 0) | {
            self._key(str(value)): count for value, count in counts
        }

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions in `rows`. Old files remain until all new ones are written."""
        self._insert(rows, overwrite=True)

    def replace(self, rows: DataFrame, keys: Iterable[Key]) -> list[Key]:
        """Overwrite the given partitions with `rows` and return the keys of those left empty."""
        if not (keys := list(keys)):
            return []
        empty_keys = self._overwrite_and_find_unwritten(rows, keys)
        self.clear(empty_keys)
        log.info("%s: replaced %s", self.name, ", ".join(map(str, keys)))
        return empty_keys

    def replace_all(self, rows: DataFrame) -> None:
        self.drop(self._overwrite_and_find_unwritten(rows, self.partitions()))

    def ensure(self, keys: Iterable[Key]) -> None:
        """Add the given partitions if they do not exist."""
        if specs := " ".join(self._spec(key) for key in keys):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def clear(self, keys: Iterable[Key]) -> None:
        """Truncate the given partitions, adding any that do not exist."""
        keys = list(keys)
        self.drop(keys)
        self.ensure(keys)

    def drop(self, keys: Iterable[Key]) -> None:
        """Drop the given partitions and their data, ignoring any that do not exist."""
        specs = {self.folder(key): self._spec(key) for key in keys}
        for partition_dir in filter(self.files.exists, specs):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {specs[partition_dir]} SELECT * FROM {{nothing}}",
                nothing=create_empty_df(self.spark, self.columns).drop(
                    self.partition_by
                ),
            )
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs.values())}"
            )

    def discover(self) -> None:
        """Register partition directories that were written without going through the catalog."""
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def arrange(self, rows: DataFrame) -> DataFrame:
        rows = super().arrange(rows)
        if not self.sort_by:
            return rows
        repartitioned_df = rows.repartition(self.partition_by)
        return repartitioned_df.sortWithinPartitions(self.partition_by, *self.sort_by)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        with writing_without_sort(rows.sparkSession):
            super()._insert(rows, overwrite)

    def _overwrite_and_find_unwritten(
        self, rows: DataFrame, keys: Iterable[Key]
    ) -> list[Key]:
        keys_by_dir = {self.folder(key): key for key in keys}
        unwritten_dirs = self.files.left_unwritten(
            keys_by_dir, lambda: self.overwrite(rows)
        )
        return [key for path, key in keys_by_dir.items() if path in unwritten_dirs]

    def _register(self) -> None:
        first_entry = next(self.files.entries(self.location), None)
        if first_entry and not first_entry.name.startswith(f"{self.partition_by}="):
            raise ConfigurationError(
                f"{self.location} is not partitioned by {self.partition_by}"
            )
        super()._register()
        if first_entry:
            self.discover()

    def _spec(self, key: Key) -> str:
        return f"PARTITION ({self.partition_by} = {quote_sql_string(self._value(key))})"

    def _value(self, key: Key) -> object:
        return key

    def _key(self, text: str) -> Key:
        return text


class MonthlyTable(PartitionedTable[Month]):
    """A table partitioned by month, stored as the month's first day or as a YYYYMM integer."""

    def _value(self, key: Month) -> date | int:
        return key.start if self.columns[self.partition_by] == "date" else key.id

    def _key(self, text: str) -> Month:
        is_date = self.columns[self.partition_by] == "date"
        return Month.of(text) if is_date else Month.from_id(int(text))


class DailyTable(PartitionedTable[date]):
    """A table partitioned by day."""

    def _key(self, text: str) -> date:
        return date.fromisoformat(text)
