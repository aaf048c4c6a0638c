"""JDBC access to SQL databases that store the fact table or the mart."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import datetime, time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DoubleType

from farehouse import schema
from farehouse.errors import ConfigurationError, StorageError
from farehouse.functions.money import finite_or_null
from farehouse.months import Month, Months, normalize_months
from farehouse.session import create_empty_df, create_local_df
from farehouse.sources import dialects
from farehouse.sources.dialects import TableDefinition, month_start_literal

SETTINGS_PREFIX = "spark.farehouse"

# Default Spark JDBC options. Connection properties override them.
DEFAULT_OPTIONS: Mapping[str, str] = {
    "batchsize": "100000",
    "fetchsize": "10000",
    # Cap parallelism so a large cluster does not exceed the database's connection limit.
    "numPartitions": "64",
    "preferTimestampNTZ": "true",
}

# Values a launcher renders into a template when the connection has no credentials.
_UNSET_VALUES = ("", "None")

_COLUMN_METADATA_SCHEMA: schema.Columns = {
    "column_name": "string",
    "column_position": "int",
    "data_type": "string",
    "is_nullable": "boolean",
    "has_default": "boolean",
}
# Maps JDBC type names to Spark type names where they differ.
_SPARK_TYPES = {"integer": "int", "clob": "string", "varchar": "string"}


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `properties` are passed to Spark's JDBC source and omitted from repr."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, role: str) -> Database:
        """Build a connection from `spark.farehouse.<role>.url`, `.user`, `.password`, etc."""
        prefix = f"{SETTINGS_PREFIX}.{role}."
        properties = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in properties:
            raise ConfigurationError(
                f"set {prefix}url to the JDBC URL of the {role} database"
            )
        return cls(spark, properties.pop("url"), properties)

    def with_default_login(self) -> Database:
        """Return a copy that drops unset credentials and falls back to the user 'default'."""
        properties = {
            key: value
            for key, value in self.properties.items()
            if key not in ("user", "password") or value.strip() not in _UNSET_VALUES
        }
        return replace(self, properties={"user": "default", **properties})

    @property
    def dialect(self) -> dialects.Dialect:
        match self.url.split(":")[1]:
            case "postgresql":
                return dialects.PostgreSQLDialect()
            case "clickhouse" | "ch":
                return dialects.ClickHouseDialect()
            case "derby" if not self._zone_rules().isFixedOffset():
                return dialects.DerbyTextTimestampDialect()
        return dialects.Dialect()

    def create(self, table: TableDefinition) -> None:
        """Create the table and its namespace if they do not exist."""
        if table.namespace and table.namespace.lower() not in self._namespaces():
            self.execute(self.dialect.create_namespace(table))
        if not self._columns(table):
            self.execute(self.dialect.create_table(table))

    def describe(self, table: TableDefinition) -> DataFrame:
        """Return the table's column metadata from the database, one row per column."""
        return create_local_df(
            self.spark, self._columns(table), _COLUMN_METADATA_SCHEMA
        )

    def add_months(self, table: TableDefinition, months: Months) -> None:
        """Create missing monthly partitions if the database requires explicit partitions."""
        self.execute(
            s
            for month in normalize_months(months)
            for s in self.dialect.add_month(table, month)
        )

    def drop_months(self, table: TableDefinition, months: Months) -> None:
        """Drop the months' partitions, or delete their rows. Missing months are ignored."""
        self.execute(
            s
            for m in normalize_months(months)
            for s in self.dialect.drop_month(table, m)
        )

    def execute(self, statements: Iterable[str]) -> None:
        """Execute DDL or DML statements in order."""
        with (
            self._connection() as connection,
            closing(connection.createStatement()) as statement,
        ):
            for sql in statements:
                try:
                    statement.execute(sql)
                except Py4JJavaError as error:
                    reason = error.java_exception.getMessage()
                    raise StorageError(
                        f"the database refused {sql}: {reason}"
                    ) from error

    def read(self, table: str) -> DataFrame:
        """Read a full table over one connection. Use for dimensions and marts, not trips."""
        return self._reader().jdbc(self.url, table)

    def batch_sizes(self, table: str, months: Months | None = None) -> dict[Month, int]:
        """Return the row count of each non-empty fact table batch, computed in the database."""
        predicate = (
            "1 = 1"
            if months is None
            else _build_or_predicate(
                map(_build_batch_predicate, normalize_months(months))
            )
        )
        counts_df = self.read(
            '(SELECT "partition_date", COUNT(*) AS "batch_rows"'
            f' FROM {table} WHERE {predicate} GROUP BY "partition_date") sizes'
        )
        return {
            Month.of(batch): int(row_count) for batch, row_count in counts_df.collect()
        }

    def read_batches(
        self, table: str, months: Months, rows_per_task: int = 1_000_000
    ) -> DataFrame:
        """Read fact table batches with predicate pushdown and column pruning.

        Large batches are partitioned by pickup time. Each partition may scan the whole batch, so
        `numPartitions` caps the partitions per batch as well as the connections. Timestamps are
        fetched as strings because JDBC would convert them through the JVM time zone.
        """
        max_connections = int(self._options()["numPartitions"])
        predicates = [
            f"{_build_batch_predicate(month)} AND {pickup_predicate}"
            for month, row_count in self.batch_sizes(table, months).items()
            for pickup_predicate in _build_pickup_predicates(
                month, min(math.ceil(row_count / rows_per_task), max_connections)
            )
        ]
        if not predicates:
            return create_empty_df(self.spark, schema.TRIPS)
        select_list = ", ".join(
            (
                f'CAST("{name}" AS VARCHAR(32)) AS "{name}"'
                if dtype == "timestamp_ntz"
                else f'"{name}"'
            )
            for name, dtype in schema.TRIPS.items()
        )
        query = f'(SELECT {select_list}, "{schema.PICKUP}" AS "slice_time" FROM {table}) trips'
        df = self._reader().jdbc(self.url, query, predicates=predicates)
        return df.coalesce(max_connections).selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in schema.TRIPS.items()
            )
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Batch-insert rows into an existing table, sending timestamps as strings.

        Each task runs in one transaction, so an executor failure never partially commits a task.
        A failure just after the commit makes the retry insert duplicates, which `count` can detect.
        """
        timestamp_casts = {
            name: df[name].cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        writer = df.withColumns(timestamp_casts).write.options(**self._options())
        writer.jdbc(self.url, table, mode="append")

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(
            self.read(f'(SELECT COUNT(*) AS "found" FROM {table}) counted').first()[0]
        )

    def _connection(self) -> closing:
        """Open a JDBC connection on the driver using Spark's connection factory."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options())
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        factory = sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options)
        return closing(factory.apply(-1))

    def _namespaces(self) -> set[str]:
        with self._connection() as connection:
            schema_rows = _iter_result_set(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            )
            return {name.lower() for (name,) in schema_rows}

    def _columns(self, table: TableDefinition) -> list[tuple]:
        fields = (
            "COLUMN_NAME",
            "ORDINAL_POSITION",
            "DATA_TYPE",
            "IS_NULLABLE",
            "COLUMN_DEF",
        )
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            namespace, _, name = identifier.rpartition(".")
            result_set = metadata.getColumns(
                None, namespace or connection.getSchema(), name, None
            )
            return [
                (
                    column.lower(),
                    int(position),
                    self._type(type_code),
                    nullable == "YES",
                    bool(default),
                )
                for column, position, type_code, nullable, default in _iter_result_set(
                    result_set, *fields
                )
            ]

    def _type(self, type_code: str) -> str:
        name = (
            self.spark._jvm.java.sql.JDBCType.valueOf(int(type_code)).getName().lower()
        )
        return _SPARK_TYPES.get(name, name)

    def _zone_rules(self):
        return self.spark._jvm.java.time.ZoneId.systemDefault().getRules()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self._options())

    def _options(self) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.dialect.options, **self.properties}


def nullify_non_finite_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since not all databases support them."""
    double_columns = [
        column.name for column in df.schema if column.dataType == DoubleType()
    ]
    return df.withColumns({name: finite_or_null(name) for name in double_columns})


def _build_or_predicate(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "1 = 0"


def _iter_result_set(result_set, *fields: str) -> Iterator[list[str | None]]:
    while result_set.next():
        yield [result_set.getString(name) for name in fields]


def _build_batch_predicate(month: Month) -> str:
    return f'"partition_date" = {month_start_literal(month)}'


def _build_pickup_predicates(month: Month, num_partitions: int) -> list[str]:
    """Build predicates that split the month into `num_partitions` equal pickup time ranges.

    The first and last ranges are open-ended, and the first also includes nulls.
    """
    if num_partitions <= 1:
        return ["1 = 1"]
    start = datetime.combine(month.start, time())
    stride = (month.plus(1).start - month.start) / num_partitions
    timestamps = (
        (start + stride * i).isoformat(" ", "seconds") for i in range(1, num_partitions)
    )
    bounds = [f"CAST('{timestamp}' AS TIMESTAMP)" for timestamp in timestamps]
    return [
        f'("slice_time" < {bounds[0]} OR "slice_time" IS NULL)',
        *(
            f'"slice_time" >= {low} AND "slice_time" < {high}'
            for low, high in zip(bounds, bounds[1:])
        ),
        f'"slice_time" >= {bounds[-1]}',
    ]
