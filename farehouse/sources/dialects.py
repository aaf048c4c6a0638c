"""Database-specific SQL for creating tables and managing monthly partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from farehouse.months import Month
from farehouse.schema import Columns


@dataclass(frozen=True)
class TableDefinition:
    """A SQL table definition. `name` may be namespace-qualified and is used in SQL unescaped.

    Where supported, the table is partitioned monthly on `month_column` and sorted by `sort_key`.
    `stamped` names a column that defaults to the insert timestamp.
    """

    name: str
    columns: Columns
    month_column: str | None = None
    sort_key: Sequence[str] = ()
    nullable: bool = True
    stamped: str | None = None

    @property
    def namespace(self) -> str:
        return self.name.rpartition(".")[0]

    def in_month(self, month: Month) -> str:
        column = f'"{self.month_column}"'
        return f"{column} >= {month_start_literal(month)} AND {column} < {month_start_literal(month.plus(1))}"


def month_start_literal(month: Month) -> str:
    """Return the month's first day as a SQL DATE, since a string may be reparsed for every row."""
    return f"CAST('{month.start}' AS DATE)"


class Dialect:
    """Standard SQL dialect without partitions or sort keys. Methods return SQL statements."""

    options: Mapping[str, str] = {}
    types: Mapping[str, str] = {
        "int": "INTEGER",
        "bigint": "BIGINT",
        "double": "DOUBLE PRECISION",
        "string": "CLOB",
        "date": "DATE",
        "timestamp": "TIMESTAMP",
        "timestamp_ntz": "TIMESTAMP",
    }
    now = "CURRENT_TIMESTAMP"
    namespace = "SCHEMA"

    def create_namespace(self, table: TableDefinition) -> list[str]:
        return [f"CREATE {self.namespace} {table.namespace}"]

    def create_table(self, table: TableDefinition) -> list[str]:
        defaults = {table.stamped: f" DEFAULT {self.now}"}
        columns = ", ".join(
            f'"{name}" {self._column(table, name)}' + defaults.get(name, "")
            for name in table.columns
        )
        return [f"CREATE TABLE {table.name} ({columns}){self._storage(table)}"]

    def add_month(self, table: TableDefinition, month: Month) -> list[str]:
        return []

    def drop_month(self, table: TableDefinition, month: Month) -> list[str]:
        return [f"DELETE FROM {table.name} WHERE {table.in_month(month)}"]

    def _column(self, table: TableDefinition, name: str) -> str:
        return self.types[table.columns[name]] + ("" if table.nullable else " NOT NULL")

    def _storage(self, table: TableDefinition) -> str:
        return ""


class DerbyTextTimestampDialect(Dialect):
    """Derby dialect that stores local timestamps as text, as Derby shifts those in a DST gap."""

    types = {**Dialect.types, "timestamp_ntz": "VARCHAR(32)"}


class PostgreSQLDialect(Dialect):
    """PostgreSQL dialect with one child table per range partition and an index on the sort key."""

    options = {"stringtype": "unspecified"}
    types = {**Dialect.types, "string": "TEXT", "timestamp": "TIMESTAMP WITH TIME ZONE"}

    def create_table(self, table: TableDefinition) -> list[str]:
        index_ddl = [
            f"CREATE INDEX ON {table.name} ({_format_column_list(table.sort_key)})"
        ]
        return super().create_table(table) + (index_ddl if table.sort_key else [])

    def add_month(self, table: TableDefinition, month: Month) -> list[str]:
        return [
            f"CREATE TABLE IF NOT EXISTS {table.name}_{month.partition_name} PARTITION OF"
            f" {table.name} FOR VALUES FROM ('{month.start}') TO ('{month.plus(1).start}')"
        ]

    def drop_month(self, table: TableDefinition, month: Month) -> list[str]:
        return [f"DROP TABLE IF EXISTS {table.name}_{month.partition_name}"]

    def _storage(self, table: TableDefinition) -> str:
        return (
            f' PARTITION BY RANGE ("{table.month_column}")'
            if table.month_column
            else ""
        )


class ClickHouseDialect(Dialect):
    """ClickHouse dialect with sorted MergeTree tables. YYYYMM partitions are created on insert."""

    types = {
        "int": "Int32",
        "bigint": "Int64",
        "double": "Float64",
        "string": "String",
        "date": "Date32",
        "timestamp": "DateTime",
        "timestamp_ntz": "DateTime64(6, 'UTC')",
    }
    now = "now()"
    namespace = "DATABASE IF NOT EXISTS"

    def drop_month(self, table: TableDefinition, month: Month) -> list[str]:
        return [f"ALTER TABLE {table.name} DROP PARTITION {month.id}"]

    def _column(self, table: TableDefinition, name: str) -> str:
        dtype = self.types[table.columns[name]]
        return (
            f"Nullable({dtype})"
            if table.nullable and name != table.month_column
            else dtype
        )

    def _storage(self, table: TableDefinition) -> str:
        partition_clause = (
            f' PARTITION BY toYYYYMM("{table.month_column}")'
            if table.month_column
            else ""
        )
        return f" ENGINE = MergeTree{partition_clause} ORDER BY tuple({_format_column_list(table.sort_key)})"


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
