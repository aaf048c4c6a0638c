"""Create the warehouse and describe its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from farehouse.operators.batches import create_batches_df
from farehouse.session import create_local_df
from farehouse.sources.dimensions import standard_payment_types, standard_vendors
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

_CATALOG_SCHEMA = {
    "layer": "string",
    "table_name": "string",
    "column_name": "string",
    "column_position": "int",
    "data_type": "string",
}


def create_warehouse(
    warehouse: Warehouse,
    vendors: DataFrame | None = None,
    payment_types: DataFrame | None = None,
    *,
    reset_fact: bool = False,
    editions: bool = False,
) -> None:
    """Create any missing layers and tables, and seed both dimensions.

    A supplied dimension overwrites the stored one. An omitted dimension keeps its rows, or is
    seeded with the default labels if empty. `reset_fact` drops and recreates the fact table and
    marks its months as not loaded. `editions` enables versioning in a new warehouse, so that
    months can be replaced without affecting concurrent readers.
    """
    if editions:
        warehouse.keep_editions()
    _get_or_create_core_tables(warehouse)
    if reset_fact:
        warehouse.reset_log.append(
            create_batches_df(warehouse.spark, warehouse.fact.partitions())
        )
        warehouse.fact.recreate()
    for dimension, override_df, create_default_df in (
        (warehouse.vendors, vendors, standard_vendors),
        (warehouse.payment_types, payment_types, standard_payment_types),
    ):
        if override_df is not None:
            dimension.replace_all(override_df)
        elif dimension.read().isEmpty():
            dimension.append(create_default_df(warehouse.spark).coalesce(1))


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata for each column of the core tables, with the table's row count."""
    column_metadata, count_dfs = [], []
    for table in _get_or_create_core_tables(warehouse):
        layer, table_name = table.name.removeprefix(warehouse.prefix).split(".")
        df = table.read()
        if table is warehouse.mart:
            df = df.drop(table.partition_by)
        column_metadata += [
            (layer, table_name, column, position, sql_type)
            for position, (column, sql_type) in enumerate(df.dtypes, start=1)
        ]
        count_dfs.append(df.select(lit(layer), lit(table_name), count("*")))
    row_counts_df = reduce(DataFrame.union, count_dfs).toDF(
        "layer", "table_name", "table_rows"
    )
    return create_local_df(warehouse.spark, column_metadata, _CATALOG_SCHEMA).join(
        row_counts_df, ["layer", "table_name"]
    )


def _get_or_create_core_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that every warehouse has. Missing tables are created on first access."""
    return [
        warehouse.staging,
        warehouse.fact,
        warehouse.vendors,
        warehouse.payment_types,
        warehouse.load_log,
        warehouse.mart,
    ]
