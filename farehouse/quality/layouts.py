"""Detect schema drift in raw files and count the values that would be lost on load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from farehouse import schema
from farehouse.months import Months
from farehouse.operators.conform import build_column_casts
from farehouse.session import create_empty_df
from farehouse.sources.monthly_files import MonthlyFiles

_SCHEMA_DRIFT_COLUMNS: schema.Columns = {
    "file_month": "date",
    "column_name": "string",
    "stored_type": "string",
    "declared_type": "string",
    "stored_values": "bigint",
    "lost_values": "bigint",
}


def check_file_schemas(files: MonthlyFiles, months: Months | None = None) -> DataFrame:
    """Return one row per missing, undeclared or type-mismatched column in each non-empty file.

    Loads never fail on bad values: undeclared columns are dropped, and values that cannot be cast
    to the declared type become null. `lost_values` counts the non-null values lost either way.
    Only drifted columns are read, and files that match the declared schema are skipped.
    """
    reports = (_check_scan_schema(scan.rows) for scan in files.read_by_layout(months))
    return reduce(
        DataFrame.union,
        filter(None, reports),
        create_empty_df(files.spark, _SCHEMA_DRIFT_COLUMNS),
    )


def _check_scan_schema(scan: DataFrame) -> DataFrame | None:
    stored_types = {
        name.lower(): dtype for name, dtype in scan.drop("file_month").dtypes
    }
    undeclared = (name for name in stored_types if name not in schema.RAW)
    load_exprs = build_column_casts(scan) | dict.fromkeys(undeclared, lit(None))
    if not load_exprs:
        return None

    def build_drift_struct(name: str) -> Column:
        stored_count = count(f"`{name}`" if name in stored_types else lit(None))
        types = (
            lit(dtypes.get(name)).cast("string")
            for dtypes in (stored_types, schema.RAW)
        )
        values = lit(name), *types, stored_count, stored_count - count(load_exprs[name])
        return struct(
            *(
                value.alias(field)
                for value, field in zip(values, list(_SCHEMA_DRIFT_COLUMNS)[1:])
            )
        )

    drift = scan.groupBy("file_month").agg(
        array(*map(build_drift_struct, load_exprs)).alias("findings")
    )
    return drift.select("file_month", inline("findings"))
