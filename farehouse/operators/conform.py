"""Cast raw data to the declared schema and map its columns to warehouse names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from farehouse import schema
from farehouse.functions.calendar import file_name
from farehouse.functions.clock import (
    MICROS_PER_SECOND,
    from_micros,
    parse_timestamp,
    to_utc_ntz,
)

# Years 1 to 9999, in Unix epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def with_ntz_timestamps(df: DataFrame) -> DataFrame:
    """Cast the pickup and dropoff times to `timestamp_ntz`, leaving other columns unchanged."""
    fields = _fields_by_name(df)
    timestamp_cols = (schema.PICKUP, schema.DROPOFF)
    return df.withColumns(
        {
            name: _cast_field(fields.get(name), "timestamp_ntz")
            for name in timestamp_cols
        }
    )


def conform_to_raw_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the 20 raw schema columns, matched case-insensitively, followed by `extra_cols`.

    Other columns are dropped and missing ones are filled with null. Values that do not fit their
    declared type exactly also become null instead of truncating, overflowing or failing the job.
    """
    select_exprs = (f"{name} AS {name}" for name in schema.RAW)
    return df.withColumns(build_column_casts(df)).selectExpr(*select_exprs, *extra_cols)


def build_column_casts(df: DataFrame) -> dict[str, Column]:
    """Build a cast for each raw schema column that is missing from `df` or has a different type."""
    fields = _fields_by_name(df)
    return {
        name: _cast_field(fields.get(name), sql_type)
        for name, sql_type in schema.RAW.items()
        if name not in fields or fields[name].dataType.simpleString() != sql_type
    }


def to_warehouse_schema(raw_df: DataFrame) -> DataFrame:
    """Rename conformed columns to warehouse names and derive lineage columns from `file_month`."""
    renamed_df = raw_df.withColumnsRenamed(
        {**schema.WAREHOUSE_NAMES, "file_month": "partition_date"}
    )
    with_lineage_df = renamed_df.withColumn("source_file", file_name("partition_date"))
    return with_lineage_df.selectExpr(*schema.TRIP_CONTENT)


def _fields_by_name(df: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in df.schema}


def _cast_field(field: StructField | None, sql_type: str) -> Column:
    if field is None or not isinstance(field.dataType, AtomicType):
        return lit(None).cast(sql_type)
    if sql_type == "timestamp_ntz":
        return _to_timestamp_ntz(field)
    value = col(field.name)
    if sql_type in ("int", "bigint") and isinstance(field.dataType, FractionalType):
        # The cast alone would truncate fractions and clamp 2**63 to the maximum bigint.
        return when((value % 1 == 0) & (value < 2.0**63), value.try_cast(sql_type))
    return value.try_cast(sql_type)


def _to_timestamp_ntz(field: StructField) -> Column:
    """Convert to NTZ, parsing strings strictly and reading instants and epoch seconds in UTC."""
    value = col(field.name)
    match field.dataType:
        case StringType() | BinaryType():
            return parse_timestamp(value.cast("string"))
        case TimestampType():
            return to_utc_ntz(field.name)
        case TimestampNTZType() | DateType():
            return value.cast("timestamp_ntz")
        case NumericType():
            micros = (value.try_cast("decimal(18, 6)") * MICROS_PER_SECOND).cast(
                "bigint"
            )
            return when(value.between(*_EPOCH_SECONDS_RANGE), from_micros(micros))
        case _:
            return lit(None).cast("timestamp_ntz")
