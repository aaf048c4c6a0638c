"""Builders for small test inputs. All trips, labels and file names here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse import Month, MonthlyFiles, schema
from farehouse.schema import DROPOFF, PICKUP

DEC, JAN, FEB, MAR, APR = Month(2025, 12).through(Month(2026, 4))

# Legacy raw schema: string timestamps, different numeric types, and meter_note instead of the CBD fee.
ARCHIVED_SCHEMA: schema.Columns = {
    **{
        name: dtype
        for name, dtype in schema.RAW.items()
        if name != "cbd_congestion_fee"
    },
    **dict.fromkeys((PICKUP, DROPOFF, "meter_note"), "string"),
    **dict.fromkeys(("vendorid", "pulocationid", "dolocationid"), "bigint"),
    **dict.fromkeys(("passenger_count", "ratecodeid"), "double"),
    "payment_type": "int",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def raw_trip(
    month: Month = JAN,
    pickup: datetime | str | None = "",
    minutes: float | None = 10,
    **values,
) -> dict:
    """Build a valid raw trip, dated the 5th of the month by default.

    Pass None for `pickup` or `minutes` to get a null pickup or dropoff time, respectively.
    """
    pickup_time = at(f"{month}-05 08:00") if not pickup else at(str(pickup))
    return {
        **dict.fromkeys(schema.CHARGES, 0.0),
        "vendorid": 1,
        PICKUP: None if pickup is None else pickup_time,
        DROPOFF: None if minutes is None else pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "file_month": month.start,
        **values,
    }


def to_warehouse_row(raw_row: Mapping) -> dict:
    """Convert a raw trip to a staging or fact table row."""
    month = Month.of(raw_row["file_month"])
    return {
        **{
            schema.WAREHOUSE_NAMES.get(name, name): raw_row[name] for name in schema.RAW
        },
        "source_file": month.file_name,
        "load_date": at("2020-11-01 01:30:00.000007"),
        "partition_date": month.start,
    }


def trip(
    month: Month = JAN, pickup: datetime | str = "", minutes: float = 10, **values
) -> dict:
    """Build a valid warehouse trip row. `values` are overrides keyed by warehouse column name."""
    return {**to_warehouse_row(raw_trip(month, pickup, minutes)), **values}


def make_arrow_table(
    rows: Iterable[Mapping | tuple], columns: schema.Columns
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    columns: schema.Columns = schema.TRIPS,
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, columns), schema.to_ddl(columns)
    )


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schema.RAW_WITH_MONTH)


def local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def write_parquet_file(
    path: Path, rows: Iterable[Mapping | tuple], columns: schema.Columns
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path, compression="zstd")


def write_landing_file(
    landing: MonthlyFiles,
    month: Month,
    rows: Iterable[Mapping],
    columns: schema.Columns = schema.RAW,
) -> None:
    """Write a month in the publisher's format: a single Zstandard-compressed Parquet file."""
    write_parquet_file(local_path(landing.path(month)), rows, columns)


def write_truncated_landing_file(landing: MonthlyFiles, month: Month) -> None:
    """Write an artificially truncated landing file to simulate a failed upload."""
    write_landing_file(landing, month, [raw_trip(month)])
    path = local_path(landing.path(month))
    path.write_bytes(path.read_bytes()[:-100])


def list_data_files(location: str) -> set[Path]:
    """Return the Parquet files under a location. A rewrite always changes their names."""
    return {path for path in local_path(location).rglob("*.parquet") if path.is_file()}


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def parse_date(text: str) -> date:
    return date.fromisoformat(text)
