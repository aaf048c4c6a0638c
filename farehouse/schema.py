"""Schemas for every layer, as ordered mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Source file schema. Some source column names use mixed case; matching is case-insensitive.
RAW: Columns = {
    "vendorid": "int",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Raw columns plus the month parsed from the source file name.
RAW_WITH_MONTH: Columns = {**RAW, "file_month": "date"}

# Schema of re-delivered files. A delivery is identified by (file_month, delivered_at).
DELIVERY: Columns = {**RAW_WITH_MONTH, "delivered_at": "timestamp_ntz"}

# Raw columns that are renamed in the warehouse.
WAREHOUSE_NAMES: Mapping[str, str] = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

# The raw columns under their warehouse names.
TRIP_VALUES: Columns = {
    WAREHOUSE_NAMES.get(name, name): sql_type for name, sql_type in RAW.items()
}

# Staging and fact schema. partition_date identifies the batch by file month, not pickup month.
TRIPS: Columns = {
    **TRIP_VALUES,
    "source_file": "string",
    "load_date": "timestamp_ntz",
    "partition_date": "date",
}

# All stored trip columns except the load timestamp.
TRIP_CONTENT = tuple(name for name in TRIPS if name != "load_date")

ROUTE = ("pu_location_id", "do_location_id")

# The amounts that should add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

VENDORS: Columns = {"vendor_id": "int", "vendor_name": "string"}

PAYMENT_TYPES: Columns = {"payment_type": "bigint", "payment_type_desc": "string"}

LOAD_LOG: Columns = {
    "dag_id": "string",
    "run_id": "string",
    "file_name": "string",
    "rows_loaded": "bigint",
    "load_ts": "timestamp_ntz",
}

# File listing of the landing folder.
LISTING: Columns = {"object_key": "string", "modified_at": "timestamp_ntz"}

# Monthly load requests. logical_date can be any timestamp in the month to load.
RUN_REQUESTS: Columns = {
    "run_id": "string",
    "logical_date": "timestamp_ntz",
    "started_at": "timestamp_ntz",
}

MART: Columns = {
    "pickup_date": "date",
    "vendor_name": "string",
    "payment_type_desc": "string",
    "total_trips": "bigint",
    "total_revenue": "double",
    "avg_tip": "double",
    "total_passengers": "bigint",
    "load_timestamp": "timestamp",
}

LABELS = ("vendor_name", "payment_type_desc")
MART_KEYS = ("pickup_date", *LABELS)
MART_MEASURES = ("total_trips", "total_revenue", "avg_tip", "total_passengers")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers and `CREATE TABLE`."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
