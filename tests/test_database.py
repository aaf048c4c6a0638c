"""Tests for JDBC jobs against an embedded Derby database."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from farehouse import schema
from farehouse.errors import ConfigurationError, StorageError
from farehouse.plans.transfer import (
    DEFAULT_TABLE_NAMES,
    extract_fact,
    load_database_fact,
    transfer_mart,
)
from farehouse.queries.sandbox import DIMENSIONS, Sandbox
from farehouse.session import session_settings
from farehouse.sources.database import Database
from farehouse.sources.dialects import ClickHouseDialect, PostgreSQLDialect
from farehouse.sources.dimensions import STANDARD_PAYMENT_TYPES, STANDARD_VENDORS
from tests.builders import (
    FEB,
    JAN,
    MAR,
    at,
    collect_sorted_column,
    make_df,
    trip,
    write_parquet_file,
)
from tests.comparing import assert_same_rows

PICKUPS = [
    "2026-01-01",
    "2026-01-16 12:00",
    "2026-01-31 23:59:59.999999",
    "2026-03-08 02:30",
    "2009-01-01",
]
JANUARY_TRIPS = [trip(JAN, pickup, extra=0.1 + 0.2) for pickup in PICKUPS]
FEBRUARY_TRIPS = [
    trip(FEB, "2026-01-16", store_and_fwd_flag=flag) for flag in ("", None, " Ñ" * 2000)
]


@pytest.fixture
def database(spark, tmp_path):
    write_parquet_file(
        tmp_path / "fact_trips.parquet", JANUARY_TRIPS + FEBRUARY_TRIPS, schema.TRIPS
    )
    write_parquet_file(
        tmp_path / "dim_vendor.parquet", STANDARD_VENDORS, schema.VENDORS
    )
    write_parquet_file(
        tmp_path / "dim_payment_type.parquet",
        STANDARD_PAYMENT_TYPES,
        schema.PAYMENT_TYPES,
    )
    return Sandbox(spark, str(tmp_path)).restore_database("fact_trips", *DIMENSIONS)


@pytest.mark.parametrize("blank", ["", " ", "None"])
def test_blank_credentials_fall_back_to_default_user_without_password(spark, blank):
    db = Database(spark, "jdbc:any", {"user": blank, "password": blank, "ssl": "None"})
    assert db.with_default_login().properties == {"user": "default", "ssl": "None"}


def test_connection_is_read_from_spark_conf_and_repr_hides_password(spark):
    # Dummy credentials for this test only.
    credentials = {"user": "loader", "password": "made-up"}
    settings = {
        f"spark.farehouse.target.{k}": v
        for k, v in {"url": "jdbc:any", **credentials}.items()
    }
    with session_settings(spark, settings):
        target_db = Database.from_settings(spark, "target").with_default_login()
    assert (target_db.url, target_db.properties) == ("jdbc:any", credentials)
    assert "made-up" not in repr(target_db)
    with pytest.raises(ConfigurationError, match="spark.farehouse.target.url"):
        Database.from_settings(spark, "target")


def test_partitioned_read_of_large_batch_returns_all_rows(spark, database):
    source_db, table_names = database
    result_df = source_db.read_batches(table_names.fact, [JAN, MAR], rows_per_task=2)
    assert result_df.rdd.getNumPartitions() == 3
    assert_same_rows(result_df, make_df(spark, JANUARY_TRIPS))


def test_repeated_extract_overwrites_batch_and_preserves_values(
    spark, warehouse, database
):
    source_db, table_names = database
    warehouse.fact.append(make_df(spark, [trip(FEB), trip(MAR)]))
    for months in (None, FEB):
        extract_fact(source_db, warehouse.fact, months, table_names)
    assert_same_rows(
        warehouse.fact.read(),
        make_df(spark, [*JANUARY_TRIPS, *FEBRUARY_TRIPS, trip(MAR)]),
    )


def test_transfer_mart_appends_by_default_and_clears_on_request(database):
    db, table_names = database

    def read_pickup_dates() -> list:
        return collect_sorted_column(db.read(table_names.mart), "pickup_date")

    out_of_month_dates = [at(pickup).date() for pickup in PICKUPS[3:]]
    january_batch_dates = sorted(at(pickup).date() for pickup in PICKUPS)
    transfer_mart(db, db, [JAN, FEB], table_names)
    assert read_pickup_dates() == sorted(
        [*january_batch_dates, at("2026-01-16").date()]
    )
    transfer_mart(db, db, JAN, table_names, clear_first=True)
    assert read_pickup_dates() == sorted(january_batch_dates + out_of_month_dates)


def test_detects_duplicate_inserts_from_retry(database):
    db, table_names = database
    original_append = Database.append

    def append_twice(self, df, table):
        original_append(self, df.union(df), table)

    with patch.object(Database, "append", append_twice), pytest.raises(StorageError):
        transfer_mart(db, db, FEB, table_names)


def spy_on(owner: type, method: str):
    return patch.object(
        owner, method, autospec=True, side_effect=getattr(owner, method)
    )


def test_queries_per_batch_are_capped_at_connection_limit(spark, database):
    source_db, table_names = database
    limited_db = replace(
        source_db, properties={**source_db.properties, "numPartitions": "2"}
    )
    with spy_on(DataFrameReader, "jdbc") as jdbc_spy:
        result_df = limited_db.read_batches(table_names.fact, JAN, rows_per_task=1)
    assert len(jdbc_spy.call_args.kwargs["predicates"]) == 2
    assert_same_rows(result_df, make_df(spark, JANUARY_TRIPS))


def test_mart_write_uses_large_batch_size_and_database_load_timestamp(database):
    db, table_names = database
    with spy_on(DataFrameWriter, "options") as options_spy:
        transfer_mart(db, db, FEB, table_names)
    assert options_spy.call_args.kwargs["batchsize"] == "100000"
    assert [
        bool(row.load_timestamp) for row in db.read(table_names.mart).collect()
    ] == [True]


def test_monthly_fact_load_is_idempotent(spark, database):
    db, table_names = database
    staged_df = make_df(spark, [trip(JAN, extra=float("nan"))] * 2 + [trip(MAR)])
    for _ in range(2):
        load_database_fact(staged_df, db, JAN, "run", table_names)
        stored_df = db.read_batches(table_names.fact, [JAN, FEB, MAR])
        expected_df = make_df(spark, [trip(JAN, extra=None)] * 2 + FEBRUARY_TRIPS)
        assert_same_rows(stored_df.drop("load_date"), expected_df.drop("load_date"))
    (log_entry,) = db.read(table_names.load_log).collect()
    assert (
        log_entry[:4] == ("load_stg_to_dds", "run", JAN.file_name, 2)
        and log_entry.load_ts
    )
    assert (
        collect_sorted_column(stored_df, "load_date")[-2]
        > FEBRUARY_TRIPS[0]["load_date"]
    )


def test_clickhouse_and_postgresql_partition_mart_by_pickup_month():
    mart_table = DEFAULT_TABLE_NAMES.mart_table
    table_name = DEFAULT_TABLE_NAMES.mart
    (clickhouse_ddl,) = ClickHouseDialect().create_table(mart_table)
    assert clickhouse_ddl.endswith(
        'DateTime DEFAULT now()) ENGINE = MergeTree PARTITION BY toYYYYMM("pickup_date")'
        ' ORDER BY tuple("pickup_date", "vendor_name", "payment_type_desc")'
    )
    assert ClickHouseDialect().drop_month(mart_table, JAN) == [
        f"ALTER TABLE {table_name} DROP PARTITION 202601"
    ]
    assert (
        PostgreSQLDialect()
        .create_table(mart_table)[0]
        .endswith('PARTITION BY RANGE ("pickup_date")')
    )
    assert (
        PostgreSQLDialect()
        .add_month(mart_table, JAN)[0]
        .endswith("FROM ('2026-01-01') TO ('2026-02-01')")
    )
    assert PostgreSQLDialect().drop_month(mart_table, JAN) == [
        f"DROP TABLE IF EXISTS {table_name}_p2026_01"
    ]
