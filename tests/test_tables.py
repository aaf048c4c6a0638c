"""Tests for warehouse table creation, partition-level writes and maintenance."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from farehouse import Warehouse, schema
from farehouse.errors import ConfigurationError
from farehouse.plans import maintenance
from farehouse.plans.setup import create_warehouse, describe_warehouse
from farehouse.session import RECOMMENDED_SETTINGS, session_settings
from farehouse.sources.parquet import ROWS_PER_GROUP
from farehouse.sources.tables import Table
from tests.builders import (
    APR,
    DEC,
    FEB,
    JAN,
    MAR,
    collect_sorted_column,
    list_data_files,
    make_df,
    local_path,
    trip,
)
from tests.comparing import assert_same_rows

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@pytest.fixture
def fact(spark, warehouse):
    warehouse.fact.append(make_df(spark, [trip(JAN), trip(JAN), trip(FEB), trip(MAR)]))
    return warehouse.fact


def test_setup_creates_and_seeds_tables_idempotently(seeded):
    create_warehouse(seeded)
    tables = {
        ("stg", "yellow_tripdata"): (schema.TRIPS, 0),
        ("dds", "yellow_tripdata"): (schema.TRIPS, 0),
        ("dds", "dim_vendor"): (schema.VENDORS, 4),
        ("dds", "dim_payment_type"): (schema.PAYMENT_TYPES, 7),
        ("etl", "load_log"): (schema.LOAD_LOG, 0),
        ("mart", "daily_revenue_by_vendor"): (schema.MART, 0),
    }
    expected = [
        (*table, name, position, data_type, row_count)
        for table, (columns, row_count) in tables.items()
        for position, (name, data_type) in enumerate(columns.items(), start=1)
    ]
    assert_same_rows(describe_warehouse(seeded), expected)


def test_setup_overwrites_labels_and_reset_truncates_only_fact(spark, warehouse):
    vendors = [(1, "A"), (1, "A"), (None, None)]
    for table in (warehouse.staging, warehouse.fact):
        table.append(make_df(spark, [trip(JAN)]))
    create_warehouse(warehouse, make_df(spark, [(2, "B")], schema.VENDORS))
    assert warehouse.fact.row_counts() == {JAN: 1}

    create_warehouse(
        warehouse, make_df(spark, vendors, schema.VENDORS), reset_fact=True
    )
    assert_same_rows(warehouse.vendors.read(), vendors)
    assert (warehouse.staging.row_counts(), warehouse.fact.row_counts()) == (
        {JAN: 1},
        {},
    )


def test_load_ts_defaults_to_now_for_sql_insert_and_append(spark, warehouse):
    log = warehouse.load_log
    spark.sql(f"INSERT INTO {log.name} (run_id) VALUES ('by hand')")
    log.append(
        make_df(spark, [("job", "run", "file", 1)], schema.LOAD_LOG).drop("load_ts")
    )
    now = datetime.now(UTC).replace(tzinfo=None)
    ages = [now - load_ts for load_ts in collect_sorted_column(log.read(), "load_ts")]
    assert len(ages) == 2 and all(
        timedelta(0) <= age < timedelta(minutes=5) for age in ages
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_overwrites_only_target_partitions(spark, fact, mode):
    march_files = list_data_files(fact.folder(MAR))
    with session_settings(spark, {OVERWRITE_MODE: mode}):
        fact.replace(make_df(spark, [trip(JAN, fare_amount=99.0)]), [JAN, FEB, APR])
    assert fact.row_counts() == {JAN: 1, FEB: 0, MAR: 1, APR: 0}
    assert collect_sorted_column(fact.read([JAN]), "fare_amount") == [99.0]
    assert list_data_files(fact.folder(MAR)) == march_files


def test_large_file_has_multiple_row_groups_for_parallel_reads(spark, warehouse):
    explode_expr = f"explode(sequence(0, {ROWS_PER_GROUP}))"
    warehouse.fact.append(make_df(spark, [trip(JAN)]).selectExpr("*", explode_expr))
    (file,) = list_data_files(warehouse.fact.location)
    assert pq.read_metadata(file).num_row_groups == 2


def test_failed_write_preserves_existing_partition(spark, fact):
    trips_df = make_df(spark, [trip(JAN)])
    failing_df = trips_df.selectExpr(
        "* EXCEPT (extra)", "double(raise_error('lost')) AS extra"
    )
    with pytest.raises(Exception, match="lost"):
        fact.replace(failing_df, [JAN])
    assert fact.row_counts() == {JAN: 2, FEB: 1, MAR: 1}


def test_partition_changes_persist_after_reopening_warehouse(fact, open_warehouse):
    fact.clear([FEB, APR])
    fact.drop([MAR, DEC])
    assert open_warehouse().fact.row_counts() == {JAN: 2, FEB: 0, APR: 0}


def test_rejects_same_table_name_at_different_location(
    spark, warehouse, fact, tmp_path
):
    other_warehouse = Warehouse(
        spark, str(tmp_path / "elsewhere"), prefix=warehouse.prefix
    )
    with pytest.raises(ConfigurationError, match="different table"):
        other_warehouse.fact.read()


def test_rejects_table_with_different_column_order(warehouse):
    warehouse.load_log.read()
    with pytest.raises(ConfigurationError, match="different table"):
        warehouse.table(Table, "etl", "load_log", dict(sorted(schema.LOAD_LOG.items())))


def test_rejects_opening_mart_with_different_partition_column(
    warehouse, open_warehouse
):
    warehouse.mart.ensure([JAN])
    with pytest.raises(ConfigurationError, match="not partitioned by pickup_month"):
        open_warehouse(mart_by="pickup_month").mart.read()


def test_retention_counts_calendar_months_from_latest_non_empty_partition(fact):
    fact.ensure([APR.plus(24)])
    retained_files = list_data_files(fact.folder(FEB)) | list_data_files(
        fact.folder(MAR)
    )
    assert collect_sorted_column(
        maintenance.expire_months(fact, keep=2).filter("dropped"), "rows_before"
    ) == [2]
    assert list_data_files(fact.location) == retained_files
    assert maintenance.expire_months(fact, keep=2).filter("dropped").isEmpty()


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, warehouse
):
    staging = warehouse.staging
    staging.append(
        make_df(spark, [trip(JAN, extra=float(n)) for n in range(30)]).repartition(5)
    )
    staging.append(make_df(spark, [trip(FEB)]))
    rows_before = staging.read().collect()
    february_files = list_data_files(staging.folder(FEB))
    report_df = maintenance.compact_months(staging)
    assert_same_rows(
        report_df, [(JAN.start, True, 5, 1, 30, 30), (FEB.start, False, 1, 1, 1, 1)]
    )
    assert_same_rows(staging.read(), rows_before)
    assert list_data_files(staging.folder(FEB)) == february_files


@pytest.fixture(params=["recommended", "default"])
def either_settings(request, spark):
    """Run a test once with the recommended settings and once with Spark's defaults."""
    with session_settings(spark, RECOMMENDED_SETTINGS):
        if request.param == "default":
            for key in RECOMMENDED_SETTINGS:
                spark.conf.unset(key)
        yield


@pytest.mark.usefixtures("either_settings")
def test_recluster_by_pickup_sorts_files_and_overwrites_table(spark, warehouse):
    # Use more partitions than a task's limit on concurrent output file writers.
    months = JAN.through(JAN.plus(39))
    trips = [
        trip(FEB, f"{month}-{day:02d}", vendor_id=vendor, payment_type=payment)
        for payment in (2, None, 1)
        for vendor in (2, None, 1)
        for day in (9, 3)
        for month in months
    ]
    maintenance.recluster_by_pickup(
        warehouse, make_df(spark, [trip(JAN, "2009-01-01")])
    )
    reclustered_table = maintenance.recluster_by_pickup(
        warehouse, make_df(spark, trips)
    )
    assert reclustered_table.row_counts() == dict.fromkeys(months, 18)
    for path in list_data_files(reclustered_table.location):
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            (r["pickup_date"], r["vendor_id"] or 0, r["payment_type"] or 0)
            for r in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert (
            path.parent
            == local_path(reclustered_table.location)
            / f"pickup_month={sort_keys[0][0]:%Y%m}"
        )
