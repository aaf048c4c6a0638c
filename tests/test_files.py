"""Tests for discovering, validating, publishing and exporting monthly files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from farehouse import MonthlyFiles, schema
from farehouse.errors import (
    ConfigurationError,
    MissingFileError,
    NoValidTripsError,
    StorageError,
)
from farehouse.plans.maintenance import export_months
from farehouse.plans.publish import FileValidationResult, publish_month, publish_months
from farehouse.quality.layouts import check_file_schemas
from farehouse.schema import DROPOFF, PICKUP
from tests.builders import (
    ARCHIVED_SCHEMA,
    DEC,
    FEB,
    JAN,
    MAR,
    at,
    collect_sorted_column,
    list_data_files,
    make_df,
    write_landing_file,
    local_path,
    make_raw_df,
    raw_trip,
    trip,
    write_parquet_file,
)
from tests.stopping import fail_each_task_once

OLD_TRIP = raw_trip(DEC, passenger_count=1.5, meter_note="line\nbreak") | {
    PICKUP: "2026-03-08T02:30:00",
    DROPOFF: " 2026-03-08 02:45:00.5",
}


@pytest.fixture
def target(spark, tmp_path) -> MonthlyFiles:
    return MonthlyFiles(spark, str(tmp_path / "published files"))


def list_non_checksum_files(files: MonthlyFiles) -> list[str]:
    """Return the sorted entry names in the root directory, excluding hidden checksum files."""
    return sorted(path.name for path in local_path(files.root).glob("[!.]*"))


def test_discovery_ignores_incomplete_and_misnamed_files(landing):
    write_landing_file(landing, JAN, [raw_trip()])
    root = local_path(landing.root)
    write_parquet_file(
        root / FEB.file_name / "part-0.parquet", [raw_trip(FEB)], schema.RAW
    )
    write_parquet_file(root / f"{MAR.file_name}.uploading", [raw_trip(MAR)], schema.RAW)
    assert landing.months() == [JAN]
    with pytest.raises(MissingFileError):
        landing.read(FEB)

    (root / FEB.file_name / "_SUCCESS").touch()
    assert collect_sorted_column(landing.listing(), "object_key") == [
        JAN.file_name,
        FEB.file_name,
    ]
    assert collect_sorted_column(landing.read_declared(), "file_month") == [
        JAN.start,
        FEB.start,
    ]


@pytest.mark.parametrize("plain_file", [False, True])
def test_publish_overwrites_previous_version_with_valid_trips(
    landing, target, plain_file
):
    for fare in (1.0, 2.0):
        write_landing_file(
            landing, JAN, [raw_trip(fare_amount=fare), raw_trip(minutes=-1)]
        )
        result = publish_month(landing, target, "2026-01", plain_file=plain_file)
    assert result == FileValidationResult(JAN, total_rows=2, valid_rows=1)
    assert collect_sorted_column(target.read(JAN), "fare_amount") == [2.0]
    assert (landing.codecs(JAN), target.codecs(JAN)) == ({"zstd"}, {"snappy"})
    assert local_path(target.path(JAN)).is_file() == plain_file
    assert list_non_checksum_files(target) == [JAN.file_name]


def test_publish_can_replace_single_file_with_directory(landing, target):
    for row_count, plain_file in ((1, True), (2, False)):
        write_landing_file(landing, JAN, [raw_trip()] * row_count)
        publish_month(landing, target, JAN, plain_file=plain_file)
    assert target.read(JAN).count() == 2


def test_publish_without_valid_trips_preserves_existing_output(landing, target):
    write_landing_file(landing, JAN, [raw_trip()])
    publish_month(landing, target, JAN)
    files_before = list_data_files(target.root)
    write_landing_file(landing, JAN, [raw_trip(pickup=None), raw_trip(minutes=-1)])
    write_landing_file(landing, FEB, [raw_trip(FEB)])
    with pytest.raises(NoValidTripsError, match="0 of 2 rows"):
        publish_month(landing, target, JAN)
    assert [result.passed for result in publish_months(landing, target)] == [
        False,
        True,
    ]
    assert list_data_files(target.path(JAN)) == files_before
    assert target.months() == [JAN, FEB]


@pytest.mark.parametrize("plain_file", [False, True])
def test_publish_empty_file_writes_empty_output(landing, target, plain_file):
    write_landing_file(landing, JAN, [])
    assert publish_month(landing, target, JAN, plain_file=plain_file).passed
    assert target.read(JAN).dtypes == list(schema.RAW.items())
    assert target.read(JAN).isEmpty()


def test_failed_write_preserves_existing_files_and_cleans_up(spark, target):
    raw_df = make_raw_df(spark, [raw_trip(JAN), raw_trip(FEB)])
    target.write(raw_df, [JAN, FEB])
    files_before = list_data_files(target.root)
    tables_before = spark.sql("SHOW TABLES").collect()
    failing_df = raw_df.selectExpr(
        "* EXCEPT (extra)",
        "IF(month(file_month) = 2, raise_error('lost'), extra) AS extra",
    )
    with pytest.raises(Exception, match="lost"):
        target.write(failing_df, [JAN, FEB])
    assert (list_data_files(target.root), target.months()) == (files_before, [JAN, FEB])
    assert list_non_checksum_files(target) == [JAN.file_name, FEB.file_name]
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_write_overwrites_adds_and_truncates_months_despite_task_failures(
    spark, target
):
    target.write(make_raw_df(spark, map(raw_trip, (DEC, JAN, FEB))), [DEC, JAN, FEB])
    dec_files = list_data_files(target.path(DEC))
    raw_df = make_raw_df(
        spark, map(raw_trip, (DEC, DEC, JAN, JAN, JAN, MAR))
    ).repartition(2)
    target.write(fail_each_task_once(raw_df), [JAN, FEB, MAR])
    counts = {month: target.read(month).count() for month in target.months()}
    assert counts == {DEC: 1, JAN: 3, FEB: 0, MAR: 1}
    assert list_data_files(target.path(DEC)) == dec_files


def test_publish_preserves_column_names_per_file(landing, target):
    jan_schema = {
        "VendorID": "int",
        PICKUP: "timestamp_ntz",
        DROPOFF: "timestamp_ntz",
        "a.b c": "int",
    }
    write_landing_file(landing, DEC, [OLD_TRIP], ARCHIVED_SCHEMA)
    write_landing_file(landing, JAN, [raw_trip(VendorID=2)], jan_schema)
    write_landing_file(landing, FEB, [OLD_TRIP], ARCHIVED_SCHEMA)
    assert [scan.months for scan in landing.read_by_layout()] == [[DEC, FEB], [JAN]]
    assert [result.month for result in publish_months(landing, target)] == [
        DEC,
        JAN,
        FEB,
    ]
    assert target.read(JAN).dtypes == list(jan_schema.items())
    assert collect_sorted_column(target.read_declared(), "vendorid") == [1, 1, 2]


def test_publish_converts_only_timestamps_in_archived_schema(landing, target):
    write_landing_file(landing, DEC, [OLD_TRIP], ARCHIVED_SCHEMA)
    publish_month(landing, target, DEC)
    timestamps = {PICKUP: at("2026-03-08 02:30"), DROPOFF: at("2026-03-08 02:45:00.5")}
    assert (
        target.read(DEC).first().asDict()
        == {name: OLD_TRIP[name] for name in ARCHIVED_SCHEMA} | timestamps
    )


def test_publish_rejects_landing_directory_as_target(spark, landing):
    write_landing_file(landing, JAN, [raw_trip()])
    with pytest.raises(ConfigurationError):
        publish_month(landing, MonthlyFiles(spark, f"{landing.root}/"), JAN)


def test_expose_replaces_existing_view_and_handles_mixed_schemas(spark, landing):
    write_landing_file(landing, DEC, [OLD_TRIP], ARCHIVED_SCHEMA)
    write_landing_file(landing, JAN, [raw_trip(passenger_count=3)])
    landing.expose("raw_trips", JAN)
    landing.expose("raw_trips")
    assert collect_sorted_column(
        spark.sql("SELECT * FROM raw_trips"), "passenger_count"
    ) == [None, 3]


def test_schema_check_counts_values_lost_on_load(landing):
    write_landing_file(
        landing, DEC, [OLD_TRIP, OLD_TRIP | {"passenger_count": 2.0}], ARCHIVED_SCHEMA
    )
    write_landing_file(landing, JAN, [raw_trip()])
    diffs = {
        row.column_name: tuple(row) for row in check_file_schemas(landing).collect()
    }
    assert diffs["passenger_count"] == (
        DEC.start,
        "passenger_count",
        "double",
        "bigint",
        2,
        1,
    )
    assert diffs["meter_note"] == (DEC.start, "meter_note", "string", None, 2, 2)
    assert diffs["cbd_congestion_fee"] == (
        DEC.start,
        "cbd_congestion_fee",
        None,
        "double",
        0,
        0,
    )
    assert "fare_amount" not in diffs
    assert check_file_schemas(landing, JAN).isEmpty()


def test_export_writes_single_file_per_month_with_all_columns(spark, target):
    trips_df = make_df(spark, [trip(JAN)] * 20 + [trip(FEB)] * 3).repartition(4)
    export_months(trips_df, target, [JAN, FEB, MAR])
    export_months(trips_df.filter("false"), target, FEB)
    exported = {
        month: pq.read_table(local_path(target.path(month)))
        for month in target.months()
    }
    assert {month: table.num_rows for month, table in exported.items()} == {
        JAN: 20,
        FEB: 0,
        MAR: 0,
    }
    assert exported[JAN].to_pylist()[0] == trip(JAN)
    assert list_non_checksum_files(target) == [
        month.file_name for month in (JAN, FEB, MAR)
    ]


def test_failed_export_preserves_existing_file_and_cleans_up(spark, target):
    trips_df = make_df(spark, [trip(JAN)])
    export_months(trips_df, target, JAN)
    failing_df = trips_df.selectExpr(
        "* EXCEPT (extra)", "double(raise_error('lost')) AS extra"
    )
    with pytest.raises(Exception, match="lost"):
        export_months(failing_df, target, JAN)
    assert target.read(JAN).count() == 1
    assert list_non_checksum_files(target) == [JAN.file_name]


def test_export_does_not_overwrite_directory(spark, target):
    trips_df = make_df(spark, [trip(JAN)])
    target.write(make_raw_df(spark, [raw_trip(JAN)]), JAN)
    with pytest.raises(StorageError):
        export_months(trips_df, target, JAN)
    assert target.read(JAN).count() == 1
