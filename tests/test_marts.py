"""Tests for mart aggregation and refresh strategies, using hand-computed expected rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from farehouse import schema
from farehouse.operators.revenue import compute_daily_revenue
from farehouse.plans.labels import update_labels
from farehouse.plans.mart import compute_batch_revenue, refresh_mart
from farehouse.plans.merged_mart import MergedMart
from farehouse.plans.setup import create_warehouse
from farehouse.quality.layers import reconcile_mart
from farehouse.sources.dimensions import (
    STANDARD_PAYMENT_TYPES,
    STANDARD_VENDORS,
    standard_payment_types,
    standard_vendors,
)
from tests.builders import DEC, FEB, JAN, list_data_files, parse_date, make_df, trip
from tests.comparing import assert_same_rows
from tests.stopping import stopping_at

_TRIP_VALUE_COLUMNS = (
    "vendor_id",
    "payment_type",
    "passenger_count",
    "tip_amount",
    "total_amount",
)
TRIPS = [
    trip(month, pickup, 20, **dict(zip(_TRIP_VALUE_COLUMNS, values)))
    for month, pickup, *values in (
        (JAN, "2026-01-05 08:00", 1, 1, 2, 3.0, 20.0),
        (JAN, "2026-01-05 09:00", 1, 1, None, None, 10.0),
        (JAN, "2026-01-05 23:50", 1, 1, 1, 0.0, -5.0),
        (JAN, "2026-01-05 10:00", 2, 5, 1, 1.0, 7.0),
        (JAN, "2026-01-05 11:00", 2, 9, 3, 2.0, 9.0),
        (JAN, "2026-01-06 10:00", 99, 2, None, None, None),
        (JAN, "2026-01-06 11:00", None, 2, None, None, None),
        (JAN, "2025-12-31 23:55", 7, 0, 1, 4.0, 30.0),
        (FEB, "2026-01-05 12:00", 1, 1, 4, 6.0, 40.0),
    )
]

VENDOR_NAMES = dict(STANDARD_VENDORS)
OUT_OF_MONTH_ROW = (
    parse_date("2025-12-31"),
    VENDOR_NAMES[7],
    "Flex Fare trip",
    1,
    30.0,
    4.0,
    1,
)
LATE_ARRIVING_ROW = (
    parse_date("2026-01-05"),
    VENDOR_NAMES[1],
    "Credit card",
    1,
    40.0,
    6.0,
    4,
)
IN_MONTH_ROWS = [
    (parse_date("2026-01-05"), VENDOR_NAMES[1], "Credit card", 3, 25.0, 1.5, 3),
    (parse_date("2026-01-05"), VENDOR_NAMES[2], "Unknown", 1, 7.0, 1.0, 1),
    (parse_date("2026-01-05"), VENDOR_NAMES[2], "Unknown", 1, 9.0, 2.0, 3),
    (parse_date("2026-01-06"), "Unknown", "Cash", 2, 0.0, 0.0, 0),
]
MART_COLUMNS = (*schema.MART_KEYS, *schema.MART_MEASURES)


@pytest.fixture
def trips(spark):
    return make_df(spark, TRIPS)


def test_standard_codes_are_unique():
    for labels in (STANDARD_VENDORS, STANDARD_PAYMENT_TYPES):
        assert len(dict(labels)) == len(labels)


def test_daily_revenue_matches_expected_rows(spark, trips):
    revenue_df = compute_daily_revenue(
        trips, standard_vendors(spark), standard_payment_types(spark)
    )
    assert_same_rows(
        revenue_df.select(*MART_COLUMNS),
        [OUT_OF_MONTH_ROW, *IN_MONTH_ROWS, LATE_ARRIVING_ROW],
    )


def test_duplicate_dimension_key_double_counts_trips(spark, trips):
    vendors_df = standard_vendors(spark)
    revenue_df = compute_daily_revenue(
        trips, vendors_df.union(vendors_df), standard_payment_types(spark)
    )
    out_of_month_df = revenue_df.filter("pickup_date < '2026-01-01'").select(
        *schema.MART_MEASURES
    )
    assert_same_rows(out_of_month_df, [(2, 60.0, 4.0, 2)])


def test_refresh_by_batch_is_idempotent_and_writes_sorted_files(seeded, trips):
    for month in (JAN, FEB, JAN):
        refresh_mart(seeded, month, trips)
    assert_same_rows(
        seeded.mart.read().select(*MART_COLUMNS),
        [OUT_OF_MONTH_ROW, *IN_MONTH_ROWS, LATE_ARRIVING_ROW],
    )
    (jan_file,) = list_data_files(seeded.mart.folder(JAN))
    stored_rows = pq.ParquetFile(jan_file).read().to_pylist()
    keys = [[row[key] for key in schema.MART_KEYS] for row in stored_rows]
    assert keys == sorted(keys) and all(row["load_timestamp"] for row in stored_rows)

    refresh_mart(seeded, JAN, trips.filter("false"))
    assert_same_rows(seeded.mart.read().select(*MART_COLUMNS), [LATE_ARRIVING_ROW])


def test_rerun_by_pickup_month_duplicates_out_of_month_and_drops_late_trips(
    open_warehouse, trips
):
    warehouse = open_warehouse(mart_by="pickup_month")
    create_warehouse(warehouse)
    refresh_mart(warehouse, [JAN, FEB], trips)
    assert_same_rows(
        warehouse.mart.read().select(*MART_COLUMNS),
        [OUT_OF_MONTH_ROW, *IN_MONTH_ROWS, LATE_ARRIVING_ROW],
    )

    refresh_mart(warehouse, JAN, trips)
    assert_same_rows(
        warehouse.mart.read().select(*MART_COLUMNS),
        [OUT_OF_MONTH_ROW, OUT_OF_MONTH_ROW, *IN_MONTH_ROWS],
    )
    expected_df = compute_batch_revenue(warehouse, [JAN, FEB], trips)
    assert_same_rows(
        reconcile_mart(warehouse.mart.read(), expected_df, built=[JAN, FEB]),
        [
            (DEC.id, 2, 1, 0, 0, 1, 60.0, 30.0, "trips_differ"),
            (JAN.id, 7, 8, 0, 1, 0, 41.0, 81.0, "trips_differ"),
        ],
    )


def test_merge_adds_late_arriving_trips_without_reprocessing_earlier_batch(
    spark, seeded, trips
):
    mart = MergedMart(seeded)
    assert mart.merge(JAN, trips) == [JAN]
    dec_files = list_data_files(mart.table.folder(DEC))
    feb_df = make_df(spark, TRIPS[-1:])
    with stopping_at(mart.log, "append"):
        mart.merge(FEB, feb_df)
    assert mart.merge([JAN, FEB], feb_df) == [FEB]
    assert mart.merge(FEB, feb_df) == []

    unaffected_rows = [
        (*OUT_OF_MONTH_ROW, 1),
        (parse_date("2026-01-05"), VENDOR_NAMES[2], "Unknown", 2, 16.0, 1.5, 4, 1),
        (*IN_MONTH_ROWS[-1], 1),
    ]
    assert_same_rows(
        mart.read(), [*unaffected_rows, (*LATE_ARRIVING_ROW[:3], 4, 65.0, 3.0, 7, 2)]
    )
    assert list_data_files(mart.table.folder(DEC)) == dec_files

    mart.restate(FEB, feb_df.filter("false"))
    assert_same_rows(mart.read(), [*unaffected_rows, (*IN_MONTH_ROWS[0], 1)])


def test_label_update_recomputes_only_affected_batches(seeded, trips):
    seeded.fact.append(trips)
    refresh_mart(seeded, [JAN, FEB])
    feb_files = list_data_files(seeded.mart.folder(FEB))

    def rename_vendor() -> list:
        vendors_df = seeded.vendors.read().replace(VENDOR_NAMES[7], "Renamed")
        return update_labels(seeded, vendors_df, seeded.payment_types.read())

    with stopping_at(seeded.mart, "replace"):
        rename_vendor()
    assert rename_vendor() == [JAN]
    assert rename_vendor() == []
    renamed_row = (OUT_OF_MONTH_ROW[0], "Renamed", *OUT_OF_MONTH_ROW[2:])
    assert_same_rows(
        seeded.mart.read().select(*MART_COLUMNS),
        [renamed_row, *IN_MONTH_ROWS, LATE_ARRIVING_ROW],
    )
    assert list_data_files(seeded.mart.folder(FEB)) == feb_files
