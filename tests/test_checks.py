"""Tests for data quality checks and reports on small inputs with hand-computed results."""

from __future__ import annotations

import math

from farehouse import schema
from farehouse.quality.profiles import compute_rejected_revenue
from farehouse.quality.repeats import compute_deduplicated_revenue
from farehouse.quality.timeliness import get_load_status, estimate_month_completeness
from farehouse.reports.traffic import compute_peak_concurrency
from tests.builders import (
    APR,
    DEC,
    FEB,
    JAN,
    MAR,
    at,
    parse_date,
    make_df,
    make_raw_df,
    raw_trip,
    trip,
)
from tests.comparing import assert_same_rows


def test_load_status_distinguishes_all_states(spark):
    arrivals = {
        JAN: "2026-02-03",
        FEB: "2026-03-11",
        MAR: "2026-04-01",
        APR: "2026-05-01",
    }
    listing = [
        (month.file_name, at(arrival_date)) for month, arrival_date in arrivals.items()
    ]
    logged_files = [DEC.file_name, JAN.file_name, FEB.file_name, "notes.txt"]
    load_log = [
        ("job", "run", file_name, 1, at("2026-02-03")) for file_name in logged_files
    ]
    result_df = get_load_status(
        make_df(spark, [*listing, ("notes.txt", at("2026-01-01"))], schema.LISTING),
        make_df(spark, load_log, schema.LOAD_LOG),
        make_df(spark, map(trip, (DEC, JAN, JAN, MAR))),
    )
    assert_same_rows(
        result_df.select("batch_month", "days_to_arrive", "fact_rows", "status"),
        [
            (DEC.start, None, 1, "file_gone"),
            (JAN.start, 2, 2, "current"),
            (FEB.start, 10, 0, "outdated"),
            (MAR.start, 0, 1, "unlogged"),
            (APR.start, 0, 0, "not_loaded"),
        ],
    )


def test_completeness_estimates_pending_batches_from_observed_late_arrival_rate(spark):
    on_time_trips = [
        *[trip(DEC)] * 10,
        *[trip(JAN)] * 30,
        *[trip(FEB)] * 20,
        *[trip(APR)] * 90,
    ]
    late_trips = [
        trip(JAN, "2025-12-31"),
        *[trip(FEB, "2026-01-31")] * 3,
        trip(APR, "2009-01-01"),
    ]
    assert_same_rows(
        estimate_month_completeness(make_df(spark, on_time_trips + late_trips)),
        [
            (DEC.id, 11, 10, 0, 0.0, 1.0),
            (JAN.id, 33, 30, 0, 0.0, 1.0),
            (FEB.id, 20, 20, 1, 2.0, 20 / 22),
            (APR.id, 90, 90, 1, 9.0, 90 / 99),
        ],
    )


def test_late_arrival_window_extends_to_max_observed_lag(spark):
    year_later = JAN.plus(12)
    rows = [*[trip(JAN)] * 10, *[trip(year_later)] * 50, trip(year_later, "2026-01-09")]
    assert_same_rows(
        estimate_month_completeness(make_df(spark, rows)),
        [(JAN.id, 11, 10, 11, 0.0, 1.0), (year_later.id, 50, 50, 12, 5.0, 50 / 55)],
    )


def test_revenue_is_deduplicated_within_and_across_batches(spark):
    duplicates = [trip(JAN), trip(JAN), trip(FEB, "2026-01-05 08:00")]
    unique_trip = trip(extra=None)
    trips_df = make_df(
        spark, [*duplicates, unique_trip, *[trip(total_amount=math.nan)] * 2]
    )
    assert_same_rows(
        compute_deduplicated_revenue(trips_df),
        [(parse_date("2026-01-05"), 1, 6, 3, 40.0, 20.0)],
    )


def test_rejection_rate_is_relative_to_vendor_row_count(spark):
    rows = [
        raw_trip(),
        *[raw_trip(minutes=-1)] * 2,
        raw_trip(pickup=None, total_amount=math.inf),
    ]
    assert_same_rows(
        compute_rejected_revenue(make_raw_df(spark, [*rows, raw_trip(vendorid=None)])),
        [
            (JAN.start, 1, "dropoff_before_pickup", 2, 20.0, 0.5),
            (JAN.start, 1, "pickup_null", 1, 0.0, 0.25),
        ],
    )


def test_peak_concurrency_includes_multi_day_trips_and_picks_earliest_tie(spark):
    multi_day_trip = trip(pickup="2026-01-04 23:59:30", minutes=3 * 24 * 60)
    consecutive_trips = [
        trip(pickup=f"2026-01-06 08:{minute}") for minute in ("00", "10", "20")
    ]
    concurrent_trips = [trip(pickup="2026-01-09 10:00:00.5")] * 2
    trips_df = make_df(
        spark,
        [
            multi_day_trip,
            *consecutive_trips,
            *concurrent_trips,
            trip(pickup="2026-01-10", minutes=0),
        ],
    )
    assert_same_rows(
        compute_peak_concurrency(trips_df),
        [
            (1, parse_date("2026-01-04"), 1, at("2026-01-04 23:59:30")),
            (1, parse_date("2026-01-06"), 2, at("2026-01-06 08:00")),
            (1, parse_date("2026-01-09"), 2, at("2026-01-09 10:00:00.5")),
        ],
    )
