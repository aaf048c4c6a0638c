"""Tests that run queries on small snapshots and compare against hand-calculated results."""

from __future__ import annotations

from math import inf, nan

import pytest

from farehouse import schema
from farehouse.queries.catalog import get_all_queries
from farehouse.sources.snapshot import SNAPSHOT_TABLES
from tests.builders import (
    APR,
    ARCHIVED_SCHEMA,
    DEC,
    FEB,
    JAN,
    MAR,
    at,
    parse_date,
    raw_trip,
    trip,
    write_parquet_file,
)
from tests.comparing import assert_same_rows

VENDORS = [
    (1, "One"),
    (2, "Twice"),
    (2, "Twice"),
    (3, None),
    (4, " ñ "),
    (None, "No code"),
]
PAYMENT_TYPES = [(1, "Card"), (5, "Unknown")]
LABELS = {"dim_vendor": VENDORS, "dim_payment_type": PAYMENT_TYPES}


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on a snapshot of the given tables."""

    def run_query(name: str, **tables: list):
        for table, rows in tables.items():
            write_parquet_file(
                tmp_path / f"{table}.parquet", rows, SNAPSHOT_TABLES[table]
            )
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


def make_run_requests(**logical_dates: str) -> list[tuple]:
    """Build run requests with the same start time, so run IDs determine their order."""
    return [
        (run_id, at(logical_date), at("2026-06-01"))
        for run_id, logical_date in logical_dates.items()
    ]


def make_trip_with_amount(amount, pickup="", month=JAN, **overrides) -> dict:
    return trip(month, pickup, total_amount=amount, **overrides)


def make_trip_with_route(pickup_zone, dropoff_zone, **overrides) -> dict:
    return trip(pu_location_id=pickup_zone, do_location_id=dropoff_zone, **overrides)


@pytest.mark.parametrize(
    "staged, expected",
    [
        ([trip(JAN, "2025-12-31")] * 2, [(2, 0, True, False), (2, 2, True, True)]),
        ([], [(0, 0, False, False)] * 2),
    ],
)
def test_check_staging_readiness(query, staged, expected):
    requests = make_run_requests(
        a="2025-12-31 23:59:59.999999", b="2026-01-01", c="2026-01-31"
    )
    result_df = query("staging_gate", stg_trips=staged, load_runs=requests)
    assert_same_rows(result_df, [(DEC.start, *expected[0]), (JAN.start, *expected[1])])


def test_check_file_layouts_covers_current_and_archived_files(query, tmp_path):
    archived = [
        {"file_month": month.start, "passenger_count": 1.5} for month in (DEC, JAN)
    ]
    write_parquet_file(
        tmp_path / "trips_legacy.parquet",
        archived,
        {**ARCHIVED_SCHEMA, "file_month": "date"},
    )
    result_df = query("check_file_layouts", trips_raw=[raw_trip(JAN)]).filter(
        "stored_values > 0"
    )
    assert_same_rows(
        result_df, [(DEC.start, "passenger_count", "double", "bigint", 1, 1)]
    )


def test_reconcile_layers(query):
    def make_monthly_trips(*monthly_amounts):
        return [
            make_trip_with_amount(a, "", month)
            for month, amounts in zip(DEC.through(APR), monthly_amounts)
            for a in amounts
        ]

    staged = make_monthly_trips([], [0.1, 0.2, nan], [1.0, 1.0], [1.0], [None])
    fact = make_monthly_trips([-2.0], [0.301, None, inf], [2.0], [1.01], [])
    assert_same_rows(
        query("reconcile_layers", stg_trips=staged, fact_trips=fact),
        [
            (DEC.start, 0, 1, 0.0, -2.0, "not_staged"),
            (JAN.start, 3, 3, 0.3, 0.3, "ok"),
            (FEB.start, 2, 1, 2.0, 2.0, "rows_differ"),
            (MAR.start, 1, 1, 1.0, 1.01, "revenue_differs"),
            (APR.start, 1, 0, 0.0, 0.0, "not_loaded"),
        ],
    )


def test_diff_staging_and_fact(query):
    matching = trip(extra=nan, vendor_id=None)
    duplicated = trip(store_and_fwd_flag="doubled")
    staged = [
        matching | {"load_date": None},
        duplicated,
        trip(store_and_fwd_flag="y"),
        trip(FEB),
    ]
    fact = [matching, duplicated, duplicated, trip(store_and_fwd_flag="Y"), trip(DEC)]
    result_df = query("diff_staging_and_fact", stg_trips=staged, fact_trips=fact)
    assert_same_rows(
        result_df.select("store_and_fwd_flag", "staged_copies", "fact_copies"),
        [("doubled", 1, 2), ("y", 1, 0), ("Y", 0, 1)],
    )


def test_reconcile_audit_log(query):
    first_ts, second_ts, third_ts = map(at, ("2025-12-31", "2026-01-01", "2026-01-03"))
    entries = zip(
        "abCaC", (2, 5, 5, 3, 4), (first_ts, second_ts, second_ts, second_ts, third_ts)
    )
    log = [("job", "run", *entry) for entry in entries]
    fact = [trip(source_file=name) for name in "aaac"]
    assert_same_rows(
        query("reconcile_audit_log", load_log=log, fact_trips=fact),
        [
            ("a", 2, 3, second_ts, 3, "ok"),
            ("C", 2, 1, third_ts, 0, "mismatch"),
            ("b", 1, 0, second_ts, 0, "ok"),
            ("c", 0, None, None, 1, "unlogged"),
        ],
    )


def with_delivered_at(delivered_at: str, *rows: dict) -> list[dict]:
    return [row | {"delivered_at": at(delivered_at)} for row in rows]


def test_diff_resent_files(query):
    unchanged = raw_trip(extra=nan)
    invalid = raw_trip(pickup=None)
    changed = raw_trip(extra=None)
    resent = with_delivered_at("2026-03-01", unchanged, unchanged, changed)
    resent += with_delivered_at("2026-03-02", changed, changed) + with_delivered_at(
        "2026-03-01", raw_trip(FEB)
    )
    assert_same_rows(
        query(
            "diff_resent_files",
            trips_raw=[unchanged] * 3 + [invalid],
            trips_resent=resent,
        ),
        [
            (JAN.start, at("2026-03-01"), 4, 3, 2, 1, 2),
            (JAN.start, at("2026-03-02"), 3, 2, 1, 1, 2),
            (FEB.start, at("2026-03-01"), 0, 1, 0, 1, 0),
        ],
    )


def test_mart_restatement(query):
    unchanged = raw_trip(JAN, "2026-01-20")
    raw = [raw_trip(), raw_trip(FEB, "2026-01-05"), raw_trip(vendorid=None), unchanged]
    resent = [
        *with_delivered_at("2026-03-01", raw_trip(total_amount=99.0)),
        *with_delivered_at("2026-03-02", raw_trip(total_amount=-2.5), unchanged),
        *with_delivered_at("2026-03-02", raw_trip(JAN, "2025-12-31", total_amount=nan)),
        *with_delivered_at("2026-03-03", raw_trip(minutes=-1)),
    ]
    assert_same_rows(
        query("mart_restatement", trips_raw=raw, trips_resent=resent),
        [
            (parse_date("2025-12-31"), 1, 0, 1, 0.0, 0.0),
            (parse_date("2026-01-05"), 1, 2, 2, 20.0, 7.5),
            (parse_date("2026-01-05"), None, 1, 0, 10.0, 0.0),
        ],
    )


def test_summarize_out_of_month_trips(query):
    fact = [
        make_trip_with_amount(2.0),
        make_trip_with_amount(-5.0),
        make_trip_with_amount(nan, "2025-12-31 23:59:59"),
        make_trip_with_amount(1.0, "2027-02-01"),
    ]
    assert_same_rows(
        query("out_of_month_trips", fact_trips=fact),
        [
            (JAN.start, 202512, 1, 1, 0.0, 0.25),
            (JAN.start, 202601, 0, 2, -3.0, 0.5),
            (JAN.start, 202702, -13, 1, 1.0, 0.25),
        ],
    )


def test_check_dimension_codes(query):
    fact = [trip(vendor_id=code) for code in (1, 2, 2, 2, 3, 9, None, None)]
    assert_same_rows(
        query("check_dimension_codes", fact_trips=fact, **LABELS),
        [
            ("vendor", None, 2, 1, "null_code", 0),
            ("vendor", 1, 1, 1, "ok", 0),
            ("vendor", 2, 3, 2, "repeated", 3),
            ("vendor", 3, 1, 1, "unlabelled", 0),
            ("vendor", 4, 0, 1, "unused", 0),
            ("vendor", 9, 1, 0, "unmatched", 0),
            ("payment_type", 1, 8, 1, "ok", 0),
            ("payment_type", 5, 0, 1, "unused", 0),
        ],
    )


def test_check_fare_totals(query):
    fact = [
        make_trip_with_amount(10.3, extra=0.1, mta_tax=0.2),
        make_trip_with_amount(10.004),
        make_trip_with_amount(11.5, extra=nan, mta_tax=None),
    ]
    fact += [
        make_trip_with_amount(-10.25, fare_amount=-10.0),
        make_trip_with_amount(inf),
        make_trip_with_amount(None, vendor_id=None),
    ]
    assert_same_rows(
        query("check_fare_totals", fact_trips=fact),
        [(JAN.start, 1, 5, 1, 1, 1, 1.75), (JAN.start, None, 1, 1, 0, 0, 0.0)],
    )


def test_match_refunds(query):
    fact = [
        make_trip_with_amount(amount, vendor_id=None)
        for amount in (5.0, 5.0, -5.001, 7.0, -0.0, -inf, 9.0)
    ]
    fact += [
        make_trip_with_amount(
            a, "2026-01-05 08:00", FEB, vendor_id=None, payment_type=4
        )
        for a in (-5, -7, -7)
    ]
    trip_key = None, at("2026-01-05 08:00"), at("2026-01-05 08:10"), 1, 2
    assert_same_rows(
        query("match_refunds", fact_trips=fact),
        [
            (*trip_key, *counts)
            for counts in ((5.0, 2, 1, 0), (5.001, 0, 1, 1), (7.0, 1, 2, 1))
        ],
    )


def test_vendor_reporting_gaps(query):
    days = (
        "2025-11-20",
        "2025-12-29",
        "2025-12-30",
        "2026-01-02",
        "2026-01-04",
        "2026-02-09",
    )
    fact = [
        trip(JAN, pickup_date, vendor_id=vendor)
        for pickup_date in days
        for vendor in (1, None)
    ]
    assert_same_rows(
        query("vendor_reporting_gaps", fact_trips=[*fact, trip(DEC, vendor_id=2)]),
        [
            (1, parse_date("2025-12-31"), JAN.start, 2),
            (1, parse_date("2026-01-03"), parse_date("2026-01-03"), 1),
        ],
    )


def test_daily_volume_alerts(query):
    weekday_counts = {1: (0, 3, 5, 90, 1), 2: (4, 4, 4, 4, 6), 3: (0, 0, 0, 9, 1)}
    daily_counts = {
        first_day + 7 * week: n
        for first_day in weekday_counts
        for week, n in enumerate(weekday_counts[first_day])
    }
    fact = [
        trip(JAN, f"2026-01-{day:02d}")
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    expected_alerts = {29: (4.0, "low"), 30: (4.0, "none"), 31: (0.0, "high")}
    assert_same_rows(
        query("daily_volume_alerts", fact_trips=[*fact, trip(JAN, "2025-12-31")]),
        [
            (
                JAN.start.replace(day=day),
                daily_counts.get(day, 0),
                *expected_alerts.get(day, (None, "none")),
            )
            for day in range(1, 32)
        ],
    )


def test_profile_raw_columns(query):
    values = zip(
        (0.0, -0.0, nan, nan, -inf, 2.5, None), ("", "y", "Y", "Y", None, None, "Y ")
    )
    raw = [
        raw_trip(extra=extra, store_and_fwd_flag=flag, mta_tax=nan, minutes=None)
        for extra, flag in values
    ]
    profiles = {
        row[1]: row[2:] for row in query("profile_raw_columns", trips_raw=raw).collect()
    }
    assert profiles.keys() == schema.RAW.keys()
    assert profiles["extra"] == (7, 1, 4, 0.0, 2.5)
    assert profiles["mta_tax"] == profiles[schema.PICKUP] == (7, 0, 1, None, None)
    assert profiles["store_and_fwd_flag"] == (7, 2, 4, None, None)
    assert profiles[schema.DROPOFF] == (7, 7, 0, None, None)
    assert profiles["dolocationid"] == (7, 0, 1, 2.0, 2.0)


def test_compute_file_drift(query):
    raw = [raw_trip(DEC, vendorid=code) for code in (1, 1, 2, None)]
    raw += [raw_trip(FEB, vendorid=code, payment_type=2) for code in (3, None)]
    expected_drift = {"vendorid": (0.75, 1, 2), "payment_type": (1.0, 1, 1)}
    stable_columns = ("passenger_count", "ratecodeid", "pulocationid", "dolocationid")
    assert_same_rows(
        query("file_drift", trips_raw=raw),
        [
            (FEB.start, name, DEC.start, *expected_drift.get(name, (0.0, 0, 0)))
            for name in (*expected_drift, *stable_columns)
        ],
    )


def test_drop_repeated_trips(query):
    duplicate = raw_trip(extra=nan, vendorid=None)
    raw = [
        duplicate,
        duplicate,
        duplicate | {"file_month": DEC.start},
        duplicate | {"total_amount": -10.0},
    ]
    result_df = query("drop_repeated_trips", trips_raw=raw + [raw_trip(minutes=-1)] * 2)
    assert_same_rows(
        result_df.select("total_amount", "first_file_month", "copies", "files"),
        [(10.0, DEC.start, 3, 2), (-10.0, JAN.start, 1, 1)],
    )


def test_compute_revenue_rollup(query):
    fact = [
        make_trip_with_amount(10.0, tip_amount=1.0, payment_type=5),
        make_trip_with_amount(
            20.0, tip_amount=2.0, payment_type=None, passenger_count=None
        ),
        make_trip_with_amount(30.0, tip_amount=9.0),
        make_trip_with_amount(nan, "2025-12-31", tip_amount=None, vendor_id=2),
    ]
    assert_same_rows(
        query("revenue_rollup", fact_trips=fact, **LABELS),
        [
            ("payment", 202601, "One", "Unknown", 2, 30.0, 1.5, 1),
            ("payment", 202601, "One", "Card", 1, 30.0, 9.0, 1),
            ("vendor", 202601, "One", None, 3, 60.0, 4.0, 2),
            ("month", 202601, None, None, 3, 60.0, 4.0, 2),
            ("payment", 202512, "Twice", "Card", 2, 0.0, 0.0, 2),
            ("vendor", 202512, "Twice", None, 2, 0.0, 0.0, 2),
            ("month", 202512, None, None, 2, 0.0, 0.0, 2),
            ("all", None, None, None, 5, 0.0, 4.0, 4),
        ],
    )


def test_revenue_moving_totals(query):
    amounts = {
        "2025-12-27": 1.0,
        "2026-01-01": 2.0,
        "2026-01-02": nan,
        "2026-01-03": -8.0,
    }
    fact = [
        make_trip_with_amount(amount, pickup_date, vendor_id=None)
        for pickup_date, amount in amounts.items()
    ]
    assert_same_rows(
        query(
            "revenue_moving_totals",
            fact_trips=[*fact, make_trip_with_amount(0.1), make_trip_with_amount(0.2)],
        ),
        [
            (None, parse_date("2025-12-27"), 1, 1.0, 1.0, 1.0),
            (None, parse_date("2026-01-01"), 1, 2.0, 3.0, 2.0),
            (None, parse_date("2026-01-02"), 1, 0.0, 3.0, 2.0),
            (None, parse_date("2026-01-03"), 1, -8.0, -6.0, -6.0),
            (1, parse_date("2026-01-05"), 2, 0.3, 0.3, 0.3),
        ],
    )


def test_vendor_share_by_month(query):
    fact = [
        make_trip_with_amount(amount, "2025-12-31", vendor_id=v)
        for v, amount in ((None, 3.0), (1, -3.0))
    ]
    fact += [
        make_trip_with_amount(amount, vendor_id=v)
        for v, amount in ((None, 4.0), (1, 4.0), (2, 2.0))
    ]
    assert_same_rows(
        query(
            "vendor_share_by_month",
            fact_trips=[*fact, make_trip_with_amount(1.0, "2026-03-01")],
        ),
        [
            (202512, None, 1, 3.0, None, 1, None),
            (202512, 1, 1, -3.0, None, 2, None),
            (202601, None, 1, 4.0, 0.4, 1, 3.0),
            (202601, 1, 1, 4.0, 0.4, 1, -3.0),
            (202601, 2, 1, 2.0, 0.2, 3, None),
            (202603, 1, 1, 1.0, 1.0, 1, None),
        ],
    )


def test_top_routes_by_month(query):
    tied_routes = [
        (pickup_zone, dropoff_zone)
        for pickup_zone in (1, 2, 3)
        for dropoff_zone in (1, 2, 3, 4)
    ]
    fact = [
        make_trip_with_route(*zones, total_amount=5 + zones[0] / 1000)
        for zones in reversed(tied_routes)
    ]
    fact += [
        make_trip_with_route(9, 9),
        make_trip_with_route(9, 9, total_amount=nan),
        make_trip_with_route(None, 1, total_amount=99.0),
    ]
    assert_same_rows(
        query(
            "top_routes_by_month",
            fact_trips=[*fact, make_trip_with_amount(-1.0, "2025-12-31")],
        ),
        [(202512, 1, 1, 2, 1, -1.0), (202601, 1, 9, 9, 2, 10.0)]
        + [
            (202601, rank, *zones, 1, 5.0)
            for rank, zones in enumerate(tied_routes[:9], start=2)
        ],
    )


def test_approx_frequent_routes(query):
    raw = [raw_trip()] * 1997 + [raw_trip(pulocationid=2, dolocationid=1)] * 2
    raw += [
        raw_trip(dolocationid=9),
        *[raw_trip(dolocationid=None), raw_trip(minutes=-1)] * 50,
    ]
    result_df = query("approx_frequent_routes", trips_raw=raw)
    assert_same_rows(result_df, [(1, 2, 1997, 2000), (2, 1, 2, 2000)])


def test_route_duration_percentiles(query):
    fact = [
        make_trip_with_route(1, 2, minutes=minutes)
        for minutes in (0, *range(1, 10), 9, 3000)
    ]
    # This trip spans the start of daylight saving time, which wall-clock durations ignore.
    fact += [
        make_trip_with_route(2, 1, pickup="2026-03-08 01:30", minutes=120.025),
        make_trip_with_route(None, 1),
    ]
    assert_same_rows(
        query("route_duration_percentiles", fact_trips=fact),
        [(1, 2, 11, 360.0, 540.0, 180_000.0), (2, 1, 1, 7201.5, 7201.5, 7201.5)],
    )


def test_zone_hourly_flows(query):
    fact = [
        make_trip_with_route(1, 1, pickup="2026-03-08 01:50"),
        make_trip_with_route(None, 1, pickup="2026-03-08 02:30"),
    ]
    fact += [
        make_trip_with_route(2, None, pickup="2025-12-31 23:59:59", total_amount=a)
        for a in (inf, -1.0)
    ]
    assert_same_rows(
        query("zone_hourly_flows", fact_trips=fact),
        [
            (1, at("2026-03-08 01:00"), 1, 0, -1, 10.0),
            (1, at("2026-03-08 02:00"), 0, 2, 2, 0.0),
            (2, at("2025-12-31 23:00"), 2, 0, -2, -1.0),
        ],
    )
