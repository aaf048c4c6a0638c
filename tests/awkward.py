"""A small snapshot of edge-case test data. All of it is synthetic, including the malformed strings.

It covers nulls throughout, NaN, infinities and negative zero; timestamps in DST gaps and overlaps,
before 1970 and with microseconds; skew from one duplicated trip making up a third of its month;
duplicate and null dimension keys; and files that are empty, missing or have no valid trips.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

from farehouse import Month
from farehouse.schema import DROPOFF, PICKUP
from farehouse.sources.snapshot import SNAPSHOT_TABLES
from tests.builders import (
    APR,
    ARCHIVED_SCHEMA,
    DEC,
    FEB,
    JAN,
    MAR,
    at,
    raw_trip,
    to_warehouse_row,
    write_parquet_file,
)

NOV = DEC.plus(-1)
MAY = APR.plus(1)
JUN = APR.plus(2)

_EDGE_CASE_NUMBERS = (
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    0.0013,
    1e15,
    -7.25,
)
_EDGE_CASE_TIMESTAMPS = (
    "2026-03-08 02:30:00",
    "2026-03-08 01:59:59.999999",
    "2025-11-02 01:30:00",
    "2025-11-02 05:30:00.000001",
    "2025-12-31 23:59:59.5",
    "2026-02-01 00:00:00",
    "1969-12-31 23:45:10.25",
    "2037-05-01 12:00:00",
)
_EDGE_CASE_FLAGS = (None, "", " N", "n", "Y ", "Ｎ", "a\tb\n'c'", "x" * 3000)
_EDGE_CASE_TIMESTAMP_STRINGS = (
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-07-05 24:00:00",
    "2024-07-05 10:00",
    "2024-07-05",
    "2024-07-05 10:00:00Z",
    "2024-07-05 10:00:00.",
    "2024-07-05 10:00:00.1234567",
    "2024-07-05 10:00:00\n",
    "\t2024-07-05 10:00:00",
    "2024-7-5 10:00:00",
    "0000-01-01 00:00:00",
    "2024-03-10 02:30:00",
)
_EDGE_CASE_COUNTS = (
    None,
    math.nan,
    math.inf,
    1.5,
    -0.0,
    3e9,
    2.0**63,
    -(2.0**63),
    1e300,
)


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    raw_rows = [
        row for month in (DEC, JAN, MAR, JUN) for row in _make_raw_rows(rng, month)
    ]
    fact_rows, staging_rows = _make_layer_rows(rng)
    tables = {
        "trips_raw": [*raw_rows, *_make_invalid_rows(APR)],
        "trips_resent": _make_deliveries(rng, raw_rows),
        "trips_legacy": _make_archived_rows(rng),
        "stg_trips": staging_rows,
        "fact_trips": fact_rows,
        "dim_vendor": [
            (1, "Añil"),
            (2, "Añil"),
            (3, "b "),
            (3, "B"),
            (4, None),
            (None, "Nobody"),
        ],
        "dim_payment_type": [
            (1, "Card"),
            (1, "Card"),
            (2, "Unknown"),
            (3, ""),
            (9, "Unused"),
        ],
        "landing_files": _make_file_listing(),
        "load_runs": _make_run_requests(),
        "load_log": _make_load_log(),
    }
    _write_snapshot(snapshot_dir, tables)


def write_empty_snapshot(snapshot_dir: Path) -> None:
    _write_snapshot(snapshot_dir, dict.fromkeys(SNAPSHOT_TABLES, ()))


def _write_snapshot(snapshot_dir: Path, tables: dict) -> None:
    for name, columns in SNAPSHOT_TABLES.items():
        table_schema = columns or {**ARCHIVED_SCHEMA, "file_month": "date"}
        write_parquet_file(snapshot_dir / f"{name}.parquet", tables[name], table_schema)


def _make_random_trip(rng: random.Random, month: Month) -> dict:
    pickup = at(f"{month.start}") + timedelta(
        seconds=rng.randrange(-3 * 86400, 33 * 86400)
    )
    fare = rng.randrange(300, 6000) / 100
    tip = rng.randrange(0, 900) / 100
    row = raw_trip(
        month,
        rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else pickup,
        rng.choice((0, 0.5, 7, 12, 12, 31, 45, 4000, -3)),
        vendorid=rng.choice((1, 1, 1, 2, 3, 4, 77, None)),
        payment_type=rng.choice((1, 1, 2, 3, 2**40, None)),
        pulocationid=rng.choice((1, 1, 2, 3, 4, 5, -6, None)),
        dolocationid=rng.choice((1, 2, 3, 2**31 - 1, None)),
        passenger_count=rng.choice((0, 1, 2, None)),
        ratecodeid=rng.choice((1, 1, 2, None)),
        trip_distance=rng.randrange(1, 1500) / 100,
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(fare + tip, 2),
    )
    if rng.random() < 0.2:
        row["store_and_fwd_flag"] = rng.choice(_EDGE_CASE_FLAGS)
    for name in ("trip_distance", "fare_amount", "tip_amount", "total_amount", "extra"):
        if rng.random() < 0.08:
            row[name] = rng.choice(_EDGE_CASE_NUMBERS)
    for name in (PICKUP, DROPOFF):
        if rng.random() < 0.05:
            row[name] = None
    return row


def _is_valid(row: dict) -> bool:
    return bool(row[PICKUP] and row[DROPOFF]) and row[DROPOFF] >= row[PICKUP]


def _make_raw_rows(rng: random.Random, month: Month) -> list[dict]:
    rows = [_make_random_trip(rng, month) for _ in range(120)]
    for row in rng.sample(
        [row for row in rows if _is_valid(row) and row["total_amount"]], 8
    ):
        offset = timedelta(seconds=rng.choice((0, 12, 30, 31)))
        rows.append(
            {**row, PICKUP: row[PICKUP] + offset, DROPOFF: row[DROPOFF] + offset}
        )
        rows += [{**row, "total_amount": -row["total_amount"]}] * rng.choice((0, 1, 2))
    duplicate_trip = raw_trip(month, "2026-01-09 09:00", extra=math.nan, mta_tax=None)
    rows += [
        {**duplicate_trip, "tolls_amount": rng.choice((0.0, -0.0))} for _ in range(65)
    ]
    rng.shuffle(rows)
    return rows


def _make_invalid_rows(month: Month) -> list[dict]:
    return [
        raw_trip(month, None),
        raw_trip(month, None, None),
        raw_trip(month, minutes=-1),
    ]


def _make_deliveries(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    january_rows = [row for row in raw_rows if row["file_month"] == JAN.start]
    deliveries = [
        ("2026-03-08 02:15:00", january_rows[:50]),
        (
            "2026-03-08 02:15:00.000001",
            [*january_rows[20:], _make_random_trip(rng, JAN)],
        ),
        ("2026-03-08 03:00:00", _make_invalid_rows(JAN)),
        ("2026-03-08 02:15:00", _make_invalid_rows(MAR)),
        ("2026-06-01 00:00:00", _make_raw_rows(rng, APR)),
        ("2026-06-01 00:00:00", _make_raw_rows(rng, MAY)),
    ]
    return [{**row, "delivered_at": at(ts)} for ts, rows in deliveries for row in rows]


def _make_archived_rows(rng: random.Random) -> list[dict]:
    def make_timestamp_string(ts):
        if ts is None or rng.random() < 0.15:
            return rng.choice(_EDGE_CASE_TIMESTAMP_STRINGS)
        return rng.choice(("{}", "  {} ")).format(ts.isoformat(rng.choice(" T")))

    months = [Month(2024, 7)] * 120 + [JAN] * 5 + [APR] * 5
    rows = [_make_random_trip(rng, month) for month in months]
    for row in rows:
        row |= {name: make_timestamp_string(row[name]) for name in (PICKUP, DROPOFF)}
        row["passenger_count"] = rng.choice(_EDGE_CASE_COUNTS)
        row["meter_note"] = rng.choice(_EDGE_CASE_FLAGS)
        row |= {
            "vendorid": rng.choice((1, 2, 2**31, -(2**31), None)),
            "payment_type": 1,
        }
    unparseable_row = {**raw_trip(Month(2024, 8)), PICKUP: "soon", DROPOFF: "later"}
    return [*rows, unparseable_row]


def _make_layer_rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Build fact and staging rows with one batch per reconciliation case.

    The cases are: fact only, identical, duplicated in the fact table, differing only in which
    column is null, and staging only.
    """
    batches = {
        month: [
            to_warehouse_row(row)
            for row in _make_raw_rows(rng, month)
            if row[PICKUP] and row[DROPOFF]
        ]
        for month in (NOV, DEC, JAN, MAR, APR)
    }
    fact_rows = [
        *batches[NOV],
        *batches[DEC],
        *batches[JAN],
        *batches[JAN],
        *batches[MAR],
    ]
    staging_rows = [*batches[DEC], *batches[JAN], *batches[MAR], *batches[APR]]
    fact_rows.append(to_warehouse_row(raw_trip(MAR, extra=None, mta_tax=0.5)))
    staging_rows.append(to_warehouse_row(raw_trip(MAR, extra=0.5, mta_tax=None)))
    return fact_rows, [{**row, "load_date": None} for row in reversed(staging_rows)]


def _make_file_listing() -> list[tuple]:
    valid_keys = [month.file_name for month in (NOV, DEC, JAN, FEB, MAR, APR, JUN)]
    invalid_keys = [MAY.file_name.upper(), f"{MAY.file_name}\n", f"old/{MAY.file_name}"]
    return [
        (key, at("2026-02-03"))
        for key in (*valid_keys, *invalid_keys, "yellow_tripdata_2026-13.parquet")
    ]


def _make_run_requests() -> list[tuple]:
    runs = [
        ("b", "2026-01-31 23:59:59.999999", "06:00"),
        ("B", "2025-12-01", "06:00"),
        ("é", "2026-01-01", "06:00"),
        ("logged", "2025-12-15", "07:00"),
        ("no rows", "2026-02-28 12:00", "08:00"),
        ("not staged", "2025-11-02 01:30", "05:00"),
        ("new", "2026-04-01", "09:00"),
    ]
    return [
        (run_id, at(logical_date), at(f"2027-01-05 {start}"))
        for run_id, logical_date, start in runs
    ]


def _make_load_log() -> list[tuple]:
    entries = [
        ("logged", DEC.file_name, 190, "2026-02-03"),
        ("logged", DEC.file_name, 190, "2026-02-03"),
        ("b", MAR.file_name, 150, "2026-02-03"),
        ("first", JAN.file_name, 400, "2026-02-02 23:59:59.999999"),
        ("other", "notes.txt", 120, "2026-02-09"),
    ]
    return [
        ("load_stg_to_dds", run_id, file_name, row_count, at(ts))
        for run_id, file_name, row_count, ts in entries
    ]
