from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, desc

from farehouse import Month
from farehouse.functions import calendar, clock, money
from farehouse.functions.identity import fingerprint
from tests.builders import at, collect_sorted_column, make_df, trip

# In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
TIMES = [
    at("2026-03-08 02:30"),
    at("2025-11-02 01:30:00.000001"),
    at("1969-12-31 23:59:59.5"),
]


def test_calendar_columns_match_month_objects(spark):
    timestamps_df = make_df(spark, [(ts,) for ts in TIMES], {"at": "timestamp_ntz"})
    calendar_df = timestamps_df.select(
        "at",
        calendar.day_of("at"),
        calendar.month_start("at"),
        calendar.next_month("at"),
        calendar.month_id("at"),
        calendar.partition_name("at"),
        calendar.file_name("at"),
        calendar.month_from_file_name(calendar.file_name("at")),
    )
    for ts, *values in calendar_df.collect():
        month = Month.of(ts)
        bounds = [month.start, month.plus(1).start]
        identifiers = [month.id, month.partition_name, month.file_name]
        assert values == [ts.date(), *bounds, *identifiers, month.start]


def test_timestamps_round_trip_through_micros_and_floor_before_epoch(spark):
    timestamps_df = make_df(spark, [(ts,) for ts in TIMES], {"at": "timestamp_ntz"})
    micros = clock.to_micros("at")
    hour_micros = clock.floor_to_interval(micros, clock.MICROS_PER_HOUR)
    rows = timestamps_df.select(
        "at", clock.from_micros(micros), clock.from_micros(hour_micros)
    ).collect()
    for ts, round_tripped, hour_start in rows:
        assert (round_tripped, hour_start) == (
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
        )


def test_trip_duration_uses_wall_clock_time_across_dst(spark):
    trips_df = make_df(spark, [trip(pickup="2026-03-08 01:50", minutes=80.5)])
    assert trips_df.select(clock.trip_duration_minutes()).first()[0] == 80.5


def test_load_timestamps_are_utc(spark):
    load_timestamp = spark.range(1).select(clock.utc_now()).first()[0]
    assert abs(load_timestamp - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=5
    )


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    # The malformed timestamps are synthetic test data.
    expected = {
        " 2024-02-29T23:59:59.123456 ": at("2024-02-29 23:59:59.123456"),
        "2026-03-08 02:30:00": at("2026-03-08 02:30"),
        **dict.fromkeys(
            ["2023-02-29 10:00:00", "2024-07-05 24:00:00", "2024-07-05 10:00:60"]
        ),
        **dict.fromkeys(
            ["2024-07-05", "2024-07-05 10:00", "2024-07-05 10:00:00+02:00", "", None]
        ),
        **dict.fromkeys(
            ["2024-07-05 10:00:00.1234567", "2024-07-05 10:00:00\n", "now"]
        ),
    }
    text_df = make_df(spark, [(text,) for text in expected], {"text": "string"})
    assert (
        dict(text_df.select("text", clock.parse_timestamp(col("text"))).collect())
        == expected
    )


def test_money_sum_is_exact_regardless_of_row_order(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**11), 10**12) for _ in range(5000)]
    amounts_df = make_df(spark, [(cent / 100,) for cent in cents], {"amount": "double"})
    for df in (
        amounts_df,
        amounts_df.repartition(7),
        amounts_df.orderBy(desc("amount")),
    ):
        assert df.agg(money.money_sum("amount")).first()[0] == sum(cents) / 100


def test_revenue_ignores_non_finite_values_but_money_sum_propagates_them(spark):
    groups = {
        "fractions": [0.004, 0.004, -1.0],
        "nan": [2.5, math.nan],
        "infinite": [2.5, math.inf],
        "null": [None],
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    sums_df = (
        make_df(spark, rows, {"group": "string", "total_amount": "double"})
        .groupBy("group")
        .agg(
            money.revenue().alias("revenue"),
            money.money_sum("total_amount").alias("plain"),
        )
    )
    actual = {row.group: row for row in sums_df.collect()}
    assert [actual[name].revenue for name in groups] == [-0.99, 2.5, 2.5, 0.0]
    assert math.isnan(actual["nan"].plain)
    assert (actual["infinite"].plain, actual["null"].plain) == (math.inf, None)


def test_fingerprint_equality_matches_grouping_semantics(spark):
    rows = [(1.0, None), (None, 1.0), (0.0, math.nan), (-0.0, -math.nan), (None, None)]
    pairs_df = make_df(spark, rows, {"a": "double", "b": "double"})
    hashes = collect_sorted_column(
        pairs_df.select(fingerprint(["a", "b"]).alias("hash")), "hash"
    )
    assert len(set(hashes)) == pairs_df.distinct().count() == 4
