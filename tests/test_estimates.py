"""Tests for approximate aggregates, sampling and record linkage against brute-force results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import median_high

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, lit, sequence

from farehouse import schema
from farehouse.quality.profiles import compute_amount_quantiles
from farehouse.quality.repeats import TripSketches
from farehouse.quality.resends import link_resent_trips
from farehouse.quality.sampling import audit_sample
from farehouse.schema import DROPOFF, PICKUP
from tests.builders import (
    FEB,
    JAN,
    MAR,
    at,
    collect_sorted_column,
    make_df,
    make_raw_df,
    raw_trip,
    trip,
)
from tests.comparing import assert_same_rows


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(4)
    amounts_by_type = {
        1: [round(rng.lognormvariate(3, 1) - 9, 2) for _ in range(30_000)],
        2: [7.0] * 50 + [8.0],
        None: [-3.0],
    }
    rows = [
        raw_trip(payment_type=code, total_amount=amount)
        for code, values in amounts_by_type.items()
        for amount in values
    ]
    invalid_amount_rows = [
        raw_trip(total_amount=amount) for amount in (None, math.nan, math.inf)
    ]
    quantile_rows = compute_amount_quantiles(
        make_raw_df(spark, [*rows, *invalid_amount_rows, raw_trip(minutes=-1)])
    ).collect()
    assert {row.payment_type for row in quantile_rows} == set(amounts_by_type)
    for row in quantile_rows:
        amounts = sorted(amounts_by_type[row.payment_type])
        assert row.trips == len(amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert bisect_left(amounts, value) / row.trips <= quantile + 0.005
            assert bisect_right(amounts, value) / row.trips >= quantile - 0.005


def test_sketches_estimate_distinct_trips_incrementally(spark, warehouse):
    def make_batch_df(month, extra_values: range):
        single_trip_df = make_raw_df(
            spark, [raw_trip(JAN, file_month=month.start, mta_tax=None)]
        )
        extra_col = explode(
            sequence(lit(extra_values[0]), lit(extra_values[-1])).cast("array<double>")
        )
        return single_trip_df.withColumn("extra", extra_col)

    sketches = TripSketches(warehouse)
    sketches.add(make_batch_df(JAN, range(9)))
    sketches.add(
        make_batch_df(JAN, range(200_000)).union(make_batch_df(JAN, range(50_000)))
    )
    sketches.add(
        make_batch_df(FEB, range(150_000, 300_000)).union(make_batch_df(MAR, range(3)))
    )
    estimates = sorted(sketches.estimates().collect())
    expected = [
        (250_000, 200_000, 200_000),
        (150_000, 150_000, 300_000),
        (3, 3, 300_000),
    ]
    assert [row.total_rows for row in estimates] == [total for total, *_ in expected]
    assert [row[2:] for row in estimates] == [
        pytest.approx(counts[1:], rel=0.02) for counts in expected
    ]
    assert sketches.table.read().select(F.max(length("sketch"))).first()[0] < 70_000


@pytest.fixture(scope="module")
def population() -> list[dict]:
    """Return two small strata and a large one in which a third of the rows are duplicates of one trip."""
    start = at("2026-01-01")
    distinct_trips = [trip(JAN, start + timedelta(minutes=20 * i)) for i in range(2000)]
    duplicates = [trip(JAN, "2026-01-31", extra=math.inf)] * 1000
    return [
        *distinct_trips,
        *duplicates,
        *[trip(JAN, vendor_id=None)] * 3,
        trip(FEB, tip_amount=None),
    ]


def test_stratified_sample_has_expected_sizes_weights_and_distribution(
    spark, population
):
    sampled_rows = audit_sample(make_df(spark, population)).collect()
    strata = [
        (row.partition_date, row.vendor_id, row.stratum_rows, row.weight)
        for row in sampled_rows
    ]
    assert Counter(strata) == {
        (JAN.start, 1, 3000, 30): 100,
        (JAN.start, None, 3, 1): 3,
        (FEB.start, 1, 1, 1): 1,
    }

    population_counts = Counter(
        tuple(row[column] for column in schema.TRIP_CONTENT) for row in population
    )
    assert Counter(row[:-2] for row in sampled_rows) <= population_counts
    large_stratum_sample = [row for row in sampled_rows if row.stratum_rows == 3000]
    median_pickup = median_high(row[PICKUP] for row in population[:3000])
    assert 35 <= sum(row[PICKUP] < median_pickup for row in large_stratum_sample) <= 65
    assert sum(row.extra == math.inf for row in large_stratum_sample) in (33, 34)


def test_sample_depends_on_seed_but_not_row_order(spark, population):
    trips_df = make_df(spark, population)
    shuffled_df = make_df(spark, population[::-1]).repartition(5)
    sampled_rows = audit_sample(trips_df).collect()
    assert_same_rows(audit_sample(shuffled_df), sampled_rows)
    assert collect_sorted_column(audit_sample(trips_df, seed=1), PICKUP) != sorted(
        row[PICKUP] for row in sampled_rows
    )


def brute_force_link_trips(rows: list[dict]) -> list[tuple]:
    group_ids = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(rows), 2):
        within_tolerance = all(
            abs(left[column] - right[column]) <= timedelta(seconds=30)
            for column in (PICKUP, DROPOFF)
        )
        if (
            within_tolerance
            and left["vendor_id"] == right["vendor_id"]
            and group_ids[i] != group_ids[j]
        ):
            source_id, target_id = group_ids[i], group_ids[j]
            group_ids = [
                target_id if group_id == source_id else group_id
                for group_id in group_ids
            ]
    groups = defaultdict(list)
    for group_id, row in zip(group_ids, rows):
        groups[group_id].append(row)
    return [
        (
            *(members[0]["vendor_id"], 1, 2, 2.0, 10.0),
            min(row[PICKUP] for row in members),
            max(row[PICKUP] for row in members),
            min(row[DROPOFF] for row in members),
            len(members),
        )
        for members in groups.values()
        if len(members) > 1
    ]


def test_linked_groups_match_brute_force(spark):
    rng = random.Random(5)

    def make_trip(
        vendor_id: int, start: str, pickup_offset: float, dropoff_offset: float
    ) -> dict:
        timestamps = (
            at(start) + timedelta(seconds=seconds)
            for seconds in (pickup_offset, 9 * 3600 + dropoff_offset)
        )
        return trip(vendor_id=vendor_id) | dict(zip((PICKUP, DROPOFF), timestamps))

    # Spread trips across an hour boundary, just densely enough to form groups of varied size and shape.
    rows = [
        make_trip(
            vendor_id, start, rng.randrange(0, 700, step), rng.randrange(0, 700, step)
        )
        for vendor_id, start, step in (
            (1, "2026-01-05 07:55", 1),
            (2, "1969-12-31 23:55", 10),
        )
        for _ in range(350)
    ]
    rows += [make_trip(3, "2026-01-05 07:30", 30 * n, 30 * n) for n in range(300)]
    rows += [make_trip(4, "2026-01-05 07:30", 30.000001 * n, 0) for n in range(3)]
    rows += [make_trip(5, "2026-01-05 07:30", 0, 0)] * 200
    invalid_key_rows = [
        trip(vendor_id=None),
        trip(total_amount=math.nan),
        trip(do_location_id=None),
    ]
    rng.shuffle(rows)
    result_df = link_resent_trips(make_df(spark, rows + 2 * invalid_key_rows))
    assert_same_rows(result_df, brute_force_link_trips(rows))


def test_links_across_diagonal_grid_cells_match_brute_force(spark):
    rng = random.Random(13)
    start = at("2026-01-05 08:00")

    def make_trip(vendor_id: int, pickup_cell: int, dropoff_cell: int) -> dict:
        pickup_offset, dropoff_offset = (
            timedelta(
                seconds=30 * cell + rng.randrange(0, 30, 6) + rng.choice((0, 1e-6))
            )
            for cell in (pickup_cell, dropoff_cell)
        )
        return trip(vendor_id=vendor_id) | {
            PICKUP: start + pickup_offset,
            DROPOFF: start + dropoff_offset,
        }

    rows = [
        make_trip(vendor_id, *cell)
        for vendor_id in range(300)
        for cell in ((0, 50), (1, 51 if vendor_id % 2 else 49))
        for _ in range(rng.choice((1, 2, 3)))
    ]
    assert_same_rows(
        link_resent_trips(make_df(spark, rows)), brute_force_link_trips(rows)
    )
