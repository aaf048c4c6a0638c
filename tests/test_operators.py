from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import UTC

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from farehouse import schema
from farehouse.operators.components import connected_components
from farehouse.operators.conform import conform_to_raw_schema, to_warehouse_schema
from farehouse.operators.lookup import lookup, aggregate_for_skew_join
from farehouse.operators.ranks import select_by_rank
from farehouse.operators.validation import filter_rejected_trips, filter_valid_trips
from farehouse.schema import DROPOFF, PICKUP
from tests.builders import (
    FEB,
    at,
    collect_sorted_column,
    make_df,
    make_raw_df,
    raw_trip,
    to_warehouse_row,
)
from tests.comparing import assert_same_rows
from tests.plans import get_explain_plan, split_join_keys


def test_validation_checks_only_pickup_and_dropoff_timestamps(spark):
    valid_rows = [
        raw_trip(minutes=0),
        raw_trip(total_amount=-5.0),
        raw_trip(pickup="2009-01-01"),
    ]
    invalid_rows = [
        raw_trip(pickup=None),
        raw_trip(minutes=None),
        raw_trip(pickup=None, minutes=None),
    ]
    raw_df = make_raw_df(
        spark, [*valid_rows, *valid_rows, *invalid_rows, raw_trip(minutes=-1e-6 / 60)]
    )
    assert_same_rows(filter_valid_trips(raw_df), make_raw_df(spark, valid_rows * 2))
    assert collect_sorted_column(filter_rejected_trips(raw_df), "reason") == [
        "both_times_null",
        "dropoff_before_pickup",
        "dropoff_null",
        "pickup_null",
    ]


def test_lineage_uses_source_file_not_pickup_time(spark):
    late_trip = raw_trip(FEB, "2025-12-31 23:00")
    expected_df = make_df(spark, [to_warehouse_row(late_trip)]).drop("load_date")
    assert_same_rows(to_warehouse_schema(make_raw_df(spark, [late_trip])), expected_df)


def test_column_matching_is_case_insensitive(spark):
    source_schema = {
        "tag": "string",
        "Airport_fee": "double",
        "VendorID": "int",
        "PULocationID": "bigint",
    }
    conformed_df = conform_to_raw_schema(
        make_df(spark, [("gone", 1.75, 2, 132)], source_schema)
    )
    assert conformed_df.dtypes == list(schema.RAW.items())
    expected_values = {"airport_fee": 1.75, "vendorid": 2, "pulocationid": 132}
    assert conformed_df.first().asDict() == dict.fromkeys(schema.RAW) | expected_values


def test_lossy_numeric_cast_returns_null_instead_of_truncating(spark):
    numbers = [3.0, -(2.0**31), 2.0**31, 2.0**63, 1.5, math.nan, -math.inf]
    source_schema = {
        "trip_distance": "double",
        "vendorid": "double",
        "passenger_count": "double",
    }
    df = make_df(
        spark, [(float(index), n, n) for index, n in enumerate(numbers)], source_schema
    )
    conformed_rows = conform_to_raw_schema(df).orderBy("trip_distance").collect()
    assert [row.vendorid for row in conformed_rows] == [3, -(2**31), *[None] * 5]
    assert [row.passenger_count for row in conformed_rows] == [
        3,
        -(2**31),
        2**31,
        *[None] * 4,
    ]


def test_tz_aware_timestamps_and_epoch_seconds_are_read_as_utc(spark):
    naive_ts = at("2026-03-08 02:30:00.25")
    utc_ts = naive_ts.replace(tzinfo=UTC)
    df = make_df(
        spark, [(utc_ts, utc_ts.timestamp())], {PICKUP: "timestamp", DROPOFF: "double"}
    )
    assert tuple(conform_to_raw_schema(df).select(PICKUP, DROPOFF).first()) == (
        naive_ts,
        naive_ts,
    )


@pytest.mark.parametrize("how, nulls_match", [("left", False), ("inner", True)])
def test_broadcast_and_sort_merge_lookups_return_same_rows(spark, how, nulls_match):
    keys = [1] * 60 + [None] * 30 + [2, 3, 4]
    df = make_df(spark, list(enumerate(keys)), {"id": "int", "key": "int"}).repartition(
        6, "id"
    )
    labels = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")]
    lookup_df = make_df(spark, labels, {"key": "int", "label": "string"})
    expected = []
    for row_id, key in enumerate(keys):
        matches = [
            label
            for code, label in labels
            if code == key and (nulls_match or key is not None)
        ]
        expected += [
            (row_id, key, label)
            for label in matches or ([None] if how == "left" else [])
        ]

    broadcast_df = lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    sort_merge_df = lookup(
        df,
        lookup_df,
        ["key"],
        how,
        nulls_match=nulls_match,
        max_broadcast_bytes=0,
        rows_per_task=10,
    )
    assert "SortMergeJoin" not in get_explain_plan(broadcast_df)
    assert "SortMergeJoin" in get_explain_plan(sort_merge_df)
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(sort_merge_df, expected)


@pytest.mark.parametrize("bucket_bits, max_bucket_rows", [(3, 1000), (14, 5)])
def test_select_by_rank_matches_full_sort(spark, bucket_bits, max_bucket_rows):
    rng = random.Random(2)
    rows = [(rng.choice((1, 1, 2, None)), rng.randrange(-50, 50)) for _ in range(600)]
    rows += [(1, 7)] * 300
    selected_df = select_by_rank(
        make_df(spark, rows, {"key": "int", "value": "int"}),
        keys=["key"],
        order=["value"],
        picks_through=lambda rank, _: floor(rank / 25),
        bucket_bits=bucket_bits,
        max_bucket_rows=max_bucket_rows,
    )
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = [
        (key, value, len(values), sample_index)
        for key, values in groups.items()
        for sample_index, value in enumerate(sorted(values)[24::25], start=1)
    ]
    assert_same_rows(selected_df, expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100, 1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 30)),
        (70, 70),
        (29, 50),
    ]
    edges_df = make_df(spark, edges, {"a": "bigint", "b": "bigint"})
    components_df = connected_components(edges_df)
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    assert_same_rows(
        components_df, expected + [(node, 1) for node in (*range(2, 30), 50)]
    )


@pytest.mark.parametrize(("hub", "key"), [(-1, "root"), (6000, "node")])
def test_connected_components_splits_skewed_join_on_hub_node(spark, hub, key):
    hub_edges = [(hub, leaf) for leaf in range(0, 6000, 3)]
    chain_edges = [(node, node + 1) for node in range(10_000, 16_000) if node % 3]
    edges_df = make_df(spark, hub_edges + chain_edges, {"a": "bigint", "b": "bigint"})
    with split_join_keys(spark) as skewed_keys_by_step:
        components_df = connected_components(edges_df)
    assert key in skewed_keys_by_step[0]
    star_nodes = sorted({hub, *range(0, 6000, 3)})
    expected = [(dst, src - src % 3 + 1) for src, dst in chain_edges]
    assert_same_rows(
        components_df, expected + [(node, star_nodes[0]) for node in star_nodes[1:]]
    )


def test_aggregate_for_skew_join_returns_one_row_per_key_including_null(spark):
    df = make_df(
        spark, [(1, 5), (1, 7), (None, 2), (None, 3)], {"key": "int", "value": "int"}
    )
    aggregated_df = aggregate_for_skew_join(df, "key", F.sum("value").alias("total"))
    assert aggregated_df.columns == ["key", "total"]
    assert_same_rows(aggregated_df, [(1, 12), (None, 5)])
