"""Tests that check Spark query plans for properties needed to perform well at scale."""

from __future__ import annotations

import re

import pytest

from farehouse.operators.conform import to_warehouse_schema
from farehouse.operators.validation import filter_valid_trips
from farehouse.plans.mart import compute_batch_revenue
from farehouse.queries import models, quality, reconciliation, reports
from farehouse.schema import DROPOFF, PICKUP
from farehouse.session import session_settings
from tests.builders import FEB, JAN, make_df, write_landing_file, raw_trip, trip
from tests.plans import get_explain_plan

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is much slower.
MAX_COMPILED_BYTES = 8000


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each file scan in a formatted plan."""
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [{field.split(":")[0] for field in scan.split(",")} for scan in scans]


def test_multi_month_load_uses_single_scan_without_shuffle(landing):
    for month in (JAN, FEB):
        write_landing_file(landing, month, [raw_trip(month)])
    plan = get_explain_plan(
        to_warehouse_schema(filter_valid_trips(landing.read_declared()))
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_mart_refresh_prunes_partitions_and_columns(spark, warehouse):
    warehouse.fact.append(make_df(spark, [trip(JAN), trip(FEB)]))
    plan = get_explain_plan(compute_batch_revenue(warehouse, FEB), "formatted")
    assert re.search(r"PartitionFilters: .*partition_date.* = 2026-02-01", plan)
    assert max(map(len, get_scanned_columns(plan))) == 6


@pytest.mark.parametrize(
    "query",
    [
        quality.drop_repeated_trips,
        quality.match_refunds,
        quality.check_fare_totals,
        reports.zone_hourly_flows,
    ],
)
def test_query_uses_single_shuffle_with_partial_aggregation(spark, snapshots, query):
    plan = get_explain_plan(query(spark, snapshots["sample"]))
    assert plan.count("Exchange") == 1
    assert "partial_" in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.daily_volume_alerts,
        quality.file_drift,
        quality.vendor_reporting_gaps,
        reconciliation.reconcile_audit_log,
        reconciliation.staging_gate,
        reports.approx_frequent_routes,
        reports.peak_concurrent_trips,
        reports.revenue_rollup,
        reports.route_duration_percentiles,
        reports.vendor_share_by_month,
    ],
)
def test_reports_avoid_cross_joins_python_udfs_and_collect_list(
    spark, snapshots, query
):
    plan = get_explain_plan(query(spark, snapshots["sample"]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|collect_list", plan
    )


@pytest.mark.parametrize(
    "query", [models.score_unusual_trips, quality.drop_repeated_trips]
)
def test_codegen_method_size_stays_within_jit_limit(spark, snapshots, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_explain_plan(query(spark, snapshots["sample"]), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_COMPILED_BYTES
    )
