"""Tests that compare snapshot query results with their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from farehouse.queries.catalog import get_all_queries
from tests.comparing import assert_result_matches_sql

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
DATASET_KINDS = ("awkward", "empty", "sample")

# These have no reference SQL. Each is tested separately against its contract or a brute-force version.
QUERIES_WITHOUT_SQL = {
    "approx_amount_quantiles",
    "approx_distinct_trips",
    "cluster_zone_profiles",
    "compact_streamed_months",
    "fit_fare_model",
    "predict_tip_amount",
    "predict_trip_duration",
    "score_unusual_trips",
    "stratified_audit_sample",
}


@pytest.fixture(scope="module")
def checks(request, spark, snapshots) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since each mostly waits on small Spark jobs."""

    def check_query(name: str, kind: str) -> None:
        result_df = QUERIES[name](spark.newSession(), snapshots[kind])
        if name in SQL_STATEMENTS:
            assert_result_matches_sql(result_df, SQL_STATEMENTS[name], snapshots[kind])
        else:
            assert result_df.columns and (result_df.collect() or kind == "empty")

    cases = [
        (item.callspec.params["name"], item.callspec.params["kind"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_only_expected_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(checks, name, kind):
    checks[name, kind].result()


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_reference_sql_runs_on_snapshot(checks, name, kind):
    checks[name, kind].result()
