"""Tests that write tasks stream trips without sorting, even with Spark's default settings."""

from __future__ import annotations

import json
from contextlib import ExitStack, contextmanager

import pytest

from farehouse import session
from farehouse.plans import loads
from farehouse.plans.deliveries import apply_deliveries
from farehouse.plans.maintenance import export_months
from tests.builders import FEB, JAN, make_df, make_raw_df, raw_trip, trip

MONTHS = [JAN, FEB]
# Exceeds the rows any task writes to the mart or a log, so those tasks can be filtered out.
TRIPS_PER_MONTH = 50
TOTAL_TRIPS = TRIPS_PER_MONTH * len(MONTHS)


@pytest.fixture(autouse=True)
def default_settings(spark):
    with session.session_settings(spark, session.RECOMMENDED_SETTINGS):
        for key in session.RECOMMENDED_SETTINGS:
            spark.conf.unset(key)
        yield


@pytest.fixture
def raw(spark):
    """Return raw trips with alternating months in a single Spark partition."""
    return make_raw_df(spark, map(raw_trip, MONTHS * TRIPS_PER_MONTH)).coalesce(1)


@pytest.fixture
def trips(spark):
    """Return warehouse-schema trips with alternating months in a single Spark partition."""
    return make_df(spark, [trip(month) for month in MONTHS * TRIPS_PER_MONTH]).coalesce(
        1
    )


@pytest.fixture
def writes_without_sorting(spark, tmp_path_factory):
    """Assert via the event log that a block writes the expected trip count with no sort memory."""

    @contextmanager
    def assert_writes_without_sorting(expected_rows):
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        spark_context = spark.sparkContext._jsc.sc()
        conf = spark_context.getConf()
        for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
            conf.set(key, "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "writes", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "writes").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        writer_metrics = [
            task
            for task in task_metrics
            if task["Output Metrics"]["Records Written"] >= TRIPS_PER_MONTH
        ]
        assert (
            sum(task["Output Metrics"]["Records Written"] for task in writer_metrics)
            == expected_rows
        )
        assert {task["Peak Execution Memory"] for task in writer_metrics} == {0}

    return assert_writes_without_sorting


def test_session_settings_are_restored_after_failed_write(spark, warehouse, trips):
    original_conf = spark.conf.getAll
    failing_df = trips.selectExpr(
        "* EXCEPT (extra)", "double(raise_error('lost')) AS extra"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.fact.append(failing_df)
    assert spark.conf.getAll == original_conf


def test_write_settings_persist_until_last_overlapping_write_ends(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as first_write, ExitStack() as second_write:
        first_write.enter_context(session.writing_without_sort(spark))
        second_write.enter_context(session.writing_without_sort(spark))
        first_write.close()
        assert spark.conf.getAll == {**original_conf, **session.WRITE_SETTINGS}
    assert spark.conf.getAll == original_conf


def test_explicit_write_settings_are_not_overridden(spark):
    spark.conf.set("spark.sql.optimizer.plannedWrite.enabled", "true")
    original_conf = spark.conf.getAll
    with session.writing_without_sort(spark):
        assert spark.conf.getAll == original_conf


def test_adding_and_loading_monthly_files_does_not_sort(
    warehouse, landing, raw, writes_without_sorting
):
    with writes_without_sorting(2 * TOTAL_TRIPS):
        landing.add_months(raw)
        loads.load_files(
            warehouse, landing, MONTHS, "load", layers=loads.LoadLayers.FACT
        )
    assert warehouse.fact.row_counts() == dict.fromkeys(MONTHS, TRIPS_PER_MONTH)


def test_backfill_over_existing_partitions_does_not_sort(
    seeded, landing, raw, trips, writes_without_sorting
):
    landing.add_months(raw)
    with writes_without_sorting(3 * TOTAL_TRIPS):
        seeded.fact.append(trips)
        loads.backfill(seeded, landing, JAN, FEB, "backfill")
    assert seeded.fact.row_counts() == dict.fromkeys(MONTHS, TRIPS_PER_MONTH)


def test_export_months_does_not_sort(landing, trips, writes_without_sorting):
    with writes_without_sorting(TOTAL_TRIPS):
        export_months(trips, landing, MONTHS)
    assert [landing.read(month).count() for month in MONTHS] == [
        TRIPS_PER_MONTH,
        TRIPS_PER_MONTH,
    ]


def test_replacing_and_loading_files_does_not_sort(
    warehouse, landing, raw, writes_without_sorting
):
    landing.add_months(raw.limit(2))
    with writes_without_sorting(2 * TOTAL_TRIPS):
        landing.write(raw, MONTHS)
        loads.load_changed_files(
            warehouse, landing, "changed", layers=loads.LoadLayers.FACT
        )
    assert warehouse.fact.row_counts() == dict.fromkeys(MONTHS, TRIPS_PER_MONTH)


def test_apply_deliveries_does_not_sort_in_any_layer(
    seeded, raw, writes_without_sorting
):
    deliveries_df = raw.selectExpr(
        "*", "TIMESTAMP_NTZ'2026-04-01 00:00:00' AS delivered_at"
    )
    with writes_without_sorting(3 * TOTAL_TRIPS):
        apply_deliveries(seeded, deliveries_df)
    assert seeded.fact.row_counts() == dict.fromkeys(MONTHS, TRIPS_PER_MONTH)


@pytest.mark.parametrize(
    ("key", "value"),
    [
        ("spark.sql.optimizer.plannedWrite.enabled", "true"),
        ("spark.sql.optimizer.plannedWrite.enabled", "false"),
        ("spark.sql.maxConcurrentOutputFileWriters", "0"),
    ],
)
def test_export_does_not_sort_regardless_of_write_settings(
    spark, landing, trips, writes_without_sorting, key, value
):
    spark.conf.set(key, value)
    original_conf = spark.conf.getAll
    with writes_without_sorting(TOTAL_TRIPS):
        export_months(trips, landing, MONTHS)
    assert [landing.read(month).count() for month in MONTHS] == [
        TRIPS_PER_MONTH,
        TRIPS_PER_MONTH,
    ]
    assert spark.conf.getAll == original_conf


def test_backfill_does_not_sort_when_only_planned_write_is_disabled(
    spark, seeded, landing, raw, writes_without_sorting
):
    landing.add_months(raw)
    spark.conf.set("spark.sql.optimizer.plannedWrite.enabled", "false")
    original_conf = spark.conf.getAll
    with writes_without_sorting(2 * TOTAL_TRIPS):
        loads.backfill(seeded, landing, JAN, FEB, "backfill")
    assert seeded.fact.row_counts() == dict.fromkeys(MONTHS, TRIPS_PER_MONTH)
    assert spark.conf.getAll == original_conf
