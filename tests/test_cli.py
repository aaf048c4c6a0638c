from __future__ import annotations

from functools import partial

import pytest

from farehouse import schema
from farehouse.cli import main
from farehouse.cli.reports import REPORTS, ReportContext
from farehouse.concurrency import run_concurrently
from tests.builders import (
    FEB,
    JAN,
    MAR,
    at,
    collect_sorted_column,
    make_df,
    write_landing_file,
    raw_trip,
    trip,
    write_parquet_file,
)


@pytest.fixture
def run(spark, warehouse, landing, tmp_path, capsys):
    """Provide a CLI runner that uses the test directories and returns (exit code, stdout + stderr)."""
    placeholder_args = {
        "WAREHOUSE": ["--warehouse", warehouse.root, "--prefix", warehouse.prefix],
        "LANDING": ["--landing", landing.root],
        "RAW": ["--raw", landing.root],
        "PUBLISHED": ["--target", warehouse.published.root],
        "EXPORTS": ["--target", str(tmp_path / "exports")],
        "INBOX": ["--inbox", str(tmp_path / "inbox")],
    }

    def run_command(command: str) -> tuple[int, str]:
        argv = [
            arg
            for token in command.split()
            for arg in placeholder_args.get(token, [token])
        ]
        return main(argv, spark), "".join(capsys.readouterr())

    return run_command


def test_monthly_load_steps_and_maintenance_commands(run, warehouse, landing, tmp_path):
    write_landing_file(landing, JAN, [raw_trip(), raw_trip(minutes=-1)])
    for command, expected_output in (
        ("create WAREHOUSE", ""),
        ("check-layouts LANDING", "lost_values"),
        ("publish 2026-01 LANDING PUBLISHED", "1 of 2 rows are valid"),
        ("load-staging 2026-01 WAREHOUSE", ""),
        ("load-fact 2026-01-15 WAREHOUSE --run-id by_hand", ""),
        ("refresh-mart 2026-01 WAREHOUSE", ""),
        ("reconcile WAREHOUSE", "ok"),
        ("resume WAREHOUSE LANDING", "2026-01 skipped"),
        ("status WAREHOUSE LANDING", "current"),
        ("sketch 2026-01 WAREHOUSE LANDING", "distinct_trips_to_date"),
        ("report daily-revenue WAREHOUSE --only 2026-01", "Credit card"),
        ("report rejected-revenue WAREHOUSE RAW", "dropoff_before_pickup"),
        ("export 2026-01 WAREHOUSE EXPORTS", ""),
        ("compact WAREHOUSE", "files_after"),
        ("expire WAREHOUSE --keep 1", "false"),
    ):
        exit_code, output = run(command)
        assert (exit_code, expected_output in output) == (0, True), command
    assert collect_sorted_column(warehouse.mart.read(), "payment_type_desc") == [
        "Credit card"
    ]
    assert collect_sorted_column(warehouse.load_log.read(), "run_id") == ["by_hand"]
    assert (tmp_path / "exports" / JAN.file_name).is_file()


def test_failed_check_exits_with_code_1_and_prints_reason(run, landing):
    write_landing_file(landing, FEB, [raw_trip(FEB, pickup=None)])
    for command, reason in (
        ("run-month 2026-01 WAREHOUSE LANDING", "has not arrived"),
        ("run-month 2026-02 WAREHOUSE LANDING", "0 of 1 rows are valid"),
        ("catch-up 2026-02 WAREHOUSE LANDING", "2026-02 failed"),
        ("run-months 2026-01 2026-02 WAREHOUSE LANDING", "2026-02 refused"),
        ("report validation WAREHOUSE", "--raw"),
        ("release 2026-02 WAREHOUSE", "staging has no rows for 2026-02"),
        ("roll-back 7 WAREHOUSE", "need a warehouse with editions"),
        ("transfer-mart 2026-02", "spark.farehouse.source.url"),
    ):
        exit_code, output = run(command)
        assert (exit_code, reason in output) == (1, True), command


def test_deliveries_are_applied_from_inbox(run, warehouse, tmp_path):
    rows = [raw_trip(MAR, delivered_at=at("2026-05-01"))]
    write_parquet_file(
        tmp_path / "inbox" / "march" / "part.parquet", rows, schema.DELIVERY
    )
    assert "loaded" not in run("apply-deliveries WAREHOUSE INBOX")[1]
    (tmp_path / "inbox" / "march" / "_SUCCESS").touch()
    assert "added_rows" in run("preview-deliveries LANDING INBOX")[1]
    assert run(f"preview-deliveries LANDING INBOX --output {tmp_path}/preview")[0] == 0
    assert warehouse.spark.read.parquet(f"{tmp_path}/preview/days").count() == 1
    exit_code, output = run("apply-deliveries WAREHOUSE INBOX")
    assert (
        exit_code == 0
        and "2026-03 delivery_2026-05-01T00:00:00_1_rows loaded" in output
    )
    assert warehouse.fact.row_counts() == {MAR: 1}


def test_repair_and_relabel_update_mart(run, seeded, landing, tmp_path):
    write_landing_file(landing, JAN, [raw_trip(), raw_trip(minutes=-1)])
    write_parquet_file(tmp_path / "vendors.parquet", [(1, "Renamed")], schema.VENDORS)
    assert run("quarantine 2026-01 WAREHOUSE LANDING")[0] == 0
    assert (run("reconcile WAREHOUSE")[0], run("repair WAREHOUSE")[0]) == (1, 0)
    assert (
        "2026-01 recomputed"
        in run(f"relabel WAREHOUSE --vendors {tmp_path}/vendors.parquet")[1]
    )
    assert collect_sorted_column(seeded.mart.read(), "vendor_name") == ["Renamed"]
    assert seeded.quarantine.row_counts() == {JAN: 1}


def test_streamed_files_are_released_and_rolled_back(run, warehouse, tmp_path):
    assert run("create WAREHOUSE --editions")[0] == 0
    for release_number in (1, 2):
        write_parquet_file(
            tmp_path / "inbox" / f"{release_number}.parquet",
            [raw_trip()],
            schema.RAW_WITH_MONTH,
        )
        assert run("stream-pieces WAREHOUSE INBOX --max-files 1")[0] == 0
        assert f"release {release_number}" in run("release 2026-01 WAREHOUSE")[1]
    assert run("roll-back 7 WAREHOUSE") == (
        1,
        "farehouse roll-back: there is no release 7\n",
    )
    assert "release 3" in run("roll-back 1 WAREHOUSE")[1]
    assert run("unused-editions WAREHOUSE --grace-hours 0")[1].count("/edition=") == 2
    assert warehouse.fact.read().count() == 1


def test_all_registered_reports_build_from_report_context(spark, seeded, landing):
    write_landing_file(landing, JAN, [raw_trip()])
    seeded.fact.append(make_df(spark, [trip(JAN), trip(FEB)]))
    context = ReportContext(seeded, landing)
    results = run_concurrently(
        spark, (partial(report, context) for report in REPORTS.values())
    )
    assert all(result.columns for result in results)


def test_sandbox_query_leaves_no_databases_in_catalog(spark, run, snapshots):
    assert (
        "rows_loaded"
        in run(f"query audit_log_batch_counts --snapshot {snapshots['sample']}")[1]
    )
    assert spark.sql("SHOW DATABASES LIKE 'sandbox*'").isEmpty()


def test_query_result_is_printed_or_written_to_parquet(spark, run, snapshots, tmp_path):
    command = f"query validation_stats --snapshot {snapshots['awkward']}"
    assert "valid_rows" in run(command)[1]
    assert run(f"{command} --output {tmp_path}/stats")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/stats").filter("NOT passed").count() == 1


@pytest.mark.parametrize(
    "line", ["run-month 2026-13 WAREHOUSE LANDING", "query x", "load-fact"]
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
