"""CLI subcommands. Each command's docstring is used as its help text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from farehouse import schema
from farehouse.cli.arguments import CommandContext
from farehouse.cli.reports import LIVE_REPORTS, REPORTS, ReportContext
from farehouse.errors import FarehouseError
from farehouse.months import Month
from farehouse.operators.batches import get_distinct_months
from farehouse.plans import (
    deliveries,
    fact,
    loads,
    maintenance,
    mart,
    publish,
    setup,
    staging,
)
from farehouse.plans.labels import update_labels
from farehouse.plans.merged_mart import MergedMart
from farehouse.plans.transfer import (
    DEFAULT_TABLE_NAMES,
    extract_fact,
    load_database_fact,
    transfer_mart,
)
from farehouse.quality.editions import diff_deliveries, find_restated_days
from farehouse.quality.layers import reconcile_layers, reconcile_mart
from farehouse.quality.layouts import check_file_schemas
from farehouse.quality.repeats import TripSketches
from farehouse.quality.timeliness import get_load_status
from farehouse.queries.catalog import get_all_queries
from farehouse.queries.sandbox import drop_sandbox_namespaces
from farehouse.sources.database import Database
from farehouse.sources.file_streams import read_file_stream, read_folder
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import Table
from farehouse.streaming.loads import (
    apply_corrections,
    find_unloaded_months,
    ingest_files,
    stage_trips,
)

Command = Callable[[CommandContext], None]

# Maps each command name to its handler and argument names.
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}

_WAREHOUSE_OPTIONS = ("--warehouse", "--prefix", "--mart-by")
_MAX_DISPLAY_ROWS = 200


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[name] = command, arguments
        return command

    return register


@_register_command("create", *_WAREHOUSE_OPTIONS, "--reset-fact", "--editions")
def _create(call: CommandContext) -> None:
    """Create missing tables and seed empty dimensions with the standard labels."""
    args = call.args
    setup.create_warehouse(
        call.warehouse, reset_fact=args.reset_fact, editions=args.editions
    )


@_register_command("publish", "month", "--landing", "--target", "--plain-file")
def _publish(call: CommandContext) -> None:
    """Validate a raw file and publish its valid trips."""
    args = call.args
    print(
        publish.publish_month(
            call.landing, call.target, args.month, plain_file=args.plain_file
        )
    )


@_register_command("load-staging", "months", *_WAREHOUSE_OPTIONS, "--gate")
def _load_staging(call: CommandContext) -> None:
    """Overwrite monthly staging partitions from the warehouse's `published` folder."""
    staging.load_staging(call.warehouse, call.args.months, gate=call.args.gate)


@_register_command("quarantine", "months", *_WAREHOUSE_OPTIONS, "--landing")
def _quarantine(call: CommandContext) -> None:
    """Overwrite monthly staging partitions with valid raw trips and quarantine invalid ones."""
    months = call.args.months
    staging.stage_with_quarantine(
        call.warehouse, call.landing.read_declared(months), months
    )


@_register_command("load-fact", "months", *_WAREHOUSE_OPTIONS, "--run-id", "--audit")
def _load_fact(call: CommandContext) -> None:
    """Overwrite monthly fact partitions from staging and record the load in the audit log."""
    fact.load_fact(call.warehouse, call.args.months, call.run_id, audit=call.args.audit)


@_register_command("refresh-mart", "months", *_WAREHOUSE_OPTIONS)
def _refresh_mart(call: CommandContext) -> None:
    """Recompute mart batches from the fact table."""
    mart.refresh_mart(call.warehouse, call.args.months)


@_register_command("merge-mart", "months", *_WAREHOUSE_OPTIONS, "--restate")
def _merge_mart(call: CommandContext) -> None:
    """Merge fact batches into the mart keyed by day, vendor and payment type."""
    merged_mart = MergedMart(call.warehouse)
    (merged_mart.restate if call.args.restate else merged_mart.merge)(call.args.months)


@_register_command("relabel", *_WAREHOUSE_OPTIONS, "--vendors", "--payment-types")
def _relabel(call: CommandContext) -> None:
    """Overwrite the dimension tables and recompute mart batches affected by label changes."""

    def read_labels(path: str | None, dim_table: Table) -> DataFrame:
        return call.spark.read.parquet(path) if path else dim_table.read()

    vendors_df = read_labels(call.args.vendors, call.warehouse.vendors)
    payment_types_df = read_labels(
        call.args.payment_types, call.warehouse.payment_types
    )
    recomputed_months = update_labels(call.warehouse, vendors_df, payment_types_df)
    _print_month_results(dict.fromkeys(recomputed_months, "recomputed"))


@_register_command("release", "months", *_WAREHOUSE_OPTIONS, "--run-id")
def _release(call: CommandContext) -> None:
    """Swap staged months into the fact and mart of a warehouse with editions, at one instant."""
    warehouse = call.warehouse
    months = call.args.months
    staging.require_staged_rows(warehouse, months)
    releases = warehouse.releases
    fact.load_fact(warehouse, months, call.run_id)
    mart.finish_loads(warehouse, months)
    print("release", releases.latest_number())


@_register_command("roll-back", "release", *_WAREHOUSE_OPTIONS)
def _roll_back(call: CommandContext) -> None:
    """Restore the partition versions recorded in an earlier release."""
    releases = call.warehouse.releases
    print("release", releases.commit(releases.numbered(call.args.release)))


@_register_command("unused-editions", *_WAREHOUSE_OPTIONS, "--grace-hours")
def _list_unused_editions(call: CommandContext) -> None:
    """List the folders of superseded partition versions whose reader grace period has expired."""
    for folder in call.warehouse.releases.unused_folders(
        timedelta(hours=call.args.grace_hours)
    ):
        print(folder)


@_register_command(
    "run-month",
    "month",
    *_WAREHOUSE_OPTIONS,
    "--landing",
    "--run-id",
    "--gate",
    "--audit",
)
def _run_month(call: CommandContext) -> None:
    """Run the full pipeline for one month, from raw file to mart."""
    scopes = {"gate": call.args.gate, "audit": call.args.audit}
    print(
        loads.run_month(
            call.warehouse, call.landing, call.args.month, call.run_id, **scopes
        )
    )


@_register_command("run-months", "months", *_WAREHOUSE_OPTIONS, "--landing", "--run-id")
def _run_months(call: CommandContext) -> None:
    """Run the pipeline for each month independently, oldest first, continuing on failure."""
    run_ids = dict.fromkeys(call.args.months, call.run_id)
    outcomes = loads.run_months(call.warehouse, call.landing, run_ids)
    _print_month_results(outcomes)
    if set(outcomes.values()) != {loads.LoadOutcome.LOADED}:
        raise FarehouseError("not every month could be loaded")


@_register_command(
    "backfill", "first", "last", *_WAREHOUSE_OPTIONS, "--landing", "--run-id", "--audit"
)
def _backfill(call: CommandContext) -> None:
    """Backfill a range of months in one run, skipping missing and rejected files."""
    month_range = (call.args.first, call.args.last)
    audit = call.args.audit
    _print_month_results(
        loads.backfill(
            call.warehouse, call.landing, *month_range, call.run_id, audit=audit
        )
    )


@_register_command("catch-up", "first", *_WAREHOUSE_OPTIONS, "--landing", "--run-id")
def _catch_up(call: CommandContext) -> None:
    """Load months in order from a start month, stopping at the first missing or failed one."""
    statuses = loads.catch_up(
        call.warehouse, call.landing, call.args.first, call.run_id
    )
    _print_month_results(statuses)
    if loads.CatchUpStatus.FAILED in statuses.values():
        raise FarehouseError("a month failed its checks, and blocks the later ones")


@_register_command("resume", *_WAREHOUSE_OPTIONS, "--landing", "--run-id")
def _resume(call: CommandContext) -> None:
    """Resume an interrupted load."""
    _print_month_results(loads.resume(call.warehouse, call.landing, call.run_id))


@_register_command("load-changed", *_WAREHOUSE_OPTIONS, "--landing", "--run-id")
def _load_changed(call: CommandContext) -> None:
    """Load the files that are new or have changed since their last load."""
    _show(
        loads.load_changed_files(call.warehouse, call.landing, call.run_id).orderBy(
            "file_name"
        )
    )


@_register_command("preview-deliveries", "--landing", "--inbox", "--output")
def _preview_deliveries(call: CommandContext) -> None:
    """Preview how corrected files would change rows and daily totals, without applying them."""
    raw_df = call.landing.read_declared()
    corrected_df = _read_deliveries(call)
    _write_or_show_all(
        call.args.output,
        files=diff_deliveries(raw_df, corrected_df).orderBy(
            "file_month", "delivered_at"
        ),
        days=find_restated_days(raw_df, corrected_df).orderBy(
            "pickup_date", "vendor_id"
        ),
    )


@_register_command("apply-deliveries", *_WAREHOUSE_OPTIONS, "--inbox")
def _apply_deliveries(call: CommandContext) -> None:
    """Apply corrected files, which must include file_month and delivered_at columns."""
    for delivery, outcome in deliveries.apply_deliveries(
        call.warehouse, _read_deliveries(call)
    ).items():
        print(delivery.month, delivery.run_id, outcome)


@_register_command("status", *_WAREHOUSE_OPTIONS, "--landing", "--output")
def _status(call: CommandContext) -> None:
    """Show each month's file, last load and fact row count, and whether it needs loading."""
    input_dfs = (
        call.landing.listing(),
        call.warehouse.load_log.read(),
        call.warehouse.fact.read(),
    )
    _write_or_show(get_load_status(*input_dfs).orderBy("batch_month"), call.args.output)


@_register_command("sketch", "months", *_WAREHOUSE_OPTIONS, "--landing")
def _sketch(call: CommandContext) -> None:
    """Store cardinality sketches of raw files and estimate distinct trips across all sketches."""
    sketches = TripSketches(call.warehouse)
    sketches.add(call.landing.read_declared(call.args.months))
    _show(sketches.estimates().orderBy("file_month"))


@_register_command("check-layouts", "--landing", "--output")
def _check_layouts(call: CommandContext) -> None:
    """Report schema drift in raw files and the values that would be lost on load."""
    schema_drift_df = check_file_schemas(call.landing).orderBy(
        "file_month", "column_name"
    )
    _write_or_show(schema_drift_df, call.args.output)


@_register_command("reconcile", *_WAREHOUSE_OPTIONS, "--output")
def _reconcile(call: CommandContext) -> None:
    """Reconcile the fact table with staging by batch, and with the mart by month."""
    warehouse = call.warehouse
    expected_df = mart.compute_batch_revenue(warehouse, warehouse.fact.partitions())
    batch_report_df = materialize(
        reconcile_layers(warehouse.staging.read(), warehouse.fact.read())
    )
    built_months = get_distinct_months(warehouse.mart_log.read())
    _write_or_show_all(
        call.args.output,
        batches=batch_report_df.orderBy("partition_date"),
        mart=reconcile_mart(warehouse.mart.read(), expected_df, built_months).orderBy(
            "pickup_month"
        ),
    )
    if mismatched_months := get_distinct_months(
        batch_report_df.filter("status NOT IN ('ok', 'not_staged')")
    ):
        raise FarehouseError(
            f"the fact does not match staging in {', '.join(map(str, mismatched_months))}"
        )


@_register_command("repair", *_WAREHOUSE_OPTIONS, "--run-id")
def _repair(call: CommandContext) -> None:
    """Reload fact partitions that differ from staging and recompute their mart rows."""
    report_df = fact.repair_fact(call.warehouse, call.run_id)
    mart.refresh_mart(call.warehouse, get_distinct_months(report_df.filter("repaired")))
    _show(report_df.orderBy("partition_date"))


@_register_command("prepare-partitions", "months", *_WAREHOUSE_OPTIONS)
def _prepare_partitions(call: CommandContext) -> None:
    """Create or truncate the fact partitions for the given months."""
    report_df = maintenance.prepare_partitions(call.warehouse.fact, call.args.months)
    _show(report_df.orderBy("start_date"))


@_register_command("expire", *_WAREHOUSE_OPTIONS, "--keep")
def _expire(call: CommandContext) -> None:
    """Drop staging and fact partitions older than the retention period."""
    for table in (call.warehouse.staging, call.warehouse.fact):
        print(table.name)
        _show(
            maintenance.expire_months(table, call.args.keep).orderBy("partition_date")
        )


@_register_command("compact", *_WAREHOUSE_OPTIONS)
def _compact(call: CommandContext) -> None:
    """Compact small files in staging, quarantine and fact partitions."""
    for table in (
        call.warehouse.staging,
        call.warehouse.quarantine,
        call.warehouse.fact,
    ):
        print(table.name)
        _show(maintenance.compact_months(table).orderBy("partition_date"))


@_register_command("export", "months", *_WAREHOUSE_OPTIONS, "--target")
def _export(call: CommandContext) -> None:
    """Export monthly fact partitions as one Parquet file each."""
    maintenance.export_months(call.warehouse.fact.read(), call.target, call.args.months)


@_register_command("recluster", *_WAREHOUSE_OPTIONS)
def _recluster(call: CommandContext) -> None:
    """Rebuild the copy of the fact table that is partitioned by pickup month."""
    maintenance.recluster_by_pickup(call.warehouse)


@_register_command("extract", "months", *_WAREHOUSE_OPTIONS)
def _extract(call: CommandContext) -> None:
    """Extract monthly fact data from the spark.farehouse.source.* database into the warehouse."""
    source_db = Database.from_settings(call.spark, "source")
    extract_fact(source_db, call.warehouse.fact, call.args.months)


@_register_command(
    "load-database-fact", "months", *_WAREHOUSE_OPTIONS, "--run-id", "--audit"
)
def _load_database_fact(call: CommandContext) -> None:
    """Overwrite fact partitions in spark.farehouse.source.* from staging and log the load there."""
    database = Database.from_settings(call.spark, "source")
    staging_df = call.warehouse.staging.read()
    load_database_fact(
        staging_df, database, call.args.months, call.run_id, audit=call.args.audit
    )


@_register_command("create-database-mart")
def _create_database_mart(call: CommandContext) -> None:
    """Create the mart table in spark.farehouse.target.*, unless it is there."""
    _get_mart_database(call).create(DEFAULT_TABLE_NAMES.mart_table)


@_register_command("drop-database-months", "months")
def _drop_database_months(call: CommandContext) -> None:
    """Drop whole pickup months from the mart table in spark.farehouse.target.*."""
    _get_mart_database(call).drop_months(
        DEFAULT_TABLE_NAMES.mart_table, call.args.months
    )


@_register_command("transfer-mart", "months", "--clear-first")
def _transfer_mart(call: CommandContext) -> None:
    """Append the mart rows of spark.farehouse.source.* to spark.farehouse.target.*."""
    source_db, target_db = (
        Database.from_settings(call.spark, role) for role in ("source", "target")
    )
    transfer_mart(
        source_db, target_db, call.args.months, clear_first=call.args.clear_first
    )


@_register_command("stream-files", *_WAREHOUSE_OPTIONS, "--landing", "--every")
def _stream_files(call: CommandContext) -> None:
    """Ingest monthly files as they arrive."""
    ingest_files(call.warehouse, call.landing, every=call.args.every).awaitTermination()
    _print_month_results(
        dict.fromkeys(find_unloaded_months(call.warehouse, call.landing), "not loaded")
    )


@_register_command(
    "stream-pieces", *_WAREHOUSE_OPTIONS, "--inbox", "--every", "--max-files"
)
def _stream_pieces(call: CommandContext) -> None:
    """Append streamed trips, which must include file_month, to staging and quarantine."""
    stage_trips(
        call.warehouse, _read_trip_stream(call), every=call.args.every
    ).awaitTermination()


@_register_command("stream-deliveries", *_WAREHOUSE_OPTIONS, "--inbox", "--every")
def _stream_deliveries(call: CommandContext) -> None:
    """Apply corrected files as they arrive."""
    apply_corrections(
        call.warehouse, call.args.inbox, every=call.args.every
    ).awaitTermination()


@_register_command(
    "stream-report",
    "live_report",
    *_WAREHOUSE_OPTIONS,
    "--inbox",
    "--every",
    "--max-files",
)
def _stream_report(call: CommandContext) -> None:
    """Incrementally update a stored report from the trip stream."""
    report = LIVE_REPORTS[call.args.live_report](call.warehouse)
    report.follow(_read_trip_stream(call), every=call.args.every).awaitTermination()


@_register_command(
    "report", "report", *_WAREHOUSE_OPTIONS, "--raw", "--only", "--output"
)
def _report(call: CommandContext) -> None:
    """Run a check, report or model on the warehouse or on the raw files."""
    args = call.args
    landing = MonthlyFiles(call.spark, args.raw) if args.raw else None
    result_df = REPORTS[args.report](ReportContext(call.warehouse, landing, args.only))
    _write_or_show(result_df, args.output)


@_register_command("query", "query", "--snapshot", "--output")
def _query(call: CommandContext) -> None:
    """Run a check, report, model or sandboxed job on a snapshot."""
    try:
        result_df = get_all_queries()[call.args.query](call.spark, call.args.snapshot)
        _write_or_show(result_df, call.args.output)
    finally:
        drop_sandbox_namespaces(call.spark)


def _get_mart_database(call: CommandContext) -> Database:
    return Database.from_settings(call.spark, "target").with_default_login()


def _read_deliveries(call: CommandContext) -> DataFrame:
    return read_folder(call.spark, call.args.inbox, schema.DELIVERY)


def _read_trip_stream(call: CommandContext) -> DataFrame:
    return read_file_stream(
        call.spark, call.args.inbox, max_files_per_trigger=call.args.max_files
    )


def _print_month_results(results: Mapping[Month, str]) -> None:
    for month, result in results.items():
        print(month, result)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _write_or_show_all(output_path: str | None, **results: DataFrame) -> None:
    """Write each result to `output_path/<name>`, or display it if no path is given."""
    for name, df in results.items():
        _write_or_show(df, output_path and f"{output_path}/{name}")


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
