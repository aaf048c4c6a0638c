"""End-to-end loads from raw monthly files to staging, the fact table, the audit log and the mart."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from enum import Flag, StrEnum, auto
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame

from farehouse.concurrency import run_pipelined
from farehouse.errors import MissingFileError, NoValidTripsError
from farehouse.months import Month, MonthLike, Months, normalize_months
from farehouse.operators.batches import filter_batches, with_batch_counts
from farehouse.operators.conform import to_warehouse_schema
from farehouse.operators.validation import filter_monthly_files, filter_valid_trips
from farehouse.plans.audit import current_entries, last_loads, read_progress
from farehouse.plans.fact import load_fact, overwrite_fact_partitions
from farehouse.plans.mart import finish_loads
from farehouse.plans.publish import (
    FileValidationResult,
    validate_months,
    publish_month,
    publish_months,
)
from farehouse.plans.staging import Scope, load_staging
from farehouse.session import create_local_df
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadLayers(Flag):
    """The layers a load writes to. `FACT` includes the audit entry."""

    PUBLISHED = auto()
    STAGING = auto()
    FACT = auto()
    MART = auto()
    TABLES = STAGING | FACT | MART
    ALL = PUBLISHED | TABLES


class LoadOutcome(StrEnum):
    """The outcome of loading a monthly file. Only `LOADED` modifies data."""

    LOADED = auto()
    SKIPPED = auto()
    MISSING = auto()
    EMPTY = auto()
    REFUSED = auto()
    UNREADABLE = auto()


class CatchUpStatus(StrEnum):
    """The status of a month in a catch-up, where months must be loaded in order."""

    LOADED = auto()
    WAITING = auto()
    FAILED = auto()
    BLOCKED = auto()


def run_month(
    warehouse: Warehouse,
    landing: MonthlyFiles,
    month: MonthLike,
    run_id: str,
    *,
    gate: Scope = "batch",
    audit: Scope = "batch",
) -> FileValidationResult:
    """Load one month through every layer. A failed check raises and skips the remaining steps.

    A file with no valid trips changes nothing. With `gate="table"`, an empty file is accepted and
    truncates its month, provided that staging contains another month.
    """
    result = publish_month(
        landing, warehouse.published, month, allow_empty=gate == "table"
    )
    load_staging(warehouse, month, gate=gate)
    load_fact(warehouse, month, run_id, audit=audit)
    finish_loads(warehouse, month)
    return result


def run_months(
    warehouse: Warehouse, landing: MonthlyFiles, run_ids: Mapping[Month, str]
) -> dict[Month, LoadOutcome]:
    """Run the `run_month` steps for each month, oldest first, continuing past validation failures.

    The runs are pipelined: one month is staged while the previous one loads into the fact table.
    Each table still has a single writer and receives its months in order.
    """
    steps = (
        partial(publish_month, landing, warehouse.published, allow_empty=False),
        partial(load_staging, warehouse),
        lambda month: load_fact(warehouse, month, run_ids[month]),
        partial(finish_loads, warehouse),
    )
    outcomes = {}
    for month, error in run_pipelined(warehouse.spark, sorted(run_ids), steps).items():
        match error:
            case None:
                outcomes[month] = LoadOutcome.LOADED
            case MissingFileError():
                outcomes[month] = LoadOutcome.MISSING
            case NoValidTripsError(check=result):
                outcomes[month] = _get_load_outcome(result, allow_empty=False)
            case _:
                raise error
    return _log_outcomes(outcomes)


def backfill(
    warehouse: Warehouse,
    landing: MonthlyFiles,
    start_month: MonthLike,
    end_month: MonthLike,
    run_id: str,
    *,
    layers: LoadLayers = LoadLayers.TABLES,
    audit: Scope = "batch",
) -> dict[Month, LoadOutcome]:
    """Load a range of months in bulk, with the same result as loading each month separately."""
    months = Month.of(start_month).through(Month.of(end_month))
    return load_files(warehouse, landing, months, run_id, layers=layers, audit=audit)


def load_files(
    warehouse: Warehouse,
    landing: MonthlyFiles,
    months: Months,
    run_id: str | Mapping[Month, str],
    *,
    layers: LoadLayers = LoadLayers.TABLES,
    audit: Scope = "batch",
    allow_empty: bool = False,
) -> dict[Month, LoadOutcome]:
    """Validate each month's file, regardless of its schema, and bulk load those that pass.

    A month whose file is missing, is unreadable or has no valid trips is reported and left
    unchanged. Publishing costs an extra write of every row, so it happens only if `layers`
    includes it. `run_id` can be a single ID or a mapping from month to ID.
    """
    outcomes = dict.fromkeys(normalize_months(months), LoadOutcome.MISSING)
    run_ids = dict.fromkeys(outcomes, run_id) if isinstance(run_id, str) else run_id
    for result in validate_months(landing, filter(landing.has, outcomes)):
        outcomes[result.month] = _get_load_outcome(result, allow_empty)
    accepted_run_ids = {
        month: run_ids[month]
        for month in outcomes
        if outcomes[month] == LoadOutcome.LOADED
    }
    load_batches(
        warehouse,
        landing.read_declared(accepted_run_ids),
        accepted_run_ids,
        layers,
        audit,
    )
    return _log_outcomes(outcomes)


def load_batches(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_ids: Mapping[Month, str],
    layers: LoadLayers,
    audit: Scope = "batch",
) -> None:
    """Overwrite each month in `run_ids` with its valid trips in `raw_df`, in one write per table.

    With `audit="table"`, months are loaded sequentially, oldest first, because each audit entry
    needs the row count of the entire staging table as of that month's load.
    """
    months = sorted(run_ids)
    if not months:
        return
    if audit == "table" and len(months) > 1:
        for month in months:
            load_batches(warehouse, raw_df, {month: run_ids[month]}, layers, audit)
        return
    valid_df = filter_batches(filter_valid_trips(raw_df), months, "file_month")
    trips = to_warehouse_schema(valid_df)
    if LoadLayers.PUBLISHED in layers:
        warehouse.published.write(valid_df, months)
    if LoadLayers.STAGING in layers:
        warehouse.staging.replace(trips, months)
        trips = warehouse.staging.read(months).drop("load_date")
    if LoadLayers.FACT in layers:
        overwrite_fact_partitions(warehouse, trips, run_ids, audit)
    if LoadLayers.MART in layers:
        finish_loads(warehouse, months)


def resume(
    warehouse: Warehouse, landing: MonthlyFiles, run_id: str
) -> dict[Month, LoadOutcome]:
    """Resume a load interrupted at any step, using only persisted state.

    Completed months are skipped. Months already in the audit log get only their mart rows, which
    avoids a duplicate audit entry. All other months are loaded from their files, overwriting any
    partial output.
    """
    progress = read_progress(warehouse)
    finish_loads(warehouse, progress.awaiting_mart)
    months = set(landing.months())
    outcomes = {
        **dict.fromkeys(months & progress.finished, LoadOutcome.SKIPPED),
        **dict.fromkeys(progress.awaiting_mart, LoadOutcome.LOADED),
        **load_files(warehouse, landing, months - progress.logged, run_id),
    }
    return dict(sorted(outcomes.items()))


def catch_up(
    warehouse: Warehouse, landing: MonthlyFiles, start_month: MonthLike, run_id: str
) -> dict[Month, CatchUpStatus]:
    """Load every month from `start_month` through the latest file, stopping at the first gap.

    The first month whose file is missing or fails validation blocks all later months, and nothing
    is written for any of them. The next call, such as a scheduled retry, resumes from that month.
    """
    available_months = landing.months()
    expected_months = (
        Month.of(start_month).through(available_months[-1]) if available_months else []
    )
    progress = read_progress(warehouse)
    pending_months = [
        month for month in expected_months if month not in progress.logged
    ]

    ready_months = list(
        takewhile(lambda month: month in available_months, pending_months)
    )
    results = validate_months(landing, ready_months)
    loadable_months = [
        result.month for result in takewhile(lambda result: result.passed, results)
    ]
    if (
        loadable_months
        and results[0].valid_rows == 0
        and not _has_other_staged_months(warehouse, loadable_months[0])
    ):
        loadable_months = []

    if loadable_months:
        publish_months(landing, warehouse.published, loadable_months)
        load_staging(warehouse, loadable_months, gate="table")
        load_fact(warehouse, loadable_months, run_id)
    finish_loads(
        warehouse,
        [*progress.awaiting_mart.intersection(expected_months), *loadable_months],
    )

    blocked_months = pending_months[len(loadable_months) :]
    statuses = dict.fromkeys(expected_months, CatchUpStatus.LOADED) | dict.fromkeys(
        blocked_months, CatchUpStatus.BLOCKED
    )
    if blocked_months:
        statuses[blocked_months[0]] = (
            CatchUpStatus.FAILED
            if blocked_months[0] in available_months
            else CatchUpStatus.WAITING
        )
    return statuses


def load_changed_files(
    warehouse: Warehouse,
    landing: MonthlyFiles,
    run_id: str,
    *,
    listing: DataFrame | None = None,
    layers: LoadLayers = LoadLayers.TABLES,
) -> DataFrame:
    """Incrementally load files that have no audit entry or were modified after their latest one.

    Unchanged files are not opened. `listing` has `object_key` and `modified_at` columns, like a
    storage inventory, and defaults to a listing of the landing directory. Returns each file's
    outcome and its month's fact row counts before and after the load.
    """
    listing = landing.listing() if listing is None else listing
    files = (
        filter_monthly_files(listing)
        .withColumnRenamed("object_key", "file_name")
        .join(last_loads(current_entries(warehouse)), "file_name", "left")
        .selectExpr(
            "file_month", "last_loaded_at", "last_loaded_at >= modified_at AS current"
        )
        .collect()
    )
    last_loaded_at = {Month.of(file.file_month): file.last_loaded_at for file in files}
    rows_before = warehouse.fact.row_counts(last_loaded_at)
    changed_months = [file.file_month for file in files if not file.current]
    outcomes = dict.fromkeys(last_loaded_at, LoadOutcome.SKIPPED) | load_files(
        warehouse, landing, changed_months, run_id, layers=layers, allow_empty=True
    )
    report_df = create_local_df(
        warehouse.spark,
        [
            (m.start, m.file_name, last_loaded_at[m], outcomes[m].value, rows_before[m])
            for m in last_loaded_at
        ],
        {
            "partition_date": "date",
            "file_name": "string",
            "last_loaded_at": "timestamp_ntz",
            "outcome": "string",
            "rows_before": "bigint",
        },
    )
    fact_df = warehouse.fact.read(last_loaded_at)
    return with_batch_counts(report_df, rows_after=fact_df).drop("partition_date")


def _get_load_outcome(result: FileValidationResult, allow_empty: bool) -> LoadOutcome:
    if result.is_usable(allow_empty):
        return LoadOutcome.LOADED
    if not result.readable:
        return LoadOutcome.UNREADABLE
    return LoadOutcome.EMPTY if result.passed else LoadOutcome.REFUSED


def _log_outcomes(outcomes: dict[Month, LoadOutcome]) -> dict[Month, LoadOutcome]:
    for month, outcome in outcomes.items():
        if outcome != LoadOutcome.LOADED:
            log.warning("%s was not loaded: %s", month.file_name, outcome)
    return outcomes


def _has_other_staged_months(warehouse: Warehouse, month: Month) -> bool:
    other_months = set(warehouse.staging.partitions()) - {month}
    return not warehouse.staging.read(other_months).isEmpty()
