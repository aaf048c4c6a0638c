"""Jobs for fact and mart tables stored in a SQL database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farehouse import schema
from farehouse.errors import StorageError
from farehouse.functions.clock import utc_now
from farehouse.months import Months, normalize_months
from farehouse.operators.batches import (
    get_distinct_months,
    create_batches_df,
    filter_batches,
    with_batch_counts,
)
from farehouse.operators.revenue import compute_daily_revenue
from farehouse.plans.audit import new_entries
from farehouse.plans.mart import filter_surviving_rows
from farehouse.plans.staging import Scope
from farehouse.schema import MART_KEYS, MART_MEASURES
from farehouse.sources.database import Database, nullify_non_finite_doubles
from farehouse.sources.dialects import TableDefinition
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import MonthlyTable


@dataclass(frozen=True)
class TableNames:
    """Database table names. They are interpolated into SQL without quoting or escaping."""

    fact: str = "dds.yellow_tripdata"
    vendors: str = "dds.dim_vendor"
    payment_types: str = "dds.dim_payment_type"
    load_log: str = "etl.load_log"
    mart: str = "mart.daily_revenue_by_vendor"

    @property
    def fact_table(self) -> TableDefinition:
        return TableDefinition(self.fact, schema.TRIPS, "partition_date")

    @property
    def log_table(self) -> TableDefinition:
        return TableDefinition(self.load_log, schema.LOAD_LOG)

    @property
    def mart_table(self) -> TableDefinition:
        return TableDefinition(
            self.mart,
            schema.MART,
            month_column="pickup_date",
            sort_key=MART_KEYS,
            nullable=False,
            stamped="load_timestamp",
        )


DEFAULT_TABLE_NAMES = TableNames()


def transfer_mart(
    source: Database,
    target: Database,
    months: Months,
    names: TableNames = DEFAULT_TABLE_NAMES,
    *,
    clear_first: bool = False,
) -> None:
    """Aggregate the given fact batches from `source` and append them to the mart in `target`.

    Only the columns the mart needs are read. With `clear_first`, each batch, oldest first, drops
    its calendar month from the mart before its rows are inserted, as the mart has no batch
    column. The target is not modified until all rows have been computed.
    """
    months = normalize_months(months)
    mart_df = compute_daily_revenue(
        source.read_batches(names.fact, months),
        source.read(names.vendors),
        source.read(names.payment_types),
    )
    if clear_first:
        mart_df = filter_surviving_rows(
            mart_df, create_batches_df(source.spark, months)
        )
    append_mart(
        target.with_default_login(),
        mart_df,
        names,
        dropping=months if clear_first else (),
    )


def append_mart(
    target: Database,
    df: DataFrame,
    names: TableNames = DEFAULT_TABLE_NAMES,
    *,
    dropping: Months = (),
) -> None:
    """Create the mart table, drop the pickup months listed in `dropping`, and append `df`.

    The database sets the load timestamp. Non-finite measures are replaced with 0.
    """
    df = nullify_non_finite_doubles(df.select(*MART_KEYS, *MART_MEASURES)).fillna(0)
    df, table = materialize(df), names.mart_table
    target.create(table)
    target.drop_months(table, dropping)
    target.add_months(table, get_distinct_months(df, "pickup_date"))
    _append_and_verify_count(target, df, table.name)


def load_database_fact(
    staging: DataFrame,
    target: Database,
    months: Months,
    run_id: str,
    names: TableNames = DEFAULT_TABLE_NAMES,
    *,
    audit: Scope = "batch",
) -> None:
    """Overwrite the given months of the fact table from staging and log each load in `target`."""
    runs = create_batches_df(target.spark, months).withColumn("run_id", lit(run_id))
    load_database_runs(staging, target, runs, names, audit=audit)


def load_database_runs(
    staging: DataFrame,
    target: Database,
    runs: DataFrame,
    names: TableNames = DEFAULT_TABLE_NAMES,
    *,
    audit: Scope = "batch",
) -> None:
    """Process queued fact loads, keyed by `run_id` and `partition_date`, copying each month once.

    `load_date` is set to the current time and non-finite doubles become null. Runs are logged only
    after all rows are written, and retries are not logged twice, so rerunning the job recovers
    from a failure at any step.
    """
    months = get_distinct_months(runs)
    fact = names.fact_table
    for table in (fact, names.log_table):
        target.create(table)
    target.drop_months(fact, months)
    target.add_months(fact, months)
    trips = filter_batches(staging, months).withColumn("load_date", utc_now())
    _append_and_verify_count(
        target, nullify_non_finite_doubles(trips.select(*schema.TRIPS)), fact.name
    )

    if audit == "table":
        run_counts = runs.withColumn("rows_loaded", lit(staging.count()).cast("bigint"))
    else:
        run_counts = with_batch_counts(runs, rows_loaded=trips)
    entries = new_entries(run_counts, target.read(names.load_log)).withColumn(
        "load_ts", utc_now()
    )
    target.append(
        materialize(entries.select(*schema.LOAD_LOG)).coalesce(1), names.load_log
    )


def extract_fact(
    source: Database,
    target: MonthlyTable,
    months: Months | None = None,
    names: TableNames = DEFAULT_TABLE_NAMES,
) -> None:
    """Copy fact batches (all by default) into a partitioned table, replacing any previous extract.

    All values, including `load_date`, are preserved, except that NaN and infinities become null.
    This makes the extract identical across database engines.
    """
    months = normalize_months(
        source.batch_sizes(names.fact) if months is None else months
    )
    target.replace(
        nullify_non_finite_doubles(source.read_batches(names.fact, months)), months
    )


def _append_and_verify_count(target: Database, df: DataFrame, table: str) -> None:
    expected = target.count(table) + df.count()
    target.append(df, table)
    if (actual := target.count(table)) != expected:
        raise StorageError(
            f"{table} has {actual} rows after the load instead of {expected}"
        )
