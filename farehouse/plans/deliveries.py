"""Apply corrected versions of monthly files."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from farehouse.months import Month
from farehouse.operators.validation import count_valid
from farehouse.plans.audit import since_reset
from farehouse.plans.loads import LoadLayers, LoadOutcome, load_batches
from farehouse.session import create_local_df
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DELIVERY_LOG_SCHEMA = {
    "file_month": "date",
    "delivered_at": "timestamp_ntz",
    "total_rows": "bigint",
    "valid_rows": "bigint",
    "outcome": "string",
}


@dataclass(frozen=True, order=True)
class Delivery:
    """A new version of a monthly file that fully replaces the previous one."""

    month: Month
    delivered_at: datetime
    total_rows: int
    valid_rows: int

    @property
    def run_id(self) -> str:
        return f"delivery_{self.delivered_at.isoformat()}_{self.total_rows}_rows"


def get_delivery_log(warehouse: Warehouse) -> Table:
    """Return the table that records every processed delivery and its outcome."""
    return warehouse.table(
        Table,
        "etl",
        "delivery_log",
        {**_DELIVERY_LOG_SCHEMA, "load_ts": "timestamp_ntz"},
    )


def get_current_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the latest loaded delivery's `delivered_at` and `total_rows` per `partition_date`."""
    return (
        _read_log_since_reset(warehouse)
        .filter(col("outcome") == LoadOutcome.LOADED.value)
        .groupBy("partition_date")
        .agg(F.max(struct("delivered_at", "total_rows")).alias("held"))
        .select("partition_date", "held.*")
    )


def filter_deliveries(
    df: DataFrame, keys: Iterable[tuple[date, datetime]]
) -> DataFrame:
    """Filter by (`file_month`, `delivered_at`) keys, using a predicate that allows file pruning."""
    conditions = (
        f"file_month = DATE'{month}' AND delivered_at = TIMESTAMP_NTZ'{delivered_at}'"
        for month, delivered_at in keys
    )
    return df.filter(" OR ".join(conditions) or "false")


def apply_deliveries(
    warehouse: Warehouse,
    df: DataFrame,
    *,
    layers: LoadLayers = LoadLayers.ALL,
    latest_only: bool = False,
) -> dict[Delivery, LoadOutcome]:
    """Overwrite monthly partitions with the deliveries in `df`, oldest first.

    All deliveries are validated before any write. Those with no valid trips are rejected, and
    those no newer than the month's current version are skipped, so call order does not matter.
    The current delivery is reloaded only if more of its rows have arrived since it was loaded.
    `latest_only` also skips deliveries that are superseded by a later one in `df`.
    """
    delivery_counts = count_valid(df, "file_month", "delivered_at").collect()
    current_versions = {
        Month.of(row[0]): row[1:] for row in get_current_deliveries(warehouse).collect()
    }

    outcomes: dict[Delivery, LoadOutcome] = {}
    queues: dict[Month, list[Delivery]] = defaultdict(list)
    for delivery in sorted(
        Delivery(Month.of(month), *rest) for month, *rest in delivery_counts
    ):
        if delivery.valid_rows == 0:
            log.warning(
                "refused %s of %s: no valid trip", delivery.run_id, delivery.month
            )
            outcomes[delivery] = LoadOutcome.REFUSED
            continue
        outcomes[delivery] = LoadOutcome.SKIPPED
        version = delivery.delivered_at, delivery.total_rows
        if (
            delivery.month not in current_versions
            or version > current_versions[delivery.month]
        ):
            queues[delivery.month].append(delivery)

    # Months are independent, so each iteration loads the next delivery of every month together.
    for next_deliveries in zip_longest(
        *(queue[-1:] if latest_only else queue for queue in queues.values())
    ):
        loaded = dict.fromkeys(filter(None, next_deliveries), LoadOutcome.LOADED)
        run_ids = {delivery.month: delivery.run_id for delivery in loaded}
        selected_df = filter_deliveries(
            df, ((d.month.start, d.delivered_at) for d in loaded)
        )
        load_batches(warehouse, selected_df.drop("delivered_at"), run_ids, layers)
        _log_deliveries(warehouse, loaded)
        outcomes |= loaded
    _log_deliveries(
        warehouse,
        {
            d: outcome
            for d, outcome in outcomes.items()
            if outcome != LoadOutcome.LOADED
        },
    )
    return outcomes


def _log_deliveries(
    warehouse: Warehouse, outcomes: Mapping[Delivery, LoadOutcome]
) -> None:
    """Append only unlogged deliveries, so that a duplicate delivery keeps its original entry."""
    if not outcomes:
        return
    entries = [
        (d.month.start, d.delivered_at, d.total_rows, d.valid_rows, outcome.value)
        for d, outcome in outcomes.items()
    ]
    new_entries_df = create_local_df(
        warehouse.spark, entries, _DELIVERY_LOG_SCHEMA
    ).join(
        _read_log_since_reset(warehouse),
        ["file_month", "delivered_at", "total_rows"],
        "left_anti",
    )
    get_delivery_log(warehouse).append(new_entries_df.coalesce(1))


def _read_log_since_reset(warehouse: Warehouse) -> DataFrame:
    entries_df = (
        get_delivery_log(warehouse)
        .read()
        .withColumn("partition_date", col("file_month"))
    )
    return since_reset(warehouse, entries_df)
