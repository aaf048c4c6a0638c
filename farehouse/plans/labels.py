"""Update dimension labels and recompute the affected mart batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.errors import ConfigurationError
from farehouse.months import Month
from farehouse.operators.batches import get_distinct_months, filter_batches
from farehouse.operators.revenue import compute_daily_revenue
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse


def update_labels(
    warehouse: Warehouse,
    vendors: DataFrame,
    payment_types: DataFrame,
    trips: DataFrame | None = None,
) -> list[Month]:
    """Overwrite both dimensions, recompute the affected mart batches and return their months.

    A batch is affected if its rows in the fact table, or in `trips`, reference a code whose
    dimension rows changed. Batches whose trips have expired keep their old labels. The dimensions
    are written last so that a retry of an interrupted run detects the same changes.
    """
    if warehouse.mart_by != "batch":
        raise ConfigurationError(
            "a mart kept by pickup month cannot replace a batch's rows"
        )
    # Materialize first, since the new rows may be derived from the tables they overwrite.
    vendors = materialize(warehouse.vendors.arrange(vendors))
    payment_types = materialize(warehouse.payment_types.arrange(payment_types))

    trips = warehouse.fact.read() if trips is None else trips
    mart_trips_df = filter_batches(trips, warehouse.mart.partitions())
    codes_df = materialize(
        mart_trips_df.select("partition_date", "vendor_id", "payment_type").distinct()
    )
    stale_months = get_distinct_months(
        _filter_by_changed_codes(codes_df, warehouse.vendors, vendors).unionByName(
            _filter_by_changed_codes(codes_df, warehouse.payment_types, payment_types)
        )
    )
    revenue_df = compute_daily_revenue(
        filter_batches(trips, stale_months), vendors, payment_types
    )
    warehouse.mart.replace(revenue_df, stale_months)
    warehouse.vendors.replace_all(vendors)
    warehouse.payment_types.replace_all(payment_types)
    return stale_months


def _filter_by_changed_codes(
    df: DataFrame, dimension: Table, new_df: DataFrame
) -> DataFrame:
    """Return the rows whose code has changed dimension rows.

    A duplicated dimension row also counts as a change, since the join doubles that code's trips.
    """
    old_df = dimension.read()
    join_key = new_df.columns[0]
    return df.join(
        old_df.exceptAll(new_df).union(new_df.exceptAll(old_df)), join_key, "left_semi"
    )
