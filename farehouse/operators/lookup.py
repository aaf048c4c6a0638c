"""Lookup joins that handle data skew by broadcasting the table or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions.identity import null_safe_join_condition
from farehouse.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 5_000_000

# Any key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def estimate_broadcast_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size in bytes when broadcast."""
    row_bytes = lit(32 + 8 * len(table.columns))
    for field in table.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    nulls_match: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Equi-join on `keys`, returning the columns of `rows`, then the non-key columns of `table`.

    The table's size is estimated first. A small table is broadcast, so `rows` is not shuffled.
    Otherwise each hot key is salted across as many tasks as it needs, and only the table's rows
    for those keys are replicated.
    """
    lookup_cols = [f"found.`{name}`" for name in table.columns if name not in keys]
    output_cols = [*(f"given.`{name}`" for name in rows.columns), *lookup_cols]
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"given.`{key}` {equality_op} found.`{key}`" for key in keys]
    if estimate_broadcast_bytes(table) <= max_broadcast_bytes:
        table = broadcast(table)
    else:
        rows, table = _salt_hot_keys(rows, table, keys, rows_per_task)
        conditions.append("given.salt = found.salt")
    joined_df = rows.alias("given").join(
        table.alias("found"), expr(" AND ".join(conditions)), how
    )
    return joined_df.selectExpr(*output_cols)


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(key).agg(*aggregates)` for joining back to possibly skewed rows.

    AQE splits a skewed partition only if both join sides come directly from a shuffle, and Spark
    does not reshuffle a plain aggregate. Returning the key as an aggregate forces that shuffle.
    """
    grouped = rows.groupBy(col(key).alias("summarised"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("summarised")


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    hot_keys = materialize(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_task).alias("tasks"))
        .filter(col("tasks") > 1)
        .orderBy(desc("tasks"))
        .limit(_MAX_HOT_KEYS)
    )

    def with_task_count(df: DataFrame) -> DataFrame:
        broadcast_hot_keys = broadcast(hot_keys).alias("hot")
        joined_df = df.alias("side").join(
            broadcast_hot_keys, null_safe_join_condition("side", "hot", keys), "left"
        )
        return joined_df.selectExpr("side.*", "coalesce(hot.tasks, 1) AS tasks")

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salt = pmod(spark_partition_id(), col("tasks"))
    exploded_salts = explode(sequence(lit(0), col("tasks") - 1))
    return (
        with_task_count(rows).withColumn("salt", salt),
        with_task_count(table).withColumn("salt", exploded_salts).hint("merge"),
    )
