"""Hashing, lookup and numbering helpers for rows whose ids may be null or duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from farehouse.operators.lookup import lookup
from farehouse.sources.scratch import materialize

DIGEST_BYTES = 16

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_NUMBER_BITS = 33


def digest(*names: str) -> Column:
    """Hash the named columns with SHA-256, truncated to 128 bits, to resist crafted collisions.

    The result is never null, and null and empty values hash differently.
    """
    values = [col(name).cast("string") for name in names]
    length_prefixed = [concat_ws(":", octet_length(value), value) for value in values]
    return substring(
        unhex(sha2(concat_ws("|", *length_prefixed), 256)), 1, DIGEST_BYTES
    )


def lookup_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join `keys_df` on its `key` column to one matching row of `df`, added as the struct `row`.

    Rows are deduplicated by key before they are shuffled.
    """
    keyed_rows = df.select(key.alias("key"), struct("*").alias("row"))
    return keyed_rows.dropDuplicates(["key"]).join(keys_df, "key")


def with_positions(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, a zero-based row number per `group_col` value, ordered by `order_by`.

    Rows are range-partitioned and numbered per partition, so a group need not fit in one task.
    `order_by` should be unique per row, because ties cannot be split across partitions.
    """
    numbered = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumn("position", monotonically_increasing_id())
    ).withColumn("range", shiftright("position", _ROW_NUMBER_BITS))
    rows_before = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - col("rows")
    offsets = materialize(
        numbered.groupBy(group_col, "range")
        .agg(count("*").alias("rows"), F.min("position").alias("first"))
        .select(group_col, "range", (rows_before - col("first")).alias("shift"))
    )
    return (
        lookup(numbered, offsets, [group_col, "range"], "inner")
        .withColumn("position", col("position") + col("shift"))
        .drop("range", "shift")
    )
