"""Select rows at exact ranks (order statistics) within each group without a full sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, sequence, shiftright

from farehouse.operators.lookup import lookup
from farehouse.sources.scratch import materialize

# Maps (rank, group size) to the number of target ranks at or below that rank.
CumulativePickCount = Callable[[Column, Column], Column]

# An oversized bucket is split into 1024 sub-buckets.
_BITS_PER_SPLIT = 10


def select_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    picks_through: CumulativePickCount,
    bucket_bits: int,
    max_bucket_rows: int = 100_000,
) -> DataFrame:
    """Select the rows at the target ranks of each group, ranked by the `order` columns.

    The first `order` column must be a bigint, and is split into buckets of width `2**bucket_bits`.
    Bucket counts identify the few that contain a target rank. Only their rows are kept, with
    duplicates collapsed to a count. While any of those buckets exceeds `max_bucket_rows`, the
    process repeats on the remaining rows with narrower buckets. A task therefore sorts only one
    group's bucket counts or one small bucket, regardless of skew.

    Returns one row per target rank: `keys`, `order`, `group_rows`, and `pick`, the 1-based index
    of the target rank within its group. Null keys are grouped like any other value.
    """
    first_pick = picks_through(col("rows_before"), col("group_rows")) + 1
    last_pick = picks_through(col("rows_before") + col("copies"), col("group_rows"))

    def filter_to_target_ranks(counts_df: DataFrame, *order_cols: str) -> DataFrame:
        """Keep the entries that span a target rank. `start` is the parent bucket's row offset."""
        window = Window.partitionBy(*keys, "start").orderBy(*order_cols)
        cumulative_count = F.sum("copies").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        ranked_df = counts_df.withColumn(
            "rows_before", col("start") + cumulative_count - col("copies")
        )
        return ranked_df.filter(first_pick <= last_pick)

    candidates_df = df.selectExpr(
        *keys, *order, "1L AS copies", "0L AS start", "bigint(NULL) AS group_rows"
    )
    group_size = F.sum("copies").over(Window.partitionBy(*keys, "start"))
    for bits in (*range(bucket_bits, 0, -_BITS_PER_SPLIT), 0):
        bucketed_df = candidates_df.withColumn("bucket", shiftright(order[0], bits))
        target_buckets_df = materialize(
            bucketed_df.groupBy(*keys, "start", "group_rows", "bucket")
            .agg(F.sum("copies").alias("copies"), count("*").alias("size"))
            .withColumn("group_rows", coalesce("group_rows", group_size))
            .transform(filter_to_target_ranks, "bucket")
            .selectExpr(*keys, "bucket", "rows_before AS start", "group_rows", "size")
        )
        candidates_df = (
            bucketed_df.drop("start", "group_rows")
            .transform(
                lookup, target_buckets_df, [*keys, "bucket"], "inner", nulls_match=True
            )
            .groupBy(*keys, "start", "group_rows", *order)
            .agg(F.sum("copies").alias("copies"))
        )
        if target_buckets_df.filter(col("size") > max_bucket_rows).isEmpty():
            break
        candidates_df = materialize(candidates_df)
    return filter_to_target_ranks(candidates_df, *order).select(
        *keys,
        *order,
        "group_rows",
        explode(sequence(first_pick, last_pick)).alias("pick"),
    )
