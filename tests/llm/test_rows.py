"""Tests for row digests and row position assignment."""

from __future__ import annotations

from itertools import product

from pyspark.sql.functions import col

from farehouse.llm.rows import digest, with_positions
from farehouse.session import create_local_df, session_settings
from tests.comparing import assert_same_rows


def test_digest_distinguishes_column_order_boundaries_and_nulls(spark):
    pairs = list(product([None, "", "a", "|", "1:a", "a|1:a"], repeat=2))
    df = create_local_df(spark, pairs, {"one": "string", "other": "string"})
    assert df.select(digest("one", "other")).distinct().count() == len(pairs)


def test_positions_are_contiguous_across_range_partitions_of_skewed_key(spark):
    df = spark.range(300).withColumn("kind", (col("id") >= 250).cast("int"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_positions(df, "kind", ["id"])
    assert_same_rows(result_df, [(n, n // 250, n % 250) for n in range(300)])
