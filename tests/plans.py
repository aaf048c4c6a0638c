"""Helpers for inspecting Spark query plans."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from farehouse.session import session_settings
from farehouse.sources import scratch

# Disable auto-broadcast and lower the AQE size thresholds to 1 KB so small tables join like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def split_join_keys(spark: SparkSession) -> Iterator[list[list[str]]]:
    """Record the keys of AQE skew joins for each materialized step that has a sort-merge join."""
    skew_keys_by_step = []
    original_write_and_read = scratch._write_and_read

    def write_and_read_spy(df: DataFrame, path: str) -> DataFrame:
        if "SortMergeJoin" in get_explain_plan(df):
            df.toArrow()
            skew_keys_by_step.append(
                re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)#", get_explain_plan(df))
            )
        return original_write_and_read(df, path)

    with session_settings(spark, LARGE_DATA_CONF), patch.object(
        scratch, "_write_and_read", write_and_read_spy
    ):
        yield skew_keys_by_step
