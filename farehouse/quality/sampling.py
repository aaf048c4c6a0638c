"""Deterministic stratified sampling of trips for manual audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, least, lit, pmod

from farehouse.functions.identity import fingerprint
from farehouse.operators.ranks import select_by_rank
from farehouse.schema import TRIP_CONTENT


def audit_sample(
    trips: DataFrame,
    size: int = 100,
    strata: Sequence[str] = ("partition_date", "vendor_id"),
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `size` rows per stratum, or all if it has fewer, and add a sampling `weight`.

    Uses systematic sampling: rows are sorted by a seeded content hash and selected at regular
    intervals from a random offset. All rows in a stratum are equally likely, the result does not
    depend on input order or partitioning, and duplicates are sampled in proportion to their count.
    """
    tiebreakers = [name for name in TRIP_CONTENT if name not in strata]
    # Use about sqrt(n) buckets to keep both the number of buckets and each bucket small.
    bucket_bits = 63 - trips.count().bit_length() // 2

    def count_samples_up_to(rank: Column, row_count: Column) -> Column:
        offset = pmod(fingerprint(strata, seed), row_count)
        return call_function(
            "div", rank * least(row_count, lit(size)) + offset, row_count
        )

    sampled = select_by_rank(
        trips.withColumn("lot", fingerprint(TRIP_CONTENT, seed)),
        keys=strata,
        order=["lot", *tiebreakers],
        picks_through=count_samples_up_to,
        bucket_bits=bucket_bits,
    )
    return sampled.selectExpr(
        *TRIP_CONTENT,
        "group_rows AS stratum_rows",
        f"group_rows / least(group_rows, {size}) AS weight",
    )
