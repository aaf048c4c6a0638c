"""Row hashing and comparison. Trips have no primary key, so they are identified by all columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farehouse.schema import Columns

DIGEST_COLUMNS: Columns = {"digest_high": "bigint", "digest_low": "bigint"}


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of up to 63 columns, consistent with `groupBy` equality.

    Spark's hash skips nulls, so (1, null) and (null, 1) collide. Including a null bitmask in the
    hash distinguishes such rows.
    """
    quoted_cols = [f"`{name}`" for name in columns]
    null_mask = " | ".join(
        f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(quoted_cols)
    )
    return expr(f"xxhash64({seed}L, {null_mask}, {', '.join(quoted_cols)})")


def digest(columns: Collection[str]) -> list[Column]:
    """Return a 128-bit row hash for equality checks, as the two columns in `DIGEST_COLUMNS`.

    The digest is a tenth of the size of a trip row. Across a trillion distinct rows, the
    probability of any collision is about one in 10**15.
    """
    return [
        fingerprint(columns, seed).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS, start=1)
    ]


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.`{key}` <=> {right_alias}.`{key}`" for key in join_keys
        )
    )
