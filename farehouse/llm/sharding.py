"""Size-balanced sharding that never splits a group, using Karmarkar-Karp differencing.

Each group starts as a partial assignment with that group in one shard and the other shards empty.
The two partial assignments with the largest load imbalance are merged, pairing the most loaded
shard of one with the least loaded shard of the other, until a single assignment remains.

Tasks run this on blocks of groups. Groups too large to balance within a block are assigned first,
by the same method. Each block then includes its share of their loads as an extra partial assignment.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from farehouse.llm.rows import digest, lookup_rows_by_key, with_positions
from farehouse.sources.scratch import ScratchSpace

# A block can be balanced if each shard has capacity for several of the block's largest groups.
_GROUPS_PER_SHARD = 4

# One (load, members) pair per non-empty shard, sorted by descending load.
PartialAssignment = list[tuple[float, list[int]]]


def assign_shards(
    documents: DataFrame,
    shards: int,
    group_col: str = "text",
    groups_per_block: int = 8192,
) -> DataFrame:
    """Return a manifest with `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each row.

    A document's size is the UTF-8 byte length of its full `text` plus one separator byte; null text
    has length 0 and checksum 0. Rows with the same `group_col` value, including null, share a shard.
    A group larger than the average shard size gets its own shard, and the remaining shards are
    balanced. Slots are consecutive from 0, ordered by `doc_id` with nulls last; duplicate rows each
    get their own slot. Other columns are ignored, and empty input produces empty output.
    """
    return _build_manifest(documents, shards, group_col, groups_per_block).drop("key")


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    group_col: str = "text",
    groups_per_block: int = 8192,
) -> None:
    """Write documents to new Parquet partitions `path/shard=N`, as assigned by `assign_shards`.

    Each shard is written by multiple tasks, and each file is sorted by the added `slot` column.
    Existing `shard` or `slot` columns are overwritten.
    """
    assignments = _build_manifest(
        documents, shards, group_col, groups_per_block
    ).select("key", "shard", "slot")
    row = col("row").dropFields("shard", "slot").alias("row")
    sharded = lookup_rows_by_key(
        documents, digest("doc_id", "text", group_col), assignments
    ).select(row, "shard", "slot")
    sharded.select("row.*", "shard", "slot").orderBy("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> np.ndarray:
    """Return a shard index for each item in `sizes`, given the shards' existing `loads`."""
    shards = len(loads)
    # Indices from len(sizes) up are sentinels that identify the shard of each final subset.
    initial_assignment = [
        (load, [len(sizes) + shard]) for shard, load in enumerate(loads)
    ]
    partials = [[(size, [item])] for item, size in enumerate(sizes)]
    partials.append(sorted(initial_assignment, key=itemgetter(0), reverse=True))
    heap = [
        (-_load_imbalance(partial, shards), tiebreaker, partial)
        for tiebreaker, partial in enumerate(partials)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, most_imbalanced = heapq.heappop(heap)
        merged = _merge_assignments(most_imbalanced, heap[0][2], shards)
        heapq.heapreplace(heap, (-_load_imbalance(merged, shards), tiebreaker, merged))
    assignments = np.empty(len(sizes) + shards, np.int32)
    for _, members in heap[0][2]:
        assignments[members] = max(members) - len(sizes)
    return assignments[: len(sizes)]


def _load_imbalance(partial: PartialAssignment, shards: int) -> float:
    return partial[0][0] - (partial[-1][0] if len(partial) == shards else 0)


def _merge_assignments(
    left: PartialAssignment, right: PartialAssignment, shards: int
) -> PartialAssignment:
    """Merge shards in opposite load order; each side's largest pair with the other's empty ones."""
    left_unpaired = shards - len(right)
    right_unpaired = shards - len(left)
    merged = left[:left_unpaired] + right[:right_unpaired]
    for (left_load, longer), (right_load, shorter) in zip(
        left[left_unpaired:], reversed(right[right_unpaired:])
    ):
        if len(longer) < len(shorter):
            longer, shorter = shorter, longer
        longer.extend(shorter)
        merged.append((left_load + right_load, longer))
    return sorted(merged, key=itemgetter(0), reverse=True)


def _build_manifest(
    documents: DataFrame, shards: int, group_col: str, groups_per_block: int
) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # This minimum block size ensures that at most a quarter of any set of groups counts as large.
    groups_per_block = max(groups_per_block, 8 * _GROUPS_PER_SHARD * shards)
    text_bytes = coalesce("text", lit("")).cast("binary")
    with ScratchSpace(documents.sparkSession) as scratch:
        doc_metadata = scratch.keep(
            documents.select(
                "doc_id",
                (length(text_bytes).cast("bigint") + 1).alias("size"),
                crc32(text_bytes).alias("text_crc32"),
                digest(group_col).alias("group"),
                digest("doc_id", "text", group_col).alias("key"),
                monotonically_increasing_id().alias("row"),
            )
        )
        groups = scratch.keep(
            doc_metadata.groupBy("group").agg(F.sum("size").alias("bytes"))
        )
        assignments = _assign_groups_to_shards(
            groups, shards, groups_per_block, scratch
        ).select("group", "shard")
        order_by = [asc_nulls_last("doc_id"), "key", "row"]
        numbered = with_positions(
            doc_metadata.join(assignments, "group"), "shard", order_by
        )
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "position AS slot", "key"
    )


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, groups_per_block: int, scratch: ScratchSpace
) -> DataFrame:
    """Add a `shard` column to a DataFrame with `group` and `bytes` columns."""
    num_groups, total_bytes = groups.agg(count("*"), zeroifnull(F.sum("bytes"))).first()
    num_blocks = max(1, math.ceil(num_groups / groups_per_block))
    is_large = (
        col("bytes") > total_bytes / (num_blocks * shards * _GROUPS_PER_SHARD)
    ) & (num_blocks > 1)
    large_groups = groups.filter(is_large).withColumn("shard", lit(0))
    loads = np.zeros(shards)
    if not large_groups.isEmpty():
        large_groups = _assign_groups_to_shards(
            large_groups.drop("shard"), shards, groups_per_block, scratch
        )
        for shard, load in large_groups.groupBy("shard").sum("bytes").collect():
            loads[shard] = load
    loads_per_byte = loads / max(total_bytes - loads.sum(), 1)

    def assign_block(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        block = block.select(["group", "bytes"]).sort_by("group")
        sizes = block["bytes"].to_pylist()
        # Rotate the shard ids per block so that ties do not always favour the same shard.
        shard_ids = np.roll(np.arange(shards, dtype=np.int32), key[0].as_py())
        assignments = shard_ids[
            partition_by_differencing(
                sizes, (loads_per_byte[shard_ids] * sum(sizes)).tolist()
            )
        ]
        return block.append_column("shard", pa.array(assignments))

    small_groups = groups.filter(~is_large).withColumn(
        "block", pmod(xxhash64("group"), lit(num_blocks))
    )
    assignments = small_groups.groupBy("block").applyInArrow(
        assign_block, "group binary, bytes long, shard int"
    )
    return scratch.keep(assignments.unionByName(large_groups))
