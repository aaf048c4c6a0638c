"""Tests for sharding: balanced sizes, co-located duplicates and contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    *[(4, "é😀")] * 3,
    (None, "no id"),
    (5, LONG_TEXT),
]


def check_manifest_and_get_shard_sizes(manifest_df, documents):
    """Validate the manifest against the documents and return shard sizes in bytes, ascending."""
    rows = manifest_df.collect()
    text_by_id = dict(documents)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({(text_by_id[row.doc_id], row.shard) for row in rows}) == len(
        set(text_by_id.values())
    )
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return sorted(
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    )


def test_sample_shards_are_balanced(spark, sample, duck):
    documents = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    shard_sizes = check_manifest_and_get_shard_sizes(
        queries.document_shards(spark, sample), documents
    )
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 8


@pytest.mark.parametrize("hot_copies", [300, 1500])
def test_blocks_compensate_for_skewed_groups(spark, hot_copies):
    rng = random.Random(0)
    texts = [f"{n:x<{rng.randint(5, 400)}}" for n in range(3000)]
    documents = list(enumerate([*texts, *["h" * 200] * hot_copies, *["w" * 200] * 150]))
    shard_sizes = check_manifest_and_get_shard_sizes(
        assign_shards(make_documents_df(spark, documents), 8, groups_per_block=300),
        documents,
    )
    if hot_copies * 201 > sum(shard_sizes) / 8:
        assert shard_sizes.pop() == hot_copies * 201
    assert shard_sizes[-1] - shard_sizes[0] < 0.002 * shard_sizes[0]


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    input_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    manifest_df = assign_shards(input_df, 3)
    assert check_manifest_and_get_shard_sizes(manifest_df, EDGE_CASE_ROWS) == [
        9,
        21,
        2_000_001,
    ]
    write_shards(input_df, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("shard", "slot"), input_df.drop("shard", "slot"))
    assert_same_rows(
        *(df.select("doc_id", "shard", "slot") for df in (written_df, manifest_df))
    )


def test_empty_input_returns_empty_manifest(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []


@pytest.mark.parametrize("seed", range(10))
def test_two_shard_imbalance_matches_karmarkar_karp_residual(seed):
    sizes = random.Random(seed).sample(range(1, 10**6), 5 + 3 * seed)
    shard_sizes = np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert abs(shard_sizes[0] - shard_sizes[1]) == remaining[0]
