"""Tests that Arrow batch size is bounded and does not affect results."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import rpad

from farehouse.llm import queries
from farehouse.llm.arrays import BATCH_BYTES_SETTING, set_default_arrow_batch_size
from farehouse.session import session_settings
from tests.comparing import assert_same_rows


def test_default_batch_size_limits_bytes_for_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    session = spark.newSession()
    set_default_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).select(rpad("id", 100_000, "x"))
    sizes = [
        row.bytes
        for row in texts_df.mapInArrow(measure_batch_sizes, "bytes bigint").collect()
    ]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 5 << 20


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_embeddings,
        queries.nearest_embeddings,
        queries.repeated_passage_digests,
    ],
)
def test_results_are_unchanged_when_groups_span_batches(spark, sample, query):
    expected = query(spark, sample).collect()
    with session_settings(spark, {BATCH_BYTES_SETTING: "8k"}):
        assert_same_rows(query(spark, sample), expected)
