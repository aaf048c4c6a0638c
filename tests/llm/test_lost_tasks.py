"""Tests that operators which number or sample rows are deterministic under task retries."""

from __future__ import annotations

import pytest

from farehouse.llm.mixing import plan_mix, assign_cyclic_weights
from farehouse.llm.near_duplicates import near_duplicate_groups
from farehouse.llm.sharding import assign_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text
from tests.stopping import fail_each_task_once

OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "mixing": lambda df: plan_mix(df, assign_cyclic_weights(df, (3, 1))),
    "sharding": lambda df: assign_shards(df, 4),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    rows = [
        (n, generate_text(n % 25, 30 + n % 3), "en", f"source {n % 2}")
        for n in range(100)
    ]
    input_df = make_documents_df(spark, rows).coalesce(2)
    assert_same_rows(operator(fail_each_task_once(input_df)), operator(input_df))
