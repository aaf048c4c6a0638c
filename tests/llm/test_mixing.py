"""Tests for source mixing: target sizes, sample balance and inclusion probabilities."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.mixing import (
    apply_mix,
    run_flight_phase,
    plan_mix,
    assign_cyclic_weights,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns


def build_mix_plan(df, **options):
    return plan_mix(df, assign_cyclic_weights(df, (5, 2, 1)), **options)


def assert_balanced(rows_by_source):
    for rows in rows_by_source:
        source_size = rows[0].source_size
        target = rows[0].target
        assert source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        sampling_rate = target / source_size if source_size else 0
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 2
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3 for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)


def group_by_source(rows, get_source):
    groups = defaultdict(list)
    for row in rows:
        groups[get_source(row)].append(row)
    return groups.values()


def test_sample_mix_is_balanced(spark, sample, duck):
    source_by_doc_id = dict(duck.sql("SELECT doc_id, source FROM documents").fetchall())
    rows = queries.source_mix(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(source_by_doc_id)
    groups = group_by_source(rows, lambda row: source_by_doc_id[row.doc_id])
    assert sum(group[0].target for group in groups) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert_balanced(groups)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 60, "b": 500, "é": 300, None: 130}
    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes.items())
    ]
    targets_df = build_mix_plan(make_documents_df(spark, rows)).select(
        "source", "target"
    )
    # "Z" hits its cap immediately, and "a" only after Z's excess is redistributed.
    # The remaining 790 words are split 1:5:2.
    assert_same_rows(
        targets_df, [("Z", 30), ("a", 180), ("b", 98.75), ("é", 493.75), (None, 197.5)]
    )


def test_block_sampling_of_skewed_source_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 300), "en", rng.choice("abbbbc")) for n in range(900)
    ]
    plan_rows = build_mix_plan(
        make_documents_df(spark, rows), rows_per_block=20
    ).collect()
    assert len(plan_rows) == len(rows)
    assert_balanced(group_by_source(plan_rows, lambda row: row.source))
    assert_same_rows(
        build_mix_plan(
            make_documents_df(spark, rows[::-1]).repartition(3), rows_per_block=20
        ),
        plan_rows,
    )


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    rows = [
        *[(1, "the same row", "en", "a")] * 40,
        *[(None, "no id", None, None)] * 7,
        (2, None, "en", "b"),
        (3, "", "en", "b"),
        (4, "w\x0b" * 300_000, "en", "c"),
        (4, "one\xa0word", "en", "c"),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    plan_df = build_mix_plan(input_df)
    plan_rows = plan_df.collect()
    assert Counter(row.size for row in plan_rows) == {
        3: 40,
        2: 7,
        0: 2,
        300_000: 1,
        1: 1,
    }
    assert_balanced(group_by_source(plan_rows, lambda row: row.source))
    mixed_df = apply_mix(input_df, plan_df)
    assert mixed_df.dtypes == input_df.dtypes
    expected = [
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert apply_mix(empty_df, build_mix_plan(empty_df)).collect() == []


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(size=12)
    sizes = np.array([5, 5, 5, 0, 900, 3, 40, 41, 7, 7, 120, 1])
    draws = np.array([run_flight_phase(probabilities, sizes, rng) for _ in range(4000)])
    assert np.allclose(draws.sum(axis=1), probabilities.sum())
    assert np.allclose(draws @ sizes, probabilities @ sizes)
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() <= 2
    assert np.allclose(draws.mean(axis=0), probabilities, atol=0.03)
