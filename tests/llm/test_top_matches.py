"""Tests for top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farehouse.llm import queries, top_matches
from farehouse.llm.top_matches import JoinSettings, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns


def brute_force_top_k(query_rows, candidate_rows, k):
    def quantized_inner_product(left, right):
        score = sum(
            math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)
        )
        return min(score, 2**63 - 1)

    for query_id, query in query_rows:
        ranked = sorted(
            (-quantized_inner_product(query, vector), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_matches_reference_sql(spark, sample, duck):
    result_df = queries.nearest_embeddings(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, duck.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall())


def test_bounds_prune_most_cells_of_clustered_vectors_without_losing_matches(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centres = np.repeat(np.vstack([np.eye(6), -np.eye(6)]), [600, *[100] * 11], axis=0)
    rows = list(
        enumerate(rng.permutation(centres + 0.004 * rng.normal(size=centres.shape)))
    )
    captured_bounds = []
    compute_bounds = top_matches._replication_bounds

    def capture_bounds(*summaries):
        captured_bounds.append(compute_bounds(*summaries))
        return captured_bounds[0]

    monkeypatch.setattr(top_matches, "_replication_bounds", capture_bounds)
    settings = JoinSettings(queries_per_task=12, candidates_per_task=150)
    queries_df = make_embeddings_df(spark, rows[::10])
    candidates_df = make_embeddings_df(spark, rows)
    result_df = top_inner_products(queries_df, candidates_df, 5, settings=settings)
    assert_same_rows(result_df, brute_force_top_k(rows[::10], rows, 5))
    assert np.mean(captured_bounds[0] > 0.5) > 0.5


def test_handles_widely_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.normal(size=(1500, 2)) * rng.lognormal(size=(1500, 1))))
    settings = JoinSettings(queries_per_task=10, candidates_per_task=400)
    queries_df = make_embeddings_df(spark, rows[::20])
    candidates_df = make_embeddings_df(spark, rows)
    result_df = top_inner_products(queries_df, candidates_df, 10, settings=settings)
    assert_same_rows(result_df, brute_force_top_k(rows[::20], rows, 10))


@pytest.mark.parametrize("k", [3, 50])
def test_handles_edge_case_vectors(spark, k):
    valid_rows = [
        *((n, [0.5, -0.0001]) for n in range(8)),
        *[(10, [1, 1])] * 5,
        *[
            (11, [0, 0]),
            (12, []),
            (13, [1]),
            (14, [0, 1, 2]),
            (-15, [123456.789, 987654.321]),
        ],
    ]
    invalid_rows = [
        (20, None),
        (21, [1, None]),
        (22, [np.nan]),
        (23, [np.inf]),
        (24, [1e30]),
    ]
    input_df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid_rows, *invalid_rows, (None, [9, 9])])
    )
    assert_same_rows(
        top_inner_products(input_df, input_df, k),
        brute_force_top_k(valid_rows, valid_rows, k),
    )


def test_returns_no_rows_for_empty_inputs_or_only_self_match(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1, 2])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 3).collect() == []
