"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.proximity_graph import (
    NO_NEIGHBOUR,
    build_graph,
    greedy_search,
    robust_prune,
)
from farehouse.llm.similar_vectors import (
    GraphSettings,
    LowRecallError,
    near_duplicate_vectors,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    find_connected_components,
    make_embeddings_df,
    with_conflicting_columns,
)
from tests.plans import split_join_keys


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_similarity_groups(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    groups = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    return [
        (n, adjacency[n].sum(), min(group), n == min(group))
        for n, group in enumerate(groups)
    ]


def generate_clustered_vectors(cluster_sizes, noise):
    rng = np.random.default_rng(0)
    centres = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return rng.permutation(centres + noise * rng.normal(size=centres.shape))


def test_sample_matches_brute_force(spark, sample, duck):
    rows = duck.sql("SELECT embedding FROM embeddings ORDER BY vec_id").fetchall()
    result_df = queries.near_duplicate_embeddings(spark, sample).drop("audited_recall")
    assert_same_rows(
        result_df, brute_force_similarity_groups(np.array([row[0] for row in rows]))
    )


def test_skewed_cluster_is_split_without_losing_edges(spark):
    vectors = generate_clustered_vectors([400, 40, *[3] * 50, *[1] * 600], noise=0.1)
    settings = GraphSettings(shard_rows=200, part_rows=150)
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors)), settings=settings
    )
    assert_same_rows(
        result_df.drop("audited_recall"), brute_force_similarity_groups(vectors)
    )


def test_large_cluster_id_is_assigned_with_skew_join(spark):
    vectors = generate_clustered_vectors([400, *[1] * 800], noise=0.1)
    with split_join_keys(spark) as skew_keys_by_step:
        result_df = near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors))
        )
    assert "root" in skew_keys_by_step[-1]
    assert_same_rows(
        result_df.drop("audited_recall"), brute_force_similarity_groups(vectors)
    )


def test_recall_audit_widens_search_when_edges_near_threshold_are_missed(spark):
    vectors = generate_clustered_vectors([4] * 250, noise=0.33)
    input_df = make_embeddings_df(spark, enumerate(vectors))
    with pytest.raises(LowRecallError):
        near_duplicate_vectors(
            input_df, settings=GraphSettings(overlap=1, shard_rows=50, attempts=1)
        )
    result_df = near_duplicate_vectors(
        input_df, settings=GraphSettings(overlap=1, shard_rows=50)
    )
    rows = sorted(result_df.collect())
    degrees = np.array(rows)[:, 1]
    expected_degrees = np.array(brute_force_similarity_groups(vectors))[:, 1]
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() >= rows[0].audited_recall >= 0.95


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [np.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1, 0])] * 2,
        (21, [1e200, 0, 0]),
        (None, [1e-200]),
        (22, [0.91, np.sqrt(1 - 0.91**2)]),
        (23, [0.89, -np.sqrt(1 - 0.89**2)]),
        (None, [-1, 0]),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    expected_duplicates = [
        (vec_id, 4, 20, vec_id == 20) for vec_id in (20, 20, 21, None, 22)
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, None)
    ]
    assert_same_rows(
        result_df.drop("audited_recall"), expected_duplicates + expected_singletons
    )


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]])
def test_handles_empty_or_single_row_input(spark, rows):
    result_df = near_duplicate_vectors(make_embeddings_df(spark, rows))
    assert_same_rows(result_df, [(1, 0, 1, True, 1.0)] * len(rows))


def test_robust_prune_drops_candidate_occluded_by_selected_neighbour():
    angles = np.array([0, 0.2, 0.25, -0.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(vectors, np.tile(np.arange(4), (4, 1)), 3, 1.2)[0].tolist() == [
        1,
        3,
        NO_NEIGHBOUR,
    ]


def test_greedy_search_from_medoid_escapes_dense_cluster():
    vectors = l2_normalize(
        generate_clustered_vectors([500, *[1] * 1000], noise=0.1)
    ).astype(np.float32)
    nearest = greedy_search(vectors, build_graph(vectors, 24, 1.2), vectors, beam=12)[
        :, 0
    ]
    assert np.mean(np.einsum("ij,ij->i", vectors, vectors[nearest]) > 0.9) > 0.95
