"""Tests for near-duplicate detection against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import near_duplicates, queries
from farehouse.llm.links import by_tile
from farehouse.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from farehouse.llm.shingles import intersection_sizes, min_max_signatures, shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    least_id,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.plans import split_join_keys

LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [None, None, "", " \t\n", "One two", "one\x0bTWO ", "one two three", "É", "é"]
    ),
    (20, "no\xa0break"),
    (21, "no break"),
    (30, LONG_TEXT),
    (31, LONG_TEXT + " and more"),
    *[(40, generate_text(2, 50))] * 3,
    (None, generate_text(2, 50)),
    (None, generate_text(3, 50)),
    (None, generate_text(3, 51)),
    (50, generate_text(4, 50)),
    (50, generate_text(5, 50)),
    # Sharing 3 of 4 shingles meets the Jaccard threshold exactly; 74 of 99 falls just short.
    (60, generate_text(6, 7)),
    (61, generate_text(6, 8)),
    (70, generate_text(7, 78)),
    (71, generate_text(7, 103)),
]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows):
    doc_shingles = [shingles(text) for _, text in rows]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    )
    roots = [
        least_id(rows[node][0] for node in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return [
        (id_, len(shingle_set), root, id_ == root)
        for (id_, _), shingle_set, root in zip(rows, doc_shingles, roots)
    ]


def test_sample_matches_reference_sql(spark, sample, duck):
    expected = duck.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert_same_rows(queries.near_duplicate_documents(spark, sample), expected)


def test_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(EDGE_CASE_ROWS))


def test_large_buckets_produce_no_false_positives_or_negatives(spark):
    rng = random.Random(0)
    base_words = generate_words(8, 120)
    texts = []
    for variant in range(120):
        edited_words = list(base_words)
        for position in rng.sample(range(0, 120, 10), 4):
            edited_words[position] = f"edit{variant % 3}"
        texts.append(" ".join(edited_words))
    texts += [
        f"{generate_text(9, 60)} {generate_text(100 + n, 6 + n // 3)}"
        for n in range(90)
    ]
    texts += [
        " ".join(generate_words(10, 400)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), Similarity(sets_per_part=16)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows))


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    copies = [f"{generate_text(11, 100)} copy{n}" for n in range(400)]
    near_misses = [f"{generate_text(11, 100)} {generate_text(12, 40)}"]
    templated_texts = [
        f"{generate_text(12, 100)} {generate_text(1000 + n, 20)}" for n in range(400)
    ]
    rows = list(enumerate(copies + near_misses + templated_texts))
    replication_counts = []

    def by_tile_spy(members, group):
        replication_counts.extend(
            row.parts for row in members.select("parts").collect()
        )
        return by_tile(members, group)

    monkeypatch.setattr(near_duplicates, "by_tile", by_tile_spy)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), Similarity(sets_per_part=10)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows))
    assert 0 < sum(replication_counts) < 32 * len(rows)


def test_component_id_join_splits_skewed_group_across_tasks(spark):
    base_text = generate_text(13, 60)
    rows = [
        (n, generate_text(2000 + n, 8) if n % 3 else f"{base_text} copy{n}")
        for n in range(3000)
    ]
    with split_join_keys(spark) as skew_join_keys:
        groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    assert "root" in skew_join_keys[-1]
    expected = [(n, n if n % 3 else 0) for n, _ in rows]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    input_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected_ids = [0, 1, 2, 3, 4, 6, 7, 8, 20, 21, 30, 40, None, 50, 50, 60, 70, 71]
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(id_, "extra") for id_ in expected_ids],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert near_duplicate_groups(make_documents_df(spark, rows)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = [
        text
        for seed in range(300)
        for text in (generate_text(seed, 64), generate_text(seed, 104))
    ]
    signatures = min_max_signatures(*shingle_sets(pa.array(texts), 5), 64)
    for matches in np.hsplit(signatures[::2] == signatures[1::2], 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.015)
        assert matches.mean(axis=1).var() < 1.25 * 0.6 * 0.4 / 64


def test_intersection_sizes_of_large_sets():
    texts = [generate_text(1, 9000), generate_text(1, 10_000), generate_text(2, 10), ""]
    sizes = intersection_sizes(*shingle_sets(pa.array(texts), 5))
    for (i, a), (j, b) in combinations(enumerate(map(shingles, texts)), 2):
        assert sizes[i, j] == len(a & b)
