"""Tests for repeated passage removal against a brute-force, sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.repeated_passages import remove_repeated_passages
from farehouse.llm.suffix_buckets import bucket_pointers
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def brute_force_remove_passages(texts, min_length):
    """Yield the removed byte ranges and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        )

    counts = Counter(
        window_hash for data in encoded_texts for window_hash in hash_windows(data)
    )
    for data in encoded_texts:
        keep_mask = bytearray(b"\1" * len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        yield [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


def assert_matches_brute_force(spark, texts, min_length, **options):
    input_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None, None) for text in texts])
    )
    result_df = remove_repeated_passages(input_df, min_length, **options)
    assert result_df.columns == input_df.columns
    rows = [
        (row.text, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert_same_rows(
        rows,
        [
            (text, *expected)
            for text, expected in zip(
                texts, brute_force_remove_passages(texts, min_length)
            )
        ],
    )


def test_sample_matches_brute_force(spark, sample, duck):
    ids, texts = zip(*duck.sql("SELECT doc_id, text FROM documents").fetchall())
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            id_,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for id_, size, (removed_spans, kept_bytes) in zip(
            ids, sizes, brute_force_remove_passages(texts, 400)
        )
    ]
    assert_same_rows(queries.repeated_passage_digests(spark, sample), expected)


def test_edge_case_rows(spark):
    at_threshold, too_short, split_passage, inner_repeat = (
        generate_text(seed, 100)[:400] for seed in range(4)
    )
    long_text = generate_text(5, 40_000)
    texts = [
        *(None, None, "", "short", "short", *[generate_text(6, 100)] * 2),
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"1{too_short[1:]}2",
            f"3{too_short[1:]}4",
        ),
        *(
            split_passage,
            generate_text(7, 80) + split_passage[:200],
            split_passage[200:] + generate_text(8, 80),
        ),
        *(f"é{inner_repeat}ä©{inner_repeat}ö", "a" * 400, "b" * 401, "xyz" * 50_000),
        *(long_text, f"{long_text[30_000:140_000]}!{long_text[140_001:150_000]}"),
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_frequent_passage_is_refined_across_tasks(spark):
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(1 + n % 170, 50)} {passage} {generate_text(1000 + n % 230, 50)}"
        for n in range(300)
    ]
    texts += [
        f"{generate_text(2000 + n % 90, 30)}{passage[:330]}{generate_text(3000 + n, 30)}"
        for n in range(100)
    ]
    assert_matches_brute_force(
        spark, [*texts, *texts[:1] * 100], 400, bytes_per_task=8000
    )


@pytest.mark.parametrize("length", [16, 21])
def test_binary_alphabet_with_large_buckets_and_random_repeats(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(0, 12 * length))) for _ in range(200)
    ]
    assert_matches_brute_force(spark, texts, length, bytes_per_task=3000)


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("depth", [3, 8, 13, 50])
def test_bucket_pointers_order_suffixes_lexicographically(depth):
    data = b"".join(random.Random(depth).choices([b"\0", b"\xff", b"ab" * 20], k=300))
    pointers = bucket_pointers(
        np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1), depth
    )
    pairs = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
