"""Tests for language identification, using held-out accuracy and a brute-force reference."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from farehouse.llm import queries
from farehouse.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.plans import get_explain_plan

ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}


def generate_language_text(lang, num_words, seed=99):
    return generate_text(seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 400, n), lang)
        for lang in ALPHABETS
        for n in range(5)
    ]
    rows += [
        (7, generate_language_text("aa", 900), "aa"),
        (8, None, "dd"),
        (9, generate_language_text("bb", 5000), None),
    ]
    return fit_language_model(with_conflicting_columns(make_documents_df(spark, rows)))


def predict_languages(spark, model, *texts):
    input_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None, None) for text in texts])
    )
    return identify_languages(input_df, model).collect()


def test_held_out_accuracy(spark, sample, duck):
    true_labels = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "aa" for n in range(40)]
    rows = [
        (n, generate_language_text("aa" if label == "aa" else "bb", 50), label)
        for n, label in enumerate(labels)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"aa"}


def test_detects_spans_in_mixed_language_text(spark, model):
    parts = [
        generate_language_text("aa", 30),
        generate_language_text("bb", 90),
        generate_language_text("cc", 1),
    ]
    text = "😀 İ. " + ", ".join(parts) + "!"
    (row,) = predict_languages(spark, model, text)
    assert [span.lang for span in row.spans] == ["aa", "bb", "cc"]
    assert [text[span.start : span.end] for span in row.spans] == [
        f"İ. {parts[0]}",
        *parts[1:],
    ]
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.75, abs=0.05)


def test_short_foreign_word_does_not_split_span(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        f"{generate_language_text('aa', 20)} kij {generate_language_text('aa', 20)}",
    )
    assert [span.lang for span in row.spans] == ["aa"]


def test_edge_case_rows(spark, model):
    assert model.languages[0] == "aa" and sorted(model.languages) == ["aa", "bb", "cc"]
    texts = (
        None,
        "",
        "12 + 3!",
        "́",
        "漢字",
        generate_language_text("bb", 150_000),
        "ба́ба",
        "ба́ба",
    )
    actual = [
        (row.lang_pred, row.score, len(row.spans))
        for row in predict_languages(spark, model, *texts)
    ]
    assert actual == [
        *[("und", 0, 0)] * 4,
        ("aa", 0, 1),
        ("bb", 1, 1),
        ("cc", 1, 1),
        ("cc", 1, 1),
    ]


def test_filter_returns_matching_rows_unchanged_without_shuffle(spark, model):
    texts = [
        generate_language_text("aa", 9),
        generate_language_text("bb", 9),
        "漢字",
        "42",
        None,
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    filtered_df = filter_by_language(input_df, model)
    assert_same_rows(filtered_df, input_df.filter(col("doc_id") < 2))
    assert "Exchange" not in get_explain_plan(filtered_df)
    assert [
        row.doc_id
        for row in filter_by_language(input_df, model, languages=["bb"]).collect()
    ] == [1]


def test_empty_training_or_prediction_input(spark, model):
    assert predict_languages(spark, model) == []
    assert [row.lang_pred for row in predict_languages(spark, model, None)] == ["und"]
    (row,) = predict_languages(
        spark, fit_language_model(make_documents_df(spark, [])), "some words"
    )
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


@pytest.mark.parametrize("penalty", [0.0, 1.0, 4.0])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 7, 40)
    scores = rng.integers(-4, 4, (lengths.sum(), 3)).astype(np.float32)
    split_indices = np.cumsum(lengths)[:-1]
    decoded_paths = np.split(viterbi_decode(scores, lengths, penalty), split_indices)

    def score_path(emissions, labels):
        return sum(map(np.take, emissions, labels)) - penalty * np.count_nonzero(
            np.diff(labels)
        )

    for emissions, labels in zip(np.split(scores, split_indices), decoded_paths):
        all_paths = product(range(3), repeat=len(emissions))
        assert score_path(emissions, labels) == max(
            score_path(emissions, path) for path in all_paths
        )
