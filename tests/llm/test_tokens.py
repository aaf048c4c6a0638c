"""Tests for token encoding and decoding: parity with the tokenizers library and round trips."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from farehouse.llm import queries
from farehouse.llm.tokens import decode_documents, encode_documents, load_vocabulary
from farehouse.llm.transducers import Encoder, decode_stream, sufficient_lookahead
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.plans import get_explain_plan

TEXT_FRAGMENTS = [
    *"abe .,'<|1٣ \t\n\r\x00\x1c\x85\xa0 　́‍İΣßǅéя漢😀",
    *(
        "   ",
        "'s",
        "'LL",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 20_001,
        "!?" * 5000,
        generate_text(1, 60_000),
    ),
    generate_text(2, 6000, "etaoinshr").replace(" ", ""),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40))
        for seed in range(400)
    ),
]


def load_reference_tokenizer(file_name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_matches_reference_tokenizer_without_shuffle(spark, sample, duck):
    tokenizer = load_reference_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in duck.sql("SELECT doc_id, text FROM documents").fetchall():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    result_df = queries.token_digests(spark, sample)
    assert (
        "Exchange" not in get_explain_plan(result_df)
        and get_explain_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    tokenizer = load_reference_tokenizer(name)
    vocabulary = load_vocabulary(name)
    input_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    rows = decode_documents(
        encode_documents(input_df.coalesce(2), vocabulary), vocabulary
    ).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        assert row.decoded == (row.text or "") or name.startswith("word")


def test_handles_empty_input_and_unknown_token_ids(spark):
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    assert encode_documents(make_documents_df(spark, []), vocabulary).collect() == []
    input_df = spark.sql("VALUES (array(64, NULL, -5, 99999, 65)), (NULL)").toDF("ids")
    decoded_df = decode_documents(input_df, vocabulary).select(col("decoded"))
    assert_same_rows(decoded_df, [("ab",), ("",)])


def test_lookahead_for_chain_of_overlapping_merges():
    merges = [(n - 1, n, 100 + n) for n in range(9, 0, -1)]
    assert sufficient_lookahead(merges) == 9
    assert sufficient_lookahead(merges[::-1]) == 1
    with pytest.raises(ValueError):
        sufficient_lookahead([(5, 0, 6), (0, 1, 5)])


@pytest.mark.parametrize("seed", range(30))
def test_streaming_with_minimum_window_matches_whole_word_encoding(seed):
    rng = random.Random(seed)
    token_lengths = [1, 1, 1]
    merge_ranks = {}
    while len(merge_ranks) < 2 + seed:
        pair = tuple(min(rng.choices(range(len(token_lengths)), k=2)) for _ in "lr")
        if pair not in merge_ranks:
            merge_ranks[pair] = len(merge_ranks)
            token_lengths.append(token_lengths[pair[0]] + token_lengths[pair[1]])
    lookahead = sufficient_lookahead(
        [(*pair, 3 + rank) for pair, rank in merge_ranks.items()]
    )
    symbol_ids = {"a": 0, "b": 1, "c": 2}
    merged_ids = range(3, len(token_lengths))
    ranks_by_left = [
        {b: rank for (a, b), rank in merge_ranks.items() if a == left}
        for left in range(len(token_lengths))
    ]
    encoder = Encoder(
        ranks_by_left,
        merged_ids,
        symbol_ids,
        symbol_ids,
        token_lengths,
        lookahead,
        lookahead + max(token_lengths),
    )
    word = "".join(rng.choices("aaabbc", k=2000))
    assert list(encoder.stream(word)) == encoder.merged(
        [symbol_ids[letter] for letter in word]
    )


def test_decode_stream_buffers_only_incomplete_utf8_sequences():
    token_bytes = {1: b"a\xe2", 2: b"\x82", 3: b"\xacb"}
    assert list(decode_stream([[1], [2], [3], [1]], token_bytes)) == [
        "a",
        "",
        "€b",
        "a",
        "�",
    ]
