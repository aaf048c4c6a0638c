"""Tests for formatting and parsing conversations. All turns defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from farehouse.llm.chat import (
    audit_formatting,
    summarise_examples,
    build_training_examples,
    parse_turns,
)
from farehouse.llm.queries import read_table
from farehouse.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.plans import get_explain_plan

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        yield conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


def run_formatting_audit(conversations_df):
    return audit_formatting(conversations_df).drop("formatted_chars")


def test_sample_round_trips_without_python_udfs(spark, sample, duck):
    audit_df = run_formatting_audit(read_table(spark, sample, "conversations"))
    assert not any(
        node in get_explain_plan(audit_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert_same_rows(
        audit_df, compute_expected_digests(duck.sql("FROM conversations").fetchall())
    )


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    turns = list(zip(["user", "assistant"] * 3, ["Hi", "1 < 2", "😀", "Yes", "Bye"]))
    input_df = create_local_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], COLUMNS
    )
    examples_df = build_training_examples(input_df)
    first, second = sorted(
        examples_df.withColumn("turns", parse_turns(examples_df.text)).collect()
    )
    assert first.text == "<turn user>\nHi</turn>\n<turn assistant>\n1 &lt; 2</turn>\n"
    assert (
        second.text.startswith(first.text)
        and list(map(tuple, second.turns)) == turns[:4]
    )
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == ["1 &lt; 2", "Yes"]


def test_edge_case_rows_and_control_strings_round_trip(spark):
    fragments = [
        *"<>&;\n\\é😀",
        "</turn>\n",
        "<turn assistant>\n",
        "&lt;",
        "&amp;",
        "lt",
        "### User:",
    ]
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        *(
            (1, n, rng.choice(["assistant", "user", random_text()]), random_text())
            for n in range(300)
        ),
        *[
            (2, None, "assistant", "last"),
            (2, 5, None, None),
            (2, 5, "assistant", None),
        ],
        *[(3, 0, "assistant", "again")] * 2,
        *[(4, 0, "user", "never answered"), (None, 0, "assistant", "no id")],
        *[(5, 0, "user", "long " * 300_000), (5, 1, "assistant", "<" * 100_000)],
    ]
    rng.shuffle(rows)
    input_df = with_conflicting_columns(create_local_df(spark, rows, COLUMNS))
    assert_same_rows(run_formatting_audit(input_df), compute_expected_digests(rows))


@pytest.mark.parametrize("examples_per_run", [1, 2, 3, 100])
def test_results_are_independent_of_examples_per_run(spark, examples_per_run):
    roles = ["user", "assistant"]
    rows = [
        (size, n, roles[n % 2], f"turn {n}")
        for size in range(1, 9)
        for n in range(size)
    ]
    input_df = create_local_df(spark, rows, COLUMNS)
    examples_df = build_training_examples(input_df, True, examples_per_run)
    assert_same_rows(examples_df, build_training_examples(input_df, True).collect())
    assert_same_rows(
        audit_formatting(input_df, examples_per_run),
        summarise_examples(examples_df).collect(),
    )


def test_empty_input(spark):
    assert run_formatting_audit(create_local_df(spark, [], COLUMNS)).collect() == []
