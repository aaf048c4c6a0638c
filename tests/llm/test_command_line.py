"""Tests for running operators from the CLI. The email address used here is synthetic."""

from __future__ import annotations

import os

import pytest

from farehouse.llm.__main__ import main
from tests.llm.corpus import make_documents_df


def test_commands_can_be_chained(spark, tmp_path):
    tokenizer_args = ["--tokenizer", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"]
    make_documents_df(spark, [(1, "Write to me@example.org")]).write.parquet(
        f"{tmp_path}/0"
    )
    commands = [
        ("sanitise", "--max-share", "0.5"),
        ("encode", *tokenizer_args),
        ("decode", *tokenizer_args),
    ]
    for step, (command, *options) in enumerate(commands):
        main([command, f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}", *options], spark)
    (row,) = spark.read.parquet(f"{tmp_path}/3").collect()
    assert row.text == row.decoded == "Write to [EMAIL]"


@pytest.mark.parametrize(
    "line", ["mix in out", "shard-manifest in out --shards many", "other"]
)
def test_invalid_arguments_fail_fast(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
