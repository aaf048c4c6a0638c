"""Run one training-data operator on a Parquet input and write the result to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm import (
    chat,
    language,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    sharding,
    similar_vectors,
    tokens,
    top_matches,
)
from farehouse.session import build_session


def languages(rows: DataFrame, labelled: str) -> DataFrame:
    """Add language predictions and spans using a model fit on a table of `text` and `lang`."""
    model = language.fit_language_model(rows.sparkSession.read.parquet(labelled))
    return language.identify_languages(rows, model)


def drop_near_duplicates(rows: DataFrame, min_percent: int = 75) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    settings = near_duplicates.Similarity(min_percent=min_percent)
    return near_duplicates.drop_near_duplicates(rows, settings)


def cut_repeats(rows: DataFrame, length: int = 400) -> DataFrame:
    """Add each text's repeated passages and the bytes that remain after removing them."""
    return repeated_passages.remove_repeated_passages(rows, length)


def sanitise(rows: DataFrame, max_share: float = 0.9) -> DataFrame:
    """Redact personal data from each text and record what was redacted."""
    redacted_df = personal_data.sanitise(rows, personal_data.Disclosure(max_share))
    return redacted_df.withColumn("text", redacted_df.sanitised).drop("sanitised")


def mix(rows: DataFrame, weights: str, budget: float = 1.0, seed: int = 0) -> DataFrame:
    """Downsample or upsample documents to match a table of `source` and `weight`."""
    weights_df = rows.sparkSession.read.parquet(weights)
    return mixing.apply_mix(
        rows, mixing.plan_mix(rows, weights_df, budget=budget, seed=seed)
    )


def encode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Add the tokens of each text using a tokenizer loaded from a JSON file."""
    return tokens.encode_documents(rows, tokens.load_vocabulary(tokenizer, "."))


def decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Add the text decoded from each row's `ids` using a tokenizer loaded from a JSON file."""
    return tokens.decode_documents(rows, tokens.load_vocabulary(tokenizer, "."))


def shard_manifest(rows: DataFrame, shards: int, group: str = "text") -> DataFrame:
    """Assign each document a shard and a slot, co-locating rows with the same `group` value."""
    return sharding.assign_shards(rows, shards, group)


def chat_examples(rows: DataFrame) -> DataFrame:
    """Build a training example for every assistant reply in the conversations."""
    return chat.build_training_examples(rows)


def group_vectors(rows: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Give each embedding its group of near duplicates."""
    return similar_vectors.near_duplicate_vectors(rows, min_cosine)


def search(rows: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """Find the top `k` embeddings by inner product for each row of the `queries` table."""
    return top_matches.top_inner_products(
        rows.sparkSession.read.parquet(queries), rows, k
    )


COMMANDS = (
    languages,
    drop_near_duplicates,
    cut_repeats,
    sanitise,
    mix,
    encode,
    decode,
    shard_manifest,
    chat_examples,
    group_vectors,
    search,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand for each of `COMMANDS`, with an option per parameter after `rows`."""
    parser = argparse.ArgumentParser(prog="farehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="the Parquet file or folder to read")
        subparser.add_argument("output", help="the new folder to write")
        _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, input_path, output_path = (
        options.pop(name) for name in ("command", "input", "output")
    )
    spark = spark or build_session(f"farehouse.llm {command.__name__}")
    command(spark.read.parquet(input_path), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
