"""Builders for small test corpora. All texts, addresses and numbers in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.session import create_local_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node root size count copies shard slot spans score ids decoded kept removed sanitised "
    "terms runs vector cell rank group position result end marked n_turns odd.name"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with optional lang and source."""
    with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return create_local_df(spark, with_lengths, DOCUMENT_COLUMNS)


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    records = [
        (id_, v if v is None else [x if x is None else float(x) for x in v])
        for id_, v in rows
    ]
    return spark.createDataFrame(
        records, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[Hashable]:
    """Return each node's connected component as a set of node indices."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def least_id(ids: Iterable[int | None]) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)
