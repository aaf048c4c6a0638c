"""Queries that run each operator on a full table, given a session and a folder of `NAME.parquet`.

Queries return counts and digests instead of text, so two runs can be compared row by row. Each
constant ending in `_SQL` is the DuckDB equivalent of the function above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
    zeroifnull,
)

from farehouse.llm.identifiers import KINDS
from farehouse.llm.language import fit_language_model, identify_languages
from farehouse.llm.mixing import plan_mix, assign_cyclic_weights
from farehouse.llm.near_duplicates import near_duplicate_groups
from farehouse.llm.personal_data import sanitise
from farehouse.llm.repeated_passages import remove_repeated_passages
from farehouse.llm.sharding import assign_shards
from farehouse.llm.similar_vectors import near_duplicate_vectors
from farehouse.llm.tokens import encode_documents, load_vocabulary
from farehouse.llm.top_matches import top_inner_products

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its group and whether it is kept."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return encode_documents(
        documents, load_vocabulary(TOKENIZER_FILE), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a weighted data mix the same size as the corpus."""
    documents = read_table(spark, folder, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)).drop(
        "source", "key"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all redactions."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return sanitise(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 inner-product matches among all vectors for each id divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_inner_products(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, co-locating identical texts.

    Adding a shard requires a full rebalance of byte-balanced shards, so `grown_shard` is null.
    """
    return (
        assign_shards(read_table(spark, folder, "documents"), shards=8)
        .select(
            "doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"
        )
        .withColumn("grown_shard", lit(None).cast("int"))
    )


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte passages and return per-document counts and an output digest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    size = zeroifnull(octet_length("text")).cast("bigint")
    return remove_repeated_passages(documents).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
