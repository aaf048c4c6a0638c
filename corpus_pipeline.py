"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the document schema, including any extra columns. Every stage
supports empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from farehouse.llm.arrays import set_default_arrow_batch_size
from farehouse.llm.language import fit_language_model, filter_by_language
from farehouse.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from farehouse.llm.near_duplicates import drop_near_duplicates
from farehouse.llm.personal_data import sanitise
from farehouse.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, read_table
from farehouse.llm.tokens import encode_documents, load_vocabulary
from farehouse.sources.scratch import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the languages in `lang`.

    Documents whose text is null or contains no letters are dropped. Rows with no `lang` label are
    excluded from training but are still classified.
    """
    set_default_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of near duplicates and of repeated rows, keep one row: that with the smallest id."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and words that reveal them, leaving other rows unchanged."""
    set_default_arrow_batch_size(spark)
    packed_df = docs.select(struct("*").alias("row"), "text")
    redacted_row = (
        col("row")
        .withField("text", col("sanitised"))
        .withField("n_chars", length("sanitised").cast(docs.schema["n_chars"].dataType))
    )
    output_row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    return sanitise(packed_df).select(output_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and the SHA-256 hash of the decoded text for each document.

    Duplicates from upsampling are preserved. Null or empty text produces no tokens.
    """
    set_default_arrow_batch_size(spark)
    return encode_documents(
        docs, load_vocabulary(TOKENIZER_FILE), with_decoded=True
    ).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `sf_dir/documents.parquet`, writing each result and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))
