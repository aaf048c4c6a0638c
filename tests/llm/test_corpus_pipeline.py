"""Tests for the five pipeline stages, in isolation and end to end. Addresses here are synthetic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from farehouse.llm import queries
from farehouse.llm.identifiers import find_identifiers
from farehouse.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, sample, duck):
    stage_dfs = [queries.read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed, encoded = (
        sorted(df.collect()) for df in stage_dfs
    )

    assert set(filtered) <= set(raw) and len(filtered) > 0.98 * len(raw)

    duck.sql("DROP VIEW documents")
    duck.register("documents", stage_dfs[1].toArrow())
    canonical_ids = {
        row[2] for row in duck.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    }
    assert deduplicated == [row for row in filtered if row.doc_id in canonical_ids]

    for before, after in zip(deduplicated, redacted, strict=True):
        assert (before != after) == any(find_identifiers(before.text))
        assert not any(find_identifiers(after.text)) and after.n_chars == len(
            after.text
        )

    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_each_stage_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = [
        *[(1, None), (2, ""), (3, "1234"), (None, generate_text(1, 30), None, None)],
        *[(4, f"{generate_text(2, 30)} someone@example.org")] * 2,
        (5, generate_text(3, 100_000)),
    ]
    input_df = materialize(with_conflicting_columns(make_documents_df(spark, rows)))
    *cleaned_dfs, encoded_df = (
        stage(spark, input_df, "unused") for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == input_df.dtypes for df in cleaned_dfs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in cleaned_dfs)
    assert Counter(row.doc_id for row in filtered) == {None: 1, 4: 2, 5: 1}
    assert Counter(row.doc_id for row in deduplicated) == dict.fromkeys(
        [1, 2, 3, None, 4, 5], 1
    )
    assert [row.text[-8:] for row in redacted if row.doc_id == 4] == [" [EMAIL]"] * 2
    assert [(row.spans, row.sanitised, row.row) for row in redacted] == [
        ("extra",) * 3
    ] * len(rows)
    assert sum(row.source is None for row in mixed) == 3
    assert encoded_df.filter(col("n_tokens") > 0).count() == 5


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
