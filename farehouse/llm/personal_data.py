"""Redact personal data (PII) and the terms that could indirectly disclose it.

The protected entities are the identifiers found in the corpus. An entity `c` has information
content `-log p(c)`, of which a word `t` discloses the pointwise mutual information (PMI)
`log p(c, t) / (p(c) p(t))` (Sánchez and Batet, "C-sanitized: a privacy model for document redaction
and sanitization", 2016). Probabilities are relative document frequencies, and `p(c, t)` counts
documents where the word is in the entity's context window. In those documents, every occurrence of
a word that reaches the disclosure threshold is generalised to its prefix (stem). If the stem also
reaches the threshold, the word is removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log,
    struct,
)

from farehouse.llm.arrays import (
    unique_per_segment,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    struct_array,
    make_text_udf,
    slice_by_bytes,
)
from farehouse.llm.identifiers import (
    Span,
    normalise_entity,
    find_identifiers,
    may_contain_identifier,
)
from farehouse.llm.rows import digest
from farehouse.llm.words import Words, to_strings, split_words, script_table
from farehouse.sources.scratch import ScratchSpace, materialize

GENERALISED, REMOVED = "generalised", "removed"

_SLICE_BYTES = 1 << 18
_TERMS_PER_COUNT = 4_000_000
_CONTEXTS_TYPE = "array<struct<entity: bigint, terms: array<bigint>>>"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Disclosure:
    """Settings for detecting and redacting words that disclose an entity.

    A word is redacted if it discloses at least `max_share` of an entity's information content.
    `context_words` is the window size on each side of an identifier. A generalised word is
    truncated to `stem_letters` letters.
    """

    max_share: float = 0.9
    context_words: int = 8
    stem_letters: int = 3


def sanitise(documents: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """Add `spans` (every redacted range in the full `text`) and `sanitised` (the redacted text).

    Each span has a `kind` and `start` and `end` offsets in code points. Spans are ordered by kind
    (email, ip, card, phone, generalised, removed), then by start. Identifiers of different kinds may
    overlap, in which case they are redacted together. Text with no identifier, including null or
    empty text, has no spans and is unchanged. Duplicate rows count as separate documents and get the
    same result. No rows are added or dropped. Existing `spans` or `sanitised` columns are replaced.
    """
    packed = documents.select(struct("*").alias("row"), "text")
    is_candidate = may_contain_identifier("text")
    revealing_terms = _find_revealing_terms(documents.select("text"), disclosure)
    redacted = (
        packed.filter(is_candidate)
        .withColumn("key", digest("text"))
        .join(revealing_terms, "key", "left")
        .select("row", _redact(disclosure).alias("result"))
    )
    passthrough = struct(
        array().cast(_SPANS_TYPE).alias("spans"), col("text").alias("sanitised")
    )
    row = col("row")
    for name in ("spans", "sanitised"):
        row = row.withField(name, col("result")[name])
    return (
        redacted.union(packed.filter(~is_candidate).select("row", passthrough))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_revealing_terms(texts: DataFrame, disclosure: Disclosure) -> DataFrame:
    """Return the `terms` that disclose an entity per text `key`, omitting texts that have none."""
    candidates = texts.filter(may_contain_identifier("text"))
    count_terms = partial(_count_terms, scripts=script_table(), disclosure=disclosure)
    with ScratchSpace(texts.sparkSession) as scratch:
        mentions = scratch.keep(
            candidates.select(
                digest("text").alias("key"),
                inline(_extract_entity_contexts(disclosure)),
            )
        )
        cooccurrences = mentions.select("key", "entity", explode("terms").alias("term"))
        entity_counts = scratch.keep(
            mentions.groupBy("entity").agg(count("*").alias("named"))
        )
        pair_counts = scratch.keep(
            cooccurrences.groupBy("entity", "term").agg(count("*").alias("both"))
        )
        term_counts = scratch.keep(
            texts.mapInArrow(count_terms, "term bigint, rows bigint")
            .groupBy("term")
            .agg(F.sum("rows").alias("used"))
        )
        information_content = log(lit(texts.count()) / col("named"))
        pmi = information_content + log(col("both") / col("used"))
        risky_pairs = (
            pair_counts.join(entity_counts, "entity")
            .join(term_counts, "term")
            .filter((pmi > 0) & (pmi >= disclosure.max_share * information_content))
        )
        matches = cooccurrences.join(scratch.keep(risky_pairs), ["entity", "term"])
        return materialize(
            matches.groupBy("key").agg(collect_set("term").alias("terms"))
        )


def _extract_entity_contexts(disclosure: Disclosure) -> Column:
    """Extract each `entity` in `text` with the distinct `terms` in its context windows."""
    scripts = script_table()
    window = disclosure.context_words
    return_type = pa.list_(
        pa.struct({"entity": pa.int64(), "terms": pa.list_(pa.int64())})
    )

    def extract_contexts(text: str) -> list[tuple[int, list[int]]]:
        if not (spans := list(find_identifiers(text))):
            return []
        words = split_words([text], scripts)
        contexts = defaultdict(set)
        (start, end), terms = words.places(), _hash_terms(
            words, disclosure.stem_letters
        )
        for span in spans:
            before = start.searchsorted(span.start)
            after = end.searchsorted(span.end, "right")
            for window_terms in (
                terms[max(before - window, 0) : before],
                terms[after : after + window],
            ):
                contexts[normalise_entity(text, span)].update(
                    window_terms.ravel().tolist()
                )
        return [
            (xxhash.xxh3_64_intdigest(entity) >> 1, list(contexts[entity]))
            for entity in contexts
        ]

    def extract_batch_contexts(batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_contexts, to_strings(batch)), return_type)

    return make_text_udf(lambda: extract_batch_contexts, _CONTEXTS_TYPE, _SLICE_BYTES)(
        "text"
    )


def _hash_terms(words: Words, stem_letters: int) -> np.ndarray:
    """Hash each word and its stem. Stem hashes are inverted to keep them distinct from word hashes."""
    lengths = words.end - words.start
    positions = concat_ranges(words.start, lengths)
    index_in_word = (positions - np.repeat(words.start, lengths)).view(np.uint64)
    prefix_sums = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        mix64(index_in_word << 32 | words.letters[positions]), out=prefix_sums[1:]
    )
    offsets = lengths_to_offsets(lengths)[:-1]
    word_hashes = prefix_sums[offsets + lengths] - prefix_sums[offsets]
    stem_hashes = ~(
        prefix_sums[offsets + np.minimum(lengths, stem_letters)] - prefix_sums[offsets]
    )
    return np.column_stack([word_hashes, stem_hashes]).view(np.int64)


def _count_terms(
    batches: Iterable[pa.RecordBatch], scripts: np.ndarray, disclosure: Disclosure
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for a partition, flushing every few million terms."""

    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        terms = np.concatenate(buffer)
        buffer.clear()
        terms.sort()
        starts = np.flatnonzero(run_start_mask(terms))
        return pa.record_batch(
            {"term": terms[starts], "rows": np.diff(starts, append=len(terms))}
        )

    buffer = []
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            words = split_words(to_strings(batch["text"][rows]), scripts)
            terms = _hash_terms(words, disclosure.stem_letters)
            buffer.append(
                unique_per_segment(terms.ravel(), 2 * np.bincount(words.text))[0]
            )
            if sum(map(len, buffer)) > _TERMS_PER_COUNT:
                yield flush_counts(buffer)
    if buffer:
        yield flush_counts(buffer)


def _redact(disclosure: Disclosure) -> Column:
    """Redact identifiers and revealing `terms` from `text`, returning `spans` and `sanitised`."""
    scripts = script_table()
    stem_letters = disclosure.stem_letters

    def find_spans(text: str, terms: list[int] | None) -> list[Span]:
        spans = list(find_identifiers(text))
        if terms:
            spans += _find_revealing_spans(
                split_words([text], scripts), terms, spans, stem_letters
            )
        return spans

    def redact_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, revealing_terms in batches:
            for rows in slice_by_bytes(batch, _SLICE_BYTES):
                texts = to_strings(batch[rows])
                spans = list(map(find_spans, texts, revealing_terms[rows].to_pylist()))
                redacted = map(
                    partial(_replace_spans, stem_letters=stem_letters), texts, spans
                )
                yield struct_array(
                    spans=pa.array(spans, _SPANS_ARROW_TYPE),
                    sanitised=pa.array(redacted, pa.string()),
                )

    return arrow_udf(redact_batches, f"spans {_SPANS_TYPE}, sanitised string")(
        "text", "terms"
    )


def _find_revealing_spans(
    words: Words, revealing_terms: list[int], identifiers: list[Span], stem_letters: int
) -> list[Span]:
    """Return the spans of a text's revealing words, skipping those fully covered by identifiers."""
    start, end = words.places()
    unredacted = np.ones(len(words.letters), bool)
    for span in identifiers:
        unredacted[span.start : span.end] = False
    unredacted_cumsum = lengths_to_offsets(unredacted)
    word_reveals, stem_reveals = np.isin(
        _hash_terms(words, stem_letters), revealing_terms
    ).T
    should_redact = word_reveals & (unredacted_cumsum[end] > unredacted_cumsum[start])
    fully_unredacted = unredacted_cumsum[end] - unredacted_cumsum[start] == end - start
    has_safe_stem = ~stem_reveals & (end - start > stem_letters) & fully_unredacted
    masks_by_kind = {
        GENERALISED: should_redact & has_safe_stem,
        REMOVED: should_redact & ~has_safe_stem,
    }
    return [
        Span(kind, *bounds)
        for kind, mask in masks_by_kind.items()
        for bounds in zip(start[mask].tolist(), end[mask].tolist())
    ]


def _replace_spans(text: str, spans: list[Span], stem_letters: int) -> str:
    pieces, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            stem = f"{text[start : start + stem_letters]}*"
            pieces += [
                text[cursor:start],
                stem if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])
