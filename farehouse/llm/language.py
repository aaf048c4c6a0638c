"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, and each candidate is scored on the word's
character unigrams and trigrams. The Viterbi algorithm then finds the label sequence with the
highest total score, minus a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from farehouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
    slice_by_bytes,
)
from farehouse.llm.words import (
    SCRIPT_CODES,
    Words,
    to_strings,
    split_words,
    script_table,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# A model has 2**17 four-byte weights per language, so this caps the broadcast at 128 MiB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4
_SMOOTHING = 0.02
# Each letter appears in three highly correlated trigrams, so weights are scaled down to compensate.
_OVERLAP = 3

_SCORING_BYTES = 1 << 18
_DECODING_BYTES = 16 << 20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights and script usage per language, in descending order of training data size."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of each row, skipping rows with a null `lang` or `text`.

    Features are hashed, so the model's size depends only on the number of languages. Raises
    ValueError if there are more than `MAX_LANGUAGES`. Empty input gives a model with no languages.
    """
    labelled_df = labelled_df.select("lang", "text").dropna()
    language_rows = (
        labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    names = sorted(row.lang for row in language_rows)
    count_fn = partial(_count_features, names=names, scripts=script_table())
    totals = (
        labelled_df.mapInArrow(count_fn, "lang bigint, feature bigint, uses bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(names), _FEATURES + SCRIPT_CODES), np.float32)
    counts[totals["lang"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    ngram_freqs, script_freqs = (
        _shares(part) for part in np.hsplit(counts[order], [_FEATURES])
    )
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(names), 1)
    ratios = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    weights = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING) / _OVERLAP
    return LanguageModel(
        [names[i] for i in order], weights, script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed only from each row's full `text`.

    `spans` are single-language ranges in code point offsets, with exclusive ends. `lang_pred` is
    the language whose spans contain the most letters; ties go to the one with more training data.
    `score` is that fraction of the letters times the language's probability given those letters.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Letters in an unknown script count towards no language. Rows are never added or
    dropped, and existing columns with any of the three names are overwritten.
    """
    result = _language_id_column(documents_df, model, switch_penalty)
    return documents_df.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "spans")}
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows whose text is in `languages` (default: all model languages).

    Rows that `identify_languages` labels `und` or scores below `min_score` are dropped.
    """
    result = _language_id_column(documents_df, model, SWITCH_PENALTY)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return documents_df.filter(
        result["lang_pred"].isin(allowed) & (result["score"] >= min_score)
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path for each text, whose words are consecutive rows of `scores`.

    Decoding is vectorised across texts, one word position per step. The switch penalty is constant,
    so backtracking only needs the best language at each word and the start of its latest span.
    """
    order = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    first_word = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    relative_scores = np.zeros((len(first_word), scores.shape[1]), scores.dtype)
    span_start = np.repeat(first_word[:, None], scores.shape[1], axis=1)
    best_labels, best_span_start = np.zeros((2, len(scores)), np.int32)
    text_idx = np.arange(len(first_word))
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts.tolist()):
        word_idx = first_word[:count] + step
        span_start = span_start[:count]
        text_idx = text_idx[:count]
        np.copyto(
            span_start, word_idx[:, None], where=relative_scores[:count] < -penalty
        )
        relative_scores = np.maximum(relative_scores[:count], -penalty) + scores.take(
            word_idx, axis=0
        )
        best_labels[word_idx] = best = relative_scores.argmax(axis=1)
        best_span_start[word_idx] = span_start[text_idx, best]
        relative_scores -= relative_scores[text_idx, best][:, None]

    span_end = np.zeros(len(scores), np.int32)
    last_word = first_word + lengths - 1
    while len(last_word):
        span_end[best_span_start[last_word]] = last_word
        last_word = best_span_start[last_word] - 1
        first_word, last_word = (
            first_word[last_word >= first_word],
            last_word[last_word >= first_word],
        )
    return best_labels[np.maximum.accumulate(span_end)]


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _hash_ngram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and centred trigram hashes at each position, or 0 between words."""
    golden_ratio = np.uint32(0x9E3779B1)
    unigrams = words.letters * golden_ratio
    trigrams = np.roll(unigrams, 1)
    for letters in (words.letters, np.roll(words.letters, -1)):
        trigrams = ((trigrams ^ (trigrams >> 15)) + letters) * golden_ratio
    trigrams *= words.letters != 0
    return tuple(
        (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
        for hashes in (unigrams, trigrams)
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], names: list[str], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, with per-script word counts as extra features."""
    totals = defaultdict(lambda: np.zeros(_FEATURES + SCRIPT_CODES, np.int64))
    for batch in batches:
        for name in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], name))
            counts = totals[names.index(name.as_py())]
            for row_slice in slice_by_bytes(texts, _SCORING_BYTES):
                words = split_words(to_strings(texts[row_slice]), scripts)
                for features in _hash_ngram_features(words):
                    counts[1:_FEATURES] += np.bincount(features, minlength=_FEATURES)[
                        1:
                    ]
                counts[_FEATURES:] += np.bincount(words.script, minlength=SCRIPT_CODES)
    for lang_idx, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        columns = {
            "lang": np.full(len(nonzero), lang_idx),
            "feature": nonzero,
            "uses": counts[nonzero],
        }
        yield pa.record_batch(columns)


def _language_id_column(
    documents_df: DataFrame, model: LanguageModel, penalty: float
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(
        (vars(model), script_table())
    )

    def make_batch_fn():
        fields, scripts = broadcast_model.value
        return partial(
            _identify_batch,
            model=LanguageModel(**fields),
            scripts=scripts,
            penalty=penalty,
        )

    return make_text_udf(
        make_batch_fn, _RESULT_SCHEMA, _DECODING_BYTES // max(len(model.languages), 4)
    )("text")


def _compute_word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Return a word-by-language score matrix. Words in unknown scripts score 0 in every column."""
    candidates = model.uses_script.take(words.script, axis=1)
    scores = np.where(
        candidates.any(axis=0) & ~candidates, np.float32(_EXCLUDED_SCORE), np.float32(0)
    )
    unigrams, trigrams = _hash_ngram_features(words)
    for lang_idx in np.flatnonzero(candidates.any(axis=1)):
        weights = model.weights[lang_idx]
        word_scores = np.add.reduceat(
            weights.take(unigrams) + weights.take(trigrams), words.start
        )
        np.copyto(scores[lang_idx], word_scores, where=candidates[lang_idx])
    return scores.T


def _tokenize_and_score(
    texts: pa.Array, model: LanguageModel, scripts: np.ndarray
) -> list[np.ndarray]:
    """Return per-word arrays of text index, start, end, known-script flag and language scores."""
    chunks = []
    known_scripts = model.uses_script.any(axis=0)
    for row_slice in slice_by_bytes(texts, _SCORING_BYTES):
        words = split_words(to_strings(texts[row_slice]), scripts)
        positions = np.array([words.text + row_slice.start, *words.places()], np.int32)
        chunks.append(
            (
                *positions,
                known_scripts[words.script],
                _compute_word_scores(words, model),
            )
        )
    return [np.ascontiguousarray(np.concatenate(column)) for column in zip(*chunks)]


def _identify_batch(
    texts: pa.Array, model: LanguageModel, scripts: np.ndarray, penalty: float
) -> pa.Array:
    text_idx, start, end, is_known_script, scores = _tokenize_and_score(
        texts, model, scripts
    )
    word_counts = np.bincount(text_idx, minlength=len(texts))
    labels = viterbi_decode(scores, word_counts, penalty)

    first_word = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(text_idx, prepend=-1)
    )
    span_text_idx = text_idx[first_word]
    span_label = labels[first_word]
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (span_text_idx, span_label),
        np.add.reduceat((end - start) * is_known_script, first_word),
    )
    pred_label = letter_counts.argmax(axis=1)
    coverage = letter_counts.max(axis=1) / np.maximum(
        np.bincount(text_idx, end - start, len(texts)), 1
    )

    logits = np.zeros_like(letter_counts)
    matches_pred = span_label == pred_label[span_text_idx]
    np.add.at(
        logits,
        span_text_idx[matches_pred],
        np.add.reduceat(scores, first_word)[matches_pred],
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = exp_logits[np.arange(len(texts)), pred_label] / exp_logits.sum(axis=1)

    names = pa.array([*model.languages, UNDETERMINED])
    last_word = np.roll(first_word, -1) - 1
    spans = struct_array(
        start=start[first_word], end=end[last_word], lang=names.take(span_label)
    )
    return struct_array(
        lang_pred=names.take(
            np.where(word_counts > 0, pred_label, len(model.languages))
        ),
        score=coverage * probability,
        spans=list_array(spans, np.bincount(span_text_idx, minlength=len(texts))),
    )
