"""Tests for PII detection and redaction. All names, addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import regex

from farehouse.llm import queries
from farehouse.llm.identifiers import KINDS
from farehouse.llm.personal_data import Disclosure, sanitise
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_identifier(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit << (n % 2)) for n, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_identifier(kind, match[0])
    ]


def find_pii_leaking_words(texts):
    """Return, for each text, the spans of words that leak one of its identifiers.

    A word leaks a nearby identifier if their pointwise mutual information (PMI) is at least
    90% of the identifier's information content.
    """
    word_matches = [list(regex.finditer(r"\p{L}+", text.lower())) for text in texts]
    doc_freq = Counter(
        word for matches in word_matches for word in {match[0] for match in matches}
    )
    contexts_by_identifier = defaultdict(lambda: defaultdict(set))
    for doc_index, text in enumerate(texts):
        for kind, start, end in find_pii_spans(text):
            before = [
                match[0] for match in word_matches[doc_index] if match.start() < start
            ]
            after = [match[0] for match in word_matches[doc_index] if match.end() > end]
            contexts_by_identifier[kind, text[start:end].lower()][doc_index].update(
                before[-8:], after[:8]
            )
    leaking_words = defaultdict(set)
    for contexts in contexts_by_identifier.values():
        joint_freq = Counter(word for context in contexts.values() for word in context)
        threshold = 0.9 * math.log(len(texts) / len(contexts))
        high_pmi_words = {
            w
            for w in joint_freq
            if math.log(len(texts) * joint_freq[w] / (len(contexts) * doc_freq[w]))
            >= threshold
        }
        for doc_index, context in contexts.items():
            leaking_words[doc_index] |= context & high_pmi_words
    return [
        {
            match.span()
            for match in word_matches[doc_index]
            if match[0] in leaking_words[doc_index]
            and not any(
                a <= match.start() and match.end() <= b
                for _, a, b in find_pii_spans(text)
            )
        }
        for doc_index, text in enumerate(texts)
    ]


def test_sample_matches_reference_implementation(spark, sample, duck):
    texts = [
        text
        for (text,) in duck.sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    ]
    rows = queries.personal_data_spans(spark, sample).collect()
    leaking_spans = find_pii_leaking_words(texts)
    assert any(leaking_spans)
    for row, text, expected_word_spans in zip(
        sorted(rows), texts, leaking_spans, strict=True
    ):
        pii_spans = find_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in pii_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in pii_spans) for kind in KINDS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        word_spans = re.findall(
            r"(\d+):(\d+)", row.spans.removeprefix(serialized_spans)
        )
        assert {
            (int(start), int(end)) for start, end in word_spans
        } == expected_word_spans


def test_detection_matches_reference_patterns_on_fuzzed_text(spark):
    fragments = [
        *"..@@+ -()aé😀",
        "1",
        "25",
        "256",
        "007",
        ".1",
        "x.y",
        "4111111111111111",
        "+4930",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 60))
        for seed in range(3000)
    ]
    rows = sanitise(
        make_documents_df(spark, enumerate(texts)), Disclosure(context_words=0)
    ).collect()
    assert len(rows) == len(texts)
    assert {span.kind for row in rows for span in row.spans} == set(KINDS)
    for row in rows:
        assert list(map(tuple, row.spans)) == find_pii_spans(row.text)


def test_words_are_generalised_or_removed_by_disclosure_risk(spark):
    expected_redactions = {
        "Ask the harpist Zoltan at z@x.org.": "Ask the har* [REMOVED] at [EMAIL].",
        "Z@X.org: zoltan, at the harbour": "[EMAIL]: [REMOVED], at the harbour",
    }
    clean_texts = [f"Ask the harbour at {n}" for n in range(50)]
    result_df = sanitise(
        make_documents_df(spark, enumerate([*expected_redactions, *clean_texts]))
    ).select("text", "sanitised")
    assert_same_rows(
        result_df, [*expected_redactions.items(), *zip(clean_texts, clean_texts)]
    )


def test_edge_case_rows(spark):
    long_text = f"{generate_text(1, 100_000)} {'a' * 300_000} @x {'7' * 300_000}.1.1.1 {'0 ' * 100_000}"
    cases = [
        (None, None),
        ("", ""),
        *[("Unheard: 10.0.0.1", "[REMOVED]: [IP]")] * 2,
        (f"{long_text} or", f"{long_text} or"),
        ("😀 4111 1111 1111 1111, 4111111111111112", "😀 [CARD], 4111111111111112"),
        ("root@10.0.0.2 or +1 (555) 010.1.1.9", "[EMAIL] or [PHONE]"),
        (f"{long_text}end@example.org", f"{long_text}[EMAIL]"),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None, None) for text, _ in cases])
    )
    result_df = sanitise(input_df)
    assert result_df.columns == input_df.columns
    assert_same_rows(result_df.select("text", "sanitised"), cases)


def test_empty_input(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
