"""Vectorized word segmentation, where a word is a run of letters in a single Unicode script."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from farehouse.llm.arrays import lengths_to_offsets

# Unicode scripts that get their own script code. All other scripts share a single code.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya "
    "Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()

_NO_LETTER, _MARK, _OTHER_SCRIPT, _FIRST_SCRIPT = range(4)
SCRIPT_CODES = _FIRST_SCRIPT + len(SCRIPTS)


@cache
def script_table() -> np.ndarray:
    """Return the script code of each code point. Build it on the driver and pass it to tasks."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    table = np.zeros(len(all_chars), np.uint8)
    for code, pattern in ((_MARK, r"\p{M}+"), (_OTHER_SCRIPT, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = code
    code_points = np.flatnonzero(table == _OTHER_SCRIPT)
    letters = "".join(map(chr, code_points.tolist()))
    for code, name in enumerate(SCRIPTS, _FIRST_SCRIPT):
        for match in regex.finditer(rf"\p{{Script={name}}}+", letters):
            table[code_points[match.start() : match.end()]] = code
    return table


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    `letters` holds the lowercased code points of all texts, with a zero before and after each text
    and in place of every non-letter. `origins` holds each text's start offset in `letters`. The
    other fields have one entry per word; `start` and `end` are offsets into `letters`.
    """

    letters: np.ndarray
    origins: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its own text, in code points."""
        text_offset = self.origins[self.text]
        return self.start - text_offset, self.end - text_offset


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]


def split_words(texts: list[str], scripts: np.ndarray) -> Words:
    """Split texts at non-letters and script changes. Combining marks join the preceding letter."""
    # Dotted capital I is the only letter that gets longer when lowercased.
    joined = "\n".join(["", *texts, ""]).replace("İ", "i").lower()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    script = scripts.take(code_points)
    if (is_mark := script == _MARK).any():
        script = script[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script))))
        ]
    boundaries = np.flatnonzero(script[1:] != script[:-1]) + 1
    start_idx = np.flatnonzero(script[boundaries] != _NO_LETTER)
    start = boundaries[start_idx]
    end = boundaries[start_idx + 1]
    text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1) + 1
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )
    return Words(
        code_points * (script != _NO_LETTER),
        text_offsets[:-1],
        text_idx,
        start,
        end,
        script[start],
    )
