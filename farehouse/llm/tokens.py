"""Encode and decode documents with a byte-level BPE tokenizer loaded from a JSON file.

Uses the file's normalizer and pre-tokenizer unchanged. Merging and decoding use the state machines
in `transducers`. No shuffle is required, and only the driver reads the file.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from farehouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_size,
    struct_array,
    make_text_udf,
)
from farehouse.llm.transducers import Encoder, decode_stream, sufficient_lookahead

_SLICE_BYTES = 1 << 19
_TOKENS_PER_SLICE = 1 << 20
_TOKENS_PER_RUN = 4096
# Just below the size at which a dict doubles its hash table.
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 64

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Lead bytes of UTF-8 whitespace characters, plus the control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file, stored as plain values that can be broadcast.

    `splitter` is the tokenizer JSON without its model. `spellings` maps each token ID to its
    decoded bytes. If `spaced`, every token has a leading space, and decoding strips the first one.
    """

    splitter: str
    specials: dict[str, int]
    encoder: dict
    spellings: dict[int, bytes]
    spaced: bool


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from `folder`, which defaults to $TOKENIZER_DIR.

    The tokenizer must be byte-level BPE, and its pre-tokenized words must not have a space between
    two other characters. Truncation, padding and post-processing settings are ignored.
    """
    config = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
    model = config["model"]
    decoder = config["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(f"{name} is not plain byte-pair encoding")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"{name} does not decode byte by byte")
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(
        token[option] for token in config["added_tokens"] for option in match_options
    ):
        raise ValueError(f"{name} has added tokens that are not matched literally")

    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    if decoder:
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in model["vocab"].items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in specials.items()}
    else:
        token_to_id = model["vocab"] | specials
        id_to_bytes = {id_: f" {token}".encode() for token, id_ in token_to_id.items()}
    splitter_config = config | {
        "added_tokens": [],
        "model": model | {"vocab": {}, "merges": []},
    }
    return Vocabulary(
        json.dumps(splitter_config),
        specials,
        vars(_build_encoder(model)),
        id_to_bytes,
        not decoder,
    )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize the full `text` into an `ids` column, optionally adding the round-trip `decoded`.

    Special tokens in the text are recognized, but none are inserted. Null or empty text yields no
    tokens. Rows are never added or dropped, and existing output columns are overwritten.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))
    fields = {"ids": "array<int>"} | ({"decoded": "string"} if with_decoded else {})

    def build_batch_encoder():
        task_vocab = Vocabulary(**broadcast_vocab.value)
        encode = _build_text_encoder(task_vocab)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            decoded = (
                {"decoded": _decode_batch(ids, task_vocab)} if with_decoded else {}
            )
            return struct_array(ids=ids, **decoded)

        return encode_batch

    return_schema = ", ".join(map(" ".join, fields.items()))
    result = make_text_udf(build_batch_encoder, return_schema, _SLICE_BYTES)("text")
    return documents.withColumns({name: result[name] for name in fields})


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, including special tokens, and add or overwrite the `decoded` column.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces. Null and
    unknown IDs are skipped, and a null array decodes to an empty string.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_vocab = Vocabulary(**broadcast_vocab.value)
        for ids in batches:
            for row_slice in slice_by_size(_token_counts(ids), _TOKENS_PER_SLICE):
                yield _decode_batch(ids[row_slice], task_vocab)

    return encoded.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def _byte_alphabet() -> list[str]:
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _build_encoder(model: dict) -> Encoder:
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    lookahead = sufficient_lookahead(merges)
    token_bytes = [1] * (max(ids.values()) + 1)
    ranks = [{} for _ in token_bytes]
    for rank, (left, right, result) in enumerate(merges):
        token_bytes[result] = token_bytes[left] + token_bytes[right]
        ranks[left][right] = rank
    return Encoder(
        ranks=ranks,
        results=[result for _, _, result in merges],
        symbols={byte: ids[byte] for byte in _byte_alphabet()},
        final_symbols={byte: ids[byte + suffix] for byte in _byte_alphabet()},
        token_bytes=token_bytes,
        lookahead=lookahead,
        window=2 * lookahead + max(token_bytes),
    )


class _BoundedCache(dict):
    """A size-limited memoization cache. It never evicts, since frequent words appear early."""

    def __init__(self, compute: Callable[[AnyStr], bytes]) -> None:
        self.compute = compute

    def __missing__(self, key: AnyStr) -> bytes:
        result = self.compute(key)
        if len(self) < _MAX_CACHE_ENTRIES and len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


def _build_text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a per-task function that tokenizes texts, encoding each distinct phrase once.

    A phrase starts at a space or newline that is not followed by whitespace or a special token.
    Normalization, pre-tokenization and merges never cross that boundary.
    """
    phrase_cache = _BoundedCache(_build_phrase_encoder(vocabulary))
    can_start_phrase = np.full(
        256, not re.search("[ \n]", "".join(vocabulary.specials))
    )
    can_start_phrase[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in vocabulary.specials)]
    ] = False

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_separator = (data == ord(" ")) | (data == ord("\n"))
        is_boundary[:-2] = is_separator[:-1] & can_start_phrase.take(data[1:])
        is_boundary[text_offsets] = True
        phrase_offsets = np.flatnonzero(is_boundary)
        phrases = binary_array(data, phrase_offsets).dictionary_encode()
        packed = [
            phrase_cache[phrase]
            for phrase in phrases.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, id_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(phrases.indices)
        )
        return list_array(
            ids.view(np.int32),
            np.diff(id_offsets[np.searchsorted(phrase_offsets, text_offsets)]) // 4,
        )

    return encode_texts


def _build_phrase_encoder(vocabulary: Vocabulary) -> Callable[[bytes], bytes]:
    """Build a function that encodes a phrase as packed 32-bit token IDs."""
    splitter = Tokenizer.from_str(vocabulary.splitter)
    encoder = Encoder(**vocabulary.encoder)
    normalize = splitter.normalizer.normalize_str if splitter.normalizer else str
    pre_tokenize = splitter.pre_tokenizer.pre_tokenize_str
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    word_cache = _BoundedCache(lambda word: array("i", encoder.stream(word)).tobytes())

    def encode_part(part: str) -> bytes:
        if part in vocabulary.specials:
            return array("i", [vocabulary.specials[part]]).tobytes()
        return b"".join([word_cache[word] for word, _ in pre_tokenize(normalize(part))])

    def encode(phrase: bytes) -> bytes:
        return b"".join(
            map(encode_part, special_pattern.split(phrase.decode(errors="replace")))
        )

    return encode


def _token_counts(ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()


def _decode_batch(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    texts = []
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    for tokens in np.split(flat_ids, lengths_to_offsets(_token_counts(ids))[1:-1]):
        starts = range(0, len(tokens), _TOKENS_PER_RUN)
        chunks = (tokens[start : start + _TOKENS_PER_RUN].tolist() for start in starts)
        texts.append(
            "".join(decode_stream(chunks, vocabulary.spellings))[vocabulary.spaced :]
        )
    return pa.array(texts, pa.string())
