"""Word shingle sets and their min-max hash signatures.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum element under each permutation. Each matches between two sets with probability equal to
their Jaccard similarity, so a signature needs half as many permutations as MinHash and has lower
variance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farehouse.llm.arrays import (
    unique_per_segment,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words yields a single shingle of all its words; a text with no words yields none.
    """
    word_hashes, text_indices = _word_hashes(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad after each text so that a short text's shingle does not extend into the next text.
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(word_hashes)) + text_indices * width] = word_hashes
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        shingle_hashes = mix64(
            shingle_hashes + padded[step : step + len(shingle_hashes)]
        )

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return unique_per_segment(
        shingle_hashes[concat_ranges(offsets[:-1], counts)], counts
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the index of the text that contains it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokens.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    return hashes[encoded.indices.to_numpy()[non_empty]], text_indices[non_empty]


def min_max_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one signature row per set: the minima under all permutations, then the maxima."""
    signatures = np.zeros((2 * num_permutations, len(sizes)), np.uint64)
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    # Shingle hashes are already uniform, so an odd multiplier is a sufficient permutation.
    multipliers = mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)) | 1
    for index, multiplier in enumerate(multipliers):
        permuted = shingles * multiplier
        signatures[index, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[num_permutations + index, non_empty] = np.maximum.reduceat(
            permuted, starts
        )
    return signatures.T


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded by band index so bands do not share keys."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys


def intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. The diagonal is not meaningful."""
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = frequencies[codes] > 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    blocks, columns = np.divmod(
        np.cumsum(frequencies > 1)[codes[is_shared]] - 1, _SHINGLES_PER_PRODUCT
    )
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        incidence = np.zeros((len(sizes), columns[in_block].max() + 1), np.float32)
        incidence[set_indices[in_block], columns[in_block]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
