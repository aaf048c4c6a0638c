"""Fixed-depth suffix sorting by bucket-pointer refinement, and minimizer selection.

The refinement follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007).
"""

from __future__ import annotations

import numpy as np

from farehouse.llm.arrays import duplicate_run_mask, run_start_mask

# Number of bytes that can be compared as a single machine word.
GRAM_BYTES = 8


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each suffix, the suffix array index at which its final bucket starts.

    `suffix_lengths` gives the bytes from each suffix's start to the end of its own text. For
    suffixes of at least `depth` bytes, pointers compare exactly as their first `depth` bytes do.

    Suffixes are initially bucketed by their first few bytes. A bucket with a common prefix of
    `prefix_len` bytes is sorted by the pointers of the suffixes up to `prefix_len` bytes later.
    Pointers are updated in place, so each round builds on all previous rounds. Singleton buckets
    need no further refinement.
    """
    pointers = np.zeros(len(data), np.int64)
    prefix_len = min(GRAM_BYTES, depth)
    active = np.flatnonzero(suffix_lengths >= prefix_len)
    active = _split_buckets(
        pointers, active, encode_qgrams(data)[active] >> (8 * (GRAM_BYTES - prefix_len))
    )
    while prefix_len < depth and len(active):
        offset = min(prefix_len, depth - prefix_len)
        prefix_len += offset
        active = active[suffix_lengths[active] >= prefix_len]
        active = _split_buckets(
            pointers, active, pointers[active] << 32 | pointers[active + offset]
        )
    return pointers


def _split_buckets(
    pointers: np.ndarray, active: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Split the buckets of `active` by sort key; return the suffixes in non-singleton buckets."""
    order = np.argsort(sort_keys)
    active = active[order]
    is_bucket_start = run_start_mask(sort_keys[order])
    old_pointers = pointers[active]
    positions = np.arange(len(active))
    bucket_offsets = np.maximum.accumulate(
        positions * is_bucket_start
    ) - np.maximum.accumulate(positions * run_start_mask(old_pointers))
    pointers[active] = old_pointers + bucket_offsets
    return active[duplicate_run_mask(is_bucket_start)]


def encode_qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the 8 bytes at each position as an order-preserving uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum-hash q-gram in each window of `window_size` positions.

    Identical substrings select the same relative position, and adjacent windows usually share a
    minimizer.
    """
    hashes = encode_qgrams(data) * 0x9E3779B97F4A7C15
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(data), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.uint32)
