"""Exact substring deduplication: remove repeated passages of a given length by suffix bucketing.

A window is the first `length` bytes of a suffix. A distributed sort of all suffixes would shuffle
many times the corpus size, so bucketing is done in two stages.

1. Each window is bucketed by a long q-gram inside it, selected by a content-defined minimizer.
   Identical windows share a bucket, and one row represents a run of consecutive windows. Buckets
   with a single q-gram occurrence are pruned, which rules out nearly all non-repeated text.
2. The text covered by the remaining windows is shuffled so that each bucket goes to one task. The
   task sorts the suffixes exactly, to the full window length, by bucket-pointer refinement.

A skewed bucket that is too large for one task, such as a passage quoted by many documents, is split
into parts. Duplicates across parts are found by comparing one 128-bit digest per refined bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    duplicate_run_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    struct_array,
    make_text_udf,
    slice_by_bytes,
)
from farehouse.llm.rows import DIGEST_BYTES, digest
from farehouse.llm.suffix_buckets import GRAM_BYTES, find_minimizers, bucket_pointers
from farehouse.operators.lookup import lookup
from farehouse.sources.scratch import ScratchSpace, materialize

_SLICE_BYTES = 1 << 17
# Window runs are split at multiples of this size so very long documents can span multiple tasks.
_PIECE_BYTES = 1 << 15
_BINS_PER_PARTITION = 16

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
# Task output: runs of repeated windows, plus packed window digests for cross-part comparison.
_REPORT_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "first": pa.int32(),
        "last": pa.int32(),
        "meeting": pa.int64(),
        "pack": pa.binary(),
    }
)
_PACKED_WINDOW_DTYPE = np.dtype(
    [
        ("digest", "<u8", 2),
        ("key", "u1", DIGEST_BYTES),
        ("start", "<i4"),
        ("reported", "?"),
    ]
)


def remove_repeated_passages(
    documents: DataFrame, length: int = 400, bytes_per_task: int = 1 << 19
) -> DataFrame:
    """Add `removed` (maximal spans of repeated bytes in `text`) and `kept` (the remaining bytes).

    A byte is removed if it falls in a `length`-byte UTF-8 window that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Spans have an inclusive `start` and an exclusive `end`. `kept`
    is binary because a span can end inside a multi-byte character.

    Null text is treated as empty. Rows with identical text are duplicates regardless of their ids.
    No rows are added or dropped, and existing `removed` or `kept` columns are overwritten.
    """
    if length < 2 * GRAM_BYTES:
        raise ValueError(f"passages must have at least {2 * GRAM_BYTES} bytes")
    texts = documents.where(octet_length("text") >= length).select(
        digest("text").alias("key"), col("text").cast("binary").alias("data")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        candidates = scratch.keep(_find_candidate_runs(texts, length, scratch))
        snippets = scratch.keep(_extract_snippets(texts, candidates, length))
        sorted_runs = sort_array(collect_list(struct("first", "last"))).alias("runs")
        repeated_runs = _find_repeated_runs(snippets, length, bytes_per_task, scratch)
        repeated_runs = materialize(repeated_runs.groupBy("key").agg(sorted_runs))

    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, runs_batch in batches:
            for row_slice in slice_by_bytes(text_batch, 8 * _SLICE_BYTES):
                yield _remove_runs(text_batch[row_slice], runs_batch[row_slice], length)

    return_type = "removed array<struct<start: int, end: int>>, kept binary"
    result = arrow_udf(remove_passages, return_type)("row.text", "runs")
    row = (
        col("row")
        .withField("removed", result["removed"])
        .withField("kept", result["kept"])
    )
    keyed_docs = documents.select(digest("text").alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(repeated_runs, "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return, per text `key`, the `runs` of windows whose q-gram occurs more than once.

    Texts without such runs are omitted. A run's `route` is the minimum hash of the text chunks in
    its bucket. Buckets along a shared passage therefore get the same route, so the passage is
    shuffled once rather than once per bucket.
    """
    return_type = "array<struct<bucket: bigint, grams: int, first: int, last: int>>"
    bucket_udf = make_text_udf(
        lambda: lambda batch: _compute_bucket_runs(batch, length),
        return_type,
        _SLICE_BYTES,
    )
    runs = scratch.keep(texts.select("key", bucket_udf("data").alias("runs")))
    runs = runs.select("key", inline("runs"))
    chunk_hash = xxhash64("key", floor(col("first") / _PIECE_BYTES))
    shared_buckets = scratch.keep(
        runs.groupBy("bucket")
        .agg(F.sum("grams").alias("grams"), F.min(chunk_hash).alias("route"))
        .where(col("grams") > 1)
        .drop("grams")
    )
    sorted_runs = sort_array(collect_set(struct("first", "last", "route")))
    return (
        runs.join(shared_buckets, "bucket")
        .groupBy("key")
        .agg(sorted_runs.alias("runs"))
    )


def _compute_bucket_runs(texts: pa.Array, length: int) -> pa.Array:
    """Return each text's runs of same-bucket windows, with their q-gram occurrence counts."""
    data, offsets = flatten_bytes(texts)
    q = length // 2
    window_counts = np.diff(offsets) - length + 1
    windows = concat_ranges(offsets[:-1], window_counts)
    starts = windows - np.repeat(offsets[:-1], window_counts)
    minimizers = find_minimizers(data, length - q + 1)[windows]
    is_new_minimizer = run_start_mask(minimizers)
    run_starts = np.flatnonzero(is_new_minimizer | (starts & (_PIECE_BYTES - 1) == 0))
    raw = data.tobytes()
    hashes = (
        xxhash.xxh3_64_intdigest(raw[pos : pos + q])
        for pos in minimizers[run_starts].tolist()
    )
    buckets = np.fromiter(hashes, np.uint64).view(np.int64)
    # Text with a short period selects the same q-gram repeatedly, so merge those runs into one row.
    merged_starts = np.flatnonzero(
        run_start_mask(buckets) | (starts[run_starts] % _PIECE_BYTES == 0)
    )
    gram_counts, run_starts = (
        np.add.reduceat(is_new_minimizer[run_starts], merged_starts, dtype=np.int32),
        run_starts[merged_starts],
    )
    runs = struct_array(
        bucket=buckets[merged_starts],
        grams=gram_counts,
        first=starts[run_starts].astype(np.int32),
        last=starts[np.roll(run_starts, -1) - 1].astype(np.int32),
    )
    return list_array(
        runs, np.diff(np.searchsorted(run_starts, lengths_to_offsets(window_counts)))
    )


def _extract_snippets(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the `data` covered by each candidate run at `first`, once per distinct text."""

    def merge_runs(run_lists: pa.Array) -> pa.Array:
        """Merge same-route runs whose bytes overlap. Any windows between them are unique."""
        text_indices = run_lists.value_parent_indices().to_numpy()
        first, last, route = (
            field.to_numpy() for field in run_lists.flatten().flatten()
        )
        has_gap = first - np.roll(last, 1) > length
        run_starts = np.flatnonzero(
            run_start_mask(text_indices, route, first // _PIECE_BYTES) | has_gap
        )
        run_ends = np.roll(run_starts, -1) - 1
        runs = struct_array(
            first=first[run_starts], last=last[run_ends], route=route[run_starts]
        )
        return list_array(
            runs, np.bincount(text_indices[run_starts], minlength=len(run_lists))
        )

    runs = arrow_udf(merge_runs, "array<struct<first: int, last: int, route: bigint>>")(
        "runs"
    )
    snippet = substring("data", col("first") + 1, col("last") - col("first") + length)
    return (
        texts.groupBy("key")
        .agg(F.first("data").alias("data"), (count("*") > 1).alias("copied"))
        .join(candidates.withColumn("runs", runs), "key")
        .select("key", "data", "copied", inline("runs"))
        .select("key", "copied", "route", "first", snippet.alias("data"))
    )


def _find_repeated_runs(
    snippets: DataFrame, length: int, bytes_per_task: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each `key`'s runs of windows (`first` to `last`) that also occur elsewhere."""
    route_sizes = scratch.keep(
        snippets.groupBy("route").agg(F.sum(F.length("data")).alias("bytes"))
    )
    num_bins = math.ceil(
        4 * (route_sizes.agg(F.sum("bytes")).first()[0] or 1) / bytes_per_task
    )
    skewed_routes = route_sizes.where(col("bytes") > bytes_per_task)
    num_parts = coalesce(ceil(col("bytes") / bytes_per_task), lit(1))
    binned = lookup(snippets, skewed_routes, ["route"]).withColumns(
        {
            "parts": num_parts,
            "bin": when(num_parts > 1, col("route")).otherwise(
                pmod("route", lit(num_bins))
            ),
            "part": pmod(xxhash64("key", "first"), num_parts),
        }
    )
    # Repartition explicitly: repeated text compresses so well that shuffle size understates work.
    parallelism = snippets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(num_bins / _BINS_PER_PARTITION), parallelism)
    group_cols = ("bin", "parts", "part")
    reports = scratch.keep(
        binned.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(
            lambda table: _refine_buckets(table, length),
            from_arrow_schema(_REPORT_SCHEMA),
        )
    )
    packs = (
        reports.where(isnotnull("pack")).select("meeting", "pack").groupBy("meeting")
    )
    cross_part_runs = packs.applyInArrow(
        _find_cross_part_duplicates, "key binary, first int, last int"
    )
    return (
        reports.where(isnotnull("key"))
        .select("key", "first", "last")
        .union(cross_part_runs)
    )


def _refine_buckets(snippets: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes of a task's snippets, and report the windows that share a bucket."""
    data, offsets = flatten_bytes(snippets["data"].combine_chunks())
    sizes = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    windows = np.flatnonzero(suffix_lengths >= length)
    buckets = bucket_pointers(data, suffix_lengths, length)[windows]
    snippet_indices = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    starts = (
        windows + (snippets["first"].to_numpy() - offsets[:-1])[snippet_indices]
    ).astype(np.int32)
    is_repeated = (np.bincount(buckets)[buckets] > 1) | snippets["copied"].to_numpy()[
        snippet_indices
    ]

    is_boundary = run_start_mask(snippet_indices, is_repeated)
    is_run_start = is_boundary & is_repeated
    is_run_end = np.roll(is_boundary, -1) & is_repeated
    keys = snippets["key"].combine_chunks()
    runs = {
        "key": keys.take(snippet_indices[is_run_start]),
        "first": starts[is_run_start],
        "last": starts[is_run_end],
    }
    reports = [_REPORT_SCHEMA.empty_table(), pa.table(runs)]
    if (num_parts := snippets["parts"][0].as_py()) > 1:
        representatives = np.sort(np.unique(buckets, return_index=True)[1])
        packed = np.zeros(len(representatives), _PACKED_WINDOW_DTYPE)
        packed["digest"] = _window_digests(
            data.tobytes(), windows[representatives], length
        )
        packed["key"] = flatten_bytes(keys)[0].reshape(len(keys), -1)[
            snippet_indices[representatives]
        ]
        packed["start"], packed["reported"] = (
            starts[representatives],
            is_repeated[representatives],
        )
        reports.append(
            _partition_by_digest(packed, snippets["bin"][0].as_py(), num_parts)
        )
    return pa.concat_tables(reports, promote_options="default")


def _window_digests(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    digests = (
        xxhash.xxh3_128_digest(data[start : start + length])
        for start in starts.tolist()
    )
    return np.fromiter(digests, "V16", len(starts)).view("<u8").reshape(-1, 2)


def _partition_by_digest(packed: np.ndarray, route: int, num_parts: int) -> pa.Table:
    """Hash-partition one part's windows by digest into `num_parts` groups, keyed by `meeting`."""
    partition_ids = (packed["digest"][:, 0] % num_parts).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, sizes = np.unique(partition_ids, return_counts=True)
    packs = binary_array(
        packed[order].view(np.uint8),
        lengths_to_offsets(sizes * _PACKED_WINDOW_DTYPE.itemsize),
    )
    return pa.table({"meeting": unique_ids ^ route, "pack": packs.cast(pa.binary())})


def _find_cross_part_duplicates(packs: pa.Table) -> pa.Table:
    """Return windows that are unique within their own part but also occur in another part."""
    packed = flatten_bytes(packs["pack"].combine_chunks())[0].view(_PACKED_WINDOW_DTYPE)
    packed = packed[np.lexsort(packed["digest"].T)]
    duplicates = packed[
        duplicate_run_mask(run_start_mask(*packed["digest"].T)) & ~packed["reported"]
    ]
    keys = binary_array(
        duplicates["key"].ravel(), DIGEST_BYTES * np.arange(len(duplicates) + 1)
    )
    starts = np.ascontiguousarray(duplicates["start"])
    return pa.table({"key": keys.cast(pa.binary()), "first": starts, "last": starts})


def _remove_runs(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """Merge sorted window runs into maximal spans; return the spans and the remaining bytes."""
    removed, kept = [], []
    for data, text_runs in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(), runs.to_pylist()
    ):
        boundaries = []
        for run in text_runs or ():
            if boundaries and run["first"] <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], run["last"] + length)
            else:
                boundaries += [run["first"], run["last"] + length]
        removed.append(list(zip(boundaries[::2], boundaries[1::2])))
        gaps = zip([0, *boundaries[1::2]], [*boundaries[::2], len(data)])
        kept.append(b"".join(data[start:end] for start, end in gaps))
    return struct_array(
        removed=pa.array(removed, _SPANS_ARROW_TYPE), kept=pa.array(kept, pa.binary())
    )
