"""Helpers for converting between Arrow batches and flat NumPy arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from farehouse.session import set_defaults

BatchFunction = Callable[[pa.Array], pa.Array]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a size.

    A task holds several copies of a batch off-heap, where Spark cannot spill them. The setting
    is not restored afterwards, because DataFrames are lazy and may be evaluated much later.
    """
    set_defaults(spark, {BATCH_BYTES_SETTING: "4m"})


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`. An oversized row gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a batch by byte size, so that memory usage does not grow with its row count."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def make_text_udf(
    make_batch_fn: Callable[[], BatchFunction], return_type: str, max_bytes: int
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column.

    Each task calls `make_batch_fn` once and applies the returned function to every slice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in slice_by_bytes(texts, max_bytes):
                yield batch_fn(texts[row_slice])
        # Spark reuses Python workers, so free memory to keep later tasks from inheriting this peak.
        del batch_fn
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return arrow_udf(process_batches, return_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a `run_start_mask`, return a mask of the rows in runs longer than one row."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def unique_per_segment(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values and the new lengths. Sorts each segment in place."""
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:stop].sort()
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    is_first = run_start_mask(segment_ids, values)
    return values[is_first], np.bincount(segment_ids[is_first], minlength=len(lengths))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values bijectively, so that every input bit affects every output bit."""
    # The shifts and multipliers come from SplitMix64.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
