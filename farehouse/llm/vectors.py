"""Helpers for converting embeddings to matrices and fitting k-means centres on a bounded sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, pmod

_LLOYD_STEPS = 8


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector_col, lambda x: F.abs(x) < float("inf")), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def rowwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    squared_norms = rowwise_inner_products(points, points)[
        :, None
    ] + rowwise_inner_products(centres, centres)
    return np.maximum(squared_norms - 2 * points @ centres.T, 0)


def sample_rows(
    df: DataFrame, row_count: int, sample_size: int, hash_col: Column
) -> pa.Table:
    """Collect a deterministic sample of up to `sample_size` rows, selected by `hash_col`."""
    # Pre-filter so that each task does not contribute a full-size sample of its own.
    prefiltered = df.filter(
        pmod(hash_col, lit(max(1, row_count // (2 * sample_size)))) == 0
    )
    sample = prefiltered.orderBy(hash_col).limit(sample_size).toArrow()
    return sample if len(sample) else df.orderBy(hash_col).limit(1).toArrow()


def fit_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to `max_centres` k-means centres. Assumes the points are in random order."""
    centres = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:max_centres]
    ]
    for _ in range(_LLOYD_STEPS):
        labels = nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, sizes, out=centres, where=sizes > 0)
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    labels = [
        squared_distances(points[block], centres).argmin(1)
        for block in block_slices(len(points))
    ]
    return np.concatenate(labels)


def block_slices(count: int, size: int = 1024) -> list[slice]:
    return [slice(start, min(start + size, count)) for start in range(0, count, size)]
