"""Exact top-k inner product search, implemented as a Voronoi-partitioned nearest-neighbour join.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An
extra dimension maps all candidates onto a sphere, where a higher inner product means a shorter
distance. Queries and candidates are then partitioned by nearest pivot. Per-cell statistics bound
the distance to each query's matches, which determines the candidates to replicate to each group
of query cells. The bounds are only used for pruning; all scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from farehouse.llm.arrays import list_array, struct_array
from farehouse.llm.vectors import (
    as_matrix,
    block_slices,
    fit_centres,
    is_finite,
    nearest_centres,
    rowwise_inner_products,
    sample_rows,
    squared_distances,
)
from farehouse.sources.scratch import materialize

_RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"
# Far exceeds the floating-point error of unit-sphere distances, so rounding never prunes a match.
_MARGIN = 1e-6
_QUERIES_PER_PRODUCT = 128


@dataclass(frozen=True)
class JoinSettings:
    """Join tuning: `sample_rows` caps the sample for fitting pivots; the rest control task size."""

    max_pivots: int = 512
    sample_rows: int = 8192
    queries_per_task: int = 8192
    candidates_per_task: int = 8192


@dataclass(frozen=True)
class _QuantisedSpace:
    """Quantises vectors to integers and maps them onto the unit sphere to compute distances."""

    width: int
    scale: int
    radius: float

    def integers(self, vectors: pa.Array) -> np.ndarray:
        return np.floor(self.scale * as_matrix(vectors, self.width))

    def candidate_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.integers(vectors) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - rowwise_inner_products(scaled, scaled), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        matrix = self.integers(vectors)
        norms = np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        return np.column_stack([matrix / norms, np.zeros(len(matrix))])


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 1024,
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantised to floor(scale * x),
    and the score is the inner product. Ties go to the smaller ID. A query never matches its own ID,
    and matches all other candidates if there are fewer than `k`.

    Rows are dropped if their ID or vector is null, or if a component is null, non-finite, or
    overflows a bigint once scaled. Scores are clamped to the bigint range. Shorter vectors are
    zero-padded. Neither queries nor candidates are deduplicated. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    spark = candidates.sparkSession
    queries = _filter_valid_vectors(queries, scale)
    candidates = _filter_valid_vectors(candidates, scale)
    squares = transform("vector", lambda x: floor(x * float(scale)) ** 2)
    squared_norm = aggregate(squares, lit(0.0), lambda acc, x: acc + x)
    count, width, max_squared_norm = candidates.agg(
        F.count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    query_width = queries.agg(F.max(size("vector"))).first()[0]
    if not count or query_width is None:
        return spark.createDataFrame([], _RESULT)

    space = _QuantisedSpace(
        max(width, query_width), scale, max(math.sqrt(max_squared_norm), 1)
    )
    sample = sample_rows(candidates, count, settings.sample_rows, xxhash64("vec_id"))
    pivot_count = min(settings.max_pivots, math.isqrt(count))
    pivots = fit_centres(space.candidate_points(sample["vector"]), pivot_count)
    queries = _assign_cells(queries, space.query_points, pivots)
    candidates = _assign_cells(candidates, space.candidate_points, pivots)

    pivot_distances = np.sqrt(squared_distances(pivots, pivots))
    query_counts, radii = _summarise_query_cells(queries, len(pivots))
    lower_bounds = _replication_bounds(
        pivot_distances, radii, _nearest_to_pivots(candidates, k + 1), k + 1
    )
    cell_to_group = _group_cells(
        pivot_distances, query_counts, settings.queries_per_task
    )
    cogrouped = _cogroup_blocks(
        queries, candidates, cell_to_group, query_counts, lower_bounds, settings
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _local_top_k(query_block, candidate_block, space, lower_bounds, k)

    matches = cogrouped.applyInArrow(
        search_block, "row bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame, scale: int) -> DataFrame:
    vectors = rows.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    fits_bigint = forall("vector", lambda x: F.abs(x) * float(scale) < 2.0**63)
    return vectors.where(isnotnull("vec_id") & is_finite("vector") & fits_bigint)


def _assign_cells(
    rows: DataFrame, to_points: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add a unique `row` ID, the `cell` of the nearest pivot, and the `distance` to that pivot."""

    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for block in block_slices(len(vectors)):
                points = to_points(vectors[block])
                cell = nearest_centres(points, pivots)
                distance = np.linalg.norm(points - pivots[cell], axis=1)
                yield struct_array(cell=cell, distance=distance)

    assignment = arrow_udf(find_nearest_pivots, "cell bigint, distance double")(
        "vector"
    )
    columns = {name: assignment[name] for name in ("cell", "distance")}
    return materialize(
        rows.withColumns(columns | {"row": monotonically_increasing_id()})
    )


def _summarise_query_cells(
    queries: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and radius (the maximum query-to-pivot distance)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    summary = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in summary.collect():
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _nearest_to_pivots(candidates: DataFrame, per_cell: int) -> pa.Table:
    """Collect the `per_cell` candidates nearest to the pivot in each cell, deduplicated by ID."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    ranked = candidates.select("vec_id", "cell", "distance", rank.alias("rank"))
    nearest = ranked.where(col("rank") <= per_cell).toArrow()
    return nearest.take(np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1])


def _replication_bounds(
    between: np.ndarray, radii: np.ndarray, innermost: pa.Table, wanted: int
) -> np.ndarray:
    """Return a lower bound on candidate-to-pivot distance per (query cell, candidate cell) pair.

    By the triangle inequality, every query in a cell has `wanted` candidates within `knn_radius`.
    A candidate below the bound is outside that radius for all of those queries and can be pruned.
    """
    upper_bounds = (
        between[:, innermost["cell"].to_numpy()] + innermost["distance"].to_numpy()
    )
    if len(innermost) < wanted:
        return np.full(between.shape, -np.inf)
    knn_radius = radii + np.partition(upper_bounds, wanted - 1)[:, wanted - 1]
    return between - (radii + knn_radius + _MARGIN)[:, None]


def _group_cells(between: np.ndarray, counts: np.ndarray, limit: int) -> np.ndarray:
    """Assign neighbouring cells to groups of up to `limit` queries. Empty cells get group -1."""
    cell_to_group = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero((cell_to_group < 0) & (counts > 0))):
        seed = unassigned[between[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()]
        nearest_first = unassigned[np.argsort(between[seed, unassigned])]
        group_size = max(1, np.count_nonzero(np.cumsum(counts[nearest_first]) <= limit))
        cell_to_group[nearest_first[:group_size]] = cell_to_group.max() + 1
    return cell_to_group


def _cogroup_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    cell_to_group: np.ndarray,
    query_counts: np.ndarray,
    lower_bounds: np.ndarray,
    settings: JoinSettings,
) -> PandasCogroupedOps:
    """Cogroup every query block with every block of candidates replicated to the same group."""
    group_masks = [cell_to_group == group for group in range(cell_to_group.max() + 1)]
    group_bounds = np.array([lower_bounds[mask].min(axis=0) for mask in group_masks]).T

    def find_target_groups(cell: pa.Array, distance: pa.Array) -> pa.Array:
        is_needed = group_bounds[cell.to_numpy()] <= distance.to_numpy()[:, None]
        return list_array(
            np.nonzero(is_needed)[1].astype(np.int32), is_needed.sum(axis=1)
        )

    groups = arrow_udf(find_target_groups, "array<int>")("cell", "distance")
    candidates = candidates.withColumn("group", explode(groups))
    queries = queries.withColumn("group", _array_lookup(cell_to_group, "cell"))
    candidate_counts = dict(candidates.groupBy("group").count().collect())
    candidates_per_group = np.array(
        [candidate_counts.get(group, 1) for group in range(len(group_masks))]
    )
    queries_per_group = np.array([query_counts[mask].sum() for mask in group_masks])
    num_query_blocks = np.ceil(queries_per_group / settings.queries_per_task)
    num_candidate_blocks = np.ceil(candidates_per_group / settings.candidates_per_task)

    def hash_to_block(block_counts: np.ndarray) -> Column:
        return pmod(F.hash("row"), _array_lookup(block_counts, "group"))

    def explode_blocks(block_counts: np.ndarray) -> Column:
        return explode(sequence(lit(0), _array_lookup(block_counts, "group") - 1))

    keys = ("group", "asked", "offered")
    query_blocks = queries.withColumns(
        {
            "asked": hash_to_block(num_query_blocks),
            "offered": explode_blocks(num_candidate_blocks),
        }
    )
    candidate_blocks = candidates.withColumns(
        {
            "asked": explode_blocks(num_query_blocks),
            "offered": hash_to_block(num_candidate_blocks),
        }
    )
    return query_blocks.groupBy(*keys).cogroup(candidate_blocks.groupBy(*keys))


def _array_lookup(values: np.ndarray, index_col: str) -> Column:
    return get(lit(values.astype(np.int32)), col(index_col).cast("int"))


def _local_top_k(
    queries: pa.Table,
    candidates: pa.Table,
    space: _QuantisedSpace,
    lower_bounds: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top `k` matches within one block of candidates."""
    queries = queries.sort_by("cell")
    candidates = candidates.sort_by("vec_id")
    query_matrix = space.integers(queries["vector"])
    candidate_matrix = space.integers(candidates["vector"])
    query_cells = queries["cell"].to_numpy()
    candidate_cells = candidates["cell"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    distances = candidates["distance"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    for block in block_slices(len(queries), _QUERIES_PER_PRODUCT):
        unpruned = np.flatnonzero(
            distances >= lower_bounds[query_cells[block]].min(axis=0)[candidate_cells]
        )
        scores = _exact_inner_products(query_matrix[block], candidate_matrix[unpruned])
        query_idx, candidate_idx = np.nonzero(
            _top_k_mask(scores, query_ids[block, None] != candidate_ids[unpruned], k)
        )
        results.append(
            np.array(
                [
                    block.start + query_idx,
                    unpruned[candidate_idx],
                    scores[query_idx, candidate_idx],
                ]
            )
        )
    query_idx, candidate_idx, scores = np.hstack(results)
    matches = {
        "query_id": query_ids[query_idx],
        "vec_id": candidate_ids[candidate_idx],
        "score": scores,
    }
    return pa.table({"row": queries["row"].take(query_idx), **matches})


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products of integer-valued doubles, using Python ints if sums may reach 2**53."""
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    left, right = (matrix.astype(np.int64).astype(object) for matrix in (left, right))
    return np.clip(left @ right.T, -(2**63), 2**63 - 1).astype(np.int64)


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest allowed scores per row, breaking ties by lowest index."""
    if scores.shape[1] <= k:
        return allowed
    kth_score = np.partition(np.where(allowed, scores, -(2**63)), -k)[:, [-k]]
    above = allowed & (scores > kth_score)
    tied = allowed & (scores == kth_score)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
