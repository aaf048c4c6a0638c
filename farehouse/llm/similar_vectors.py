"""Near-duplicate embedding detection using a robust-pruned graph built on overlapping shards.

1. Identical vectors are deduplicated into one node, and each node is assigned to the shards of its
   few nearest clusters.
2. Each shard builds a graph, and each node's adjacency lists are merged across its shards.
3. Each node searches its shards from their medoids, and matches are verified in double precision.
4. Recall is audited by comparing a sample of nodes against all others. If it is too low, the search
   is retried with more overlap and a wider beam.

A pair is counted in the lowest-numbered shard containing both nodes, and tasks emit counts and
spanning edges rather than all pairs. An oversized shard is split into parts, each with its own
graph, which are searched against one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    flatten,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    zeroifnull,
)

from farehouse.errors import FarehouseError
from farehouse.functions.identity import digest
from farehouse.llm.arrays import list_array
from farehouse.llm.links import by_tile, least_reachable
from farehouse.llm.proximity_graph import (
    NO_NEIGHBOUR,
    edges_to_adjacency,
    build_graph,
    paired_inner_products,
    range_search,
)
from farehouse.llm.vectors import (
    as_matrix,
    block_slices,
    fit_centres,
    is_finite,
    nearest_centres,
    sample_rows,
    squared_distances,
)
from farehouse.operators.components import connected_components
from farehouse.operators.lookup import lookup, aggregate_for_skew_join
from farehouse.sources.scratch import ScratchSpace, materialize

# The search also visits points this far below the cosine threshold, which absorbs rounding error.
_SEARCH_MARGIN = 0.03
_SAMPLE_ROWS_PER_CENTRE = 8


class LowRecallError(FarehouseError):
    """Raised when audited recall is still below the minimum after the last search attempt."""


@dataclass(frozen=True)
class GraphSettings:
    """Graph index parameters and the minimum required recall.

    Clusters are fitted on at most `sample_rows` vectors, but all vectors are indexed. The recall
    audit compares `audit_rows` vectors against all others; the search runs up to `attempts` times.
    """

    overlap: int = 4
    shard_rows: int = 1024
    part_rows: int = 2048
    degree: int = 24
    alpha: float = 1.2
    beam: int = 12
    sample_rows: int = 16_384
    audit_rows: int = 4096
    min_recall: float = 0.95
    attempts: int = 4


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows found with cosine similarity of at least `min_cosine`; pairs
    below it are never linked. `component_id` is the minimum id in the row's connected component,
    and `kept` is true if that is the row's own id. `audited_recall` is the same on all rows.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Duplicate rows are linked to one another. `component_id` is
    null only if all ids in the component are null. Other columns are ignored, and empty input
    produces empty output.
    """
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", when(is_valid, col("embedding")).alias("vector"))
    rows = rows.withColumn("key", struct(*digest(["vector"])))
    with ScratchSpace(embeddings.sparkSession) as scratch:
        nodes = scratch.keep(
            rows.filter(isnotnull("vector"))
            .groupBy("key")
            .agg(
                first("vector").alias("vector"),
                count("*").alias("copies"),
                F.min("vec_id").alias("least_id"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        matches, recall = _search_with_recall_audit(
            nodes, min_cosine, settings, scratch
        )
        labelled_nodes = (
            nodes.join(
                matches.groupBy("node").agg(F.sum("rows").alias("rows")), "node", "left"
            )
            .join(connected_components(matches.select("node", "root")), "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        component_ids = aggregate_for_skew_join(
            labelled_nodes, "root", F.min("least_id").alias("component_id")
        )
        link_count = zeroifnull("rows") + col("copies") - 1
        node_results = materialize(
            labelled_nodes.join(component_ids, "root").select(
                "key", link_count.alias("n_links"), "component_id"
            )
        )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(node_results, "key", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _search_with_recall_audit(
    nodes: DataFrame, min_cosine: float, settings: GraphSettings, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Search, retrying if the recall audit fails, and return the matches and the recall.

    Matches have one row per tile and `node`, with counts of matched `nodes` and `rows` and a `root`.
    """
    num_nodes, dim = nodes.agg(count("*"), F.max(size("vector"))).first()
    if not num_nodes:
        return (
            nodes.selectExpr("node", "0L AS nodes", "0L AS rows", "node AS root"),
            1.0,
        )
    sample = sample_rows(nodes, num_nodes, settings.sample_rows, col("key.digest_high"))
    unit_vectors = _normalise_vectors(sample["vector"], dim)
    audit_sample = sample_rows(
        nodes, num_nodes, settings.audit_rows, col("key.digest_low")
    )
    ground_truth = scratch.keep(_true_link_counts(nodes, audit_sample, dim, min_cosine))
    index_nodes = nodes.select(
        "node", "vector", "copies", col("key.digest_low").alias("order")
    )
    for _ in range(settings.attempts):
        num_shards = math.ceil(num_nodes * settings.overlap / settings.shard_rows)
        sharded = _with_shards(index_nodes, unit_vectors, num_shards, settings.overlap)
        members = _with_neighbours(scratch.keep(sharded), dim, settings, scratch)
        matches = scratch.keep(_search(members, dim, min_cosine, settings.beam))
        if (recall := _compute_recall(ground_truth, matches)) >= settings.min_recall:
            return matches, recall
        doubled = {
            name: 2 * getattr(settings, name)
            for name in ("overlap", "shard_rows", "beam")
        }
        settings = replace(settings, **doubled)
    raise LowRecallError(
        f"recall is {recall:.3f}, and {settings.min_recall} is asked for"
    )


def _rescale_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two, and return the scaled vectors and their norms.

    Scaling prevents overflow and underflow when the values are squared.
    """
    matrix = as_matrix(vectors, dim)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalise_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors, dim)
    return (matrix / norms[:, None]).astype(np.float32)


def _with_shards(
    nodes: DataFrame, sample: np.ndarray, num_shards: int, overlap: int
) -> DataFrame:
    """Add `shards`, the ids of the shards whose centres are nearest to each node.

    Each centre is a coarse centre plus a residual centre, so a small model can address many shards.
    """
    centres_per_level = min(
        math.isqrt(num_shards - 1) + 1, math.ceil(len(sample) / _SAMPLE_ROWS_PER_CENTRE)
    )
    coarse_centres = fit_centres(sample, centres_per_level)
    residual_centres = fit_centres(
        sample - coarse_centres[nearest_centres(sample, coarse_centres)],
        centres_per_level,
    )

    def find_nearest_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for row_slice in block_slices(len(vectors)):
                points = _normalise_vectors(vectors[row_slice], coarse_centres.shape[1])
                coarse_ids = np.argsort(squared_distances(points, coarse_centres))[
                    :, :overlap
                ]
                distances = [
                    squared_distances(points - coarse_centres[ids], residual_centres)
                    for ids in coarse_ids.T
                ]
                coarse_ranks, residual_ids = np.divmod(
                    np.argsort(np.hstack(distances))[:, :overlap], len(residual_centres)
                )
                shard_ids = (
                    np.take_along_axis(coarse_ids, coarse_ranks, 1)
                    * len(residual_centres)
                    + residual_ids
                )
                yield list_array(
                    shard_ids.ravel(), np.full(len(shard_ids), shard_ids.shape[1])
                )

    return nodes.withColumn(
        "shards", arrow_udf(find_nearest_shards, "array<bigint>")("vector")
    )


def _with_neighbours(
    nodes: DataFrame, dim: int, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per node and `shard`, with its `part` (of `parts`) and in-shard `neighbours`.

    An edge found in any shard is propagated to every shard that contains both endpoints.
    """

    def build_adjacency_lists(part: pa.Table) -> pa.Table:
        part = part.sort_by("order")
        graph = build_graph(
            _normalise_vectors(part["vector"], dim), settings.degree, settings.alpha
        )
        ids = part["node"].to_numpy()
        shards = _shard_matrix(part["shards"])
        tables = []
        for shard in shards.T:
            in_shard = (graph != NO_NEIGHBOUR) & (
                shards[graph] == shard[:, None, None]
            ).any(axis=2)
            neighbours = list_array(ids[graph[in_shard]], in_shard.sum(axis=1))
            adjacency = pa.table(
                {"node": ids, "shard": shard, "neighbours": neighbours}
            )
            tables.append(adjacency.filter(in_shard.any(axis=1)))
        return pa.concat_tables(tables)

    def explode_to_parts(df: DataFrame) -> DataFrame:
        members = lookup(
            df.withColumn("shard", explode("shards")), part_counts, ["shard"]
        )
        return members.withColumn("part", pmod("order", "parts"))

    part_counts = scratch.keep(
        nodes.select(explode("shards").alias("shard"))
        .groupBy("shard")
        .agg(ceil(count("*") / settings.part_rows).alias("parts"))
    )
    adjacency_lists = scratch.keep(
        explode_to_parts(nodes)
        .groupBy("shard", "part")
        .applyInArrow(
            build_adjacency_lists, "node bigint, shard bigint, neighbours array<bigint>"
        )
        .groupBy("node")
        .agg(collect_list(struct("shard", "neighbours")).alias("lists"))
    )
    shard_lists = F.filter("lists", lambda entry: entry.shard == col("shard"))
    merged_neighbours = array_distinct(flatten(shard_lists["neighbours"]))
    members = explode_to_parts(nodes.join(adjacency_lists, "node", "left"))
    return members.withColumn("neighbours", merged_neighbours).drop("lists")


def _shard_matrix(shards: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of shard ids with one row per node."""
    return pc.list_flatten(shards).to_numpy().reshape(len(shards), -1)


def _search(
    members: DataFrame, dim: int, min_cosine: float, beam_width: int
) -> DataFrame:
    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        shard, low_part, high_part = (value.as_py() for value in key)
        tile = tile.sort_by([("part", "ascending"), ("order", "ascending")])
        split = (
            None
            if low_part == high_part
            else np.count_nonzero(tile["part"].to_numpy() == low_part)
        )
        left, right = _find_candidate_pairs(
            tile, split, dim, min_cosine - _SEARCH_MARGIN, beam_width
        )

        is_first_shard = ~_shares_earlier_shard(tile["shards"], shard)[left, right]
        left = left[is_first_shard]
        right = right[is_first_shard]
        matrix, norms = _rescale_vectors(tile["vector"], dim)
        cosines = paired_inner_products(matrix, left, matrix, right) / (
            norms[left] * norms[right]
        )
        left = left[cosines >= min_cosine]
        right = right[cosines >= min_cosine]

        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        node_counts, row_counts = np.zeros((2, len(ids)), np.int64)
        for sources, targets in ((left, right), (right, left)):
            np.add.at(node_counts, sources, 1)
            np.add.at(row_counts, sources, copies[targets])
        roots = ids[least_reachable(len(ids), left, right)]
        matches = pa.table(
            {"node": ids, "nodes": node_counts, "rows": row_counts, "root": roots}
        )
        return matches.filter(node_counts > 0)

    output_schema = "node bigint, nodes bigint, rows bigint, root bigint"
    return by_tile(members, "shard").applyInArrow(search_tile, output_schema)


def _find_candidate_pairs(
    tile: pa.Table, split: int | None, dim: int, min_cosine: float, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs found from either endpoint, within one part or across two divided at `split`."""
    points = _normalise_vectors(tile["vector"], dim)
    if split is None:
        is_candidate = range_search(
            points, _induced_subgraph(tile), points, min_cosine, beam_width
        )
        return np.nonzero(np.triu(is_candidate | is_candidate.T, 1))
    left_points = points[:split]
    right_points = points[split:]
    is_candidate = np.zeros((len(left_points), len(right_points)), bool)
    if is_candidate.size:
        is_candidate |= range_search(
            right_points,
            _induced_subgraph(tile[split:]),
            left_points,
            min_cosine,
            beam_width,
        )
        is_candidate |= range_search(
            left_points,
            _induced_subgraph(tile[:split]),
            right_points,
            min_cosine,
            beam_width,
        ).T
    left, right = np.nonzero(is_candidate)
    return left, right + split


def _induced_subgraph(part: pa.Table) -> np.ndarray:
    """Return the merged graph restricted to this part's nodes, indexed by row number."""
    adjacency_lists = part["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency_lists.flatten(), part["node"])
        .fill_null(NO_NEIGHBOUR)
        .to_numpy()
    )
    sources = pc.list_parent_indices(adjacency_lists).to_numpy()
    return edges_to_adjacency(
        len(part), sources[targets != NO_NEIGHBOUR], targets[targets != NO_NEIGHBOUR]
    )


def _shares_earlier_shard(shards: pa.ChunkedArray, shard: int) -> np.ndarray:
    """Return a boolean mask of the node pairs that also share a lower-numbered shard."""
    shard_ids = _shard_matrix(shards)
    mask = np.zeros((len(shard_ids), len(shard_ids)), bool)
    for earlier_shard in np.unique(shard_ids[shard_ids < shard]):
        members = np.nonzero(shard_ids == earlier_shard)[0]
        mask[np.ix_(members, members)] = True
    return mask


def _true_link_counts(
    nodes: DataFrame, audit_sample: pa.Table, dim: int, min_cosine: float
) -> DataFrame:
    """Count by brute force the other nodes that match each audited `node`, as `expected`."""
    ids = audit_sample["node"].to_numpy()
    queries, query_norms = _rescale_vectors(audit_sample["vector"], dim)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for row_slice in block_slices(len(batch), 256):
                matrix, norms = _rescale_vectors(batch["vector"][row_slice], dim)
                in_range = (
                    queries @ matrix.T / np.outer(query_norms, norms) >= min_cosine
                )
                counts += (
                    in_range & (ids[:, None] != batch["node"][row_slice].to_numpy())
                ).sum(axis=1)
        yield pa.record_batch({"node": ids[counts > 0], "expected": counts[counts > 0]})

    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_matches, "node bigint, expected bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))


def _compute_recall(ground_truth: DataFrame, matches: DataFrame) -> float:
    """Return the lower of micro-averaged (per-link) and macro-averaged (per-node) recall."""
    found_count = zeroifnull(F.sum("nodes")).alias("found")
    per_node = (
        ground_truth.join(matches, "node", "left")
        .groupBy("node", "expected")
        .agg(found_count)
    )
    recalls = F.sum("found") / F.sum("expected"), avg(col("found") / col("expected"))
    return per_node.agg(least(*recalls, lit(1.0))).first()[0]
