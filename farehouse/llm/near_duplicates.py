"""Near-duplicate detection using LSH on min-max hash signatures, verified by exact Jaccard similarity.

Two documents that share an LSH bucket end up in the same connected component if their shingle sets
meet the similarity threshold. To avoid enumerating every pair in a skewed bucket:

1. Deduplicate identical sets into one node, so exact duplicates add no further work.
2. Compare each node with the smallest set (the leader) in each of its buckets. This resolves a
   cluster of near duplicates in time linear in its size.
3. In buckets that still span components, prune nodes that share too few shingles with other
   components to form an edge. This eliminates buckets caused by boilerplate or templates.
4. Compare the remaining nodes exactly, in bounded-size tiles that emit only spanning edges. A
   bucket's largest component is not compared with itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
)
from farehouse.llm.links import by_tile, least_reachable
from farehouse.llm.rows import digest, lookup_rows_by_key
from farehouse.llm.shingles import (
    band_keys,
    intersection_sizes,
    min_max_signatures,
    shingle_sets,
)
from farehouse.operators.components import connected_components
from farehouse.operators.lookup import aggregate_for_skew_join
from farehouse.sources.scratch import ScratchSpace, materialize

_SLICE_BYTES = 1 << 20
_SHINGLES_PER_PART = 400_000


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The defaults give 32 bands of 4 values. The false negative rate is about 5e-6 for a pair at
    exactly 75% similarity, and about 5e-8 at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 64
    band_rows: int = 4
    sets_per_part: int = 512

    def __post_init__(self) -> None:
        if self.permutations % self.band_rows:
            raise ValueError("band_rows must divide permutations")

    def holds(self, overlap, size, other_size):
        """Check the Jaccard threshold for sets sharing `overlap` shingles. Accepts columns or arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals `doc_id`. Text that is null or has no words has no shingles or edges. Text is never
    truncated. Duplicate rows get the same result. A null id is chosen only if its component has no
    other id. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(documents, similarity).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return exactly one row per `near_duplicate_groups` component, preserving all columns.

    The row with the smallest id is kept. Identical rows are deduplicated even if they have no words.
    """
    canonical_keys = (
        _assign_duplicate_groups(documents, similarity).select("keeper.key").distinct()
    )
    return lookup_rows_by_key(documents, _row_key(), canonical_keys).select("row.*")


def _row_key() -> Column:
    return digest("doc_id", "text")


def _assign_duplicate_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id`, `size` and `keeper` (the canonical row's `doc_id` and `key`)."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = scratch.keep(
            documents.select(
                "doc_id",
                _row_key().alias("key"),
                _minhash_sketch(similarity).alias("sketch"),
            )
            .select("doc_id", "key", "sketch.*")
            .withColumn("content", coalesce("content", "key"))
        )
        nodes = scratch.keep(
            sketches.groupBy("content", "size")
            .agg(F.min(sort_key).alias("keeper"), first("bands").alias("bands"))
            .withColumn("node", monotonically_increasing_id())
        )
        nodes_with_roots = _with_roots(
            nodes, _find_components(documents, nodes, similarity, scratch)
        )
        canonical_docs = aggregate_for_skew_join(
            nodes_with_roots, "root", F.min("keeper").alias("keeper")
        )
        canonical_by_content = nodes_with_roots.select("content", "root").join(
            canonical_docs, "root"
        )
        return materialize(
            sketches.join(canonical_by_content, "content").select(
                "doc_id", "size", "keeper"
            )
        )


def _minhash_sketch(similarity: Similarity) -> Column:
    """Compute the `size`, `content` hash (null if empty) and LSH `bands` of a text's shingle set."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, similarity.shingle_words)
        signatures = min_max_signatures(shingles, sizes, similarity.permutations)
        keys = band_keys(signatures, similarity.band_rows)[sizes > 0]
        sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ]
        return struct_array(
            size=sizes,
            content=pa.array(digests, pa.binary()),
            bands=list_array(keys.ravel().view(np.int64), (sizes > 0) * keys.shape[1]),
        )

    return_type = "size bigint, content binary, bands array<bigint>"
    return make_text_udf(lambda: compute_sketches, return_type, _SLICE_BYTES)("text")


def _shingles(text: str, similarity: Similarity) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, similarity.shingle_words)
        return list_array(shingles.view(np.int64), sizes)

    return make_text_udf(lambda: compute_shingles, "array<bigint>", _SLICE_BYTES)(text)


def _find_components(
    documents: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the component `root` of each non-root `node` that has a verified edge."""
    node_buckets = nodes.select("node", "size", explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    members = scratch.keep(node_buckets.join(scratch.keep(shared_buckets), "bucket"))

    candidates = nodes.select("node", "keeper.key").join(members, "node", "left_semi")
    texts = lookup_rows_by_key(
        documents.select("doc_id", "text"), _row_key(), candidates
    )
    node_shingles = scratch.keep(
        texts.select("node", _shingles("row.text", similarity).alias("shingles"))
    )

    leaders = members.groupBy("bucket").agg(
        F.min(struct("size", "node")).alias("leader")
    )
    non_leaders = scratch.keep(
        members.join(scratch.keep(leaders), "bucket").filter(
            col("node") != col("leader.node")
        )
    )
    roots = connected_components(
        _links_to_leaders(non_leaders, node_shingles, similarity)
    )

    unresolved_members = _filter_cross_component_buckets(
        _with_roots(non_leaders.drop("leader"), roots), scratch
    )
    linkable_members = _prune_unlinkable_members(
        unresolved_members, node_shingles, similarity, scratch
    )
    tile_edges = _find_links_by_tile(
        linkable_members, node_shingles, similarity, scratch
    )
    return connected_components(roots.unionByName(tile_edges))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _links_to_leaders(
    non_leaders: DataFrame, node_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    size = col("size")
    leader_size = col("leader_size")
    pairs = (
        non_leaders.selectExpr(
            "node", "size", "leader.size AS leader_size", "leader.node AS leader"
        )
        .filter(similarity.holds(leader_size, size, leader_size))
        .distinct()
    )
    overlap = F.size(array_intersect("shingles", "leader_shingles")).cast("bigint")
    return (
        pairs.join(node_shingles, "node")
        .join(node_shingles.toDF("leader", "leader_shingles"), "leader")
        .filter(similarity.holds(overlap, size, leader_size))
        .select("node", "leader")
    )


def _find_cross_component_keys(
    rows: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Return the values of `key` that occur in more than one component."""
    spans_components = (F.min("root") < F.max("root")).alias("divided")
    return (
        rows.groupBy(key)
        .agg(spans_components, *aggregations)
        .filter("divided")
        .drop("divided")
    )


def _filter_cross_component_buckets(
    members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    cross_component_buckets = scratch.keep(
        _find_cross_component_keys(members, "bucket")
    )
    return scratch.keep(members.join(cross_component_buckets, "bucket"))


def _prune_unlinkable_members(
    members: DataFrame,
    node_shingles: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop members whose upper bound on cross-component similarity is below the threshold.

    The bound assumes that every shingle shared with another component matches. Any matching node also
    adds its component-exclusive shingles to the union, so the bucket's minimum count is included.
    """
    occurrences = (
        members.select("node", "root", "size")
        .distinct()
        .join(node_shingles, "node")
        .select("node", "root", "size", explode("shingles").alias("shingle"))
    )
    shared_shingles = occurrences.join(
        scratch.keep(_find_cross_component_keys(occurrences, "shingle")), "shingle"
    )
    overlap, size = col("count"), col("size")
    candidates = (
        shared_shingles.groupBy("node", "size")
        .count()
        .filter(similarity.holds(overlap, size, overlap))
    )
    members = scratch.keep(members.join(candidates, ["node", "size"]))
    min_exclusive = F.min(size - overlap).alias("own")
    bucket_minimums = scratch.keep(
        _find_cross_component_keys(members, "bucket", min_exclusive)
    )
    is_linkable = similarity.holds(overlap, size, overlap + col("own"))
    return scratch.keep(
        members.join(bucket_minimums, "bucket").filter(is_linkable).drop("count", "own")
    )


def _find_links_by_tile(
    members: DataFrame,
    node_shingles: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges connecting the roots of same-bucket members that meet the similarity threshold."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sizes = tile["size"].to_numpy()
        overlaps = intersection_sizes(
            tile["shingles"].combine_chunks().flatten().to_numpy(), sizes
        )
        left, right = np.nonzero(
            np.triu(similarity.holds(overlaps, sizes[:, None], sizes), 1)
        )
        roots, root_idx = np.unique(tile["root"].to_numpy(), return_inverse=True)
        merged_roots = roots[
            least_reachable(len(roots), root_idx[left], root_idx[right])
        ]
        return pa.table({"node": roots, "root": merged_roots}).filter(
            roots != merged_roots
        )

    load = greatest(
        count("*") / similarity.sets_per_part, F.sum("size") / _SHINGLES_PER_PART
    )
    buckets = scratch.keep(
        _find_cross_component_keys(
            members.groupBy("bucket", "root").agg(load.alias("load")),
            "bucket",
            max_by("root", "load").alias("largest"),
            ceil(F.max("load")).alias("inner"),
            ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
    )
    # The largest component's partitions are numbered last and paired only with those of other components.
    in_largest = col("root") == col("largest")
    outer_parts = col("outer")
    node_hash = xxhash64("node")
    partitioned = members.join(buckets, "bucket").withColumns(
        {
            "part": when(in_largest, outer_parts + pmod(node_hash, "inner")).otherwise(
                pmod(node_hash, outer_parts)
            ),
            "parts": when(in_largest, outer_parts).otherwise(
                outer_parts + col("inner")
            ),
        }
    )
    tiles = by_tile(partitioned.join(node_shingles, "node"), "bucket")
    return tiles.applyInArrow(find_tile_edges, "node bigint, root bigint")
