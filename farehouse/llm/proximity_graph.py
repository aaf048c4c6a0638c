"""Single-layer proximity graph over one task's unit vectors, with robust pruning and range search.

Pruning and search follow Subramanya et al., "DiskANN" (2019). A graph is stored as a matrix with
one adjacency list per row, padded with `NO_NEIGHBOUR`. Pruning is vectorised across nodes, and
search across queries.
"""

from __future__ import annotations

import numpy as np

from farehouse.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from farehouse.llm.vectors import block_slices, rowwise_inner_products

NO_NEIGHBOUR = -1

_NODES_PER_STEP = 256
_PAIRS_PER_STEP = 4096


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point that minimises the sum of squared distances to all others."""
    return int((points @ points.sum(axis=0)).argmax())


def edges_to_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, preserving each node's neighbour order."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), NO_NEIGHBOUR)
    edge_mask = np.arange(graph.shape[1]) < degrees[:, None]
    graph[edge_mask] = targets[np.argsort(sources, kind="stable")]
    return graph


def adjacency_to_edges(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(graph != NO_NEIGHBOUR)[0], graph[graph != NO_NEIGHBOUR]


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each given pair of rows, in batches of a few thousand."""
    products = np.empty(len(left_rows), left.dtype)
    for pairs in block_slices(len(left_rows), _PAIRS_PER_STEP):
        operands = left.take(left_rows[pairs], axis=0), right.take(
            right_rows[pairs], axis=0
        )
        products[pairs] = rowwise_inner_products(*operands)
    return products


def build_graph(points: np.ndarray, max_degree: int, alpha: float) -> np.ndarray:
    """Build a graph linking each point to at most `max_degree` neighbours.

    Three quarters are selected by pruning its nearest neighbours and reverse neighbours. The rest are
    long-range edges pruned from random points, so a search can escape a cluster of near duplicates.
    """
    num_nodes = len(points)
    random_degree = max_degree // 4
    nearest = np.empty((num_nodes, min(max_degree + 1, num_nodes)), np.intp)
    for rows in block_slices(num_nodes, _NODES_PER_STEP):
        ranked = np.argpartition(-points[rows] @ points.T, nearest.shape[1] - 1)
        nearest[rows] = ranked[:, : nearest.shape[1]]
    graph = robust_prune(points, nearest, max_degree - random_degree, alpha)
    # Use column-major order so that truncation keeps the reverse neighbours that rank a hub highest.
    _, sources = np.nonzero(graph.T != NO_NEIGHBOUR)
    reverse_graph = edges_to_adjacency(
        num_nodes, graph.T[graph.T != NO_NEIGHBOUR], sources
    )[:, : max_degree - random_degree]
    graph = robust_prune(
        points, np.hstack([graph, reverse_graph]), max_degree - random_degree, alpha
    )
    random_candidates = np.random.default_rng(num_nodes).integers(
        num_nodes, size=(num_nodes, 2 * random_degree)
    )
    return np.hstack(
        [graph, robust_prune(points, random_candidates, random_degree, alpha)]
    )


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, max_degree: int, alpha: float
) -> np.ndarray:
    """Select up to `max_degree` neighbours from each node's candidates, nearest first.

    A candidate is pruned if a selected neighbour is `alpha` times closer to it than the node is.
    """
    graph = np.full((len(points), max_degree), NO_NEIGHBOUR)
    for rows in block_slices(len(points), _NODES_PER_STEP):
        batch = candidates[rows]
        distances = 1 - np.einsum("nd,ncd->nc", points[rows], points[batch])
        order = np.argsort(distances, axis=1)
        batch, distances = (
            np.take_along_axis(values, order, 1) for values in (batch, distances)
        )
        vectors = points[batch]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        pairwise_distances = 1 - vectors @ np.ascontiguousarray(
            vectors.transpose(0, 2, 1)
        )
        occludes = (alpha**2 * pairwise_distances <= distances[:, None]) | (
            batch[:, :, None] == batch[:, None]
        )
        eligible = (batch != NO_NEIGHBOUR) & (
            batch != np.arange(rows.start, rows.stop)[:, None]
        )
        degrees = np.zeros(len(batch), np.intp)
        for rank in range(batch.shape[1]):
            selected_rows = np.flatnonzero(eligible[:, rank] & (degrees < max_degree))
            graph[rows.start + selected_rows, degrees[selected_rows]] = batch[
                selected_rows, rank
            ]
            degrees[selected_rows] += 1
            eligible[selected_rows] &= ~occludes[selected_rows, rank]
    return graph


def greedy_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Run beam search from the medoid to convergence and return the top `beam` nodes per query."""
    entry_point = find_medoid(points)
    top_nodes = np.full((len(queries), beam), NO_NEIGHBOUR)
    cosines = np.full(top_nodes.shape, -np.inf, points.dtype)
    top_nodes[:, 0], cosines[:, 0] = entry_point, queries @ points[entry_point]
    frontier = top_nodes != NO_NEIGHBOUR
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [entry_point, NO_NEIGHBOUR]] = True
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        rank = frontier[active].argmax(axis=1)
        frontier[active, rank] = False
        neighbours = graph[top_nodes[active, rank]]
        unvisited = ~visited[active[:, None], neighbours]
        query_idx = active[np.nonzero(unvisited)[0]]
        nodes = neighbours[unvisited]
        visited[query_idx, nodes] = True
        neighbour_cosines = np.full(neighbours.shape, -np.inf, points.dtype)
        neighbour_cosines[unvisited] = paired_inner_products(
            queries, query_idx, points, nodes
        )
        order = np.argsort(-np.hstack([cosines[active], neighbour_cosines]), axis=1)[
            :, :beam
        ]
        for current, new in (
            (top_nodes, neighbours),
            (cosines, neighbour_cosines),
            (frontier, unvisited),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), order, 1
            )
    return top_nodes


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-point mask of the matches found with similarity of at least `min_cosine`.

    Greedy search finds seed nodes near each query. A breadth-first search then follows edges in both
    directions until it finds no more points in range. The number of matches is not capped.
    """
    sources, targets = adjacency_to_edges(graph)
    packed_edges = np.sort(
        np.concatenate([sources << 32 | targets, targets << 32 | sources])
    )
    sources, targets = np.divmod(packed_edges[run_start_mask(packed_edges)], 1 << 32)
    degrees = np.bincount(sources, minlength=len(points))
    edge_offsets = lengths_to_offsets(degrees)

    matches = np.zeros((len(queries), len(points)), bool)
    for rows in block_slices(len(queries)):
        visited = np.zeros_like(matches[rows])
        reached = visited.copy()
        reached[
            adjacency_to_edges(greedy_search(points, graph, queries[rows], beam))
        ] = True
        if queries is points:
            np.fill_diagonal(reached[:, rows], True)
        while len(frontier := np.flatnonzero(reached & ~visited)):
            visited |= reached
            query_idx, nodes = np.divmod(frontier, len(points))
            in_range = (
                paired_inner_products(queries[rows], query_idx, points, nodes)
                >= min_cosine
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
            matches[rows.start + query_idx, nodes] = True
            for pairs in block_slices(len(nodes), _PAIRS_PER_STEP):
                counts = degrees[nodes[pairs]]
                neighbours = targets[concat_ranges(edge_offsets[nodes[pairs]], counts)]
                reached[np.repeat(query_idx[pairs], counts), neighbours] = True
    return matches
