"""A flat, robust-pruned proximity graph over the unit vectors of one shard.

Implements the Vamana graph from Subramanya et al., "DiskANN" (2019). Searches are vectorized across
queries, so each hop takes a few array operations. Node IDs are row indices, and -1 means no node.
"""

from collections.abc import Iterator

import numpy as np

from boxledger.llm.arrays import merge_labels, nonzero_indices

NO_NODE = -1

_MEDOIDS = 8
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
# Also expand nodes within this margin below the threshold, as they may lead to nodes above it.
_SLACK = 0.05
# Sentinel for an empty beam slot: infinite distance, NO_NODE, and the expanded flag set.
_EMPTY_BEAM_SLOT = 0x7F800000_FFFFFFFF


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows as float64, scaling them first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the row-wise cosine similarities of ``left[left_idx]`` and ``right[right_idx]``."""
    result = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        result[batch] = np.einsum(
            "pd,pd->p", left[left_idx[batch]], right[right_idx[batch]]
        )
    return result


def compute_centroids(
    vectors: np.ndarray, max_clusters: int, threshold: float
) -> np.ndarray:
    """Compute up to ``max_clusters`` centroids with spherical k-means.

    Clusters whose mean pairwise similarity is near or above the threshold are merged, so a large
    group of near-duplicates is not split across many clusters.
    """
    rng = np.random.default_rng(0)
    centroids = vectors[
        rng.choice(len(vectors), min(max_clusters, len(vectors)), replace=False)
    ]
    for _ in range(8):
        labels = (vectors @ centroids.T).argmax(axis=1)
        membership = labels == np.unique(labels)[:, None]
        means = (membership @ vectors) / membership.sum(axis=1, keepdims=True)
        similar_pairs = np.nonzero(means @ means.T >= threshold - _SLACK)
        means = means[np.unique(merge_labels(np.arange(len(means)), *similar_pairs))]
        centroids = means / np.maximum(
            np.linalg.norm(means, axis=1, keepdims=True), 1e-12
        )
    return centroids


def find_medoids(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the nodes nearest to the cluster centroids, used as entry points for every search."""
    return np.unique(
        (compute_centroids(vectors, _MEDOIDS, threshold) @ vectors.T).argmax(axis=1)
    )


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's nearest nodes found, their cosine similarities, and the nodes expanded.

    Each beam slot is packed into one integer so that a plain sort orders the beam. From high to low
    bits, it holds a float32 distance, the node ID, and a flag set once the node has been expanded.
    """
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = True
    beams = np.full((len(queries), beam), _EMPTY_BEAM_SLOT)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    path = []
    while len(active):
        flat_idx = active[:, None] * visited.shape[1] + candidates
        distances = (
            2 - (vectors.take(candidates, axis=0) @ queries[active, :, None])[..., 0]
        )
        bits = distances.astype(np.float32, copy=False).view(np.int32).astype(np.int64)
        new_slots = np.where(
            visited.take(flat_idx), _EMPTY_BEAM_SLOT, bits << 32 | candidates << 1
        )
        visited.put(flat_idx, True)
        best = np.sort(np.hstack([beams[active], new_slots]), axis=1)[:, :beam]

        first_unexpanded = np.arange(len(active)), (best & 1).argmin(axis=1)
        selected = best[first_unexpanded]
        best[first_unexpanded] = selected | 1
        beams[active] = best
        active = active[selected & 1 == 0]
        nodes = _decode_node_ids(selected[selected & 1 == 0])
        candidates = graph.take(nodes, axis=0)
        path.append(np.full(len(queries), NO_NODE))
        path[-1][active] = nodes
    scores = 2 - (beams >> 32).astype(np.int32).view(np.float32)
    return _decode_node_ids(beams), scores, np.stack(path, axis=1)


def _decode_node_ids(beam_slots: np.ndarray) -> np.ndarray:
    return beam_slots.astype(np.int32) >> 1


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping occluded candidates.

    A candidate is occluded if it is closer to a selected neighbour than to the node. Any remaining
    slots are filled with candidates that are occluded by a distance ratio of at most ``alpha``.
    """
    rows = np.arange(len(nodes))
    points = vectors.take(candidates, axis=0)

    def compute_distances(origins: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (points @ origins[:, :, None])[..., 0], 1e-6))

    distances = compute_distances(vectors[nodes])
    occlusion = np.where(
        (candidates == NO_NODE) | (candidates == nodes[:, None]), np.inf, 0
    )
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for rank in range(degree):
        # Distances are at most 2, so the penalty ranks occluded candidates last.
        cost = np.where(occlusion > alpha, np.inf, distances + 4 * (occlusion > 1))
        best = cost.argmin(axis=1)
        neighbours[:, rank] = np.where(
            cost[rows, best] < np.inf, candidates[rows, best], NO_NODE
        )
        occlusion = np.maximum(
            occlusion, distances / compute_distances(points[rows, best])
        )
        occlusion[candidates == neighbours[:, rank, None]] = np.inf
    return neighbours


def build_graph(
    vectors: np.ndarray, entry_points: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build the adjacency lists, inserting entry points first, then the rest in growing batches."""
    graph = np.full((len(vectors), degree), NO_NODE)
    rest = np.random.default_rng(0).permutation(
        np.setdiff1d(np.arange(len(vectors)), entry_points)
    )
    order = np.concatenate([entry_points, rest])
    offset = 0
    while offset < len(order):
        nodes = order[
            offset : offset + min(max(offset, len(entry_points)), _QUERY_BATCH_SIZE)
        ]
        path = greedy_search(vectors, graph, entry_points, vectors[nodes], beam)[2]
        graph[nodes] = robust_prune(vectors, nodes, path, degree, alpha)
        targets, sources = _collect_reverse_edges(nodes, graph[nodes], degree)
        candidates = np.hstack([graph[targets], sources])
        graph[targets] = robust_prune(vectors, targets, candidates, degree, alpha)
        offset += len(nodes)
    return graph


def _collect_reverse_edges(
    nodes: np.ndarray, neighbours: np.ndarray, degree: int
) -> tuple:
    """Group the new nodes' edges by target, keeping up to ``degree`` source nodes per target."""
    ranks, rows = np.nonzero(neighbours.T != NO_NODE)
    order = np.argsort(neighbours[rows, ranks], kind="stable")
    edge_targets = neighbours[rows, ranks][order]
    edge_sources = nodes[rows][order]
    targets, starts, target_rows = np.unique(
        edge_targets, return_index=True, return_inverse=True
    )
    columns = np.arange(len(edge_targets)) - starts[target_rows]
    within_degree = columns < degree
    sources = np.full((len(targets), degree), NO_NODE)
    sources[target_rows[within_degree], columns[within_degree]] = edge_sources[
        within_degree
    ]
    return targets, sources


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    own_nodes: np.ndarray,
    beam: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) pairs with cosine similarity near or above the threshold.

    Results are seeded by a greedy search from the medoids, plus the query's own node if it has one.
    They are then expanded along edges in both directions until no new nodes are in range, so the
    number of results is not limited by the beam width.
    """
    entry_points = find_medoids(vectors, threshold)
    n_nodes = len(vectors)
    adjacency = np.zeros((n_nodes + 1, n_nodes + 1), bool)
    adjacency[np.arange(n_nodes)[:, None], graph] = True
    edge_bits = np.packbits((adjacency | adjacency.T)[:n_nodes, :n_nodes], axis=1)

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        rows = np.arange(len(batch))
        nodes, scores, _ = greedy_search(vectors, graph, entry_points, batch, beam)
        in_range = np.zeros((len(batch), n_nodes + 1), bool)
        in_range[
            rows[:, None], np.where(scores >= threshold - _SLACK, nodes, NO_NODE)
        ] = True
        in_range[rows, own_nodes[start + rows]] = True
        in_range = in_range[:, :n_nodes]
        visited = in_range.copy()
        query_idx, node_idx = nonzero_indices(in_range)
        while len(query_idx):
            active, group_starts = np.unique(query_idx, return_index=True)
            reached = np.bitwise_or.reduceat(edge_bits[node_idx], group_starts)
            query_idx, node_idx = nonzero_indices(
                np.unpackbits(reached, axis=1, count=n_nodes) & ~visited[active]
            )
            query_idx = active[query_idx]
            visited[query_idx, node_idx] = True
            is_near = (
                cosine_similarities(batch, query_idx, vectors, node_idx)
                >= threshold - _SLACK
            )
            query_idx = query_idx[is_near]
            node_idx = node_idx[is_near]
            in_range[query_idx, node_idx] = True
        query_idx, node_idx = nonzero_indices(in_range)
        yield start + query_idx, node_idx
