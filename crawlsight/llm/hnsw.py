"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are numbered in random order and each layer holds a prefix of
the nodes in the layer below. A layer is therefore an adjacency array with one row per node, padded
with -1, and node 0 is the entry point. Both searches and insertions run in vectorised batches.
"""

import numpy as np

from crawlsight.llm import arrays

_SEARCH_BATCH_SIZE = 128
_EXPANDED_PER_STEP = 4


def build(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Build the layers, base first. Nodes have up to ``degree`` neighbours, doubled in the base."""
    layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
    while len(layers[-1]) >= 2 * degree:
        layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
    start = 1
    while start < len(vectors):
        batch = np.arange(
            start, min(2 * start, start + _SEARCH_BATCH_SIZE, len(vectors))
        )
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            new_nodes = batch[batch < len(layer)]
            entries = nearest[:, :1]
            nearest = _search_layer(vectors, layer, vectors[batch], entries, 1)
            if len(new_nodes):
                candidates = _search_layer(
                    vectors, layer, vectors[new_nodes], entries[: len(new_nodes)], beam
                )
                _connect_nodes(vectors, layer, new_nodes, candidates)
        start += len(batch)
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return ``beam`` approximate nearest neighbours per query, nearest first, padded with -1."""
    results = np.empty((len(queries), beam), np.int32)
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = queries[start : start + _SEARCH_BATCH_SIZE]
        entries = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers[1:]):
            entries = _search_layer(
                vectors, layer, batch, entries, min(beam, _EXPANDED_PER_STEP)
            )
        results[start : start + len(batch)] = _search_layer(
            vectors, layers[0], batch, entries, beam
        )
    return results


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search on one layer until each query's top ``beam`` nodes are all expanded."""
    rows = np.arange(len(queries))
    # The extra column is a sentinel, indexed by the padding value -1.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = visited[rows[:, None], entries] = True
    best = np.full((len(queries), beam), -1, np.int32)
    best[:, : entries.shape[1]] = entries
    scores = _similarities(vectors, queries, best)
    is_open = best >= 0
    while len(rows := np.flatnonzero(is_open.any(axis=1))):
        row_idx = rows[:, None]
        col_idx = np.argsort(~is_open[rows], axis=1, kind="stable")[
            :, :_EXPANDED_PER_STEP
        ]
        is_open[row_idx, col_idx] = False
        nodes = best[row_idx, col_idx]
        neighbours = np.where(nodes[:, :, None] < 0, -1, layer[nodes]).reshape(
            len(rows), -1
        )
        neighbours[visited[row_idx, neighbours]] = -1
        neighbours.sort(axis=1)
        neighbours = neighbours[:, (neighbours < 0).sum(axis=1).min() :]
        neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = -1
        visited[row_idx, neighbours] = True
        merged = np.hstack(
            [scores[rows], _similarities(vectors, queries[rows], neighbours)]
        )
        top = np.arange(len(rows))[:, None], np.argsort(-merged, axis=1)[:, :beam]
        scores[rows] = merged[top]
        best[rows] = np.hstack([best[rows], neighbours])[top]
        is_open[rows] = np.hstack([is_open[rows], neighbours >= 0])[top]
    return best


def _connect_nodes(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray, nearest: np.ndarray
) -> None:
    """Link new nodes bidirectionally to the best of their search results and other new nodes."""
    earlier = np.where(nodes < nodes[:, None], nodes, -1)
    layer[nodes] = _select_neighbours(
        vectors, nodes, np.hstack([nearest, earlier]), layer.shape[1]
    )
    row, col = np.nonzero(layer[nodes] >= 0)
    targets = layer[nodes[row], col]
    order = np.argsort(targets, kind="stable")
    bounds = arrays.run_offsets(targets[order])
    affected = targets[order[bounds[:-1]]]
    counts = np.diff(bounds)
    candidates = np.full((len(affected), counts.max()), -1, np.int32)
    candidates[arrays.parent_indices(counts), arrays.concat_ranges(0, counts)] = nodes[
        row[order]
    ]
    candidates = -np.sort(-np.hstack([layer[affected], candidates]), axis=1)
    to_prune = candidates[:, layer.shape[1]] >= 0
    layer[affected] = candidates[:, : layer.shape[1]]
    layer[affected[to_prune]] = _select_neighbours(
        vectors, affected[to_prune], candidates[to_prune], layer.shape[1]
    )


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, width: int
) -> np.ndarray:
    """Select each node's neighbours, leaving a quarter of its slots free for later links.

    Candidates closer to the node than to any previously selected neighbour take priority. This
    diversity heuristic keeps dense clusters connected to the rest of the graph.
    """
    scores = _similarities(vectors, vectors[nodes], candidates)
    rows = np.arange(len(nodes))[:, None]
    nearest = np.argsort(-scores, axis=1)[:, : 2 * width]
    candidates = candidates[rows, nearest]
    scores = scores[rows, nearest]
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    pruned = candidates < 0
    for col in range(candidates.shape[1] - 1):
        pruned[:, col + 1 :] |= dominates[:, col, col + 1 :] & ~pruned[:, col, None]
    selected = candidates[
        rows, np.argsort(pruned, axis=1, kind="stable")[:, : width - width // 4]
    ]
    return np.pad(
        selected, ((0, 0), (0, width - selected.shape[1])), constant_values=-1
    )


def _similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    scores = (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    scores[nodes < 0] = -np.inf
    return scores
