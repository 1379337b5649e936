"""Voronoi partitioning and per-region similarity joins under the Jaccard distance.

Each set is assigned to the *home* region of its nearest pivot. By the triangle inequality, its
neighbors can only belong to pivots at most twice the join radius further away, so it is replicated
as a *guest* to the regions within that bound. Replicas go only to regions with a lower id, and each
split flags its replicas with one bit of a bitmask. Every matching pair then has disjoint bitmasks
in exactly one leaf region, which is where it is counted.

Unrelated texts are all at distance 1 from each other, so they would be within the replication
bound of every region. Sets that are far from all pivots therefore go to an outlier region, whose
virtual pivot is at a fixed distance from every set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow.compute as pc

from crawlsight.llm import arrays
from crawlsight.llm.shingles import Sets

N_PIVOTS = 16
N_MARKS = 63

_LEAF_SETS = 24
_TILE_SETS = 512
_TILE_ELEMENTS = 4096
_EPSILON = 1e-9


@dataclass(frozen=True)
class Split:
    """Region assignments after a split, with one entry per home assignment or replica."""

    rows: np.ndarray
    regions: np.ndarray
    is_guest: np.ndarray


class Overlaps:
    """Pairwise intersection and union sizes between two collections of sets."""

    def __init__(self, left: Sets, right: Sets):
        self.shared = _intersection_sizes(left, right)
        self.united = left.sizes[:, None] + right.sizes - self.shared

    def distances(self) -> np.ndarray:
        return 1 - self.shared / self.united

    def within(self, radius: Fraction) -> np.ndarray:
        """Return whether each distance is at most ``radius``, using exact integer arithmetic."""
        return (
            self.united - self.shared
        ) * radius.denominator <= self.united * radius.numerator


def reindex_elements(sets: Sets) -> Sets:
    """Dictionary-encode set elements as zero-based ids, as the rest of this module expects."""
    return Sets(pc.dictionary_encode(sets.values).indices.to_numpy(), sets.offsets)


def select_pivots(sets: Sets, candidates: np.ndarray, radius: Fraction) -> np.ndarray:
    """Greedily select the candidates that are far from all previously selected pivots."""
    distances = Overlaps(sets.take(candidates), sets.take(candidates)).distances()
    selected: list[int] = []
    for candidate, row in enumerate(distances):
        if (row[selected] > _max_pivot_distance(radius)).all():
            selected.append(candidate)
    return candidates[selected]


def split(distances: np.ndarray, radius: Fraction) -> Split:
    """Assign sets to regions by their distances to the pivots. Outliers go to the last region."""
    outlier_distance = _max_pivot_distance(radius)
    distances = np.column_stack([distances, np.full(len(distances), outlier_distance)])
    home_regions = distances.argmin(axis=1)[:, None]
    # No set is further than ``outlier_distance`` from its home pivot, which also caps the bound.
    replication_bound = np.minimum(
        distances.min(axis=1) + 2 * float(radius), outlier_distance + float(radius)
    )
    region_ids = np.arange(distances.shape[1])
    is_assigned = (distances <= replication_bound[:, None] + _EPSILON) & (
        region_ids <= home_regions
    )
    rows, regions = np.nonzero(is_assigned)
    return Split(rows, regions, regions != home_regions[rows, 0])


def join_region(
    sets: Sets,
    replica_masks: np.ndarray,
    core_ids: np.ndarray,
    weights: np.ndarray,
    radius: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's connected component root (lowest row index) and total neighbor weight.

    Pairs that share a replica bit or a non-negative core id are skipped and handled elsewhere.
    """
    roots = np.arange(len(sets))
    neighbor_weights = np.zeros(len(sets), np.int64)
    first_free_bit = int(replica_masks.max()).bit_length()
    for rows, leaf_masks in _split_into_leaves(
        sets, np.arange(len(sets)), replica_masks, first_free_bit, radius
    ):
        tiles = [
            slice(start, start + _TILE_SETS)
            for start in range(0, len(rows), _TILE_SETS)
        ]
        for i, left_tile in enumerate(tiles):
            for right_tile in tiles[i:]:
                left, right = rows[left_tile], rows[right_tile]
                adjacency = (
                    leaf_masks[left_tile, None] & leaf_masks[right_tile] == 0
                ) & (left[:, None] < right)
                adjacency &= (core_ids[left, None] != core_ids[right]) | (
                    core_ids[right] < 0
                )
                if adjacency.any():
                    adjacency &= Overlaps(sets.take(left), sets.take(right)).within(
                        radius
                    )
                    neighbor_weights[left] += adjacency @ weights[right]
                    neighbor_weights[right] += weights[left] @ adjacency
                    left_indices, right_indices = np.nonzero(
                        adjacency & (roots[left, None] != roots[right])
                    )
                    roots = _merge_components(
                        roots, left[left_indices], right[right_indices]
                    )
    return roots, neighbor_weights


def _max_pivot_distance(radius: Fraction) -> float:
    """Return the outlier cutoff, chosen to exclude unrelated sets with a margin of one radius."""
    return float(max(radius, min(1 - 2 * radius, 3 * radius)))


def _split_into_leaves(
    sets: Sets,
    rows: np.ndarray,
    replica_masks: np.ndarray,
    depth: int,
    radius: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split a region as long as doing so reduces the number of candidate pairs."""
    if len(rows) > _LEAF_SETS and depth < N_MARKS:
        n_candidates = min(max(N_PIVOTS, len(rows) // _LEAF_SETS), _TILE_SETS // 4)
        candidates = np.random.default_rng(depth).choice(
            rows, n_candidates, replace=False
        )
        pivots = select_pivots(sets, candidates, radius)
        assignments = split(
            Overlaps(sets.take(rows), sets.take(pivots)).distances(), radius
        )
        if np.square(np.bincount(assignments.regions)).sum() < 0.98 * len(rows) ** 2:
            child_masks = (
                replica_masks[assignments.rows]
                | assignments.is_guest.astype(np.int64) << depth
            )
            for region in np.unique(assignments.regions):
                in_region = assignments.regions == region
                yield from _split_into_leaves(
                    sets,
                    rows[assignments.rows[in_region]],
                    child_masks[in_region],
                    depth + 1,
                    radius,
                )
            return
    yield rows, replica_masks


def _intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute intersection sizes as tiled products of indicator matrices over common elements."""
    if len(left) > _TILE_SETS:
        tiles = np.array_split(np.arange(len(left)), -(-len(left) // _TILE_SETS))
        return np.concatenate(
            [_intersection_sizes(left.take(tile), right) for tile in tiles]
        )
    is_present = np.zeros((2, max(left.values.max(), right.values.max()) + 1), bool)
    is_present[0, left.values] = is_present[1, right.values] = True
    common = np.flatnonzero(is_present[0] & is_present[1])
    element_to_column = np.full(is_present.shape[1], -1, np.int32)
    element_to_column[common] = np.arange(len(common))
    coordinates = [
        (arrays.parent_indices(side.sizes), element_to_column[side.values])
        for side in (left, right)
    ]
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _TILE_ELEMENTS):
        width = min(_TILE_ELEMENTS, len(common) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_tile = np.flatnonzero((columns >= start) & (columns < start + width))
            matrix[rows[in_tile], columns[in_tile] - start] = 1
        intersections += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersections


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the lowest index in each node's component."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
