"""Executor-side steps of the Jaccard join: profile blocks, split region chunks and join tiles."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from crawlsight.llm import arrays, blocks, voronoi
from crawlsight.llm.shingles import Sets, shingle_sets

# Each Spark-level split uses one low bit of ``marks``. Higher bits are for tiles and their splits.
MAX_SPLITS = 24
# Sentinel core id for sets that can only match smaller sets. They never match each other, and
# sharing this id skips the comparisons between them.
ISOLATED = 2**63 - 1


@dataclass(frozen=True)
class JoinTasks:
    """Settings and task functions for one join. ``region_shingles`` is the chunk size limit."""

    threshold: float
    n_words: int
    count_links: bool
    region_shingles: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def radius(self) -> Fraction:
        """The maximum Jaccard distance at which two sets are linked."""
        return 1 - Fraction(self.threshold).limit_denominator(1_000_000)

    def profile_block(
        self, block: pa.Table, lookup_counts: blocks.CountLookup
    ) -> pa.Table:
        """Return each row's shared prefix shingles (``rare``), plus its digest and text if any.

        The prefix holds enough of a row's rarest shingles that any matching set must contain one of
        them. A matching set of equal or greater size must contain one of the first ``n_rarest``.
        """
        sets = shingle_sets(block["text"], self.n_words)
        counts = lookup_counts(sets.values)
        parent_rows = arrays.parent_indices(sets.sizes)
        by_rarity = np.argsort(parent_rows << 32 | counts, kind="stable")
        max_missing = sets.sizes * self.radius.numerator // self.radius.denominator
        prefix = by_rarity[
            arrays.concat_ranges(
                sets.offsets[:-1], np.minimum(max_missing + 1, sets.sizes)
            )
        ]
        shared = prefix[counts[prefix] > 1]
        n_shared = np.bincount(parent_rows[shared], minlength=len(sets))
        ratio = self.radius / (2 - self.radius)
        n_rarest = n_shared - (
            max_missing - sets.sizes * ratio.numerator // ratio.denominator
        )
        digests = [
            (
                hashlib.blake2b(sets.values[start:end], digest_size=16).digest()
                if any_shared
                else None
            )
            for start, end, any_shared in zip(sets.offsets, sets.offsets[1:], n_shared)
        ]
        rare = arrays.list_array(
            sets.values[shared].view(np.int64), arrays.lengths_to_offsets(n_shared)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "hash": block["hash"],
                "n_shingles": sets.sizes,
                "rare": rare,
                "n_rarest": np.maximum(n_rarest, 0),
                "digest": pa.array(digests, pa.binary()),
                "text": block["text"].take(
                    pa.array(np.arange(len(sets)), mask=n_shared == 0)
                ),
            }
        )

    def split_chunk(
        self, chunk: pa.Table, pivot_sample: pa.Table, depth: int
    ) -> pa.Table:
        """Return one row for each member of the chunk and subregion (``part``) it is assigned to."""
        projected = chunk.select(
            ["node", "text", "load", "copies", "region", "marks", "core"]
        )
        if not len(chunk):
            return projected.append_column("part", pa.array([], pa.int32()))
        texts = pa.chunked_array(pivot_sample["text"].chunks + chunk["text"].chunks)
        sets = voronoi.reindex_elements(shingle_sets(texts, self.n_words))
        pivots = voronoi.select_pivots(sets, np.arange(len(pivot_sample)), self.radius)
        members = sets.take(np.arange(len(pivot_sample), len(sets)))
        overlaps = voronoi.Overlaps(members, sets.take(pivots))
        parts = voronoi.split(overlaps.distances(), self.radius)
        marks = (
            chunk["marks"].to_numpy()[parts.rows]
            | parts.is_guest.astype(np.int64) << depth
        )

        # Sets within the radius of a pivot are connected; those within half are pairwise linked.
        is_close = overlaps.within(self.radius / 2 if self.count_links else self.radius)
        cores = chunk["core"].to_numpy()[parts.rows]
        eligible = np.flatnonzero(
            (marks == 0) & _has_no_core(cores) & (parts.regions < len(pivots))
        )
        new_core_rows = eligible[
            is_close[parts.rows[eligible], parts.regions[eligible]]
        ]
        cores[new_core_rows] = pivot_sample["node"].to_numpy()[
            pivots[parts.regions[new_core_rows]]
        ]
        primary_rows = np.flatnonzero(marks == 0)
        if len(primary_rows) and not self.count_links:
            cores[primary_rows] = self._grow_cores(
                members.take(parts.rows[primary_rows]), cores[primary_rows]
            )
        return (
            projected.drop_columns(["marks", "core"])
            .take(parts.rows)
            .append_column("marks", pa.array(marks))
            .append_column("core", pa.array(cores))
            .append_column("part", pa.array(parts.regions, pa.int32()))
        )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked node's edge to its component root and link count within the tile."""
        tile = tile.sort_by("node")
        nodes, marks, cores, copies, chunks, low, high = (
            tile[name].to_numpy()
            for name in ("node", "marks", "core", "copies", "chunk", "low", "high")
        )
        if low[0] != high[0]:
            marks = marks | np.where(chunks == low, 1, 2) << MAX_SPLITS
        sets = voronoi.reindex_elements(shingle_sets(tile["text"], self.n_words))
        roots, n_links = voronoi.join_region(sets, marks, cores, copies, self.radius)
        linked = np.flatnonzero(n_links)
        return pa.table(
            {
                "node": nodes[linked],
                "target": nodes[roots[linked]],
                "n_links": n_links[linked],
            }
        )

    def _grow_cores(self, sets: Sets, cores: np.ndarray) -> np.ndarray:
        """Propagate core ids to unassigned sets that are connected to a core within the chunk."""
        zeros = np.zeros(len(sets), np.int64)
        roots, _ = voronoi.join_region(sets, zeros, cores, zeros, self.radius)
        core_by_root = np.full(len(sets), -1)
        is_unassigned = _has_no_core(cores)
        np.maximum.at(core_by_root, roots[~is_unassigned], cores[~is_unassigned])
        return np.where(
            is_unassigned & (core_by_root[roots] >= 0), core_by_root[roots], cores
        )


def _has_no_core(cores: np.ndarray) -> np.ndarray:
    return (cores < 0) | (cores == ISOLATED)
