"""Executor-side filtering and verification of near-duplicate line pairs within buckets.

A line is represented in a bucket by an *entry* that holds its features. Its text is only fetched
when the features are not enough to decide a pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlsight.llm import arrays
from crawlsight.llm.edit_distance import (
    EditDistanceFilter,
    symbol_bitmasks,
    which_are_similar,
    greedy_within_distance,
)
from crawlsight.llm.line_keys import N_FINGERPRINT_PARTS, flatten_code_points

SHORT_LINE_CHARACTERS = 48
_BATCH_PAIRS = 1 << 16
_BATCH_BYTES = 1 << 20
_N_EARLIER_BUCKETS = 16
# Pairs within this fraction of the maximum Hamming distance are verified first.
_LIKELY_MATCH_RATIO = 2 / 3
# Length classes are 4% apart, and the last one starts at about 40,000 characters.
_LENGTH_CLASS_SCALE = 24

# ``head`` packs the line's prefix at four bits per character, zero-padded past the end of the line.
# The first half of the prefix is in the low nibbles and the second half in the high nibbles.
FEATURES_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8", N_FINGERPRINT_PARTS),
        ("head", "u1", SHORT_LINE_CHARACTERS // 2),
        ("length", "<i4"),
    ]
)
# Two entries are only compared if their ``side`` values sum to zero.
MEMBER_DTYPE = np.dtype(
    [("bucket", "<i8"), ("line", "<i8"), ("component", "<i8"), ("side", "<i4")]
)
ENTRY_DTYPE = np.dtype([*MEMBER_DTYPE.descr, ("traits", FEATURES_DTYPE)])
# Adds some of the line's lower bucket ids, so that few pairs are verified in more than one bucket.
CANDIDATE_DTYPE = np.dtype(
    [
        *MEMBER_DTYPE.descr,
        ("traits", FEATURES_DTYPE),
        ("earlier", "<i8", _N_EARLIER_BUCKETS),
    ]
)

Pairs = tuple[np.ndarray, np.ndarray]


def compute_line_features(lines: pa.Array, fingerprints: np.ndarray) -> np.ndarray:
    """Build the features (fingerprint, packed prefix and length) of each normalised line."""
    code_points, offsets = flatten_code_points(
        pc.utf8_slice_codeunits(lines, 0, SHORT_LINE_CHARACTERS)
    )
    symbols = np.zeros((len(lines), SHORT_LINE_CHARACTERS), np.uint8)
    symbols[np.arange(SHORT_LINE_CHARACTERS) < np.diff(offsets)[:, None]] = (
        code_points & 15
    )
    features = np.empty(len(lines), FEATURES_DTYPE)
    features["fingerprint"] = fingerprints.view(np.uint64)
    first_half, second_half = np.hsplit(symbols, 2)
    features["head"] = first_half | second_half << 4
    features["length"] = pc.utf8_length(lines).to_numpy()
    return features


def length_classes(lengths: np.ndarray) -> np.ndarray:
    """Quantise line lengths into one-byte classes on a logarithmic scale."""
    return np.minimum(np.log(lengths) * _LENGTH_CLASS_SCALE, 255).astype(np.uint8)


def has_length_compatible_neighbour(
    buckets: np.ndarray, classes: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return False for members whose bucket definitely has no other line of compatible length."""
    tolerance = int(-np.log(max(min_similarity, 1e-9)) * _LENGTH_CLASS_SCALE + 1e-6) + 1
    n_bits = len(buckets).bit_length()
    # Packing in the class and row index truncates bucket ids. Collisions only add false positives.
    sorted_keys = np.sort((buckets << 8 | classes) << n_bits | np.arange(len(buckets)))
    close = np.flatnonzero(np.diff(sorted_keys >> n_bits) <= tolerance)
    has_neighbour = np.zeros(len(buckets), bool)
    has_neighbour[sorted_keys[np.append(close, close + 1)] & (1 << n_bits) - 1] = True
    return has_neighbour


def find_nearest_neighbours(
    entries: np.ndarray, window_size: int, max_bits: int, min_similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each entry's nearest neighbour among the preceding ``window_size`` in its bucket.

    Returns the sorted entries, each neighbour's line id (-1 if none) and a mask of resolved
    entries. An entry is resolved if its only candidates are its own nearest neighbour and the
    entries that chose it as theirs.

    Long lines that barely pass the fingerprint filter are not chosen as neighbours. They are rarely
    similar, and all remaining pairs that end up in different components are verified later anyway.
    """
    entries = entries.take(
        np.lexsort((entries["traits"]["fingerprint"][:, 0], entries["bucket"]))
    )
    sizes = np.diff(arrays.run_offsets(entries["bucket"]))
    rows, sentinel = np.arange(len(entries)), 1 << 62
    starts = rows - np.minimum(arrays.concat_ranges(0, sizes), window_size)
    nearest = np.full(len(entries), sentinel)
    n_unresolved = np.zeros(len(entries), int)
    pair_filter = _PairFilter(entries, max_bits, min_similarity)
    for later, earlier in pair_filter.pairs(rows, starts, rows):
        np.add.at(n_unresolved, np.append(later, earlier), 1)
        distances = pair_filter.distances(later, earlier).astype(int)
        is_likely = (distances <= _LIKELY_MATCH_RATIO * max_bits) | (
            pair_filter.lengths[later] <= SHORT_LINE_CHARACTERS
        )
        np.minimum.at(nearest, later[is_likely], (distances << 32 | earlier)[is_likely])
    is_paired = nearest < sentinel
    neighbours = nearest & 0xFFFFFFFF
    n_unresolved -= is_paired + np.bincount(
        neighbours[is_paired], minlength=len(entries)
    )
    # Buckets larger than the window are only partially scanned, so they stay unresolved.
    is_resolved = (n_unresolved == 0) & np.repeat(sizes <= window_size + 1, sizes)
    return entries, np.where(is_paired, entries["line"][neighbours], -1), is_resolved


def candidate_mask(
    entries: np.ndarray, max_bits: int, min_similarity: float
) -> np.ndarray:
    """Flag entries that have a candidate match from another component in their bucket."""
    is_candidate = np.zeros(len(entries), bool)
    for left, right in _cross_component_pairs(entries, max_bits, min_similarity):
        is_candidate[left] = is_candidate[right] = True
    return is_candidate


def earlier_buckets(members: np.ndarray) -> np.ndarray:
    """Return lower bucket ids of each member's line, hashed into fixed slots (zero if empty).

    The two low bits encode the line's side in that bucket. Members of word-based buckets get all
    zeros, because those buckets accept pairs that other buckets reject.
    """
    unique_lines, line_indices = np.unique(members["line"], return_inverse=True)
    bucket_ids = members["bucket"] >> 2
    lowest = np.full((len(unique_lines), _N_EARLIER_BUCKETS), np.iinfo(np.int64).max)
    np.minimum.at(
        lowest,
        (line_indices, bucket_ids % _N_EARLIER_BUCKETS),
        bucket_ids << 2 | members["side"] + 1,
    )
    lowest = lowest[line_indices]
    current = members["bucket"][:, None]
    return np.where((lowest >> 2 < current >> 2) & (current & 1 == 0), lowest, 0)


def near_duplicate_mask(
    left: pa.Array, right: pa.Array, min_similarity: float
) -> np.ndarray:
    """Flag similar line pairs. A greedy pass confirms most matches without an exact check."""
    max_lengths = np.maximum(
        pc.utf8_length(left).to_numpy(), pc.utf8_length(right).to_numpy()
    )
    is_similar = greedy_within_distance(
        left, right, _allowed_edits(max_lengths, min_similarity)
    )
    rows = np.flatnonzero(~is_similar)
    texts = zip(left.take(rows).to_numpy(False), right.take(rows).to_numpy(False))
    is_similar[rows] = which_are_similar(texts, min_similarity)
    return is_similar


def find_component_links(
    candidates: np.ndarray, words: pa.Array, max_bits: int, min_similarity: float
) -> list[tuple[int, int]]:
    """Return a spanning forest over components that have a verified candidate pair in a bucket."""
    slices = arrays.text_slices(words, _BATCH_BYTES)
    symbols = np.concatenate(
        [flatten_code_points(words[batch])[0].astype(np.uint8) & 15 for batch in slices]
    )
    lengths = candidates["traits"]["length"].astype(int)
    edit_filter = EditDistanceFilter(symbols, arrays.lengths_to_offsets(lengths))
    earlier = candidates["earlier"].T.copy()
    opposite = earlier + 2 * (1 - (earlier & 3))
    components = candidates["component"].copy()
    links = []

    def verify_and_merge(left: np.ndarray, right: np.ndarray) -> None:
        max_lengths = np.maximum(lengths[left], lengths[right])
        rows = np.flatnonzero(
            edit_filter.allow(left, right, _allowed_edits(max_lengths, min_similarity))
        )
        for batch in arrays.bounded_slices(
            arrays.lengths_to_offsets(max_lengths[rows]), _BATCH_BYTES
        ):
            pairs = np.stack([left[rows[batch]], right[rows[batch]]])
            pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
            texts = zip(*(words.take(side).to_pylist() for side in pairs))
            for pair in pairs.T[which_are_similar(texts, min_similarity)]:
                low, high = sorted(components[pair].tolist())
                if low != high:
                    components[components == high] = low
                    links.append((low, high))

    pending, n_pending = [], 0
    for left, right in _cross_component_pairs(candidates, max_bits, min_similarity):
        needs_check = components[left] != components[right]
        for slot, opposite_slot in zip(earlier, opposite):
            needs_check &= slot[left] != opposite_slot[right]
        pending.append((left[needs_check], right[needs_check]))
        if (n_pending := n_pending + needs_check.sum()) >= _BATCH_PAIRS:
            verify_and_merge(*map(np.concatenate, zip(*pending)))
            pending, n_pending = [], 0
    if n_pending:
        verify_and_merge(*map(np.concatenate, zip(*pending)))
    return links


def _allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    return (lengths * (1 - min_similarity) + 1e-9).astype(int)


def _cross_component_pairs(
    entries: np.ndarray, max_bits: int, min_similarity: float
) -> Iterator[Pairs]:
    """Yield batches of row indices for candidate pairs in the same bucket but different components.

    At least one entry of each pair is outside the bucket's largest component, and only entries of
    compatible length are compared.
    """
    order = np.lexsort((entries["component"], entries["bucket"]))
    is_bucket_start = arrays.opens_run(entries["bucket"][order])
    buckets = np.cumsum(is_bucket_start) - 1
    groups = (
        np.cumsum(is_bucket_start | arrays.opens_run(entries["component"][order])) - 1
    )
    size_keys = np.bincount(groups)[groups] << 32 | groups
    in_largest = (
        size_keys
        == np.maximum.reduceat(size_keys, np.flatnonzero(is_bucket_start))[buckets]
    )
    sort_keys = (2 * buckets + in_largest) << 32 | entries["traits"]["length"][order]
    key_order = np.argsort(sort_keys)
    order = order[key_order]
    sort_keys = sort_keys[key_order]
    pair_filter = _PairFilter(entries.take(order), max_bits, min_similarity)
    lower_bounds = sort_keys - np.clip(pair_filter.allowed, 0, pair_filter.lengths)
    rows = np.flatnonzero(~in_largest[key_order])
    ranges_outside_largest = np.searchsorted(sort_keys, lower_bounds[rows]), rows
    ranges_in_largest = (
        np.searchsorted(sort_keys, lower_bounds[rows] + (1 << 32)),
        np.searchsorted(lower_bounds, sort_keys[rows] + (1 << 32), "right"),
    )
    for starts, ends in (ranges_outside_largest, ranges_in_largest):
        for left, right in pair_filter.pairs(rows, starts, ends):
            yield order[left], order[right]


class _PairFilter:
    """Prunes entry pairs by fingerprint distance, then by lower bounds on edit distance."""

    def __init__(self, entries: np.ndarray, max_bits: int, min_similarity: float):
        features = entries["traits"]
        self.lengths = features["length"].astype(int)
        self.allowed = _allowed_edits(self.lengths, min_similarity)
        self._max_bits = max_bits
        self._parts = features["fingerprint"].T.copy()
        self._components = entries["component"].copy()
        self._sides = entries["side"].astype("i1")
        self._is_short = self.lengths <= SHORT_LINE_CHARACTERS
        # Word-based buckets have odd ids.
        self._is_checked = self._is_short | (entries["bucket"] & 1 == 1)
        self._heads = features["head"].copy().view(np.uint64)
        # Build a unary-encoded symbol histogram for each short line.
        short_rows = np.flatnonzero(self._is_short)
        bitmasks = symbol_bitmasks(self._symbols(short_rows)) & _low_bit_masks(
            self.lengths[short_rows]
        )
        unary = _low_bit_masks(np.arange(SHORT_LINE_CHARACTERS + 1)).astype(np.uint8)
        self._tallies = np.zeros((2, len(entries)), np.uint64)
        self._tallies[:, short_rows] = (
            unary.take(np.bitwise_count(bitmasks).T).view(np.uint64).T
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance between the fingerprints of each pair."""
        return _hamming_distances(self._parts, left, right)

    def pairs(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Pairs]:
        """Pair each row with its ``[start, end)`` range and yield passing pairs in batches."""
        pending, n_pending = [], 0
        rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
        for batch in arrays.bounded_slices(
            arrays.lengths_to_offsets(ends - starts), _BATCH_PAIRS
        ):
            pending.append(
                self._by_counts(*self._by_bits(rows[batch], starts[batch], ends[batch]))
            )
            n_pending += len(pending[-1][0])
            if n_pending >= _BATCH_PAIRS // 2 or n_pending and batch.stop == len(rows):
                yield self._by_heads(*map(np.concatenate, zip(*pending)))
                pending, n_pending = [], 0

    def _by_bits(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pairs:
        counts = ends - starts
        min_start = starts.min()
        max_end = ends.max()
        if len(rows) * (max_end - min_start) > 4 * counts.sum():
            left = np.repeat(rows, counts)
            right = arrays.concat_ranges(starts, counts)
            is_close = self._are_close(left, right)
            return left[is_close], right[is_close]
        # When the ranges mostly overlap, a dense comparison is cheaper than enumerating the pairs.
        is_close = self._are_close(rows[:, None], np.arange(min_start, max_end))
        row_indices, right = np.divmod(np.flatnonzero(is_close), max_end - min_start)
        right += min_start
        in_range = (starts[row_indices] <= right) & (right < ends[row_indices])
        return rows[row_indices[in_range]], right[in_range]

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_close = self.distances(left, right) <= self._max_bits
        is_close |= self._is_checked[left] & self._is_checked[right]
        return is_close & (self._sides[left] == -self._sides[right])

    def _by_counts(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Filter by length and symbol counts. An edit changes at most two of these, each by one."""
        max_edits = np.maximum(self.allowed[left], self.allowed[right])
        length_diffs = abs(self.lengths[left] - self.lengths[right])
        count_diffs = _hamming_distances(self._tallies, left, right)
        count_diffs *= self._is_short[left] & self._is_short[right]
        keep = (length_diffs <= max_edits) & (
            length_diffs + count_diffs <= 2 * max_edits
        )
        keep &= self._components[left] != self._components[right]
        return left[keep], right[keep]

    def _by_heads(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Filter by prefix edit distance. Trimming equal-length suffixes never adds edits."""
        length_diffs = self.lengths[left] - self.lengths[right]
        shorter, longer = np.where(length_diffs < 0, [left, right], [right, left])
        keep = self.allowed[longer] >= SHORT_LINE_CHARACTERS
        rows = np.flatnonzero(~keep)
        batch_size = _BATCH_PAIRS // 16
        rows = rows[np.argsort(self.lengths[longer[rows]])]
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            edits = self._head_edits(shorter[batch], longer[batch])
            keep[batch] = edits <= self.allowed[longer[batch]]
        return left[keep], right[keep]

    def _head_edits(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        bitmasks = symbol_bitmasks(self._symbols(shorter)).T.ravel()
        vert_neg = np.zeros(len(shorter), np.uint64)
        mask_offsets = 16 * np.arange(len(shorter))
        vert_pos = ~vert_neg
        width = min(self.lengths[longer].max(), SHORT_LINE_CHARACTERS)
        for symbols in self._symbols(longer).T[:width].copy():
            matches = bitmasks.take(mask_offsets + symbols)
            diag_zero = (
                ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
            )
            horiz_nonpos = (diag_zero | vert_pos) ^ vert_neg
            horiz_neg = diag_zero & vert_pos
            horiz_nonpos += horiz_nonpos
            overlap = diag_zero & horiz_nonpos
            vert_pos = horiz_neg + horiz_neg | horiz_nonpos ^ overlap
            vert_neg = diag_zero ^ overlap
        length_diffs = self.lengths[longer] - self.lengths[shorter]
        prefix_mask = _low_bit_masks(np.maximum(width - length_diffs, 0))
        n_pos, n_neg = np.bitwise_count(
            [vert_pos & prefix_mask, vert_neg & prefix_mask]
        )
        return width + n_pos - n_neg

    def _symbols(self, rows: np.ndarray) -> np.ndarray:
        """Unpack each row's prefix into a zero-padded block of 64 symbols."""
        heads = self._heads.take(rows, 0)
        padding = np.zeros((len(rows), 8 - 2 * heads.shape[1]), np.uint64)
        return np.hstack([heads, heads >> 4, padding]).view(np.uint8) & 15


def _hamming_distances(
    parts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    distances = np.zeros(np.broadcast_shapes(left.shape, right.shape), np.uint16)
    for part in parts:
        distances += np.bitwise_count(part[left] ^ part[right])
    return distances


def _low_bit_masks(n_bits: np.ndarray) -> np.ndarray:
    return ((1 << n_bits) - 1).view(np.uint64)
