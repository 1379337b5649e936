"""Line similarity checks based on normalised edit distance.

Spark's ``levenshtein`` takes quadratic time even on lines that differ in one word.

The bit-parallel routines use Myers/Hyyro notation for the dynamic programming (DP) matrix:
``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, ``d0`` marks
zero diagonal deltas, and ``peq`` holds the match bitmask of each symbol.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from crawlsight.llm import arrays

_GROUP_CHARACTERS = 1 << 19
# Minimum batch sizes for the greedy and exact algorithms. Smaller batches are faster pair by pair.
_MIN_GREEDY, _MIN_GROUP = 8, 64
_LONG_LINE_CHARACTERS = 1500
# Number of DP columns per lookup, summed over all pairs.
_STRIP_CELLS = 1 << 14
# Window sizes in bytes for comparing two lines and for resynchronising them after a mismatch.
_STRETCH, _LEAP = 128, 24
# Candidate byte offsets for resynchronising two lines, by descending cost, and the rank of each.
_RESYNC_OFFSETS = np.array(
    sorted(product(range(_LEAP), repeat=2), key=lambda skip: (-max(skip), -sum(skip)))
).T
_RESYNC_RANKS = (
    np.argsort(_RESYNC_OFFSETS[0] * _LEAP + _RESYNC_OFFSETS[1])
    .astype(np.int16)
    .reshape(_LEAP, _LEAP, 1)
)
# Candidate numbers of words to skip in each line to resynchronise after a mismatch.
_SKIP_OFFSETS = sorted(product(range(4), repeat=2), key=max)[1:]


def are_similar(one: str, other: str, min_similarity: float) -> bool:
    """Check that the edit distance is at most ``1 - min_similarity`` times the longer length."""
    return bool(which_are_similar([(one, other)], min_similarity)[0])


def which_are_similar(
    pairs: Iterable[tuple[str, str]], min_similarity: float
) -> np.ndarray:
    """Evaluate :func:`are_similar` for each pair, batching pairs of similar length."""
    results, buckets = [], defaultdict(list)
    for row, (one, other) in enumerate(pairs):
        limit = int(max(len(one), len(other)) * (1 - min_similarity) + 1e-9)
        left, right = one.split(" "), other.split(" ")
        for _ in ("front", "back"):
            n_equal = len(commonprefix([left, right]))
            left = left[n_equal:][::-1]
            right = right[n_equal:][::-1]
        trimmed = sorted([" ".join([*left, ""]), " ".join([*right, ""])], key=len)
        cost = width = len(trimmed[1])
        if width > _LONG_LINE_CHARACTERS:
            # Word-level alignment gives an upper bound that is usually tight enough.
            cost = _word_alignment_cost(left, right, limit)
        results.append(cost <= limit)
        if cost > limit:
            buckets[max(64, width).bit_length()].append((row, limit, *trimmed))
    is_similar = np.array(results, bool)
    for magnitude, candidates in buckets.items():
        candidates.sort(key=lambda candidate: len(candidate[3]))
        batch_size = max(_GROUP_CHARACTERS >> magnitude, 1)
        for start in range(0, len(candidates), batch_size):
            rows, limits, sources, targets = zip(
                *candidates[start : start + batch_size]
            )
            is_similar[list(rows)] = edit_distances(sources, targets, limits) <= limits
    return is_similar


def greedy_within_distance(
    sources: pa.Array, targets: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Return True for each pair of lines whose greedy alignment cost is within its limit.

    Scan both lines while their bytes match, then skip to the nearest positions where they match
    again. The longer skip, in bytes, is an upper bound on the character edits for each mismatch.
    """
    (left, l_bounds), (right, r_bounds) = arrays.flatten_bytes(
        sources
    ), arrays.flatten_bytes(targets)
    left, right = (
        sliding_window_view(np.pad(x, (0, _STRETCH)), _STRETCH) for x in (left, right)
    )
    cursors, ends = np.stack([l_bounds[:-1], r_bounds[:-1]]), np.stack(
        [l_bounds[1:], r_bounds[1:]]
    )
    within_limit, active = np.zeros(len(limits), bool), np.arange(len(limits))
    while len(active) >= _MIN_GREEDY:
        mismatches = left[cursors[0]] != right[cursors[1]]
        has_edit = mismatches.any(1)
        n_equal = np.where(has_edit, mismatches.argmax(1), _STRETCH)
        cursors += np.minimum(n_equal, (ends - cursors).min(0))
        l_grams, r_grams = (
            sliding_window_view(side[pos, : _LEAP + 3], 4, 1)
            .view(np.uint32)[..., 0]
            .T.copy()
            for side, pos in zip((left, right), cursors[:, has_edit])
        )
        skips = np.zeros_like(cursors)
        skips[:, has_edit] = _RESYNC_OFFSETS[
            :, ((l_grams[:, None] == r_grams) * _RESYNC_RANKS).max((0, 1))
        ]
        skips = np.minimum(skips, ends - cursors)
        cursors, limits = cursors + skips, limits - skips.max(0)
        remaining = ends - cursors
        within_limit[active] = remaining.max(0) <= limits
        pending = ~within_limit[active] & (abs(remaining[0] - remaining[1]) <= limits)
        active, limits, cursors, ends = (
            x[..., pending] for x in (active, limits, cursors, ends)
        )
    return within_limit


def symbol_bitmasks(symbols: np.ndarray) -> np.ndarray:
    """Return position bitmasks: a row for each of the 16 symbols, a column per 64-symbol block."""
    masks = np.full((1, symbols.size // 64), ~np.uint64(0))
    for bit in (1, 2, 4, 8):
        has_bit = np.packbits(symbols & bit, bitorder="little").view(np.uint64)
        masks = np.concatenate([masks & ~has_bit, masks & has_bit])
    return masks


class EditDistanceFilter:
    """Prefilter for candidate line pairs that compares four bits of each character.

    The DP matrix is computed 64 rows at a time, within the band reachable under the edit limit.
    Diagonals are non-decreasing, so a pair is pruned once its final diagonal exceeds the limit.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        self._starts = arrays.lengths_to_offsets(-(-self._lengths // 64))
        # Pad each line's last block with a wildcard that matches every symbol.
        padded = np.insert(symbols, np.repeat(offsets[1:], -self._lengths % 64), 16)
        padding_mask = np.packbits(padded == 16, bitorder="little").view(np.uint64)
        self._places = (symbol_bitmasks(padded) | padding_mask).T.ravel()
        self._symbols = padded & 15

    def allow(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return False for pairs whose edit distance is guaranteed to exceed their limit."""
        len_diffs = self._lengths[left] - self._lengths[right]
        shorter, longer = np.where(len_diffs < 0, [left, right], [right, left])
        feasible = abs(len_diffs) <= limits
        magnitudes = np.log2(limits + 64).astype(int)
        for magnitude in np.unique(magnitudes[feasible]).tolist():
            rows = np.flatnonzero(feasible & (magnitudes == magnitude))
            rows = rows[np.argsort(limits[rows])]
            size = max(_GROUP_CHARACTERS >> magnitude, 1)
            for batch in np.split(rows, range(size, len(rows), size)):
                feasible[batch] = self._stay_in_band(
                    shorter[batch], longer[batch], limits[batch]
                )
        return feasible

    def _stay_in_band(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        heights = self._lengths[shorter]
        len_diffs = self._lengths[longer] - self._lengths[shorter]
        slack = (limits - len_diffs) // 2
        width = 64 + limits.max()
        feasible = np.ones(len(shorter), bool)
        active = np.arange(len(shorter))
        block = 0
        # The row above a block is delta-encoded: its first cell, then cell-to-cell differences.
        base = slack.copy()
        columns = np.arange(width)[:, None]
        deltas = np.where(columns < slack, np.int8(-1), np.int8(1))
        # The last few pairs are faster to process individually.
        while 16 * len(active) >= width:
            slots = 16 * (self._starts[shorter[active]] + block)
            col_starts = 64 * (self._starts[longer[active]] + block) - slack[active]
            self._fill_block(slots, col_starts, deltas)
            base[active] += 64 + deltas[:64].sum(0, np.int32)
            deltas = np.vstack([deltas[64:], np.ones_like(deltas[:64])])
            block = block + 1
            costs = base[active] + (
                deltas * (columns < (len_diffs + slack)[active])
            ).sum(0, np.int32)
            feasible[active] = costs <= limits[active]
            pending = feasible[active] & (64 * block < heights[active])
            active = active[pending]
            deltas = deltas.compress(pending, 1)
        return feasible

    def _fill_block(
        self, slots: np.ndarray, col_starts: np.ndarray, deltas: np.ndarray
    ) -> None:
        """Advance the horizontal deltas in place from the row above a block to its last row."""
        vn = np.zeros(len(slots), np.uint64)
        strip_size = max(_STRIP_CELLS // len(slots), 1)
        vp = ~vn
        for start in range(0, len(deltas), strip_size):
            strip = deltas[start : start + strip_size]
            columns = col_starts + np.arange(start, start + len(strip))[:, None]
            not_hp_in = (strip <= 0).astype(np.uint64)
            hn_in = (strip < 0).astype(np.uint64)
            eq_masks = self._places.take(
                slots + self._symbols.take(columns, mode="clip")
            )
            eq_masks |= hn_in
            h_out = np.empty((2, *strip.shape), np.uint64)
            for eq, not_hp_shift, hn_shift, not_hp, hn in zip(
                eq_masks, not_hp_in, hn_in, *h_out
            ):
                d0 = ((eq & vp) + vp) ^ vp | eq | vn
                np.bitwise_xor(d0 | vp, vn, not_hp)
                np.bitwise_and(d0, vp, hn)
                not_hp_shift |= not_hp + not_hp
                hn_shift |= hn + hn
                overlap = d0 & not_hp_shift
                vp = hn_shift | not_hp_shift ^ overlap
                vn = d0 ^ overlap
            not_hp_out, hn_out = (h_out.view(np.int64) < 0).view(np.int8)
            strip[:] = 1 - not_hp_out - hn_out


def edit_distance(one: str, other: str, limit: int | None = None) -> int:
    """Compute the Levenshtein distance using two bit vectors per DP column (Myers, 1999).

    The vectors cover only the band reachable within ``limit``. The search exits early once the
    final cell's diagonal exceeds the limit, so results above the limit are not exact.
    """
    len_diff = len(other) - len(one)
    limit = len(one) + len(other) if limit is None else limit
    if abs(len_diff) > limit:
        return abs(len_diff)
    peq: dict[str, int] = defaultdict(int)
    distance = abs(len_diff)
    dropped_delta = 0
    top = 0
    bottom = 0
    vp = 0
    vn = 0
    for start in range(0, len(other), _STRETCH):
        end = min(start + _STRETCH, len(other))
        if (shift := start - (limit + len_diff) // 2 - top) > 0:
            dropped_delta = dropped_delta + _column_delta(vp, vn, shift)
            top = top + shift
            vp, vn = vp >> shift, vn >> shift
            peq = defaultdict(
                int, {c: mask for c, old in peq.items() if (mask := old >> shift)}
            )
        new_chars = one[bottom : end + (limit - len_diff) // 2]
        for pos, character in enumerate(new_chars, bottom - top):
            peq[character] |= 1 << pos
        vp |= (1 << len(new_chars)) - 1 << bottom - top
        bottom += len(new_chars)
        band_mask = (1 << bottom - top) - 1
        for character in other[start:end]:
            eq = peq[character]
            d0 = ((eq & vp) + vp) ^ vp | eq | vn
            not_hp_shift = ((d0 | vp) ^ vn) << 1
            overlap = d0 & not_hp_shift
            vp = ((d0 & vp) << 1 | not_hp_shift ^ overlap) & band_mask
            vn = d0 ^ overlap
        vn &= band_mask
        if end >= len_diff:
            distance = end + dropped_delta + _column_delta(vp, vn, end - len_diff - top)
        if distance > limit:
            break
    return distance


def edit_distances(
    sources: Sequence[str], targets: Sequence[str], limits: Sequence[int] | None = None
) -> np.ndarray:
    """Compute :func:`edit_distance` for each pair, splitting DP columns into 64-bit blocks.

    Each block lags one character behind the one above, so all blocks of all pairs advance as a
    wavefront. Only the band reachable within ``limits`` is computed; larger results are not exact.
    """
    heights, widths = (
        np.array(list(map(len, lines)), int) for lines in (sources, targets)
    )
    limits = np.maximum(heights, widths) if limits is None else np.array(limits)
    if len(sources) < _MIN_GROUP:
        return np.array(list(map(edit_distance, sources, targets, limits.tolist())))
    len_diffs = widths - heights
    n_columns = int(widths.max())
    ahead, behind = (
        int((limits + diff).max(initial=2)) // 2 for diff in (len_diffs, -len_diffs)
    )
    # Pad all pairs to end in the same column. Padding both lines equally preserves their distance.
    heights = n_columns - len_diffs
    padded = [
        *map(str.ljust, sources, heights),
        *(target.ljust(n_columns) for target in targets),
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    symbols = np.cumsum(np.bincount(code_points) > 0)[code_points]
    row_symbols, col_symbols = np.split(symbols, [heights.sum()])
    n_blocks = int(heights.max()) // 64 + 1
    shape = (n_blocks, len(sources))
    columns = col_symbols.reshape(len(sources), n_columns).T.copy()

    # Look up symbols six bits at a time to keep the tables small for any alphabet.
    blocks, bits = np.divmod(arrays.concat_ranges(0, heights), 64)
    starts = 64 * np.arange(n_blocks * len(sources)).reshape(shape)
    slots = starts[blocks, arrays.parent_indices(heights)]
    lookups = []
    for shift in range(0, int(symbols.max(initial=1)).bit_length(), 6):
        peq = np.zeros(64 * starts.size, np.uint64)
        np.add.at(peq, slots + (row_symbols >> shift & 63), 1 << bits.view(np.uint64))
        lookups.append((peq, columns >> shift & 63))

    all_vp = ~np.zeros(shape, np.uint64)
    all_vn = np.zeros(shape, np.uint64)
    hp_carry, hn_carry = (
        np.full((n_blocks + 1, len(sources)), bit, np.uint64) for bit in (1, 0)
    )
    for step in range(n_columns and n_columns + n_blocks - 1):
        first = max((step + 1 - ahead) // 65, step + 1 - n_columns, 0)
        last = min((step + behind) // 65, step, n_blocks - 1) + 1
        if first >= last:
            break
        band, eq = slice(first, last), ~np.uint64(0)
        for peq, digits in lookups:
            band_digits = digits[step + 1 - last : step + 1 - first][::-1]
            eq = eq & peq.take(starts[band] + band_digits)
        vp, vn = all_vp[band], all_vn[band]
        xv = eq | vn
        eq |= hn_carry[band]
        xh = ((eq & vp) + vp) ^ vp | eq
        hp, hn = vn | ~(xh | vp), vp & xh
        hp_shift = hp << 1 | hp_carry[band]
        np.bitwise_or(hn << 1 | hn_carry[band], ~(xv | hp_shift), vp)
        np.bitwise_and(hp_shift, xv, vn)
        np.right_shift(hp, 63, hp_carry[1:][band])
        np.right_shift(hn, 63, hn_carry[1:][band])
        hp_carry[first], hn_carry[first] = 1, 0
    n_bits = np.clip(heights - 64 * np.arange(n_blocks)[:, None], 0, 64)
    row_mask = np.array([(1 << n) - 1 for n in range(65)], np.uint64)[n_bits]
    n_positive, n_negative = np.bitwise_count(
        [all_vp & row_mask, all_vn & row_mask]
    ).sum(1, int)
    return n_columns + n_positive - n_negative


def _word_alignment_cost(left: list[str], right: list[str], limit: int) -> int:
    """Return the edit cost of a greedy word alignment, stopping early once it exceeds ``limit``."""
    cost = i = j = 0
    n_left, n_right = len(left), len(right)
    while i < n_left and j < n_right and cost <= limit:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        for n_removed, n_added in _SKIP_OFFSETS:
            if (
                left[i + n_removed : i + n_removed + 2]
                == right[j + n_added : j + n_added + 2]
            ):
                break
        else:
            n_removed = n_added = 1
        old = left[i : i + n_removed]
        new = right[j : j + n_added]
        cost += max(len(" ".join(old)), len(" ".join(new))) + (not old or not new)
        i, j = i + n_removed, j + n_added
    return cost + sum(len(word) + 1 for word in left[i:] + right[j:])


def _column_delta(vp: int, vn: int, n_rows: int) -> int:
    """Sum the vertical deltas over the first ``n_rows`` rows of a DP column."""
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()
