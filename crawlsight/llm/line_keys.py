"""SimHash fingerprints and blocking keys for finding near-duplicates among normalised lines."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlsight.llm import arrays

N_FINGERPRINT_PARTS = 4

# With shorter n-grams, long lines in the same language all get similar fingerprints.
_NGRAM_SIZE = 6
_N_WORD_BLOCKS = 4
_N_MINHASH_BINS = 1 << 4
# Shingle size in characters, keyed by the minimum line length it applies to.
_SHINGLE_SIZES = {0: 4, 32: 8, 80: 16}
_PADDING = "  "
_HASH_MULTIPLIERS = arrays.mix64(
    np.arange(max(_NGRAM_SIZE, *_SHINGLE_SIZES.values()))
) | np.uint64(1)
# Words use a polynomial hash of their bytes. The modular inverse shifts a hash to any offset.
_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
_HASH_BASE_POWERS = _HASH_BASE ** np.arange(1 << 13, dtype=np.uint64)
# Hashes per window, few enough to stay in the CPU cache across the many passes over them.
_WINDOW_SIZE = 1 << 15
# N-grams per matrix, and the number of row strips it is split into. Their sum fills three bits.
_SHEET, _N_STRIPS = 60_000, 7
# Stored as arrays so that NumPy does not convert them on each of the many short calls.
_MIX_INCREMENT = np.array(arrays.GOLDEN_GAMMA)
_MIX_MULTIPLIERS = [
    np.array(factor, np.uint64) for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
]
_MIX_SHIFTS = [np.array(shift, np.uint64) for shift in (30, 27, 31)]


def simhash(lines: pa.Array) -> np.ndarray:
    """Return the SimHash of each line as ``N_FINGERPRINT_PARTS`` 64-bit integers.

    Each bit is a majority vote over the hashes of the line's distinct n-grams. Lines of similar
    length are batched as the columns of a matrix, whose rows are summed per bit.
    """
    n_grams = (
        pc.utf8_length(lines).to_numpy().astype(int)
        + 2 * len(_PADDING)
        - _NGRAM_SIZE
        + 1
    )
    rows = np.argsort(-n_grams)[: np.count_nonzero(n_grams > 0)]
    n_grams = n_grams[rows]
    min_hashes = np.empty(len(rows), np.uint64)
    max_height = int(n_grams.max(initial=0)) + _N_STRIPS
    votes = np.zeros(
        (max_height.bit_length(), N_FINGERPRINT_PARTS, len(rows)), np.uint64
    )
    heights, n_duplicates = np.empty((2, len(rows)), np.uint64)
    for line_slice, matrix in _ngram_matrices(lines.take(rows), n_grams):
        (height, width), min_hashes[line_slice] = matrix.shape, matrix.min(0)
        duplicates = _duplicate_indices(_mix64_into(matrix, matrix))
        matrix.put(duplicates, 0)
        heights[line_slice], n_duplicates[line_slice] = height, np.bincount(
            duplicates % width, minlength=width
        )
        strips = map(_parts, matrix.reshape(_N_STRIPS, -1, width))
        votes[: height.bit_length(), :, line_slice] = _bit_sliced_counts(
            strips, height.bit_length()
        )
    # The n-gram with the minimum hash gets an extra half vote, which breaks ties without bias.
    doubled_votes = [_parts(arrays.mix64(min_hashes)), *votes]
    # The zeroed duplicates all voted for the same bits, so raise those bits' threshold to match.
    biased_bits = _parts(np.zeros(1, np.uint64))
    majority = biased_bits & _counts_exceed(doubled_votes, heights + n_duplicates)
    majority |= ~biased_bits & _counts_exceed(doubled_votes, heights - n_duplicates)
    bits = np.unpackbits(majority.T.ravel().view(np.uint8), bitorder="little")
    fingerprints = np.zeros((len(lines), N_FINGERPRINT_PARTS), np.int64)
    fingerprints[rows] = (
        np.packbits(bits).view(np.int64).reshape(-1, N_FINGERPRINT_PARTS)
    )
    return fingerprints


def word_blocking_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word blocking keys and the row index for each.

    Lines that differ by one substituted, inserted or deleted word share a key. The words are split
    into blocks, and each key hashes the prefix and suffix around one block. Each line is also split
    as if it had one more word.
    """
    data, offsets = arrays.flatten_bytes(lines)
    stride_powers = _HASH_BASE ** np.arange(
        0, len(data) + 1, len(_HASH_BASE_POWERS), np.uint64
    )
    prefix_sums = np.outer(stride_powers, _HASH_BASE_POWERS).ravel()[: len(data) + 1]
    prefix_sums[1:] *= data
    prefix_sums.cumsum(out=prefix_sums)
    spaces = np.concatenate([[-1], np.flatnonzero(data == ord(" ")), [len(data)]])
    space_offsets = np.searchsorted(spaces, offsets) - 1
    n_words = np.diff(space_offsets) + np.array([1, 2]).reshape(2, 1, 1)
    bounds = np.arange(_N_WORD_BLOCKS + 1)[:, None] * n_words // _N_WORD_BLOCKS
    starts = bounds[:, :-1]
    ends = bounds[:, 1:]
    line_starts = offsets[:-1]
    line_ends = offsets[1:]
    prefix_ends = spaces[space_offsets[:-1] + starts].clip(line_starts, line_ends)
    suffix_starts = (spaces[space_offsets[1:] + 1 - (n_words - ends)] + 1).clip(
        line_starts, line_ends
    )
    inverse_powers = _HASH_BASE_INVERSE ** offsets.view(np.uint64)
    prefix_hashes = (
        prefix_sums[prefix_ends] - prefix_sums[line_starts]
    ) * inverse_powers[:-1]
    suffix_hashes = (
        prefix_sums[line_ends] - prefix_sums[suffix_starts]
    ) * inverse_powers[1:]
    non_empty = starts < ends
    return (
        arrays.mix64(
            (prefix_hashes + suffix_hashes + arrays.mix64(n_words))[non_empty]
        ),
        non_empty.nonzero()[2],
    )


def minhash_keys(
    lines: pa.Array, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return MinHash keys and the row index for each.

    Lines with many character shingles in common are likely to share keys. A line's shingle hashes
    are partitioned into bins, and the minimum of each bin is a key. A line uses every shingle size
    that a shorter similar line could use.
    """
    lengths = pc.utf8_length(lines).to_numpy()
    sentinel = np.iinfo(np.uint64).max
    keys = [np.empty(0, np.uint64)]
    row_indices = [np.empty(0, np.int64)]
    for (min_length, shingle_size), end in zip(
        _SHINGLE_SIZES.items(), [*_SHINGLE_SIZES, np.inf][1:]
    ):
        rows = np.flatnonzero(
            (lengths >= min_length) & (lengths * min_similarity < end)
        )
        if not len(rows):
            continue
        widths = lengths[rows] + 2 * len(_PADDING)
        code_points = _padded_code_points(
            lines.take(rows), widths - lengths[rows], shingle_size
        )
        min_hashes = np.full((len(rows) + 1) * _N_MINHASH_BINS, sentinel, np.uint64)
        bin_offsets = np.repeat(_N_MINHASH_BINS * np.arange(len(rows)), widths)
        # Shingles that cross a line boundary go to an extra set of bins, which is discarded.
        bin_offsets[
            _incomplete_ngram_positions(arrays.lengths_to_offsets(widths), shingle_size)
        ] = (len(rows) * _N_MINHASH_BINS)
        for window, hashes in _ngram_hashes(
            code_points, shingle_size, len(bin_offsets)
        ):
            bins = _mix64_into(hashes, hashes).view(np.int64) & _N_MINHASH_BINS - 1
            bins += bin_offsets[window]
            np.minimum.at(min_hashes, bins, hashes)
        min_hashes = min_hashes[:-_N_MINHASH_BINS]
        filled_bins = np.flatnonzero(min_hashes != sentinel)
        keys.append(arrays.mix64(min_hashes[filled_bins]))
        row_indices.append(rows[filled_bins // _N_MINHASH_BINS])
    return np.concatenate(keys), np.concatenate(row_indices)


def flatten_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lines, and the line offsets."""
    lengths = pc.utf8_length(lines).to_numpy()
    return decode_utf8(arrays.flatten_bytes(lines)[0]), arrays.lengths_to_offsets(
        lengths
    )


def decode_utf8(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def _padded_code_points(
    lines: pa.Array, gaps: np.ndarray, n_trailing: int
) -> np.ndarray:
    """Return the code points with ``gaps`` spaces after each line and padding at both ends."""
    padded = pc.binary_join_element_wise(lines, pc.binary_repeat(" ", gaps), "")
    leading, trailing = (
        np.full(n, ord(" "), np.uint8) for n in (len(_PADDING), n_trailing)
    )
    return decode_utf8(
        np.concatenate([leading, arrays.flatten_bytes(padded)[0], trailing])
    )


def _ngram_matrices(
    lines: pa.Array, n_grams: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``lines``, each with a matrix holding one column of n-gram hashes per line.

    ``lines`` must be sorted by descending length.
    """
    heights = n_grams + -n_grams % _N_STRIPS
    bounds = [0]
    while (start := bounds[-1]) < len(lines):
        bounds.append(min(start + max(_SHEET // heights[start], 1), len(lines)))
    n_padding = np.repeat(heights[bounds[:-1]], np.diff(bounds)) - n_grams
    suffixes = pc.binary_repeat(" ", n_padding + len(_PADDING))
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(_PADDING, lines, suffixes, "")
    )
    for start, end in pairwise(bounds):
        code_points = (
            decode_utf8(data[offsets[start] : offsets[end]]).reshape(end - start, -1).T
        )
        matrix = np.empty((heights[start], end - start), np.uint64)
        line_slice = slice(start, end)
        for rows, hashes in _ngram_hashes(code_points, _NGRAM_SIZE, len(matrix)):
            matrix[rows] = hashes
        # Pad shorter lines with their first n-gram, since duplicate n-grams only count once.
        columns = arrays.parent_indices(n_padding[line_slice])
        matrix[
            arrays.concat_ranges(n_grams[line_slice], n_padding[line_slice]), columns
        ] = matrix[0, columns]
        yield line_slice, matrix


def _duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the flat indices of all but one occurrence of each hash within each column.

    Each hash is written to a hash table slot, and those overwritten by a different hash are retried.
    Equal hashes in different columns map to different slots.
    """
    n_bits = max(hashes.size, 4 * _SHEET).bit_length()
    slots = (hashes >> 64 - n_bits).view(np.int64)
    slots ^= np.arange(hashes.shape[1])
    slots = slots.ravel()
    indices = np.arange(hashes.size, dtype=np.min_scalar_type(hashes.size))
    hash_table = np.empty(1 << n_bits, indices.dtype)
    duplicates = []
    while len(indices):
        hash_table[slots] = indices
        stored_indices = hash_table[slots]
        collisions = np.flatnonzero(stored_indices != indices)
        is_duplicate = hashes.take(indices[collisions]) == hashes.take(
            stored_indices[collisions]
        )
        duplicates.append(indices[collisions.compress(is_duplicate)])
        collisions = collisions.compress(~is_duplicate)
        indices = indices[collisions]
        slots = slots[collisions]
    return np.concatenate(duplicates, dtype=np.int64)


def _parts(hashes: np.ndarray) -> np.ndarray:
    """Derive the hashes for every fingerprint part by repeatedly mixing those of the first."""
    parts = np.empty((N_FINGERPRINT_PARTS, *hashes.shape), np.uint64)
    parts[0] = hashes
    for previous, part in pairwise(parts):
        _mix64_into(previous, part)
    return parts


def _ngram_hashes(
    code_points: np.ndarray, n: int, count: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield windows over the first ``count`` positions, with the n-gram hash at each position."""
    size = max(_WINDOW_SIZE // code_points[0].size, 4 * n)
    for start in range(0, count, size):
        end = min(start + size, count)
        hashes = code_points[start : end + n - 1].astype(np.uint64, "C")
        n_hashed = 1
        while n_hashed < n:
            step = min(n_hashed, n - n_hashed)
            extended = hashes[:-step] * _HASH_MULTIPLIERS[n_hashed]
            extended += hashes[step:]
            hashes, n_hashed = extended, n_hashed + step
        yield slice(start, end), hashes


def _mix64_into(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Compute :func:`arrays.mix64` of ``values``, writing into ``hashes`` to avoid copies."""
    shifted = np.add(values, _MIX_INCREMENT, hashes) >> _MIX_SHIFTS[0]
    for factor, shift in zip(_MIX_MULTIPLIERS, _MIX_SHIFTS[1:]):
        hashes ^= shifted
        hashes *= factor
        np.right_shift(hashes, shift, shifted)
    hashes ^= shifted
    return hashes


def _incomplete_ngram_positions(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the positions with fewer than ``n`` characters left in their line."""
    counts = np.minimum(np.diff(offsets), n - 1)
    return arrays.concat_ranges(offsets[1:] - counts, counts)


def _bit_sliced_counts(strips: Iterator[np.ndarray], n_planes: int) -> list[np.ndarray]:
    """Count how often each bit is set per part and column, as bit planes, least significant first.

    Strips are accumulated as they arrive, while still in the CPU cache. The rows of their sum are
    then added up.
    """
    levels = [[] for _ in range(_N_STRIPS.bit_length())]
    for carry in strips:
        for level in levels:
            level.append(carry)
            if len(level) < 3:
                break
            carry = _carry_save_add(level.pop(), level.pop(), level[0])
    bit_planes, carries = [], []
    for level in [*levels, *[[]] * n_planes][:n_planes]:
        rows = np.concatenate(
            [*(strip.swapaxes(0, 1).copy() for strip in level), *carries]
        )
        carries = []
        while n := len(rows) // 3:
            carries.append(
                _carry_save_add(rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n])
            )
            rows = rows[2 * n :]
        if len(rows) == 2:
            carries.append(rows[:1] & rows[1:])
            rows = rows[:1] ^ rows[1:]
        bit_planes.append(rows[0])
    return bit_planes


def _carry_save_add(
    left: np.ndarray, right: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Add two arrays bitwise into ``total`` and return the carries. Overwrites both operands."""
    right ^= left
    left ^= total
    total ^= right
    left |= right
    left ^= total
    return left


def _counts_exceed(bit_planes: list[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Return a mask of the bits whose bit-sliced count exceeds their column's threshold."""
    exceeds = np.zeros_like(bit_planes[0])
    for bit, plane in enumerate(bit_planes):
        exceeds = np.where(thresholds >> bit & 1 == 1, exceeds & plane, exceeds | plane)
    return exceeds
