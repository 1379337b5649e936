"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) construction for one shard.

Induced sorting follows Nong, Zhang and Chan (2009), and PLCP follows Kärkkäinen, Manzini and
Puglisi (2009). A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type*
otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type suffix.
"""

import numpy as np

from crawlsight.llm import arrays

# Below this many slots, a vectorized step is not worth the NumPy overhead.
_SMALL_SCAN_SLOTS = 128


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers.

    The LMS positions split the text into substrings, which a first induced sort orders. Their ranks
    form a reduced text of at most half the length, whose suffix array orders the LMS suffixes. A
    second induced sort derives the order of the remaining suffixes from these.
    """
    if len(text) < 2:
        return np.zeros(len(text), np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + 1
    buckets = _Buckets(text, is_s_type)
    order = _sort_lms_substrings(text, buckets, lms_positions)
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if int(ranks.max(initial=0)) + 1 < len(ranks):
        order = suffix_array(ranks)
    return buckets.induce(lms_positions.take(order))


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous
    position. Only the remaining (irreducible) suffixes are compared, eight bytes at a time.
    """
    n = len(data)
    predecessors = np.empty(n, np.int32)
    predecessors[order] = np.append(np.int32(n), order[:-1])[:n]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    pending = np.flatnonzero(~is_reducible)
    words64 = arrays.sliding_uint64(data)
    match_ends = np.zeros(n, np.int32)
    left, right = pending, predecessors[pending]
    while len(pending):
        difference = words64[left] ^ words64[right]
        n_equal = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        n_equal = np.minimum(n_equal, n - np.maximum(left, right))
        match_ends[pending] = left + n_equal
        full_matches = np.flatnonzero(n_equal == 8)
        pending = pending[full_matches]
        left = left[full_matches] + 8
        right = right[full_matches] + 8
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


class _Buckets:
    """Per-symbol buckets shared by both induced sorts, with L-type suffixes before S-type."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        n_symbols = int(text.max()) + 1
        sizes = np.bincount(
            2 * text.astype(np.int32) + is_s_type, minlength=2 * n_symbols
        )
        self._text = text
        self._previous = np.roll(text, 1)
        self._bounds = arrays.lengths_to_offsets(sizes)[::2]
        self._for_smaller = np.repeat(
            np.tile(np.array([0, -1], np.int32), n_symbols), sizes
        )
        self._after_larger = np.append(False, ~is_s_type[:-1])
        self._after_smaller = np.append(False, is_s_type[:-1])

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """From sorted LMS seeds, induce L-type suffixes left to right, then S-type in reverse."""
        text, ends = self._text, self._bounds[1:]
        # -1 marks slots the pass must fill. Suffix 0 induces nothing, so 0 marks unused slots.
        order = ~self._for_smaller
        heads = self._bounds[:-1].copy()
        n_seeds = np.bincount(text[seeds], minlength=len(ends))
        order[arrays.concat_ranges(ends - n_seeds, n_seeds)] = seeds
        order[heads[text[-1]]] = len(text) - 1
        heads[text[-1]] += 1
        _induce_pass(order, self._after_larger, self._previous, heads)
        # The right-to-left pass reuses the same scan on the reversed array.
        reversed_order = (order | self._for_smaller)[::-1].copy()
        _induce_pass(
            reversed_order, self._after_smaller, self._previous, len(text) - ends
        )
        return reversed_order[::-1]


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last suffix's type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    ties = np.flatnonzero(text[:-1] == text[1:])
    runs = arrays.run_offsets(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[runs[1:] - 1] + 1], np.diff(runs))
    return is_s_type


def _sort_lms_substrings(
    text: np.ndarray, buckets: _Buckets, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the substrings between consecutive LMS positions.

    For this induced sort, the seeds only need to be ordered by their first symbol.
    """
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(
        buckets.induce(lms_positions[_stable_argsort(text[lms_positions])])
    )
    return lms_indices.compress(lms_indices >= 0)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Equal substrings are adjacent in ``order``."""
    # The last substring includes the end of the text, so it gets a unique sentinel size.
    sizes = np.append(np.diff(lms_positions) + 1, 0).take(order) * text.itemsize
    starts = lms_positions.take(order) * text.itemsize
    words64 = arrays.sliding_uint64(text.view(np.uint8))
    prefixes = arrays.low_bytes(words64[starts], sizes)
    is_new = arrays.opens_run(sizes) | arrays.opens_run(prefixes)
    # The first eight bytes resolve most comparisons. Compare the remaining ties in full.
    ties = np.flatnonzero(~is_new & (sizes > 8))
    current, previous = (
        arrays.concat_ranges(starts[indices], sizes[ties])
        for indices in (ties, ties - 1)
    )
    mismatches = text.view(np.uint8)[current] != text.view(np.uint8)[previous]
    is_new[ties] = np.logical_or.reduceat(
        mismatches, arrays.lengths_to_offsets(sizes[ties])[:-1]
    )
    ranks = np.empty(len(order), np.min_scalar_type(np.count_nonzero(is_new)))
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induce_pass(
    order: np.ndarray,
    should_induce: np.ndarray,
    previous_symbols: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Insert the predecessor of each ``should_induce`` suffix at that predecessor's bucket head.

    All slots before the first unfilled one are final, so they are processed as a vectorized batch.
    When there are too few, as in the small buckets of a large alphabet, the scan temporarily falls
    back to a scalar loop.
    """
    start, lookahead = 0, 1024
    order_view, induce_view, symbols_view, heads_view = map(
        memoryview, (order, should_induce, previous_symbols, heads)
    )
    while start < len(order):
        suffixes = order[start : start + lookahead]
        first_unfilled = int(suffixes.argmin())
        if suffixes[first_unfilled] < 0:
            suffixes = suffixes[:first_unfilled]
        if len(suffixes) < _SMALL_SCAN_SLOTS:
            for suffix in order_view[start : start + 4 * _SMALL_SCAN_SLOTS]:
                if induce_view[suffix]:
                    symbol = symbols_view[suffix]
                    order_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
            start += 4 * _SMALL_SCAN_SLOTS
            continue
        start = start + len(suffixes)
        lookahead = 4 * len(suffixes) + 1024
        suffixes = suffixes.compress(should_induce.take(suffixes))
        if len(suffixes):
            _append_to_buckets(
                order, heads, suffixes - 1, previous_symbols.take(suffixes)
            )


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    symbol_order = _stable_argsort(symbols)
    symbols = symbols.take(symbol_order)
    (run_starts,) = arrays.opens_run(symbols).nonzero()
    unique_symbols = symbols.take(run_starts)
    counts = np.concatenate([run_starts[1:], [len(symbols)]]) - run_starts
    starts = heads.take(unique_symbols)
    order[(starts - run_starts).repeat(counts) + np.arange(len(symbols))] = (
        suffixes.take(symbol_order)
    )
    heads.put(unique_symbols, starts + counts)


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``.

    NumPy uses radix sort for up to 16 bits. Wider symbols sort fastest packed with their indices.
    """
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )
