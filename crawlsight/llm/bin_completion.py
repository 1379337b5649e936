"""Bin packing for a single shard, using bin completion (Korf, 2002 and 2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at
a time: it takes the largest remaining item and tries each undominated completion, fullest first.
Using one bin fewer than the incumbent sets a fixed waste budget, and branches that exceed it are
pruned. Items of equal size are interchangeable, so they are tracked as counts per size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np

Bin = tuple[int, ...]


def pack(sizes: list[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into bins, each returned as a tuple of item sizes.

    The packing is optimal if the search finishes within ``max_steps``. Otherwise it is the best
    one found so far, and never worse than best-fit decreasing.
    """
    if sizes and not 1 <= min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    best = best_fit(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, capacity, max_steps)
    path: list[Bin] = []
    branches: list[Iterator[Bin]] = []
    total_waste = max_depth = 0
    while len(best) > min_bins:
        waste_budget = (len(best) - 1) * capacity - total_size - total_waste
        if len(branches) == len(path):
            branches.append(remaining.completions(waste_budget))
        completion = next(branches[-1], None)
        if completion and capacity - sum(completion) <= waste_budget:
            remaining.change(completion, -1)
            path.append(completion)
            total_waste += capacity - sum(completion)
            continue
        # At a new maximum depth, complete the partial solution with best-fit decreasing.
        if len(path) > max_depth or not remaining.sizes:
            max_depth, unpacked = len(path), remaining.items()
            remaining.steps_left -= len(unpacked)
            best = min(best, path + best_fit(unpacked, capacity), key=len)
        if not path or remaining.steps_left <= 0:
            break
        branches.pop()
        remaining.change(path[-1], +1)
        total_waste -= capacity - sum(path.pop())
    return best


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins: list[list[int]] = []
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            residual_bits ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bits |= 1 << residual - size
    return list(map(tuple, bins))


def lower_bound(sizes: list[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste beside large items."""
    counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
    residuals = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return -(-(sum(sizes) + int(min_waste)) // capacity)


class _RemainingItems:
    """Multiset of unpacked items. Sets of sizes and subset sums are encoded as integer bitsets."""

    def __init__(self, sizes: list[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def items(self) -> list[int]:
        return list(self.counts.elements())

    def change(self, sizes: Bin, delta: int) -> None:
        """Adjust each item's count by ``delta``: -1 to remove it, +1 to restore it."""
        for size in sizes:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += delta
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, within ``waste_budget``, fullest first.

        The remaining items must be restored to the same state before resuming the generator.
        """
        if not self.sizes:
            return
        start = (self.sizes[-1],)
        residual = self.capacity - start[0]
        # The largest item that fits dominates any subset whose sum does not exceed its size.
        largest_fit = next(self._available(start, residual), 0)
        for waste in range(
            min(waste_budget + 1, residual - largest_fit) if largest_fit else 0
        ):
            for completion in self._fillings(start, residual - waste):
                if not self._is_dominated(completion, waste):
                    yield completion
        if self.steps_left > 0:
            yield (*start, largest_fit) if largest_fit else start

    def _available(self, selected: Bin, max_size: int) -> Iterator[int]:
        """Yield sizes up to ``max_size`` that ``selected`` has not exhausted, largest first."""
        for index in reversed(range(bisect_right(self.sizes, max_size))):
            self.steps_left -= 1
            size = self.sizes[index]
            if self.counts[size] > selected.count(size):
                yield size

    def _fillings(self, start: Bin, target_sum: int) -> Iterator[Bin]:
        """Yield every extension of ``start`` by items summing to ``target_sum``, largest first."""
        stack = [
            (start, target_sum, self._available(start, min(target_sum, start[-1])))
        ]
        while stack and self.steps_left > 0:
            selected, remainder, candidates = stack[-1]
            size = next(candidates, 0)
            if not size:
                stack.pop()
            elif size == remainder:
                yield (*selected, size)
            elif remainder - size >= self.sizes[0]:
                selected = (*selected, size)
                remainder = remainder - size
                stack.append(
                    (
                        selected,
                        remainder,
                        self._available(selected, min(remainder, size)),
                    )
                )

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an excluded item can be added, or can replace a subset no larger than it."""
        single_sums, multi_sums = 1, 0
        for size in completion[1:]:
            multi_sums |= (multi_sums | single_sums & ~1) << size
            single_sums |= 1 << size
        for sums, min_gain in ((single_sums, 1), (multi_sums, 0)):
            while sums:
                subset_sum = sums.bit_length() - 1
                if (
                    next(self._available(completion, subset_sum + waste), 0)
                    >= subset_sum + min_gain
                ):
                    return True
                sums ^= 1 << subset_sum
        return False
