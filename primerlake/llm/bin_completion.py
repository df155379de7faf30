"""Bin packing by bin completion, with best-fit decreasing as the initial incumbent.

See Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). The search fills one bin at a
time, starting with the largest remaining item and trying undominated completions, fullest first.
It backtracks when the wasted space shows that the incumbent cannot be improved. Items of equal
size are interchangeable, so the state is a count per size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]

# Maximum backtracking depth in bins, which bounds the search's memory usage.
OPEN_BINS = 256


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        residual, items = capacity, []
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual for items in bins]


def wasted_space_lower_bound(size_counts: Sequence[int], capacity: int) -> int:
    """Return a lower bound on waste: space that small items cannot fill in bins with a large item.

    An item is large if it exceeds half the capacity.
    """
    waste = surplus = 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (size_counts[residual] - size_counts[capacity - residual])
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing found within `max_steps` completions, never worse than best fit."""
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps_left = max_steps
        self.best = best_fit_decreasing(sizes, capacity)
        self.stock = [0] * (capacity + 1)
        self.sizes_left = 0
        self._move(sizes, 1)

    def run(self) -> list[Bin]:
        min_waste = wasted_space_lower_bound(self.stock, self.capacity)
        bins: list[Bin] = []
        branches = deque([self._completions(0)], OPEN_BINS)
        while branches and self.steps_left > 0 and min_waste <= self._waste_allowed():
            candidate_bin, waste = next(branches[-1], ((), 0))
            if not candidate_bin:
                branches.pop()
                if bins:
                    self._move(bins.pop(), 1)
                continue
            bins.append(candidate_bin)
            self._move(candidate_bin, -1)
            if not self.sizes_left:
                self.best = bins.copy()
            branches.append(self._completions(waste))
        return self.best

    def _waste_allowed(self) -> int:
        """Return the maximum waste for a packing that uses fewer bins than the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total

    def _move(self, sizes: Sequence[int], delta: int) -> None:
        """Add `delta` to each size's count and update the `sizes_left` availability bitmask."""
        for size in sizes:
            self.stock[size] += delta
            if self.stock[size] == (delta > 0):
                self.sizes_left ^= 1 << size

    def _completions(self, waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield candidate bins containing the largest item, each with its cumulative waste."""
        if not self.sizes_left:
            return
        largest = self.sizes_left.bit_length() - 1
        residual = self.capacity - largest
        remaining_counts = self.stock.copy()
        remaining_counts[largest] -= 1
        for completion in _generate_completions(remaining_counts, residual):
            slack = residual - sum(completion)
            candidate_bin = (largest, *completion)
            self.steps_left -= 1
            if self.steps_left < 0 or waste + slack > self._waste_allowed():
                return
            self._move(candidate_bin, -1)
            should_prune = self._is_dominated(completion, slack)
            if slack and not should_prune:
                min_remaining_waste = wasted_space_lower_bound(
                    self.stock, self.capacity
                )
                should_prune = (
                    waste + slack + min_remaining_waste > self._waste_allowed()
                )
            self._move(candidate_bin, 1)
            if not should_prune:
                yield candidate_bin, waste + slack

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an unpacked item could be added, or replace a subset that is no larger."""
        subset_sums: set[int] = set()
        multi_item_sums: set[int] = set()
        for size in completion:
            multi_item_sums |= {s + size for s in subset_sums}
            subset_sums |= multi_item_sums | {size}
        larger_fits = (
            self.sizes_left >> s + 1 & (1 << slack) - 1 for s in (0, *subset_sums)
        )
        return any(self.stock[s] for s in multi_item_sums) or any(larger_fits)


def _generate_completions(size_counts: Sequence[int], residual: int) -> Iterator[Bin]:
    """Yield item combinations that fit in the `residual` capacity, fullest first.

    A single item that fits exactly dominates all other combinations. Ties favor balanced pairs,
    which preserve the small items that later bins need.
    """
    if residual == 0 or size_counts[residual]:
        yield (residual,) if residual else ()
        return
    yield from _generate_pairs(size_counts, residual)
    sizes = [size for size in range(1, residual + 1) if size_counts[size]]
    # Bit t of sum_masks[i] is set if items of the i smallest sizes can sum to t.
    sum_masks = [1]
    for size in sizes:
        reachable = sum_masks[-1]
        for _ in range(min(size_counts[size], residual // size)):
            reachable |= reachable << size
        sum_masks.append(reachable & (2 << residual) - 1)

    def generate_subsets(target: int, num_sizes: int) -> Iterator[Bin]:
        if target == 0:
            yield ()
            return
        for size_index in reversed(range(num_sizes)):
            size = sizes[size_index]
            for count in range(min(size_counts[size], target // size), 0, -1):
                if sum_masks[size_index] >> target - count * size & 1:
                    for rest in generate_subsets(target - count * size, size_index):
                        yield (size,) * count + rest

    for target in range(residual, -1, -1):
        if sum_masks[-1] >> target & 1:
            if target < residual:
                yield from _generate_pairs(size_counts, target)
            yield from (
                items
                for items in generate_subsets(target, len(sizes))
                if len(items) != 2
            )


def _generate_pairs(size_counts: Sequence[int], target: int) -> Iterator[Bin]:
    for smaller in range(target // 2, 0, -1):
        if size_counts[target - smaller] and size_counts[smaller] > (
            2 * smaller == target
        ):
            yield target - smaller, smaller
