"""Bin packing for a single shard, using branch-and-bound bin completion.

Follows Korf, "A New Algorithm for Optimal Bin Packing" (2002). Each level of the search branches on
the undominated completions of the bin that holds the largest remaining item. A branch is pruned
once it has wasted too much capacity to improve on the best packing found so far.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = list[int]

# Completions that leave free space are buffered in batches of this size and tried fullest first.
_COMPLETION_BATCH_SIZE = 64


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items into bins. Each size must be between 1 and ``capacity``.

    Starts from best-fit decreasing and searches for packings with fewer bins. The result is
    optimal unless the search exhausts its ``steps`` budget first.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    while len(incumbent) > lower_bound:
        search = _BinCompletionSearch(sizes, capacity, steps)
        improved = search.pack_into(len(incumbent) - 1)
        if improved is None:
            return min(incumbent, search.deepest_with_best_fit(), key=len)
        incumbent, steps = improved, search.steps
    return incumbent


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Space left beside large items counts as waste unless smaller items can fill it.
    """
    counts = Counter(sizes)
    waste = carry = 0
    for free_space in range(1, (capacity + 1) // 2):
        carry += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """A single depth-first search. Equal sizes are tracked by count to avoid permuting them."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self.steps = steps
        self._sizes, self._capacity = sizes, capacity
        self._left = Counter(sizes)
        # Bitmask of the sizes that still have unpacked items.
        self._present = sum(1 << size for size in self._left)
        self._deepest: list[Bin] = []

    def pack_into(self, max_bins: int) -> list[Bin] | None:
        """Return a packing of at most ``max_bins`` bins, or None if none is found within budget."""
        waste_budget = max_bins * self._capacity - sum(self._sizes)
        bins: list[Bin] = []
        branches = [self._fullest_first(waste_budget)]
        while branches and self.steps > 0:
            if completion := next(branches[-1], None):
                bins.append(completion)
                waste_budget -= self._capacity - sum(completion)
                self._count(completion, -1)
                if not self._present:
                    return bins
                branches.append(self._fullest_first(waste_budget))
                continue
            if len(bins) > len(self._deepest):
                self._deepest = list(bins)
            branches.pop()
            if bins:
                waste_budget += self._capacity - sum(bins[-1])
                self._count(bins.pop(), 1)
        self._deepest = max(self._deepest, bins, key=len)
        return None

    def deepest_with_best_fit(self) -> list[Bin]:
        """Complete the deepest partial packing of a failed search using best-fit decreasing."""
        remaining = Counter(self._sizes) - Counter(
            size for items in self._deepest for size in items
        )
        return self._deepest + best_fit_decreasing(remaining.elements(), self._capacity)

    def _count(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            self._left[size] += delta
            if self._left[size] == max(delta, 0):
                self._present ^= 1 << size

    def _fullest_first(self, waste_budget: int) -> Iterator[Bin]:
        buffer: list[Bin] = []
        for completion, free_space in self._fillings(waste_budget):
            if not free_space:
                yield completion
                continue
            buffer.append(completion)
            if len(buffer) == _COMPLETION_BATCH_SIZE:
                yield from sorted(buffer, key=sum, reverse=True)
                buffer = []
        yield from sorted(buffer, key=sum, reverse=True)

    def _fillings(self, waste_budget: int) -> Iterator[tuple[Bin, int]]:
        """Yield the largest item's undominated completions within budget, with their free space."""
        completion = [self._present.bit_length() - 1]
        free_space = max_size = self._capacity - completion[0]
        just_extended = True
        while self.steps > 0:
            self.steps -= 1
            unused_mask = self._unused(completion)
            size = (unused_mask & ((2 << max_size) - 1)).bit_length() - 1
            if size > 0:
                completion.append(size)
                free_space -= size
                max_size = min(size, free_space)
                just_extended = True
                continue
            if (
                just_extended
                and free_space <= waste_budget
                and not _is_dominated(completion[1:], free_space, unused_mask)
            ):
                yield list(completion), free_space
            if len(completion) == 1:
                return
            size = completion.pop()
            free_space += size
            max_size, just_extended = size - 1, False

    def _unused(self, completion: Bin) -> int:
        exhausted = (
            size
            for size in set(completion)
            if completion.count(size) == self._left[size]
        )
        return self._present - sum(1 << size for size in exhausted)


def _is_dominated(added_sizes: Bin, free_space: int, unused_mask: int) -> bool:
    """Return whether an unused item can be added, or can replace a smaller item or several items."""
    single_sums = multi_sums = 0
    for size in added_sizes:
        multi_sums |= (single_sums | multi_sums) << size
        single_sums |= 1 << size
    return bool(
        unused_mask
        & (
            _dilate_bits(multi_sums, free_space + 1)
            | _dilate_bits((single_sums | 1) << 1, free_space)
        )
    )


def _dilate_bits(bits: int, width: int) -> int:
    """Extend each set bit into a run of ``width`` bits, toward the most significant end."""
    run_length = 1
    while run_length < width:
        shift = min(run_length, width - run_length)
        bits = bits | bits << shift
        run_length = run_length + shift
    return bits if width else 0
