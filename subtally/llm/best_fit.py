"""Best-fit-decreasing bin packing over a histogram of item sizes."""

import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of the items of one size with ranks in `[first_rank, end_rank)` to `bin_no`."""

    size: int
    first_rank: int
    end_rank: int
    bin_no: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign each item, largest first, to the fullest bin it fits in, or else to a new bin.

    A bin remains the best fit for items of the same size until no more fit, so those items are
    placed in bulk. An item larger than `capacity` gets its own bin.
    """
    open_bins = _BinTreap()
    num_bins = 0
    placements = []
    for size in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < histogram[size]:
            free_space, bin_no = open_bins.pop_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_no + 1)
            num_to_place = min(histogram[size] - num_placed, max(free_space // size, 1))
            placements.append(
                Placement(size, num_placed, num_placed + num_to_place, bin_no)
            )
            num_placed += num_to_place
            if free_space > num_to_place * size:
                open_bins.add(free_space - num_to_place * size, bin_no)
    return placements


def balance_bins(histogram: Mapping[int, int], num_bins: int) -> list[Placement]:
    """Run `best_fit_decreasing` with a capacity just large enough to fit all items in `num_bins`
    bins, found by binary search."""

    def try_pack(capacity: int) -> list[Placement] | None:
        placements = best_fit_decreasing(histogram, capacity)
        return (
            placements
            if all(placement.bin_no < num_bins for placement in placements)
            else None
        )

    lower_bound = _balanced_load(histogram, num_bins) - 1
    step = tolerance = max(lower_bound >> 14, 1)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (candidate := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = candidate
    return best


def _balanced_load(histogram: Mapping[int, int], num_bins: int) -> int:
    """Return the mean load of the remaining bins after items above the mean get their own bins."""
    total_size = sum(size * count for size, count in histogram.items())
    for size in sorted(histogram, reverse=True):
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * histogram[size]
        num_bins = num_bins - histogram[size]
    return max(-(-total_size // num_bins), 1)


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _BinTreap:
    """A treap (randomized binary search tree) of open bins, keyed by (free space, bin number)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_no: int) -> None:
        node = _Node((free_space, bin_no), self._priorities.random())
        left, right = _split(self._root, node.key)
        self._root = _join(_join(left, node), right)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (free space, bin number) of the best-fit bin for `size`, if any."""
        node, best_key = self._root, None
        while node:
            best_key, node = (
                (node.key, node.left) if node.key[0] >= size else (best_key, node.right)
            )
        if best_key:
            left, right = _split(self._root, best_key)
            self._root = _join(left, _split(right, (best_key[0], best_key[1] + 1))[1])
        return best_key


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap in two: keys less than `key`, and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _join(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _join(left.right, right)
        return left
    right.left = _join(left, right.left)
    return right
