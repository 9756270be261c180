"""Bin packing by local search: run best-fit decreasing, then swap items between underfull bins.

A swap is applied only if it increases the sum of squared bin loads. This moves tokens from emptier
bins into fuller ones, concentrating the free space in a few bins until one of them is empty.
"""

import heapq
from itertools import combinations

import numpy as np


def pack_bins(
    sizes: np.ndarray, capacity: int, previous_bin_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset in that bin. Sizes must be 1 to `capacity`.

    If `previous_bin_ids` gives each item's bin in an existing packing, the result uses at most as
    many bins as that packing.
    """
    initial_bins = best_fit_decreasing(sizes.tolist(), capacity)
    if previous_bin_ids is not None:
        sizes_by_bin = {}
        for bin_id, size in zip(previous_bin_ids.tolist(), sizes.tolist(), strict=True):
            sizes_by_bin.setdefault(bin_id, []).append(size)
        initial_bins = min(initial_bins, list(sizes_by_bin.values()), key=len)
    bins = improve_packing(initial_bins, capacity)
    counts = [len(items) for items in bins]
    slot_sizes = np.array([size for items in bins for size in items], np.int64)
    starts = np.cumsum(slot_sizes) - slot_sizes
    offsets = starts - np.repeat(starts[np.cumsum(counts) - counts], counts)
    # Items of equal size are interchangeable, so the search only tracks sizes.
    item_to_slot = np.empty(len(sizes), np.int64)
    item_to_slot[np.argsort(sizes, kind="stable")] = np.argsort(
        slot_sizes, kind="stable"
    )
    return np.repeat(np.arange(len(bins)), counts)[item_to_slot], offsets[item_to_slot]


def select_emptiest_bin_pieces(
    bin_ids: np.ndarray, sizes: np.ndarray, capacity: int, count: int
) -> np.ndarray:
    """Return an item mask of whole underfull bins, added emptiest first until `count` is reached."""
    loads = np.bincount(bin_ids, sizes)
    order = np.argsort(loads, kind="stable")
    item_counts = np.bincount(bin_ids)[order]
    return np.isin(
        bin_ids,
        order[
            (np.cumsum(item_counts) - item_counts < count) & (loads[order] < capacity)
        ],
    )


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins = []
    bins_by_free_space = [[] for _ in range(capacity)]
    free_space_mask = 0  # Bit r is set while at least one bin has exactly r free space.
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << (free_space - size)
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap items, emptiest bin first, until no swap gains or the bin count hits its lower bound."""
    bins = [list(items) for items in bins]
    excess_bins = len(bins) + sum(map(sum, bins)) // -capacity
    improved = True
    while improved and excess_bins:
        improved = False
        candidates = _SwapCandidates(bins, capacity)
        source_heap = sorted(
            (sum(items), i) for i, items in enumerate(bins) if 0 < sum(items) < capacity
        )
        while source_heap and excess_bins:
            _, source_bin = heapq.heappop(source_heap)
            while bins[source_bin] and candidates.trade(source_bin):
                improved = True
            excess_bins -= not bins[source_bin]
    return [items for items in bins if items]


class _SwapCandidates:
    """The subsets of zero, one or two items that each underfull bin could return in a swap.

    Candidates are stored in arrays so that all can be scored for a source bin in one vectorised step.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self._bins, self._capacity = bins, capacity
        candidates = [
            candidate
            for bin_id in range(len(bins))
            for candidate in self._offers_of(bin_id)
        ]
        self._offers = self._as_columns(candidates)

    def trade(self, source_bin: int) -> bool:
        """Apply the best move, 1-for-1 swap or 2-for-1 swap. Return False if none has a gain."""
        source_items = self._bins[source_bin]
        subsets = _subsets_by_total_size(source_items)
        singletons = {size: (size,) for size in (0, *source_items)}
        # Largest subset total within each size limit: row 0 for any subset, row 1 for single items.
        largest_fit = np.zeros((2, self._capacity + 1), np.int64)
        largest_fit[0, list(subsets)], largest_fit[1, list(singletons)] = list(
            subsets
        ), list(singletons)
        largest_fit = np.maximum.accumulate(largest_fit, axis=1).ravel()

        target_bin, target_load, first_size, total_size, limit_idx = self._offers
        net_moved = np.maximum(largest_fit[limit_idx] - total_size, 0)
        gain = net_moved * (target_load + net_moved - sum(source_items))
        gain[target_bin == source_bin] = 0
        if not len(gain) or gain[best := gain.argmax()] <= 0:
            return False

        incoming = [
            int(size)
            for size in (first_size[best], total_size[best] - first_size[best])
            if size
        ]
        outgoing = (singletons if len(incoming) == 2 else subsets)[
            largest_fit[limit_idx[best]]
        ]
        target_items = self._bins[target_bin[best]]
        for src, dst, sizes in (
            (source_items, target_items, outgoing),
            (target_items, source_items, incoming),
        ):
            for size in sizes:
                src.remove(size)
                dst.append(size)
        updated = self._as_columns(
            [*self._offers_of(source_bin), *self._offers_of(target_bin[best])]
        )
        unchanged = self._offers.compress(
            (target_bin != source_bin) & (target_bin != target_bin[best]), axis=1
        )
        self._offers = np.concatenate([unchanged, updated], axis=1)
        return True

    def _offers_of(self, bin_id: int) -> list[tuple[int, ...]]:
        load = sum(items := self._bins[bin_id])
        if not 0 < load < self._capacity:
            return []
        free_space = self._capacity - load
        singleton_offset = self._capacity + 1
        return [
            (
                bin_id,
                load,
                sum(subset[:1]),
                total,
                total + free_space + singleton_offset * (len(subset) == 2),
            )
            for total, subset in _subsets_by_total_size(items).items()
        ]

    @staticmethod
    def _as_columns(candidates: list[tuple[int, ...]]) -> np.ndarray:
        return np.ascontiguousarray(np.array(candidates, np.int64).reshape(-1, 5).T)


def _subsets_by_total_size(items: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total reachable with up to two items to the smallest subset with that total."""
    sizes = sorted(set(items))
    pairs = [
        *combinations(sizes, 2),
        *((size, size) for size in sizes if items.count(size) > 1),
    ]
    return {sum(subset): subset for subset in (*pairs, *zip(sizes), ())}
