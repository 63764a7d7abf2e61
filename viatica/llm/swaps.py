"""Bin packing for one group of items: best-fit decreasing followed by swap-based local search.

The search moves items between underfull bins, or swaps them one for one, one for two or two
for two, whenever that increases the sum of squared bin loads. This shifts load from lighter
bins to heavier ones until some are empty. The objective is an integer with an upper bound, so
the search always terminates at a local optimum.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_space: dict[int, list[Bin]] = defaultdict(list)
    space_mask = 0  # Bit r is set while some bin has remaining capacity r
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_space[free_space - length].append(target_bin)
        space_mask |= 1 << (free_space - length)
    return bins


def improve_by_swaps(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Move and swap items until the sum of squared loads stops improving, then return the non-empty bins."""
    search = _SwapSearch(bins, lengths, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _SwapSearch:
    """Local search state: the bins and their offers (one- or two-item swap candidates), indexed by total length."""

    def __init__(
        self, bins: Sequence[Bin], lengths: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self._lengths, self._capacity = lengths, capacity
        self._fills = [sum(lengths[item] for item in items) for items in bins]
        # Min-heaps of (load, bin_id, version, items). Incrementing a bin's version invalidates its offers.
        self._offers: list[list[tuple]] = [[] for _ in range(capacity + 1)]
        self._editions = [0] * len(bins)
        self._offered = 0  # Bit n is set while there may be an offer of length n
        for bin_id in self._underfull():
            self._publish(bin_id)

    def sweep(self) -> bool:
        """Apply improving swaps to each underfull bin, fullest first, and return whether anything changed."""
        changed = False
        for target in sorted(
            self._underfull(), key=lambda bin_id: -self._fills[bin_id]
        ):
            while 0 < self._fills[target] < self._capacity and (
                swap := self._best_swap(target)
            ):
                self._exchange(target, *swap)
                changed = True
        return changed

    def _best_swap(self, target: int) -> tuple | None:
        """Return (source bin, incoming items, outgoing items) for the best improving swap, or None."""
        load = self._fills[target]
        best = None
        best_gain = 0
        for outgoing_length, outgoing in self._bundles(target).items():
            delta_mask = (self._offered >> outgoing_length) & (
                (2 << (self._capacity - load)) - 2
            )
            while delta_mask:
                delta = delta_mask.bit_length() - 1
                delta_mask ^= 1 << delta
                if offer := self._emptiest_offer(outgoing_length + delta, target):
                    source_load, source, _, incoming = offer
                    if (gain := delta * (load + delta - source_load)) > best_gain:
                        best = (source, incoming, outgoing)
                        best_gain = gain
        return best

    def _emptiest_offer(self, length: int, target: int) -> tuple | None:
        heap = self._offers[length]
        while heap and heap[0][2] != self._editions[heap[0][1]]:
            heapq.heappop(heap)
        if not heap:
            self._offered &= ~(1 << length)
            return None
        if heap[0][1] != target:
            return heap[0]
        target_offer = heapq.heappop(heap)
        next_offer = self._emptiest_offer(length, target)
        self._offer(length, target_offer)
        return next_offer

    def _exchange(
        self,
        target: int,
        source: int,
        incoming: tuple[int, ...],
        outgoing: tuple[int, ...],
    ) -> None:
        for bin_id, removed, added in (
            (target, outgoing, incoming),
            (source, incoming, outgoing),
        ):
            self.bins[bin_id] = [
                *(item for item in self.bins[bin_id] if item not in removed),
                *added,
            ]
            self._fills[bin_id] = sum(self._lengths[item] for item in self.bins[bin_id])
            self._editions[bin_id] += 1
            if self._fills[bin_id] < self._capacity:
                self._publish(bin_id)

    def _publish(self, bin_id: int) -> None:
        for length, items in self._bundles(bin_id).items():
            if items:
                self._offer(
                    length, (self._fills[bin_id], bin_id, self._editions[bin_id], items)
                )

    def _offer(self, length: int, offer: tuple) -> None:
        heapq.heappush(self._offers[length], offer)
        self._offered |= 1 << length

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total length reachable with up to two of the bin's items to one such subset."""
        by_length = defaultdict(list)
        for item in self.bins[bin_id]:
            by_length[self._lengths[item]].append(item)
        subsets = {
            a + b: (by_length[a][0], by_length[b][0])
            for a, b in combinations(by_length, 2)
        }
        subsets |= {
            2 * length: tuple(items[:2])
            for length, items in by_length.items()
            if len(items) > 1
        }
        return (
            subsets
            | {length: (items[0],) for length, items in by_length.items()}
            | {0: ()}
        )

    def _underfull(self) -> Iterator[int]:
        return (
            bin_id
            for bin_id, load in enumerate(self._fills)
            if 0 < load < self._capacity
        )
