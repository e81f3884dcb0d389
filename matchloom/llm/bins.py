"""Bin packing for a single shard: best fit, improved by a local search that swaps items between bins."""

import heapq
import math
import random
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

# Items of equal size are interchangeable, so a bin is a list of sizes and a bundle is a tuple of up to two sizes.
Bin = list[int]
Bundle = tuple[int, ...]
# (bundle sent to the donor, donor bin index, bundle received from the donor)
Exchange = tuple[Bundle, int, Bundle]


def pack_best_fit(sizes: list[int], capacity: int) -> list[Bin]:
    """Place each item, in order, into the fullest bin with enough free space."""
    bins, bins_by_free_space, free_space_mask = (
        [],
        defaultdict(list),
        0,
    )  # bit n is set if some bin has n units free
    for size in sizes:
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


def _iter_bundles(items: Bin) -> Iterator[Bundle]:
    sizes = sorted(set(items))
    yield from ((size,) for size in sizes)
    yield from combinations(sizes, 2)
    yield from ((size, size) for size in sizes if items.count(size) > 1)


class _DonorIndex:
    """Index of underfull bins that can still donate items, keyed by the length and weight of their bundles."""

    def __init__(self, bins: list[Bin]) -> None:
        self._bins = bins
        self._offers: dict[tuple[int, int], dict[int, Bundle]] = defaultdict(dict)
        self._weights = {
            1: 0,
            2: 0,
        }  # bitmask per bundle length; bit n is set if some bundle has weight n
        self._listed: dict[int, list[tuple[int, int]]] = {}
        self._by_load: list[tuple[int, int]] = []

    def add(self, bin_id: int) -> None:
        """Add a bin's bundles to the index."""
        bundles = {
            (len(bundle), sum(bundle)): bundle
            for bundle in _iter_bundles(self._bins[bin_id])
        }
        for (length, weight), bundle in bundles.items():
            self._offers[length, weight][bin_id] = bundle
            self._weights[length] |= 1 << weight
        self._listed[bin_id] = list(bundles)
        heapq.heappush(self._by_load, (-sum(self._bins[bin_id]), bin_id))

    def remove(self, bin_id: int) -> None:
        """Remove a bin's bundles from the index."""
        for length, weight in self._listed.pop(bin_id):
            bundles_by_bin = self._offers[length, weight]
            del bundles_by_bin[bin_id]
            if not bundles_by_bin:
                self._weights[length] ^= 1 << weight

    def fullest_first(self) -> Iterator[int]:
        """Pop the fullest bin and yield its id, until the index is empty."""
        while self._by_load:
            negated_load, bin_id = heapq.heappop(self._by_load)
            if bin_id in self._listed and sum(self._bins[bin_id]) == -negated_load:
                self.remove(bin_id)
                yield bin_id

    def best_exchange(self, items: Bin, free_space: int) -> Exchange | None:
        """Return the exchange that fills the most of a bin's `free_space`, or None if no exchange improves it."""
        best = None
        best_gain = 0
        fit_mask = (1 << free_space) - 1
        for outgoing in ((), *_iter_bundles(items)):
            for length in (1, 2) if len(outgoing) == 1 else (1,):
                gain = (
                    self._weights[length] >> (sum(outgoing) + 1) & fit_mask
                ).bit_length()
                if gain > best_gain:
                    donor_id, incoming = next(
                        reversed(self._offers[length, sum(outgoing) + gain].items())
                    )
                    best = (outgoing, donor_id, incoming)
                    best_gain = gain
                    if gain == free_space:
                        return best
        return best

    def trade(self, items: Bin, exchange: Exchange) -> None:
        """Apply an exchange between a bin and its donor in place, and reindex the donor."""
        outgoing, donor_id, incoming = exchange
        donor = self._bins[donor_id]
        self.remove(donor_id)
        for bundle, source, target in (
            (outgoing, items, donor),
            (incoming, donor, items),
        ):
            for size in bundle:
                source.remove(size)
                target.append(size)
        if donor:
            self.add(donor_id)


def _rebalance_bins(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin from the emptier ones, fullest first. Return whether any bin changed."""
    donors, changed = _DonorIndex(bins), False
    for bin_id, items in enumerate(bins):
        if sum(items) < capacity:
            donors.add(bin_id)
    for items in (bins[bin_id] for bin_id in donors.fullest_first()):
        while (free_space := capacity - sum(items)) and (
            exchange := donors.best_exchange(items, free_space)
        ):
            donors.trade(items, exchange)
            changed = True
    return changed


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Reduce the bin count by local search, using item moves and one-for-one or two-for-one swaps.

    Weight only moves to a bin that is at least as full, so the sum of squared loads increases with every
    pass and the search terminates, either at a local optimum or at the lower bound set by the total weight.
    """
    bins = [list(items) for items in bins]
    lower_bound = math.ceil(sum(map(sum, bins)) / capacity)
    while len(bins) > lower_bound and _rebalance_bins(bins, capacity):
        bins = [items for items in bins if items]
    return bins


def minimize_bins(sizes: list[int], capacity: int) -> list[Bin]:
    """Run local search from best-fit decreasing and from random-order best fit, and return the better packing.

    Best-fit decreasing is near-optimal when there are many small items. Otherwise, random order produces more
    varied bins, which gives the search more candidate swaps.
    """
    ordered_sizes = sorted(sizes, reverse=True)
    bins = improve_packing(pack_best_fit(ordered_sizes, capacity), capacity)
    if len(bins) == math.ceil(sum(sizes) / capacity):
        return bins
    random.Random(0).shuffle(ordered_sizes)
    return min(
        bins, improve_packing(pack_best_fit(ordered_sizes, capacity), capacity), key=len
    )
