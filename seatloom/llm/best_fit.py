"""Best-fit-decreasing bin packing for the chunks in one shard.

A segment tree over free space finds the best-fit open bin in O(log capacity) time, as in Ding et
al., "Fewer truncations improve language modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np


class OpenBins:
    """Segment tree of bins by free space. Leaf `s` is set if a bin has `s` free; a parent is set if either child is."""

    def __init__(self, max_capacity: int):
        self._n_leaves = 1 << max_capacity.bit_length()
        self._occupied = bytearray(2 * self._n_leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        node = self._n_leaves + free_space
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the bin with the least free space that fits `size`. Return its id and free space, or None if none fits."""
        occupied = self._occupied
        node = self._n_leaves + size
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._n_leaves:
            node = 2 * node + (not occupied[2 * node])

        free_space = node - self._n_leaves
        bin_id = self._bins[free_space].pop()
        occupied[node] = bool(self._bins[free_space])
        while node > 1 and not (occupied[node] or occupied[node ^ 1]):
            node //= 2
            occupied[node] = False
        return bin_id, free_space


def best_fit_decreasing(
    sizes: np.ndarray,
    max_capacity: int,
    choose_capacity: Callable[[int, int], int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based bin id and offset within that bin. Sizes must be from 1 to `max_capacity`.

    Chunks of equal size are placed in input order. If a chunk fits no open bin, a new bin is opened with capacity
    `choose_capacity(size, total remaining size)`, or `max_capacity` by default.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    open_bins = OpenBins(max_capacity)
    capacities = []
    remaining_size = int(sizes.sum())
    for chunk_idx, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit = open_bins.take_tightest(size)
        if best_fit is None:
            capacities.append(
                choose_capacity(size, remaining_size)
                if choose_capacity
                else max_capacity
            )
            best_fit = len(capacities) - 1, capacities[-1]
        bin_id, free_space = best_fit
        bins[chunk_idx], offsets[chunk_idx] = bin_id, capacities[bin_id] - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
        remaining_size -= size
    return bins, offsets
