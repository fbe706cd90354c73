"""First-fit decreasing bin packing in O(n log n) (Johnson, 1974)."""

import numpy as np


class TournamentTree:
    """Tracks the remaining capacity of each bin. Internal nodes store their subtree's maximum."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, and return the bin index and offset within it."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order, and return each item's bin index and offset within the bin."""
    tree = TournamentTree(len(sizes), capacity)
    placements = np.array(
        [tree.place(size) for size in sizes.tolist()], np.int64
    ).reshape(-1, 2)
    return placements[:, 0], placements[:, 1]
