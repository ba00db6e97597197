"""Best-fit-decreasing bin packing with a segment tree over remaining capacity (Ding et al., ICML 2024)."""

from collections import defaultdict

import numpy as np


class CapacityTree:
    """A segment tree that indexes open windows by remaining capacity.

    Leaf `r` represents the windows with remaining capacity `r`, and each node stores the maximum in its subtree.
    Every operation is O(log capacity), regardless of how many windows are open.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return it with its remaining capacity, or None if none fits."""
        max_remaining, node = self._most_room, 1
        if max_remaining[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (max_remaining[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        if not self._windows[remaining]:
            self._set_leaf(remaining, 0)
        return window, remaining

    def _set_leaf(self, leaf: int, value: int) -> None:
        max_remaining = self._most_room
        node = self._leaves + leaf
        while node and max_remaining[node] != value:
            max_remaining[node] = value
            value = max(value, max_remaining[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based window index and offset in that window. Equal lengths are placed in input order."""
    windows, offsets = np.zeros((2, len(lengths)), np.int64)
    tree, num_windows = CapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        window, remaining = tree.take_tightest(length) or (num_windows, capacity)
        num_windows += window == num_windows
        windows[item], offsets[item] = window, capacity - remaining
        if remaining > length:
            tree.add(window, remaining - length)
    return windows, offsets
