"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np


def balance_partitions(sizes: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each item to one of ``num_windows`` windows so that the window sums are nearly equal.

    Every item starts as its own partial partition. The two with the greatest imbalance are merged,
    pairing the largest windows of one with the smallest of the other, until one is left. A partial
    partition stores only its non-empty windows, by descending sum, each identified by a union-find root.
    """
    singletons = np.argsort(-sizes, kind="stable")
    heap: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    parent = np.arange(len(sizes))

    def pop_most_imbalanced(max_singletons: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop the most imbalanced partial partition and return its window sums and roots.

        Up to ``max_singletons`` singletons that would be popped consecutively are returned as one batch.
        """
        nonlocal singletons
        batch_size = np.count_nonzero(
            sizes[singletons[:max_singletons]] > (-heap[0][0] if heap else -1)
        )
        if not batch_size:
            return heapq.heappop(heap)[2:]
        batch, singletons = singletons[:batch_size], singletons[batch_size:]
        return sizes[batch], batch

    while len(singletons) + len(heap) > 1:
        sums, roots = pop_most_imbalanced(1)
        other_sums, other_roots = pop_most_imbalanced(max(1, num_windows - len(sums)))
        # The other partition's largest windows fill the empty slots; the rest merge into the smallest windows.
        num_empty = num_windows - len(sums)
        merge_targets = len(sums) - 1 - np.arange(len(other_roots[num_empty:]))
        parent[other_roots[num_empty:]] = roots[merge_targets]
        sums[merge_targets] += other_sums[num_empty:]
        sums, roots = np.concatenate([sums, other_sums[:num_empty]]), np.concatenate(
            [roots, other_roots[:num_empty]]
        )
        order = np.argsort(-sums, kind="stable")
        sums, roots = sums[order], roots[order]
        imbalance = sums[0] - (sums[-1] if len(sums) == num_windows else 0)
        heapq.heappush(heap, (-imbalance, roots[0], sums, roots))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack the items into windows of at most ``capacity`` and return each item's zero-based window index.

    Starts by balancing over the minimum possible number of windows. While any window overflows, the
    count grows in doubling steps; a binary search then removes the unnecessary windows.
    """

    def fits(num_windows: int) -> bool:
        return (
            num_windows >= len(sizes)
            or np.bincount(balance_partitions(sizes, num_windows), sizes).max()
            <= capacity
        )

    low, step = math.ceil(sizes.sum() / capacity), 1
    while not fits(low + step - 1):
        low, step = low + step, 2 * step
    return balance_partitions(
        sizes, low + bisect_left(range(low, low + step - 1), True, key=fits)
    )


class PackedParts(NamedTuple):
    """Packed parts in item order: each part's item, offset within that item (``skipped``), size and window."""

    items: np.ndarray
    skipped: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray


def pack_with_splits(
    sizes: np.ndarray, capacity: int, padding: float | None
) -> PackedParts:
    """Like :func:`pack`, but split items in two so that the unused fraction of capacity is about ``padding``.

    Balanced windows differ by a few percent. Each window's overflow is split off and repacked
    together with the windows. With ``padding=None`` no item is split.
    """
    if padding is None:
        return PackedParts(
            np.arange(len(sizes)), np.zeros_like(sizes), sizes, pack(sizes, capacity)
        )
    initial = balance_partitions(
        sizes, math.ceil(sizes.sum() / (capacity * (1 - padding)))
    )
    # Order each window's largest item last, so the split falls on the item it affects least.
    order = np.lexsort((sizes, initial))
    offsets = np.cumsum(sizes[order]) - sizes[order]
    head_sizes = np.empty_like(sizes)
    head_sizes[order] = np.clip(
        capacity - offsets + offsets[np.searchsorted(initial[order], initial[order])],
        0,
        sizes[order],
    )
    is_split = head_sizes < sizes
    window_sums = np.bincount(initial, head_sizes).astype(sizes.dtype)
    repacked = pack(
        np.concatenate([window_sums, (sizes - head_sizes)[is_split]]), capacity
    )
    part_sizes = np.column_stack([head_sizes, sizes - head_sizes])
    windows = np.column_stack(
        [repacked[initial], repacked[len(window_sums) + np.cumsum(is_split) - 1]]
    )
    items, parts = np.nonzero(part_sizes)
    return PackedParts(
        items,
        parts * head_sizes[items],
        part_sizes[items, parts],
        windows[items, parts],
    )
