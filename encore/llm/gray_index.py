"""Hierarchical index for finding all pairs of 64-bit fingerprints within a small Hamming distance.

Fingerprints that are adjacent in Gray code order share many bits. Each node covers a range of that order
and stores the masked bit pattern common to its members. The search traverses pairs of nodes, accumulates
the distance over the bits newly fixed at each step, and prunes a pair once it exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

PAIRS_PER_CHUNK = 1 << 16

_SHIFTS = (1, 2, 4, 8, 16, 32)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the binary-reflected Gray code sequence."""
    rank = codes.copy()
    for shift in _SHIFTS:
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """Binary tree over distinct fingerprints. Node 0 is the root, and siblings have consecutive ids."""

    def __init__(self, fingerprints: np.ndarray):
        codes = fingerprints.view(np.uint64)
        order = np.argsort(gray_rank(codes))
        starts, self._size, levels = _split_ranges(gray_rank(codes[order]))
        self._member = order[starts]
        self._pattern = codes[order[starts]]
        self._left = 2 * np.cumsum(self._size > 1) - 1

        self._shared = np.full(len(starts), np.iinfo(np.uint64).max)
        self._own = self._shared.copy()
        for parents in reversed(levels):
            left = self._left[parents]
            right = self._left[parents] + 1
            matching_bits = ~(self._pattern[left] ^ self._pattern[right])
            self._shared[parents] = (
                self._shared[left] & self._shared[right] & matching_bits
            )
            for child in (left, right):
                self._own[child] = self._shared[child] & ~self._shared[parents]

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs within Hamming distance ``max_distance``, once each, in bounded batches."""
        left = self._left[self._size > 1]
        stack = [(left, left + 1, self._differences(left, left + 1, self._shared))]
        while stack:
            a, b, distance = stack.pop()
            if len(a) > PAIRS_PER_CHUNK:
                stack += zip(
                    *(np.array_split(values, 2) for values in (a, b, distance))
                )
                continue
            within_threshold = distance <= max_distance
            a, b, distance = (
                a[within_threshold],
                b[within_threshold],
                distance[within_threshold],
            )
            a_is_larger = self._size[a] >= self._size[b]
            a, b = np.where(a_is_larger, a, b), np.where(a_is_larger, b, a)
            is_leaf = self._size[a] == 1
            if is_leaf.any():
                yield self._member[a[is_leaf]], self._member[b[is_leaf]]
            if not is_leaf.all():
                left = self._left[a[~is_leaf]]
                child = np.concatenate([left, left + 1])
                other = np.tile(b[~is_leaf], 2)
                stack.append(
                    (
                        child,
                        other,
                        np.tile(distance[~is_leaf], 2)
                        + self._differences(child, other, self._own),
                    )
                )

    def _differences(
        self, a: np.ndarray, b: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Count the bits of ``masks[a]`` in which every member of ``a`` differs from every member of ``b``."""
        return np.bitwise_count(
            (self._pattern[a] ^ self._pattern[b]) & masks[a] & self._shared[b]
        )


def _split_ranges(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Split ranges of sorted ranks in two at their highest differing bit, level by level.

    Returns each node's start offset and size, and the ids of the internal nodes at each level.
    """
    starts, sizes, levels, num_nodes = [], [], [], 0
    start, end = np.array([0]), np.array([len(ranks)])
    while len(start):
        starts.append(start)
        sizes.append(end - start)
        internal_nodes = np.flatnonzero(end - start > 1)
        levels.append(num_nodes + internal_nodes)
        num_nodes += len(start)
        start = start[internal_nodes]
        end = end[internal_nodes]
        suffix_mask = ranks[start] ^ ranks[end - 1]
        for shift in _SHIFTS:
            suffix_mask |= suffix_mask >> shift
        split = np.searchsorted(ranks, ranks[end - 1] & ~(suffix_mask >> 1))
        start = np.column_stack([start, split]).ravel()
        end = np.column_stack([split, end]).ravel()
    return np.concatenate(starts), np.concatenate(sizes), levels
