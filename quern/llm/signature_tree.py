"""Signature trees and dual-tree traversal over a bounded tile of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FAN_OUT = 4
WORDS_PER_STEP = 1 << 19


class Level(NamedTuple):
    """One tree level: each node's OR-combined bitmap and the min and max set size in its subtree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Level:
        """Build the parent level, where the children of node ``i`` start at ``FAN_OUT * i``."""
        child_offsets = np.arange(0, len(self.smallest), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def build_shared_token_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build a bitmap per set, with one bit for each token that appears in at least two sets.

    Tokens never share a bit, so the popcount of two ANDed bitmaps is the exact intersection size.
    """
    tokens = sets.flatten().to_numpy()
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
        is_shared[token_idx]
    ]
    bit = (np.cumsum(is_shared) - 1)[token_idx[is_shared[token_idx]]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_idx, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64)
    )
    return bitmaps


def count_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits in each row."""
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def find_similar_leaves(
    left: Level, right: Level, threshold_pct: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of leaf pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

    Builds a tree for each side and traverses both together. A node pair is pruned when the overlap
    upper bound from its bitmaps and sizes misses the threshold even for its smallest sets. The
    bound is exact for leaf pairs. Pass the same level twice for a self-join.
    """
    levels = [(left, right)]
    while max(len(level.smallest) for level in levels[-1]) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))
    batch_size = max(WORDS_PER_STEP // left.bitmaps.shape[1] // FAN_OUT**2, 1)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_parents, right_parents = stack.pop()
        left_level, right_level = levels[height]
        a = (left_parents[:, None] * FAN_OUT + left_child).ravel()
        b = (right_parents[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (a < len(left_level.smallest)) & (b < len(right_level.smallest))
        if left is right:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]

        common_bits = count_bits(left_level.bitmaps[a] & right_level.bitmaps[b])
        overlap = np.minimum(
            common_bits, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        is_candidate = 100 * overlap >= threshold_pct * (
            left_level.smallest[a] + right_level.smallest[b] - overlap
        )
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a, b
        else:
            for i in range(0, len(a), batch_size):
                stack.append((height - 1, a[i : i + batch_size], b[i : i + batch_size]))
