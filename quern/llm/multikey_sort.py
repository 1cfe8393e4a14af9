"""Multikey quicksort (Bentley and Sedgewick 1997) of the byte strings in one bucket."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from quern.llm.shingles import run_starts

KEY_BYTES = 8


def to_byte_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    """Return one row per string of at most ``width`` bytes, zero-padded to a ``KEY_BYTES`` multiple."""
    padded_width = (width // KEY_BYTES + 1) * KEY_BYTES
    return (
        np.array(strings, f"S{padded_width}")
        .view(np.uint8)
        .reshape(len(strings), padded_width)
    )


def multikey_quicksort(byte_matrix: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix from ``to_byte_matrix``.

    Each range is partitioned three ways around a pivot key. Only the equal partition advances to
    the next key, so a common prefix is read once. Each step is vectorised over all active ranges.
    """
    keys = byte_matrix.view(f">u{KEY_BYTES}")
    order = np.arange(len(keys))
    active = np.arange(len(keys))
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while len(active):
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        key = keys[order[active], depths[range_ids]]
        pivot = key[np.cumsum(sizes) - 1 - rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (key >= pivot) + (key > pivot)
        permutation = np.argsort(partition_ids, kind="stable")
        order[active], partition_ids = (
            order[active[permutation]],
            partition_ids[permutation],
        )

        starts = run_starts(partition_ids)
        parent, side = np.divmod(partition_ids[starts], 3)
        sizes = np.diff(starts, append=len(partition_ids))
        depths = depths[parent] + (side == 1)
        needs_sorting = (sizes > 1) & (depths < keys.shape[1])
        active = active[np.repeat(needs_sorting, sizes)]
        sizes = sizes[needs_sorting]
        depths = depths[needs_sorting]
    return order


def common_prefix_lengths(sorted_rows: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, in bytes; 0 for the first."""
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    return np.append(
        0,
        np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_rows.shape[1]
        ),
    )
