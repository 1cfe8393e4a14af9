"""64-bit fingerprints of word shingles, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio, the usual odd multiplier for scattering bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: Sequence[bytes | str], width: int) -> np.ndarray:
    """One fingerprint for each run of ``width`` consecutive words, in text order."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    return shingles


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins.nonzero()[0]
