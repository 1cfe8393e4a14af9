"""Test selection of the k nearest neighbours without a full sort of the distances."""

import numpy as np
import pytest

from quern.operators.clustering.graph import smallest_k_indices


@pytest.mark.parametrize("kept", [1, 7, 300])
def test_smallest_k_indices_match_stable_sort(kept):
    distances = np.float32(np.random.default_rng(0).integers(0, 9, (20, 300)) / 3)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :kept]
    assert (np.sort(smallest_k_indices(distances, kept)) == np.sort(expected)).all()
