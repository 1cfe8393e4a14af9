"""Test that nearest-centre search on preprocessed vectors matches the direct search, including ties."""

import numpy as np
import pytest

from quern.operators.clustering.points import (
    make_nearest_centre_finder,
    nearest_centre_indices,
)


@pytest.mark.parametrize(("dimensions", "offset"), [(2, 0), (12, 0), (12, 1e8)])
def test_nearest_centre_finder_matches_full_distance_computation(dimensions, offset):
    rng = np.random.default_rng(0)
    binary_vectors = rng.integers(0, 2, (300, dimensions))
    vectors = np.vstack([binary_vectors, rng.random((300, dimensions))]) + offset
    find_nearest = make_nearest_centre_finder(vectors)
    for centres in (vectors[:1], vectors[5:24], vectors[290:310], vectors[[7, 7, 8]]):
        assert (find_nearest(centres) == nearest_centre_indices(vectors, centres)).all()
