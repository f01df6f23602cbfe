"""Tests for hash sorting and ranking, using NumPy as the reference."""

import numpy as np
import pytest

from tieout.llm.arrays import argsort_hashes, dense_rank_hashes


@pytest.mark.parametrize("count", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize("below", [3, 2**14, 2**64])
def test_sort_and_rank_match_numpy_even_when_only_low_bits_differ(count, below):
    hashes = np.random.default_rng(count).integers(below, size=count, dtype=np.uint64)
    assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))
    assert np.array_equal(
        dense_rank_hashes(hashes), np.unique(hashes, return_inverse=True)[1]
    )
