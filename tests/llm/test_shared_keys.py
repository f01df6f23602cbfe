"""Test cross-block key frequencies against brute-force counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tieout.llm.shared_keys import (
    _align_responses_to_keys,
    _build_frequency_responses,
    _build_frequency_requests,
    encode_frequency,
)
from tieout.llm.words import Shingles


@pytest.mark.parametrize("below", [2, 50, 3000, 2**64])
def test_key_frequencies_match_brute_force_counts(below):
    rng = np.random.default_rng(1)
    expected_counts = Counter()
    blocks = [
        Shingles(
            rng.integers(below, size=size, dtype=np.uint64), rng.integers(3, size=size)
        )
        for size in (0, 1, 700, 2000)
    ]
    for keys, doc_indices in blocks:
        for key in np.unique(keys):
            key_docs = doc_indices[keys == key]
            expected_counts[key] += (
                1 if len(set(key_docs)) == 1 else min(len(key_docs), 255)
            )
    requests = [
        _build_frequency_requests(block, block_id, 1)
        for block_id, block in enumerate(blocks)
    ]
    responses = _build_frequency_responses(pa.concat_tables(requests))
    for block_id, block in enumerate(blocks):
        frequencies = _align_responses_to_keys(
            block, responses.filter(responses["asker"].to_numpy() == block_id)
        )
        assert frequencies.tolist() == [
            encode_frequency(expected_counts[key]) for key in block.keys
        ]
